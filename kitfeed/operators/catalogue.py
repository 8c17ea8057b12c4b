"""The current catalogue, and the stock and kits valued with it.

A part can stand in the catalogue several times: repeated rows, and other spellings that
compare equal without case and accents. Its latest edit is the current row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import ci, leading_number
from kitfeed.operators.assemblies import SLOTS
from kitfeed.operators.stock import match_names

CATALOGUE_COLUMNS = ("part", "cost", "cost_value", "category", "description", "last_modified")


def current_catalogue(products: DataFrame) -> DataFrame:
    """One row per part: of all rows whose names are equal without case and accents, the last one edited.

    Equal times go to the larger cost, then to the first part, cost, category and
    description in binary order, null first. Rows without a part are left out. Rows are
    reduced per exact spelling before spellings are compared.
    """
    # A smaller struct is a better row, so time and cost are negated and a missing cost comes last.
    order = F.struct(
        (-F.unix_micros("last_modified")).alias("age"), F.col("cost_value").isNull().alias("uncosted"), (-F.col("cost_value")).alias("cheapness"),
        "part", "cost", "category", "description", "last_modified", "cost_value")
    rows = products.where("part is not null").withColumn("cost_value", leading_number("cost"))
    per_spelling = rows.groupBy(F.xxhash64("part").alias("_h"), "part").agg(F.min(order).alias("row"))
    return per_spelling.groupBy(ci("part").alias("_part")).agg(F.min("row").alias("row")).select(*[F.col(f"row.{c}").alias(c) for c in CATALOGUE_COLUMNS])


def _named(names: DataFrame, column: str, catalogue: DataFrame, *values: str) -> DataFrame:
    """(column, values): the catalogue's values for each distinct name, matched without case and accents."""
    return match_names(names, column, catalogue.withColumnRenamed("part", "_part"), "_part").join(
        catalogue.select(F.col("part").alias("_part"), *values), "_part").drop("_part")


def inventory_valuation(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Stock and its value per location and product category.

    ``records`` are the current stock records and ``catalogue`` has one row per part. Active
    records count, each under the category of its part; a record without a known part, or
    with a part without a cost above 0, adds to ``uncosted_units`` and not to the value. Null
    locations and categories are values of their own. Records are summed per location and
    name first, so a name that holds most records is combined before any shuffle.
    """
    sums = records.where("is_active > 0").groupBy("location_id", "name").agg(
        F.count("*").alias("records"), F.sum(F.coalesce("quantity_available", F.lit(0.0))).alias("units"))
    known = _named(sums, "name", catalogue, "category", "cost_value")
    valued = sums.join(known, "name", "left")
    costed = F.coalesce(F.col("cost_value") > 0, F.lit(False))
    return valued.groupBy("location_id", "category").agg(
        F.sum("records").alias("records"), F.sum("units").alias("units"),
        F.sum(F.when(costed, F.col("units") * F.col("cost_value")).otherwise(0.0)).alias("stock_value"),
        F.sum(F.when(costed, 0.0).otherwise(F.col("units"))).alias("uncosted_units"))


def kit_cost_rollup(boms: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each kit's stated cost against the catalogue cost of its base part and components.

    One row per distinct BOM row with a base part. A slot counts when it names a component
    and needs some; substitutes don't. ``missing_costs`` counts the parts without a cost
    above 0, and with any of them there is no ratio.
    """
    rows = boms.where("base_part is not null").distinct()
    parts = [("base_part", F.lit(1.0), F.lit(True))]
    parts += [(c, F.col(n), F.coalesce((F.col(c) != "") & (F.col(n) > 0), F.lit(False))) for _, c, n, _, _ in SLOTS]
    names = rows.select(F.explode(F.array(*[c for c, _, _ in parts])).alias("name"))
    costs = _named(names, "name", catalogue.where("cost_value > 0"), "cost_value")
    total, missing = F.lit(0.0), F.lit(0)
    for i, (column, units, counts) in enumerate(parts):
        rows = rows.join(costs.select(F.col("name").alias(column), F.col("cost_value").alias(f"_cost_{i}")), column, "left")
        cost = F.col(f"_cost_{i}")
        total = total + F.when(counts & cost.isNotNull(), units * cost).otherwise(0.0)
        missing = missing + (counts & cost.isNull()).cast("int")
    out = rows.select("base_part", "kit_cost", total.alias("parts_cost"), missing.alias("missing_costs"))
    return out.withColumn("cost_ratio", F.when(F.col("missing_costs") == 0, F.try_divide("kit_cost", "parts_cost")))
