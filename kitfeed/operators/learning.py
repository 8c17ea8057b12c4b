"""Learned helpers of the feed: cost imputation, kit listing classification,
orphan name matching and stock anomaly scores.

All models train and score as Spark jobs: group statistics are grouped
aggregates, the classifier is a Spark ML pipeline, and scoring is a join or
a transform, so they scale with the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import ci, part_key
from kitfeed.operators.rules import Rules
from kitfeed.operators.similarity import similar_names
from kitfeed.operators.stock import match_names
from kitfeed.sources.scratch import Scratch

# A valid catalogue cost: a plain decimal number with nothing else but outer spaces.
VALID_COST = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def part_family(part: Column) -> Column:
    """Text of the part before its first '-' or space, upper-cased."""
    return F.upper(F.regexp_extract(part, r"^([^- ]*)", 1))


def cost_training_rows(products: DataFrame) -> DataFrame:
    """Catalogue rows whose cost is a decimal above 0, with that number as the label."""
    num = F.trim("cost").try_cast("double")
    return products.where(F.col("cost").rlike(VALID_COST) & (num > 0)).withColumn("label", num)


def cost_targets(products: DataFrame) -> DataFrame:
    """Catalogue rows whose cost is missing, empty or a decimal equal to 0."""
    c = F.col("cost")
    zero = c.rlike(VALID_COST) & (F.trim(c).try_cast("double") == 0)
    return products.where(c.isNull() | (F.trim(c) == "") | zero)


# Levels of the cost model, most specific first; each level is a grouping of
# the training rows whose median log cost predicts rows of the same group.
COST_LEVELS = (("category", "family"), ("family",), ("category",), ())


def fit_cost_model(train: DataFrame, accuracy: int = 10_000) -> list[DataFrame]:
    """Median log cost per group at every level (a grouped approximate median)."""
    rows = train.select(
        F.coalesce("category", F.lit("")).alias("category"), part_family(F.col("part")).alias("family"),
        F.log(F.col("label")).alias("y"),
    )
    out = []
    for i, keys in enumerate(COST_LEVELS):
        g = rows.groupBy(*keys).agg(
            F.percentile_approx("y", 0.5, accuracy).alias(f"m{i}"), F.count("*").alias(f"n{i}")
        )
        out.append(g)
    return out


def predict_cost(rows: DataFrame, model: list[DataFrame], weight: float = 2.0) -> DataFrame:
    """rows plus predicted_cost, from the medians of the row's groups.

    Starting from the overall median, each more specific group of ``n`` training rows
    counts ``n / (n + weight)`` and the estimate before it the rest.
    """
    df = rows.withColumn("_category", F.coalesce("category", F.lit(""))).withColumn(
        "_family", part_family(F.col("part"))
    )
    for i, (keys, table) in enumerate(zip(COST_LEVELS, model)):
        if keys:
            t = table.select(*[F.col(k).alias(f"_{k}") for k in keys], f"m{i}", f"n{i}")
            df = df.join(t, [f"_{k}" for k in keys], "left")
        else:
            overall = table.first()
            m, n = (overall[f"m{i}"], overall[f"n{i}"]) if overall else (None, None)
            df = df.withColumn(f"m{i}", F.lit(m).cast("double")).withColumn(f"n{i}", F.lit(n).cast("long"))
    est = F.col(f"m{len(COST_LEVELS) - 1}")
    for i in reversed(range(len(COST_LEVELS) - 1)):
        n = F.coalesce(f"n{i}", F.lit(0))
        est = (n * F.coalesce(f"m{i}", F.lit(0.0)) + weight * est) / (n + weight)
    return df.withColumn("predicted_cost", F.exp(est)).drop(
        "_category", "_family", *[f"m{i}" for i in range(len(COST_LEVELS))],
        *[f"n{i}" for i in range(len(COST_LEVELS))],
    )


def impute_product_cost(products: DataFrame) -> DataFrame:
    """Predicted cost of every catalogue row whose cost is missing or 0."""
    model = fit_cost_model(cost_training_rows(products))
    return predict_cost(cost_targets(products), model).select("part", "cost", "predicted_cost")


def listing_text(listings: DataFrame) -> Column:
    cols = ["listing_key", "part_1", "part_2", "part_3", "part_4", "part_5", "title"]
    return F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols]))


def kit_pipeline(features: int = 1 << 16) -> Pipeline:
    tok = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[^a-z0-9]+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=features, binary=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=1e-4)
    return Pipeline(stages=[tok, tf, lr])


def kit_training_rows(listings: DataFrame, rules: Rules = Rules()) -> DataFrame:
    rows = listings.where(F.col("product_line").isNotNull())
    return rows.withColumn("_label", rules.is_assembly_line(F.col("product_line")).cast("double")).withColumn(
        "_text", listing_text(rows)
    )


def fit_kit_classifier(train: DataFrame):
    return kit_pipeline().fit(train)


def score_kits(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("_text", listing_text(rows)))
    p = vector_to_array("probability")[1]
    return scored.withColumn("kit_probability", p).withColumn("is_kit", F.col("kit_probability") >= 0.5)


def kit_listing_classifier(listings: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Kit probability of listings without a product line, learned from the labelled listings."""
    model = fit_kit_classifier(kit_training_rows(listings, rules))
    target = listings.where(F.col("product_line").isNull())
    return score_kits(model, target).select("listing_id", "listing_key", "is_kit", "kit_probability")


def orphan_names(active_raw: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct active stock names (null as '') that match no catalogue part ignoring case and accents."""
    names = active_raw.select("name").distinct()
    parts = products.select("part").where(F.col("part").isNotNull())
    known = match_names(names, "name", parts, "part").select("name").distinct()
    return names.join(known, "name", "left_anti")


def similar_part_names(orphans: DataFrame, products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Catalogue parts whose trigram similarity to an orphan stock name is at least the threshold."""
    o = orphans.where(F.col("name") != "")
    parts = products.select("part").where(F.col("part").isNotNull())
    return similar_names(o, "name", parts, "part", threshold).withColumnRenamed("name", "orphan_name")


def match_orphan_stock_names(orphans: DataFrame, products: DataFrame, stock_stats: DataFrame,
                             threshold: float = 0.6) -> DataFrame:
    """The catalogue part each orphan stock name most likely means, with how it was found.

    A name whose common part number (no '-' or ' ', outer spaces trimmed)
    equals a part's ignoring case and accents is matched by key with score 1.
    Otherwise the part with the highest trigram similarity at or above the
    threshold is taken, when it is the only one with that similarity.
    """
    scratch = Scratch(orphans.sparkSession)
    o = scratch.store(orphans.where(F.col("name") != ""), "orphans")
    parts = products.select("part").where(F.col("part").isNotNull()).distinct()
    ok = o.select("name", part_key(F.trim("name")).alias("_nk"))
    pk = parts.select("part", part_key("part").alias("_pk"))
    by_key = ok.join(pk, ci("_nk") == ci("_pk")).groupBy("name").agg(F.min("part").alias("part")).select(
        "name", "part", F.lit(1.0).alias("score"), F.lit("part_key").alias("method")
    )
    by_key = scratch.store(by_key, "by_key")
    sim = similar_names(o.join(by_key, "name", "left_anti"), "name", parts, "part", threshold)
    levels = sim.groupBy("name", "similarity").agg(F.count("*").alias("n"), F.min("part").alias("part"))
    best = levels.groupBy("name").agg(F.max(F.struct("similarity", "n", "part")).alias("best")).where("best.n = 1")
    by_sim = best.select("name", "best.part", F.col("best.similarity").alias("score"), F.lit("trigram").alias("method"))
    matched = by_key.unionByName(by_sim)
    return matched.join(stock_stats, "name", "left").select(
        F.col("name").alias("orphan_name"), "part", "score", "method", "stock_rows", "total_qty"
    )


def stock_anomaly_scores(stock: DataFrame, threshold: float = 3.5, weight: float = 5.0) -> DataFrame:
    """Robust z-score of each active record's quantity within its item and location.

    Median and median absolute deviation are taken per item and location and per item,
    and blended: a group of ``n`` records counts ``n / (n + weight)``, its item the rest.
    Records of equal item, location and quantity are counted first, so an item with most
    of all records leaves few rows. A null name or location is a group of its own. Records
    more than ``threshold`` robust deviations from the median are flagged.
    """
    rows = stock.where((F.col("is_active") > 0) & F.col("quantity_available").isNotNull())
    counts = rows.groupBy("name", "location_id", F.col("quantity_available").alias("q")).agg(F.count("*").alias("n"))
    counts = Scratch(stock.sparkSession).store(counts, "quantities")

    def beside(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
        same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_{k}"]) for k in keys])
        return left.join(right, same).drop(*[f"_{k}" for k in keys])

    def stats(keys: list[str], end: str) -> DataFrame:
        med = counts.groupBy(*keys).agg(F.percentile("q", F.lit(0.5), F.col("n")).alias(f"med{end}"), F.sum("n").alias(f"n{end}"))
        off = F.abs(F.col("q") - F.col(f"med{end}"))
        return beside(counts, med, keys).withColumn("off", off).groupBy(*keys).agg(
            F.first(f"med{end}").alias(f"med{end}"), F.first(f"n{end}").alias(f"n{end}"),
            F.percentile("off", F.lit(0.5), F.col("n")).alias(f"mad{end}"), (F.sum(F.col("off") * F.col("n")) / F.sum("n")).alias(f"meanad{end}"))

    groups = beside(stats(["name", "location_id"], "_l"), stats(["name"], "_i"), ["name"])
    share = F.col("n_l") / (F.col("n_l") + weight)
    groups = groups.select("name", "location_id", *(
        (share * F.col(f"{m}_l") + (1 - share) * F.col(f"{m}_i")).alias(m) for m in ("med", "mad", "meanad")))
    # Modified z-score; when half the records share the median, the mean
    # absolute deviation stands in for the median one.
    spread = F.when(F.col("mad") > 0, F.lit(1.4826) * F.col("mad")).otherwise(F.lit(1.253314) * F.col("meanad"))
    off = F.abs(F.col("quantity_available") - F.col("med"))
    score = F.when(off == 0, F.lit(0.0)).otherwise(off / F.greatest(spread, F.lit(1e-9)))
    return beside(rows, groups, ["name", "location_id"]).select(
        *stock.columns, F.col("med").alias("median_qty"), F.col("mad").alias("mad_qty"), score.alias("score"), (score > threshold).alias("is_anomaly"))
