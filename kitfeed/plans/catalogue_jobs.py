"""Jobs over the catalogue and the kit BOMs, each a function of (spark, source folder).

Like those in ``jobs``, they read ``<name>.parquet`` tables, and those that publish write
to ``target`` (default: a new folder under ``output_root(spark)``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitfeed.operators import assemblies as A
from kitfeed.operators import catalogue as C
from kitfeed.operators.reasons import listing_quantity_reasons as explain
from kitfeed.operators.state import latest_versions
from kitfeed.plans.feed import FeedInputs, FeedPlan
from kitfeed.plans.publish import new_run_folder, publish_snapshot, read_snapshot
from kitfeed.sources import exports as EX
from kitfeed.sources.collation import collate_table, plain_text
from kitfeed.sources.tables import KIT_BOMS, as_sources


def collated_product_details(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The catalogue stored so that its text compares without case and accents.

    Returns the stored table as plain strings, with the number of its rows that have the
    same part by the table's own comparison as ``same_part`` (0 for a null part).
    """
    table = collate_table(as_sources(source_dir).read(spark, "product_details"))
    target = target or new_run_folder(spark, "collated_product_details")
    publish_snapshot(table, target)
    stored = read_snapshot(spark, target, table.schema)
    sizes = stored.where("part is not null").groupBy("part").agg(F.count("*").alias("same_part"))
    return plain_text(stored.join(sizes, "part", "left").select(*stored.columns, F.coalesce("same_part", F.lit(0)).alias("same_part")))


def current_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest row of every catalogue part."""
    return C.current_catalogue(as_sources(source_dir).read(spark, "product_details"))


def inventory_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, units and value of the current stock per location and product category."""
    return C.inventory_valuation(latest_versions(as_sources(source_dir).read(spark, "stock_levels")), current_catalogue(spark, source_dir))


def kit_cost_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every kit's stated cost against the catalogue cost of its parts."""
    return C.kit_cost_rollup(as_sources(source_dir).read(spark, "kit_boms"), current_catalogue(spark, source_dir))


def listing_quantity_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed row with the reason for its quantity."""
    plan = FeedPlan(FeedInputs.read(spark, source_dir))
    return explain(plan.picks, plan.quantity_reasons)


def load_bom_revision(spark: SparkSession, files: str, target: str) -> DataFrame:
    """Replace the BOM table under ``target`` by the rows of CSV export files; the table read back.

    Malformed and blank lines go to the table ``quarantine`` there, with a reason. Both
    tables are replaced as a whole, so a rerun adds no rows.
    """
    parsed = EX.read_bom_export_files(spark, files)
    publish_snapshot(parsed.quarantine, f"{target}/quarantine", EX.QUARANTINE)
    publish_snapshot(parsed.rows, f"{target}/kit_boms", KIT_BOMS)
    return read_snapshot(spark, f"{target}/kit_boms", KIT_BOMS)


def bom_revision_impact(spark: SparkSession, source_dir: str, files: str, target: str | None = None) -> DataFrame:
    """Load the BOM export files of a new revision, and show which kits can be built more or less often with it.

    A kit with several BOM rows counts with the smallest quantity. The stock figures are
    worked out once for both revisions.
    """
    inputs = FeedInputs.read(spark, source_dir)
    revision = load_bom_revision(spark, files, target or new_run_folder(spark, "bom_revision"))
    plan = FeedPlan(replace(inputs, boms=inputs.boms.unionByName(revision)))

    def buildable(boms: DataFrame, name: str) -> DataFrame:
        kits = A.component_stock(A.attach_bom(plan.assembly_parts, boms, plan.classes), lookup=plan.stock_lookup)
        return A.with_capacity(kits, plan.rules).groupBy("part", "base_part").agg(F.min("buildable_qty").alias(name))

    both = buildable(inputs.boms, "old_qty").join(buildable(revision, "new_qty"), ["part", "base_part"])
    return both.where("old_qty <> new_qty")
