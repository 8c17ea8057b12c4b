"""Runnable jobs of the feed, each a function of (spark, source folder).

The folder holds the source tables as ``<name>.parquet``. Jobs that publish
write to ``target`` (default: under ``output_root(spark)``) and return what
they published, read back; the others return a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitfeed.functions import ci
from kitfeed.operators import allocation as AL
from kitfeed.operators import assemblies as A
from kitfeed.operators import audits as AU
from kitfeed.operators import graph as GR
from kitfeed.operators import kits as K
from kitfeed.operators import learning as ML
from kitfeed.operators import listings as L
from kitfeed.operators import reconcile as RC
from kitfeed.operators import reports as R
from kitfeed.operators import sketches as SK
from kitfeed.operators import state as ST
from kitfeed.operators import stock as S
from kitfeed.operators import tokens as TK
from kitfeed.operators import validation as V
from kitfeed.operators.rules import Rules
from kitfeed.plans.feed import FeedInputs, FeedPlan
from kitfeed.plans.storage import storage_faithful_feed
from kitfeed.plans.publish import merge_into_snapshot, new_run_folder, output_root, publish_snapshot, read_snapshot
from kitfeed.sources import exports as EX
from kitfeed.sources.scratch import Scratch
from kitfeed.sources.tables import FEED, LISTING_STOCK, STOCK_LEVELS, Sources, as_sources, read_table


def _plan(spark: SparkSession, sources, policy: str = "min", rules: Rules | None = None,
          active: DataFrame | None = None, classes: DataFrame | None = None) -> FeedPlan:
    return FeedPlan(FeedInputs.read(spark, sources, rules), policy=policy, active=active, classes=classes)


@dataclass
class FeedRun:
    """What one run of the feed job published."""

    feed: DataFrame
    listing_stock: DataFrame
    feed_path: str
    listing_stock_path: str


def run_channel_feed(
    spark: SparkSession,
    sources: Sources | str,
    rules_table: str | None = None,
    target: str | None = None,
    *,
    policy: str = "min",
    rules: Rules | None = None,
    active: DataFrame | None = None,
) -> FeedRun:
    """The whole job: publish the listing stock table, then the channel feed shaped from it.

    ``rules_table`` is the path of a feed_rules table (default: the one in the
    source folder). Both outputs are replaced as whole snapshots under
    ``target``; the feed is computed from the stored listing stock, so a rerun
    after a stop starts from stored results and gives the same rows.
    """
    src = as_sources(sources)
    if rules is None:
        rules_df = read_table(spark, rules_table, "feed_rules") if rules_table else src.read(spark, "feed_rules")
        rules = Rules.from_table(rules_df)
    plan = _plan(spark, src, policy, rules, active)
    target = (target or f"{output_root(spark)}/channel_feed").rstrip("/")
    ls_path = publish_snapshot(plan.listing_stock, f"{target}/listing_stock", LISTING_STOCK)
    stored = spark.read.schema(LISTING_STOCK).parquet(ls_path)
    feed_path = publish_snapshot(L.channel_feed(stored), f"{target}/feed", FEED)
    return FeedRun(
        feed=spark.read.schema(FEED).parquet(feed_path),
        listing_stock=stored,
        feed_path=feed_path,
        listing_stock_path=ls_path,
    )


# Published jobs ------------------------------------------------------------

def channel_stock_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sellable quantity per single-unit channel listing, published and read back."""
    return run_channel_feed(spark, source_dir).feed


def listing_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listing stock table (picked key, part and qty per listing id), published and read back."""
    return run_channel_feed(spark, source_dir).listing_stock


# Stages ------------------------------------------------------------------

def active_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active stock records with defaults for missing name, location and quantity."""
    return S.active_inventory(as_sources(source_dir).read(spark, "stock_levels"))


def product_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept catalogue rows joined to every matching active stock record."""
    src = as_sources(source_dir)
    active = S.active_inventory(src.read(spark, "stock_levels"))
    return S.product_stock(src.read(spark, "product_details"), active)


def product_cost_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue cost text with the numeric value the feed uses."""
    return S.product_cost_values(as_sources(source_dir).read(spark, "product_details"))


def legacy_parts_excluded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue rows removed by the legacy-part filter."""
    return S.legacy_parts_excluded(as_sources(source_dir).read(spark, "product_details"))


def assembled_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings of assembled kits, chosen by product line."""
    return A.assembled_listings(as_sources(source_dir).read(spark, "listing_sets"))


def listing_parts_unpivoted(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per listing and non-empty part column."""
    return A.listing_parts_unpivoted(as_sources(source_dir).read(spark, "listing_sets"))


def distinct_assembly_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct kit part numbers of assembled listings with their base part."""
    return A.distinct_assembly_parts(as_sources(source_dir).read(spark, "listing_sets"))


def assembly_component_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listed kit with its BOM and the stock of base part, components and substitutes."""
    return _plan(spark, source_dir).assembly_component_stock


def assembly_slot_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kits each component slot allows, one row per kit and slot."""
    p = _plan(spark, source_dir)
    return A.assembly_slot_capacity(p.assembly_component_stock, p.rules)


def assembly_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost and buildable quantity of every listed kit."""
    return _plan(spark, source_dir).assembly_availability


def stacked_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stocked catalogue parts and buildable kits in one table, before rules."""
    return _plan(spark, source_dir).stacked


def sellable_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts and kits with their quantity after de-stock and cap rules."""
    return _plan(spark, source_dir).sellable


def single_unit_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings eligible for the feed: one part sold as one unit."""
    return L.single_unit_listings(as_sources(source_dir).read(spark, "listing_sets"))


def listing_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sellable row each eligible listing matches, before the pick."""
    return _plan(spark, source_dir).candidates


def limiting_component(spark: SparkSession, source_dir: str) -> DataFrame:
    """What limits how many of each kit can be built."""
    p = _plan(spark, source_dir)
    return A.limiting_component(p.assembly_component_stock, p.rules)


def sorted_sellable_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellable stock in part order for people to read (a global sort, on request only)."""
    s = _plan(spark, source_dir).sellable
    return s.orderBy(ci("part"), F.col("part"), "qty", "origin", F.col("cost").asc_nulls_first())


def feed_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 1,000 feed rows by listing id (null first), to look at before sending."""
    feed = _plan(spark, source_dir).feed
    return feed.orderBy(F.col("listing_id").asc_nulls_first()).limit(1000)


# Audits of rules and matches ----------------------------------------------



def missing_cost_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellable parts and kits whose cost is missing or below one."""
    return AU.missing_cost_audit(_plan(spark, source_dir).sellable)


def watchlist_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellable rows of watched part families, in part order."""
    p = _plan(spark, source_dir)
    return AU.watchlist_audit(p.sellable, p.rules)


def destocked_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base parts withheld by de-stock rules, with the quantity they would have offered."""
    p = _plan(spark, source_dir)
    return AU.destocked_parts(p.stacked, p.rules)


def capped_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts and kits whose quantity a cap rule lowered."""
    p = _plan(spark, source_dir)
    return AU.capped_parts(p.stacked, p.rules)


def blocked_assemblies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kits held out by block rules, with their unblocked quantity."""
    return AU.blocked_assemblies(_plan(spark, source_dir).assembly_capacity)


def unmatched_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Single-unit listings sent with quantity 0 because nothing matches their key."""
    p = _plan(spark, source_dir)
    return AU.unmatched_listings(p.listing_stock, p.inputs.listings)


def rejected_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings the feed never sends, with the reason."""
    return L.rejected_listings(as_sources(source_dir).read(spark, "listing_sets"))


def unlisted_stocked_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue parts with sellable stock that no single-unit listing offers."""
    p = _plan(spark, source_dir)
    return AU.unlisted_stocked_parts(p.sellable, p.eligible, p.rules.listing_suffix)


def feed_summary_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed totals per product line."""
    p = _plan(spark, source_dir)
    return AU.feed_summary_by_product_line(p.feed, p.eligible)


def listing_key_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listing key split into part and unit-count tokens."""
    return TK.listing_key_tokens(as_sources(source_dir).read(spark, "listing_sets"))


def bundle_listing_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity bundle and multi-pack listings could offer from sellable stock."""
    p = _plan(spark, source_dir)
    others = p.inputs.listings.where(
        F.col("listing_key").isNotNull() & ~L.is_single_unit(F.col("listing_key"), p.rules.listing_suffix)
    )
    return AU.bundle_listing_availability(TK.listing_key_tokens(others), p.sellable, p.rules)


# Stock, catalogue and BOM reports -----------------------------------------

def _stock(spark, source_dir):
    return as_sources(source_dir).read(spark, "stock_levels")


def _products(spark, source_dir):
    return as_sources(source_dir).read(spark, "product_details")


def _boms(spark, source_dir):
    return as_sources(source_dir).read(spark, "kit_boms")


def orphan_stock_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active stock under names the catalogue does not know."""
    return R.orphan_stock_items(_stock(spark, source_dir), _products(spark, source_dir))


def duplicate_stock_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock records delivered more than once, identical in every column."""
    return R.duplicate_stock_rows(_stock(spark, source_dir))


def bom_missing_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """BOM components and substitutes that the catalogue lacks."""
    return R.bom_missing_components(_boms(spark, source_dir), _products(spark, source_dir))


def negative_stock_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose active records show negative quantities."""
    return R.negative_stock_report(_stock(spark, source_dir))


def stock_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock overview per warehouse location."""
    return R.stock_by_location(_stock(spark, source_dir))


def stock_totals_per_part(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stocked item: records, locations, smallest, largest and total quantity."""
    return S.stock_totals_per_part(S.active_inventory(_stock(spark, source_dir)))


def kit_component_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How widely each component and substitute is used across kit BOMs."""
    return R.kit_component_usage(_boms(spark, source_dir))


def catalogue_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue spellings the feed treats as one part."""
    return R.catalogue_name_collisions(_products(spark, source_dir))


def part_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different catalogue parts sharing a common part number."""
    return R.part_key_collisions(_products(spark, source_dir))


def late_stock_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock records read more than a day after they changed."""
    return R.late_stock_rows(_stock(spark, source_dir))


def conform_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock in the stored widths and 32-bit quantities of the old tables."""
    return R.conform_stock_levels(_stock(spark, source_dir))


# Kit programme reports ------------------------------------------------------



def component_shortage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components that cap the most kits, with their stock."""
    p = _plan(spark, source_dir)
    lim = A.limiting_component(p.assembly_component_stock, p.rules)
    return K.component_shortage_report(lim, p.catalogue_stock)


def oversell_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per base part, how far the kits offered from it exceed its stock."""
    p = _plan(spark, source_dir)
    return K.oversell_exposure(p.assembly_availability, p.catalogue_stock)


def component_demand_for_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component units needed to build every offered kit quantity, against component stock."""
    p = _plan(spark, source_dir)
    return K.component_demand_for_feed(p.assembly_capacity, p.catalogue_stock)


# Feed variants ---------------------------------------------------------------

# Stock fetched before this instant forms the earlier feed of a delta or merge.
DEFAULT_CUTOFF = "2026-12-31T00:00:00Z"


def _before(stock: DataFrame, cutoff: str) -> DataFrame:
    return stock.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp"))


def channel_feed_location_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed with each name's stock added up over all its active records."""
    return _plan(spark, source_dir, policy="sum").feed


def channel_feed_full_destock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed with every BIL base part of the 46- and 47- families de-stocked."""
    src = as_sources(source_dir)
    rules = Rules.from_table(src.read(spark, "feed_rules")).with_full_destock()
    return _plan(spark, src, rules=rules).feed


def _ingested(spark: SparkSession, parsed: EX.Parsed, columns, name: str, target: str | None) -> DataFrame:
    """Publish parsed rows and quarantined lines as the tables ``rows`` and ``quarantine``; the rows read back."""
    target = (target or new_run_folder(spark, name)).rstrip("/")
    publish_snapshot(parsed.quarantine, f"{target}/quarantine", EX.QUARANTINE)
    publish_snapshot(parsed.rows, f"{target}/rows", EX.row_schema(columns))
    return read_snapshot(spark, f"{target}/rows", EX.row_schema(columns))


def stock_export_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Typed rows of the stock CSV exports.

    They are published as the table ``rows`` under ``target``, and malformed lines with a
    reason as ``quarantine``.
    """
    parsed = EX.stock_export_ingest(as_sources(source_dir).read(spark, "stock_export_lines"))
    return _ingested(spark, parsed, EX.STOCK_EXPORT_COLUMNS, "stock_export_ingest", target)


def stock_export_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined lines of the stock CSV exports, with the reason."""
    return EX.stock_export_ingest(as_sources(source_dir).read(spark, "stock_export_lines")).quarantine


def bom_export_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Typed kit BOM rows of the BOM CSV exports, published like ``stock_export_ingest``."""
    parsed = EX.bom_export_ingest(as_sources(source_dir).read(spark, "bom_export_lines"))
    return _ingested(spark, parsed, EX.BOM_EXPORT_COLUMNS, "bom_export_ingest", target)


def bom_export_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined lines of the BOM CSV exports, with the reason."""
    return EX.bom_export_ingest(as_sources(source_dir).read(spark, "bom_export_lines")).quarantine


def channel_feed_from_stock_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed computed from the office stock CSV exports instead of the live stock table."""
    src = as_sources(source_dir)
    rows = EX.stock_export_ingest(src.read(spark, "stock_export_lines")).rows
    return _plan(spark, src, active=EX.export_as_active(rows)).feed


def stock_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of every stock record key."""
    return ST.latest_versions(_stock(spark, source_dir))


def channel_feed_latest_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed from the current version of each stock record instead of every raw row."""
    latest = ST.latest_versions(_stock(spark, source_dir))
    return _plan(spark, source_dir, active=S.active_inventory(latest)).feed


def feed_delta_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """Listings whose part or qty differ between two feeds, or that are in one only."""
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, F.col("o.listing_id").eqNullSafe(F.col("n.listing_id")), "full_outer").select(
        F.coalesce("o.listing_id", "n.listing_id").alias("listing_id"),
        F.col("o.part").alias("old_part"), F.col("o.qty").alias("old_qty"),
        F.col("n.part").alias("new_part"), F.col("n.qty").alias("new_qty"),
        F.col("o.escrow_qty").isNotNull().alias("_in_old"),
        F.col("n.escrow_qty").isNotNull().alias("_in_new"),
    )
    changed = (
        (F.col("_in_old") != F.col("_in_new"))
        | ~F.col("old_part").eqNullSafe(F.col("new_part"))
        | ~F.col("old_qty").eqNullSafe(F.col("new_qty"))
    )
    return j.where(changed).drop("_in_old", "_in_new")


def feed_delta(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Listings whose sent quantity changed between the feed at a stock cutoff and on all stock."""
    src = as_sources(source_dir)
    rules = Rules.from_table(src.read(spark, "feed_rules"))
    new = _plan(spark, src, rules=rules)
    old = _plan(spark, src, rules=rules, active=S.active_inventory(_before(_stock(spark, src), cutoff)),
                classes=new.classes)
    return feed_delta_between(old.feed, new.feed)


def merge_feed_table(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF,
                     target: str | None = None) -> DataFrame:
    """Upsert the feed at the cutoff and then the feed on all stock into a feed table keyed by listing id."""
    src = as_sources(source_dir)
    rules = Rules.from_table(src.read(spark, "feed_rules"))
    target = target or new_run_folder(spark, "merge_feed_table")
    new = _plan(spark, src, rules=rules)
    old = _plan(spark, src, rules=rules, active=S.active_inventory(_before(_stock(spark, src), cutoff)),
                classes=new.classes)
    merge_into_snapshot(spark, old.feed, target, ["listing_id"], FEED)
    merge_into_snapshot(spark, new.feed, target, ["listing_id"], FEED)
    return read_snapshot(spark, target, FEED)


def publish_feed_snapshot(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Replace the published feed folder with the current feed and return what it now holds."""
    target = target or f"{output_root(spark)}/published_feed"
    feed = _plan(spark, source_dir).feed
    publish_snapshot(feed, target, FEED)
    return read_snapshot(spark, target, FEED)


def merge_stock_state(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF,
                      target: str | None = None) -> DataFrame:
    """Merge the stock dump before the cutoff and then the rest into a record-keyed state table."""
    stock = _stock(spark, source_dir)
    target = target or new_run_folder(spark, "stock_state")
    for part in (_before(stock, cutoff), stock.where(~(F.col("fetched_at") < F.lit(cutoff).cast("timestamp")))):
        current = read_snapshot(spark, target, STOCK_LEVELS)
        publish_snapshot(ST.merge_versions(current, part), target, STOCK_LEVELS)
    return read_snapshot(spark, target, STOCK_LEVELS)


# Reconciliation and monitoring -----------------------------------------------

def reconcile_export_with_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """Office stock exports against live inventory per item and location."""
    src = as_sources(source_dir)
    rows = EX.stock_export_ingest(src.read(spark, "stock_export_lines")).rows
    return RC.reconcile_export_with_live(S.active_inventory(src.read(spark, "stock_levels")), rows)


def bom_revision_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the BOM export revision adds, removes or changes per base part."""
    src = as_sources(source_dir)
    new = EX.bom_export_ingest(src.read(spark, "bom_export_lines")).rows
    return RC.bom_revision_changes(src.read(spark, "kit_boms"), new)


def approx_distinct_items_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct item names per location."""
    return SK.approx_distinct_items_per_location(_stock(spark, source_dir))


def approx_quantity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of on-hand quantity per location."""
    return SK.approx_quantity_quantiles(_stock(spark, source_dir))


def heavy_hitter_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item names holding at least 1% of all stock records."""
    return SK.heavy_hitter_items(_stock(spark, source_dir))


def sample_listings_per_line(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A seeded random sample of up to 100 listings from every product line."""
    return SK.sample_per_group(as_sources(source_dir).read(spark, "listing_sets"), "product_line", 100, seed)


# Data-quality checks -----------------------------------------------------------

def _quarantined(spark: SparkSession, checked: DataFrame, name: str, condition: str, target: str | None) -> DataFrame:
    """Publish the rows for which the condition holds as quarantine and the others as clean; the checked rows."""
    checked = Scratch(spark).store(checked, name)
    target = (target or new_run_folder(spark, name)).rstrip("/")
    publish_snapshot(checked.where(condition), f"{target}/quarantine")
    publish_snapshot(checked.where(f"not ({condition})").drop("failed"), f"{target}/clean")
    return checked


def validate_stock_levels(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Live stock records that fail a check, one row per record and failed check.

    Rows with a failed check go to the table ``quarantine`` under ``target``, the others to ``clean``.
    """
    checked = V.check_stock_levels(_stock(spark, source_dir), _products(spark, source_dir))
    return V.failed_checks(_quarantined(spark, checked, "validate_stock_levels", "size(failed) > 0", target))


def validate_product_details(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Catalogue rows that fail a check, one row per row and failed check.

    Rows without a part name go to the table ``quarantine`` under ``target``, the others to ``clean``.
    """
    nameless = "arrays_overlap(failed, array('null_part', 'blank_part'))"
    checked = V.check_product_details(_products(spark, source_dir))
    return V.failed_checks(_quarantined(spark, checked, "validate_product_details", nameless, target), "part", "cost")


def validate_listing_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings that fail a check, one row per listing row and failed check."""
    checked = V.check_listing_sets(as_sources(source_dir).read(spark, "listing_sets"))
    return V.failed_checks(checked, "listing_id", "listing_key", "product_line")


def validate_kit_boms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kit BOM rows that fail a check, one row per row and failed check."""
    return V.failed_checks(V.check_kit_boms(_boms(spark, source_dir), _products(spark, source_dir)))


# Learned helpers -------------------------------------------------------------

def _orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    a = R.active_raw(_stock(spark, source_dir))
    return ML.orphan_names(a, _products(spark, source_dir))


def similar_part_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue parts whose names are close to each orphan stock name."""
    return ML.similar_part_names(_orphans(spark, source_dir), _products(spark, source_dir))


def match_orphan_stock_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue part each orphan stock name most likely means, with its stock."""
    stock, products = _stock(spark, source_dir), _products(spark, source_dir)
    stats = R.active_raw(stock).groupBy("name").agg(
        F.count("*").alias("stock_rows"), F.sum("qty").alias("total_qty")
    )
    return ML.match_orphan_stock_names(_orphans(spark, source_dir), products, stats)


def impute_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted costs of catalogue rows whose cost is missing or 0."""
    return ML.impute_product_cost(_products(spark, source_dir))


def kit_listing_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether listings without a product line are assembled kits, learned from labelled listings."""
    return ML.kit_listing_classifier(as_sources(source_dir).read(spark, "listing_sets"))


def stock_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust scores of active stock quantities that are unusual for their item and location."""
    return ML.stock_anomaly_scores(_stock(spark, source_dir))


def channel_feed_storage_faithful(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed with the old tables' text widths and 32-bit float quantities, for parity checks."""
    return storage_faithful_feed(FeedInputs.read(spark, source_dir))


def substitute_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Families of interchangeable components linked through substitute chains."""
    return GR.substitute_groups(spark, _boms(spark, source_dir))


def allocate_shared_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers scaled so that kits and loose parts sharing stock can be fulfilled together."""
    p = _plan(spark, source_dir)
    return AL.allocate_shared_components(p.assembly_capacity, p.catalogue, p.catalogue_stock, p.rules)
