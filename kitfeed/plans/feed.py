"""The feed as one lazy plan over the input DataFrames.

``FeedPlan`` wires the operators in order (active stock, catalogue stock,
kits, stacking, rules, listing match, pick) and exposes every stage as a
DataFrame, so reports and variants reuse exactly the stages the feed uses.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitfeed.functions import ci, leading_number
from kitfeed.operators import assemblies as A
from kitfeed.operators import listings as L
from kitfeed.operators import stock as S
from kitfeed.operators.graph import ensure_checkpoint_dir
from kitfeed.operators.reasons import quantity_reasons
from kitfeed.operators.rules import Rules
from kitfeed.sources.tables import Sources, as_sources


@dataclass
class FeedInputs:
    stock: DataFrame
    products: DataFrame
    listings: DataFrame
    boms: DataFrame
    rules: Rules

    @classmethod
    def read(cls, spark: SparkSession, sources: Sources | str, rules: Rules | None = None) -> "FeedInputs":
        src = as_sources(sources)
        if rules is None:
            rules = Rules.from_table(src.read(spark, "feed_rules"))
        return cls(
            stock=src.read(spark, "stock_levels"),
            products=src.read(spark, "product_details"),
            listings=src.read(spark, "listing_sets"),
            boms=src.read(spark, "kit_boms"),
            rules=rules,
        )


class FeedPlan:
    """All stages of the feed for one set of inputs.

    ``policy`` decides the stock figure of a name with several records:
    ``min`` (the smallest record, default) or ``sum`` (all records added).
    ``active`` may be given to feed stock from another source, such as parsed
    CSV exports or the current state of each record, and ``classes`` to reuse
    the name dictionary of a plan over a superset of the same names.
    """

    def __init__(self, inputs: FeedInputs, policy: str = "min", active: DataFrame | None = None,
                 classes: DataFrame | None = None):
        self.inputs = inputs
        self.rules = inputs.rules
        self.policy = policy
        self._active = active
        self._classes = classes

    @cached_property
    def active(self) -> DataFrame:
        if self._active is not None:
            return self._active
        return S.active_inventory(self.inputs.stock)

    @cached_property
    def kept(self) -> DataFrame:
        return S.kept_products(self.inputs.products, self.rules)

    @cached_property
    def assembly_parts(self) -> DataFrame:
        return A.distinct_assembly_parts(self.inputs.listings, self.rules)

    @cached_property
    def classes(self) -> DataFrame:
        """(name, rep) for every spelling the feed compares ignoring case and accents.

        A dictionary built for another plan over the same tables may be passed
        in; it only needs to hold every spelling this plan compares.
        """
        if self._classes is not None:
            return self._classes
        suffix = self.rules.listing_suffix
        boms = self.inputs.boms
        classes = S.name_classes(
            self.active.select("item"),
            self.kept.select("part"),
            self.assembly_parts.select("base_part"),
            *[boms.select(c) for c in ("base_part",) + tuple(
                n for _, c, _, b, _ in A.SLOTS for n in (c, b) if n)],
            self.eligible.select("listing_key"),
            self.kept.select(F.concat(F.trim("part"), F.lit(suffix))),
            self.assembly_parts.select(F.concat(F.trim("part"), F.lit(suffix))),
        )
        # Every later stage joins on this dictionary; storing it once keeps the
        # plans short and lets a lost executor recompute from the stored copy.
        ensure_checkpoint_dir(classes.sparkSession)
        return classes.checkpoint()

    @cached_property
    def figures(self) -> DataFrame:
        """(rep, qty): stock figure per class of item names."""
        return S.class_stock(self.active, self.classes, self.policy)

    @cached_property
    def kept_stock(self) -> DataFrame:
        """(rep, qty): stock(x) per kept catalogue class."""
        return S.kept_class_stock(self.kept, self.classes, self.figures)

    @cached_property
    def stock_lookup(self) -> DataFrame:
        """(name, qty): stock(x) per exact spelling in a kept catalogue class.

        Seven joins read it (the catalogue rows and six kit figures), so it is
        stored once instead of re-deriving it from the stock records each time.
        """
        return S.stock_lookup(self.classes, self.kept_stock).checkpoint()

    @cached_property
    def catalogue_stock(self) -> DataFrame:
        """(key, qty) with a collated key, for reports that group names under the collation."""
        return self.kept_stock.select(ci("rep").alias("key"), "qty")

    @cached_property
    def catalogue(self) -> DataFrame:
        look = self.stock_lookup.withColumnRenamed("name", "part")
        rows = self.kept.join(look, "part", "left").withColumn("qty", F.coalesce("qty", F.lit(0.0)))
        return rows.withColumn("cost_value", leading_number("cost"))

    @cached_property
    def assembly_component_stock(self) -> DataFrame:
        asm = A.attach_bom(self.assembly_parts, self.inputs.boms, self.classes)
        out = A.component_stock(asm, lookup=self.stock_lookup)
        return out.withColumn("kit_cost", F.coalesce("kit_cost", F.lit(0.0))).select(*A.ACS_COLUMNS)

    @cached_property
    def assembly_capacity(self) -> DataFrame:
        return A.with_capacity(self.assembly_component_stock, self.rules)

    @cached_property
    def assembly_availability(self) -> DataFrame:
        return A.assembly_availability(self.assembly_component_stock, self.rules)

    @cached_property
    def stacked(self) -> DataFrame:
        return L.stacked_stock(self.catalogue, self.assembly_availability)

    @cached_property
    def sellable(self) -> DataFrame:
        return L.sellable_stock(self.stacked, self.rules)

    @cached_property
    def eligible(self) -> DataFrame:
        return L.single_unit_listings(self.inputs.listings, self.rules)

    @cached_property
    def picks(self) -> DataFrame:
        """The listing stock table with the origin of each picked row."""
        return L.pick_per_listing(self.eligible, self.sellable, self.rules, self.classes)

    @cached_property
    def listing_stock(self) -> DataFrame:
        return self.picks.drop("origin")

    @cached_property
    def quantity_reasons(self) -> DataFrame:
        """The reason for the quantity of every sellable part and kit."""
        parts = self.catalogue.select("part", "qty", F.trim("part").alias("name")).distinct()
        known = S.match_names(parts, "name", self.active, "item").select("name", F.lit(True).alias("has_record")).distinct()
        parts = parts.join(known, "name", "left").withColumn("has_record", F.coalesce("has_record", F.lit(False)))
        limits = A.limiting_component(self.assembly_component_stock, self.rules)
        return quantity_reasons(parts, limits, self.rules)

    @cached_property
    def feed(self) -> DataFrame:
        return L.channel_feed(self.listing_stock)

    @cached_property
    def candidates(self) -> DataFrame:
        return L.listing_candidates(self.eligible, self.sellable, self.rules, self.classes)
