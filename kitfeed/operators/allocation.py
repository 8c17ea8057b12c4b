"""Allocation of shared stock so that all offered quantities can be fulfilled together.

The feed lets every kit variant, every slot and the loose part count the
same units in full. This allocation scales offers down until they fit: each
stock item (base part, component or substitute, as a class of names equal
ignoring case and accents) is a resource; the offers using it are summed
into a demand, and when the demand exceeds the stock every offer using it is
scaled by stock / demand. An offer gets ``floor(offer * smallest scale of
the resources it uses)``, which never takes more of any resource than it
holds. A kit draws on its base part (one per kit), on each slot's component
for the kits that component allows and on the substitute for the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.operators.assemblies import SLOTS, primary_capacity
from kitfeed.operators.graph import ensure_checkpoint_dir
from kitfeed.functions import ci
from kitfeed.operators.rules import Rules
from kitfeed.operators.stock import stock_of_names


def _kit_draws(rules: Rules) -> list[tuple[str, Column]]:
    """The columns that name what a kit is built from, each with the units that its offer draws."""
    d = F.col("offer")
    draws = [("base_part", d)]
    for s, c, n, b, bn in SLOTS:
        prim = primary_capacity(F.col(f"stock_{s}"), F.col(n), rules.unlimited)
        from_primary = F.least(d, F.greatest(prim, F.lit(0.0)))
        draws.append((c, F.when(F.col(n) > 0, from_primary * F.col(n))))
        if b:
            rest = F.greatest(d - from_primary, F.lit(0.0))
            draws.append((b, F.when(F.col(bn) > 0, rest * F.col(bn))))
    return draws


def _uses(kits: DataFrame, loose: DataFrame, rules: Rules) -> DataFrame:
    """(name, units): stock units each offer would draw; a part listed more than once draws once."""
    entries = [F.struct(F.col(c).alias("name"), units.alias("units")) for c, units in _kit_draws(rules)]
    kit_uses = kits.select(F.inline(F.array(*entries)))
    loose_uses = loose.groupBy(F.col("part").alias("name")).agg(F.max("offer").alias("units"))
    return kit_uses.unionByName(loose_uses).where(F.col("name").isNotNull() & (F.col("units") > 0))


def allocate_shared_components(capacity: DataFrame, catalogue: DataFrame, cat_stock: DataFrame,
                               rules: Rules = Rules()) -> DataFrame:
    """Offered and allocated quantity of every kit and loose catalogue row."""
    ensure_checkpoint_dir(capacity.sparkSession)
    # Offers are stored once so that the demand pass and the allocation pass
    # read them instead of recomputing the feed stages twice.
    kits = capacity.withColumn(
        "offer", F.greatest(rules.sellable_qty(F.col("part"), F.col("buildable_qty")), F.lit(0.0))
    ).checkpoint()
    loose = catalogue.select("part", "qty").withColumn(
        "offer", F.greatest(rules.sellable_qty(F.col("part"), F.col("qty")), F.lit(0.0))
    ).checkpoint()
    uses = _uses(kits, loose, rules)
    per_name = uses.groupBy("name").agg(F.sum("units").alias("units"))
    stock = stock_of_names(per_name, "name", cat_stock)
    classes = per_name.join(stock, "name", "left").join(
        cat_stock.select(F.col("key").alias("_k"), F.col("qty").alias("_q")),
        ci(F.col("name")) == F.col("_k"), "left",
    )
    demand = classes.groupBy("_k").agg(F.sum("units").alias("demand"), F.max("_q").alias("avail"))
    scale = demand.select(
        "_k", F.when(F.col("demand") <= 0, F.lit(1.0)).otherwise(
            F.least(F.lit(1.0), F.greatest(F.coalesce("avail", F.lit(0.0)), F.lit(0.0)) / F.col("demand"))
        ).alias("scale")
    )
    name_scale = classes.select("name", "_k").join(scale, "_k", "left").select(
        "name", F.coalesce("scale", F.lit(0.0)).alias("scale")
    ).checkpoint()

    def attach(df: DataFrame, cols) -> DataFrame:
        for i, c in enumerate(cols):
            look = name_scale.select(F.col("name").alias(c), F.col("scale").alias(f"_s{i}"))
            df = df.join(look, c, "left")
        return df

    draws = _kit_draws(rules)
    kit_cols = [c for c, _ in draws]
    k = attach(kits, kit_cols)
    for i, (_, units) in enumerate(draws):
        k = k.withColumn(f"_s{i}", F.when(units > 0, F.coalesce(f"_s{i}", F.lit(1.0))).otherwise(F.lit(1.0)))
    smallest = F.least(F.lit(1.0), *[F.col(f"_s{i}") for i in range(len(kit_cols))])
    limiting = reduce(lambda acc, i: acc.when((F.col(f"_s{i}") == smallest) & (smallest < 1), F.col(kit_cols[i])),
                      range(1, len(kit_cols)),
                      F.when((F.col("_s0") == smallest) & (smallest < 1), F.col(kit_cols[0])))
    kits_out = k.select(
        F.trim("part").alias("part"), F.lit("assembly").alias("origin"), F.col("offer").alias("offered_qty"),
        F.floor(F.col("offer") * smallest).cast("double").alias("allocated_qty"),
        limiting.alias("limiting_resource"),
    )
    lz = attach(loose, ["part"])
    ls = F.least(F.lit(1.0), F.coalesce("_s0", F.lit(1.0)))
    loose_out = lz.select(
        F.trim("part").alias("part"), F.lit("catalogue").alias("origin"), F.col("offer").alias("offered_qty"),
        F.floor(F.col("offer") * ls).cast("double").alias("allocated_qty"),
        F.when(ls < 1, F.col("part")).alias("limiting_resource"),
    )
    return kits_out.unionByName(loose_out)
