"""Business rules of the feed as data.

The rules come from the ``feed_rules`` table (kinds ``destock``, ``cap``,
``block`` and ``watch``) and compile to Column expressions. The fixed parts of
the job (legacy prefix, assembly terms, the 999 ceiling, the listing suffix)
are fields with defaults, so a caller can change them without editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import contains_any, starts_with_ci

# The rule set the job shipped with: de-stock markers, cap markers (each
# capped at 4), the block placeholder and the watchlist.
DEFAULT_DESTOCK = ("46-206084", "46-241627", "47-255074", "47-234413", "47-253179")
DEFAULT_CAPS = (
    ("46-206084_cc", 4.0), ("46-241627_cc", 4.0), ("47-255074_cc", 4.0),
    ("47-234413_cc", 4.0), ("47-253179_cc", 4.0),
)
DEFAULT_BLOCK = ("999999999",)
DEFAULT_WATCH = ("46-241627", "46-206084")
# Marker families de-stocked in full by the stricter rule variant.
FULL_DESTOCK_FAMILIES = ("46-", "47-")


@dataclass(frozen=True)
class Rules:
    """All constants and markers of the feed.

    Markers are (rule_id, marker) pairs and caps (rule_id, marker, cap); the
    lowest rule_id wins where several match.
    """

    destock: tuple[tuple[int, str], ...] = tuple(enumerate(DEFAULT_DESTOCK, 1))
    caps: tuple[tuple[int, str, float], ...] = tuple(
        (i, m, c) for i, (m, c) in enumerate(DEFAULT_CAPS, len(DEFAULT_DESTOCK) + 1)
    )
    block: tuple[tuple[int, str], ...] = tuple(
        enumerate(DEFAULT_BLOCK, len(DEFAULT_DESTOCK) + len(DEFAULT_CAPS) + 1)
    )
    watch: tuple[tuple[int, str], ...] = tuple(
        enumerate(DEFAULT_WATCH, len(DEFAULT_DESTOCK) + len(DEFAULT_CAPS) + len(DEFAULT_BLOCK) + 1)
    )
    legacy_prefix: str = "BIL"
    legacy_marker: str = "cc"
    assembly_terms: tuple[str, ...] = ("assem", "6112")
    assembly_part_markers: tuple[str, ...] = ("46-", "47-")
    separator: str = "_"
    unlimited: float = 999.0
    destock_prefix: str = "BIL"
    destock_unless: str = "cc"
    listing_suffix: str = ".1"

    @classmethod
    def from_table(cls, rules: DataFrame, **overrides) -> "Rules":
        """Rules from a feed_rules DataFrame (rule_id, kind, marker, cap), a small table of settings."""
        rows = rules.select("rule_id", "kind", "marker", "cap").collect()
        rows = sorted((r for r in rows if r.marker is not None and r.kind is not None),
                      key=lambda r: r.rule_id)
        kinds: dict[str, list] = {"destock": [], "cap": [], "block": [], "watch": []}
        for r in rows:
            k = r.kind.strip().lower()
            if k == "cap":
                if r.cap is None:
                    raise ValueError(f"rule {r.rule_id} is a cap rule without a cap")
                kinds[k].append((r.rule_id, r.marker, float(r.cap)))
            elif k in kinds:
                kinds[k].append((r.rule_id, r.marker))
        return cls(
            destock=tuple(kinds["destock"]), caps=tuple(kinds["cap"]),
            block=tuple(kinds["block"]), watch=tuple(kinds["watch"]), **overrides,
        )

    def with_full_destock(self) -> "Rules":
        """The stricter variant: every base part of the 46- and 47- families is de-stocked."""
        return replace(self, destock=tuple((0, m) for m in FULL_DESTOCK_FAMILIES))

    # Compiled predicates -------------------------------------------------

    def is_legacy(self, part: Column) -> Column:
        return starts_with_ci(part, self.legacy_prefix) & F.lower(part).contains(self.legacy_marker.lower())

    def is_assembly_line(self, product_line: Column) -> Column:
        out = F.lit(True)
        for t in self.assembly_terms:
            out = out & F.lower(product_line).contains(t.lower())
        return out

    def is_assembly_part(self, part: Column) -> Column:
        return part.isNotNull() & (part != "") & contains_any(part, self.assembly_part_markers)

    def is_destocked(self, part: Column) -> Column:
        return (
            starts_with_ci(part, self.destock_prefix)
            & ~F.lower(part).contains(self.destock_unless.lower())
            & contains_any(part, [m for _, m in self.destock])
        )

    def is_blocked(self, part: Column) -> Column:
        return contains_any(part, [m for _, m in self.block])

    def is_watched(self, part: Column) -> Column:
        return contains_any(part, [m for _, m in self.watch])

    def first_match(self, part: Column, markers, value) -> Column:
        """value(entry) of the first entry whose marker the part contains, else null."""
        low = F.lower(part)
        out = None
        for entry in markers:
            cond = low.contains(entry[1].lower())
            out = F.when(cond, value(entry)) if out is None else out.when(cond, value(entry))
        return F.lit(None) if out is None else out

    def destock_rule_id(self, part: Column) -> Column:
        return self.first_match(part, self.destock, lambda e: F.lit(e[0]).cast("bigint"))

    def cap_rule_id(self, part: Column) -> Column:
        return self.first_match(part, self.caps, lambda e: F.lit(e[0]).cast("bigint"))

    def cap_value(self, part: Column) -> Column:
        return self.first_match(part, self.caps, lambda e: F.lit(e[2]).cast("double"))

    def block_rule_id(self, part: Column) -> Column:
        return self.first_match(part, self.block, lambda e: F.lit(e[0]).cast("bigint"))

    def sellable_qty(self, part: Column, qty: Column) -> Column:
        """De-stocked parts offer 0; otherwise the first cap limits the quantity."""
        cap = self.cap_value(part)
        return F.when(self.is_destocked(part), F.lit(0.0)).when(
            cap.isNotNull(), F.least(cap, qty)
        ).otherwise(qty)
