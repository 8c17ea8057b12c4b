"""Finding secrets in texts through a trigram index, in DataFrame operations only.

A regular expression with fixed text in it can only match where that text's trigrams
occur. Each rule's expression gives a Boolean query: any of its alternative strings,
each of them with all its trigrams. Postings of the queries' trigrams are intersected
to find the candidate documents of each rule, and the expression runs on those alone.
Rules without fixed text of three characters run on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.llm.host_rules import bound


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Published token formats: code hosting, chat, signed web tokens and private key files.
MORE_RULES = (
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _fixed(parsed) -> tuple[list[set[str]], bool]:
    """Sets of alternative strings that a match must hold, one set per stretch; whether that is all of it."""
    stretches, now, whole = [], {""}, True
    for op, value in parsed:
        more: set[str] | None = None
        name = str(op)
        if name == "LITERAL":
            more = {chr(value)}
        elif name == "SUBPATTERN":
            inner, exact = _fixed(value[3])
            more = inner[0] if exact else None
        elif name == "BRANCH":
            inner = [_fixed(x) for x in value[1]]
            more = set().union(*(s[0] for s, _ in inner)) if all(exact for _, exact in inner) else None
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner, exact = _fixed(value[2])
            more = inner[0] | {""} if exact and inner[0] != {""} else None
        if more is None:
            stretches.append(now)
            now, whole = {""}, False
        else:
            now = {a + b for a in now for b in more}
    return [*stretches, now], whole


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives, each a set of lower-case trigrams that must all occur; none if there is no such need."""
    stretches = _fixed(re._parser.parse(pattern))[0]
    best = max(stretches, key=lambda s: min(map(len, s)))
    if min(map(len, best)) < 3:
        return []
    return [{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted({s.lower() for s in best})]


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, _print, rules): the rules whose trigram query holds for a document."""
    queries = [(r.kind, i, t) for r in rules for i, q in enumerate(trigram_query(r.pattern)) for t in sorted(q)]
    clauses = docs.sparkSession.createDataFrame(queries, "rule string, alternative int, trigram string")
    needed = clauses.groupBy("rule", "alternative").agg(F.count("*").alias("needed"))
    trigrams = F.array(*(F.lit(t) for t in sorted({t for *_, t in queries})))
    found = bound(F.lower("text"), lambda text: F.filter(trigrams, lambda t: F.contains(text, t)))
    postings = docs.select("doc_id", F.xxhash64("text").alias("_print"), F.explode(found).alias("trigram")).distinct()
    held = postings.join(F.broadcast(clauses), "trigram").groupBy("doc_id", "_print", "rule", "alternative").agg(F.count("*").alias("held"))
    full = held.join(F.broadcast(needed), ["rule", "alternative"]).where("held = needed")
    return full.groupBy("doc_id", "_print").agg(F.collect_set("rule").alias("rules"))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches, leftmost and apart, as (start, rank, end, kind) in code points.

    The text between matches and the matches themselves give the places by their lengths.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("part"))
    span = lambda start, end: F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        spans = F.when(x["part"] >= max(rule.least, 1), F.concat(state["spans"], F.array(span(start, end)))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    walked = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), walked).otherwise(none)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(doc_id, spans): every row's matches in order of start, then of the rules.

    A null text has none. Repeated rows each give a row.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    found = candidates(docs, rules).withColumnRenamed("doc_id", "_id")
    texts = docs.withColumn("_text_print", F.xxhash64("text"))
    both = texts.join(found, texts["doc_id"].eqNullSafe(found["_id"]) & (texts["_text_print"] == found["_print"]), "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    each = [F.when(F.array_contains("rules", r.kind), s).otherwise(none) if r.kind in indexed else s
            for i, r in enumerate(rules) for s in [rule_spans(F.col("text"), r, i)]]
    return both.select("doc_id", F.sort_array(F.concat(*each)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
