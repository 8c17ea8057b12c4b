"""Text quality rules with a verdict on whole hosts, in DataFrame operations only.

Each text is measured and tested against simple rules. A host that mostly yields
failing texts is then dropped as a whole. Hosts with few texts say little, so a host's
failure rate is shrunk towards that of all hosts: the rates' mean and spread give a
beta prior, to which the host's own texts are added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.sources.scratch import Scratch

SPACE = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Each rule is true for a text that fails it.
RULES = {
    "few_words": "n_words < 10",
    "repeats": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
BASE = ("few_words", "repeats")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, n: int) -> Column:
    """Number of words inside ``n``-word windows that occur at least twice among the words.

    Windows compare by 64-bit hash. Only texts with a repeated hash are searched for places.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bound(placed, lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])),
            lambda x: F.sequence(x["i"], x["i"] + (n - 1)))))))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n))))
    found = bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > n, found).otherwise(0)


def measure_texts(docs: DataFrame, host: str) -> DataFrame:
    """doc_id, host and the counts that the rules use, from whole texts; a null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    words = F.filter(F.split(text, GAP, -1), lambda w: w != "")
    long = lambda c, name: c.cast("long").alias(name)
    return docs.select(
        "doc_id", F.col(host).cast("string").alias("host"),
        bound(words, lambda w: F.struct(long(F.size(w), "n_words"), long(repeated_words(w, WINDOW), "n_repeat_words"))).alias("_words"),
        bound(lines, lambda x: F.struct(long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines"))).alias("_lines"),
        long(F.length(F.translate(text, SPACE, "")), "word_chars"),
        long(F.length(text) - F.length(F.translate(text, SYMBOLS, "")), "n_symbols"),
    ).select("doc_id", "host", "_words.*", "_lines.*", "word_chars", "n_symbols")


def host_rates(tested: DataFrame) -> DataFrame:
    """(host, texts, rate_<rule>): each host's failure rates, shrunk to those of all hosts."""
    hosts = tested.groupBy("host").agg(F.count("*").alias("texts"), *(F.avg(F.col(r).cast("double")).alias(r) for r in RULES))
    spread = hosts.agg(*(F.struct(F.avg(r).alias("mean"), F.var_pop(r).alias("var")).alias(r) for r in RULES)).first()
    out = ["host", "texts"]
    for rule in RULES:
        mean, var = spread[rule]["mean"] or 0.0, spread[rule]["var"] or 0.0
        weight = min(max(mean * (1 - mean) / var - 1, 1.0), 1000.0) if var else 1000.0
        out.append(((F.col(rule) * F.col("texts") + mean * weight) / (F.col("texts") + weight)).alias(f"rate_{rule}"))
    return hosts.select(*out)


def apply_host_rules(docs: DataFrame, host: str = "source", most: float = 0.5) -> DataFrame:
    """Every row's counts, ``base_failed``, its host's rates and ``kept``.

    A text is kept unless it fails a base rule itself or its host's shrunk rate for any
    rule is above ``most``. Texts without a host are judged as one more host. Repeated
    rows each count and each give a row.
    """
    scratch = Scratch(docs.sparkSession)
    tested = measure_texts(docs, host).withColumns({name: F.expr(rule) for name, rule in RULES.items()})
    tested = scratch.store(tested, "tested")
    rates = scratch.store(host_rates(tested).withColumnRenamed("host", "_host"), "rates")
    joined = tested.join(rates, tested["host"].eqNullSafe(rates["_host"]), "left").drop("_host")
    failed = F.greatest(*(F.col(r) for r in BASE))
    bad_host = F.greatest(*(F.col(f"rate_{r}") for r in RULES)) > most
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & ~bad_host)
