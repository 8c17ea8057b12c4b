"""Queries over the document tables of a folder, one per operator.

Each takes the session and the folder that holds ``<name>.parquet`` tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitfeed.llm import decontamination as DC
from kitfeed.llm import host_rules as HR
from kitfeed.llm import html_text as HT
from kitfeed.llm import language_model as LM
from kitfeed.llm import line_dedup as LD
from kitfeed.llm import near_duplicates as ND
from kitfeed.llm import packing as PK
from kitfeed.llm import periodic_runs as PR
from kitfeed.llm import quality_model as QM
from kitfeed.llm import ranked_search as RS
from kitfeed.llm import secret_scan as SC
from kitfeed.llm import token_shards as TS
from kitfeed.sources.scratch import Scratch

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The folder's table. Rows go to Python in batches of 4 MB, so that texts don't fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    cut = PK.cut_documents(table(spark, folder, "documents"), tokenizer_file())
    pieces = Scratch(spark).store(cut.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), "pieces")
    return PK.place_pieces(pieces)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality score of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = QM.score_quality(docs, QM.fit_quality(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", QM.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates on four-word shingles, and whether it stays."""
    groups = ND.near_duplicates(table(spark, folder, "documents"), n=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def host_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it and its source pass the quality rules."""
    found = HR.apply_host_rules(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = DC.find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The places of secrets in every document, with counts and a digest of the basic kinds."""
    found = SC.scan_secrets(table(spark, folder, "documents"))
    base = [r.kind for r in SC.BASE_RULES]
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in base]
    digest = F.sha2(SC.spans_text(F.filter("spans", lambda s: s["kind"].isin(base))).cast("binary"), 256)
    return found.select("doc_id", *count, digest.alias("base_sha256"), SC.spans_text(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return HT.extract_text(table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return LD.remove_repeated_chunks(table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in training order, in shards of fixed-size records."""
    return TS.token_shards(table(spark, folder, "documents"), tokenizer_file())


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the text of every benchmark item."""
    return RS.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic runs, its longest run, and digests of all runs and of the text without repeats."""
    found = PR.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = found.withColumn("_best", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.col2")).alias("start"), F.col("_best.length").alias("length"),
        (-F.col("_best.col3")).alias("period"), "runs", "text")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", "n_runs", "start", "length", "period", F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = LM.predict_languages(docs, LM.fit_languages(docs))
    return found.select("doc_id", LM.held_out("doc_id").alias("held_out"), "lang_pred", "score")
