"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept. Run it with ``run(spark, folder)``, where the
folder holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitfeed.llm.decontamination import drop_contaminated
from kitfeed.llm.line_dedup import remove_repeated_chunks
from kitfeed.llm.near_duplicates import drop_near_duplicates
from kitfeed.llm.packing import pack_documents
from kitfeed.llm.quality_model import fit_quality, score_quality
from kitfeed.llm.queries import table, tokenizer_file
from kitfeed.sources.scratch import Scratch

LEAST_SCORE = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose learned quality score is high enough."""
    model = fit_quality(docs, table(spark, folder, "labels"))
    return score_quality(docs, model, "_score").where(F.col("_score") >= LEAST_SCORE).drop("_score")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines seen before; those of which nothing is left go."""
    left = remove_repeated_chunks(docs)
    some = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"(?U)\S")
    return left.where(some).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids with their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents. Each stage's result is stored and read back."""
    scratch, docs = Scratch(spark), table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, folder), f"stage{i}")
        if i:
            scratch.drop(f"stage{i - 1}")
    return docs
