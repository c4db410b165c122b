"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a table written to
shared storage, and all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteforge.llm import decontaminate, packing, quality_rules, simhash, substring_dedup
from quoteforge.llm.tables import stored


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` of their new texts."""
    return docs.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    return _counted(substring_dedup.cut_repeats(docs, window=20))


def cut_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _counted(decontaminate.remove_leaks(docs, items, window=10))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, capacity=2048)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("substring duplicates", cut_repeats),
    ("benchmark leaks", cut_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
