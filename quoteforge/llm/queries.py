"""Each operator applied to the whole of its table in a store folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteforge.llm import collocations, decontaminate, language_id, licenses, packing, quality_classifier, quality_rules, simhash, substring_dedup, suffix_tree_lm, token_counts


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _held_out(folds: int, fold: int = 1) -> Column:
    """True for one fold of the documents, chosen by the CRC-32 of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def substring_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when passages that occur earlier are cut."""
    return substring_dedup.repeat_report(_documents(spark, folder), window=20)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Suffix-tree and word-frequency scores of all documents, learned from four fifths of them."""
    docs = _documents(spark, folder)
    scores = suffix_tree_lm.score_documents(docs, docs.filter(~_held_out(5)))
    return scores.select("doc_id", _held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measured properties of each document and whether the weighed rules keep it."""
    return quality_rules.quality_report(_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_documents(spark, folder), shingle=3, max_bits=3)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of them."""
    docs = _documents(spark, folder)
    predicted = language_id.predict(docs, language_id.train(docs.filter(~_held_out(3))))
    return predicted.select("doc_id", _held_out(3).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontaminate.leak_report(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack(_documents(spark, folder), capacity=2048)


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in each line of all documents."""
    return token_counts.count_by_line(_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(_documents(spark, folder))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(_documents(spark, folder), least=30, top=2000)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from four fifths of the labels."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~_held_out(5, 0))
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels), threshold=0.3)
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")
