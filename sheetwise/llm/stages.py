"""Filtering and rewriting steps over a table of documents.

Every step takes (spark, docs, folder), where ``docs`` has doc_id, text, lang,
source and n_chars, and ``folder`` holds the labels and the benchmark.  All but
the last return the same columns, so they can follow one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm import decontamination, personal_data, quality, simhash, tokenization
from sheetwise.llm.labelled import in_fold
from sheetwise.llm.queries import HELD_OUT_FOLDS, LEAST_QUALITY, read_vocabulary

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are good enough on the whole."""
    labels = _table(spark, folder, "labels").where(~in_fold(HELD_OUT_FOLDS, 0))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels), keep=list(COLUMNS))
    return scored.where(F.col("score") >= LEAST_QUALITY).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set that near-duplicate links connect, that of the smallest id."""
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.find_leaks(docs, _table(spark, folder, "benchmark"), keep=list(COLUMNS))
    return found.where("n_hit = 0").select(*COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date."""
    clean = personal_data.redact_personal_data(docs.select(*COLUMNS))
    return (clean.withColumn("text", F.col("redacted"))
            .withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .select(*COLUMNS))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' SentencePiece ids, with what is known of each besides its text."""
    return tokenization.encode(docs, read_vocabulary(), keep=[c for c in COLUMNS if c != "text"])
