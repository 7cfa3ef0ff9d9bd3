"""The operators with production settings over a folder of tables.

Every function takes a session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet tables, reads
whole tables and returns one result row for each input row (``search``: for
each answer).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm import (decontamination, language_model, licences, neighbours, personal_data, quality, sharding, simhash,
                           tokenization, toxicity, warc, whitening)
from sheetwise.llm.labelled import in_fold
from sheetwise.session import run_folder

#: Labels of one in this many documents are kept from training.
HELD_OUT_FOLDS = 5
SHARDS = 40


#: The vocabulary in the folder that the environment variable TOKENIZER_DIR names.
VOCABULARY = "piece_bpe_32k.model"


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents on 40 shards of near-equal bytes, equal texts together, numbered within each."""
    docs = _table(spark, folder, "documents").withColumn("text_crc32", F.crc32("text"))
    shards = sharding.assign_shards(docs, SHARDS).select("doc_id", "size", "text_crc32", "shard")
    return sharding.number_rows(shards, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id that near-duplicate links lead to."""
    rows = simhash.near_duplicates(_table(spark, folder, "documents"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    rows = decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                                      keep=["doc_id"])
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"), "items")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its toxic spans, learned from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~in_fold(HELD_OUT_FOLDS, 0)))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", in_fold(HELD_OUT_FOLDS, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


#: Documents below this quality are predicted, and filtered, as bad.
LEAST_QUALITY = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(~in_fold(HELD_OUT_FOLDS, 0)))
    return quality.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", in_fold(HELD_OUT_FOLDS, 0).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"), "bad_lines")


#: Kinds that are counted and digested; the others are listed in the spans only.
COUNTED = ("email", "ip", "card", "phone")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and bounds of the personal data in every document."""
    rows = personal_data.find_personal_data(_table(spark, folder, "documents"), keep=["doc_id"])

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return rows.select(
        "doc_id", *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in COUNTED),
        F.sha2(listed(of(*COUNTED)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text again."""
    model = read_vocabulary(vocabulary)
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key"))
    rows = tokenization.decode(tokenization.encode(docs, model, keep=["doc_id", "_key"]), model)
    return rows.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), "tokens",
                       (F.xxhash64("decoded") == F.col("_key")).alias("lossless"))


#: Documents of this remainder of seven aren't learned from when texts are scored.
SCORED_FOLDS, SCORED_FOLD = 7, 2


def document_likelihood(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The log10 probability of every document under subword pieces and under plain word counts."""
    held_out = in_fold(SCORED_FOLDS, SCORED_FOLD)
    rows = language_model.score_documents(_table(spark, folder, "documents"), read_vocabulary(vocabulary), ~held_out,
                                          keep=["doc_id"])
    return rows.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Vectors whose id this divides are searched for, each for so many others.
QUERY_STEP, NEIGHBOURS = 50, 5


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    rows = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    index = neighbours.build_index(rows, copies=NEIGHBOURS + 1)
    return neighbours.search(index, rows.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a record of a WARC archive in which equal payloads are stored once."""
    path = run_folder(spark, "archives")
    warc.write_archive(warc.resolve_revisits(warc.page_records(_table(spark, folder, "pages"))), path)
    return warc.record_payloads(warc.read_archive(spark, path)).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences every document names or carries, and where the names stand."""
    rows = licences.find_licences(_table(spark, folder, "documents"), keep=["doc_id"])
    names = F.filter("licences", lambda m: m["template"] < len(licences.NAMES))

    def labels(matches):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))))

    starts = F.transform(names, lambda m: m["start"].cast("bigint"))
    return rows.select(
        "doc_id", "n_words", F.size(names).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(names).alias("base_labels"), labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda m: m["share"])), F.lit(0.0)).alias("score"))


#: Steps for each unit of a vector's entries, and the number that stands for 0.
STEPS, ZERO = 64, 1_000_000
COMPONENTS = 16


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 16 directions of largest variance, each scaled to variance 1."""
    rows = whitening.fixed_point(_table(spark, folder, "embeddings").select("vec_id", "embedding"), STEPS, ZERO)
    return (whitening.whiten(rows, COMPONENTS, keep=["vec_id"])
            .withColumn("deviation", F.col("deviation").try_cast("bigint")))
