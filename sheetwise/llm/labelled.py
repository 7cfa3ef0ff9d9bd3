"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int, doc_id: str = "doc_id"):
    """Whether a row belongs to ``fold``: the remainder of the id's CRC-32 (null: of no text)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, text, label) of at most ``per_class`` labelled ids of either class.

    The ids with the smallest hashes are taken, so a class's sample is the same
    in every run and at every partitioning.  Rows without an id or label, and
    ids labelled both ways, teach nothing and are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
             .where(F.col("label") == F.col("_most")).select("doc_id", F.col("label").cast("int").alias("label")))
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for k in (0, 1)]
    return (docs.select("doc_id", "text")
            .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id"))
