"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, tokenize.

Run it on a cluster's session with ``run(spark, folder)``.  Each stage's result
is written below ``spark.checkpoint.dir`` and read again by the next, so a lost
executor costs at most the running stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetwise.llm import stages
from sheetwise.session import run_folder

STAGES = [
    ("quality classifier", stages.keep_good),
    ("near-duplicate removal", stages.drop_near_copies),
    ("benchmark decontamination", stages.drop_leaked),
    ("personal data redaction", stages.redact),
    ("tokenization", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; returns the last one's result."""
    path = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
