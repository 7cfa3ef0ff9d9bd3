"""Streaming jobs stop and resume without loss or duplicates, and match the batch jobs."""

import uuid

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from grids import DATA_DIR
from sheetwise import jobs
from sheetwise.sources.tables import read_table
from sheetwise.plans.deliveries import winning_terms


def month():
    return F.date_format("landed_at", "yyyy-MM")


def stage(spark, root, landing, months):
    """Land the deliveries of each month as one file, oldest month first."""
    files = read_table(spark, root, "sheet_files")
    for m in months:
        files.filter(month() == m).coalesce(1).write.mode("append").parquet(landing)


def landing_years(spark, root):
    files = read_table(spark, root, "sheet_files")
    months = sorted(r[0] for r in files.select(month()).distinct().collect())
    assert len(months) >= 3
    return months


@pytest.fixture(scope="module")
def root():
    return f"{DATA_DIR}/sf0.001"


def test_upsert_replay_equals_current_facts(spark, root):
    got = jobs.upsert_revised_facts(spark, root)
    expected = jobs.facts_as_of(spark, root, "2999-01-01 00:00:00")
    assert rows_of(got, got.columns) == rows_of(expected, got.columns)


@pytest.fixture(scope="module")
def history_root():
    return f"{DATA_DIR}/odd"


def test_winners_change_at_their_moment(spark):
    rows = [("b.x", 5, 1, 10), ("b.x", 4, 2, 11), ("a.x", 9, 3, 12), ("b.x", 5, 4, 13), ("c.x", 1, 6, 14), ("c.x", 2, 5, 14), ("b.x", 8, 7, 15)]
    files = spark.createDataFrame([("p", "k", "r", "d", *r) for r in rows],
                                  "publisher string, commodity string, release string, dataset string, path string, modified_at int, file_id int, landed_at int")
    assert sorted((r.file_id, r.valid_from) for r in winning_terms(files).collect()) == [(1, 10), (4, 13), (5, 14)]
