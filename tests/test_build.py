"""What the build writes, and that a broken store isn't taken for an empty one."""

import os

import pytest

from grids import make_grid
from sheetwise.plans.sheets import tidy_indicator_prices
from sheetwise.sources.workbooks import decode_files


def test_an_unreadable_year_label_gives_no_year(spark):
    sheet = [(4, [None, "Composite"]), (5, ["1990", "100"]), (6, ["January", "90"]), (7, ["1991 (prov.)", "120"]),
             (8, ["January", "110"])]
    rows = tidy_indicator_prices(make_grid(spark, {("indicator_prices", 1): sheet})).collect()
    assert sorted((r.indicator_price_cents_per_lb, r.calendar_year, r.indicator_price_cents_per_lb_ann) for r in rows) == [
        (90.0, 1990, 100.0), (110.0, None, 120.0)]


def test_damaged_workbooks_are_reported(spark):
    files = spark.createDataFrame([(1, bytearray(b"PK\x03\x04 broken off")), (2, None)], "file_id bigint, content binary")
    assert [tuple(r) for r in decode_files(files).orderBy("file_id").collect()] == [(1, None, None), (2, None, None)]
