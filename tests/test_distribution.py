"""Results do not depend on how the input rows are ordered or split into files."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from sheetwise import jobs
from sheetwise.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def shuffled(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    for name in SCHEMAS:
        df = read_table(spark, odd, name)
        df.orderBy(F.rand(7)).repartition(5).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", ["ingest_workbooks", "stock_ledger", "build_imports_re_exports",
                                  "tidy_indicator_prices", "heading_fill_down", "combined_split_audit",
                                  "validate_deliveries", "revision_cell_changes"])
def test_shuffled_input_gives_same_result(spark, odd, shuffled, name):
    a = getattr(jobs, name)(spark, odd)
    b = getattr(jobs, name)(spark, shuffled)
    assert rows_of(a, a.columns) == rows_of(b, a.columns)
