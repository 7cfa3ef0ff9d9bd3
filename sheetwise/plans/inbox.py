"""From an inbox of raw workbooks and a population file to all tables in one run.

The inbox is a table ``raw_files`` (file_id, path, modified_at, content).  A
workbook's set is named by the three folders above it:
``<publisher>/<commodity>/<release>/<file name>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.operators import entities
from sheetwise.operators.lookups import bounded_broadcast
from sheetwise.plans import build
from sheetwise.plans.tables import Inputs
from sheetwise.sources.tables import read_population_csv
from sheetwise.sources.workbooks import decode_files

SET_KEYS = ["publisher", "commodity", "release"]


def workbook_deliveries(raw: DataFrame) -> DataFrame:
    """The workbooks among ``raw`` files with their set and file name."""
    steps = F.split("path", "/")
    names = ["file_name", "release", "commodity", "publisher"]
    return (raw.filter(F.col("path").endswith(".xlsx"))
            .select("file_id", "path", "modified_at",
                    *[F.try_element_at(steps, F.lit(-k)).alias(n) for k, n in enumerate(names, start=1)]))


def latest_population(raw: DataFrame, folder: str) -> DataFrame:
    """The estimates of the CSV file modified last, which is written out to ``folder`` to be read as one."""
    (raw.filter(F.col("path").endswith(".csv"))
     .orderBy(F.desc("modified_at"), F.desc("file_id")).limit(1)
     .select(F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")).write.text(folder))
    return read_population_csv(raw.sparkSession, folder)


def folder_to_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build all tables from the inbox and write them as parquet and CSV below the new folder ``out``.

    Workbooks are decoded once.  Those that can't be read are listed in
    ``unreadable`` and count as never delivered; name clashes are among the
    build's checks.  Returns every figure of the four final tables, one a row.
    """
    raw = spark.read.parquet(f"{root.rstrip('/')}/raw_files.parquet")
    decode_files(raw.filter(F.col("path").endswith(".xlsx"))).write.parquet(f"{out}/decoded")
    rows = spark.read.parquet(f"{out}/decoded")
    delivered, damaged = workbook_deliveries(raw), rows.filter("row_no is null").select("file_id")
    delivered.join(damaged, "file_id", "left_semi").write.parquet(f"{out}/unreadable")
    estimates = latest_population(raw, f"{out}/population_file")
    members = Inputs(spark, root).composite_members
    inputs = Inputs(spark, root, sheet_rows=rows.filter("row_no is not null"),
                    sheet_files=delivered.join(damaged, "file_id", "left_anti"),
                    population=bounded_broadcast(entities.add_composites(entities.in_persons(estimates), members)))
    built = build.write_build(inputs, f"{out}/tables")
    build.write_csv_build(built, f"{out}/csv")
    return figures(built["final"])      # a CSV file can't tell an empty name from a missing one


#: The columns that name a final table's rows besides set and country.
ROW_NAMES = {
    "producer_cropyear": (None, "crop_year"),
    "exports_calyear": (None, "calendar_year"),
    "imports_re_exports": ("ico_member", "calendar_year"),
    "grower_vs_indicator": ("indicator_name", "calendar_year"),
}


def figures(final: dict[str, DataFrame]) -> DataFrame:
    """Every number of the final tables as a row that names its table, row and column."""
    parts = []
    for name, (category, period) in ROW_NAMES.items():
        measures = [f.name for f in final[name].schema if f.dataType == T.DoubleType()]
        pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
        parts.append(final[name].select(
            F.lit(name).alias("table_name"), *SET_KEYS, "country",
            (F.col(category) if category else F.lit(None).cast("string")).alias("category"),
            F.col(period).cast("string").alias("period"), pairs.alias("_pair"))
            .select("table_name", *SET_KEYS, "country", "category", "period", "_pair.measure", "_pair.value"))
    return reduce(DataFrame.unionByName, parts)
