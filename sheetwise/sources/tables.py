"""Declared schemas and readers for the input tables.

Every table is read with an explicit schema (never inferred) so that a
column that changes type upstream fails loudly at the scan instead of
silently changing results downstream.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHEET_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("release", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content_sha1", T.StringType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

POPULATION_ESTIMATES = T.StructType([
    T.StructField("loc_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("iso3_code", T.StringType()),
    T.StructField("loc_type", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("pop_jan1", T.DoubleType()),
    T.StructField("pop_jul1", T.DoubleType()),
    T.StructField("median_age", T.DoubleType()),
])

NAME_ALIASES = T.StructType([
    T.StructField("alias_set", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("population_name", T.StringType()),
])

REGION_MAP = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
])

COMPOSITE_MEMBERS = T.StructType([
    T.StructField("member", T.StringType()),
    T.StructField("composite", T.StringType()),
])

COMBINED_ENTITIES = T.StructType([
    T.StructField("combined", T.StringType()),
    T.StructField("first_part", T.StringType()),
    T.StructField("second_part", T.StringType()),
    T.StructField("since_year", T.IntegerType()),
])

LABEL_RULES = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("role", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sheet_files": SHEET_FILES,
    "sheet_rows": SHEET_ROWS,
    "population_estimates": POPULATION_ESTIMATES,
    "name_aliases": NAME_ALIASES,
    "region_map": REGION_MAP,
    "composite_members": COMPOSITE_MEMBERS,
    "combined_entities": COMBINED_ENTITIES,
    "label_rules": LABEL_RULES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables under one folder.

    Lookups that the input promises repeat only as exact copies are
    de-duplicated here once, so every job sees them clean.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def sheet_files(self) -> DataFrame:
        return self._read("sheet_files")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self._read("sheet_rows")

    @cached_property
    def population_estimates(self) -> DataFrame:
        return self._read("population_estimates")

    @cached_property
    def name_aliases(self) -> DataFrame:
        return self._read("name_aliases").dropDuplicates(["alias_set", "name"])

    @cached_property
    def region_map(self) -> DataFrame:
        return self._read("region_map")

    @cached_property
    def composite_members(self) -> DataFrame:
        return self._read("composite_members")

    @cached_property
    def combined_entities(self) -> DataFrame:
        return self._read("combined_entities")

    @cached_property
    def label_rules(self) -> DataFrame:
        return self._read("label_rules").dropDuplicates(["family", "label"])


# Columns of a demographic-indicators CSV and the population_estimates column each becomes.
POPULATION_CSV_COLUMNS = {
    "LocID": "loc_id",
    "Location": "location",
    "ISO3_code": "iso3_code",
    "LocTypeName": "loc_type",
    "Variant": "variant",
    "Time": "year",
    "TPopulation1Jan": "pop_jan1",
    "TPopulation1July": "pop_jul1",
    "MedianAgePop": "median_age",
}


def read_population_csv(spark: SparkSession, path: str) -> DataFrame:
    """Population estimates from a wide demographic-indicators CSV with a header row.

    Only the named columns are kept, selected by name (the file has dozens
    more, in an order that changes between editions), then cast leniently;
    a column the file lacks becomes null.  Equal lines count once.  The result
    has the schema of ``population_estimates``.
    """
    from pyspark.sql import functions as F

    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path).distinct()
    present = set(raw.columns)
    cols = []
    for src, dst in POPULATION_CSV_COLUMNS.items():
        field = POPULATION_ESTIMATES[dst]
        c = F.col(f"`{src}`").try_cast(field.dataType) if src in present else F.lit(None).cast(field.dataType)
        cols.append(c.alias(dst))
    return raw.select(*cols)
