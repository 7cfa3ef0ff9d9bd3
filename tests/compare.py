"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("sheet_files", "sheet_rows", "population_estimates", "name_aliases", "region_map",
          "composite_members", "combined_entities", "label_rules")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, columns, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.collect()), key=_key)


def duck_rows(con, sql, columns, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall()]
    return sorted(out, key=_key)


def diff(spark_rows, duck_rows, limit=5):
    """A short description of the difference, or '' when equal."""
    if spark_rows == duck_rows:
        return ""
    a, b = set(spark_rows), set(duck_rows)
    only_a = [r for r in spark_rows if r not in b][:limit]
    only_b = [r for r in duck_rows if r not in a][:limit]
    return (f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
