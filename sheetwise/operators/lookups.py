"""Joins against small lookup tables and the population dimension."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every task as a broadcast.
# Above it the planner's own size-checked choice (sort-merge) applies.
BROADCAST_ROW_LIMIT = 1_000_000


_checked: dict[tuple, bool] = {}


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``limit`` rows.

    Meant for the lookup tables, whose size does not grow with the sheets;
    the count is a single cheap job over a small table, remembered for the
    same plan over the same files.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), limit)
    if key not in _checked:
        _checked[key] = df.limit(limit + 1).count() <= limit
    return F.broadcast(df) if _checked[key] else df


def resolve_alias(df: DataFrame, aliases: DataFrame, alias_set: str,
                  name_col: str = "country", out: str = "join_name") -> DataFrame:
    """Add ``out``: the alias set's population name for ``name_col``, else the name itself.

    Many names may map to one population name; the displayed name is kept.
    """
    links = (aliases.filter(F.col("alias_set") == alias_set)
             .select(F.col("name").alias("_alias_name"),
                     F.col("population_name").alias("_alias_target")))
    links = bounded_broadcast(links)
    joined = df.join(links, df[name_col] == links["_alias_name"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_alias_target"), F.col(name_col)))
            .drop("_alias_name", "_alias_target"))


def enrich_by_year(df: DataFrame, population: DataFrame, entity: str, year: str,
                   columns: dict[str, str]) -> DataFrame:
    """Left-join population values at (``entity``, ``year``).

    ``columns`` maps output names to population columns.  Join keys are not
    required to be unique, as in the population source.
    """
    # Every call joins the same projection of the dimension, so repeated
    # joins in one plan share a single broadcast.
    name = f"_pop_{uuid.uuid4().hex[:8]}"
    dim = population.select("country", "year", "population_boy", "population_mid").alias(name)
    cond = (F.col(f"{name}.country") == df[entity]) & (F.col(f"{name}.year") == df[year])
    j = df.join(dim, cond, "left")
    return j.select(*[df[c] for c in df.columns],
                    *[F.col(f"{name}.{src}").alias(dst) for dst, src in columns.items()])
