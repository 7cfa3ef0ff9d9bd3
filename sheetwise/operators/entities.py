"""Entity reconciliation: former composites rebuilt from parts, jointly reported pairs split.

Lookups (composite members, combined entities) are small and broadcast.
The split of a jointly reported pair is computed on the cells of its sheet
rows, before years become rows of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.numbers import from_thousands, to_number, to_year
from sheetwise.operators.grid import sheet_window
from sheetwise.operators.lookups import bounded_broadcast

SET_KEYS = ["publisher", "commodity", "release"]


def population_base(estimates: DataFrame, variant: str = "Medium") -> DataFrame:
    """Population by location and year in persons; repeated source rows count once."""
    return in_persons(estimates.filter(F.col("variant") == variant).dropDuplicates(["loc_id", "variant", "year"]))


def in_persons(estimates: DataFrame) -> DataFrame:
    return estimates.select(
        F.col("location").alias("country"), "year",
        from_thousands(F.col("pop_jan1")).alias("population_boy"),
        from_thousands(F.col("pop_jul1")).alias("population_mid"),
    )


def add_composites(base: DataFrame, members: DataFrame) -> DataFrame:
    """Append each composite's yearly sums over its member locations; member rows stay.

    A year with at least one member row gets a composite row; missing values
    count as 0, so all-missing members give 0.  Unknown names are ignored.
    """
    m = bounded_broadcast(members.select(F.col("member").alias("_member"), "composite"))
    parts = base.join(m, base["country"] == m["_member"])
    sums = parts.groupBy("composite", "year").agg(
        F.coalesce(F.sum("population_boy"), F.lit(0.0)).alias("population_boy"),
        F.coalesce(F.sum("population_mid"), F.lit(0.0)).alias("population_mid"),
    ).withColumnRenamed("composite", "country")
    return base.unionByName(sums)


def population_dimension(estimates: DataFrame, members: DataFrame) -> DataFrame:
    return add_composites(population_base(estimates), members)


def entity_roles(combined: DataFrame) -> DataFrame:
    """One row per name in a combined-entity rule: its role and the rule it belongs to."""
    return combined.select(
        "combined", "since_year",
        F.explode(F.array(
            F.struct(F.col("combined").alias("name"), F.lit("combined").alias("role")),
            F.struct(F.col("first_part").alias("name"), F.lit("first").alias("role")),
            F.struct(F.col("second_part").alias("name"), F.lit("second").alias("role")),
        )).alias("_r")).select("combined", "since_year", "_r.name", "_r.role")


def split_combined(body: DataFrame, combined: DataFrame, applies) -> DataFrame:
    """Estimate the parts of each jointly reported pair from the combined figure.

    ``body`` has the labelled body rows of sheets, with ``cells`` and
    ``header_cells``, and ``applies`` says which of them may belong to a pair.
    The pair's three rows have a cell for each year, so column by column:

    * ``share = sum(A) / sum(A + B over years with both)``, A and B being the
      first and second part in years from ``since_year`` on.  A year with A
      but no B adds to the numerator only, so the share can exceed 1; a zero
      or empty denominator gives null.
    * A part is estimated in a year with a combined value ``c`` as
      ``c * share`` (first part) or ``c * (1 - share)`` (second part).

    Adds ``combined``, ``part`` (combined, first or second), ``share`` and
    ``estimates``, a value for each header cell; all are null in other rows.
    If a name stands on several rows of a sheet, the first found serves the others.
    """
    roles = bounded_broadcast(entity_roles(combined).withColumnRenamed("name", "_name").withColumnRenamed("role", "part"))
    tagged = body.join(roles, (body["label"] == roles["_name"]) & applies, "left").drop("_name")
    in_pair = F.col("combined").isNotNull()
    own = F.struct("combined", "part", F.transform("header_cells", lambda _, i: to_number(F.get("cells", i))).alias("values"))
    rows = F.collect_list(F.when(in_pair, own)).over(sheet_window())

    def values(part: str):
        return F.get(F.filter("_rows", lambda r: (r["combined"] == F.col("combined")) & (r["part"] == part)), F.lit(0))["values"]

    years = F.transform("header_cells", lambda h, i: F.struct(
        F.when(i > 0, to_year(h)).alias("year"), F.get("_a", i).alias("a"), F.get("_b", i).alias("b"), F.get("_c", i).alias("c")))
    recent = F.filter("_years", lambda y: (y["year"] >= F.col("since_year")) & y["a"].isNotNull())
    part = F.aggregate("_recent", F.lit(0.0), lambda total, y: total + y["a"])
    both = F.aggregate("_recent", F.lit(0.0), lambda total, y: total + F.coalesce(y["a"] + y["b"], F.lit(0.0)))
    estimate = F.transform("_years", lambda y: F.when(F.col("part") == "first", y["c"] * F.col("share"))
                           .when(F.col("part") == "second", y["c"] * (F.lit(1.0) - F.col("share"))))
    return (tagged.withColumn("_rows", rows)
            .withColumns({f"_{k}": F.when(in_pair, values(p)) for k, p in (("a", "first"), ("b", "second"), ("c", "combined"))})
            .withColumn("_years", F.when(in_pair, years))
            .withColumn("_recent", recent).withColumns({"_part": part, "_both": both})
            .withColumn("share", F.when(F.col("_both") != 0, F.col("_part") / F.col("_both")))
            .withColumn("estimates", estimate)
            .drop("since_year", "_rows", "_a", "_b", "_c", "_years", "_recent", "_part", "_both"))
