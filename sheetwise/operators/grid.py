"""Grid operators: turn a report-style sheet into a long table.

A grid row is ``(file_id, row_no, cells)``; row 4 holds the header, cell 0
the row label.  Everything that depends on a row's place in its sheet
(header, last row, the heading above it) is computed with windows over the
rows of one sheet.  Their keys hold the set, so rows that are brought together
by set need no further shuffle, and no step relies on scan order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.numbers import to_number
from sheetwise.functions.text import dataset_family, strip_label

HEADER_ROW = 4
BODY_FIRST_ROW = 5


@dataclass(frozen=True)
class BodyRule:
    """Where a dataset's body ends.

    ``to_last`` cuts the body one row above the sheet's last row (the
    footer); ``max_row`` caps it at a fixed row, below which notes follow.
    """

    to_last: bool = True
    max_row: int | None = None


# Body extent per dataset family, where it differs from "row 5 to last - 1".
NONMEMBER_BODY = BodyRule(to_last=True, max_row=130)
GROWER_BODY = BodyRule(to_last=True, max_row=77)
INDICATOR_BODY = BodyRule(to_last=False, max_row=425)

DEFAULT_BODY_RULES: dict[str, BodyRule] = {
    "non_member_imports": NONMEMBER_BODY,
    "non_member_re_exports": NONMEMBER_BODY,
    "prices_paid_to_growers": GROWER_BODY,
    "indicator_prices": INDICATOR_BODY,
}


#: What tells sheets apart. The file alone would do; with its dataset and set, filters and groups on those need no shuffle.
SHEET_KEYS = ["file_id", "dataset", "publisher", "commodity", "release"]


def sheet_window():
    """All rows of one sheet."""
    return Window.partitionBy(*SHEET_KEYS)


def rows_so_far():
    """The rows of a sheet from its top down to the current row."""
    return (Window.partitionBy(*SHEET_KEYS).orderBy("row_no")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def any_non_null(cells: Column) -> Column:
    return F.exists(cells, lambda x: x.isNotNull())


def _body_end(rules: dict[str, BodyRule]) -> Column:
    """Last body row of each sheet as an expression over ``dataset`` and ``last_row``."""
    default = F.col("last_row") - 1
    expr = default
    for dataset, rule in rules.items():
        end = F.col("last_row") - 1 if rule.to_last else None
        if rule.max_row is not None:
            end = F.lit(rule.max_row) if end is None else F.least(end, F.lit(rule.max_row))
        expr = F.when(F.col("dataset") == dataset, end).otherwise(expr)
    return expr


def with_sheet_context(grid: DataFrame) -> DataFrame:
    """Add each sheet's header array and last row number to every grid row."""
    header = F.first(F.when(F.col("row_no") == HEADER_ROW, F.col("cells")), ignorenulls=True)
    return (grid.withColumn("header_cells", header.over(sheet_window()))
            .withColumn("last_row", F.max("row_no").over(sheet_window())))


def sheet_body(grid: DataFrame, rules: dict[str, BodyRule] | None = None) -> DataFrame:
    """Body rows of each sheet: from row 5 to the body end, rows without any value dropped.

    Adds ``label`` (cell 0 stripped of Unicode white space) and
    ``header_cells``.  ``rules`` gives per-dataset body ends; without it
    every body ends one row above the sheet's last row.
    """
    ctx = with_sheet_context(grid)
    end = _body_end(DEFAULT_BODY_RULES if rules is None else rules)
    body = ctx.filter((F.col("row_no") >= BODY_FIRST_ROW) & (F.col("row_no") <= end)
                      & any_non_null(F.col("cells")))
    return body.withColumn("label", strip_label(F.get(F.col("cells"), 0)))


def with_label_roles(body: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Add ``role`` (``heading``, ``exclude`` or null) from the dataset family's label rules.

    Matching is exact on the stripped label.  ``label_rules`` is a small
    lookup and is broadcast by the caller.
    """
    rules = label_rules.select(F.col("family").alias("_rule_family"),
                               F.col("label").alias("_rule_label"),
                               F.col("role"))
    fam = body.withColumn("_family", dataset_family(F.col("dataset")))
    cond = (fam["_family"] == rules["_rule_family"]) & (fam["label"] == rules["_rule_label"])
    return fam.join(rules, cond, "left").drop("_rule_family", "_rule_label", "_family")


def fill_down_heading(body: DataFrame, out: str = "heading") -> DataFrame:
    """Carry the latest heading label down the rows of each sheet.

    Rows above a sheet's first heading get null.  The heading row itself
    carries its own label.
    """
    is_heading = F.col("role") == "heading"
    latest = F.last(F.when(is_heading, F.col("label")), ignorenulls=True)
    return body.withColumn(out, latest.over(rows_so_far()))


def melt_body(body: DataFrame) -> DataFrame:
    """One row per body row and labelled column (position >= 1, non-null header).

    Adds ``position`` (0-based), ``header`` and ``raw_value`` (null where the
    row is shorter than the header).  Missing values are kept.
    """
    exploded = body.select("*", F.posexplode("header_cells").alias("position", "header"))
    labelled = exploded.filter((F.col("position") >= 1) & F.col("header").isNotNull())
    return labelled.withColumn("raw_value", F.get(F.col("cells"), F.col("position")))


def sheet_values(body: DataFrame) -> DataFrame:
    """Melted body with ``value``: the cell read as a decimal number, else null."""
    return melt_body(body).withColumn("value", to_number(F.col("raw_value")))

