"""Column functions for labels and names.

Sheets indent member rows with spaces, tabs or no-break spaces, so every
strip here is Unicode-aware (``(?U)`` in Java regexes); Spark's ``trim``
only removes ASCII spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven workbook datasets that have a tidying recipe.
RECIPE_DATASETS = (
    "total_production",
    "domestic_consumption",
    "gross_opening_stocks",
    "exports_crop_year",
    "exports_calendar_year",
    "imports",
    "re_exports",
    "non_member_imports",
    "non_member_re_exports",
    "prices_paid_to_growers",
    "indicator_prices",
)

PRODUCER_CROP_DATASETS = (
    "total_production",
    "domestic_consumption",
    "gross_opening_stocks",
    "exports_crop_year",
)
PRODUCER_DATASETS = PRODUCER_CROP_DATASETS + ("exports_calendar_year",)
MEMBER_DATASETS = ("imports", "re_exports")
NONMEMBER_DATASETS = ("non_member_imports", "non_member_re_exports")
GROWER_DATASETS = ("prices_paid_to_growers",)
INDICATOR_DATASETS = ("indicator_prices",)
# Kept untidied among the interim tables, and tidied into a table of its own.
RETAIL_DATASETS = ("retail_prices",)

# Label-rule family of each dataset that has one.
DATASET_FAMILY = {
    **{d: "producer" for d in PRODUCER_DATASETS},
    **{d: "member" for d in MEMBER_DATASETS},
    **{d: "nonmember" for d in NONMEMBER_DATASETS},
    **{d: "grower" for d in GROWER_DATASETS},
}


def strip_label(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def dataset_name(file_name: Column) -> Column:
    """Dataset name of a workbook file name.

    Drops a leading ``1a - `` style prefix (digit, lower-case letter,
    space-hyphen-space) and the ``.xlsx`` extension, turns each run of
    non-word characters into ``_`` and lower-cases:
    ``2c - Re-exports.xlsx`` gives ``re_exports``.
    """
    name = F.regexp_replace(file_name, r"^[0-9][a-z] - ", "")
    name = F.regexp_replace(name, r"\.xlsx", "")
    name = F.regexp_replace(name, r"(?U)\W+", "_")
    return F.lower(name)


def has_recipe(dataset: Column) -> Column:
    return dataset.isin(*RECIPE_DATASETS)


def dataset_family(dataset: Column) -> Column:
    """Label-rule family of a dataset column, null when it has none."""
    expr = F.lit(None).cast("string")
    for fam in ("producer", "member", "nonmember", "grower"):
        names = [d for d, f in DATASET_FAMILY.items() if f == fam]
        expr = F.when(dataset.isin(*names), F.lit(fam)).otherwise(expr)
    return expr


def section_name(label: Column) -> Column:
    """``April group`` gives ``April``."""
    return F.regexp_replace(label, " [Gg]roup", "")


def slug(col: Column) -> Column:
    """``Other Milds`` gives ``other_milds``."""
    return F.lower(F.replace(col, F.lit(" "), F.lit("_")))


def indicator_slug(header: Column) -> Column:
    """Indicator column name: newlines deleted, spaces to ``_``, lower-cased."""
    return slug(F.replace(header, F.lit("\n"), F.lit("")))
