"""Column functions for numbers, years and units.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.  ANSI mode is on in Spark 4, so nothing
here uses a plain cast that could raise on dirty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thousands of 60 kg bags to kilograms is applied as two factors, in this
# order; folding them into one constant changes the last bits of the result.
BAG_KG = 60.0
THOUSAND = 1000.0
# Kilograms to pounds.
KG_TO_LB = 2.20462262185

# A decimal number with optional sign, fraction and exponent.  Thousands
# separators, markers such as ``12.0*``, dashes and words do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WS = r"(?U)^\s+|\s+$"


def _stripped(col: Column) -> Column:
    return F.regexp_replace(col, _WS, "")


def is_number_text(col: Column) -> Column:
    """True when the text, stripped of surrounding white space, is a decimal number."""
    return F.coalesce(_stripped(col).rlike(NUMBER_PATTERN), F.lit(False))


def is_blank_text(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | (_stripped(col) == F.lit(""))


def is_bad_number(col: Column) -> Column:
    """A non-blank cell that does not read as a decimal number."""
    return ~is_blank_text(col) & ~is_number_text(col)


def to_number(col: Column) -> Column:
    """Cell text as a double; anything that is not a decimal number is null."""
    s = _stripped(col)
    # Most cells have no white space to strip, which takes longer than all the rest.
    return (F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))
            .when(s.rlike(NUMBER_PATTERN), s.try_cast("double")))


def to_year(col: Column) -> Column:
    """Year label as an integer, through a double: ``1990.0`` gives 1990."""
    return F.floor(to_number(col)).try_cast("int")


def crop_year_beg(label: Column) -> Column:
    """First four characters of a crop-year label as an integer, null if not four digits."""
    head = F.substring(label, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.try_cast("int"))


def crop_year_end(beg: Column) -> Column:
    """The end year is always the start year plus one, whatever the label says."""
    return beg + F.lit(1)


def to_kg(bags_1k: Column) -> Column:
    return bags_1k * F.lit(THOUSAND) * F.lit(BAG_KG)


def kg_to_lb(kg: Column) -> Column:
    return kg * F.lit(KG_TO_LB)


def mass_units(bags_1k: Column, prefix: str) -> dict[str, Column]:
    """The three mass columns of one measure, from thousands of 60 kg bags."""
    kg = to_kg(bags_1k)
    return {
        f"{prefix}_1k_bags": bags_1k,
        f"{prefix}_kg": kg,
        f"{prefix}_lb": kg_to_lb(kg),
    }


def cents_to_dollars(col: Column) -> Column:
    return col / F.lit(100.0)


def from_thousands(col: Column) -> Column:
    return col * F.lit(1000.0)


def round_even(col: Column, digits: int = 2) -> Column:
    """Scale, round half to even on the binary double, scale back.

    ``1.015`` gives ``1.01`` (its double is just below the half), where
    ``round``/``bround`` on decimals give ``1.02``.  Adding ``0.0`` turns
    ``-0.0`` into ``0.0``.
    """
    scale = F.lit(float(10 ** digits))
    return F.rint(col * scale) / scale + F.lit(0.0)


def floor_at_zero(col: Column) -> Column:
    """The larger of 0 and the value; null gives 0."""
    return F.coalesce(F.greatest(F.lit(0.0), col), F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is 0."""
    return F.when(den != F.lit(0.0), num / den)
