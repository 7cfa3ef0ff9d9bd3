import pytest
from pyspark.sql import functions as F

from sheetwise.functions import numbers as N
from sheetwise.functions import text as T


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("name,expected", [
    ("2c - Re-exports.xlsx", "re_exports"),
    ("1a - Total Production.xlsx", "total_production"),
    ("1d - Gross Opening stocks.xlsx", "gross_opening_stocks"),
    ("Readme.xlsx", "readme"),
    ("4b - Retail prices.xlsx", "retail_prices"),
    ("2b – Imports .xlsx", "2b_imports_"),
    ("1A - Total production.xlsx", "1a_total_production"),
])
def test_dataset_name(spark, name, expected):
    assert one(spark, T.dataset_name, name) == expected


@pytest.mark.parametrize("raw,expected", [
    ("   Alpha", "Alpha"), ("\tAlpha ", "Alpha"), (" Alpha ", "Alpha"),
    ("Côte d'Amarel  ", "Côte d'Amarel"), (None, None), ("   ", ""),
])
def test_strip_label_is_unicode_aware(spark, raw, expected):
    assert one(spark, T.strip_label, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("12", 12.0), (" 37.25 ", 37.25), ("1990.0", 1990.0), ("-4.5", -4.5), (".5", 0.5),
    ("1,204.5", None), ("12.0*", None), ("-", None), ("n.a.", None), ("—", None),
    ("..", None), ("x", None), ("  ", None), (None, None), ("NaN", None), ("Infinity", None),
])
def test_to_number(spark, raw, expected):
    assert one(spark, N.to_number, raw) == expected


@pytest.mark.parametrize("raw,bad", [
    ("1,204.5", True), ("12.0*", True), ("-", True), ("n.a.", True), (" 37.25 ", False),
    ("  ", False), ("", False), (None, False), ("7", False),
])
def test_bad_number(spark, raw, bad):
    assert one(spark, N.is_bad_number, raw) is bad


def test_round_even_works_on_the_binary_double(spark):
    assert one(spark, N.round_even, 1.015, "x double") == 1.01
    assert one(spark, N.round_even, 0.125, "x double") == 0.12
    assert one(spark, N.round_even, 0.135, "x double") == 0.14
    neg_zero = one(spark, N.round_even, -0.001, "x double")
    assert neg_zero == 0.0 and str(neg_zero) == "0.0"


@pytest.mark.parametrize("label,beg", [("1990/91", 1990), ("2001/02", 2001), ("Total", None),
                                       ("19x0/91", None), (None, None)])
def test_crop_year_bounds(spark, label, beg):
    assert one(spark, N.crop_year_beg, label) == beg


@pytest.mark.parametrize("raw,year", [("1990", 1990), ("1990.0", 1990), (" 1991 ", 1991),
                                      ("Total", None)])
def test_to_year(spark, raw, year):
    assert one(spark, N.to_year, raw) == year


def test_mass_units_multiply_in_two_steps(spark):
    df = spark.createDataFrame([(10.0,), (5.0,)], "v double")
    out = df.select(*[c.alias(n) for n, c in N.mass_units(F.col("v"), "m").items()]).collect()
    assert out[0]["m_kg"] == 10.0 * 1000.0 * 60.0
    assert out[0]["m_lb"] == pytest.approx(1322773.57311)
    assert out[1]["m_lb"] == pytest.approx(661386.786555)


def test_slugs(spark):
    assert one(spark, T.slug, "Other Milds") == "other_milds"
    assert one(spark, T.indicator_slug, "Other \nWashed") == "other_washed"
    assert one(spark, T.indicator_slug, "Hardy\nBeans") == "hardybeans"
    assert one(spark, T.section_name, "April group") == "April"
    assert one(spark, T.section_name, "July Group") == "July"
