"""The stock ledger on the worked example, and its invariants on real inputs."""

import pytest
from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.operators import ledger

CROP_SCHEMA = ("publisher string, commodity string, release string, dataset string, country string, "
               "harvest_group string, crop_year string, crop_year_beg int, crop_year_end int, "
               "value_1k_bags double, value_kg double, value_lb double")

EXAMPLE = [
    # country, year, open, production, consumption, exports
    ("A", 1990, 10.0, 100.0, 20.0, 70.0),
    ("A", 1991, 25.0, 40.0, 30.0, 50.0),
    ("A", 1993, 3.0, None, 1.0, 1.0),
    ("B", 1990, 0.125, 0.0, 0.0, 0.0),
    ("B", 1991, 1.015, 0.0, 0.0, 0.0),
]


def crop_facts(spark, rows):
    out = []
    for country, year, *vals in rows:
        for ds, v in zip(("gross_opening_stocks", "total_production", "domestic_consumption",
                          "exports_crop_year"), vals):
            kg = None if v is None else v * 1000.0 * 60.0
            lb = None if kg is None else kg * 2.20462262185
            out.append(("p", "k", "r", ds, country, "April", f"{year}/{str(year + 1)[2:]}", year,
                        year + 1, v, kg, lb))
    return spark.createDataFrame(out, CROP_SCHEMA)


def test_worked_example(spark):
    got = {(r.country, r.crop_year_beg): r for r in ledger.stock_ledger(crop_facts(spark, EXAMPLE)).collect()}
    a90, a91, a93 = got[("A", 1990)], got[("A", 1991)], got[("A", 1993)]
    assert (a90.closestock_1k_bags, a90.imports_1k_bags, a90.stock_adj_1k_bags) == (20.0, 0.0, 5.0)
    assert (a91.closestock_1k_bags, a91.imports_1k_bags, a91.stock_adj_1k_bags) == (0.0, 15.0, 3.0)
    assert (a93.closestock_1k_bags, a93.imports_1k_bags, a93.stock_adj_1k_bags) == (0.0, 0.0, None)
    b90, b91 = got[("B", 1990)], got[("B", 1991)]
    assert b90.closestock_1k_bags == 0.12
    assert b90.stock_adj_1k_bags == pytest.approx(0.895)
    assert b91.closestock_1k_bags == 1.01 and b91.stock_adj_1k_bags is None


def test_row_absent_from_opening_stocks_is_lost(spark):
    facts = crop_facts(spark, EXAMPLE).filter(
        ~((F.col("country") == "A") & (F.col("crop_year_beg") == 1990)
          & (F.col("dataset") == "gross_opening_stocks")))
    got = {(r.country, r.crop_year_beg) for r in ledger.stock_ledger(facts).collect()}
    assert ("A", 1990) not in got and len(got) == 4


def test_invariants_on_inputs(spark, sf001):
    lg = jobs.stock_ledger(spark, sf001)
    for u in ledger.UNITS:
        o, p, c, e = (F.col(f"{m}_{u}") for m in ("openstock", "production", "consumption", "exports"))
        raw = F.rint((o + p - c - e) * 100) / 100
        complete = lg.filter(o.isNotNull() & p.isNotNull() & c.isNotNull() & e.isNotNull())
        bad = complete.filter(F.abs(F.col(f"closestock_{u}") - F.col(f"imports_{u}") - raw) > 1e-6)
        assert bad.count() == 0
        both = lg.filter((F.col(f"closestock_{u}") != 0) & (F.col(f"imports_{u}") != 0))
        assert both.count() == 0
        incomplete = lg.filter(o.isNull() | p.isNull() | c.isNull() | e.isNull())
        assert incomplete.filter((F.col(f"closestock_{u}") != 0) | (F.col(f"imports_{u}") != 0)).count() == 0


def test_roll_forward_matches_a_loop(spark):
    got = {(r.country, r.crop_year_beg): (r.rolled_open_1k_bags, r.rolled_close_1k_bags)
           for r in ledger.roll_forward(ledger.stock_ledger(crop_facts(spark, EXAMPLE))).collect()}
    expected = {}
    for country in ("A", "B"):
        rows = [r for r in EXAMPLE if r[0] == country]
        opening = rows[0][2] or 0.0
        for _, year, _o, p, c, e in rows:
            close = max(0.0, opening + (p or 0.0) - (c or 0.0) - (e or 0.0))
            expected[(country, year)] = (opening, close)
            opening = close
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)
