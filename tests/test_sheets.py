"""Worked examples of the sheet recipes on small grids built here (all names invented)."""

import pytest
from pyspark.sql import functions as F

from grids import make_grid
from sheetwise.operators.lookups import bounded_broadcast
from sheetwise.plans import sheets, tables
from sheetwise.plans.tables import pair_flows, trade_table
from sheetwise.operators import entities


def producer_grid(spark):
    body = [
        (1, ["Title"]), (2, ["In thousands of bags"]),
        (4, ["Crop year", None, "1990/91", "1991/92"]),
        (6, ["April group"]),
        (7, ["   Alpha", "(A)", "10", "12"]),
        (8, ["October group"]),
        (9, ["Tanzania", "(R)", "5", None]),
        (10, ["Total", None, "15", "12"]),
        (11, ["Footer note"]),
    ]
    return make_grid(spark, {("total_production", 1): body})


def test_producer_sheet(spark, rules):
    facts = sheets.sheet_facts(producer_grid(spark), rules, ["total_production"])
    got = {(r.country, r.crop_year): r for r in sheets.tidy_producer_crop(facts).collect()}
    assert set(got) == {("Alpha", "1990/91"), ("Alpha", "1991/92"),
                        ("Tanzania", "1990/91"), ("Tanzania", "1991/92")}
    a = got[("Alpha", "1990/91")]
    assert (a.harvest_group, a.crop_year_beg, a.crop_year_end) == ("April", 1990, 1991)
    assert a.value_1k_bags == 10 and a.value_kg == 600000
    assert a.value_lb == pytest.approx(1322773.57311)
    t = got[("Tanzania", "1991/92")]
    assert t.harvest_group == "October" and t.value_1k_bags is None and t.value_lb is None
    assert got[("Tanzania", "1990/91")].value_lb == pytest.approx(661386.786555)


def test_melt_gives_rows_times_labelled_columns(spark):
    long = sheets.sheet_cells_long(producer_grid(spark))
    # Body rows 5..10 without blanks: 6, 7, 8, 9, 10; labelled columns: 2.
    assert long.count() == 5 * 2
    assert long.filter(F.col("position") == 1).count() == 0


def test_heading_fill_down_keeps_excludes(spark, rules):
    got = {r.label: r.heading for r in sheets.heading_fill_down(producer_grid(spark), rules).collect()}
    assert got == {"Alpha": "April group", "Tanzania": "October group", "Total": "October group"}


def test_rows_above_first_heading_get_null(spark, rules):
    grid = make_grid(spark, {("total_production", 1): [
        (4, ["Crop year", None, "1990/91"]), (5, ["Beta", "(A)", "1"]), (6, ["July group"]),
        (7, ["Gamma", "(A)", "2"]), (8, ["Footer"])]})
    facts = sheets.sheet_facts(grid, rules, ["total_production"])
    got = {r.country: r.harvest_group for r in sheets.tidy_producer_crop(facts).collect()}
    assert got == {"Beta": None, "Gamma": "July"}


def trade_facts(spark, grid, rules, datasets):
    none = spark.createDataFrame([], "combined string, first_part string, second_part string, since_year int")
    return sheets.trade_facts(grid, rules, none, datasets)


def nonmember_grid(spark):
    return make_grid(spark, {
        ("non_member_imports", 2): [
            (4, ["Calendar years", "1990"]),
            (5, ["Africa", "7"]), (6, ["Algeria", "7"]), (7, ["Asia & Oceania", "9"]),
            (8, ["China, People's Republic of", "9"]), (9, ["China (Mainland)", "6"]),
            (10, ["Hong Kong", "3"]), (11, ["Total", "16"]), (12, ["Footer"])],
        ("non_member_re_exports", 3): [
            (4, ["Calendar years", "1990.0"]),
            (5, ["Asia & Oceania", "3"]), (6, ["Hong Kong", "1"]), (7, ["Macao", "2"]),
            (8, ["Footer"])],
    })


def test_nonmember_sheet(spark, rules):
    facts = trade_facts(spark, nonmember_grid(spark), rules, ["non_member_imports"])
    rows = sheets.trade_rows(facts, spark.createDataFrame([], "country string, region string"))
    got = sorted((r.region, r.country, r.calendar_year, r.value) for r in rows.collect())
    assert got == [("Africa", "Algeria", 1990, 7.0), ("Asia & Oceania", "China (Mainland)", 1990, 6.0),
                   ("Asia & Oceania", "Hong Kong", 1990, 3.0)]
    assert {r.ico_member for r in rows.collect()} == {"non-member"}


def test_flow_pairing(spark, rules):
    facts = trade_facts(spark, nonmember_grid(spark), rules,
                        ["non_member_imports", "non_member_re_exports"])
    rows = sheets.trade_rows(facts, spark.createDataFrame([], "country string, region string"))
    trade = trade_table(rows)
    got = {r.country: (r.imports_1k_bags, r.re_exports_1k_bags) for r in pair_flows(trade).collect()}
    assert got == {"Algeria": (7.0, None), "China (Mainland)": (6.0, None),
                   "Hong Kong": (3.0, 1.0), "Macao": (None, 2.0)}


def test_unmapped_member_gives_one_row_per_year(spark, rules):
    grid = make_grid(spark, {
        ("imports", 4): [(4, ["Calendar years", "1990", "1991"]), (5, ["Nowhere", "1", "2"]),
                         (6, ["Total", "1", "2"]), (7, ["Footer"])],
        ("re_exports", 5): [(4, ["Calendar years", "1990", "1991"]), (5, ["Nowhere", "0.5", None]),
                            (6, ["Footer"])],
    })
    facts = trade_facts(spark, grid, rules, ["imports", "re_exports"])
    rows = sheets.trade_rows(facts, spark.createDataFrame([("Elsewhere", "Europe")], "country string, region string"))
    paired = pair_flows(trade_table(rows)).collect()
    assert sorted((r.region, r.country, r.calendar_year, r.imports_1k_bags, r.re_exports_1k_bags)
                  for r in paired) == [(None, "Nowhere", 1990, 1.0, 0.5), (None, "Nowhere", 1991, 2.0, None)]


def prices_grid(spark):
    return make_grid(spark, {
        ("indicator_prices", 6): [
            (4, [None, "Other \nMilds"]), (5, ["1990", "90"]), (6, ["January", "80"]),
            (7, ["February", "84"]), (8, ["1991", "70"]), (9, ["February", "72"])],
        ("prices_paid_to_growers", 7): [
            (4, ["Calendar years", "1990", "1991"]), (5, ["Other Milds"]), (6, ["Alpha", "50", "45"]),
            (7, ["Footer"])],
    })


def test_indicator_prices_carry_the_published_annual_price(spark):
    got = sorted((r.calendar_year, r.calendar_month, r.indicator_name, r.indicator_price_cents_per_lb,
                  r.indicator_price_dollars_per_lb, r.indicator_price_cents_per_lb_ann,
                  r.indicator_price_dollars_per_lb_ann)
                 for r in sheets.tidy_indicator_prices(prices_grid(spark)).collect())
    assert got == [(1990, "February", "other_milds", 84.0, 0.84, 90.0, 0.9),
                   (1990, "January", "other_milds", 80.0, 0.8, 90.0, 0.9),
                   (1991, "February", "other_milds", 72.0, 0.72, 70.0, 0.7)]


def test_grower_vs_indicator(spark, rules):
    grid = prices_grid(spark)
    facts = sheets.sheet_facts(grid, rules, ["prices_paid_to_growers"])
    grower = sheets.tidy_grower_prices(facts)
    annual = sheets.annual_indicators(sheets.tidy_indicator_prices(grid))
    got = {r.calendar_year: (r.price_paid_cents_per_lb, r.indicator_price_cents_per_lb_ann)
           for r in tables.grower_vs_indicator(grower, annual).collect()}
    assert got == {1990: (50.0, 90.0), 1991: (45.0, None)}


def test_body_caps(spark, rules):
    body = [(4, ["Calendar years", "1990"])] + [(r, [f"C{r}", "1"]) for r in range(5, 140)]
    grid = make_grid(spark, {("non_member_imports", 8): body + [(140, ["Footer"])]})
    facts = sheets.sheet_facts(grid, rules, ["non_member_imports"])
    assert facts.agg(F.max("row_no")).first()[0] == 130


def test_broadcast_only_below_the_limit(spark, rules):
    small = bounded_broadcast(rules, limit=100)
    big = bounded_broadcast(rules, limit=3)
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in big._jdf.queryExecution().logical().toString().lower()
