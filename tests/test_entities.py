"""Combined-entity split and population composites on the worked examples."""

import pytest

from grids import make_grid
from sheetwise.operators import entities
from sheetwise.plans import sheets, tables
from sheetwise.sources.tables import COMBINED_ENTITIES, COMPOSITE_MEMBERS, NAME_ALIASES, POPULATION_ESTIMATES


def split(spark, rules, values):
    """One sheet with the pair's three rows among others: {(part, year): filled value} and the shares."""
    cells = [[None if v is None else str(v) for v in row] for row in zip(*values)]
    sheet = [(4, ["Calendar years", *cells[0]]), (5, ["Belgium/Luxembourg", *cells[3]]), (6, ["France", *["1"] * len(values)]),
             (7, ["Luxembourg", *cells[2]]), (8, [" Belgium", *cells[1]]), (9, ["Footer"])]
    rule = spark.createDataFrame([("Belgium/Luxembourg", "Belgium", "Luxembourg", 1999), ("A/B", "A", "B", 1990)], COMBINED_ENTITIES)
    facts = sheets.trade_facts(make_grid(spark, {("imports", 1): sheet}), rules, rule)
    rows = sheets.trade_rows(facts, spark.createDataFrame([], "country string, region string")).collect()
    assert {(r.share, r.filled) for r in rows if r.country == "France"} == {(None, 1.0)}
    return ({(r.country, r.calendar_year): r.filled for r in rows if r.part in ("first", "second")},
            {r.share for r in rows if r.combined})


def test_split_worked_example(spark, rules):
    out, share = split(spark, rules, [(1997, None, None, 200.0), (1998, 50.0, None, 80.0),
                               (1999, 90.0, 10.0, None), (2000, 60.0, 40.0, None)])
    assert share == {0.75}
    assert out[("Belgium", 1997)] == 150 and out[("Luxembourg", 1997)] == 50
    assert out[("Belgium", 1998)] == 50 and out[("Luxembourg", 1998)] == pytest.approx(20)
    assert out[("Belgium", 1999)] == 90 and out[("Luxembourg", 2000)] == 40


def test_split_share_can_exceed_one(spark, rules):
    out, share = split(spark, rules, [(1997, None, None, 200.0), (1998, 50.0, None, 80.0),
                               (1999, 90.0, 10.0, None), (2000, 60.0, None, None)])
    assert share == {1.5}
    assert out[("Belgium", 1997)] == 300 and out[("Luxembourg", 1997)] == -100
    assert out[("Belgium", 1998)] == 50 and out[("Luxembourg", 1998)] == pytest.approx(-40)
    assert out[("Luxembourg", 2000)] is None


def test_split_parts_sum_to_combined_where_both_filled(spark, rules):
    out, _ = split(spark, rules, [(1997, None, None, 200.0), (1999, 90.0, 10.0, None)])
    assert out[("Belgium", 1997)] + out[("Luxembourg", 1997)] == pytest.approx(200)


def test_population_composites(spark):
    pop = spark.createDataFrame([
        (1, "Serbia", "SRB", "Country/Area", "Medium", 1990, 10.0, 11.0, 30.0),
        (2, "Croatia", "HRV", "Country/Area", "Medium", 1990, 4.0, None, 30.0),
        (1, "Serbia", "SRB", "Country/Area", "Medium", 1991, None, None, 30.0),
        (3, "United Republic of Tanzania", "TZA", "Country/Area", "Medium", 1990, 26.0, 27.0, 17.0),
        (3, "United Republic of Tanzania", "TZA", "Country/Area", "Medium", 1991, 28.0, 29.0, 17.0),
        (3, "United Republic of Tanzania", "TZA", "Country/Area", "Medium", 1991, 28.0, 29.0, 17.0),
        (3, "United Republic of Tanzania", "TZA", "Country/Area", "High", 1991, 99.0, 99.0, 17.0),
    ], POPULATION_ESTIMATES)
    members = spark.createDataFrame([("Serbia", "Yugoslavia SFR"), ("Croatia", "Yugoslavia SFR"),
                                     ("Nowhere", "Yugoslavia SFR")], COMPOSITE_MEMBERS)
    dim = entities.population_dimension(pop, members)
    got = sorted((r.country, r.year, r.population_boy, r.population_mid) for r in dim.collect())
    assert got == sorted([
        ("Serbia", 1990, 10000.0, 11000.0), ("Croatia", 1990, 4000.0, None), ("Serbia", 1991, None, None),
        ("United Republic of Tanzania", 1990, 26000.0, 27000.0),
        ("United Republic of Tanzania", 1991, 28000.0, 29000.0),
        ("Yugoslavia SFR", 1990, 14000.0, 11000.0), ("Yugoslavia SFR", 1991, 0.0, 0.0)], key=str)

    ledger_row = spark.createDataFrame(
        [("p", "k", "r", "Tanzania", "April", "1990/91", 1990, 1991) + (0.0,) * 21],
        "publisher string, commodity string, release string, country string, harvest_group string, "
        "crop_year string, crop_year_beg int, crop_year_end int, "
        + ", ".join(f"{m}_{u} double" for m in ("openstock", "production", "consumption", "exports",
                                                  "closestock", "imports", "stock_adj")
                    for u in ("1k_bags", "kg", "lb")))
    aliases = spark.createDataFrame([("producer", "Tanzania", "United Republic of Tanzania")], NAME_ALIASES)
    r = tables.producer_cropyear(ledger_row, dim, aliases).first()
    assert (r.country, r.population_beg, r.population_mid, r.population_end) == (
        "Tanzania", 26000.0, 27000.0, 28000.0)
