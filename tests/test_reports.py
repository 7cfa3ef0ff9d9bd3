"""Jobs without an exact SQL statement, checked against brute force on small inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.plans import facts, reports
from sheetwise.sources.tables import NAME_ALIASES

CROP = ("publisher string, commodity string, release string, dataset string, country string, "
        "harvest_group string, crop_year string, crop_year_beg int, crop_year_end int, "
        "value_1k_bags double, value_kg double, value_lb double")


def crop_rows(spark, dataset, series):
    rows = []
    for country, points in series.items():
        for year, v in points:
            rows.append(("p", "k", "r", dataset, country, None, f"{year}/{(year + 1) % 100:02d}", year,
                         year + 1, v, None, None))
    return spark.createDataFrame(rows, CROP)


def test_alias_chains_and_cycles(spark):
    links = spark.createDataFrame([
        ("importer", "A", "B"), ("importer", "B", "C"), ("importer", "C", "C"),
        ("importer", "X", "Y"), ("importer", "Y", "X"),
        ("importer", "S", "S"), ("producer", "A", "Z"),
        ("importer", "P", "Q"), ("importer", "Q", "R"), ("importer", "R", "Q"),
    ], NAME_ALIASES)
    got = {(r.alias_set, r.name): (r.final_name, r.steps)
           for r in facts.alias_chain_resolution(links).collect()}
    assert got[("importer", "A")] == ("C", 2)
    assert got[("importer", "B")] == ("C", 1)
    assert got[("importer", "C")] == ("C", 0)
    assert got[("importer", "S")] == ("S", 0)
    assert got[("producer", "A")] == ("Z", 1)
    assert got[("importer", "X")] == (None, 2)
    assert got[("importer", "P")] == (None, 3)


def test_trend_fit_matches_numpy(spark):
    series = {"A": [(1990, 10.0), (1991, 12.0), (1992, 15.0), (1994, 16.0)],
              "B": [(1990, 5.0), (1991, 5.0)],
              "C": [(1990, 1.0), (1990, 2.0), (1990, 3.0)]}
    got = {r.country: r for r in reports.consumption_trend_fit(
        crop_rows(spark, "domestic_consumption", series)).collect()}
    assert set(got) == {"A", "C"}
    slope, icpt = np.polyfit([p[0] for p in series["A"]], [p[1] for p in series["A"]], 1)
    assert got["A"].slope == pytest.approx(slope) and got["A"].intercept == pytest.approx(icpt)
    assert got["A"].n_points == 4
    assert got["C"].slope is None and got["C"].intercept is None


def test_forecast_next_production(spark):
    series = {"A": [(1990, 10.0), (1991, 12.0), (1992, 14.0)], "B": [(1990, 7.0), (1991, 9.0)],
              "D": [(1990, 9.0), (1991, 5.0), (1992, 1.0)]}
    got = {r.country: r for r in reports.forecast_next_production(
        crop_rows(spark, "total_production", series)).collect()}
    assert got["A"].forecast_crop_year_beg == 1993 and got["A"].forecast_1k_bags == pytest.approx(16.0)
    assert got["A"].method == "linear_trend"
    assert got["B"].forecast_1k_bags == 9.0 and got["B"].method == "last_value"
    assert got["D"].forecast_1k_bags == 0.0


def test_forecast_held_out_accuracy(spark, sf001):
    """Forecast the last reported year from the years before it; the error stays moderate."""
    crop = jobs.tidy_producer_crop_sheets(spark, sf001).filter(F.col("dataset") == "total_production")
    crop = crop.filter(F.col("value_1k_bags").isNotNull() & F.col("crop_year_beg").isNotNull())
    last = crop.groupBy("publisher", "commodity", "release", "country").agg(F.max("crop_year_beg").alias("_last"))
    j = crop.join(last, ["publisher", "commodity", "release", "country"])
    train = j.filter(F.col("crop_year_beg") < F.col("_last")).drop("_last")
    held = j.filter(F.col("crop_year_beg") == F.col("_last")).select(
        "publisher", "commodity", "release", "country", F.col("value_1k_bags").alias("actual"))
    fc = reports.forecast_next_production(train).join(held, ["publisher", "commodity", "release", "country"])
    err = fc.select((F.abs(F.col("forecast_1k_bags") - F.col("actual"))
                     / F.greatest(F.col("actual"), F.lit(1.0))).alias("e"))
    median = err.approxQuantile("e", [0.5], 0.001)[0]
    assert median < 0.5


def test_rolling_mean_by_year_value(spark):
    series = {"A": [(1990, 1.0), (1991, None), (1992, 3.0), (1995, 6.0)]}
    got = {r.crop_year_beg: r.mean_3y for r in reports.production_rolling_mean(
        crop_rows(spark, "total_production", series)).collect()}
    assert got == {1990: 1.0, 1991: 1.0, 1992: 2.0, 1995: 6.0}


def test_top_exporters_keep_ties(spark):
    series = {c: [(1990, v)] for c, v in zip("ABCDEFG", [9.0, 8.0, 7.0, 6.0, 5.0, 5.0, 4.0])}
    got = sorted((r.country, r.rank) for r in reports.top_exporters_by_crop_year(
        crop_rows(spark, "exports_crop_year", series)).collect())
    assert got == [("A", 1), ("B", 2), ("C", 3), ("D", 4), ("E", 5), ("F", 5)]


def test_approx_distinct_within_tolerance(spark, sf001):
    facts_df = jobs.facts_as_of(spark, sf001, "2999-01-01 00:00:00")
    exact = {(r.commodity, r.dataset): r.n for r in facts_df.groupBy("commodity", "dataset")
             .agg(F.countDistinct("country").alias("n")).collect()}
    approx = {(r.commodity, r.dataset): r.n_countries_approx
              for r in jobs.approx_distinct_countries(spark, sf001).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(spark, sf001):
    prices = jobs.tidy_indicator_prices(spark, sf001).filter(F.col("indicator_price_cents_per_lb").isNotNull())
    values = {}
    for r in prices.select("commodity", "indicator_name", "indicator_price_cents_per_lb").collect():
        values.setdefault((r.commodity, r.indicator_name), []).append(r.indicator_price_cents_per_lb)
    for r in jobs.approx_price_quantiles(spark, sf001).collect():
        v = np.sort(values[(r.commodity, r.indicator_name)])
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_impute_fills_only_blanks(spark):
    rows = [("p", "k", r, "imports", "A", str(y), v, 1) for r, y, v in [
        ("2020-01", 1990, 10.0), ("2020-01", 1991, None), ("2020-01", 1992, 14.0),
        ("2020-01", 1993, None), ("2021-01", 1993, 20.0), ("2021-01", 1994, None)]]
    df = spark.createDataFrame(rows, "publisher string, commodity string, release string, dataset string, "
                                     "country string, period string, value_1k_bags double, file_id bigint")
    got = {(r.release, r.period): (r.value_1k_bags, r.method) for r in facts.impute_missing_values(df).collect()}
    assert got[("2020-01", "1990")] == (10.0, None)
    assert got[("2020-01", "1991")] == (12.0, "interpolated")
    assert got[("2020-01", "1993")] == (20.0, "release")
    assert got[("2021-01", "1994")] == (20.0, "carried")


def test_impute_held_out(spark, sf001):
    """Hide reported values and check that imputation recovers them reasonably."""
    f = jobs.facts_as_of(spark, sf001, "2999-01-01 00:00:00").filter(F.col("dataset") == "total_production")
    hidden = f.withColumn("_hide", (F.xxhash64("country", "period") % 7 == 0) & F.col("value_1k_bags").isNotNull())
    masked = hidden.withColumn("value_1k_bags", F.when(F.col("_hide"), None).otherwise(F.col("value_1k_bags")))
    truth = hidden.filter("_hide").select("publisher", "commodity", "release", "dataset", "country", "period",
                                          F.col("value_1k_bags").alias("truth"))
    filled = facts.impute_missing_values(masked.drop("_hide")).join(
        truth, ["publisher", "commodity", "release", "dataset", "country", "period"])
    err = filled.select((F.abs(F.col("value_1k_bags") - F.col("truth")) / F.greatest(F.col("truth"), F.lit(1.0)))
                        .alias("e"))
    assert filled.filter(F.col("value_1k_bags").isNull()).count() == 0
    assert err.approxQuantile("e", [0.5], 0.001)[0] < 0.25


def restated(spark):
    """Three releases of one producer: a restated value, a blank filled in, and a new harvest group."""
    rows = [(release, year, value, group) for release, group, values in [
        ("2019-01", "April", (10.0, None, 12.0)), ("2020-01", "April", (10.0, 11.0, 13.0)), ("2021-01", "July", (10.0, 11.0, 13.0))]
        for year, value in zip((1990, 1991, 1992), values)]
    return spark.createDataFrame([("p", "k", r, "total_production", "A", g, f"{y}/{(y + 1) % 100}", y, y + 1, v, None, None)
                                  for r, y, v, g in rows], CROP)


def test_restated_values_between_releases(spark):
    rows = restated(spark).withColumn("period", F.col("crop_year"))
    got = sorted((r.period, r.prev_release, r.release, r.prev_value_1k_bags, r.value_1k_bags)
                 for r in facts.release_value_changes(rows).collect())
    assert got == [("1991/92", "2019-01", "2020-01", None, 11.0), ("1992/93", "2019-01", "2020-01", 12.0, 13.0)]


def test_changed_harvest_groups(spark):
    (row,) = reports.harvest_group_changes(restated(spark)).collect()
    assert (row.country, row.n_groups, row.first_release, row.last_release) == ("A", 2, "2019-01", "2021-01")
    assert reports.harvest_group_changes(restated(spark).filter("release < '2021'")).count() == 0


def test_latest_release_only(spark):
    rows = restated(spark).unionByName(restated(spark).filter("release < '2020'").withColumn("publisher", F.lit("q")))
    ledger = rows.withColumns({c: F.col("value_1k_bags") for c in ("closestock_1k_bags", "imports_1k_bags", "stock_adj_1k_bags")})
    got = sorted((r.publisher, r.latest_release, r.closestock_1k_bags or 0) for r in reports.latest_release_ledger(ledger).collect())
    assert got == [("p", "2021-01", v) for v in (10, 11, 13)] + [("q", "2019-01", v) for v in (0, 10, 12)]


def test_publishers_weigh_the_same(spark):
    rows = [("p", "2019-01", 1.0), ("p", "2020-01", None), ("q", "2019-06", 4.0), ("q", "2020-06", 8.0), ("r", "2018-01", 3.0)]
    table = spark.createDataFrame([(p, "k", r, "imports", "A", "1990", v) for p, r, v in rows],
                                  "publisher string, commodity string, release string, dataset string, country string, "
                                  "period string, value_1k_bags double")
    (row,) = facts.publisher_consensus(table).collect()
    assert (row.n_publishers, row.value_1k_bags, row.low, row.high, row.latest_release) == (3, 3.0, 1.0, 8.0, "2020-06")


def test_aliases_are_suggested_whatever_the_spelling(spark):
    names = lambda *rows: spark.createDataFrame([(r,) for r in rows], "country string")
    aliases = spark.createDataFrame([("producer", "COTE D'ARC", "Côte-d'Arc")], NAME_ALIASES)
    rows = reports.suggest_name_aliases(names("COTE D'ARC", "Same", "xy", "--", None), names("Côte-d'Arc", "Same", "XY.", "Other", None), aliases)
    assert sorted(tuple(r) for r in rows.collect()) == [("COTE D'ARC", "Côte-d'Arc", 1.0, 1, True), ("xy", "XY.", 1.0, 1, False)]


def test_constant_price_growth_has_no_slope(spark):
    """World prices grow by a tenth every year: equal changes but for rounding."""
    rows = [("p", "k", "r", c, "i", 1990 + y, 5.0 + (y * 7 % 4), float(w)) for c, series in
            (("A", [100 * 1.1 ** y for y in range(8)]), ("B", [100.0, 110, 99, 130, 120, 0, 50, 60])) for y, w in enumerate(series)]
    prices = spark.createDataFrame(rows, "publisher string, commodity string, release string, country string, indicator_name string, "
                                         "calendar_year int, price_paid_cents_per_lb double, indicator_price_cents_per_lb_ann double")
    got = {r.country: r for r in reports.price_pass_through(prices).collect()}
    assert (got["A"].n_same, got["A"].same_year, got["A"].next_year) == (7, None, None)
    assert (got["B"].n_same, got["B"].n_next) == (6, 5)
    g, w = [np.array([r[k] for r in rows[8:]]) for k in (6, 7)]
    ok = [1, 2, 3, 4, 5, 7]
    change = lambda v: np.array([v[i] / v[i - 1] - 1 for i in ok])
    assert got["B"].same_year == pytest.approx(np.polyfit(change(w), change(g), 1)[0])
