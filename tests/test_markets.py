"""Footnotes of retail prices, and factors that make every year lead to the next."""

import numpy as np
import pytest
from sheetwise import jobs
from sheetwise.operators.balancing import balance_factors, balanced_ledger


def gaps(rows):
    """How far each bound year of one country's balanced rows is from the next opening stock, relatively."""
    for a, b in zip(rows, rows[1:]):
        into = a["openstock_1k_bags"] + a["production_1k_bags"] + a["imports_1k_bags"]
        out = a["consumption_1k_bags"] + a["exports_1k_bags"] + b["openstock_1k_bags"]
        yield abs(into - out) / max(into, out)


@pytest.mark.parametrize("spread", [1, 6])
def test_factors_balance_every_bound_year(spread):
    rng = np.random.default_rng(spread)
    opening, inflow, outflow = 10 ** rng.uniform(-spread, spread, (3, 300, 40))
    opening[rng.random(opening.shape) < 0.2] = 0
    bound = rng.random(opening.shape) < 0.9
    bound[:, -1] = False
    f = balance_factors(opening.copy(), inflow, outflow, bound)
    before = np.concatenate([np.ones((300, 1)), f[:, :-1]], axis=1)
    stock = opening * f / before
    into, out = stock[:, :-1] + inflow[:, :-1] * f[:, :-1], outflow[:, :-1] / f[:, :-1] + stock[:, 1:]
    assert (np.abs(into - out) / np.maximum(into, out))[bound[:, :-1]].max() < 1e-9
    assert (f[~bound] == 1).all() and (f > 0).all()


def test_ledgers_balance_and_keep_their_rows(spark, sf001):
    names = ("openstock", "production", "imports", "consumption", "exports")
    given = {}
    for r in jobs.stock_ledger(spark, sf001).filter("country is not null").collect():
        given.setdefault((r.publisher, r.commodity, r.release, r.country), []).append(r)
    got = {(r.publisher, r.commodity, r.release, r.country, r.crop_year): r for r in jobs.balanced_supply_ledger(spark, sf001).collect()}
    assert len(got) == sum(map(len, given.values()))
    changed = 0
    for key, rows in given.items():
        rows.sort(key=lambda r: (r.crop_year_beg, r.crop_year))
        balanced = [got[(*key, r.crop_year)] for r in rows]
        for i, (r, b) in enumerate(zip(rows, balanced)):
            values = [r[f"{n}_1k_bags"] for n in names] + [rows[i + 1].openstock_1k_bags if i + 1 < len(rows) else None]
            if None in values or min(values) < 0 or sum(values[:3]) <= 0 or sum(values[3:]) <= 0:
                assert b.factor == 1
            else:
                assert next(gaps(balanced[i:i + 2])) < 1e-9
                changed += b.factor != 1
            assert [b[f"{n}_1k_bags"] is None for n in names] == [v is None for v in values[:5]]
    assert changed > 100


def test_balanced_countries_are_unchanged(spark):
    rows = [("p", "k", "r", "A", "April", f"{y}/", y, 10.0, 5.0, 3.0, 2.0, 0.0) for y in (1990, 1991, 1992)]
    table = spark.createDataFrame(rows + [("p", "k", "r", None, None, "x", None, 1.0, 1.0, 1.0, 1.0, 1.0)],
                                  "publisher string, commodity string, release string, country string, harvest_group string, "
                                  "crop_year string, crop_year_beg int, openstock_1k_bags double, production_1k_bags double, "
                                  "consumption_1k_bags double, exports_1k_bags double, imports_1k_bags double")
    assert [r.factor for r in balanced_ledger(table).collect()] == [1.0] * 3
    assert balanced_ledger(table.limit(0)).count() == 0
