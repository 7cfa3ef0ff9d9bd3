"""Adjust reported stocks and flows in proportion until every year leads to the next one's opening stock."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERIES = ["publisher", "commodity", "release", "country"]
FIGURES = ("openstock", "production", "consumption", "exports", "imports")


def balance_factors(opening: np.ndarray, inflow: np.ndarray, outflow: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """The factor of every year of several series, one a row; 1 in years that aren't bound.

    With ``x`` as the factors' logarithms, the balanced years are where

        sum of opening[i] exp(x[i] - x[i-1]) + inflow[i] exp(x[i]) + outflow[i] exp(-x[i])

    is least, which is a convex problem.  Newton steps solve one tridiagonal
    system a series, all series at once; the step length ln(1 + b) / b, with b
    the largest change of an exponent, makes each step lead downwards.
    """
    count, years = opening.shape
    opening = np.concatenate([opening, np.zeros((count, 1))], axis=1)
    touched = bound.copy()
    touched[:, 1:] |= bound[:, :-1]
    opening[:, :years][~touched] = 0
    x = np.zeros((count, years))
    last = np.full(count, np.inf)
    live = np.flatnonzero(bound.any(axis=1))
    while len(live):
        here, free = x[live], bound[live]
        around = np.pad(here, ((0, 0), (1, 1)))
        carried = opening[live] * np.exp(around[:, 1:] - around[:, :-1])
        gains, losses = inflow[live] * np.exp(here), outflow[live] * np.exp(-here)
        slope = np.where(free, carried[:, :-1] + gains - losses - carried[:, 1:], 0)
        middle = np.where(free, carried[:, :-1] + gains + losses + carried[:, 1:], 1)
        beside = np.where(free[:, 1:] & free[:, :-1], -carried[:, 1:-1], 0)
        step = solve_tridiagonal(middle, beside, -slope)
        moved = np.pad(step, ((0, 0), (1, 1)))
        most = np.maximum(np.abs(step).max(axis=1), np.abs(np.diff(moved, axis=1)).max(axis=1))
        x[live] += step * np.where(most > 0, np.log1p(most) / np.where(most > 0, most, 1), 1)[:, None]
        # Near the end every step squares the error, until only rounding is left.
        more = (most > 1e-6) | ((most > 0) & (most < last[live] / 2))
        last[live] = most
        live = live[more]
    return np.exp(x)


def solve_tridiagonal(middle: np.ndarray, beside: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solutions of symmetric tridiagonal systems, one a row."""
    middle, right = middle.copy(), right.copy()
    for i in range(1, middle.shape[1]):
        ratio = beside[:, i - 1] / middle[:, i - 1]
        middle[:, i] -= ratio * beside[:, i - 1]
        right[:, i] -= ratio * right[:, i - 1]
    right[:, -1] /= middle[:, -1]
    for i in range(middle.shape[1] - 2, -1, -1):
        right[:, i] = (right[:, i] - beside[:, i] * right[:, i + 1]) / middle[:, i]
    return right


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _factors(opening: pd.Series, inflow: pd.Series, outflow: pd.Series, bound: pd.Series) -> pd.Series:
    lengths = opening.str.len().to_numpy()
    filled = np.arange(lengths.max(initial=0)) < lengths[:, None]

    def matrix(rows: pd.Series, kind):
        out = np.zeros(filled.shape, kind)
        out[filled] = np.concatenate(rows.to_list())
        return out

    found = balance_factors(*(matrix(rows, float) for rows in (opening, inflow, outflow)), matrix(bound, bool))
    return pd.Series([row[:n] for row, n in zip(found, lengths)])


def balanced_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger's figures in 1k bags, adjusted so that every bound year leads exactly to the next opening stock.

    A year's factor multiplies what comes in and divides what goes out; its
    opening stock is multiplied by its factor over that of the year before.  Years
    are bound if all figures and the next opening stock are there and none is
    negative.  A series is one country's crop years in a set: a few dozen.
    """
    figures = [F.col(f"{name}_1k_bags").alias(name) for name in FIGURES]
    year = F.struct(*[c for name in ("crop_year_beg", "crop_year", "harvest_group")
                      for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))], *figures)
    series = (ledger.filter(F.col("country").isNotNull()).groupBy(*SERIES)
              .agg(F.array_sort(F.collect_list(year)).alias("years")))
    # A year of which any figure is null has a null sum, so it isn't bound.
    rows = series.withColumn("years", F.transform("years", lambda y, i: y.withField(
        "next", F.get(F.col("years"), i + 1)["openstock"])))

    def inflow(y):
        return y["production"] + y["imports"]

    def outflow(y):
        return y["consumption"] + y["exports"]

    def bound(y):
        all_in, all_out = y["openstock"] + inflow(y), outflow(y) + y["next"]
        least = F.least(*(y[name] for name in (*FIGURES, "next")))
        return F.coalesce((all_in > 0) & (all_out > 0) & (least >= 0), F.lit(False))

    def each(value, none):
        return F.transform("years", lambda y: F.coalesce(value(y), F.lit(none)))

    factors = _factors(each(lambda y: y["openstock"], 0.0), each(inflow, 0.0), each(outflow, 0.0), each(bound, False))
    rows = rows.withColumn("factors", factors).select(
        *SERIES, "factors", F.posexplode("years").alias("_at", "_year"))
    factor, before = F.get("factors", F.col("_at")), F.when(F.col("_at") > 0, F.get("factors", F.col("_at") - 1)).otherwise(1.0)
    y = F.col("_year")
    balanced = {"openstock": y["openstock"] * factor / before, "production": y["production"] * factor,
                "consumption": y["consumption"] / factor, "exports": y["exports"] / factor, "imports": y["imports"] * factor}
    return rows.select(*SERIES, y["crop_year"].alias("crop_year"),
                       *[value.alias(f"{name}_1k_bags") for name, value in balanced.items()], factor.alias("factor"))
