"""The stock ledger: closing stock, implied imports and the gap to next year's opening.

Each unit (thousands of bags, kg, lb) is balanced from its own columns:
``raw = round_even(open + production - consumption - exports, 2)``.  Closing
stock is ``raw`` floored at 0, implied imports the shortfall when ``raw`` is
negative; both are 0 when any input is missing.  Because every year starts
from its *reported* opening stock, the ledger is not recursive and needs no
iteration: one window per (set, country) supplies next year's opening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.numbers import mass_units, round_even

SET_KEYS = ["publisher", "commodity", "release"]
UNITS = ("1k_bags", "kg", "lb")
LEDGER_KEYS = ["country", "harvest_group", "crop_year", "crop_year_beg", "crop_year_end"]
MEASURE_DATASETS = {
    "openstock": "gross_opening_stocks",
    "production": "total_production",
    "consumption": "domestic_consumption",
    "exports": "exports_crop_year",
}

LEDGER_COLUMNS = (
    SET_KEYS + LEDGER_KEYS
    + [f"{m}_{u}" for m in ("openstock", "production", "consumption", "exports",
                            "closestock", "imports", "stock_adj") for u in UNITS]
)


def align_measures(crop_facts: DataFrame) -> DataFrame:
    """Put the four producer measures side by side, keyed on the opening-stock rows.

    Rows of the four crop-year datasets are unioned and grouped on the set
    and the five crop-year keys, so missing keys match each other and the
    four sheets meet in one group instead of three joins.  A key absent
    from the opening stocks is dropped.  Facts that are partitioned by set
    are shuffled neither for this nor for the ledger's look-ahead window.
    """
    aggs = []
    for measure, dataset in MEASURE_DATASETS.items():
        is_ds = F.col("dataset") == dataset
        aggs.append(F.first(F.when(is_ds, F.col("value_1k_bags")), ignorenulls=True).alias(measure))
    aggs.append(F.max((F.col("dataset") == MEASURE_DATASETS["openstock"]).cast("int")).alias("_has_open"))
    aligned = crop_facts.groupBy(*SET_KEYS, *LEDGER_KEYS).agg(*aggs)
    aligned = aligned.filter(F.col("_has_open") == 1).drop("_has_open")
    # Only the base unit is shuffled; kg and lb are exact functions of it.
    units = {}
    for measure in MEASURE_DATASETS:
        units.update(mass_units(F.col(measure), measure))
    return aligned.withColumns(units)


def balance(aligned: DataFrame) -> DataFrame:
    """Closing stock and implied imports in each unit."""
    cols = {}
    for u in UNITS:
        o, p, c, e = (F.col(f"{m}_{u}") for m in ("openstock", "production", "consumption", "exports"))
        raw = round_even(o + p - c - e, 2)
        complete = o.isNotNull() & p.isNotNull() & c.isNotNull() & e.isNotNull()
        cols[f"closestock_{u}"] = F.when(complete, F.greatest(F.lit(0.0), raw)).otherwise(F.lit(0.0))
        cols[f"imports_{u}"] = F.when(complete & (raw < 0), -raw).otherwise(F.lit(0.0))
    return aligned.withColumns(cols)


def stock_adjustment(balanced: DataFrame) -> DataFrame:
    """Next row's opening stock minus this row's closing stock, per (set, country).

    The next row is the next crop year present, even across a gap.  It is
    null on a country's last row and for a null country; it is not rounded.
    """
    w = Window.partitionBy(*SET_KEYS, "country").orderBy(
        F.col("crop_year_beg").asc_nulls_last(), F.col("crop_year").asc_nulls_last(),
        F.col("harvest_group").asc_nulls_last())
    cols = {}
    for u in UNITS:
        nxt = F.lead(F.col(f"openstock_{u}")).over(w)
        cols[f"stock_adj_{u}"] = F.when(F.col("country").isNotNull(), nxt - F.col(f"closestock_{u}"))
    return balanced.withColumns(cols)


def stock_ledger(crop_facts: DataFrame) -> DataFrame:
    """The full ledger in its declared column order."""
    return stock_adjustment(balance(align_measures(crop_facts))).select(*LEDGER_COLUMNS)


def roll_forward(ledger: DataFrame) -> DataFrame:
    """Stocks carried from year to year from each country's first opening stock.

    ``close = max(0, open + production - consumption - exports)`` with nulls as
    0, and a year opens with the close before it.  A (set, country) series is a
    few dozen crop years, folded in order inside one array.
    """
    keys = SET_KEYS + ["country"]
    year = F.struct(F.col("crop_year_beg").isNull().alias("no_beg"), "crop_year_beg",
                    F.col("crop_year").isNull().alias("no_label"), "crop_year",
                    *(F.coalesce(f"{c}_1k_bags", F.lit(0.0)).alias(c)
                      for c in ("openstock", "production", "consumption", "exports")))
    series = (ledger.filter(F.col("country").isNotNull()).groupBy(*keys)
              .agg(F.array_sort(F.collect_list(year)).alias("years")))

    def step(done, y):
        opening = done["close"]
        close = F.greatest(F.lit(0.0), opening + y["production"] - y["consumption"] - y["exports"])
        row = F.struct(y["crop_year_beg"].alias("crop_year_beg"), opening.alias("rolled_open_1k_bags"),
                       close.alias("rolled_close_1k_bags"))
        return F.struct(close.alias("close"), F.concat(done["rows"], F.array(row)).alias("rows"))

    none = F.array().cast("array<struct<crop_year_beg:int,rolled_open_1k_bags:double,rolled_close_1k_bags:double>>")
    start = F.struct(F.get("years", 0)["openstock"].alias("close"), none.alias("rows"))
    rolled = F.aggregate("years", start, step, lambda done: done["rows"])
    return series.select(*keys, F.inline(rolled))
