"""Analysis reports built on the tidy and final tables.

Group sizes in the windows below are bounded by the sheets themselves: a
(set, country) series holds one row per crop year, a (set, crop year) group
one row per country.  Reports that summarise over all releases use
aggregates with map-side combining instead of windows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.functions.numbers import safe_ratio
from sheetwise.functions.text import strip_label
from sheetwise.operators.lookups import bounded_broadcast

SET_KEYS = ["publisher", "commodity", "release"]

# English month names, January first, for ordering monthly price rows.
MONTHS = ("january", "february", "march", "april", "may", "june", "july",
          "august", "september", "october", "november", "december")


def exports_crop_vs_calendar(crop: DataFrame, calendar: DataFrame) -> DataFrame:
    """Crop-year exports beside calendar-year exports of the crop year's starting year."""
    a = crop.filter(F.col("dataset") == "exports_crop_year").select(
        *SET_KEYS, "country", F.col("crop_year_beg").alias("year"),
        F.col("value_1k_bags").alias("_crop"), F.lit(1).alias("_side"))
    b = calendar.select(*SET_KEYS, "country", F.col("calendar_year").alias("year"),
                        F.col("exports_1k_bags").alias("_crop"), F.lit(2).alias("_side"))
    both = a.unionByName(b).groupBy(*SET_KEYS, "country", "year").agg(
        F.first(F.when(F.col("_side") == 1, F.col("_crop")), ignorenulls=True).alias("crop_year_exports_1k_bags"),
        F.first(F.when(F.col("_side") == 2, F.col("_crop")), ignorenulls=True).alias("calendar_exports_1k_bags"))
    return both.withColumn("difference",
                           F.col("crop_year_exports_1k_bags") - F.col("calendar_exports_1k_bags"))


def production_share(crop: DataFrame) -> DataFrame:
    """Each producer's share of its set's reported production in a crop year."""
    p = crop.filter((F.col("dataset") == "total_production") & F.col("value_1k_bags").isNotNull())
    total = F.sum("value_1k_bags").over(Window.partitionBy(*SET_KEYS, "crop_year"))
    return p.select(*SET_KEYS, "country", "crop_year",
                    safe_ratio(F.col("value_1k_bags"), total).alias("share"))


def grower_price_summary(grower_vs_indicator: DataFrame) -> DataFrame:
    """Average grower price per category and year beside the annual indicator price."""
    return grower_vs_indicator.groupBy(*SET_KEYS, "indicator_name", "calendar_year").agg(
        F.count("price_paid_cents_per_lb").alias("n_countries"),
        F.avg("price_paid_cents_per_lb").alias("mean_cents"),
        F.first("indicator_price_cents_per_lb_ann", ignorenulls=True).alias("indicator_cents_ann"))


def sheet_total_check(facts: DataFrame) -> DataFrame:
    """Each producer sheet's printed Total row against the sum of its country rows."""
    datasets = ("total_production", "domestic_consumption", "gross_opening_stocks",
                "exports_crop_year", "exports_calendar_year")
    f = facts.filter(F.col("dataset").isin(*datasets))
    is_total = F.col("label") == "Total"
    g = f.groupBy(*SET_KEYS, "dataset", "file_id", "position", "header").agg(
        F.min(F.when(is_total, F.struct("row_no", "value"))).alias("_total"),
        F.coalesce(F.sum(F.when(F.col("role").isNull(), F.col("value"))), F.lit(0.0)).alias("members_sum"))
    g = g.filter(F.col("_total").isNotNull())
    reported = F.col("_total.value")
    return g.select(*SET_KEYS, "dataset", "header", reported.alias("reported"), "members_sum",
                    (reported - F.col("members_sum")).alias("difference"))


def indicator_annual_vs_months(indicator_cells: DataFrame) -> DataFrame:
    """Each published annual indicator price against the mean of that year's months."""
    month = ~F.col("is_year_row")
    g = indicator_cells.groupBy(*SET_KEYS, "indicator_name", "calendar_year").agg(
        F.max(F.col("is_year_row").cast("int")).alias("_has_year"),
        F.first(F.when(F.col("is_year_row"), F.col("cents")), ignorenulls=True).alias("published"),
        F.count(F.when(month, F.col("cents"))).alias("n_months"),
        F.avg(F.when(month, F.col("cents"))).alias("monthly_mean"))
    return g.filter(F.col("_has_year") == 1).select(
        *SET_KEYS, "indicator_name", "calendar_year", "published", "n_months", "monthly_mean",
        (F.col("published") - F.col("monthly_mean")).alias("difference"))


def unmapped_member_regions(member_trade: DataFrame) -> DataFrame:
    """Member countries that the region lookup does not cover, per set and dataset."""
    return (member_trade.filter(F.col("region").isNull())
            .select(*SET_KEYS, "dataset", "country").distinct())


def entity_crosswalk(producer_names: DataFrame, importer_names: DataFrame,
                     aliases: DataFrame) -> DataFrame:
    """Every country name of the tidy sheets with the name used to join population."""
    names = (producer_names.select(F.lit("producer").alias("alias_set"), "country")
             .unionByName(importer_names.select(F.lit("importer").alias("alias_set"), "country"))
             .filter(F.col("country").isNotNull()).distinct())
    links = bounded_broadcast(aliases.select(
        F.col("alias_set").alias("_a_set"), F.col("name").alias("_a_name"), "population_name"))
    j = names.join(links, (names["alias_set"] == links["_a_set"])
                   & (names["country"] == links["_a_name"]), "left")
    return j.select("alias_set", "country",
                    F.coalesce(F.col("population_name"), F.col("country")).alias("join_name"),
                    F.col("_a_name").isNotNull().alias("aliased"))


def indicator_name_matching(indicator_prices: DataFrame, grower_prices: DataFrame) -> DataFrame:
    """Indicator column names beside grower price categories, per set."""
    a = indicator_prices.select(*SET_KEYS, "indicator_name", F.lit(1).alias("_side"))
    b = grower_prices.select(*SET_KEYS, "indicator_name", F.lit(2).alias("_side"))
    return a.unionByName(b).groupBy(*SET_KEYS, "indicator_name").agg(
        F.max(F.col("_side") == 1).alias("in_indicators"),
        F.max(F.col("_side") == 2).alias("in_growers"))


def harvest_group_balance(stock_ledger: DataFrame) -> DataFrame:
    """Supply balance totals per harvest group and crop year."""
    cols = ("openstock", "production", "consumption", "exports", "closestock")
    return stock_ledger.groupBy(*SET_KEYS, "harvest_group", "crop_year").agg(
        *[F.sum(f"{c}_1k_bags").alias(f"{c}_1k_bags") for c in cols],
        F.count("*").alias("n_countries"))


def regional_trade_balance(trade: DataFrame) -> DataFrame:
    """Imports, re-exports and net imports per region, membership and year."""
    g = trade.groupBy(*SET_KEYS, "ico_member", "region", "calendar_year").agg(
        F.sum("imports_1k_bags").alias("imports_1k_bags"),
        F.sum("re_exports_1k_bags").alias("re_exports_1k_bags"))
    net = F.col("imports_1k_bags") - F.coalesce(F.col("re_exports_1k_bags"), F.lit(0.0))
    return g.withColumn("net_imports_1k_bags", net)


def top_exporters_by_crop_year(crop: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` largest exporters per set and crop year, ties at the cut included."""
    e = crop.filter((F.col("dataset") == "exports_crop_year") & F.col("value_1k_bags").isNotNull()
                    & F.col("country").isNotNull())
    w = Window.partitionBy(*SET_KEYS, "crop_year").orderBy(F.col("value_1k_bags").desc())
    ranked = e.select(*SET_KEYS, "crop_year", "country",
                      F.col("value_1k_bags").alias("exports_1k_bags"),
                      F.rank().over(w).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= top)


def stock_to_use_ratio(stock_ledger: DataFrame) -> DataFrame:
    """Closing stock as a share of domestic consumption."""
    return stock_ledger.select(
        *SET_KEYS, "country", "crop_year",
        safe_ratio(F.col("closestock_1k_bags"), F.col("consumption_1k_bags")).alias("ratio"))


def grower_share_of_indicator(grower_vs_indicator: DataFrame) -> DataFrame:
    """What growers receive as a share of their category's annual indicator price."""
    return grower_vs_indicator.select(
        *SET_KEYS, "country", "indicator_name", "calendar_year",
        safe_ratio(F.col("price_paid_cents_per_lb"), F.col("indicator_price_cents_per_lb_ann")).alias("share"))


def month_number(label):
    """1-12 for an English month name (any case, white space stripped), else null."""
    m = F.lower(strip_label(label))
    expr = F.lit(None).cast("int")
    for i, name in enumerate(MONTHS, start=1):
        expr = F.when(m == name, F.lit(i)).otherwise(expr)
    return expr


def indicator_monthly_change(indicator_prices: DataFrame) -> DataFrame:
    """Month-on-month relative change of each indicator price, across gaps."""
    m = indicator_prices.withColumn("month", month_number(F.col("calendar_month")))
    m = m.filter(F.col("month").isNotNull())
    w = Window.partitionBy(*SET_KEYS, "indicator_name").orderBy("calendar_year", "month")
    prev = F.lag("indicator_price_cents_per_lb").over(w)
    change = F.when(prev != 0, F.col("indicator_price_cents_per_lb") / prev - F.lit(1.0))
    return m.select(*SET_KEYS, "indicator_name", "calendar_year", "month", change.alias("change"))


def production_rolling_mean(crop: DataFrame, years: int = 3) -> DataFrame:
    """Mean production over the current and previous ``years - 1`` crop years, by year value."""
    p = crop.filter((F.col("dataset") == "total_production") & F.col("country").isNotNull())
    w = (Window.partitionBy(*SET_KEYS, "country").orderBy("crop_year_beg")
         .rangeBetween(-(years - 1), 0))
    return p.select(*SET_KEYS, "country", "crop_year_beg",
                    F.avg("value_1k_bags").over(w).alias("mean_3y"))


def net_imports_per_capita(trade: DataFrame) -> DataFrame:
    """Net imports per person, in kilograms."""
    net = F.col("imports_kg") - F.coalesce(F.col("re_exports_kg"), F.lit(0.0))
    return trade.select(*SET_KEYS, "ico_member", "country", "calendar_year",
                        safe_ratio(net, F.col("population_mid")).alias("kg_per_person"))


def per_capita_consumption(cropyear: DataFrame) -> DataFrame:
    """Domestic consumption per person, in kilograms."""
    return cropyear.select(*SET_KEYS, "country", "crop_year", "consumption_kg", "population_mid",
                           safe_ratio(F.col("consumption_kg"), F.col("population_mid")).alias("kg_per_person"))


def latest_release_ledger(cropyear: DataFrame) -> DataFrame:
    """The ledger rows of each publisher's newest release of each commodity."""
    # A window and no join, which would compute the ledger twice.
    latest = F.max("release").over(Window.partitionBy("publisher", "commodity"))
    known = cropyear.filter(F.col("publisher").isNotNull() & F.col("commodity").isNotNull())
    return known.withColumn("latest_release", latest).filter(F.col("release") == F.col("latest_release")).select(
        "publisher", "commodity", "latest_release", "country", "crop_year",
        "closestock_1k_bags", "imports_1k_bags", "stock_adj_1k_bags")


def harvest_group_changes(crop: DataFrame) -> DataFrame:
    """Producers placed in different harvest groups across a publisher's releases."""
    p = crop.filter((F.col("dataset") == "total_production") & F.col("country").isNotNull())
    g = p.groupBy("publisher", "commodity", "country").agg(
        (F.countDistinct("harvest_group")
         + F.max(F.col("harvest_group").isNull().cast("int"))).alias("n_groups"),
        F.min("release").alias("first_release"), F.max("release").alias("last_release"))
    return g.filter(F.col("n_groups") >= 2).withColumn("n_groups", F.col("n_groups").cast("bigint"))


def consumption_trend_fit(crop: DataFrame, min_points: int = 3) -> DataFrame:
    """Least-squares line of domestic consumption over crop years, per set and country."""
    c = crop.filter((F.col("dataset") == "domestic_consumption") & F.col("country").isNotNull()
                    & F.col("value_1k_bags").isNotNull())
    y, x = F.col("value_1k_bags"), F.col("crop_year_beg").cast("double")
    g = c.groupBy(*SET_KEYS, "country").agg(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.count("*").alias("n_points"))
    return g.filter(F.col("n_points") >= min_points)


def forecast_next_production(crop: DataFrame, min_trend_points: int = 3) -> DataFrame:
    """Forecast each producer's production for the crop year after its last reported one.

    With at least ``min_trend_points`` reported years the forecast is the
    least-squares trend line at the next year, floored at zero; with fewer
    it is the last reported value carried forward.
    """
    p = crop.filter((F.col("dataset") == "total_production") & F.col("country").isNotNull()
                    & F.col("value_1k_bags").isNotNull() & F.col("crop_year_beg").isNotNull())
    y, x = F.col("value_1k_bags"), F.col("crop_year_beg").cast("double")
    g = p.groupBy(*SET_KEYS, "country").agg(
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_icpt"),
        F.count("*").alias("n_points"),
        F.max("crop_year_beg").alias("last_crop_year_beg"),
        F.max_by(y, F.col("crop_year_beg")).alias("last_value_1k_bags"))
    nxt = F.col("last_crop_year_beg") + 1
    trend = F.greatest(F.lit(0.0), F.col("_icpt") + F.col("_slope") * nxt.cast("double"))
    use_trend = (F.col("n_points") >= min_trend_points) & F.col("_slope").isNotNull()
    return g.select(
        *SET_KEYS, "country", "last_crop_year_beg", nxt.alias("forecast_crop_year_beg"),
        "last_value_1k_bags",
        F.when(use_trend, trend).otherwise(F.col("last_value_1k_bags")).alias("forecast_1k_bags"),
        F.when(use_trend, F.lit("linear_trend")).otherwise(F.lit("last_value")).alias("method"),
        F.col("n_points").cast("bigint"))


def unmatched_population_names(tables: dict[str, DataFrame], population: DataFrame) -> DataFrame:
    """Countries of the final tables whose population join name is not in the dimension.

    ``tables`` maps a table name to a frame with ``country`` and ``join_name``.
    """
    names = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), "country", "join_name")
        names = part if names is None else names.unionByName(part)
    names = names.filter(F.col("country").isNotNull()).distinct()
    known = population.select(F.col("country").alias("_pop_country")).distinct()
    return names.join(known, names["join_name"] == known["_pop_country"], "left_anti")


def world_trade_gap(calendar: DataFrame, trade: DataFrame) -> DataFrame:
    """Reported exports against reported net imports per set and year, and the gaps so far.

    Goods still on their way cancel out in the running gap; misreported ones add up.
    """
    flows = (calendar.select(*SET_KEYS, "calendar_year", F.lit("exports").alias("flow"),
                             F.col("exports_1k_bags").alias("value"))
             .unionByName(trade.select(*SET_KEYS, "calendar_year",
                                       F.when(F.col("dataset").endswith("re_exports"), "re_exports")
                                       .otherwise("imports").alias("flow"),
                                       F.col("value_1k_bags").alias("value"))))
    sums = flows.filter(F.col("calendar_year").isNotNull()).groupBy(*SET_KEYS, "calendar_year").agg(
        *[F.sum(F.when(F.col("flow") == f, F.col("value"))).alias(f"{f}_1k_bags")
          for f in ("exports", "imports", "re_exports")])
    gap = F.col("exports_1k_bags") - (F.col("imports_1k_bags") - F.coalesce("re_exports_1k_bags", F.lit(0.0)))
    so_far = (Window.partitionBy(*SET_KEYS).orderBy("calendar_year")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sums.withColumn("gap_1k_bags", gap)
            .withColumn("running_gap_1k_bags", F.sum("gap_1k_bags").over(so_far)))


#: Relative price changes that differ by less are equal but for rounding.
SAME_CHANGE = 1e-12


def price_pass_through(prices: DataFrame, min_years: int = 3) -> DataFrame:
    """How growers' prices follow the yearly change of their category's price, at once and a year later.

    ``prices`` is the table of grower prices beside annual indicator prices.  A
    slope needs ``min_years`` years and different indicator changes.
    """
    series = SET_KEYS + ["country", "indicator_name"]
    by_year = Window.partitionBy(*series).orderBy("calendar_year")

    def before(column: str):
        """The value of the year before, if the series has that year."""
        return F.when(F.lag("calendar_year").over(by_year) == F.col("calendar_year") - 1, F.lag(column).over(by_year))

    def change(column: str):
        return F.try_divide(F.col(column), before(column)) - 1

    changes = (prices.filter(F.col("country").isNotNull())
               .withColumns({"_grower": change("price_paid_cents_per_lb"), "_world": change("indicator_price_cents_per_lb_ann")})
               .withColumn("_world_before", before("_world")))

    def fit(world: str, years: str, slope: str) -> list:
        w = F.when(F.col("_grower").isNotNull(), F.col(world))
        fits = (F.count(w) >= min_years) & (F.max(w) - F.min(w) > SAME_CHANGE)
        return [F.count(w).alias(years), F.when(fits, F.regr_slope("_grower", w)).alias(slope)]

    return changes.groupBy(*series).agg(*fit("_world", "n_same", "same_year"), *fit("_world_before", "n_next", "next_year"))


@F.pandas_udf(T.StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """Names without case, accents and punctuation: lower-case letters and digits between single spaces."""
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return re.sub(r"[\W_]+", " ", letters.lower()).strip()
    return names.map(plain)


def suggest_name_aliases(countries: DataFrame, population: DataFrame, aliases: DataFrame, top: int = 3) -> DataFrame:
    """For countries that the population data lacks, its most similar names.

    The score is the share of three-character pieces that both names have, of
    the name with fewer.  Names meet through their pieces, so only pairs that
    have one in common are compared.
    """
    def pieces(names: DataFrame, name: str) -> DataFrame:
        text = names.select(name).withColumn("_plain", plain_form(name)).filter("_plain <> ''")
        starts = F.sequence(F.lit(1), F.greatest(F.length("_plain") - 2, F.lit(1)))
        cut = F.array_distinct(F.transform(starts, lambda i: F.substring(F.col("_plain"), i, F.lit(3))))
        return (text.withColumn("_pieces", cut)
                .select(name, F.size("_pieces").alias(f"_{name}_pieces"), F.explode("_pieces").alias("_piece")))

    candidates = population.select(F.col("country").alias("candidate")).filter("candidate is not null").distinct()
    unknown = (countries.select("country").filter("country is not null").distinct()
               .join(candidates, F.col("country") == F.col("candidate"), "left_anti"))
    shared = (pieces(unknown, "country").join(pieces(candidates, "candidate"), "_piece")
              .groupBy("country", "candidate", "_country_pieces", "_candidate_pieces").agg(F.count("*").alias("_both")))
    scored = shared.select("country", "candidate",
                           (F.col("_both") / F.least("_country_pieces", "_candidate_pieces")).alias("score"))
    best = Window.partitionBy("country").orderBy(F.desc("score"))
    known = (aliases.select(F.col("name").alias("country"), F.col("population_name").alias("candidate")).distinct()
             .withColumn("_known", F.lit(True)))
    return (scored.withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= top)
            .join(known, ["country", "candidate"], "left")
            .select("country", "candidate", "score", "rank", F.coalesce("_known", F.lit(False)).alias("known")))
