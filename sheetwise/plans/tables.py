"""The analysis tables: supply ledger, exports, trade and prices, with population.

Each builder takes DataFrames and returns a lazy DataFrame; nothing here
collects.  ``Inputs`` bundles the input tables and the shared
intermediate results (current grid, melted sheet facts) so that one job
scans the sheet rows once even when it builds several tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions.numbers import mass_units
from sheetwise.functions.text import (
    GROWER_DATASETS, MEMBER_DATASETS, NONMEMBER_DATASETS, PRODUCER_CROP_DATASETS,
    PRODUCER_DATASETS,
)
from sheetwise.operators import entities, ledger
from sheetwise.operators.lookups import bounded_broadcast, enrich_by_year, resolve_alias
from sheetwise.plans import deliveries, facts, sheets
from sheetwise.sources.tables import Tables

SET_KEYS = ["publisher", "commodity", "release"]
TRADE_KEYS = SET_KEYS + ["dataset"]


class Inputs(Tables):
    """Input tables plus the intermediate results most jobs share."""

    def __init__(self, spark: SparkSession, root: str, **given: DataFrame):
        """``given`` tables or results, by attribute name, take the place of those of ``root``."""
        super().__init__(spark, root)
        self._given = given
        self.__dict__.update(given)

    def over(self, grid: DataFrame, together=deliveries.by_set) -> Inputs:
        """The same inputs with another current grid, such as a written one, its rows brought together by set."""
        return Inputs(self.spark, self.root, **{**self._given, "grid": together(grid, self.sheet_files.count())})

    @cached_property
    def grid(self) -> DataFrame:
        """The current grid of all deliveries in ``sheet_files``."""
        return deliveries.current_grid(self.sheet_files, self.sheet_rows)

    @cached_property
    def facts(self) -> DataFrame:
        """Melted, labelled cells of every family that carries label rules."""
        datasets = PRODUCER_DATASETS + MEMBER_DATASETS + NONMEMBER_DATASETS + GROWER_DATASETS
        return sheets.sheet_facts(self.grid, self.label_rules, datasets)

    @cached_property
    def population(self) -> DataFrame:
        """The population dimension, kept in memory: it is small and joined more than once."""
        dim = entities.population_dimension(self.population_estimates, self.composite_members)
        return bounded_broadcast(dim.cache())

    @cached_property
    def producer_crop(self) -> DataFrame:
        return sheets.tidy_producer_crop(self.facts)

    @cached_property
    def producer_calendar(self) -> DataFrame:
        return sheets.tidy_producer_calendar(self.facts)

    def trade_rows(self, datasets=MEMBER_DATASETS + NONMEMBER_DATASETS) -> DataFrame:
        """Trade rows with the jointly reported pair split: its rule, part, share and filled values."""
        cells = sheets.trade_facts(self.grid, self.label_rules, self.combined_entities, datasets)
        return sheets.trade_rows(cells, self.region_map, datasets)

    @cached_property
    def trade(self) -> DataFrame:
        """Member and non-member trade after the split, with units and source file."""
        return trade_table(self.trade_rows())

    @cached_property
    def member_trade(self) -> DataFrame:
        return self.trade.filter(F.col("dataset").isin(*MEMBER_DATASETS)).select(*TRADE_COLUMNS)

    @cached_property
    def nonmember_trade(self) -> DataFrame:
        return self.trade.filter(F.col("dataset").isin(*NONMEMBER_DATASETS)).select(*TRADE_COLUMNS)

    @cached_property
    def grower_prices(self) -> DataFrame:
        return sheets.tidy_grower_prices(self.facts)

    @cached_property
    def indicator_prices(self) -> DataFrame:
        return sheets.tidy_indicator_prices(self.grid)

    @cached_property
    def grower_vs_indicator(self) -> DataFrame:
        return sheets.grower_vs_indicator(self.grid, self.label_rules)

    @cached_property
    def stock_ledger(self) -> DataFrame:
        return ledger.stock_ledger(self.producer_crop)

    @cached_property
    def tidy_facts(self) -> DataFrame:
        """Producer crop-year, member and non-member facts with their source file."""
        return facts.facts_from_trade(self.trade_rows(PRODUCER_CROP_DATASETS + MEMBER_DATASETS + NONMEMBER_DATASETS))


TRADE_COLUMNS = TRADE_KEYS + ["region", "country", "ico_member", "calendar_year",
                              "value_1k_bags", "value_kg", "value_lb"]


def trade_table(rows: DataFrame) -> DataFrame:
    """Trade after the split: combined rows dropped, filled values in mass units."""
    kept = rows.filter(F.col("part").isNull() | (F.col("part") != "combined"))
    return kept.select(
        *TRADE_KEYS, "region", "country", "ico_member", "calendar_year",
        *[c.alias(n) for n, c in mass_units(F.col("filled"), "value").items()], "file_id")


def combined_entity_share(rows: DataFrame) -> DataFrame:
    """The first part's share of each jointly reported pair, per set and member dataset."""
    rules = rows.filter(F.col("combined").isNotNull())
    return rules.groupBy(*TRADE_KEYS, "combined").agg(F.first("share").alias("share"))


def combined_split_audit(rows: DataFrame) -> DataFrame:
    """Per year, the combined figure beside both parts as reported and as filled."""
    rules = rows.filter(F.col("combined").isNotNull())

    def pick(part: str, col: str):
        return F.first(F.when(F.col("part") == part, F.col(col)), ignorenulls=True)

    g = rules.groupBy(*TRADE_KEYS, "combined", "calendar_year").agg(
        pick("combined", "value").alias("_combined"),
        pick("first", "value").alias("first_reported"),
        pick("second", "value").alias("second_reported"),
        pick("first", "filled").alias("first_out"),
        pick("second", "filled").alias("second_out"))
    return g.select(*TRADE_KEYS, "calendar_year", F.col("_combined").alias("combined"),
                    "first_reported", "second_reported", "first_out", "second_out")


def producer_cropyear(stock_ledger: DataFrame, population: DataFrame, aliases: DataFrame) -> DataFrame:
    """The final supply ledger with population at the start, middle and end of each crop year."""
    named = resolve_alias(stock_ledger, aliases, "producer")
    beg = enrich_by_year(named, population, "join_name", "crop_year_beg",
                         {"population_beg": "population_boy", "population_mid": "population_mid"})
    end = enrich_by_year(beg, population, "join_name", "crop_year_end",
                         {"population_end": "population_boy"})
    return end.select(*ledger.LEDGER_COLUMNS, "population_beg", "population_mid", "population_end")


def exports_calyear(calendar: DataFrame, population: DataFrame, aliases: DataFrame) -> DataFrame:
    """Calendar-year exports with 1 January and 1 July population."""
    named = resolve_alias(calendar, aliases, "producer")
    j = enrich_by_year(named, population, "join_name", "calendar_year",
                       {"population_boy": "population_boy", "population_mid": "population_mid"})
    return j.select(*SET_KEYS, "country", "calendar_year", "exports_1k_bags", "exports_kg",
                    "exports_lb", "population_boy", "population_mid")


def pair_flows(trade: DataFrame) -> DataFrame:
    """Imports beside re-exports per set, region, country, membership and year.

    Equivalent to a full outer join of each family's imports and re-exports
    on those keys with missing keys matching each other: all trade rows are
    grouped on the keys in one shuffle, so a null region still gives one row
    per country and year, and member and non-member rows never meet because
    their membership differs.
    """
    imports = F.col("dataset").isin("imports", "non_member_imports")
    keys = SET_KEYS + ["region", "country", "ico_member", "calendar_year"]
    aggs = [F.first(F.when(is_flow, F.col("value_1k_bags")), ignorenulls=True).alias(prefix)
            for is_flow, prefix in ((imports, "imports"), (~imports, "re_exports"))]
    paired = trade.groupBy(*keys).agg(*aggs)
    # Only the base unit is shuffled; kg and lb are exact functions of it.
    return paired.withColumns({**mass_units(F.col("imports"), "imports"),
                               **mass_units(F.col("re_exports"), "re_exports")})


def imports_re_exports(trade: DataFrame, population: DataFrame, aliases: DataFrame) -> DataFrame:
    """Member and non-member trade in one table, with population."""
    named = resolve_alias(pair_flows(trade), aliases, "importer")
    j = enrich_by_year(named, population, "join_name", "calendar_year",
                       {"population_boy": "population_boy", "population_mid": "population_mid"})
    return j.select(*SET_KEYS, "region", "country", "ico_member", "calendar_year",
                    *[f"{m}_{u}" for m in ("imports", "re_exports") for u in ledger.UNITS],
                    "population_boy", "population_mid")


def grower_vs_indicator(grower: DataFrame, annual: DataFrame) -> DataFrame:
    """Each grower price beside the annual indicator price of its category and year, from their tidy tables."""
    keys = SET_KEYS + ["indicator_name", "calendar_year"]
    j = grower.join(annual, keys, "left")
    return j.select(*SET_KEYS, "country", "indicator_name", "calendar_year",
                    "price_paid_cents_per_lb", "price_paid_dollars_per_lb",
                    "indicator_price_cents_per_lb_ann", "indicator_price_dollars_per_lb_ann")
