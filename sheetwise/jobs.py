"""Job entry points: each takes a session and the folder holding the input tables.

These are what a scheduler or notebook calls; each returns the lazy result
DataFrame of one job and leaves writing to the caller (see ``plans.build``
for the job that writes everything).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetwise.functions.text import GROWER_DATASETS, INDICATOR_DATASETS, RETAIL_DATASETS
from sheetwise.operators import balancing, ledger
from sheetwise.plans import deliveries, facts, markets, reports, sheets, tables
from sheetwise.plans.tables import Inputs
from sheetwise.sources.workbooks import decode_files


# Deliveries -------------------------------------------------------------

def dataset_names(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.dataset_names(Inputs(spark, root).sheet_files)


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).grid


def validate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return deliveries.validate_deliveries(t.sheet_files, t.sheet_rows)


def name_clash_report(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.name_clashes(Inputs(spark, root).sheet_files)


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.late_deliveries(Inputs(spark, root).sheet_files)


def set_completeness(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.set_completeness(Inputs(spark, root).sheet_files)


def repeated_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.repeated_sheet_rows(Inputs(spark, root).sheet_rows)


def revision_cell_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return deliveries.revision_cell_changes(t.sheet_files, t.sheet_rows)


# Sheets -----------------------------------------------------------------

def passthrough_sheets(spark: SparkSession, root: str) -> DataFrame:
    return sheets.passthrough_sheets(Inputs(spark, root).grid)


def sheet_layout_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return sheets.sheet_layout_profile(deliveries.winning_files(t.sheet_files), t.grid)


def quarantine_bad_cells(spark: SparkSession, root: str) -> DataFrame:
    return sheets.quarantine_bad_cells(Inputs(spark, root).grid)


def crop_year_labels(spark: SparkSession, root: str) -> DataFrame:
    return sheets.crop_year_labels(Inputs(spark, root).grid)


def sheet_cells_long(spark: SparkSession, root: str) -> DataFrame:
    return sheets.sheet_cells_long(Inputs(spark, root).grid)


def heading_fill_down(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return sheets.heading_fill_down(t.grid, t.label_rules)


def tidy_producer_crop_sheets(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).producer_crop


def tidy_producer_calendar_exports(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).producer_calendar


def tidy_member_trade(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).member_trade


def tidy_nonmember_trade(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).nonmember_trade


def tidy_grower_prices(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).grower_prices


def tidy_indicator_prices(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).indicator_prices


def tidy_retail_prices(spark: SparkSession, root: str) -> DataFrame:
    """The retail prices of all sets, written as an interim table of their own."""
    from sheetwise.plans.build import write_tables
    from sheetwise.session import run_folder
    prices = markets.tidy_retail_prices(Inputs(spark, root).grid)
    return write_tables({"retail_price_years": prices}, run_folder(spark, "tidy_retail_prices"))["retail_price_years"].select(prices.columns)


def annual_indicators(spark: SparkSession, root: str) -> DataFrame:
    return sheets.annual_indicators(Inputs(spark, root).indicator_prices)


# Ledger and final tables -------------------------------------------------

def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).stock_ledger


def population_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).population


def combined_entity_share(spark: SparkSession, root: str) -> DataFrame:
    return tables.combined_entity_share(Inputs(spark, root).trade_rows())


def combined_split_audit(spark: SparkSession, root: str) -> DataFrame:
    return tables.combined_split_audit(Inputs(spark, root).trade_rows())


def build_producer_cropyear(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return tables.producer_cropyear(t.stock_ledger, t.population, t.name_aliases)


def build_exports_calyear(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return tables.exports_calyear(t.producer_calendar, t.population, t.name_aliases)


def build_imports_re_exports(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return tables.imports_re_exports(t.trade, t.population, t.name_aliases)


def build_grower_vs_indicator(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).grower_vs_indicator


# Reports ---------------------------------------------------------------

def _producer_cropyear(t: Inputs) -> DataFrame:
    return tables.producer_cropyear(t.stock_ledger, t.population, t.name_aliases)


def _imports_re_exports(t: Inputs) -> DataFrame:
    return tables.imports_re_exports(t.trade, t.population, t.name_aliases)


def exports_crop_vs_calendar(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return reports.exports_crop_vs_calendar(t.producer_crop, t.producer_calendar)


def production_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.production_share(Inputs(spark, root).producer_crop)


def grower_price_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.grower_price_summary(Inputs(spark, root).grower_vs_indicator)


def sheet_total_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.sheet_total_check(Inputs(spark, root).facts)


def indicator_annual_vs_months(spark: SparkSession, root: str) -> DataFrame:
    return reports.indicator_annual_vs_months(sheets.indicator_cells(Inputs(spark, root).grid))


def unmapped_member_regions(spark: SparkSession, root: str) -> DataFrame:
    return reports.unmapped_member_regions(Inputs(spark, root).member_trade)


def entity_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    producers = t.producer_crop.select("country").unionByName(t.producer_calendar.select("country"))
    importers = t.trade.select("country")
    return reports.entity_crosswalk(producers, importers, t.name_aliases)


def indicator_name_matching(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return reports.indicator_name_matching(t.indicator_prices, t.grower_prices)


def harvest_group_balance(spark: SparkSession, root: str) -> DataFrame:
    return reports.harvest_group_balance(Inputs(spark, root).stock_ledger)


def regional_trade_balance(spark: SparkSession, root: str) -> DataFrame:
    return reports.regional_trade_balance(_imports_re_exports(Inputs(spark, root)))


def top_exporters_by_crop_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_exporters_by_crop_year(Inputs(spark, root).producer_crop)


def stock_to_use_ratio(spark: SparkSession, root: str) -> DataFrame:
    return reports.stock_to_use_ratio(Inputs(spark, root).stock_ledger)


def grower_share_of_indicator(spark: SparkSession, root: str) -> DataFrame:
    return reports.grower_share_of_indicator(Inputs(spark, root).grower_vs_indicator)


def indicator_monthly_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.indicator_monthly_change(Inputs(spark, root).indicator_prices)


def production_rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    return reports.production_rolling_mean(Inputs(spark, root).producer_crop)


def net_imports_per_capita(spark: SparkSession, root: str) -> DataFrame:
    return reports.net_imports_per_capita(_imports_re_exports(Inputs(spark, root)))


def per_capita_consumption(spark: SparkSession, root: str) -> DataFrame:
    return reports.per_capita_consumption(_producer_cropyear(Inputs(spark, root)))


def latest_release_ledger(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_release_ledger(_producer_cropyear(Inputs(spark, root)))


def harvest_group_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.harvest_group_changes(Inputs(spark, root).producer_crop)


def consumption_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return reports.consumption_trend_fit(Inputs(spark, root).producer_crop)


def forecast_next_production(spark: SparkSession, root: str) -> DataFrame:
    return reports.forecast_next_production(Inputs(spark, root).producer_crop)


def stock_roll_forward(spark: SparkSession, root: str) -> DataFrame:
    return ledger.roll_forward(Inputs(spark, root).stock_ledger)


def unmatched_population_names(spark: SparkSession, root: str) -> DataFrame:
    from sheetwise.operators.lookups import resolve_alias
    t = Inputs(spark, root)
    named = {
        "producer_cropyear": resolve_alias(t.stock_ledger, t.name_aliases, "producer"),
        "exports_calyear": resolve_alias(t.producer_calendar, t.name_aliases, "producer"),
        "imports_re_exports": resolve_alias(t.trade.select("country"), t.name_aliases, "importer"),
    }
    return reports.unmatched_population_names(named, t.population)


def world_trade_gap(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return reports.world_trade_gap(t.producer_calendar, t.trade)


def price_pass_through(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_pass_through(Inputs(spark, root).grower_vs_indicator)


def world_supply_balance(spark: SparkSession, root: str) -> DataFrame:
    return markets.world_supply_balance(Inputs(spark, root).trade_rows(markets.BALANCE_DATASETS))


def balanced_supply_ledger(spark: SparkSession, root: str) -> DataFrame:
    return balancing.balanced_ledger(Inputs(spark, root).stock_ledger)


def consumer_price_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """The parts of each retail price; the sheets of its four families are read once and kept as a checkpoint."""
    from sheetwise.session import checkpoint_root
    checkpoint_root(spark)
    t = Inputs(spark, root)
    families = (*RETAIL_DATASETS, *GROWER_DATASETS, *INDICATOR_DATASETS, "exports_calendar_year")
    t = t.over(t.grid.filter(t.grid["dataset"].isin(*families)).checkpoint())
    return markets.consumer_price_breakdown(markets.tidy_retail_prices(t.grid), t.grower_vs_indicator, t.producer_calendar)


def suggest_name_aliases(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return reports.suggest_name_aliases(entity_crosswalk(spark, root), t.population, t.name_aliases)


# Facts across releases -------------------------------------------------------

def upsert_revised_facts(spark: SparkSession, root: str) -> DataFrame:
    from sheetwise.streaming.jobs import replay_deliveries
    return replay_deliveries(spark, root)


def facts_as_of(spark: SparkSession, root: str, as_of: str = "2022-06-30 00:00:00") -> DataFrame:
    from pyspark.sql import functions as F
    t = Inputs(spark, root)
    landed = t.sheet_files.filter(F.col("landed_at") <= F.to_timestamp(F.lit(as_of)))
    return Inputs(spark, root, sheet_files=landed).tidy_facts


def release_value_changes(spark: SparkSession, root: str) -> DataFrame:
    return facts.release_value_changes(Inputs(spark, root).tidy_facts)


def value_coverage(spark: SparkSession, root: str) -> DataFrame:
    return facts.value_coverage(Inputs(spark, root).tidy_facts)


def publisher_consensus(spark: SparkSession, root: str) -> DataFrame:
    return facts.publisher_consensus(Inputs(spark, root).tidy_facts)


def approx_distinct_countries(spark: SparkSession, root: str) -> DataFrame:
    return facts.approx_distinct_countries(Inputs(spark, root).tidy_facts)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return facts.approx_price_quantiles(Inputs(spark, root).indicator_prices)


def impute_missing_values(spark: SparkSession, root: str) -> DataFrame:
    return facts.impute_missing_values(Inputs(spark, root).tidy_facts)


def alias_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    return facts.alias_chain_resolution(Inputs(spark, root).name_aliases)


# Writing everything ------------------------------------------------------------

def build_all_tables(spark: SparkSession, root: str) -> DataFrame:
    from sheetwise.plans import build
    from sheetwise.session import run_folder
    return build.build_all_tables(spark, root, run_folder(spark, "build_all_tables"))


def export_csv_tables(spark: SparkSession, root: str) -> DataFrame:
    from sheetwise.plans import build
    from sheetwise.session import run_folder
    return build.export_csv_tables(spark, root, run_folder(spark, "export_csv_tables"))


def export_interim_csv(spark: SparkSession, root: str) -> DataFrame:
    from sheetwise.plans import build
    from sheetwise.session import run_folder
    return build.export_interim_csv(spark, root, run_folder(spark, "export_interim_csv"))


def folder_to_tables(spark: SparkSession, root: str) -> DataFrame:
    from sheetwise.plans import inbox
    from sheetwise.session import run_folder
    return inbox.folder_to_tables(spark, root, run_folder(spark, "folder_to_tables"))


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The first sheet's rows of every workbook in the inbox; damaged files give an empty row."""
    files = spark.read.parquet(f"{root.rstrip('/')}/raw_files.parquet")
    return decode_files(files.filter(files["path"].endswith(".xlsx")))
