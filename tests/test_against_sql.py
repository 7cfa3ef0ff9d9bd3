"""Each job against an independent DuckDB statement of the same result."""

import pytest

from compare import diff, duck, duck_rows, rows_of
from grids import DATA_DIR
from sheetwise import jobs
from sheetwise.plans import sql

CHECKED = [
    "dataset_names", "ingest_workbooks", "validate_deliveries", "name_clash_report",
    "late_deliveries", "set_completeness", "repeated_sheet_rows", "passthrough_sheets",
    "quarantine_bad_cells", "crop_year_labels", "sheet_cells_long",
    "tidy_producer_crop_sheets", "tidy_producer_calendar_exports", "tidy_member_trade",
    "tidy_nonmember_trade", "tidy_grower_prices", "tidy_indicator_prices", "annual_indicators",
    "stock_ledger", "population_dimension", "combined_entity_share", "build_producer_cropyear",
    "build_exports_calyear", "build_imports_re_exports", "build_grower_vs_indicator",
    "production_share", "top_exporters_by_crop_year", "harvest_group_balance",
    "stock_to_use_ratio", "alias_chain_resolution",
    "heading_fill_down", "sheet_layout_profile", "revision_cell_changes", "exports_crop_vs_calendar",
    "sheet_total_check", "indicator_annual_vs_months", "unmapped_member_regions", "entity_crosswalk",
    "indicator_name_matching", "grower_price_summary", "grower_share_of_indicator",
    "regional_trade_balance", "net_imports_per_capita", "per_capita_consumption",
    "latest_release_ledger", "indicator_monthly_change", "production_rolling_mean",
    "harvest_group_changes", "consumption_trend_fit", "unmatched_population_names",
    "value_coverage", "release_value_changes", "combined_split_audit", "facts_as_of",
    "world_trade_gap", "price_pass_through", "publisher_consensus",
    "tidy_retail_prices", "consumer_price_breakdown", "world_supply_balance",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    root = f"{DATA_DIR}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, data, name):
    root, con = data
    df = getattr(jobs, name)(spark, root)
    cols = df.columns
    d = diff(rows_of(df, cols), duck_rows(con, getattr(sql, name.upper()), cols))
    assert not d, d
