"""Plan checks: windows are partitioned, nothing runs in Python, filters reach the scan."""

import re

import pytest

from sheetwise import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "MapInArrow", "PythonUDF")

BATCH_JOBS = [
    "dataset_names", "ingest_workbooks", "validate_deliveries", "name_clash_report", "late_deliveries",
    "set_completeness", "repeated_sheet_rows", "revision_cell_changes", "passthrough_sheets",
    "sheet_layout_profile", "quarantine_bad_cells", "crop_year_labels", "sheet_cells_long",
    "heading_fill_down", "tidy_producer_crop_sheets", "tidy_producer_calendar_exports",
    "tidy_member_trade", "tidy_nonmember_trade", "tidy_grower_prices", "tidy_indicator_prices",
    "annual_indicators", "stock_ledger", "population_dimension", "combined_entity_share",
    "combined_split_audit", "build_producer_cropyear", "build_exports_calyear",
    "build_imports_re_exports", "build_grower_vs_indicator", "exports_crop_vs_calendar",
    "production_share", "grower_price_summary", "sheet_total_check", "indicator_annual_vs_months",
    "unmapped_member_regions", "entity_crosswalk", "indicator_name_matching", "harvest_group_balance",
    "regional_trade_balance", "top_exporters_by_crop_year", "stock_to_use_ratio",
    "grower_share_of_indicator", "indicator_monthly_change", "production_rolling_mean",
    "net_imports_per_capita", "per_capita_consumption", "latest_release_ledger",
    "harvest_group_changes", "consumption_trend_fit", "forecast_next_production", "stock_roll_forward",
    "unmatched_population_names", "facts_as_of", "release_value_changes", "value_coverage",
    "approx_distinct_countries", "approx_price_quantiles", "impute_missing_values",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf001, name):
    plan = physical(getattr(jobs, name)(spark, sf001))
    for line in plan.splitlines():
        if "Window [" in line:
            spec = re.search(r"\], \[(.*?)\], \[", line)
            assert spec is None or spec.group(1).strip(), f"window without partition key: {line[:200]}"
    assert not any(node in plan for node in PYTHON_NODES), name


def test_one_dataset_is_chosen_before_any_sheet_row_is_shuffled(spark, sf001):
    plan = jobs.tidy_grower_prices(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    shuffle = plan.index("RepartitionByExpression")
    assert "dataset" in plan[shuffle:] and "= prices_paid_to_growers" in plan[shuffle:]


def test_sheet_rows_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(jobs.ingest_workbooks(spark, sf001))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l and "sheet_rows" in l]
    assert scans and all("ReadSchema: struct<file_id:bigint,row_no:int,cells:array<string>>" in s
                         for s in scans)


def test_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F
    from sheetwise.plans.tables import Inputs
    t = Inputs(spark, sf001)
    plan = physical(t.sheet_files.filter(F.col("landed_at") <= F.lit("2022-06-30").cast("timestamp"))
                    .select("file_id"))
    assert "PushedFilters: [IsNotNull(landed_at), LessThanOrEqual(landed_at," in plan


@pytest.mark.parametrize("name", ["tidy_member_trade", "tidy_nonmember_trade", "build_imports_re_exports", "value_coverage"])
def test_cells_are_not_sorted_to_split_the_pair(spark, sf001, name):
    plan = physical(getattr(jobs, name)(spark, sf001))
    assert "Sort [" not in plan[:plan.index("Generate posexplode")]


@pytest.mark.parametrize("name", ["build_grower_vs_indicator", "grower_share_of_indicator", "grower_price_summary", "price_pass_through"])
def test_growers_and_indicators_come_from_one_scan(spark, sf001, name):
    plan = physical(getattr(jobs, name)(spark, sf001))
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line and "cells" in line]) == 1


def test_nonmember_trade_reads_no_member_sheet(spark, sf001):
    plan = jobs.tidy_nonmember_trade(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "non_member_imports" in plan[plan.index("RepartitionByExpression"):]
    assert "IN (imports,re_exports)" not in plan[plan.index("RepartitionByExpression"):]


def shuffles_of_melted_rows(df) -> int:
    """Shuffles between the melted sheets and the result."""
    plan = physical(df)
    return plan[:plan.index("Generate posexplode")].count("Exchange hashpartitioning")


@pytest.mark.parametrize("name", ["value_coverage", "stock_ledger", "build_imports_re_exports", "regional_trade_balance",
                                  "net_imports_per_capita", "sheet_total_check", "world_supply_balance"])
def test_groups_within_a_set_shuffle_no_melted_rows(spark, sf001, name):
    assert shuffles_of_melted_rows(getattr(jobs, name)(spark, sf001)) == 0


@pytest.mark.parametrize("name", ["publisher_consensus", "impute_missing_values"])
def test_facts_are_shuffled_once_across_releases(spark, sf001, name):
    assert shuffles_of_melted_rows(getattr(jobs, name)(spark, sf001)) == 1
