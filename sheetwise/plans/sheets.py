"""Tidying recipes for each sheet family, and sheet-level profiles.

Every recipe starts from the current grid (see ``deliveries.current_grid``)
and shares one shape: slice the body, label the rows, carry headings down,
melt to one row per label and column, read numbers, then apply the family's
own columns.  Because headers stay values, sheets with different years or
widths share one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.numbers import (
    NUMBER_PATTERN, cents_to_dollars, crop_year_beg, crop_year_end, is_bad_number, mass_units, to_number, to_year,
)
from sheetwise.functions.text import (
    GROWER_DATASETS, INDICATOR_DATASETS, MEMBER_DATASETS, NONMEMBER_DATASETS,
    PRODUCER_CROP_DATASETS, PRODUCER_DATASETS, RECIPE_DATASETS, has_recipe, indicator_slug,
    section_name, slug,
)
from sheetwise.operators.entities import split_combined
from sheetwise.operators.grid import (
    HEADER_ROW, any_non_null, fill_down_heading, melt_body, rows_so_far, sheet_body, sheet_values,
    with_label_roles, with_sheet_context,
)
from sheetwise.operators.lookups import bounded_broadcast

SET_KEYS = ["publisher", "commodity", "release"]


def sheet_facts(grid: DataFrame, label_rules: DataFrame, datasets) -> DataFrame:
    """Melted, labelled body cells of the given datasets, with headings carried down.

    Columns: set keys, dataset, file_id, row_no, label, role, heading,
    position, header, raw_value, value.  Build it once and hand it to several
    ``tidy_*`` recipes to scan the grid only once.
    """
    g = grid.filter(F.col("dataset").isin(*datasets))
    body = with_label_roles(sheet_body(g), bounded_broadcast(label_rules))
    body = fill_down_heading(body)
    return sheet_values(body).select(
        *SET_KEYS, "dataset", "file_id", "row_no", "label", "role", "heading",
        "position", "header", "raw_value", "value")


def trade_facts(grid: DataFrame, label_rules: DataFrame, combined: DataFrame,
                datasets=MEMBER_DATASETS + NONMEMBER_DATASETS) -> DataFrame:
    """``sheet_facts`` with the jointly reported pair of member sheets split into its parts.

    Adds ``combined`` and ``part`` (the pair's rule and which of its names the
    row is), ``share`` and ``filled``: the value, or else its estimate.
    """
    body = fill_down_heading(with_label_roles(sheet_body(grid.filter(F.col("dataset").isin(*datasets))),
                                              bounded_broadcast(label_rules)))
    body = split_combined(body, combined, F.col("dataset").isin(*MEMBER_DATASETS) & _not_role("exclude"))
    return sheet_values(body).select(
        *SET_KEYS, "dataset", "file_id", "label", "role", "heading", "header", "value", "combined", "part", "share",
        F.coalesce("value", F.get("estimates", F.col("position"))).alias("filled"))


def _not_role(*roles: str):
    return F.col("role").isNull() | ~F.col("role").isin(*roles)


def _source(keep_file: bool) -> list[str]:
    return ["file_id"] if keep_file else []


def tidy_producer_crop(facts: DataFrame, keep_file: bool = False) -> DataFrame:
    """Producer crop-year sheets: one row per country and crop year, with harvest group and units.

    ``keep_file`` adds the ``file_id`` each row came from.
    """
    f = facts.filter(F.col("dataset").isin(*PRODUCER_CROP_DATASETS) & _not_role("heading", "exclude"))
    beg = crop_year_beg(F.col("header"))
    return f.select(
        *SET_KEYS, "dataset",
        F.col("label").alias("country"),
        section_name(F.col("heading")).alias("harvest_group"),
        F.col("header").alias("crop_year"),
        beg.alias("crop_year_beg"),
        crop_year_end(beg).alias("crop_year_end"),
        *[c.alias(n) for n, c in mass_units(F.col("value"), "value").items()],
        *_source(keep_file),
    )


def tidy_producer_calendar(facts: DataFrame) -> DataFrame:
    """Calendar-year producer exports: one row per country and year, with units."""
    f = facts.filter(F.col("dataset").isin("exports_calendar_year") & _not_role("heading", "exclude"))
    return f.select(
        *SET_KEYS,
        F.col("label").alias("country"),
        to_year(F.col("header")).alias("calendar_year"),
        *[c.alias(n) for n, c in mass_units(F.col("value"), "exports").items()],
    )


def trade_rows(facts: DataFrame, region_map: DataFrame,
               datasets=MEMBER_DATASETS + NONMEMBER_DATASETS) -> DataFrame:
    """Member and non-member trade rows from ``trade_facts``, those of the combined pair still among them.

    Member sheets drop their exclude rows and take the region from the
    region lookup (null when the country is not in it); non-member sheets
    drop headings and subtotals and take the region from the heading above.
    Both families go through one pass over the melted sheets.  Other
    datasets in ``datasets`` (producer crop-year sheets, for the fact table)
    come along with headings and excludes dropped and a null region;
    ``header`` is kept for them.
    """
    member = F.col("dataset").isin(*MEMBER_DATASETS)
    keep = F.when(member, _not_role("exclude")).otherwise(_not_role("heading", "exclude"))
    f = facts.filter(F.col("dataset").isin(*datasets) & keep)
    regions = bounded_broadcast(region_map.select(F.col("country").alias("_rm_country"),
                                                  F.col("region").alias("_rm_region")))
    j = f.join(regions, (f["label"] == regions["_rm_country"]) & member, "left")
    return j.select(
        *SET_KEYS, "dataset", "file_id",
        F.when(member, F.col("_rm_region")).otherwise(F.col("heading")).alias("region"),
        F.col("label").alias("country"),
        F.when(member, F.lit("member")).otherwise(F.lit("non-member")).alias("ico_member"),
        to_year(F.col("header")).alias("calendar_year"),
        "value", "header", "combined", "part", "share", "filled",
    )


def tidy_grower_prices(facts: DataFrame) -> DataFrame:
    """Grower prices: one row per country, price category and year, in cents and dollars."""
    f = facts.filter(F.col("dataset").isin(*GROWER_DATASETS) & _not_role("heading", "exclude"))
    return f.select(
        *SET_KEYS,
        F.col("label").alias("country"),
        slug(F.col("heading")).alias("indicator_name"),
        to_year(F.col("header")).alias("calendar_year"),
        F.col("value").alias("price_paid_cents_per_lb"),
        cents_to_dollars(F.col("value")).alias("price_paid_dollars_per_lb"),
    )


def with_year_rows(body: DataFrame) -> DataFrame:
    """Indicator body rows with the cells of the year row above (``year_cells``), its year, and their own month."""
    cell0 = F.get(F.col("cells"), 0)
    is_year = F.coalesce(cell0.rlike(r"^[0-9]{4}"), F.lit(False))
    return (body.withColumn("is_year_row", is_year)
            .withColumn("year_cells", F.last(F.when(is_year, F.col("cells")), ignorenulls=True).over(rows_so_far()))
            .withColumn("calendar_year", to_year(F.get("year_cells", 0)))
            .withColumn("calendar_month", cell0))


def indicator_cells(grid: DataFrame) -> DataFrame:
    """Indicator sheet cells with the year row above each row carried down.

    Year rows (cell 0 starting with four digits) set ``calendar_year`` and
    hold the published annual price; every other body row is a month.  A year
    row whose label is no number gives its months no year, not the one before.
    """
    body = with_year_rows(sheet_body(grid.filter(F.col("dataset").isin(*INDICATOR_DATASETS))))
    long = melt_body(body)
    return long.select(
        *SET_KEYS, "file_id", "row_no", "is_year_row", "calendar_year", "calendar_month",
        indicator_slug(F.col("header")).alias("indicator_name"),
        to_number(F.col("raw_value")).alias("cents"),
        to_number(F.get("year_cells", F.col("position"))).alias("cents_ann"),
    )


def tidy_indicator_prices(grid: DataFrame) -> DataFrame:
    """Monthly indicator prices, each carrying that year's published annual price."""
    cells = indicator_cells(grid).filter(~F.col("is_year_row"))
    return cells.select(
        *SET_KEYS, "calendar_year", "calendar_month", "indicator_name",
        F.col("cents").alias("indicator_price_cents_per_lb"),
        cents_to_dollars(F.col("cents")).alias("indicator_price_dollars_per_lb"),
        F.col("cents_ann").alias("indicator_price_cents_per_lb_ann"),
        cents_to_dollars(F.col("cents_ann")).alias("indicator_price_dollars_per_lb_ann"),
    )


def annual_indicators(indicator_prices: DataFrame) -> DataFrame:
    """One annual price per indicator and year, from the exact ``January`` row."""
    return indicator_prices.filter(F.col("calendar_month") == "January").select(
        *SET_KEYS, "calendar_year", "indicator_name",
        "indicator_price_cents_per_lb_ann", "indicator_price_dollars_per_lb_ann")


def grower_vs_indicator(grid: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Grower prices beside the published annual price of their category, from one pass over both sheets.

    A set's rows of one category and year meet in one window: a price for each
    country, and from the ``January`` row of the indicator sheet the annual one.
    """
    grower = F.col("dataset").isin(*GROWER_DATASETS)
    body = sheet_body(grid.filter(F.col("dataset").isin(*GROWER_DATASETS, *INDICATOR_DATASETS)))
    body = with_year_rows(fill_down_heading(with_label_roles(body, bounded_broadcast(label_rules))))
    wanted = F.when(grower, _not_role("heading", "exclude")).otherwise(~F.col("is_year_row") & (F.col("calendar_month") == "January"))
    prices = melt_body(body.filter(wanted)).select(
        *SET_KEYS, "label", grower.alias("_grower"),
        F.when(grower, slug(F.col("heading"))).otherwise(indicator_slug(F.col("header"))).alias("indicator_name"),
        F.when(grower, to_year(F.col("header"))).otherwise(F.col("calendar_year")).alias("calendar_year"),
        to_number(F.when(grower, F.col("raw_value")).otherwise(F.get("year_cells", F.col("position")))).alias("_cents"))
    same = Window.partitionBy(*SET_KEYS, "indicator_name", "calendar_year")
    known = F.col("indicator_name").isNotNull() & F.col("calendar_year").isNotNull()
    annual = F.when(known, F.max(F.when(~F.col("_grower"), F.col("_cents"))).over(same))
    return (prices.withColumn("_annual", annual).filter("_grower").select(
        *SET_KEYS, F.col("label").alias("country"), "indicator_name", "calendar_year",
        F.col("_cents").alias("price_paid_cents_per_lb"), cents_to_dollars(F.col("_cents")).alias("price_paid_dollars_per_lb"),
        F.col("_annual").alias("indicator_price_cents_per_lb_ann"),
        cents_to_dollars(F.col("_annual")).alias("indicator_price_dollars_per_lb_ann")))


def sheet_cells_long(grid: DataFrame) -> DataFrame:
    """Generic melt of every current sheet: body rows times labelled columns, raw text."""
    rules = {}
    body = sheet_body(grid, rules)
    return melt_body(body).select(
        *SET_KEYS, "dataset", "row_no", F.col("position").cast("int").alias("position"),
        "label", "header", "raw_value")


def heading_fill_down(grid: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Each non-heading body row of the heading families with the nearest heading above it."""
    datasets = PRODUCER_DATASETS + NONMEMBER_DATASETS + GROWER_DATASETS
    g = grid.filter(F.col("dataset").isin(*datasets))
    body = with_label_roles(sheet_body(g, {}), bounded_broadcast(label_rules))
    body = fill_down_heading(body)
    return (body.filter(_not_role("heading"))
            .select(*SET_KEYS, "dataset", "row_no", "label", "heading"))


def passthrough_sheets(grid: DataFrame) -> DataFrame:
    """Current workbooks that have no recipe, one row per sheet row, untouched."""
    return grid.filter(~has_recipe(F.col("dataset"))).select(
        *SET_KEYS, "dataset", "row_no", "cells")


def write_passthrough(passthrough: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write one interim table per dataset name below ``folder``."""
    passthrough.write.mode(mode).partitionBy("dataset").parquet(folder)


def sheet_layout_profile(files_current: DataFrame, grid: DataFrame) -> DataFrame:
    """Per current file: rows, header width, body extent and year span."""
    hdr = F.filter(F.col("cells"), lambda x, i: (i >= 1) & x.isNotNull())
    years = F.transform(hdr, lambda x: F.regexp_extract(x, r"^([0-9]{4})", 1))
    years = F.filter(years, lambda y: y != "")
    is_header = F.col("row_no") == HEADER_ROW
    prof = grid.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.max("row_no").alias("last_row"),
        F.max(F.when(is_header, F.size(hdr))).alias("_hdr_cells"),
        F.max(F.size("cells")).alias("max_width"),
        F.max(F.when(is_header, F.array_min(F.transform(years, lambda y: y.cast("int"))))).alias("first_year"),
        F.max(F.when(is_header, F.array_max(F.transform(years, lambda y: y.cast("int"))))).alias("last_year"),
        F.sum(F.when(~any_non_null(F.col("cells")), 1).otherwise(0)).alias("blank_rows"),
    )
    j = files_current.select("file_id", "dataset").join(prof, "file_id", "left")
    return j.select(
        "file_id", "dataset",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("last_row").cast("int"),
        F.coalesce(F.col("_hdr_cells"), F.lit(0)).cast("bigint").alias("header_cells"),
        F.col("max_width").cast("int"),
        F.col("first_year").cast("int"), F.col("last_year").cast("int"),
        F.coalesce(F.col("blank_rows"), F.lit(0)).cast("bigint").alias("blank_rows"),
    )


def quarantine_bad_cells(grid: DataFrame) -> DataFrame:
    """Body value cells of recipe sheets holding text that is not a number."""
    # Only headers and cells that are no plain number are brought together by sheet.
    odd = F.transform("cells", lambda x: F.when(~x.rlike(NUMBER_PATTERN), x))
    rows = (grid.filter(F.col("dataset").isin(*RECIPE_DATASETS) & (F.col("row_no") >= HEADER_ROW))
            .withColumn("cells", F.when(F.col("row_no") == HEADER_ROW, F.col("cells")).otherwise(odd)))
    g = with_sheet_context(rows.filter((F.col("row_no") == HEADER_ROW) | any_non_null(F.filter("cells", lambda x, i: i >= 1))))
    g = g.filter(F.col("row_no") >= 5)
    cells = melt_body(g)
    return (cells.filter(is_bad_number(F.col("raw_value")))
            .select("file_id", "dataset", "row_no",
                    F.col("position").cast("int").alias("position"), "raw_value"))


def crop_year_labels(grid: DataFrame) -> DataFrame:
    """Every crop-year header label with the start and end years assigned to it."""
    hdr = grid.filter(F.col("dataset").isin(*PRODUCER_CROP_DATASETS) & (F.col("row_no") == HEADER_ROW))
    labels = hdr.select("file_id", F.posexplode("cells").alias("position", "crop_year"))
    labels = labels.filter((F.col("position") >= 2) & F.col("crop_year").isNotNull())
    agg = labels.groupBy("crop_year").agg(F.countDistinct("file_id").alias("n_sheets"))
    beg = crop_year_beg(F.col("crop_year"))
    return agg.select("crop_year", beg.alias("crop_year_beg"), crop_year_end(beg).alias("crop_year_end"),
                      F.col("n_sheets").cast("bigint"))
