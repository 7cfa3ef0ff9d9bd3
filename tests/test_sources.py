"""Readers of the input tables and of a demographic-indicators CSV (values invented)."""

import tempfile

from sheetwise.sources.tables import POPULATION_ESTIMATES, SCHEMAS, read_population_csv, read_table


def test_population_csv_selects_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/indicators.csv", "w") as fh:
        fh.write("SortOrder,Time,Location,Variant,TPopulation1July,Extra,TPopulation1Jan,LocID\n")
        fh.write("1,1990,Serbia,Medium,11.5,x,10.25,688\n")
        fh.write("2,1991,Serbia,Medium,,x,n/a,688\n")
    df = read_population_csv(spark, f"{folder}/indicators.csv")
    assert df.schema == POPULATION_ESTIMATES
    rows = sorted(df.collect(), key=lambda r: r.year)
    assert (rows[0].location, rows[0].year, rows[0].pop_jan1, rows[0].pop_jul1, rows[0].loc_id) == (
        "Serbia", 1990, 10.25, 11.5, 688)
    assert rows[1].pop_jan1 is None and rows[1].pop_jul1 is None and rows[1].iso3_code is None


def test_tables_read_with_declared_schemas(spark, sf001):
    for name, schema in SCHEMAS.items():
        assert read_table(spark, sf001, name).schema == schema
