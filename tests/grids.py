"""Where the test tables lie, and small invented sheets and rules for tests."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]

GRID_SCHEMA = ("publisher string, commodity string, release string, dataset string, "
               "file_id bigint, path string, row_no int, cells array<string>")


def make_grid(spark, sheets):
    """A current grid from ``{(dataset, file_id): [(row_no, cells), ...]}``."""
    rows = []
    for (dataset, file_id), body in sheets.items():
        for row_no, cells in body:
            rows.append(("pub", "k001", "2020-01", dataset, file_id,
                         f"landing/pub/k001/2020-01/{dataset}.xlsx", row_no, cells))
    return spark.createDataFrame(rows, GRID_SCHEMA)


# Label rules in the shape of the input lookup, with invented labels.
RULES = [
    ("producer", "April group", "heading"), ("producer", "July group", "heading"),
    ("producer", "October group", "heading"), ("producer", "Total", "exclude"),
    ("member", "Total", "exclude"), ("member", "Union", "exclude"),
    ("nonmember", "Africa", "heading"), ("nonmember", "Asia & Oceania", "heading"),
    ("nonmember", "China, People's Republic of", "exclude"), ("nonmember", "Total", "exclude"),
    ("grower", "Other Milds", "heading"), ("grower", "Robustas", "heading"),
    ("grower", "Total", "exclude"), ("grower", "", "exclude"),
]
