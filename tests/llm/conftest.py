import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Rows made up for the tests: (doc_id, text), with a clashing extra column."""
    def make(rows):
        return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id bigint, text string, score string")
    return make
