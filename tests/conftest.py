import tempfile

import pytest
from pyspark.sql import SparkSession

from grids import DATA_DIR, RULES
from sheetwise.sources.tables import LABEL_RULES


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    s = (SparkSession.builder.master("local[*]").appName("sheetwise-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_DIR}/odd"


@pytest.fixture(scope="session")
def rules(spark):
    return spark.createDataFrame(RULES, LABEL_RULES)
