import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

LINE_SCHEMA = "file_name string, line_no bigint, value string"


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 line tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture
def lines_of(spark):
    """Build a lines table from values; every value gets its own line number in one file."""

    def build(values, file_name="f.txt", partitions=None):
        rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, LINE_SCHEMA)
        return df.repartition(partitions) if partitions else df

    return build


@pytest.fixture
def rows_of(spark):
    def build(rows, schema=LINE_SCHEMA):
        return spark.createDataFrame(rows, schema)

    return build
