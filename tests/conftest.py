import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.operators.slicing import MIN_SLICE_ROWS_SETTING
from millrace.session import build_session
from tests.support.awkward_shop import generate_edge_case_tables
from tests.support.tables import IncrementalJobHarness, Tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session that uses a DST time zone and slices even tiny groups, so both are always exercised."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test time is dominated by planning many tiny queries, where the C1 JIT compiler performs best.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        MIN_SLICE_ROWS_SETTING: "2",
    }
    session = build_session("millrace-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward() -> Tables:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture
def feed(spark, tmp_path) -> IncrementalJobHarness:
    return IncrementalJobHarness(spark, tmp_path)
