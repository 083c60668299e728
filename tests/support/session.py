"""Test helpers for inspecting and configuring a Spark session."""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def get_formatted_plan(df: DataFrame) -> str:
    return _capture_stdout(lambda: df.explain("formatted"))


def get_last_batch_plan(query: StreamingQuery) -> str:
    return _capture_stdout(query.explain)


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the number of rows output by Parquet scans when ``collected_df`` was executed."""
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def _capture_stdout(action: Callable[[], None]) -> str:
    with redirect_stdout(StringIO()) as output:
        action()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def wait_until(condition: Callable[[], object], timeout_seconds: float = 90) -> None:
    """Poll until ``condition`` is true, failing if the timeout expires."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the condition did not come true in time"
        time.sleep(0.1)
