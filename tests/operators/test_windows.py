import pytest
from pyspark.sql import functions as F

from millrace.functions.times import SECOND
from millrace.operators.windows import cumulate, hop, tumble
from tests.support.tables import assert_same_rows, at, frame


@pytest.mark.parametrize(
    ("windows", "second", "bounds"),
    [
        (tumble(5 * SECOND), 4.999999, [(0, 5)]),
        (tumble(5 * SECOND), 5, [(5, 10)]),
        (hop(5 * SECOND, 10 * SECOND), 5, [(0, 10), (5, 15)]),
        (cumulate(5 * SECOND, 15 * SECOND), 0, [(0, 5), (0, 10), (0, 15)]),
        (cumulate(5 * SECOND, 15 * SECOND), 5, [(0, 10), (0, 15)]),
        (cumulate(5 * SECOND, 15 * SECOND), 14.999999, [(0, 15)]),
    ],
)
def test_window_start_is_inclusive_and_end_is_exclusive(spark, windows, second, bounds):
    df = frame(spark, "ts timestamp_ntz", [(at(second),), (None,)])
    expected = [
        (at(second), at(start), at(end), at(end - 0.001)) for start, end in bounds
    ]
    assert_same_rows(windows.attach(df, "ts"), expected)


def test_windows_can_be_chained_on_window_time(spark):
    df = frame(
        spark, "ts timestamp_ntz", [(at(second),) for second in (0, 9.5, 9.9, 10)]
    )
    windowed_df = tumble(SECOND).attach(df, "ts").select("window_time")
    counts = tumble(10 * SECOND).aggregate(
        windowed_df, "window_time", F.count("*").alias("rows")
    )
    assert_same_rows(counts.select("window_start", "rows"), [(at(0), 3), (at(10), 1)])


def test_count_distinct_uses_group_by_equality_semantics(spark):
    values = [float("nan"), float("nan"), 0.0, -0.0, 1.5, None]
    df = frame(
        spark, "ts timestamp_ntz, value double", [(at(0), value) for value in values]
    )
    assert_same_rows(
        tumble(SECOND).count_distinct(df, "ts", "value").select("rows", "distinct"),
        [(6, 3)],
    )


@pytest.mark.parametrize(("part", "size"), [(0, 10), (4, 10), (10, 5)])
@pytest.mark.parametrize("kind", [hop, cumulate])
def test_rejects_incompatible_window_step_and_size(kind, part, size):
    with pytest.raises(ValueError):
        kind(part * SECOND, size * SECOND)
