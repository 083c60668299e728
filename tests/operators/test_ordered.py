import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from millrace.operators.ordered import (
    OrderedRows,
    following,
    forward_fill,
    row_position,
    previous_row,
    running_max,
    running_min,
    running_sum,
)
from millrace.operators.slicing import (
    MIN_SLICE_ROWS_SETTING,
    SLICE,
    TASK_ROWS_SETTING,
    SliceBoundaries,
    SplitPoint,
)
from tests.support.session import get_formatted_plan, settings
from tests.support.tables import assert_same_rows, frame

SCHEMA = "a bigint, b bigint, step bigint, value bigint"


def generate_skewed_rows(copies: int) -> list[tuple]:
    """Generate two hot groups with colliding hashes, a few small groups, and ``copies`` duplicates of one row."""
    rng = random.Random(copies)
    groups = [(None, 5)] * 9 + [(5, None)] * 6 + [(i, i) for i in range(9)]
    rows = [
        (*rng.choice(groups), rng.choice([None, *range(90)]), rng.randint(-5, 5))
        for _ in range(400)
    ]
    return rows + [(None, 5, 40, 3)] * copies


def compute_reference_scan(rows: list[tuple]):
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[:2]):
        group_rows = list(group_rows)
        values = [row[3] for row in group_rows]
        running_sums = list(accumulate(values))
        for i, row in enumerate(group_rows):
            yield (
                *row,
                i + 1,
                running_sums[i],
                max(values[:i], default=None),
                values[i - 1] if i else None,
                values[i + 1] if i + 1 < len(values) else None,
                next((value for value in reversed(values[: i + 1]) if value > 3), None),
                min(running_sums[: i + 1]),
            )


@pytest.mark.parametrize(("min_slice_rows", "copies"), [(10_000, 0), (2, 0), (2, 300)])
def test_scans_do_not_depend_on_slicing(spark, min_slice_rows, copies):
    rows = generate_skewed_rows(copies)
    with settings(spark, {MIN_SLICE_ROWS_SETTING: str(min_slice_rows)}):
        ordered = OrderedRows.of(
            frame(spark, SCHEMA, rows), ["a", "b"], ["step", "value"]
        )
    assert (ordered.is_cut is not None) == (min_slice_rows < len(rows))

    scanned = ordered.scan(
        place=row_position(),
        total=running_sum("value"),
        highest=running_max("value", inclusive=False),
        before=previous_row("value"),
        after=following("value"),
        last_large=forward_fill(F.when(F.col("value") > 3, F.col("value"))),
    )
    chained = (
        scanned.following_order_of("place").scan(lowest_total=running_min("total")).rows
    )
    flattened = chained.withColumns(
        {"before": F.col("before.value"), "after": F.col("after.value")}
    )
    assert_same_rows(flattened, compute_reference_scan(rows))


@pytest.mark.parametrize(
    "step", ["id", "IF(id % 3 = 0, 0, id)"], ids=["hot key", "hot row"]
)
def test_skewed_group_is_split_into_bounded_slices(spark, step):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", f"{step} AS step"
    )
    slice_counts = (
        OrderedRows.of(df, ["key"], ["step"]).frame.groupBy("key", SLICE).count()
    )
    total_rows, max_slice_rows = slice_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 60_000
    assert max_slice_rows < total_rows / 8


def test_thousands_of_slices_stay_consecutive(spark):
    df = spark.range(10_000).selectExpr("0L AS key", "id AS step")
    [(group_hash,)] = df.selectExpr("xxhash64(0, key)").distinct().collect()
    points = [
        SplitPoint(f'{{"key":0,"step":{step}}}', group_hash, step)
        for step in range(2, 10_000, 2)
    ]
    assert (
        SliceBoundaries(["key"], ["step"], points)
        .apply(df)
        .agg(F.expr(f"bool_and({SLICE} = step div 2)"))
        .first()[0]
    )


def test_chained_scans_without_skew_use_one_shuffle_and_no_join(spark):
    ordered = OrderedRows.of(
        spark.range(10_000).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
    )
    plan = get_formatted_plan(
        ordered.scan(total=running_sum("id")).scan(peak=running_max("total")).rows
    )
    assert plan.count("hashpartitioning") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(("min_slice_rows", "copies"), [(10_000, 0), (2, 300)])
def test_scans_do_not_depend_on_task_count(spark, min_slice_rows, copies):
    with settings(spark, {TASK_ROWS_SETTING: "40"}):
        test_scans_do_not_depend_on_slicing(spark, min_slice_rows, copies)


def test_chained_scans_on_large_input_shuffle_once_into_many_partitions(spark):
    with settings(spark, {TASK_ROWS_SETTING: "500"}):
        ordered = OrderedRows.of(
            spark.range(10_000).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
        )
    chained = ordered.scan(total=running_sum("id")).scan(peak=running_max("total")).rows
    assert get_formatted_plan(chained).count("hashpartitioning") == 1
    assert chained.rdd.getNumPartitions() == 20


def test_time_series_scan_accumulates_across_days(spark):
    df = spark.range(6).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + INTERVAL 17 HOURS * id AS ts", "id"
    )
    totals = OrderedRows.time_series(df, "ts").scan(total=running_sum("id")).rows
    assert_same_rows(totals.select("id", "total"), enumerate(accumulate(range(6))))
