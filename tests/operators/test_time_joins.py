import random
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import SECOND
from millrace.operators.as_of import as_of_join, windowed_totals, latest_version_as_of
from millrace.operators.intervals import interval_join
from millrace.operators.salting import SALT, Salting, measure_hot_keys
from tests.support.session import get_formatted_plan
from tests.support.tables import assert_same_rows, at, frame


def events(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    times = (
        at(rng.randrange(0, 200, 5)) + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
        for _ in range(count)
    )
    return [(rng.choice([1, 1, 1, 2, 3, None]), i, ts) for i, ts in enumerate(times)]


LEFT, RIGHT = events(1, 150), events(2, 60)


@pytest.fixture(scope="module")
def sides(spark):
    left = frame(spark, "key bigint, left_no bigint, left_time timestamp_ntz", LEFT)
    return left, frame(
        spark, "key bigint, right_no bigint, right_time timestamp_ntz", RIGHT
    )


def find_matches_in_range(left_row: tuple, before: int, after: int) -> list[int]:
    """Return ``right_no`` for each right-side row matching the join key and time range, ordered by time."""
    key, _, ts = left_row
    in_range = (
        row for row in RIGHT if ts - before * SECOND <= row[2] <= ts + after * SECOND
    )
    return [
        row[1]
        for row in sorted(in_range, key=lambda row: row[2])
        if key is not None and row[0] == key
    ]


@pytest.mark.parametrize(("before", "after"), [(10, 10), (0, 0), (30, 5), (-5, 20)])
@pytest.mark.parametrize(
    "salting",
    [None, Salting("key", "left_no", {1: 5}, default=2)],
    ids=["plain", "salted"],
)
def test_interval_join_returns_each_matching_pair_once(sides, before, after, salting):
    joined = interval_join(
        *sides,
        ["key"],
        "left_time",
        "right_time",
        before * SECOND,
        after * SECOND,
        "left",
        salting,
    )
    expected = [
        (row[1], right_no)
        for row in LEFT
        for right_no in find_matches_in_range(row, before, after) or [None]
    ]
    assert_same_rows(joined.select("left_no", "right_no"), expected)


def replicate_rows(df: DataFrame, copies: int) -> DataFrame:
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))


@pytest.mark.parametrize(("times", "looked_up"), [(1, False), (20, True)])
def test_as_of_join_selects_latest_version_at_or_before_event_time(
    sides, times, looked_up
):
    left, right = sides
    versions = latest_version_as_of(
        right, "key", "right_time", "right_no", "version", newest="newest"
    )
    joined = as_of_join(replicate_rows(left, times), "left_time", versions)
    assert ("hashpartitioning" not in get_formatted_plan(joined)) == looked_up
    expected = [
        (
            row[1],
            *(
                [None, *find_matches_in_range(row, 1000, after)][-1]
                for after in (0, 1000)
            ),
        )
        for row in LEFT
    ]
    assert_same_rows(
        joined.selectExpr("left_no", "version.right_no", "newest.right_no AS last"),
        expected * times,
    )


@pytest.mark.parametrize("times", [1, 20], ids=["merged", "looked up"])
def test_windowed_totals_match_interval_join_sums(sides, times):
    left, right = sides
    totals = windowed_totals(
        right, "key", "right_time", {10 * SECOND: {"total": F.col("right_no")}}
    )
    actual = as_of_join(replicate_rows(left, times), "left_time", totals).selectExpr(
        "left_no", "coalesce(total, 0)"
    )
    assert_same_rows(
        actual,
        [(row[1], sum(find_matches_in_range(row, 10, 10))) for row in LEFT] * times,
    )


def test_as_of_join_falls_back_to_window_for_bursty_versions(spark, sides):
    left, _ = sides
    burst = [(1, i, at(i / 1000)) for i in range(100)] + [(1, 100, at(200))]
    versions = frame(
        spark, "key bigint, right_no bigint, right_time timestamp_ntz", burst
    )
    timeline = latest_version_as_of(
        versions, "key", "right_time", "right_no", "version"
    )
    assert "Window" in get_formatted_plan(
        as_of_join(replicate_rows(left, 20), "left_time", timeline)
    )


def test_salting_targets_only_hot_keys_and_removes_skew(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id + 10 END AS key"
    )
    hot_keys = measure_hot_keys(df, ["id", "key"])
    assert hot_keys == {"id": [], "key": [(7, 6)]}
    bucket_counts = (
        Salting("key", "id", dict(hot_keys["key"]))
        .spread(df.dropna())
        .groupBy("key", SALT)
        .count()
    )
    assert bucket_counts.agg(F.max("count")).first()[0] < 30_000 / 16
