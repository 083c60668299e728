from dataclasses import replace

import pytest

from millrace.functions.times import SECOND
from millrace.operators.patterns import PairPattern, find_consecutive_runs
from tests.support.tables import assert_same_rows, at, frame

BROWSER_CHANGE_PATTERN = PairPattern(
    ["user_id"], "ts", ["browser"], SECOND, lambda a, b: a["browser"] != b["browser"]
)


def create_pageviews_df(spark, browsers: str, pause: float = 0.25):
    """Create pageviews for a single user, one per character in ``browsers``; ``?`` means a null browser."""
    rows = [
        ("u", None if browser == "?" else browser, at(i * pause))
        for i, browser in enumerate(browsers)
    ]
    return frame(spark, "user_id string, browser string, ts timestamp_ntz", rows)


@pytest.mark.parametrize(
    ("browsers", "first_places"),
    [
        ("abc", [0]),
        ("aabba", [1, 3]),
        ("a?b", []),
        ("a" + "ab" * 100, range(1, 200, 2)),
    ],
    ids=[
        "no overlap",
        "only neighbours",
        "null never differs",
        "one chain over many slices",
    ],
)
def test_pairs_are_matched_greedily(spark, browsers, first_places):
    matches = BROWSER_CHANGE_PATTERN.matches(create_pageviews_df(spark, browsers))
    assert_same_rows(matches.select("first.ts"), [(at(i / 4),) for i in first_places])


@pytest.mark.parametrize(("inclusive", "matches"), [(False, 0), (True, 1)])
def test_pair_at_exact_time_bound_matches_only_when_inclusive(
    spark, inclusive, matches
):
    assert (
        replace(BROWSER_CHANGE_PATTERN, within_inclusive=inclusive)
        .matches(create_pageviews_df(spark, "ab", pause=1))
        .count()
        == matches
    )


def test_consecutive_runs_span_slice_boundaries(spark):
    runs = find_consecutive_runs(
        create_pageviews_df(spark, "a" * 50 + "b" + "a" * 30),
        "browser",
        ["user_id"],
        ["ts", "browser"],
    )
    assert_same_rows(
        runs.select("run_no", "browser", "row_count", "next_value"),
        [(1, "a", 50, "b"), (2, "b", 1, "a"), (3, "a", 30, None)],
    )
