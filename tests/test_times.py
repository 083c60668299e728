from datetime import UTC, datetime, timedelta

from millrace.functions.times import (
    HOUR,
    SECOND,
    clock_time,
    floor_time,
    from_instant,
    millis_between,
    to_instant,
)
from tests.support.tables import at, frame, collect_rows

# The last two fall in a DST gap and a DST overlap, respectively, in the test session's time zone.
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
]


def test_timestamps_are_treated_as_utc_regardless_of_session_time_zone(spark):
    df = frame(spark, "ts timestamp_ntz", [(ts,) for ts in TIMESTAMPS])
    converted = collect_rows(
        df.select(
            to_instant("ts").alias("instant"),
            from_instant(to_instant("ts")).alias("back"),
        )
    )
    assert converted == [(ts and ts.replace(tzinfo=UTC), ts) for ts in TIMESTAMPS]


def test_floor_time_aligns_to_epoch_including_pre_epoch_timestamps(spark):
    df = frame(spark, "ts timestamp_ntz", [(ts,) for ts in TIMESTAMPS[:3]])
    assert collect_rows(
        df.select(floor_time("ts", SECOND).alias("second"), floor_time("ts", 5 * HOUR))
    ) == [
        (None, None),
        (datetime(1969, 12, 31, 23, 59, 59), datetime(1969, 12, 31, 19)),
        (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 1)),
    ]


def test_millis_between_floors_positive_and_negative_durations(spark):
    end_times = [
        at(0) + timedelta(microseconds=micros)
        for micros in (999, 1000, -1, -1000, -1001)
    ]
    intervals_df = frame(
        spark,
        "start timestamp_ntz, end timestamp_ntz",
        [(at(0), end) for end in end_times],
    )
    assert collect_rows(intervals_df.select(millis_between("start", "end"))) == [
        (0,),
        (1,),
        (-1,),
        (-1,),
        (-2,),
    ]


def test_clock_time_returns_current_utc_time(spark):
    before = datetime.now(UTC)
    [(current_time,)] = collect_rows(spark.range(1).select(clock_time()))
    assert before <= current_time.replace(tzinfo=UTC) <= datetime.now(UTC)
