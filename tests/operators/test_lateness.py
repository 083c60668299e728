import random

import pytest

from millrace.functions.times import SECOND
from millrace.operators.lateness import mark_late_rows
from tests.support.tables import assert_same_rows, at, frame


@pytest.mark.parametrize("seconds", [60, 2], ids=["spread out", "in one burst"])
def test_watermark_uses_only_strictly_earlier_arrivals(spark, seconds):
    rng = random.Random(seconds)
    arrivals = [at(rng.randrange(4 * seconds) / 4) for _ in range(400)]
    rows = [
        (arrival - rng.choice([0, 1, 2, 5, 5.25, 6, 30]) * SECOND, arrival)
        for arrival in arrivals
    ]

    def get_watermark_if_late(ts, arrival):
        watermark = max(
            (
                other_ts - 5 * SECOND
                for other_ts, arrived_at in rows
                if arrived_at < arrival
            ),
            default=ts,
        )
        return watermark if ts < watermark else None

    df = frame(spark, "ts timestamp_ntz, arrival timestamp_ntz", [*rows, (None, at(0))])
    assert_same_rows(
        mark_late_rows(df, "ts", "arrival", 5 * SECOND),
        [(*row, get_watermark_if_late(*row)) for row in rows],
    )
