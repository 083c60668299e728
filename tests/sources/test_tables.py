from datetime import UTC, datetime
from decimal import Decimal

import pytest

from millrace import Job, ParquetTables, shop
from millrace.functions.times import SECOND
from millrace.plans.pageviews.intake import start_window_rows
from millrace.schemas import SchemaError
from millrace.sources.generator import BROWSERS, GeneratedPageviews
from millrace.sources.literals import create_literal_df
from millrace.sources.tables import ClockStamped
from tests.support.tables import at, collect_rows


def test_streaming_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ParquetTables(spark, str(tmp_path)).stream(shop.PAGEVIEWS)


def test_job_can_use_wall_clock_processing_time(feed):
    feed.add(shop.PAGEVIEWS, ("/a", "u", "safari", at(0), at(1)))
    started_at = datetime.now(UTC).replace(tzinfo=None)
    job = Job(ClockStamped(feed.job().source), str(feed.target))
    [(*_, ts, proc_time, window_start, window_end, _)] = collect_rows(
        start_window_rows(job).finish()
    )
    assert ts == at(0)
    assert started_at <= proc_time and window_start <= proc_time < window_end


def test_generated_pageviews_respect_rate_and_seed(spark):
    def generate(seed: int) -> list[tuple]:
        return collect_rows(
            GeneratedPageviews(spark, rows_per_second=100, seconds=10, seed=seed).read(
                shop.PAGEVIEWS
            )
        )

    pageviews = generate(seed=1)
    assert pageviews == generate(seed=1) != generate(seed=2)
    assert len(pageviews) == 1000 and pageviews[100][4] - pageviews[0][4] == SECOND
    assert {browser for _, _, browser, _, _ in pageviews} == set(BROWSERS)
    assert all(SECOND <= arrival - ts <= 5 * SECOND for *_, ts, arrival in pageviews)


def test_literal_rows_are_cast_and_unlisted_columns_are_null(spark):
    df = create_literal_df(
        spark, shop.ITEMS_TOPIC, [(4.999, 1), (3, None)], columns=["price", "id"]
    )
    assert collect_rows(df) == [
        (1, Decimal("5.00"), *[None] * 4),
        (None, Decimal("3.00"), *[None] * 4),
    ]


@pytest.mark.parametrize(
    ("values", "columns"),
    [([(1,)], ["colour"]), ([(1, 2)], ["id"]), ([("one",)], ["id"])],
)
def test_literal_rows_must_match_table_schema(spark, values, columns):
    with pytest.raises(SchemaError):
        create_literal_df(spark, shop.ITEMS_TOPIC, values, columns)
