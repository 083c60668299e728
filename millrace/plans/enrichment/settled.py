"""Windowed aggregates of enriched items, computed once the watermark rules out further join matches."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.times import MICROSECOND, MINUTE, interval, period_end, micros
from millrace.operators.as_of import as_of_join, windowed_totals
from millrace.operators.windows import tumble
from millrace.plans.enrichment.joins import ARRIVAL_WATERMARK_DELAY
from millrace.plans.enrichment.sides import MATCH_BOUND, SIDE_TABLES, JoinSides
from millrace.schemas import Table
from millrace.streaming.event_time import WatermarkAdvance, process_in_event_order
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.watermarks import EventTime, backlog_first

BRAND_PRICES = Table(
    "brand_prices",
    "window_start timestamp_ntz, brand_id bigint, enriched_rows bigint, "
    "min_price decimal(10,2), max_price decimal(10,2), gross_total decimal(38,4)",
)


def _emit_finalized_items(
    advance: WatermarkAdvance, bound: timedelta, window_size: timedelta
) -> DataFrame:
    """Return the items in windows that can get no further matches, plus all available brand and status rows.

    The remaining items are buffered in state, along with the dimension rows that they or future items could match.
    """
    is_item = F.col("stream") == shop.UNENRICHED_ITEMS.name
    proc_time = F.col("proc_time")
    max_item_time = F.when(is_item, proc_time).otherwise(proc_time + interval(bound))
    is_finalized = advance.passed(
        period_end(max_item_time, window_size) + interval(bound)
    )
    advance.hold(advance.rows.where(~is_finalized))
    return advance.rows.where(is_finalized | ~is_item)


def aggregate_brand_prices(
    sides: JoinSides, bound: timedelta, size: timedelta
) -> DataFrame:
    """Compute the count, price range and gross total of the enriched rows per brand and window.

    An item matching *b* brand and *t* status messages represents *b* x *t* enriched rows. The aggregates are
    derived from *b*, *t* and the statuses' summed rates, so those rows are never materialized.
    """
    tax_factor = 1 + F.col("state_tax") + F.col("country_tax")
    status_totals = {
        "statuses": F.lit(1),
        "rated": tax_factor.isNotNull().cast("int"),
        "factors": tax_factor,
    }
    matched = as_of_join(
        sides.items.select("brand_id", "tax_status_id", "price", "item_time"),
        "item_time",
        windowed_totals(
            sides.brands, "brand_id", "brand_time", {bound: {"brands": F.lit(1)}}
        ),
        windowed_totals(
            sides.statuses, "tax_status_id", "tax_time", {bound: status_totals}
        ),
    ).where("brands > 0 AND statuses > 0")
    return tumble(size).aggregate(
        matched,
        "item_time",
        F.expr("sum(brands * statuses) AS enriched_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.expr("sum(price * factors * brands) FILTER (WHERE rated > 0) AS gross_total"),
        by=["brand_id"],
    )


@backlog_first
def start_brand_prices(
    job: Job,
    size: timedelta = 10 * MINUTE,
    bound: timedelta = MATCH_BOUND,
    slack: timedelta = ARRIVAL_WATERMARK_DELAY,
) -> RunningJob:
    """Append each window's price aggregates per brand once they are final."""
    items, brands, statuses = map(job.source.stream, SIDE_TABLES)
    streams = dict(
        zip(SIDE_TABLES, (items.drop("name", "description"), brands, statuses))
    )

    def close_windows(advance: WatermarkAdvance) -> None:
        emitted = advance.tables.cache(_emit_finalized_items(advance, bound, size))
        sides = (
            emitted.where(F.col("stream") == table.name).select(*df.columns)
            for table, df in streams.items()
        )
        advance.tables.append(
            BRAND_PRICES, aggregate_brand_prices(JoinSides.of(*sides), bound, size)
        )

    tagged = [
        df.withColumn("stream", F.lit(table.name)) for table, df in streams.items()
    ]
    # Items are emitted only when the watermark passes a window end plus ``bound``.
    step = math.gcd(micros(size), micros(bound)) * MICROSECOND
    return process_in_event_order(
        job,
        tagged,
        EventTime("proc_time", slack),
        close_windows,
        BRAND_PRICES,
        every=step,
    )


def brand_window_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price aggregates of the enriched items per brand and 10-minute window."""
    return start_brand_prices(Job.once(spark, data_dir)).finish()
