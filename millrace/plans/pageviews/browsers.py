"""Per-user browser runs and sub-second browser switches, which can indicate a bot or a shared account."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null, union_all
from millrace.functions.times import MINUTE, SECOND, period_end
from millrace.operators.keyed import lookup_join
from millrace.operators.lateness import mark_late_rows
from millrace.operators.patterns import PairPattern, find_consecutive_runs
from millrace.operators.windows import tumble
from millrace.plans.pageviews import WATERMARK_DELAY
from millrace.schemas import Table
from millrace.sources.tables import read_table
from millrace.streaming.event_time import WatermarkAdvance, process_in_event_order
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.pair_matches import emit_finalized_matches
from millrace.streaming.watermarks import EventTime, backlog_first

SWITCHES = Table(
    "browser_switches",
    "user_id string, browser1 string, browser2 string, ts1 timestamp_ntz, ts2 timestamp_ntz",
)
UNCOUNTED_SWITCHES = Table("uncounted_switches", SWITCHES.ddl)
SWITCH_RATES = Table(
    "switch_rates",
    "window_start timestamp_ntz, browser1 string, browser2 string, match_count bigint, user_count bigint",
)
ENDED_RUNS = Table(
    "ended_runs",
    "user_id string, run_no bigint, browser string, first_ts timestamp_ntz, last_ts timestamp_ntz, "
    "view_count bigint, next_browser string",
)
OPEN_RUNS = Table("open_runs", ENDED_RUNS.ddl, key=("user_id",))


def switch_pattern(within: timedelta = SECOND) -> PairPattern:
    """Build a pattern for a user's consecutive views in different non-null browsers, less than ``within`` apart."""
    return PairPattern(
        ["user_id"],
        "ts",
        ["proc_time", "browser"],
        within,
        lambda a, b: a["browser"] != b["browser"],
    )


def _to_switches(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "user_id",
        "first.browser AS browser1",
        "second.browser AS browser2",
        "first.ts AS ts1",
        "second.ts AS ts2",
    )


@backlog_first
def start_browser_switches(
    job: Job, within: timedelta = SECOND, delay: timedelta = WATERMARK_DELAY
) -> RunningJob:
    """Append each browser switch once the watermark has passed both of its views."""
    pattern = switch_pattern(within)

    def emit_switches(advance: WatermarkAdvance) -> None:
        advance.tables.append(
            SWITCHES, _to_switches(emit_finalized_matches(advance, pattern))
        )

    views = job.source.stream(shop.PAGEVIEWS).drop("url")
    return process_in_event_order(
        job, [views], EventTime("ts", delay), emit_switches, SWITCHES
    )


def browser_switch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every case of a user switching browsers within one second."""
    return start_browser_switches(Job.once(spark, data_dir)).finish()


def replay_switches(views: DataFrame, delay: timedelta) -> DataFrame:
    """Return the switches a streaming job would have found after its watermark dropped late views."""
    views = views.where(all_not_null("ts")).drop("url")
    on_time = mark_late_rows(views, "ts", "proc_time", delay).where(
        "watermark_ts IS NULL"
    )
    return _to_switches(switch_pattern().matches(on_time, sized_by=views))


def browser_switch_replay(
    spark: SparkSession, data_dir: str, *, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Find browser switches in the stored views, excluding views that arrived behind the 5-second watermark."""
    return replay_switches(read_table(spark, data_dir, shop.PAGEVIEWS), delay)


def compute_switch_rates(switches: DataFrame, size: timedelta) -> DataFrame:
    """Count switches and distinct users per browser pair, in tumbling windows on the second view's timestamp."""
    rates = tumble(size).aggregate(
        switches,
        "ts2",
        F.count("*").alias("match_count"),
        F.count_distinct("user_id").alias("user_count"),
        by=["browser1", "browser2"],
    )
    return rates.select(*SWITCH_RATES.columns)


@backlog_first
def start_switch_rates(
    job: Job,
    size: timedelta = MINUTE,
    within: timedelta = SECOND,
    delay: timedelta = WATERMARK_DELAY,
) -> RunningJob:
    """Aggregate browser switches in tumbling windows and append each window's counts once it closes."""
    pattern = switch_pattern(within)

    def emit_windows(advance: WatermarkAdvance) -> None:
        tables = advance.tables
        switches = _to_switches(emit_finalized_matches(advance, pattern)).unionByName(
            tables.read(UNCOUNTED_SWITCHES)
        )
        is_closed = advance.passed(period_end("ts2", size))
        tables.append(
            SWITCH_RATES, compute_switch_rates(switches.where(is_closed), size)
        )
        tables.replace(UNCOUNTED_SWITCHES, switches.where(~is_closed))

    views = job.source.stream(shop.PAGEVIEWS).where(all_not_null("user_id")).drop("url")
    return process_in_event_order(
        job, [views], EventTime("ts", delay), emit_windows, SWITCH_RATES, every=size
    )


def browser_switch_rates(
    spark: SparkSession, data_dir: str, *, size: timedelta = MINUTE
) -> DataFrame:
    """Count browser switches and affected users per minute and browser pair."""
    views = read_table(spark, data_dir, shop.PAGEVIEWS).where(
        all_not_null("user_id", "ts")
    )
    return compute_switch_rates(_to_switches(switch_pattern().matches(views)), size)


def find_browser_runs(views: DataFrame) -> DataFrame:
    """Find each user's runs of consecutive views in the same browser, regardless of the time between views."""
    valid_views = views.where(all_not_null("user_id", "browser", "ts"))
    return find_consecutive_runs(
        valid_views, "browser", ["user_id"], ["ts", "proc_time", "browser"]
    ).selectExpr(
        "user_id",
        "run_no",
        "browser",
        "first.ts AS first_ts",
        "last.ts AS last_ts",
        "row_count AS view_count",
        "next_value AS next_browser",
    )


def merge_open_runs(open_runs: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Merge each user's open run with the subsequent ``new_runs``, the first of which either extends or ends it."""
    first_new_runs = new_runs.where("run_no = 1").selectExpr(
        "user_id", "browser AS next_browser"
    )
    matched_runs = open_runs.drop("next_browser").join(first_new_runs, "user_id")
    prior_state = matched_runs.selectExpr(
        "user_id",
        "run_no - int(browser = next_browser) AS runs_before",
        "IF(browser = next_browser, struct(first_ts, view_count), NULL) AS begun",
    )
    adjusted_runs = lookup_join(new_runs, prior_state, ["user_id"], "left").withColumns(
        {
            "run_no": F.expr("run_no + coalesce(runs_before, 0)"),
            "first_ts": F.expr(
                "coalesce(IF(run_no = 1, begun.first_ts, NULL), first_ts)"
            ),
            "view_count": F.expr(
                "view_count + coalesce(IF(run_no = 1, begun.view_count, NULL), 0)"
            ),
        }
    )
    return ENDED_RUNS.conform(
        union_all([matched_runs.where("browser != next_browser"), adjusted_runs])
    )


@backlog_first
def start_browser_runs(job: Job, delay: timedelta = WATERMARK_DELAY) -> RunningJob:
    """Append each run once a view in another browser ends it, and upsert each user's open run.

    The result includes both ended and open runs. State is one row per run, regardless of its length.
    """

    def update_runs(advance: WatermarkAdvance) -> None:
        tables = advance.tables
        is_final = advance.passed("ts")
        runs = tables.cache(find_browser_runs(advance.rows.where(is_final)))
        if tables.holds(OPEN_RUNS):
            runs = tables.cache(merge_open_runs(tables.read(OPEN_RUNS), runs))
        tables.append(ENDED_RUNS, runs.where(all_not_null("next_browser")))
        tables.upsert(OPEN_RUNS, runs.where(~all_not_null("next_browser")))
        advance.hold(advance.rows.where(~is_final))

    def read_all_runs() -> DataFrame:
        tables = job.store.snapshot()
        return tables.read(ENDED_RUNS).unionByName(tables.read(OPEN_RUNS))

    views = (
        job.source.stream(shop.PAGEVIEWS)
        .where(all_not_null("user_id", "browser"))
        .drop("url")
    )
    return process_in_event_order(
        job, [views], EventTime("ts", delay), update_runs, read_all_runs
    )


def browser_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's runs of consecutive views in the same browser, with the browser that ended each run."""
    return find_browser_runs(read_table(spark, data_dir, shop.PAGEVIEWS))
