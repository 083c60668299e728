"""Clickstream analysis: entry and exit pages, next-page transition probabilities, and PageRank."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null
from millrace.functions.times import MINUTE, interval
from millrace.operators.graph import page_rank
from millrace.operators.keyed import lookup_join, top_per_group
from millrace.operators.ordered import OrderedRows, following, previous_row
from millrace.schemas import Table
from millrace.sources.tables import read_table
from millrace.storage.scratch import materialize
from millrace.streaming.job import Job

NEXT_PAGES = Table(
    "next_pages",
    "url string, rank_no int, next_url string, move_count bigint, probability double",
)
MAX_TRANSITION_GAP = 10 * MINUTE


def _build_clickstreams(views: DataFrame) -> OrderedRows:
    """Order each user's views by event time, dropping rows with a null user, URL or timestamp."""
    valid_views = views.where(all_not_null("user_id", "url", "ts")).select(
        "user_id", "ts", "proc_time", "url"
    )
    return OrderedRows.of(valid_views, ["user_id"], ["ts", "proc_time", "url"])


def count_entries_and_exits(views: DataFrame, gap: timedelta) -> DataFrame:
    """Count session entries, exits and bounces (single-view sessions) per page.

    A session ends after more than ``gap`` of inactivity, or at the end of the input.
    """
    with_neighbors = (
        _build_clickstreams(views)
        .scan(before=previous_row("ts"), next=following("ts"))
        .rows
    )
    is_entry = F.coalesce(F.col("ts") - F.col("before.ts") > interval(gap), F.lit(True))
    is_exit = F.coalesce(F.col("next.ts") - F.col("ts") > interval(gap), F.lit(True))
    pages = with_neighbors.groupBy("url").agg(
        F.count("*").alias("view_count"),
        F.count_if(is_entry).alias("entries"),
        F.count_if(is_exit).alias("exits"),
        F.count_if(is_entry & is_exit).alias("bounces"),
    )
    return pages.withColumn("bounce_rate", F.try_divide("bounces", "entries"))


def page_bounce_rates(
    spark: SparkSession, data_dir: str, *, gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Return each page's session entry count, exit count and bounce rate."""
    return count_entries_and_exits(read_table(spark, data_dir, shop.PAGEVIEWS), gap)


def count_transitions(views: DataFrame, gap: timedelta) -> DataFrame:
    """Count transitions from ``url`` to ``next_url`` between a user's consecutive views at most ``gap`` apart.

    Views with no successor within ``gap`` are counted under a null ``next_url``, so every page is in the result.
    """
    paired = _build_clickstreams(views).scan(next=following("ts", "url")).rows
    next_url = F.when(
        F.col("next.ts") - F.col("ts") <= interval(gap), F.col("next.url")
    )
    return materialize(
        paired.groupBy("url", next_url.alias("next_url")).agg(
            F.count("*").alias("move_count")
        )
    )


def with_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Drop rows with a null ``next_url`` and add each transition's probability given its source page."""
    transitions = transitions.where(all_not_null("next_url"))
    totals = transitions.groupBy("url").agg(F.sum("move_count").alias("moves_out"))
    return lookup_join(transitions, totals, ["url"]).withColumn(
        "probability", F.col("move_count") / F.col("moves_out")
    )


def train_next_page_model(
    job: Job, places: int = 3, gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Store each page's most likely next pages."""
    transitions = with_transition_probabilities(
        count_transitions(job.source.read(shop.PAGEVIEWS), gap)
    )
    return job.save(
        NEXT_PAGES,
        top_per_group(
            transitions, ["url"], [F.desc("move_count"), F.asc("next_url")], places
        ),
    )


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three next pages for each page, with their transition probabilities."""
    return train_next_page_model(Job.once(spark, data_dir))


def score_pages(views: DataFrame, gap: timedelta) -> DataFrame:
    """Compute each page's inbound and outbound transition counts and its PageRank in the transition graph."""
    transitions = count_transitions(views, gap)
    endpoints = transitions.selectExpr(
        "stack(2, url, 0L, IF(next_url IS NULL, 0, move_count), next_url, move_count, 0L) AS (node, arriving, leaving)"
    )
    pages = materialize(
        endpoints.where(all_not_null("node"))
        .groupBy("node")
        .agg(F.sum("arriving").alias("moves_in"), F.sum("leaving").alias("moves_out"))
    )
    edges = with_transition_probabilities(transitions).selectExpr(
        "url AS node", "next_url AS target", "probability"
    )
    return pages.join(page_rank(pages, edges), "node").withColumnRenamed("node", "url")


def page_importance(
    spark: SparkSession, data_dir: str, *, gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Score pages by PageRank over the observed page transitions."""
    return score_pages(read_table(spark, data_dir, shop.PAGEVIEWS), gap)
