"""Enrich the item stream with brand and tax messages using stream-stream interval joins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.codec import Codec
from millrace.formats.json_codec import JsonCodec
from millrace.functions.times import from_micros, column_to_micros
from millrace.plans.enrichment.joins import (
    ARRIVAL_WATERMARK_DELAY,
    BRAND_SALTS,
    MAX_OUT_OF_ORDERNESS,
    JoinInput,
)
from millrace.plans.enrichment.sides import MATCH_BOUND
from millrace.plans.messages import (
    DECLARED_AVRO,
    in_hex,
    publish_tables,
    start_topic_reader,
    registered_avro,
)
from millrace.schemas import Table
from millrace.streaming.job import Job, RunningJob
from millrace.streaming.watermarks import backlog_first

BRANDED_ITEMS = Table(
    "branded_items",
    "item_msg_id bigint, brand_msg_id bigint, id bigint, brand_id bigint, brand_name string, "
    "item_time timestamp_ntz, brand_time timestamp_ntz",
)
ENRICHMENT_OUTCOMES = Table(
    "enrichment_outcomes",
    "item_msg_id bigint, brand_msg_id bigint, tax_msg_id bigint, id bigint, price decimal(10,2), "
    f"brand_name string, {shop.RATE_COLUMNS}, outcome string",
)


def publish_split_streams(job: Job, codec: Codec = DECLARED_AVRO) -> DataFrame:
    """Publish brands, tax statuses and unenriched items to their respective topics."""
    return publish_tables(
        job, [shop.BRANDS, shop.TAX_STATUS, shop.UNENRICHED_ITEMS], codec
    )


def split_streams_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Avro messages to the enrichment source topics and return the written frames as hex."""
    return in_hex(publish_split_streams(Job.once(spark, data_dir)), "topic")


@backlog_first
def start_brand_join(
    job: Job,
    bound: timedelta = MATCH_BOUND,
    slack: timedelta = ARRIVAL_WATERMARK_DELAY,
    brand_salts: int = BRAND_SALTS,
) -> RunningJob:
    """Join each item to all of its brand's messages within ``bound`` and append the matches."""
    source = JoinInput.of_tables(
        job, slack, brand_salts, (shop.UNENRICHED_ITEMS, shop.BRANDS)
    )
    joined = source.streams.branded(bound, source.salting)
    time_columns = {
        name: from_micros(column_to_micros(joined, name))
        for name in ("item_time", "brand_time")
    }
    return source.append(joined.withColumns(time_columns), BRANDED_ITEMS)


def items_brand_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item joined to its brand's messages from up to one minute before or after it."""
    return start_brand_join(Job.once(spark, data_dir)).finish()


@backlog_first
def start_enriched_view(
    job: Job,
    bound: timedelta = MATCH_BOUND,
    slack: timedelta = ARRIVAL_WATERMARK_DELAY,
    brand_salts: int = BRAND_SALTS,
    view: str = "enriched_items",
) -> RunningJob:
    """Maintain a view of items with their brand name and tax rates. Includes every match, not just the latest."""
    source = JoinInput.of_tables(job, slack, brand_salts)
    return source.append(
        source.streams.enriched(bound, source.salting), shop.ENRICHED_ITEMS_TOPIC, view
    )


def enriched_items_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items enriched with the brand names and tax rates sent within one minute of them."""
    return start_enriched_view(Job.once(spark, data_dir)).finish()


@backlog_first
def start_enriched_topic(
    job: Job,
    bound: timedelta = MATCH_BOUND,
    slack: timedelta = ARRIVAL_WATERMARK_DELAY,
    brand_salts: int = BRAND_SALTS,
    codec: Codec = DECLARED_AVRO,
) -> RunningJob:
    """Publish the enriched items to the ``enriched_items`` topic, keyed by item id."""
    source = JoinInput.of_tables(job, slack, brand_salts)
    return source.publish(source.streams.enriched(bound, source.salting), codec)


def enriched_items_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched items to their Avro topic and return the frames read back from it as hex."""
    return in_hex(start_enriched_topic(Job.once(spark, data_dir)).finish())


def _classify_outcome() -> Column:
    has_brand = F.col("brand_msg_id").isNotNull()
    has_tax = F.col("tax_msg_id").isNotNull()
    return (
        F.when(has_brand & has_tax, "matched")
        .when(has_tax, "no_brand")
        .when(has_brand, "no_tax")
        .otherwise("neither")
    )


@backlog_first
def start_outer_enrichment(
    job: Job,
    bound: timedelta = MATCH_BOUND,
    slack: timedelta = ARRIVAL_WATERMARK_DELAY,
    brand_salts: int = BRAND_SALTS,
) -> RunningJob:
    """Enrich items with left joins. A side with no match within ``bound`` is null and is flagged in ``outcome``.

    Unmatched items are appended once the watermark rules out a match, or during a final run.
    """
    source = JoinInput.of_tables(job, slack, brand_salts, emits_unmatched=True)
    enriched = source.streams.enriched(bound, source.salting, "left")
    return source.append(
        enriched.withColumn("outcome", _classify_outcome()), ENRICHMENT_OUTCOMES
    )


def enriched_items_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich items using a one-minute join bound, retaining those with no matching brand or tax message."""
    return start_outer_enrichment(Job.once(spark, data_dir)).finish()


@backlog_first
def start_enrichment_from_messages(
    job: Job,
    bound: timedelta = MATCH_BOUND,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
    brand_salts: int = BRAND_SALTS,
) -> RunningJob:
    """Enrich directly from the three JSON topics by message time, which may be out of order by up to ``disorder``."""
    source = JoinInput.of_messages(
        job, shop.JSON_MESSAGES, JsonCodec(), disorder, brand_salts
    )
    return source.append(
        source.streams.enriched(bound, source.salting), shop.ENRICHED_ITEMS_TOPIC
    )


def enriched_items_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich items from the raw JSON topics using a one-minute join bound."""
    return start_enrichment_from_messages(Job.once(spark, data_dir)).finish()


@backlog_first
def start_enriched_readback(
    job: Job,
    bound: timedelta = MATCH_BOUND,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
    brand_salts: int = BRAND_SALTS,
    view: str = "enriched_items_topic",
) -> RunningJob:
    """Enrich from the three Avro topics into the ``enriched_items`` topic, and stream that topic into a typed view.

    The schema registry is read at startup, so restart the job before producers use a newly registered schema.
    """
    codec = registered_avro(job.source)
    source = JoinInput.of_messages(
        job, shop.AVRO_MESSAGES, codec, disorder, brand_salts
    )
    writer = source.publish(
        source.streams.enriched(bound, source.salting), DECLARED_AVRO
    )
    return start_topic_reader(
        job, writer, shop.ENRICHED_ITEMS_TOPIC, DECLARED_AVRO, view
    )


def enriched_topic_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment from Avro topics to an Avro topic, and read the output back as typed rows."""
    return start_enriched_readback(Job.once(spark, data_dir)).finish()
