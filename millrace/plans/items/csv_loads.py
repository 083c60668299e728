"""Load item CSV files in permissive mode, or in strict mode with a quarantine table.

Both loads read a folder of CSV files or, if none is given, the source's table of previously ingested
CSV lines. They are file streams, so the checkpoint tracks processed files and none is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.formats.codec import Codec
from millrace.formats.csv_lines import is_header, parse_lines
from millrace.functions.columns import union_all
from millrace.schemas import Table
from millrace.sources.csv_files import number_lines, stream_lines
from millrace.storage.store import Transaction
from millrace.streaming.job import Job, RunningJob

LOADED_ITEMS = Table("items", f"file_name string, line_no bigint, {shop.ITEM_COLUMNS}")
QUARANTINED_LINES = Table(
    "quarantine", "file_name string, line_no bigint, fault string, line_text string"
)


def _stream_csv_lines(job: Job, csv_folder: str | None) -> DataFrame:
    return (
        stream_lines(job.spark, csv_folder)
        if csv_folder
        else job.source.stream(shop.ITEM_CSV_LINES)
    )


def start_csv_load(
    job: Job, csv_folder: str | None = None, codec: Codec | None = None
) -> RunningJob:
    """Append every line that can be split into fields to the items table, setting unparseable fields to null.

    Headers are not detected and become rows with null numeric fields. If ``codec`` is given, the rows
    are published to the items topic instead.
    """
    items = parse_lines(_stream_csv_lines(job, csv_folder), shop.ITEMS_TOPIC).where(
        "fault IS DISTINCT FROM 'bad_quoting'"
    )
    return (
        job.publish(items, shop.ITEMS_TOPIC, codec)
        if codec
        else job.append(items, shop.ITEMS_TOPIC)
    )


def items_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV lines in permissive mode and return the items table."""
    return start_csv_load(Job.once(spark, data_dir)).finish()


def start_strict_csv_load(job: Job, csv_folder: str | None = None) -> RunningJob:
    """Load valid lines, skip headers, and quarantine malformed lines with their text, location and error reason.

    The result has one row per loaded or quarantined line, with ``status`` set to ``'loaded'`` or the error reason.
    """

    def load_batch(tables: Transaction, lines: DataFrame) -> None:
        numbered = number_lines(lines) if csv_folder else lines
        parsed = tables.cache(
            parse_lines(numbered.where(~is_header(shop.ITEMS_TOPIC)), shop.ITEMS_TOPIC)
        )
        tables.append(LOADED_ITEMS, parsed.where("fault IS NULL"))
        tables.append(QUARANTINED_LINES, parsed.where("fault IS NOT NULL"))

    def build_report() -> DataFrame:
        snapshot = job.store.snapshot()
        lines = union_all(
            [snapshot.read(LOADED_ITEMS), snapshot.read(QUARANTINED_LINES)]
        )
        status = F.coalesce("fault", F.lit("loaded")).alias("status")
        return lines.select("file_name", "line_no", status, *shop.ITEMS_TOPIC.columns)

    return job.each_batch(_stream_csv_lines(job, csv_folder), load_batch, build_report)


def items_csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load and return the status of each CSV line, along with the loaded items."""
    return start_strict_csv_load(Job.once(spark, data_dir)).finish()
