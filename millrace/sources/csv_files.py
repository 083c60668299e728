"""Stream raw lines from a directory of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ordered import OrderedRows, row_position
from millrace.storage.paths import SharedPath


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of all existing and new files in ``input_dir``. Large files are split across tasks."""
    return spark.readStream.text(SharedPath(spark, input_dir).pattern).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to an unfiltered micro-batch from :func:`stream_lines`.

    Each task reads its block sequentially, so sorting by block offset and read order restores the file's line order.
    """
    with_read_order = lines.withColumn("_read_no", F.monotonically_increasing_id())
    ordered = OrderedRows.of(
        with_read_order, by=["file_name"], order=["block_start", "_read_no"]
    )
    return ordered.scan(line_no=row_position()).rows.select(
        "file_name", "line_no", "line_text"
    )
