"""Split skewed groups into contiguous slices that separate tasks can process.

Split points come from a bounded sample, as in range partitioning. They affect only load
balancing: any split points produce contiguous slices and therefore the same results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from operator import le, lt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.functions.columns import replicate_rows
from millrace.session import get_shuffle_parallelism

SLICE = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.millrace.minSliceRows"
TASK_ROWS_SETTING = "spark.millrace.sortRowsPerTask"

_DEFAULT_MIN_SLICE_ROWS = 20_000
_DEFAULT_TASK_ROWS = 1_000_000
_SLICES_PER_TASK = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 32
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class SplitPoint(NamedTuple):
    """A sampled boundary row: its ``by`` and ``order`` columns as JSON, plus hashes for cheap matching."""

    json: str
    group_hash: int
    row_hash: int


@dataclass(frozen=True)
class SliceBoundaries:
    """Split points in ascending order. A point is repeated if the rows that tie with it span several slices."""

    by: Sequence[str]
    order: Sequence[str]
    points: Sequence[SplitPoint]

    @property
    def applies(self) -> Column:
        """Whether a row's group is split. A group whose hash collides with a skewed group's becomes a single slice."""
        return _hash_isin(self.by, {point.group_hash for point in self.points})

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the slice number, which is non-decreasing in a group's sort order and null for unsplit groups."""
        repeated_hashes = [
            point.row_hash for point, count in Counter(self.points).items() if count > 1
        ]
        if not repeated_hashes:
            return self._count_points(df, SLICE, le)
        is_tied = self.applies & _hash_isin([*self.by, *self.order], repeated_hashes)
        untied_df = self._count_points(df.where(~is_tied), SLICE, le).withColumn(
            "_copies", F.lit(1)
        )
        sliced_df = untied_df.unionByName(self._deal_copies(df.where(is_tied)))
        repartitioned_df = sliced_df.repartition(
            get_shuffle_parallelism(df.sparkSession), *self.by, SLICE
        )
        return replicate_rows(repartitioned_df, "_copies", "_copy").drop("_copy")

    def _count_points(
        self,
        df: DataFrame,
        output_col: str,
        compare: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """For rows of split groups, add ``output_col``: the number of points that satisfy ``compare(point, row)``.

        The binary search is unrolled into one projection per step, since Spark would not generate code for a loop.
        """
        columns = [*self.by, *self.order]
        schema = ArrayType(df.select(*columns).schema).simpleString()
        df = df.withColumns(
            {"_row": F.struct(*columns), output_col: F.when(self.applies, 0)}
        )
        for step in reversed(range(len(self.points).bit_length())):
            midpoints_json = ",".join(
                point.json for point in self.points[2**step - 1 :: 2 ** (step + 1)]
            )
            midpoint = F.get(
                F.from_json(F.lit(f"[{midpoints_json}]"), schema, _JSON_OPTIONS),
                F.col(output_col),
            )
            df = df.withColumn(
                output_col,
                2 * F.col(output_col)
                + F.when(compare(midpoint, F.col("_row")), 1).otherwise(0),
            )
        return df.drop("_row")

    def _deal_copies(self, tied_df: DataFrame) -> DataFrame:
        """Distribute tied rows evenly across the slices adjacent to their sort position, as ``_copies`` counts.

        Duplicate rows are indistinguishable, so they are counted and the count is divided. Unlike a random
        salt, this is deterministic: each slice gets the same rows when a task is retried.
        """
        counts_df = tied_df.groupBy(*tied_df.columns).agg(F.count("*").alias("_count"))
        exploded_df = (
            self._count_points(self._count_points(counts_df, "_first", lt), "_last", le)
            .withColumn("_spread", F.expr("_last - _first + 1"))
            .withColumn(
                "_hand", F.expr("explode(sequence(0, least(_count, _spread) - 1))")
            )
        )
        slice_offset = F.pmod(
            F.hash(*tied_df.columns) + F.col("_hand"), F.col("_spread")
        )
        return exploded_df.select(
            *tied_df.columns,
            (F.col("_first") + slice_offset).cast("int").alias(SLICE),
            F.expr("(_count + _spread - 1 - _hand) div _spread AS _copies"),
        )


def get_sort_task_count(spark: SparkSession, total_rows: int) -> int | None:
    """Return the task count needed to bound the rows sorted per task, or None if one task per core is enough."""
    required_tasks = math.ceil(
        total_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    return (
        max(required_tasks, get_shuffle_parallelism(spark))
        if required_tasks > spark.sparkContext.defaultParallelism
        else None
    )


def max_unsplit_group_size(spark: SparkSession, total_rows: int) -> float:
    """Return the row count above which a group is split: the average rows per task, subject to a minimum."""
    num_tasks = get_sort_task_count(spark, total_rows) or get_shuffle_parallelism(spark)
    return max(
        2 * _min_slice_rows(spark),
        total_rows / min(num_tasks, _MAX_SLICES // _SLICES_PER_TASK),
    )


def find_slice_boundaries(
    df: DataFrame, by: Sequence[str], order: Sequence[str], total_rows: int
) -> SliceBoundaries | None:
    """Return split points for groups larger than :func:`max_unsplit_group_size`, or None if there are none.

    Unless ``total_rows`` is small, this runs a sampling pass over the ``by`` and ``order``
    columns. Regardless of input size, the sample has at most about half a million rows, and no
    more than ``_MAX_SLICES`` of them are collected to the driver.
    """
    spark = df.sparkSession
    max_group_size = max_unsplit_group_size(spark, total_rows)
    if total_rows <= max_group_size:
        return None
    rows_per_slice = max(_min_slice_rows(spark), max_group_size / _SLICES_PER_TASK)
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    stride = max(1, round(rows_per_slice * fraction))

    columns = [*by, *order]
    group_window = Window.partitionBy(*by)
    points = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .withColumns(
            {
                "_place": F.row_number().over(group_window.orderBy(*order)),
                "_size": F.count("*").over(group_window),
            }
        )
        .where(
            (F.col("_size") > max_group_size * fraction)
            & (F.col("_place") % stride == 0)
        )
        .orderBy(*columns)
        .limit(_MAX_SLICES)
        .select(
            F.to_json(F.struct(*columns), _JSON_OPTIONS),
            F.expr(_hash_sql(by)),
            F.expr(_hash_sql(columns)),
        )
        .collect()
    )
    return (
        SliceBoundaries(by, order, [SplitPoint(*point) for point in points])
        if points
        else None
    )


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *(f'`{column}`' for column in columns)])})"


def _hash_isin(columns: Sequence[str], hashes: Iterable[int]) -> Column:
    return F.expr(f"{_hash_sql(columns)} IN ({', '.join(map(str, hashes))})")
