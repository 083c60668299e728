"""Assign groups of rows to shards of near-equal size using longest-processing-time-first (LPT) scheduling."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import number_rows, unused_column_name
from millrace.operators.keyed import lookup_join
from millrace.storage.scratch import materialize


def assign_shards(
    df: DataFrame, group: Column, size: Column, shards: int, key: str = "doc_id"
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous zero-based row index within each shard.

    Rows with the same ``group`` are co-located. Groups are assigned to the least-loaded shard in descending order of
    total ``size``, which keeps the largest shard within 4/3 of the optimum (Graham, 1969).

    Groups of equal size are interchangeable, so the heap processes a histogram of group sizes instead of individual
    groups. A total size of ``n`` has fewer than ``sqrt(2n) + 1`` distinct sizes; they stream through one task that
    holds only the heap. Each group's shard is then looked up by its row number among the groups of the same size.

    Nulls form their own group, and a null or negative size is treated as zero. Slots are ordered by a hash of ``key``;
    rows with duplicate keys get adjacent slots. ``df`` is scanned twice. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    group_col = unused_column_name(df, "group")
    row_sizes = df.select(
        F.struct(group.alias("value")).alias(group_col),
        F.greatest(size, F.lit(0)).alias("size"),
    )
    group_sizes = materialize(
        row_sizes.groupBy(group_col).agg(F.sum("size").cast("long").alias("size"))
    )
    histogram = (
        group_sizes.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    quotas = histogram.mapInArrow(
        partial(_compute_shard_quotas, shards),
        "size bigint, shards array<int>, ends array<bigint>",
    )
    assignments = lookup_join(
        number_rows(group_sizes, "size", [group_col], "number"), quotas, ["size"]
    ).select(
        group_col, F.expr("shards[size(filter(ends, end -> end <= number))] AS shard")
    )
    keyed = df.withColumn(group_col, F.struct(group.alias("value"))).drop(
        "shard", "slot"
    )
    return number_rows(
        materialize(lookup_join(keyed, assignments, [group_col]).drop(group_col)),
        "shard",
        [key],
        "slot",
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")


class ShardLoads:
    """A min-heap of shards ordered by load, with ties broken by the lowest shard id."""

    def __init__(self, shards: int) -> None:
        self._heap = [(0, shard) for shard in range(shards)]

    def deal(self, size: int, count: int) -> Counter[int]:
        """Assign each of ``count`` groups of equal ``size`` to the least-loaded shard and return the count per shard.

        Shards within ``size`` of the minimum load are filled round-robin until they reach the next shard's load.
        Whole rounds are assigned at once, so the running time does not depend on ``count``.
        """
        heap, assigned_counts = self._heap, Counter()
        while count:
            least_loaded = [heapq.heappop(heap)]
            while (
                heap
                and len(least_loaded) < count
                and heap[0][0] < least_loaded[0][0] + max(size, 1)
            ):
                least_loaded.append(heapq.heappop(heap))
            rounds = count // len(least_loaded)
            if heap and size:
                rounds = min(rounds, (heap[0][0] - least_loaded[-1][0]) // size + 1)
            for load, shard in least_loaded:
                heapq.heappush(heap, (load + rounds * size, shard))
                assigned_counts[shard] += rounds
            count -= rounds * len(least_loaded)
        return assigned_counts


def _compute_shard_quotas(
    shards: int, histogram: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each group size, in descending order, yield the assigned shards and their cumulative group counts."""
    loads = ShardLoads(shards)
    for batch in histogram:
        quotas = list(
            map(loads.deal, batch["size"].to_pylist(), batch["count"].to_pylist())
        )
        shard_ids = pa.array([list(quota) for quota in quotas], pa.list_(pa.int32()))
        ends = pa.array(
            [list(accumulate(quota.values())) for quota in quotas], pa.list_(pa.int64())
        )
        yield pa.record_batch(
            {"size": batch["size"], "shards": shard_ids, "ends": ends}
        )
