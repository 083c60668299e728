"""Packing of documents into training batches, using length buckets that minimize padding."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import number_rows, text_or_empty
from millrace.operators.keyed import null_safe_join
from millrace.storage.scratch import materialize


def word_count(text_col: str = "text") -> Column:
    """Count the whitespace-separated tokens in a text column."""
    return F.regexp_count(text_or_empty(text_col), F.lit(r"\S+"))


def pack(
    docs: DataFrame,
    length: Column,
    key: str = "doc_id",
    max_length: int = 8192,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign documents of ``length`` tokens to padded sequences in batches of at most ``token_budget`` tokens.

    Documents longer than ``max_length`` are split into multiple sequences, so no tokens are dropped. A histogram
    of sequence lengths, with at most ``max_length + 1`` entries, determines the ``buckets`` padded lengths that
    minimize padding. Within each bucket, sequences fill batches in a deterministic pseudo-random order, and only
    the last batch may be partially full.

    Returns one row per sequence: ``doc_id``, ``first_token`` and ``n_tokens`` (its span in the document),
    ``bucket``, ``padded_length``, ``batch_id`` (consecutive from 0) and ``batch_row``. A null or negative length
    is treated as zero and produces one all-padding sequence. Duplicate rows and null ids are packed like any
    other row, other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and max_length must lie between 1 and the token budget"
        )
    lengths_df = docs.select(
        F.col(key).alias("doc_id"),
        F.greatest(length.cast("long"), F.lit(0)).alias("total"),
    )
    sequences_df = materialize(
        lengths_df.withColumn(
            "first_token",
            F.expr(f"explode(sequence(0L, greatest(total - 1, 0), {max_length}))"),
        )
        .withColumn(
            "n_tokens", F.expr(f"int(least(total - first_token, {max_length}))")
        )
        .drop("total")
    )
    histogram = dict(
        sequences_df.groupBy(F.greatest("n_tokens", F.lit(1))).count().collect()
    )
    bounds = optimal_bounds(histogram, buckets) or [max_length]
    batch_sizes = [token_budget // bound for bound in bounds]
    bucket_counts = [
        sum(count for size, count in histogram.items() if low < size <= high)
        for low, high in zip([0, *bounds], bounds)
    ]
    batch_offsets = [
        0,
        *accumulate(
            -(-count // batch_size)
            for count, batch_size in zip(bucket_counts, batch_sizes)
        ),
    ]

    def get_bucket_value(values: Sequence[int]) -> Column:
        return F.lit(list(values))[F.col("bucket")]

    bucket = F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens")))
    numbered_df = number_rows(
        sequences_df.withColumn("bucket", bucket),
        "bucket",
        sequences_df.columns,
        "place",
    )
    return numbered_df.withColumn("capacity", get_bucket_value(batch_sizes)).select(
        *sequences_df.columns,
        "bucket",
        get_bucket_value(bounds).alias("padded_length"),
        (get_bucket_value(batch_offsets) + F.expr("place div capacity")).alias(
            "batch_id"
        ),
        F.expr("int(place % capacity)").alias("batch_row"),
    )


def fill_batches(
    layout_df: DataFrame,
    docs: DataFrame,
    token_ids: Column,
    pad_id: int,
    key: str = "doc_id",
) -> DataFrame:
    """Build one row per batch from a :func:`pack` layout: ``batch_id``, ``input_ids`` and ``n_tokens``.

    ``token_ids`` must match the lengths passed to :func:`pack`, and ``key`` must uniquely identify each document.
    ``input_ids`` is the batch's token matrix, padded with ``pad_id``, and ``n_tokens`` holds each row's unpadded
    length. The token budget limits the batch size, so aggregation groups stay small.
    """
    tokens_df = docs.select(
        F.col(key).alias("doc_id"), F.coalesce(token_ids, F.array()).alias("ids")
    )
    padded_ids = F.concat(
        F.expr("slice(ids, int(first_token) + 1, n_tokens)"),
        F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens")),
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("batch_row", padded_ids.alias("input_ids"), "n_tokens"))
    )
    batches_df = (
        null_safe_join(layout_df, tokens_df, ["doc_id"], "inner")
        .groupBy("batch_id")
        .agg(sorted_rows.alias("rows"))
    )
    return batches_df.select("batch_id", "rows.input_ids", "rows.n_tokens")


def optimal_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket upper bounds that minimize total padding.

    Uses dynamic programming. If ``cost[j]`` is the minimum padded token count for the ``j`` shortest lengths,
    adding a bucket gives ``min(cost[i] + lengths[j - 1] * (counts[j] - counts[i]) for i < j)``, where ``counts``
    are cumulative.
    """
    lengths = sorted(length for length, count in histogram.items() if count)
    counts = [0, *accumulate(histogram[length] for length in lengths)]
    cost = [length * count for length, count in zip([0, *lengths], counts)]
    backpointers = [[0] * len(counts)]
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, split_points = _add_bucket(cost, lengths, counts)
        backpointers.append(split_points)
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bounds[::-1]


def _add_bucket(
    cost: Sequence[int], lengths: Sequence[int], counts: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Apply one step of the recurrence and return the new costs and the last bucket's start index for each.

    Uses the convex hull trick: each start index defines a linear function of the bucket length. Slopes decrease
    and lengths increase, so keeping the lower envelope in a deque makes the step linear instead of quadratic.
    """

    def evaluate_line(start: int, length: int) -> int:
        return cost[start] - length * counts[start]

    def is_dominated(left: int, middle: int, right: int) -> bool:
        cost_delta = cost[right] - cost[left]
        count_delta = counts[right] - counts[left]
        return (
            cost_delta * (counts[middle] - counts[left])
            <= (cost[middle] - cost[left]) * count_delta
        )

    new_costs = [0]
    split_points = [0]
    envelope = deque()
    for start, length in enumerate(lengths):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], start):
            envelope.pop()
        envelope.append(start)
        while len(envelope) > 1 and evaluate_line(envelope[1], length) <= evaluate_line(
            envelope[0], length
        ):
            envelope.popleft()
        split_points.append(envelope[0])
        new_costs.append(
            evaluate_line(envelope[0], length) + length * counts[start + 1]
        )
    return new_costs, split_points
