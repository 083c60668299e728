"""Exact Hamming self-join of 64-bit codes using the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into ``m`` partitions and assign thresholds of at least -1 that sum to ``distance - m + 1``.
Any two codes within ``distance`` are then within the threshold of at least one partition. Every such plan finds
all matching pairs; statistics over the codes are only used to pick the plan with the fewest candidates to verify.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import union_all
from millrace.llm.arrays import bounded_slices, concat_ranges
from millrace.llm.sums import sum_over_batches
from millrace.session import get_shuffle_parallelism
from millrace.storage.scratch import materialize

BITS = 64

_BLOCK_BITS = 8
# Cost of one probe, relative to verifying one candidate.
_PROBE_COST = 4
_CANDIDATES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """Bit positions (most correlated first) and their Hamming threshold. A threshold of -1 skips the partition."""

    bits: tuple[int, ...]
    threshold: int


def spanning_edges(
    codes: DataFrame, distance: int, cell_rows: int = 500_000
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all distinct ``code`` pairs within ``distance``.

    A few routing bits of each partition identify a *cell*. Each code is sent to its home cell and replicated to the
    higher cells within the threshold; the remaining bits are probed inside the task, so most probes are never
    shuffled. Cells with more than ``cell_rows`` codes are tiled, and each task returns a spanning forest instead of
    all verified pairs. ``codes`` is scanned several times.
    """
    partitions, count = plan_search(codes, distance)
    width = _routing_width(
        partitions, count, cell_rows, get_shuffle_parallelism(codes.sparkSession)
    )
    routed = union_all(
        codes.select(
            "code",
            F.lit(partition_id).alias("part"),
            F.col("code").bitwiseAND(_mask(bits)).alias("home"),
        )
        .withColumn(
            "flip",
            F.explode(
                F.lit(np.array(_flip_masks(bits, partition.threshold), np.int64))
            ),
        )
        .withColumn("cell", F.expr("home ^ flip"))
        .where("cell >= home")
        .select("part", "cell", "code")
        for partition_id, partition in enumerate(partitions)
        if partition.threshold >= 0
        for bits in [partition.bits[-width:]]
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile_codes = tile["code"].to_numpy()
        roots = _probe(
            tile_codes,
            tile["cell"][0].as_py(),
            partitions[tile["part"][0].as_py()],
            width,
            distance,
        )
        has_parent = roots != np.arange(len(tile_codes))
        return pa.table(
            {"a": tile_codes[has_parent], "b": tile_codes[roots[has_parent]]}
        )

    return (
        _tile_skewed_cells(routed, cell_rows)
        .groupBy("part", "cell", "tile")
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
    )


def plan_search(codes: DataFrame, distance: int) -> tuple[list[BitPartition], int]:
    """Return the bit partitions with their thresholds, and the number of codes. Scans ``codes`` twice."""
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must lie between 0 and {BITS - 1}")
    moments = sum_over_batches(codes, _bit_moments, (BITS + 1, BITS + 1))
    count = int(moments[-1, -1])
    # A partition needs roughly log2(count) bits to be selective.
    num_partitions = max(1, min(distance, round(BITS / math.log2(count + 2))))
    groups = group_bits(moments, num_partitions)
    blocks = [block for group in groups for block in batched(group, _BLOCK_BITS)]

    def compute_block_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bits = _unpack_bits(batch)
        values = (np.packbits(bits[:, block], axis=1).ravel() for block in blocks)
        return np.array(
            [np.bincount(value, minlength=1 << _BLOCK_BITS) for value in values]
        )

    histograms = dict(
        zip(
            blocks,
            sum_over_batches(
                codes, compute_block_histograms, (len(blocks), 1 << _BLOCK_BITS)
            ),
        )
    )
    costs = []
    for group in groups:
        # Per-block histograms are exact; the blocks are assumed to be independent.
        distribution = reduce(
            np.convolve,
            (
                _distance_distribution(histograms[block])
                for block in batched(group, _BLOCK_BITS)
            ),
        )
        candidates = count * np.pad(distribution, (0, distance))[: distance + 1]
        probes = np.array(
            [math.comb(len(group), flips) for flips in range(distance + 1)], float
        )
        costs.append(np.cumsum(candidates + _PROBE_COST * probes))
    return [
        BitPartition(*fields)
        for fields in zip(groups, allocate_thresholds(costs, distance))
    ], count


def group_bits(moments: np.ndarray, num_groups: int) -> list[tuple[int, ...]]:
    """Split the bits into groups of near-equal width, greedily adding the most correlated unassigned bit to each.

    ``moments`` holds the sums of pairwise products of the bits encoded as -1 or 1. They are not centred, so nearly
    constant bits are also grouped together. That group has low selectivity, and threshold allocation can skip it.
    """
    affinity = np.abs(moments[:BITS, :BITS]) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for remaining in range(num_groups, 0, -1):
        width = len(unassigned) // remaining
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=0).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(affinity[np.ix_(group, unassigned)].sum(axis=0).argmax())
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], distance: int
) -> tuple[int, ...]:
    """Return the minimum-cost valid thresholds, given each partition's cost at thresholds 0 to ``distance``.

    A threshold ``t`` uses ``t + 1`` of ``distance + 1`` units; ``best[u]`` is the cheapest allocation of ``u`` units.
    """
    best = {0: (0.0, ())}
    for cost in costs:
        cost_by_units = [0.0, *cost]
        best = {
            units: min(
                (total + cost_by_units[units - used], (*thresholds, units - used - 1))
                for used, (total, thresholds) in best.items()
                if used <= units
            )
            for units in range(distance + 2)
        }
    return best[distance + 1][1]


def _routing_width(
    partitions: Sequence[BitPartition], count: int, cell_rows: int, tasks: int
) -> int:
    """Return the fewest bits that give every task a cell and keep the average cell, with replicas, at most half full."""
    max_threshold = max(partition.threshold for partition in partitions)
    for width in range(tasks.bit_length(), BITS):
        if (
            count
            * (1 + sum(math.comb(width, flips) for flips in range(max_threshold + 1)))
            <= cell_rows << width
        ):
            return width
    return BITS


def _tile_skewed_cells(routed: DataFrame, cell_rows: int) -> DataFrame:
    """Split each skewed cell into chunks of about ``cell_rows`` rows and assign a ``tile`` to every pair of chunks."""
    chunk_counts = routed.groupBy("part", "cell").agg(
        F.ceil(F.count("*") / cell_rows).alias("chunks")
    )
    return (
        routed.join(
            materialize(chunk_counts.where("chunks > 1")), ["part", "cell"], "left"
        )
        .fillna({"chunks": 1})
        .withColumn("own", F.expr("pmod(xxhash64(code), chunks)"))
        .withColumn("other", F.expr("explode(sequence(0, chunks - 1))"))
        .where("own != other OR chunks = 1")
        .selectExpr(
            "part",
            "cell",
            "least(own, other) * chunks + greatest(own, other) AS tile",
            "code",
        )
    )


def _probe(
    codes: np.ndarray, cell: int, partition: BitPartition, width: int, distance: int
) -> np.ndarray:
    """Probe all ``codes`` against those whose home is ``cell``, verify matches, and return each code's union-find root."""
    routing_bits = partition.bits[-width:]
    local_bits = partition.bits[:-width]
    keys = codes & _mask(local_bits)
    routing_distances = _popcount((codes & _mask(routing_bits)) ^ cell)
    key_order = np.argsort(keys)
    build_rows = key_order[routing_distances[key_order] == 0]
    build_keys = keys[build_rows]
    roots = np.arange(len(codes))
    for flips in range(partition.threshold + 1):
        probe_rows = key_order[
            routing_distances[key_order] <= partition.threshold - flips
        ]
        for flipped in combinations(local_bits, flips):
            probe_keys = keys[probe_rows] ^ _mask(flipped)
            starts = np.searchsorted(build_keys, probe_keys)
            counts = np.searchsorted(build_keys, probe_keys, side="right") - starts
            for batch in bounded_slices(counts, _CANDIDATES_PER_BATCH):
                a = np.repeat(probe_rows[batch], counts[batch])
                b = build_rows[concat_ranges(starts[batch], counts[batch])]
                is_match = _popcount(codes[a] ^ codes[b]) <= distance
                roots = _union_roots(roots, np.stack([a[is_match], b[is_match]]))
    return roots


def _union_roots(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _bit_moments(batch: pa.RecordBatch) -> np.ndarray:
    signs = np.pad(2.0 * _unpack_bits(batch) - 1, ((0, 0), (0, 1)), constant_values=1)
    return signs.T @ signs


def _distance_distribution(histogram: np.ndarray) -> np.ndarray:
    """Return the fraction of code pairs at each Hamming distance within one block."""
    probabilities = histogram / max(histogram.sum(), 1)
    values = np.arange(len(histogram))
    return np.bincount(
        _popcount(values[:, None] ^ values).ravel(),
        np.outer(probabilities, probabilities).ravel(),
    )


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return np.unpackbits(
        batch["code"].to_numpy().astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _flip_masks(bits: Sequence[int], max_flips: int) -> list[int]:
    return [
        _mask(flipped)
        for count in range(max_flips + 1)
        for flipped in combinations(bits, count)
    ]
