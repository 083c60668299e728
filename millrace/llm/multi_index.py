"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    bounded_slices,
    map_chunks,
    counts_to_offsets,
    concat_ranges,
    to_lists,
    to_matrix,
)
from millrace.llm.codebooks import Codebooks
from millrace.llm.frames import bounded_sample
from millrace.operators.keyed import top_per_group
from millrace.storage.scratch import materialize

_CELL_ROWS = 8
_MAX_CENTROIDS = 1024
_BLOCK_ROWS = 65_536
_TILE_QUERIES = 32_768
_PAIRS_PER_BATCH = 1 << 20
_CALIBRATION_QUERIES = 200
_MIN_CANDIDATES_PER_NEIGHBOUR = 50
_PROBE_SCHEMA = "query_id bigint, vector array<double>, block bigint, last_cell bigint"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class MultiIndex:
    """An index holding all vectors as ``entries`` with their ``cell``, plus the codebooks' training sample.

    Rows are excluded from both entries and queries if the id is null or the vector is null, is all zeros, differs
    from the most common dimension, or has a null or non-finite component. Duplicate rows are indexed separately,
    and other columns are ignored.
    """

    entries: DataFrame
    codebooks: Codebooks
    sample: np.ndarray

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        sample_rows: int = 20_000,
    ) -> MultiIndex:
        """Fit the codebooks on at most ``sample_rows`` vectors and index every valid row into at most 2**20 cells."""
        valid_df = _filter_valid_vectors(vectors_df, key, vector)
        length_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimension, count = length_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (2, 0)
        valid_df = valid_df.where(F.size("vector") == dimension)
        sample_table = bounded_sample(
            valid_df, ["vec_id", "vector"], count, sample_rows
        ).toArrow()
        sample = to_matrix(sample_table["vector"], dimension)
        num_centroids = min(math.isqrt(count // _CELL_ROWS) + 1, _MAX_CENTROIDS)
        codebooks = Codebooks.fit(
            sample if len(sample) else np.zeros((1, dimension)), num_centroids
        )

        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(codebooks.cell_of(to_matrix(vectors, dimension)))

        entries_df = materialize(
            valid_df.withColumn(
                "cell", map_chunks(F.col("vector"), assign_cells, "int")
            )
        )
        return cls(entries_df, codebooks, sample)

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Calibrate a :meth:`searcher` on ``queries_df`` and return the nearest neighbours of those queries."""
        return self.searcher(k, recall, queries_df, key, vector).search(
            queries_df, key, vector
        )

    def searcher(
        self,
        k: int = 10,
        recall: float = 0.97,
        queries_df: DataFrame | None = None,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> Searcher:
        """Build a searcher whose depth is calibrated to the target ``recall`` at ``k``. A recall of 1 is exact.

        Calibration uses a sample of ``queries_df``, or of the index entries if no queries are given.

        Ties are broken by smallest id and each query excludes one id, so only the ``k + 1`` smallest ids among
        duplicate vectors can ever be returned. The rest are dropped before the shuffle, so any number of
        duplicates costs a query no more than ``k + 1`` would.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        duplicate_rank = F.dense_rank().over(
            Window.partitionBy("cell", "vector").orderBy("vec_id")
        )
        candidates_df = materialize(
            self.entries.withColumn("copy", duplicate_rank)
            .where(F.col("copy") <= k + 1)
            .drop("copy")
        )
        cells, sizes = candidates_df.groupBy("cell").count().toArrow().columns
        cell_sizes = np.zeros(self.codebooks.cells, np.int64)
        cell_sizes[cells.to_numpy()] = sizes.to_numpy()
        calibration_df = (
            self.entries
            if queries_df is None
            else _prepare_queries(queries_df, key, vector, self.codebooks.dimension)
        )
        required_depths = (
            self._depths_of_true_neighbours(
                self._trials(calibration_df), candidates_df, cell_sizes, k
            )
            if recall < 1
            else []
        )
        depth = (
            np.quantile(required_depths, recall, method="higher")
            if required_depths
            else cell_sizes.sum()
        )
        return Searcher(
            candidates_df,
            self.codebooks,
            cell_sizes,
            k,
            max(int(depth), _MIN_CANDIDATES_PER_NEIGHBOUR * k),
        )

    def _trials(self, queries_df: DataFrame) -> np.ndarray:
        """Sample at most 200 distinct calibration queries, salting the hash to differ from the training sample.

        The same hash would select the rows that seeded the centroids, whose neighbours lie at unusually low depths.
        """
        vectors_df = queries_df.select(
            F.lit("trial").alias("draw"), "vector"
        ).distinct()
        sample_df = bounded_sample(
            vectors_df, ["draw", "vector"], vectors_df.count(), _CALIBRATION_QUERIES
        )
        return to_matrix(sample_df.toArrow()["vector"], self.codebooks.dimension)

    def _depths_of_true_neighbours(
        self, trials: np.ndarray, entries_df: DataFrame, cell_sizes: np.ndarray, k: int
    ) -> list[int]:
        """Find the exact neighbours of ``trials`` by brute force and return the search depth needed to reach each."""
        cells, depths = np.flatnonzero(cell_sizes), []
        candidates_df = entries_df.mapInArrow(
            partial(_brute_force, trials, k + 1), "trial bigint, cell int, score double"
        )
        # Exclude self-matches and duplicates of the query, which are found immediately and would bias the depth low.
        neighbours_df = top_per_group(
            candidates_df, ["trial"], [F.col("score"), F.col("cell")], k + 1
        ).where("score > 0")
        for trial, neighbour_cells in (
            neighbours_df.groupBy("trial").agg(F.collect_list("cell")).collect()
        ):
            distances = self.codebooks.summed_distances(trials[trial], cells)
            for cell, distance in zip(
                neighbour_cells, distances[np.searchsorted(cells, neighbour_cells)]
            ):
                depths.append(
                    int(
                        cell_sizes[cells[distances <= distance]].sum()
                        - cell_sizes[cell]
                    )
                    + 1
                )
        return depths


@dataclass(frozen=True)
class Searcher:
    """Finds ``k`` neighbours by probing the nearest cells until they cover ``depth`` entries."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    k: int
    depth: int

    def search(
        self, queries_df: DataFrame, key: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

        Each query probes whole cells, nearest first. Candidates are reranked by exact double-precision distance,
        which is the score. Ties are broken by smallest id, and the query's own id is excluded. Queries are
        deduplicated, and the result is empty if there are no queries or entries.

        Cells are concatenated and split into equal-sized blocks, so a skewed cell spans several blocks. Each task
        reranks one block for one tile of the queries probing it, and emits ``k`` entries per query. A probe stores
        only the last cell selected for its query, so its size does not depend on the search depth.
        """
        codebooks = self.codebooks
        k = self.k
        parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
        layout = _Layout(
            counts_to_offsets(self.cell_sizes),
            min(_BLOCK_ROWS, int(self.cell_sizes.sum()) // (2 * parallelism) + 1),
        )

        valid_queries_df = _prepare_queries(
            queries_df, key, vector, codebooks.dimension
        )
        tile = F.pmod(
            F.xxhash64("query_id"), F.lit(valid_queries_df.count() // _TILE_QUERIES + 1)
        )
        generate_probes = partial(_generate_probes, codebooks, layout, self.depth)
        probes_df = materialize(
            valid_queries_df.repartition(parallelism)
            .mapInArrow(generate_probes, _PROBE_SCHEMA)
            .withColumn("tile", tile)
        )
        blocked_df = self.entries.withColumn(
            "block",
            F.arrow_udf(layout.block_of, "bigint")("cell", F.xxhash64("vec_id")),
        )
        candidates_df = blocked_df.join(
            materialize(probes_df.select("block", "tile").distinct()), "block"
        )

        def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
            return _rerank(codebooks, entries, probes, k)

        scored_df = (
            candidates_df.groupBy("block", "tile")
            .cogroup(probes_df.groupBy("block", "tile"))
            .applyInArrow(rerank, _RESULT_SCHEMA)
        )
        top_k_df = top_per_group(
            scored_df, ["query_id"], [F.col("score"), F.col("vec_id")], k
        )
        return top_k_df.select(
            "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
        )


def measure_recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` that appear in ``results_df``, or 1 if there are none."""
    total = exact_df.count()
    return (
        exact_df.join(results_df, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


@dataclass(frozen=True)
class _Layout:
    """Maps cells to blocks of ``block_rows`` positions. Cell ``c`` occupies ``[offsets[c], offsets[c + 1])``."""

    offsets: np.ndarray
    block_rows: int

    def block_of(self, cells: pa.Array, hashes: pa.Array) -> pa.Array:
        starts = self.offsets[cells.to_numpy()]
        ends = self.offsets[cells.to_numpy() + 1]
        return pa.array(
            (starts + hashes.to_numpy() % (ends - starts)) // self.block_rows
        )

    def blocks_of(self, cells: np.ndarray) -> np.ndarray:
        """Return the distinct blocks spanned by the given non-empty cells."""
        first = self.offsets[cells] // self.block_rows
        last = (self.offsets[cells + 1] - 1) // self.block_rows
        return np.unique(concat_ranges(first, last - first + 1))


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")
    )
    # NaN sorts above infinity, so one comparison rules out both.
    all_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return vectors_df.where(
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _prepare_queries(
    queries_df: DataFrame, key: str, vector: str, dimension: int
) -> DataFrame:
    return (
        _filter_valid_vectors(queries_df, key, vector)
        .where(F.size("vector") == dimension)
        .distinct()
    )


def _generate_probes(
    codebooks: Codebooks, layout: _Layout, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each query, emit one row per block that overlaps its probed cells."""
    cell_sizes = np.diff(layout.offsets).tolist()
    for batch in batches:
        for query_id, query in zip(
            batch["vec_id"].to_pylist(), to_matrix(batch["vector"], codebooks.dimension)
        ):
            cells, num_candidates = [], 0
            for cell in codebooks.traverse(query):
                if cell_sizes[cell]:
                    cells.append(cell)
                    if (num_candidates := num_candidates + cell_sizes[cell]) >= depth:
                        break
            blocks = layout.blocks_of(np.array(cells, np.int32))
            repeat = partial(np.full, len(blocks))
            query_vectors = to_lists(np.tile(query, len(blocks)), repeat(len(query)))
            probes = {
                "query_id": repeat(query_id),
                "vector": query_vectors,
                "block": blocks,
                "last_cell": repeat(cell),
            }
            yield pa.record_batch(probes)


def _rerank(
    codebooks: Codebooks, entries: pa.Table, probes: pa.Table, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest entries in one block, searching cells no farther than its ``last_cell``."""
    entries, results = entries.sort_by("vec_id"), []
    entry_ids = entries["vec_id"].to_numpy()
    query_ids = probes["query_id"].to_numpy()
    vectors, queries = (
        to_matrix(table["vector"], codebooks.dimension) for table in (entries, probes)
    )
    cells, cell_indices = np.unique(entries["cell"].to_numpy(), return_inverse=True)
    last_cells = probes["last_cell"].to_numpy()

    def build_probe_mask(query: np.ndarray, last_cell: int) -> np.ndarray:
        distances = codebooks.summed_distances(query, np.append(cells, last_cell))
        return (distances <= distances[-1])[cell_indices]

    for chunk in bounded_slices(np.full(len(queries), len(vectors)), _PAIRS_PER_BATCH):
        mask = np.array(
            list(map(build_probe_mask, queries[chunk], last_cells[chunk]))
        ) & (entry_ids != query_ids[chunk, None])
        candidates = np.flatnonzero(mask.any(axis=0))
        query_indices, vector_indices, scores = _k_nearest(
            queries[chunk], vectors[candidates], mask.take(candidates, axis=1), k
        )
        results.append(
            (
                query_ids[chunk][query_indices],
                entry_ids[candidates[vector_indices]],
                scores,
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _brute_force(
    trials: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cells and distances of each calibration query's ``k`` nearest neighbours in every chunk of entries."""
    for batch in batches if len(trials) else ():
        vectors = to_matrix(batch["vector"], trials.shape[1])
        cells = batch["cell"].to_numpy()
        for chunk in bounded_slices(
            np.full(len(vectors), len(trials)), _PAIRS_PER_BATCH
        ):
            query_indices, vector_indices, scores = _k_nearest(
                trials, vectors[chunk], np.True_, k
            )
            yield pa.record_batch(
                {
                    "trial": query_indices,
                    "cell": cells[chunk][vector_indices],
                    "score": scores,
                }
            )


def _k_nearest(
    queries: np.ndarray, vectors: np.ndarray, mask: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return query indices, vector indices and distances for each query's ``k`` nearest vectors allowed by ``mask``.

    A single matrix product estimates all squared distances within a known rounding error. Exact distances are
    computed only for vectors that could still be in the top ``k``. Ties are broken by lowest index.
    """
    squared_norm_sums = np.add.outer(
        *(np.einsum("ij,ij->i", matrix, matrix) for matrix in (queries, vectors))
    )
    estimates = np.where(mask, squared_norm_sums - 2 * queries @ vectors.T, np.inf)
    error_bounds = squared_norm_sums * (
        4 * (vectors.shape[1] + 2) * np.finfo(float).eps
    )
    thresholds = (
        np.partition(estimates + error_bounds, k - 1)[:, [k - 1]]
        if len(vectors) > k
        else np.inf
    )
    results = []
    for query_index, is_candidate in enumerate(
        mask & ~(estimates - error_bounds > thresholds)
    ):
        vector_indices = np.flatnonzero(is_candidate)
        scores = np.sqrt(
            np.square(vectors[vector_indices] - queries[query_index]).sum(axis=1)
        )
        top_k = np.argsort(scores, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_index), vector_indices[top_k], scores[top_k])
        )
    return list(map(np.concatenate, zip(*results)))
