"""Iterative graph operators. Lineage is truncated with scratch tables, which survive executor loss."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import union_all
from millrace.operators.keyed import lookup_join
from millrace.storage.scratch import materialize, materialize_with_metrics

_STEPS_PER_CHECK = 6
_CHUNK_EDGES = 1_000_000


def connected_components(
    input_edges: DataFrame, chunk_edges: int = _CHUNK_EDGES
) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by a representative node.

    ``input_edges`` has integer node IDs in columns ``a`` and ``b``, and should be cheap to read twice.

    Each iteration ranks the nodes in a new pseudo-random order and merges every node into the lowest-ranked
    node it is known to be connected to, including its neighbours. This shrinks any graph, even a long chain,
    by a constant factor, so the number of iterations is logarithmic and each is cheaper than the last
    (randomised contraction; Bögeholz, Brand and Todor, 2020). A task processes about ``chunk_edges``
    edges at a time, so the final iteration is the one whose edges fit in a single chunk.
    """
    edges = input_edges.selectExpr("bigint(a) AS a", "bigint(b) AS b")
    mappings = []
    num_edges = edges.count()
    while True:
        num_chunks = max(1, math.ceil(num_edges / chunk_edges))
        mapping = materialize(
            _local_components(edges.coalesce(num_chunks), len(mappings), chunk_edges)
        )
        mappings.append(mapping)
        if num_chunks == 1:
            break
        contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping).where(
            "a != b"
        )
        deduplicated = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, metrics = materialize_with_metrics(deduplicated, count=F.count("*"))
        if not (num_edges := metrics["count"]):
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _local_components(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-ranked node reachable within any single chunk of edges."""

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_edges:
                yield chunk
                chunk = []
        if chunk:
            yield chunk

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            a, b, rank_a, rank_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            ranks, indices, endpoints = np.unique(
                np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[indices]
            endpoints = endpoints.reshape(2, -1)
            roots = np.arange(len(ranks))
            while (roots[endpoints[0]] != roots[endpoints[1]]).any():
                np.minimum.at(
                    roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
            )

    # xxhash64 is a bijection on a single integer, so ranks never collide.
    ranked = edges.select(
        "a", "b", F.xxhash64(F.lit(seed), "a"), F.xxhash64(F.lit(seed), "b")
    )
    local_roots = ranked.mapInArrow(union_find, "node bigint, root bigint, rank bigint")
    return local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component``, leaving unlabelled nodes unchanged."""
    joined = df.join(
        labels.selectExpr(f"node AS {column}", "component AS _label"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def page_rank(
    nodes: DataFrame,
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute the normalised PageRank ``score`` of each ``node``, to within a relative error of ``tolerance``.

    With probability ``damping`` the random walk follows ``transitions`` (``node``, ``target``, ``probability``).
    Otherwise, and always from a dangling node, it teleports to any of the ``nodes``.

    Nodes are mapped to 8-byte IDs, so shuffle size does not depend on the length of their names. Self-loops
    would converge slowest, so consecutive steps on one node count as a single visit, which is weighted by
    the node's mean holding time at the end.
    """
    self_loops = transitions.where("node = target").select("node", "probability")
    mean_holding_time = 1 / (1 - damping * F.coalesce(F.sum("probability"), F.lit(0.0)))
    holding_times = (
        union_all([nodes.select("node"), self_loops])
        .groupBy("node")
        .agg(mean_holding_time.alias("stay"))
    )
    # Materialize the IDs before using them, so a task retry cannot change them.
    node_ids, metrics = materialize_with_metrics(
        holding_times.withColumn("number", F.monotonically_increasing_id()),
        count=F.count("*"),
    )
    if not metrics["count"]:
        return nodes.select("node", F.lit(1.0).alias("score"))
    out_edges = lookup_join(transitions.where("node != target"), node_ids, ["node"])
    edges = lookup_join(
        out_edges,
        node_ids.selectExpr("node AS target", "number AS target_number"),
        ["target"],
    )
    visit_scores = _iterate_to_convergence(
        node_ids.selectExpr("number AS node"),
        edges.selectExpr(
            "number AS node",
            "target_number AS target",
            "probability * stay AS probability",
        ),
        metrics["count"],
        damping,
        tolerance,
    )
    joined = node_ids.join(visit_scores.withColumnRenamed("node", "number"), "number")
    scores, metrics = materialize_with_metrics(
        joined.selectExpr("node", "score * stay AS score"), total=F.sum("score")
    )
    return scores.withColumn("score", F.col("score") / metrics["total"])


def _iterate_to_convergence(
    nodes: DataFrame,
    transitions: DataFrame,
    num_nodes: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve ``score = teleport + damping * inflow(score)`` for some positive teleport term, within ``tolerance / 2``.

    Each node's outgoing probabilities must sum to at most 1.
    """
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(0.0).alias("probability")
    )
    edges = materialize(self_loops.unionByName(transitions))
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    teleport = 1 - damping
    # Upper bound on the factor by which one step's relative change can grow over all remaining steps.
    amplification = (
        math.log(num_nodes / (1 - damping), 1 / damping) + 1 / (1 - damping) + 1
    )
    while True:
        for _ in range(_STEPS_PER_CHECK):
            scores = _page_rank_step(scores, edges, damping, teleport)
        scores, metrics = materialize_with_metrics(
            scores,
            total=F.sum("score"),
            previous_total=F.sum("previous"),
            change=F.max(F.abs(F.col("score") - F.col("previous"))),
            relative_change=F.max(F.abs(F.col("score") / F.col("previous") - 1)),
        )
        # Both terms bound every score's relative error, which normalisation can double.
        error = min(
            metrics["change"] / teleport, metrics["relative_change"] * amplification
        )
        if 2 * error <= tolerance:
            return scores.select("node", "score")
        # Adjust the teleport term to offset the mass lost in the next step; otherwise the total is slowest to converge.
        retained_fraction = (metrics["total"] - teleport * num_nodes) / metrics[
            "previous_total"
        ]
        teleport += (
            retained_fraction
            * (metrics["previous_total"] - metrics["total"])
            / num_nodes
        )


def _page_rank_step(
    scores: DataFrame, edges: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run one iteration. Each node's zero-weight self-loop keeps it in the result and carries its previous score."""
    return (
        lookup_join(
            edges, scores.select("node", F.col("score").alias("held")), ["node"]
        )
        .groupBy("target")
        .agg(
            (teleport + damping * F.sum(F.col("probability") * F.col("held"))).alias(
                "score"
            ),
            F.max(F.when(F.col("node") == F.col("target"), F.col("held"))).alias(
                "previous"
            ),
        )
        .withColumnRenamed("target", "node")
    )
