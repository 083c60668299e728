import numpy as np
from pyspark.sql import functions as F

from millrace.operators.graph import connected_components, page_rank
from tests.support.session import settings
from tests.support.tables import assert_same_rows, collect_rows


def test_connected_components_merges_chains_and_stars_across_chunks(spark):
    chains = (
        spark.range(3000).where("id % 1000 != 999").selectExpr("id AS a", "id + 1 AS b")
    )
    star = spark.range(3001, 4000).selectExpr("3000L AS a", "id AS b")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        components = connected_components(
            chains.unionByName(star).repartition(4, "b"), chunk_edges=300
        )
    component_stats = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(
        component_stats, [(start, start + 999, 1000) for start in range(0, 4000, 1000)]
    )


def test_page_rank_converges_within_tolerance_on_slow_mixing_graph(spark):
    # Node 0 has only a self-loop, 1 and 2 form a cycle, 3 links into it, and 4 and 5 are dangling nodes.
    edges = [(0, 0, 1.0), (1, 2, 1.0), (2, 1, 1.0), (3, 1, 0.5), (3, 4, 0.5)]
    transition_matrix = np.zeros((6, 6))
    transition_matrix[:, 4:] = 1 / 6
    for node, target, probability in edges:
        transition_matrix[target, node] = probability
    expected = np.linalg.solve(np.eye(6) - 0.6 * transition_matrix, np.full(6, 0.4 / 6))

    transitions = spark.createDataFrame(
        edges, "node bigint, target bigint, probability double"
    )
    scores = page_rank(
        spark.range(6).toDF("node"), transitions, damping=0.6, tolerance=1e-3
    )
    np.testing.assert_allclose(
        [score for _, score in sorted(collect_rows(scores))], expected, rtol=1e-3
    )


def test_page_rank_handles_weighted_edges_string_ids_and_self_loops(spark):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, (30, 30)) * (rng.random((30, 30)) < 0.1) + np.diag(
        rng.integers(0, 20, 30)
    )
    counts[:, 0] += 5
    weights = counts / counts.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(np.eye(30) - 0.85 * weights.T, np.full(30, 0.15 / 30))

    names = [f"/page-{i:02d}" for i in range(30)]
    edges = [
        (names[node], names[target], float(weights[node, target]))
        for node, target in np.argwhere(weights)
    ]
    transitions = spark.createDataFrame(
        edges, "node string, target string, probability double"
    )
    scores = page_rank(transitions.select("node").distinct(), transitions)
    np.testing.assert_allclose(
        [score for _, score in sorted(collect_rows(scores))], expected, rtol=1e-3
    )
