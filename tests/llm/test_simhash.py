import random
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from millrace.llm import pigeonhole
from millrace.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    plan_search,
    spanning_edges,
)
from millrace.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, frame, collect_rows


def to_signed_int64(code: int) -> int:
    return code - (code >> 63 << 64)


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_pairs_within_distance(codes, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in codes
        for b in codes
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_fingerprint_chains(seed: int) -> list[int]:
    """Generate chains that flip 1-6 bits per step, so many pairs are at or just above the Hamming distance threshold."""
    rng, codes = random.Random(seed), set()
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(12):
            code ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 4, 5, 6]))
            )
            codes.add(to_signed_int64(code))
    return sorted(codes)


def create_fingerprints_df(spark, codes):
    return frame(spark, "code bigint", [(code,) for code in codes])


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, rows = random.Random(0), list(EDGE_CASE_DOCS)
    for _ in range(12):
        words = generate_prose(rng, 40).split()
        for _ in range(6):
            words[rng.randrange(len(words))] = "edit"
            rows.append((1000 - len(rows), " ".join(words)))
    return rows


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = create_documents_df(spark, [(1, " ONE two\x0bÄ\n")])
    [(actual, expected)] = collect_rows(
        docs.select(fingerprint(), F.xxhash64(F.lit("one two Ä")))
    )
    assert actual == expected


def test_components_match_brute_force(spark, rows):
    fingerprints = [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]
    codes = {code for _, code in fingerprints}
    components = find_connected_components(codes, find_pairs_within_distance(codes, 4))
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(code: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, doc_code in fingerprints
                if doc_code in components[code] and doc_id is not None
            ),
            default=None,
        )

    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert_same_rows(
        near_duplicates(docs),
        [(doc_id, code, get_min_doc_id(code)) for doc_id, code in fingerprints],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(get_min_doc_id(min(members)),) for members in set(components.values())],
    )


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(1, 1000), (4, 1000), (4, 3), (7, 1000)]
)
def test_spanning_edges_preserve_components_with_and_without_tiling(
    spark, distance, cell_rows
):
    codes = generate_fingerprint_chains(distance)
    edges = collect_rows(
        spanning_edges(create_fingerprints_df(spark, codes), distance, cell_rows)
    )
    assert find_connected_components(codes, edges) == find_connected_components(
        codes, find_pairs_within_distance(codes, distance)
    )


@pytest.mark.parametrize("thresholds", [(2, 1), (3, -1, 0), (-1, 2, -1, 1)])
def test_valid_search_plans_find_same_components(spark, monkeypatch, thresholds):
    codes = generate_fingerprint_chains(0)
    plan = [
        BitPartition(tuple(range(i, 64, len(thresholds))), threshold)
        for i, threshold in enumerate(thresholds)
    ]
    monkeypatch.setattr(pigeonhole, "plan_search", lambda *_: (plan, len(codes)))
    assert find_connected_components(
        codes, collect_rows(spanning_edges(create_fingerprints_df(spark, codes), 4))
    ) == find_connected_components(codes, find_pairs_within_distance(codes, 4))


def test_plan_groups_correlated_bits_and_skips_their_partition(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    codes = [
        to_signed_int64(
            rng.getrandbits(64) & ~correlated_mask
            | correlated_mask * rng.getrandbits(1)
        )
        for _ in range(3000)
    ]
    partitions, count = plan_search(create_fingerprints_df(spark, codes), 4)
    assert count == 3000
    assert (set(partitions[0].bits), partitions[0].threshold) == (
        set(range(0, 64, 4)),
        -1,
    )
    assert sum(partition.threshold + 1 for partition in partitions) == 5


@pytest.mark.parametrize("seed", range(10))
def test_allocated_thresholds_minimize_cost(seed):
    costs = np.random.default_rng(seed).exponential(size=(3, 5)).cumsum(axis=1)
    candidates = [
        thresholds
        for thresholds in product(range(-1, 5), repeat=3)
        if sum(thresholds) == 2
    ]
    expected = min(
        candidates,
        key=lambda thresholds: sum(
            cost[threshold]
            for cost, threshold in zip(costs, thresholds)
            if threshold >= 0
        ),
    )
    assert allocate_thresholds(costs, 4) == expected


def test_dense_cluster_yields_spanning_edges_instead_of_all_pairs(spark):
    codes = sorted({1 << a | 1 << b for a in range(40) for b in range(40)})
    edges = collect_rows(spanning_edges(create_fingerprints_df(spark, codes), 4))
    assert len(set(find_connected_components(codes, edges).values())) == 1
    assert len(edges) < 30 * len(codes)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_documents_df(spark, [])).isEmpty()
