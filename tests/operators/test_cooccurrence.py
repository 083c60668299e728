import random
from collections import Counter
from itertools import combinations

import pytest

from millrace.operators.cooccurrence import cooccurring_pairs
from tests.support.tables import assert_same_rows, frame


@pytest.mark.parametrize(
    ("tile_members", "one_group_in"), [(1000, None), (4, None), (3, 2)]
)
def test_pair_counts_are_exact_for_groups_of_any_size(
    spark, tile_members, one_group_in
):
    rng = random.Random(tile_members)
    groups = [
        sorted(rng.sample(range(60), size))
        for size in [55, 30, 30, *rng.choices(range(1, 6), k=40)]
    ]
    member_counts = Counter(member for members in groups for member in members)
    pair_counts = Counter(
        pair for members in groups for pair in combinations(members, 2)
    )
    rows = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]

    expected = [
        (a, b, count, member_counts[a], member_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
        and (
            not one_group_in
            or count * one_group_in >= member_counts[a] + member_counts[b] - count
        )
    ]
    carts = frame(spark, "cart bigint, item bigint", rows)
    assert_same_rows(
        cooccurring_pairs(carts, "cart", "item", one_group_in, tile_members), expected
    )


def test_counts_large_group_without_materializing_its_pairs(spark):
    # Materializing every pair in the large cart would produce five billion rows.
    large_cart = spark.range(100_000).selectExpr("0L AS cart", "id AS item")
    carts = large_cart.unionByName(
        frame(spark, "cart bigint, item bigint", [(1, 5), (1, 70_000), (1, -1)])
    )
    assert_same_rows(cooccurring_pairs(carts, "cart", "item"), [(5, 70_000, 2, 2, 2)])


def test_prunes_pairs_in_two_large_groups_that_cannot_reach_similarity_threshold(spark):
    # Each item is in both large carts and three single-item carts, except that item 1 shares one of those with item 0.
    items = spark.range(50_000)
    carts = items.selectExpr(
        "explode(array(-1, -2, IF(id = 1, 0, 3 * id), 3 * id + 1, 3 * id + 2)) AS cart",
        "id",
    )
    assert_same_rows(
        cooccurring_pairs(carts.where("cart != 5"), "cart", "id", one_group_in=2),
        [(0, 1, 3, 5, 4)],
    )
