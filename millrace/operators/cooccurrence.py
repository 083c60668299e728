"""Exact co-occurrence counts for pairs of members that share at least two groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.keyed import lookup_join, top_per_group
from millrace.session import get_shuffle_parallelism
from millrace.storage.scratch import materialize, materialize_with_metrics

TILE_MEMBERS = 1_000
# A member's oversized groups beyond this limit still generate candidates, which is slower but loses no pairs.
_MAX_SKIPPED_GROUPS = 64


def cooccurring_pairs(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    one_group_in: int | None = None,
    tile_size: int = TILE_MEMBERS,
) -> DataFrame:
    """Return each pair ``member_a < member_b`` with ``together >= 2``, and group counts ``groups_a`` and ``groups_b``.

    ``memberships`` must have no duplicates or nulls, and should be cheap to read repeatedly. If
    ``one_group_in`` is set, a pair must also have a Jaccard similarity of at least ``1 / one_group_in``.

    Uses prefix filtering: a pair that shares ``n`` groups must co-occur in one that is not among the ``n - 1``
    largest of either member. Candidate generation therefore skips each member's largest group, plus as many other
    oversized groups as its minimum ``n`` allows. The skipped groups are verified afterwards. A single oversized
    group yields no candidates, and several yield only those that could meet the threshold on oversized groups alone.
    """
    members = memberships.select(
        F.col(group_col).alias("group"), F.col(member_col).alias("member")
    )
    with_sizes = lookup_join(
        members, members.groupBy("group").agg(F.count("*").alias("size")), ["group"]
    )
    member_stats = with_sizes.groupBy("member").agg(
        F.count("*").alias("groups"),
        F.array(F.max(F.struct("size", "group"))).alias("sat_out"),
    )
    eligible = lookup_join(
        with_sizes, member_stats.where("groups > 1"), ["member"]
    ).where("group != sat_out[0].group")
    entries, metrics = materialize_with_metrics(
        eligible, crowded=F.bool_or(F.col("size") > tile_size)
    )
    if metrics["crowded"] and one_group_in:
        entries = materialize(_skip_largest_groups(entries, one_group_in, tile_size))
    entries = entries.select(
        "group", F.struct("member", "groups", "sat_out").alias("entry")
    )

    candidates = (
        _tiled_pairs_within_groups(entries, tile_size)
        if metrics["crowded"]
        else _pairs_within_groups(entries)
    )
    if one_group_in:
        candidates = candidates.where(
            f"least(a.groups, b.groups) * {one_group_in} >= greatest(a.groups, b.groups)"
        )
    # Groups below the smallest one either member skipped are already counted, so verify only that member's skipped groups.
    should_verify_a = F.expr("a.sat_out[0] <= b.sat_out[0]")
    pair_counts = candidates.groupBy(
        F.col("a.member").alias("member_a"),
        F.col("b.member").alias("member_b"),
        F.col("a.groups").alias("groups_a"),
        F.col("b.groups").alias("groups_b"),
        F.when(should_verify_a, F.col("a.sat_out.group"))
        .otherwise(F.col("b.sat_out.group"))
        .alias("in_question"),
        F.when(should_verify_a, F.col("b.member"))
        .otherwise(F.col("a.member"))
        .alias("member"),
    ).agg(F.count("*").alias("meetings"))
    to_verify = pair_counts.withColumn("group", F.explode_outer("in_question"))
    verified = to_verify.join(
        members.withColumn("hidden", F.lit(1)), ["group", "member"], "left"
    )
    pair_columns = ["member_a", "member_b", "groups_a", "groups_b"]
    recurring = verified.where("meetings > 1 OR hidden = 1")
    recurring_counts = recurring.groupBy(*pair_columns, "meetings").agg(
        F.count("hidden").alias("found")
    )
    pairs = recurring_counts.selectExpr(
        "member_a", "member_b", "meetings + found AS together", "groups_a", "groups_b"
    )
    return (
        pairs.where(f"together * {one_group_in} >= groups_a + groups_b - together")
        if one_group_in
        else pairs
    )


def _skip_largest_groups(
    entries: DataFrame, one_group_in: int, size_threshold: int
) -> DataFrame:
    """Move each member's largest oversized groups to ``sat_out`` (ascending), skipping fewer than a pair must share."""
    oversized = top_per_group(
        entries.where(F.col("size") > size_threshold),
        ["member"],
        [F.desc("size"), F.desc("group")],
        _MAX_SKIPPED_GROUPS,
    )
    skippable = oversized.where((F.col("rank_no") + 1) * one_group_in < F.col("groups"))
    skipped = skippable.groupBy("member").agg(
        F.array_sort(F.collect_list(F.struct("size", "group"))).alias("more")
    )
    with_skipped = lookup_join(entries, skipped, ["member"], "left")
    return with_skipped.withColumn(
        "sat_out", F.expr("coalesce(concat(more, sat_out), sat_out)")
    ).where(F.struct("size", "group") < F.col("sat_out")[0])


def _pairs_within_groups(entries: DataFrame) -> DataFrame:
    """Self-join each group's entries into pairs ``a`` and ``b``. Use only for groups known to be small."""
    pairs = entries.selectExpr("group", "entry AS a").join(
        entries.selectExpr("group", "entry AS b"), "group"
    )
    return pairs.where("a.member < b.member")


def _tiled_pairs_within_groups(entries: DataFrame, tile_size: int) -> DataFrame:
    """Generate the same pairs as :func:`_pairs_within_groups`, for groups of any size.

    A large group is hashed into blocks, and each pair of blocks gets its own join key, so that no
    task produces much more than ``tile_size`` squared pairs from it.
    """
    block_counts = entries.groupBy("group").agg(
        F.ceil(F.count("*") / tile_size).alias("blocks")
    )
    with_blocks = lookup_join(entries, block_counts, ["group"]).withColumn(
        "block", F.pmod(F.xxhash64("entry.member"), F.col("blocks"))
    )
    left = with_blocks.selectExpr(
        "group",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "entry AS one",
    )
    right = with_blocks.selectExpr(
        "group", "explode(sequence(0, block)) AS low", "block AS high", "entry AS other"
    )
    # The output is much larger than the inputs, so Spark must not broadcast them or coalesce their partitions.
    tile_key = ["group", "low", "high"]
    num_tasks = get_shuffle_parallelism(entries.sparkSession)
    pairs = left.repartition(num_tasks, *tile_key).join(
        right.repartition(num_tasks, *tile_key).hint("merge"), tile_key
    )
    return pairs.where("low < high OR one.member < other.member").selectExpr(
        "IF(one.member < other.member, one, other) AS a",
        "IF(one.member < other.member, other, one) AS b",
    )
