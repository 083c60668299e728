"""Cart item recommendations based on association rules, evaluated on held-out items.

The confidence of a rule ``item -> suggestion`` is the fraction of carts containing the item in which the suggestion
was added shortly before or after it. A candidate's score is the total confidence of the rules from the cart's items
to that candidate. Candidates with no matching rule rank last, by popularity, with scores from -1 to 0.

Each line is paired with a bounded number of neighbours, so training is linear in the line count at any cart size.
All rules apply, but lower-confidence rules are only evaluated when they could change a cart's recommendations.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import shop
from millrace.functions.columns import all_not_null, union_all
from millrace.operators.keyed import lookup_join, top_per_group
from millrace.operators.ordered import OrderedRows, row_position
from millrace.plans.carts.deltas import LINE
from millrace.schemas import Table
from millrace.storage.scratch import materialize
from millrace.streaming.job import Job

# Confidences are stored as integer millionths so that sums do not depend on summation order.
RULES = Table("rules", "item_id bigint, suggestion bigint, millionths bigint")
POPULARITY = Table("popularity", "place bigint, item_id bigint, carts bigint")
SUGGESTIONS = Table(
    "suggestions", "cart_id bigint, rank_no int, item_id bigint, score double"
)
HIT_RATE = Table("hit_rate", "hidden_items bigint, hits bigint, hit_rate double")

MIN_ITEMS_FOR_HOLDOUT = 3
# Two items in a cart are neighbours if they are at most this many positions apart, ordered by first add.
MAX_NEIGHBOUR_DISTANCE = 8
# Initial number of rules evaluated per item, and its growth factor for carts that have not converged.
_FIRST_DEPTH, _DEEPENING = 16, 8
# Number of most popular items inlined as a literal to avoid a join.
_TOP_ITEMS_LIMIT = 256

logger = logging.getLogger(__name__)


def hold_out_last_items(add_events: DataFrame) -> DataFrame:
    """Return each cart's distinct items with their position (``place``) and the cart's ``visible_items`` count.

    The last item is flagged ``hidden`` in carts with at least ``MIN_ITEMS_FOR_HOLDOUT`` items.
    """
    lines = materialize(
        add_events.where(all_not_null(*LINE))
        .groupBy(*LINE)
        .agg(F.min("proc_time").alias("first_add"))
    )
    numbered_lines = (
        OrderedRows.of(lines, ["cart_id"], ["first_add", "item_id"])
        .scan(place=row_position())
        .rows
    )
    item_count = F.count("*")
    cart_sizes = lines.groupBy("cart_id").agg(
        (item_count - (item_count >= MIN_ITEMS_FOR_HOLDOUT).cast("int")).alias(
            "visible_items"
        )
    )
    lines_with_size = lookup_join(numbered_lines, cart_sizes, ["cart_id"])
    return lines_with_size.selectExpr(
        *LINE, "place", "visible_items", "place > visible_items AS hidden"
    )


def build_neighbour_pairs(lines: DataFrame) -> DataFrame:
    """Return one row per pair of neighbouring items in a cart, with ``item_a < item_b``."""
    next_positions = f"explode(sequence(place + 1, least(place + {MAX_NEIGHBOUR_DISTANCE}, visible_items))) AS place"
    earlier_items = lines.where("place < visible_items").selectExpr(
        "cart_id", "item_id AS earlier", next_positions
    )
    pairs = earlier_items.join(lines, ["cart_id", "place"])
    return pairs.selectExpr(
        "least(earlier, item_id) AS item_a", "greatest(earlier, item_id) AS item_b"
    )


def rank_by_popularity(lines: DataFrame) -> DataFrame:
    """Return each item with its cart count (``carts``) and its rank by that count (``place``)."""
    counts = materialize(
        lines.groupBy("item_id").agg(
            F.count("*").alias("carts"), (-F.count("*")).alias("rarity")
        )
    )
    single_group = counts.withColumn("ranking", F.lit("all"))
    return (
        OrderedRows.of(single_group, ["ranking"], ["rarity", "item_id"])
        .scan(place=row_position())
        .rows
    )


def mine_association_rules(lines: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return all association rules with a minimum support of two carts."""
    pairs = (
        build_neighbour_pairs(lines)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("together"))
        .where("together >= 2")
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item_id, suggestion)", "together"
    )
    return directed_pairs.join(popularity, "item_id").withColumn(
        "millionths", F.expr("together * 1000000 div carts")
    )


def generate_rule_candidates(
    lines: DataFrame, rules: DataFrame, count: int
) -> DataFrame:
    """Return rows whose ``millionths`` sum to the full score of each candidate that could be in a cart's top ``count``.

    A cart's ``slack`` is an upper bound on what its remaining rules can add to a score. Once ``count`` candidates
    exceed it, no unseen candidate can outrank them, and remaining rules are only looked up for unpruned candidates.
    """
    by_confidence = OrderedRows.of(
        rules.selectExpr("*", "-millionths AS doubt"),
        ["item_id"],
        ["doubt", "suggestion"],
    )
    ranked_rules = materialize(
        by_confidence.scan(rule_no=row_position()).rows.select(
            *RULES.columns, "rule_no"
        )
    )
    lines = lines.select(*LINE)
    depth = _FIRST_DEPTH
    partial_scores = []
    rule_no = F.col("rule_no")
    while True:
        matched_rules = lookup_join(
            lines, ranked_rules.where(rule_no <= depth), ["item_id"]
        )
        cart_items = lines.selectExpr(
            "cart_id", "item_id AS suggestion", "true AS owned"
        )
        by_candidate = union_all([matched_rules, cart_items]).groupBy(
            "cart_id", "suggestion"
        )
        scores = by_candidate.agg(
            F.sum("millionths").alias("millionths"), F.count("owned").alias("owned")
        )
        scores = materialize(scores.where("owned = 0").drop("owned"))
        top_scores = top_per_group(scores, ["cart_id"], [F.desc("millionths")], count)
        next_rules = lookup_join(
            lines, ranked_rules.where(rule_no == depth + 1), ["item_id"]
        )
        thresholds = top_scores.where(F.col("rank_no") == count).selectExpr(
            "cart_id", "millionths AS bar"
        )
        bounds = union_all(
            [thresholds, next_rules.selectExpr("cart_id", "millionths AS slack")]
        ).groupBy("cart_id")
        threshold, slack = (
            F.coalesce(F.sum(name), F.lit(0)) for name in ("bar", "slack")
        )
        # If many items have rules remaining, increasing the depth is cheaper than a lookup per item and candidate.
        converged = (F.count("slack") == 0) | (threshold > slack) & (
            F.count("slack") <= depth
        )
        carts = materialize(
            bounds.agg((threshold - slack).alias("needed"), converged.alias("settled"))
        )

        candidates = scores.join(carts, "cart_id", "left").where(
            "coalesce(settled AND millionths >= needed, true)"
        )
        candidates = materialize(
            candidates.select("cart_id", "suggestion", "millionths")
        )
        lookup_keys = candidates.drop("millionths").join(
            next_rules.select(*LINE), "cart_id"
        )
        partial_scores += [
            candidates,
            lookup_join(
                lookup_keys,
                ranked_rules.where(rule_no > depth),
                ["item_id", "suggestion"],
            ),
        ]
        if (pending_carts := carts.where("NOT settled")).isEmpty():
            return union_all(partial_scores).selectExpr(
                "cart_id", "suggestion AS item_id", "millionths"
            )
        lines = materialize(lines.join(pending_carts, "cart_id", "left_semi"))
        depth = depth * _DEEPENING


def generate_popular_candidates(
    carts: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return enough of the most popular items per cart that ``count`` remain after excluding the cart's own items.

    Nearly all carts need only the top-ranked items, which are inlined because their ranks would be hot join keys.
    """
    top_rows = sorted(
        popularity.where(F.col("place") <= _TOP_ITEMS_LIMIT)
        .select(*POPULARITY.columns)
        .collect()
    )
    top_items_json = json.dumps(
        [{"item_id": row.item_id, "carts": row.carts} for row in top_rows]
    )
    top_items = F.from_json(
        F.lit(top_items_json), "array<struct<item_id: bigint, carts: bigint>>"
    )
    num_candidates = F.col("visible_items") + count
    large_carts = carts.where(num_candidates > _TOP_ITEMS_LIMIT)
    extra_ranks = large_carts.withColumn(
        "place", F.explode(F.sequence(F.lit(_TOP_ITEMS_LIMIT + 1), num_candidates))
    )
    top_candidates = carts.select(
        "cart_id", F.inline(F.slice(top_items, 1, num_candidates.cast("int")))
    )
    return top_candidates.unionByName(
        extra_ranks.join(popularity, "place").select(*LINE, "carts")
    )


def recommend_items(
    lines: DataFrame, rules: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` highest-scoring items for each cart, excluding items already in it."""
    candidates = [
        generate_rule_candidates(lines, rules, count),
        generate_popular_candidates(
            lines.where("place = 1").select("cart_id", "visible_items"),
            popularity,
            count,
        ),
        lines.selectExpr(*LINE, "true AS owned"),
    ]
    score = F.coalesce(F.sum("millionths") / 1e6, -1 / F.max("carts"))
    scored = (
        union_all(candidates)
        .groupBy(*LINE)
        .agg(score.alias("score"), F.count("owned").alias("owned"))
    )
    return top_per_group(
        scored.where("owned = 0"),
        ["cart_id"],
        [F.desc("score"), F.asc("item_id")],
        count,
    )


def compute_hit_rate(held_out: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Compute the fraction of held-out items that were recommended for their cart."""
    counts = held_out.join(suggestions, list(LINE), "left").agg(
        F.count("*").alias("hidden_items"), F.count("rank_no").alias("hits")
    )
    return counts.withColumn("hit_rate", F.try_divide("hits", "hidden_items"))


def train_recommender(job: Job, count: int = 5) -> DataFrame:
    """Train the model, store it with the recommendations and holdout hit rate, and return the recommendations."""
    lines = materialize(hold_out_last_items(job.source.read(shop.ITEM_ADDED)))
    training = lines.where("NOT hidden")
    with job.store.transaction() as txn:
        txn.replace(POPULARITY, rank_by_popularity(training))
        popularity = txn.read(POPULARITY)
        txn.replace(RULES, mine_association_rules(training, popularity))
        txn.replace(
            SUGGESTIONS, recommend_items(training, txn.read(RULES), popularity, count)
        )
        txn.replace(
            HIT_RATE, compute_hit_rate(lines.where("hidden"), txn.read(SUGGESTIONS))
        )
    logger.info("recommendation quality: %s", job.store.read(HIT_RATE).first())
    return job.store.read(SUGGESTIONS)


def cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five recommended items for each cart."""
    return train_recommender(Job.once(spark, data_dir))
