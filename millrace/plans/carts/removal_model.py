"""Predict which cart lines will have a removal.

The model is a logistic regression on the item's removal rate in other carts and the number
of units added. Only removals from the training carts are used to fit it.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import shop
from millrace.operators.keyed import lookup_join
from millrace.plans.carts.deltas import LINE, read_cart_deltas
from millrace.schemas import Table
from millrace.sources.literals import create_literal_df
from millrace.storage.scratch import materialize, materialize_with_metrics
from millrace.storage.store import Snapshot
from millrace.streaming.job import Job

FEATURES = ("item_log_odds", "log_units")
ITEM_HISTORY = Table("item_history", "item_id bigint, examples bigint, removed bigint")
COEFFICIENTS = Table("coefficients", "term string, value double")
SCORES = Table(
    "scores", f"{shop.LINE_COLUMNS}, was_removed boolean, probability double"
)
EVALUATION_METRICS = Table(
    "quality",
    "examples bigint, removed_share double, mean_probability double, roc_auc double",
)

# Each item's removal rate is smoothed towards the overall rate, with a prior weight of this many examples.
PRIOR_EXAMPLES = 5
_FOLDS = 5
_ROC_STEPS = 10_000

logger = logging.getLogger(__name__)


def build_removal_examples(deltas: DataFrame, hold_out_every: int) -> DataFrame:
    """Build one example per line with an add. Carts whose id is a multiple of ``hold_out_every`` are held out."""
    lines = deltas.groupBy(*LINE).agg(
        F.count_if(~F.col("is_removal")).alias("units"),
        F.bool_or("is_removal").alias("was_removed"),
    )
    return lines.where("units > 0").withColumn(
        "held_out", F.col("cart_id") % hold_out_every == 0
    )


def _build_features(
    example_count: Column, removed_count: Column, base_rate: float
) -> dict[str, Column]:
    rate = (removed_count + PRIOR_EXAMPLES * base_rate) / (
        example_count + PRIOR_EXAMPLES
    )
    return dict(zip(FEATURES, (F.log(rate / (1 - rate)), F.log("units"))))


def _count_removals(examples: DataFrame, *group_cols: str) -> DataFrame:
    return examples.groupBy(*group_cols).agg(
        F.count("*").alias("examples"), F.count_if("was_removed").alias("removed")
    )


def fit_coefficients(
    training: DataFrame, history: DataFrame, base_rate: float
) -> dict[str, float]:
    """Fit the logistic regression, using out-of-fold item removal rates to avoid target leakage.

    Examples with nearly equal features are merged into weighted rows to keep each optimiser iteration cheap.
    """
    with_folds = training.withColumn("fold", F.pmod(F.hash("cart_id"), F.lit(_FOLDS)))
    counts = with_folds.groupBy("item_id", "fold", "units", "was_removed").agg(
        F.count("*").alias("weight")
    )
    fold_window = Window.partitionBy("item_id", "fold")
    features = _build_features(
        F.col("examples") - F.sum("weight").over(fold_window),
        F.col("removed")
        - F.sum(F.col("weight") * F.col("was_removed").cast("int")).over(fold_window),
        base_rate,
    )
    weighted_examples = materialize(
        lookup_join(counts, history, ["item_id"])
        .withColumn(
            "features", F.array(*(F.round(feature, 2) for feature in features.values()))
        )
        .groupBy("features", F.col("was_removed").cast("double").alias("label"))
        .agg(F.sum("weight").alias("weight"))
    ).withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        weighted_examples
    )
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }


def score_lines(lines: DataFrame, model: Snapshot) -> DataFrame:
    """Add the removal ``probability`` predicted by a stored model. ``lines`` must have ``item_id`` and ``units``."""
    terms = dict(model.read(COEFFICIENTS).collect())
    features = _build_features(
        F.coalesce("examples", F.lit(0)),
        F.coalesce("removed", F.lit(0)),
        terms["base_rate"],
    )
    log_odds = sum(
        (terms.get(name, 0.0) * feature for name, feature in features.items()),
        F.lit(terms["intercept"]),
    )
    with_history = lookup_join(lines, model.read(ITEM_HISTORY), ["item_id"], "left")
    return with_history.select(
        *lines.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute calibration metrics and ROC AUC. The AUC is approximated over a fixed number of probability bins."""
    bins = scores.groupBy(F.round(F.col("probability") * _ROC_STEPS).alias("step")).agg(
        F.count_if("was_removed").alias("removed"),
        F.count_if(~F.col("was_removed")).alias("kept"),
        F.sum("probability").alias("probability"),
    )
    return bins.withColumn(
        "kept_so_far", F.sum("kept").over(Window.orderBy("step"))
    ).selectExpr(
        "coalesce(sum(removed + kept), 0) AS examples",
        "sum(removed) / sum(removed + kept) AS removed_share",
        "sum(probability) / sum(removed + kept) AS mean_probability",
        "try_divide(sum(removed * (kept_so_far - kept / 2)), double(sum(removed)) * sum(kept)) AS roc_auc",
    )


def train_removal_model(job: Job, hold_out_every: int = 5) -> DataFrame:
    """Train and store the model, score held-out lines with the stored copy, store the metrics and return the scores."""
    examples, metrics = materialize_with_metrics(
        build_removal_examples(
            read_cart_deltas(job.source.read, identified=True), hold_out_every
        ),
        total=F.count_if(~F.col("held_out")),
        removed=F.count_if(~F.col("held_out") & F.col("was_removed")),
    )
    training = examples.where("NOT held_out")
    base_rate = (metrics["removed"] + 0.5) / (metrics["total"] + 1)
    with job.store.transaction() as txn:
        txn.replace(ITEM_HISTORY, _count_removals(training, "item_id"))
        terms = {
            "base_rate": base_rate,
            "intercept": math.log(base_rate / (1 - base_rate)),
        }
        if 0 < metrics["removed"] < metrics["total"]:
            terms |= fit_coefficients(training, txn.read(ITEM_HISTORY), base_rate)
        txn.replace(
            COEFFICIENTS,
            create_literal_df(job.spark, COEFFICIENTS, list(terms.items())),
        )
        txn.replace(SCORES, score_lines(examples.where("held_out"), txn))
        txn.replace(EVALUATION_METRICS, evaluate_scores(txn.read(SCORES)))
    logger.info("held-out quality: %s", job.store.read(EVALUATION_METRICS).first())
    return job.store.read(SCORES)


def cart_removal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted removal probability and actual outcome for each line of the held-out carts."""
    return train_removal_model(Job.once(spark, data_dir))
