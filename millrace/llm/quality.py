"""Quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on document statistics."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import map_chunks, to_lists, to_matrix
from millrace.llm.frames import valid_utf8_text
from millrace.llm.sums import sum_over_batches
from millrace.llm.text_statistics import FEATURE_NAMES, character_kinds, text_statistics

_NUM_FEATURES = len(FEATURE_NAMES)
# Keeps the covariance invertible when a feature is constant across the training documents.
_MIN_VARIANCE = 1e-4


def document_statistics(text: str = "text") -> Column:
    """Compute a feature array from the full text. Null text is treated as empty."""
    char_classes = character_kinds()

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_lists(
            text_statistics(texts, char_classes).ravel(),
            np.full(len(texts), _NUM_FEATURES),
        )

    return map_chunks(valid_utf8_text(text), extract_features, "array<double>")


@dataclass(frozen=True)
class Gaussian:
    """A normal distribution. Stores the inverse Cholesky factor of its covariance so a density takes one matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each point, up to a constant that depends only on the dimension."""
        mahalanobis = np.square((points - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(self.inverse_factor.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        payload = json.loads(text)
        class_params = (
            {name: np.array(values) for name, values in payload[label].items()}
            for label in ("poor", "good")
        )
        return cls(
            *(Gaussian(**fields) for fields in class_params), payload["prior_log_odds"]
        )

    def to_json(self) -> str:
        """Serialise the model, including its factors, so that new data can be scored without labels."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    def score(self, statistics: Column) -> Column:
        """Return the probability that a document is good, given its :func:`document_statistics`."""
        return map_chunks(statistics, self._score_batch, "double")

    def _score_batch(self, statistics: pa.Array) -> pa.Array:
        features = to_matrix(statistics, _NUM_FEATURES)
        log_odds = (
            self.prior_log_odds
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds.round(9))))


def fit_quality(
    examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> QualityModel:
    """Fit a quality model on the ``statistics`` and ``label`` (1 for good, 0 for poor) columns of ``examples``.

    Per-class moments are aggregated on the executors, so there is no sampling and only one small matrix is collected.
    Each class covariance is blended with the mean of both by ``pooling``, then with that mean's diagonal by ``shrinkage``.

    Rows with any other label or null statistics are ignored, and rows are not deduplicated. If either class has no
    examples, every document's score is the smoothed fraction of good examples, which is 0.5 for empty input.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    labelled = examples.select("statistics", F.col("label").cast("int"))
    valid_examples = labelled.where("statistics IS NOT NULL AND label IN (0, 1)")
    moments = sum_over_batches(
        valid_examples, _class_moments, (2, _NUM_FEATURES + 1, _NUM_FEATURES + 1)
    )
    counts = moments[:, -1, -1]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian.of(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES))
        return QualityModel(standard_normal, standard_normal, prior_log_odds)

    means = moments[:, -1, :-1] / counts[:, None]
    class_covs = (
        moments[:, :-1, :-1] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = class_covs.mean(axis=0)
    covariances = (1 - shrinkage) * (
        (1 - pooling) * class_covs + pooling * pooled
    ) + shrinkage * np.diag(pooled.diagonal())
    return QualityModel(
        *map(Gaussian.of, means, covariances + _MIN_VARIANCE * np.eye(_NUM_FEATURES)),
        prior_log_odds,
    )


def _class_moments(batch: pa.RecordBatch) -> np.ndarray:
    features = np.pad(
        to_matrix(batch["statistics"], _NUM_FEATURES),
        ((0, 0), (0, 1)),
        constant_values=1,
    )
    features_by_class = (
        features[batch["label"].to_numpy() == label] for label in (0, 1)
    )
    return np.array([samples.T @ samples for samples in features_by_class])
