import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm.quality import QualityModel, document_statistics, fit_quality
from millrace.llm.text_statistics import FEATURE_NAMES, character_kinds, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_labelled_corpus,
    with_conflicting_columns,
)
from tests.support.tables import frame, collect_rows


def create_examples_df(spark, rows):
    return frame(spark, "doc_id bigint, text string, label int", rows).withColumn(
        "statistics", document_statistics()
    )


def collect_scores(model, features_df) -> np.ndarray:
    scores_df = features_df.select("doc_id", model.score(F.col("statistics")))
    return np.array([score for _, score in sorted(collect_rows(scores_df))])


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    return [row[:3] for row in generate_labelled_corpus(900)]


def test_text_statistics_match_manual_calculation_regardless_of_adjacent_rows():
    actual = text_statistics(
        pa.array(["go", "", " go go ÄB 12.5$\n", "12.5$"]), character_kinds()
    )
    transformed_ratios = np.arcsin(
        np.sqrt([6 / 14, 1 / 14, 2 / 31, 3 / 31, 1 / 31, 1 / 31])
    )
    np.testing.assert_allclose(
        actual[2], [*np.log([5, 61 / 14, 13 / 14]), *transformed_ratios]
    )


def test_classifies_held_out_documents_accurately(spark, corpus):
    predicted = (
        collect_scores(
            fit_quality(create_examples_df(spark, corpus[:600])),
            create_examples_df(spark, corpus[600:]),
        )
        >= 0.5
    )
    assert (predicted == [label for *_, label in corpus[600:]]).mean() >= 0.99


def test_json_round_trip_preserves_scores(spark, corpus):
    model = fit_quality(create_examples_df(spark, corpus[:600]))
    held_out_df = create_examples_df(spark, corpus[600:])
    np.testing.assert_array_equal(
        collect_scores(QualityModel.from_json(model.to_json()), held_out_df),
        collect_scores(model, held_out_df),
    )


def test_scores_match_regularized_discriminant_analysis_formula(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(300) < 0.7).astype(int)
    points = (
        rng.normal(size=(300, len(FEATURE_NAMES))) * (1 + labels[:, None] / 2)
        + labels[:, None] / 3
    )
    class_covariances = [
        np.cov(points[labels == label].T, bias=True) for label in (0, 1)
    ]
    pooled, densities = sum(class_covariances) / 2, []
    for label in (0, 1):
        covariance = 0.8 * (0.7 * class_covariances[label] + 0.3 * pooled) + np.diag(
            0.2 * pooled.diagonal() + 1e-4
        )
        deviations = points - points[labels == label].mean(axis=0)
        squared_distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        densities.append(
            ((labels == label).sum() + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    rows = list(zip(range(300), points.tolist(), labels.tolist()))
    features_df = spark.createDataFrame(
        rows, "doc_id bigint, statistics array<double>, label int"
    )
    model = fit_quality(features_df, pooling=0.3, shrinkage=0.2)
    np.testing.assert_allclose(
        collect_scores(model, features_df), densities[1] / sum(densities), atol=1e-8
    )


def test_fit_and_score_handle_edge_case_rows_and_labels(spark, corpus):
    edge_case_rows = [
        (*row, [0, 1, None, 7][i % 4]) for i, row in enumerate(EDGE_CASE_DOCS)
    ]
    model = fit_quality(create_examples_df(spark, [*corpus[:3], *edge_case_rows]))
    scores = collect_rows(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS)).select(
            model.score(document_statistics())
        )
    )
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for score, in scores
    )
    assert scores[0] == scores[1] and scores[4] == scores[5]


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, "good", 1), (2, "fine", 1)], 0.75)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, rows, score):
    assert collect_scores(
        fit_quality(create_examples_df(spark, rows)),
        create_examples_df(spark, [(1, "$$$", 0)]),
    ) == pytest.approx([score])
