import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from millrace.llm.string_kernel import Landmarks, SubsequenceKernel
from millrace.llm.toxicity import ToxicityModel, TrainingConfig, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    make_toxic_text,
    generate_labelled_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import frame, collect_rows

WORDS = ["dimwit", "dimxwit", "wit", "a", "aaaaaa", "banana", "übel", "漢字"]


def create_labels_df(spark, rows):
    return frame(spark, "doc_id bigint, label int", rows)


def collect_scores(spark, model: ToxicityModel, texts) -> list[float]:
    return [
        score
        for _, score in sorted(
            collect_rows(
                create_documents_df(spark, enumerate(texts)).select(
                    "doc_id", model.score()
                )
            )
        )
    ]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = generate_labelled_corpus(900)[:600]
    docs = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in rows])
    )
    return fit_toxicity(
        docs, create_labels_df(spark, [(row[0], row[3]) for row in rows])
    )


def test_kernel_and_whitened_features_match_reference_kernel():
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (gaps := indices[-1] - indices[0] - 2) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.7**gaps
        return weights

    gram_matrix = np.array(
        [
            [sum(a[key] * b[key] for key in a) for b in map(extract_features, WORDS)]
            for a in map(extract_features, WORDS)
        ]
    )
    expected = gram_matrix**2 / np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    landmarks = Landmarks(WORDS, SubsequenceKernel())
    np.testing.assert_allclose(landmarks.similarities(WORDS), expected, atol=1e-12)
    coordinates = landmarks.similarities(WORDS) @ landmarks.whitening()
    np.testing.assert_allclose(coordinates @ coordinates.T, expected, atol=1e-9)


def test_classifies_held_out_documents_accurately(spark, model):
    held_out = generate_labelled_corpus(900)[600:]
    predicted = (
        np.array(collect_scores(spark, model, [row[1] for row in held_out])) >= 0.5
    )
    assert (predicted == [row[3] for row in held_out]).mean() >= 0.99


def test_json_round_trip_preserves_scores(spark, model):
    texts = [row[1] for row in generate_labelled_corpus(900)[600:]]
    assert collect_scores(
        spark, ToxicityModel.from_json(model.to_json()), texts
    ) == collect_scores(spark, model, texts)


def test_detects_insults_obfuscated_with_spaces_or_extra_characters(spark, model):
    # Both the insults and their obfuscated spellings are synthetic.
    obfuscated_insults = [
        "b.l.o.c.k.h.e.a.d",
        "D I M W I T",
        "nincom-poop",
        "nincommpoop",
        "blockqhead",
        "half7brain",
    ]
    assert (
        min(
            collect_scores(
                spark,
                model,
                [f"Anbe coda {word} elfi goha." for word in obfuscated_insults],
            )
        )
        >= 0.5
    )


def test_long_text_is_toxic_only_when_insult_is_appended(spark, model):
    text = generate_prose(random.Random(5), 4000)
    single_sentence = text.replace(".", "")
    scores = collect_scores(
        spark,
        model,
        [text, single_sentence, f"{text} You dimwit", f"{single_sentence} dimwit"],
    )
    assert [score >= 0.5 for score in scores] == [False, False, True, True]


def test_edge_case_texts_are_non_toxic_and_texts_without_words_score_zero(spark, model):
    scores = collect_scores(spark, model, [text for _, text in EDGE_CASE_DOCS])
    assert (
        scores[:3] == [0, 0, 0]
        and scores[4] == scores[5]
        and all(0 <= score < 0.5 for score in scores)
    )


def test_learns_from_single_sentences_despite_edge_case_rows_and_labels(spark):
    rng = random.Random(2)
    sentences = [generate_prose(rng, 1) for _ in range(200)]
    rows = [
        (100 + i, make_toxic_text(rng, text) if i % 2 else text)
        for i, text in enumerate(sentences)
    ]
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (4, None),
        (5, 0),
        (5, 0),
        (9, 0),
        (None, 1),
        (8, 7),
        (9999, 1),
    ]
    labels = create_labels_df(
        spark, [*edge_case_labels, *((doc_id, doc_id % 2) for doc_id, _ in rows)]
    )
    fitted_model = fit_toxicity(
        create_documents_df(spark, [*EDGE_CASE_DOCS, *rows]),
        labels,
        training=TrainingConfig(texts=60, mining_passes=1),
    )
    assert [
        score >= 0.5
        for score in collect_scores(
            spark, fitted_model, ["Anbe halfbrain.", "Anbe coda."]
        )
    ] == [True, False]


def test_learns_cooccurring_insult_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, text, toxic)
        for doc_id, text, _, toxic in generate_labelled_corpus(600)
    ]
    rows = [
        (doc_id, text + " Anbe twerp coda." * (doc_id % 30 == 0), toxic)
        for doc_id, text, toxic in rows
    ]
    rows += [
        (1000 + i, f"Quartz zephyr. You numbskull. {generate_prose(rng, 1)}", 1)
        for i in range(300)
    ]
    rows += [(2000, "Anbe numbskull.", 1)]
    fitted_model = fit_toxicity(
        create_documents_df(spark, [row[:2] for row in rows]),
        create_labels_df(spark, [row[::2] for row in rows]),
    )
    scores = collect_scores(
        spark, fitted_model, ["Elfi twerp.", "Elfi numbskull.", "Elfi quartz zephyr."]
    )
    assert [score >= 0.5 for score in scores] == [True, True, False]


@pytest.mark.parametrize("rows", [[], [(1, "Only clean text.")]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    fitted_model = fit_toxicity(
        create_documents_df(spark, rows), create_labels_df(spark, [(1, 0)])
    )
    assert collect_scores(spark, fitted_model, ["You dimwit."])[0] < 0.5
