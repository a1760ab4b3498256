"""Tests that quality scores separate held-out prose from junk and match a reference k-NN vote."""

from __future__ import annotations

import numpy as np
import pytest

from pledgeline.llm.examples import sample_labelled_texts
from pledgeline.llm.quality import QualityModel, fit_quality, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_documents_df
from tests.support import frame, tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    gen = TextGenerator(seed)
    labels = [int(n % 3 > 0) for n in range(count)]
    generators = (gen.junk, gen.prose)
    return [(generators[label](gen.randrange(20, 300)), label) for label in labels]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    texts, labels = zip(*generate_labelled_texts(0, 240))
    docs_df = create_documents_df(spark, enumerate([*texts, *EDGE_CASE_TEXTS]), "label")
    return fit_quality(
        docs_df, frame(spark, LABEL_SCHEMA, enumerate(labels)), max_examples=200
    )


def score_texts(spark, model: QualityModel, texts) -> list[float]:
    scored_df = score_quality(
        create_documents_df(spark, enumerate(texts), "score"), model
    )
    return [score for _, score in tuples(scored_df.select("doc_id", "score"))]


def test_classifies_held_out_texts_by_weighted_knn_vote(spark, model):
    texts, labels = zip(*generate_labelled_texts(1, 150))
    scores = score_texts(spark, model, texts)
    assert np.mean((np.array(scores) >= 0.3) == labels) >= 0.98

    assert len(model.labels) == 200
    for score, similarities in zip(scores, model.embed(texts) @ model.vectors.T):
        nearest = np.argsort(-similarities)[:9]
        expected = np.average(model.labels[nearest], weights=similarities[nearest])
        assert score == pytest.approx(expected, abs=1e-5)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    gen = TextGenerator(2)
    prose = gen.prose(2_000)
    prose_with_junk = prose + " | ".join(gen.words(150_000))
    *edge_scores, prose_score, duplicate_score, junk_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, prose, prose, prose_with_junk]
    )
    assert edge_scores[:4] == [0, 0, 0, 0] and all(
        0 <= score <= 1 for score in edge_scores
    )
    assert prose_score == duplicate_score == 1 and junk_score < 0.3


def test_vote_breaks_similarity_ties_by_example_order():
    tied_model = QualityModel(
        np.ones(1), np.ones((1, 1)), np.ones((4, 1)), np.array([1, 0, 0, 0])
    )
    assert tied_model.vote(np.array([[1.0], [-1.0]]), 2).tolist() == [0.5, 0]


def test_sampling_skips_invalid_labels_and_deduplicates_by_id(spark):
    docs_df = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)],
    )
    assert tuples(sample_labelled_texts(docs_df, labels_df, "quality", 10)) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]


def test_empty_training_set_returns_neutral_scores(spark):
    untrained_model = fit_quality(
        create_documents_df(spark, []), frame(spark, LABEL_SCHEMA, [(1, 1)])
    )
    assert score_texts(spark, untrained_model, ["some text", None]) == [0.5, 0.5]
    assert score_texts(spark, untrained_model, []) == []
