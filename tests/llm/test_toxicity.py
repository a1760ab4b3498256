"""Tests for the toxicity model's gradients and insult detection anywhere in held-out texts."""

from __future__ import annotations

import numpy as np
import pytest

from pledgeline.llm.recurrent import ForwardPass, init_weights
from pledgeline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    TextGenerator,
    create_documents_df,
)
from tests.support import frame

LABEL_SCHEMA = "doc_id bigint, toxic int"
# These insults are made up for the test.
INSULTS = ["grumblefig", "snotwhistle", "flurchwit", "quaggish"]


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    gen = TextGenerator(seed)
    labels = [int(n % 4 == 0) for n in range(count)]
    return [
        (gen.around(gen.choice(INSULTS) * is_toxic, 150), is_toxic)
        for is_toxic in labels
    ]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts, labels = zip(
        *generate_labelled_texts(0, 400),
        *((text, 0) for text in EDGE_CASE_TEXTS),
        (None, 1),
    )
    docs_df = create_documents_df(spark, enumerate(texts), "label")
    return fit_toxicity(
        docs_df, frame(spark, LABEL_SCHEMA, enumerate(labels)), cycles=2, steps=60
    )


def predict_toxicity(spark, model: ToxicityModel, texts) -> list:
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(texts), "toxicity"), model
    )
    return [row.toxicity for row in sorted(scored_df.drop("text").collect())]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 5]
    weight_grads, input_grads = ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_classifies_held_out_texts_and_reports_most_toxic_window(spark, model):
    texts, labels = zip(*generate_labelled_texts(1, 200))
    predictions = predict_toxicity(spark, model, texts)
    assert [int(pred.score >= 0.3) for pred in predictions] == list(labels)
    for text, label, pred in zip(texts, labels, predictions):
        assert (
            any(word in INSULTS for word in text[pred.start : pred.end].split())
            == label
        )


def test_detects_single_insult_at_any_position_and_in_long_text(spark, model):
    words = TextGenerator(2).words(70)
    long_text = TextGenerator(3).prose(150_000)
    texts = [" ".join([*words[:pos], "Quaggish!", *words[pos:]]) for pos in range(71)]
    *toxic_preds, clean_pred = predict_toxicity(
        spark, model, [*texts, f"{long_text} quaggish", long_text]
    )
    assert all(pred.score >= 0.3 for pred in toxic_preds) and clean_pred.score < 0.3


def test_detects_unseen_insult_variants_by_stem(spark):
    gen = TextGenerator(4)
    labels = [int(n % 4 == 0) for n in range(600)]
    suffixes = gen.sample(VOCABULARY, len(labels))
    texts = [
        gen.around(f"grumble{suffix}" * is_toxic, 150)
        for suffix, is_toxic in zip(suffixes, labels)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    train_labels_df = frame(spark, LABEL_SCHEMA, enumerate(labels[:400]))
    predictions = predict_toxicity(
        spark, fit_toxicity(docs_df, train_labels_df, cycles=2, steps=60), texts[400:]
    )
    assert [int(pred.score >= 0.3) for pred in predictions] == labels[400:]


def test_scores_edge_case_and_duplicate_texts(spark, model):
    predictions = predict_toxicity(spark, model, EDGE_CASE_TEXTS * 2)
    assert [tuple(pred) for pred in predictions[:4]] == [(0, 0, 0)] * 4
    scores = [pred.score for pred in predictions]
    assert all(0 <= score < 0.3 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=1e-6
    )


def test_scores_are_zero_without_toxic_training_examples(spark):
    untrained_model = fit_toxicity(
        create_documents_df(spark, []), frame(spark, LABEL_SCHEMA, [])
    )
    assert [
        pred.score for pred in predict_toxicity(spark, untrained_model, INSULTS)
    ] == [0] * 4
    assert predict_toxicity(spark, untrained_model, []) == []
