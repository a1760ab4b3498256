"""Toxicity scoring with a recurrent network over overlapping windows of a text.

Each word's input features are its embedding, the mean embedding of its character trigrams, and two
log-count ratios between the labels (Wang and Manning, "Baselines and Bigrams", ACL 2012): one for
the word and one for its stem, which covers word forms that are rare or absent in the training data.

A text's score is the maximum of its window scores. Labels do not identify the toxic window, so
training alternates: Spark finds each example's top-scoring window under the current weights, and
the network is then fitted to those windows. For clean examples this is hard negative mining.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.llm.examples import sample_labelled_texts
from pledgeline.llm.latent import SparseMatrix
from pledgeline.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from pledgeline.llm.tasks import map_texts
from pledgeline.llm.words import (
    Windows,
    Words,
    splitmix64,
    concat_ranges,
    span_hashes,
    split_words,
)
from pledgeline.scratch import materialize

WINDOW_WORDS, WINDOW_STRIDE = 32, 24
_UNITS = 12
_VECTOR_SIZE = 8
_TRIGRAM_BITS = 12
_STEM_LETTERS = 5
_FREQUENT_WORDS, _TELLING_WORDS = 2_000, 20_000
_SCORING_BATCH, _TRAINING_BATCH = 512, 96
_LEARNING_RATE, _VECTOR_DECAY = 0.01, 0.01
# Probability that a text is labelled toxic although its top-scoring window is not. Modelling this
# label noise keeps the network from overfitting to such windows.
_UNEXPLAINED = 0.05
_NUM_RANDOM_WINDOWS = 2

_WindowScorer = Callable[[Words, Windows], np.ndarray]


def _scatter_add_rows(
    indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum each vector ``values[i]`` into row ``indices[i]`` of a new matrix with ``num_rows`` rows."""
    sums = [np.bincount(indices, feature, num_rows) for feature in values.T]
    return np.stack(sums, axis=1, dtype=values.dtype)


def _trigram_features(words: Words, indices: np.ndarray) -> SparseMatrix:
    """Build one row per selected word that averages its hashed trigrams, including word boundaries."""
    lengths = words.ends[indices] - words.starts[indices]
    rows = np.repeat(np.arange(len(indices)), lengths)
    centres = words.starts[indices][rows] + concat_ranges(lengths)
    hashes = np.zeros(len(rows), np.uint32)
    for shift in (-1, 0, 1):
        hashes = (hashes + words.letters[centres + shift]) * np.uint32(0x9E3779B1)
    columns = hashes >> (32 - _TRIGRAM_BITS)
    shape = (len(indices), 1 << _TRIGRAM_BITS)
    return SparseMatrix(rows, columns, (1 / lengths).astype(np.float32)[rows], shape)


def _stem_hashes(words: Words, indices: np.ndarray) -> np.ndarray:
    """Hash the first ``_STEM_LETTERS`` characters of each selected word."""
    starts = words.starts[indices]
    ends = words.ends[indices]
    hashes = np.zeros(len(indices), np.uint64)
    for offset in range(_STEM_LETTERS):
        hashes = splitmix64(hashes + words.letters[np.minimum(starts + offset, ends)])
    return hashes


@dataclass(frozen=True)
class _Lexicon:
    """Dictionary encoding of a batch of texts: a 1-based ID per word, and the features of each ID."""

    numbers: np.ndarray
    entries: np.ndarray
    ratios: np.ndarray
    trigrams: SparseMatrix


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of known words and stems, their log-count ``ratios``, and the network weights.

    Entry 0 is shared by all out-of-vocabulary words, which differ only in their character features.
    """

    vocabulary: np.ndarray
    ratios: np.ndarray
    weights: Weights

    def _entries(self, hashes: np.ndarray) -> np.ndarray:
        entries = np.searchsorted(self.vocabulary, hashes, side="right") - 1
        return np.where(self.vocabulary[entries] == hashes, entries, 0)

    def _lexicon(self, words: Words) -> _Lexicon:
        encoded = pa.array(words.hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        indices = np.zeros(len(encoded.dictionary), np.int64)
        indices[word_ids] = np.arange(len(word_ids))
        entries = self._entries(
            np.column_stack([words.hashes[indices], _stem_hashes(words, indices)])
        )
        return _Lexicon(
            word_ids + 1,
            entries[:, 0],
            self.ratios[entries],
            _trigram_features(words, indices),
        )

    def _vectors(self, lexicon: _Lexicon) -> np.ndarray:
        """Return the input vector for each word ID. ID 0 is padding and maps to zeros."""
        word_embeddings = self.weights["word"][lexicon.entries]
        trigram_embeddings = self.weights["trigram"]
        vectors = np.column_stack(
            [word_embeddings, lexicon.trigrams @ trigram_embeddings, lexicon.ratios]
        )
        return np.pad(vectors, ((1, 0), (0, 0)))

    def window_ratios(self, words: Words, windows: Windows) -> np.ndarray:
        """Return each window's maximum log-count ratio, an initial estimate of its toxicity."""
        lexicon = self._lexicon(words)
        max_ratios = lexicon.ratios.max(axis=1)[lexicon.numbers - 1]
        return windows.gather(max_ratios, WINDOW_WORDS).max(axis=1)

    def window_scores(self, words: Words, windows: Windows) -> np.ndarray:
        """Return the predicted probability that each window is toxic."""
        lexicon = self._lexicon(words)
        vectors = self._vectors(lexicon)
        word_ids = windows.gather(lexicon.numbers, WINDOW_WORDS)
        logits = np.zeros(len(windows))
        for start in range(0, len(windows), _SCORING_BATCH):
            batch = word_ids[start : start + _SCORING_BATCH].T
            forward = ForwardPass(self.weights, vectors.take(batch, axis=0), batch > 0)
            logits[start : start + _SCORING_BATCH] = forward.logits
        return sigmoid(logits)

    def score(self, texts: Sequence[str]) -> dict[str, np.ndarray]:
        """Return each text's ``score`` and the ``start`` and ``end`` of its top-scoring window."""
        words = split_words(texts)
        windows = words.windows(WINDOW_WORDS, WINDOW_STRIDE)
        return _max_score_windows(words, windows, self.window_scores(words, windows))

    def gradients(self, passages: Sequence[str], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss on single-window passages."""
        words = split_words(passages)
        lexicon = self._lexicon(words)
        vectors = self._vectors(lexicon)
        batch = (
            words.windows(WINDOW_WORDS, WINDOW_STRIDE)
            .gather(lexicon.numbers, WINDOW_WORDS)
            .T
        )
        forward = ForwardPass(self.weights, vectors.take(batch, axis=0), batch > 0)
        probs = sigmoid(forward.logits)
        soft_labels = labels * probs / (_UNEXPLAINED + (1 - _UNEXPLAINED) * probs)
        gradients, input_grads = forward.gradients((probs - soft_labels) / len(labels))
        vector_grads = _scatter_add_rows(
            batch.ravel(), input_grads.reshape(batch.size, -1), len(vectors)
        )[1:]
        word_grads, subword_grads = np.split(
            vector_grads[:, : 2 * _VECTOR_SIZE], 2, axis=1
        )
        gradients["word"] = _scatter_add_rows(
            lexicon.entries, word_grads, len(self.vocabulary)
        )
        trigrams = lexicon.trigrams
        trigram_grads = subword_grads[trigrams.rows] * trigrams.values[:, None]
        gradients["trigram"] = _scatter_add_rows(
            trigrams.columns, trigram_grads, trigrams.shape[1]
        )
        return gradients


def _count_contexts(examples: DataFrame) -> DataFrame:
    """Count each word's distinct three-word contexts, in ``toxic`` texts and overall (``runs``).

    Counting distinct contexts instead of occurrences keeps duplicates and boilerplate from
    inflating the counts. Each row also includes the word's ``stem``.
    """

    def extract_contexts(chunks):
        for texts in chunks:
            words = split_words(texts)
            indices = np.arange(len(words.hashes))
            text_ids = words.owners
            starts = np.maximum(indices - 1, words.offsets[text_ids])
            context_hashes = span_hashes(
                words.hashes,
                starts,
                np.minimum(indices + 2, words.offsets[text_ids + 1]),
            )
            fields = {
                "word": words.hashes.view(np.int64),
                "stem": _stem_hashes(words, indices).view(np.int64),
                "run": context_hashes.astype(np.int32),
            }
            yield pa.ListArray.from_arrays(
                words.offsets, pa.record_batch(fields).to_struct_array()
            )

    return_type = "array<struct<word: bigint, stem: bigint, run: int>>"
    return (
        examples.select(
            "label", map_texts(extract_contexts, "text", return_type).alias("contexts")
        )
        .select("label", F.inline("contexts"))
        .distinct()
        .groupBy("word", "stem")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("runs"))
    )


def _select_vocabulary(examples: DataFrame) -> dict[int, float]:
    """Map the most frequent words and the most predictive words and stems to log-count ratios.

    A term is predictive if its association with the toxic label passes a likelihood-ratio test,
    corrected for the number of words tested. Predictive terms get a smoothed ratio; all others get 0.
    """
    counts = materialize(_count_contexts(examples), "words")
    num_words, total_toxic, total_contexts = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("runs")
    ).first()
    base_rate = ((total_toxic or 0) + 1) / ((total_contexts or 0) + 2)
    toxic_count = F.col("toxic")
    context_count = F.col("runs")
    clean_count = context_count - toxic_count
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (context_count * prior))
        ).otherwise(0.0)
        for observed, prior in ((toxic_count, base_rate), (clean_count, 1 - base_rate))
    )
    log_count_ratio = F.log(
        (toxic_count / base_rate + 1) / (clean_count / (1 - base_rate) + 1)
    )
    terms = counts.drop("stem").union(counts.groupBy("stem").sum("toxic", "runs"))
    predictive = terms.filter(
        (log_likelihood_ratio > math.log(num_words + 1)) & (log_count_ratio > 0)
    )
    ranked = predictive.orderBy(log_likelihood_ratio.desc(), "word").select(
        "word", log_count_ratio
    )
    frequent = counts.orderBy(context_count.desc(), "word").select("word", F.lit(0.0))
    selected = [*frequent.take(_FREQUENT_WORDS), *ranked.take(_TELLING_WORDS)]
    return {word % 2**64: value for word, value in selected}


def _max_score_windows(
    words: Words, windows: Windows, scores: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each text's maximum ``score`` and the ``start`` and ``end`` of the first window with it."""
    rows = np.lexsort((-scores, windows.text))[np.diff(windows.text, prepend=-1) > 0]
    top_windows = windows[rows]
    text_offsets = words.bounds[windows.text[rows]]
    score, (start, end) = np.zeros(len(words.counts)), np.zeros(
        (2, len(words.counts)), np.int32
    )
    score[top_windows.text] = scores[rows]
    start[top_windows.text] = words.starts[top_windows.start] - text_offsets
    end[top_windows.text] = (
        words.ends[top_windows.start + top_windows.length - 1] - text_offsets
    )
    return {"score": score, "start": start, "end": end}


def _sample_passages(
    texts: Sequence[str], scorer: _WindowScorer, seed: int
) -> list[list[str]]:
    """Return each text's top-scoring window under ``scorer``, followed by pseudo-random windows."""
    words = split_words(texts)
    windows = words.windows(WINDOW_WORDS, WINDOW_STRIDE)
    hashes = span_hashes(words.hashes, windows.start, windows.start + windows.length)
    salts = range(seed * _NUM_RANDOM_WINDOWS, (seed + 1) * _NUM_RANDOM_WINDOWS)
    all_scores = [
        scorer(words, windows),
        *(splitmix64(hashes + np.uint64(salt)) / 2**64 for salt in salts),
    ]
    spans = [_max_score_windows(words, windows, scores) for scores in all_scores]
    return [
        [text[span["start"][i] : span["end"][i]] for span in spans]
        for i, text in enumerate(texts)
    ]


def _mine_passages(
    examples: DataFrame, scorer: _WindowScorer, seed: int
) -> list[tuple[str, int]]:
    """Collect the top window of each toxic example and all ``_sample_passages`` of each clean one."""

    def sample_chunks(chunks):
        return (pa.array(_sample_passages(texts, scorer, seed)) for texts in chunks)

    rows = examples.select(
        "label", map_texts(sample_chunks, "text", "array<string>")
    ).collect()
    passages = (
        (text, label)
        for label, texts in rows
        for text in (texts[:1] if label else texts)
    )
    return sorted({(text, label) for text, label in passages if text})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 8_000,
    cycles: int = 3,
    steps: int = 120,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` of ``docs``, given ``labels`` (``doc_id`` and 0 or 1).

    Each class contributes up to half of the examples (see ``sample_labelled_texts``), and texts are
    not truncated. Each of the ``cycles`` collects at most three windows per example and runs
    ``steps`` gradient steps. With no toxic examples, the model scores every text as 0.
    """
    examples = sample_labelled_texts(docs, labels, label, max_examples, balanced=True)
    hashes, ratios = zip(*sorted(({0: 0.0} | _select_vocabulary(examples)).items()))
    rng = np.random.default_rng(0)
    weights = init_weights(2 * _VECTOR_SIZE + 2, _UNITS, rng)
    for name, rows in (("word", len(hashes)), ("trigram", 1 << _TRIGRAM_BITS)):
        weights[name] = np.zeros((rows, _VECTOR_SIZE), np.float32)
    model = ToxicityModel(
        np.array(hashes, np.uint64), np.array(ratios, np.float32), weights
    )
    optimiser = Adam(
        weights, _LEARNING_RATE, dict.fromkeys(("word", "trigram"), _VECTOR_DECAY)
    )

    negatives: list[tuple[str, int]] = []
    for cycle in range(cycles):
        scorer = model.window_scores if cycle else model.window_ratios
        mined = _mine_passages(examples, scorer, cycle)
        positives = [example for example in mined if example[1]]
        negatives += [example for example in mined if not example[1]]
        if not positives:
            weights["output_bias"][:] = -np.inf
            break
        training_set = positives + negatives
        for rows in rng.integers(len(training_set), size=(steps, _TRAINING_BATCH)):
            passages, targets = zip(*(training_set[row] for row in rows))
            optimiser.step(model.gradients(passages, np.array(targets, np.float32)))
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a struct column with each full text's ``score``, from 0 to 1, and its most toxic span.

    ``start`` and ``end`` are the 0-based code point offsets of the first window with that score. All
    three fields are 0 for null texts and texts with no words. Rows are scored independently, without
    a shuffle. An existing ``output_col`` is replaced, and all other columns pass through.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_chunks(chunks):
        local_model = ToxicityModel(**broadcast_state.value)
        for texts in chunks:
            yield pa.record_batch(local_model.score(texts)).to_struct_array()

    return_type = "struct<score: double, start: int, end: int>"
    return docs.withColumn(output_col, map_texts(score_chunks, "text", return_type))
