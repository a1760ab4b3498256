"""Document quality scoring with a k-nearest-neighbours classifier in a latent semantic space.

Low-quality text differs from prose more in structure than in vocabulary. The TF-IDF features
therefore cover, for every word in a text: the word itself, the separator that follows it, its
shape, and the distance to the previous occurrence of the same unigram and bigram.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pledgeline.llm.examples import sample_labelled_texts
from pledgeline.llm.latent import (
    gram_product,
    smoothed_idf,
    randomised_svd,
    l2_normalize_rows,
)
from pledgeline.llm.search import top_k_indices
from pledgeline.llm.tasks import map_texts, sum_over_texts
from pledgeline.llm.words import Words, span_hashes, split_words

# Hash bucket counts for words, separators, word shapes, and unigram and bigram repeat distances.
_FEATURE_GROUP_SIZES = (2_048, 512, 64, 32, 32)
_NUM_FEATURES = sum(_FEATURE_GROUP_SIZES)
_MAX_COSINES_PER_BLOCK = 2_000_000


def _separator_hashes(words: Words) -> np.ndarray:
    text_ends = words.bounds[1:][words.owners] - 1
    next_starts = np.append(words.starts, len(words.points))[1:]
    return span_hashes(words.points, words.ends, np.minimum(next_starts, text_ends))


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each word's length bucket, leading digit, and first and last letter case."""
    first, last = words.starts, words.ends - 1
    length_bucket = np.minimum(np.frexp(words.ends - first)[1], 7)
    starts_with_digit = words.letters[first] <= ord("9")
    starts_upper, ends_upper = (
        words.points[pos] != words.letters[pos] for pos in (first, last)
    )
    return 8 * length_bucket + 4 * starts_with_digit + 2 * starts_upper + ends_upper


def _repeat_distances(words: Words, ngram_size: int) -> np.ndarray:
    """Return the bit length of the distance to each n-gram's previous occurrence in its text.

    First occurrences get 0.
    """
    text_ids = words.owners
    ends = np.arange(len(words.hashes)) + 1
    ngrams = span_hashes(
        words.hashes, np.maximum(ends - ngram_size, words.offsets[text_ids]), ends
    )
    # Sort by n-gram hash, then position, so each occurrence directly follows the previous one.
    keys = np.sort((ngrams + text_ids.astype(np.uint64)) << 32 | ends.astype(np.uint64))
    repeats = np.flatnonzero(np.diff(keys >> 32) == 0)
    positions = keys.astype(np.int32) - 1
    distance = np.zeros(len(keys))
    distance[positions[repeats + 1]] = positions[repeats + 1] - positions[repeats]
    return np.frexp(distance)[1]


def _term_counts(texts: Sequence[str]) -> np.ndarray:
    words = split_words(texts)
    distances = (_repeat_distances(words, ngram_size) for ngram_size in (1, 2))
    feature_groups = (
        words.hashes,
        _separator_hashes(words),
        _word_shapes(words),
        *distances,
    )
    text_ids, counts = words.owners, []
    for terms, size in zip(feature_groups, _FEATURE_GROUP_SIZES):
        flat_indices = text_ids * size + (terms % size).astype(np.int64)
        counts.append(
            np.bincount(flat_indices, minlength=len(texts) * size).reshape(-1, size)
        )
    return np.concatenate(counts, axis=1, dtype=np.float32)


def _tf_idf(texts: Sequence[str], idf: np.ndarray) -> np.ndarray:
    return l2_normalize_rows(np.sqrt(_term_counts(texts)) * idf)


def _embed(texts: Sequence[str], idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return l2_normalize_rows(_tf_idf(texts, idf) @ basis)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: IDF ``weights``, latent ``basis``, and labelled unit ``vectors``."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return a unit-length embedding per text, or a zero vector if the text has no words."""
        return _embed(texts, self.weights, self.basis)

    def vote(self, embeddings: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the cosine-weighted fraction of each vector's nearest neighbours with label 1."""
        if not len(self.labels):
            return np.full(len(embeddings), 0.5)
        scores = np.zeros(len(embeddings))
        step = _MAX_COSINES_PER_BLOCK // len(self.labels) + 1
        for start in range(0, len(embeddings), step):
            cosines = embeddings[start : start + step] @ self.vectors.T
            nearest = top_k_indices(cosines, neighbours)
            votes = (
                np.take_along_axis(cosines, nearest, axis=1)
                .clip(min=0)
                .astype(np.float64)
            )
            positive = (votes * self.labels[nearest]).sum(axis=1)
            total = votes.sum(axis=1)
            np.divide(
                positive, total, out=scores[start : start + step], where=total > 0
            )
        return scores


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    rank: int = 48,
) -> QualityModel:
    """Fit a quality model on the ``docs`` that have ``labels`` (``doc_id`` and a 0/1 label).

    IDF weights are computed over all documents. The latent space and the k-NN training set use at
    most ``max_examples`` labelled documents (see ``sample_labelled_texts``), which bounds the
    model size.
    """

    def add_doc_freqs(texts: list[str], total: np.ndarray) -> None:
        total += np.count_nonzero(_term_counts(texts), axis=0)

    doc_freqs = sum_over_texts(docs, "text", add_doc_freqs, (_NUM_FEATURES,), np.int64)
    idf = smoothed_idf(doc_freqs, docs.count())
    examples = sample_labelled_texts(docs, labels, label_col, max_examples)

    def multiply_by_gram(probes: np.ndarray) -> np.ndarray:
        def add_gram_product(texts: list[str], total: np.ndarray) -> None:
            total += gram_product(_tf_idf(texts, idf), probes)

        return sum_over_texts(
            examples, "text", add_gram_product, probes.shape, np.float64
        )

    _, basis = randomised_svd(multiply_by_gram, _NUM_FEATURES, rank, passes=2)

    def embed_chunks(chunks):
        for texts in chunks:
            yield pa.array(
                [row.tobytes() for row in _embed(texts, idf, basis)], pa.binary()
            )

    vector = map_texts(embed_chunks, "text", "binary").alias("vector")
    train_set = examples.select("doc_id", "label", vector).toArrow().sort_by("doc_id")
    vectors = np.frombuffer(b"".join(train_set["vector"].to_pylist()), np.float32)
    shape = (len(train_set), basis.shape[1])
    return QualityModel(
        idf, basis, vectors.reshape(shape), train_set["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 9, name: str = "score"
) -> DataFrame:
    """Add or replace column ``name`` with a quality score from 0 to 1 for each full text.

    Every text is compared with every training example, and ties go to the smaller id. A null text
    or one without words scores 0. A model without examples scores every text 0.5. Scores depend
    only on the row's text, so no shuffle is needed. All other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_chunks(chunks):
        local_model = QualityModel(**broadcast_model.value)
        for texts in chunks:
            yield pa.array(local_model.vote(local_model.embed(texts), neighbours))

    return docs.withColumn(name, map_texts(score_chunks, "text", "double"))
