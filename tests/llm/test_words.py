"""Tests for word splitting, sliding windows, distributed sums and randomised SVD."""

from __future__ import annotations

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgeline.llm.latent import SparseMatrix, gram_product, randomised_svd
from pledgeline.llm.tasks import bounded_slices, sum_over_texts
from pledgeline.llm.words import split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df


@settings(max_examples=200)
@given(st.lists(st.text("aAbÉé1_ ,\n\N{SLIGHTLY SMILING FACE}字"), min_size=1))
def test_split_words_matches_reference_regex(texts):
    expected = [regex.findall(r"[\p{L}\p{N}\p{M}]+", text.lower()) for text in texts]
    hashed = split_words(texts).per_text()
    assert list(map(len, hashed)) == list(map(len, expected))
    pairs = {
        pair for words, hashes in zip(expected, hashed) for pair in zip(words, hashes)
    }
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_windows_cover_all_words_without_crossing_text_boundaries():
    words = split_words(["w " * count for count in (0, 2, 4, 9)])
    windows = words.windows(4, 3).gather(np.arange(1, 16), 4)
    assert windows.tolist() == [
        [1, 2, 0, 0],
        [3, 4, 5, 6],
        [7, 8, 9, 10],
        [10, 11, 12, 13],
        [12, 13, 14, 15],
    ]


def test_slices_exceed_limit_by_at_most_one_item():
    assert list(bounded_slices(np.array([4, 4, 50, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
    ]
    assert list(bounded_slices(np.array([], int), 10)) == []


def test_sum_includes_all_texts_across_tasks(spark):
    def count_lengths(texts, acc):
        np.add.at(acc, [len(text) for text in texts], 1)

    histogram = sum_over_texts(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
        "text",
        count_lengths,
        (700_001,),
        int,
    )
    assert np.array_equal(
        histogram, np.bincount([len(text or "") for text in EDGE_CASE_TEXTS])
    )


def test_sparse_gram_product_matches_dense():
    rng = np.random.default_rng(0)
    dense = rng.random((300, 40)) * (rng.random((300, 40)) < 0.1)
    probes = rng.random((40, 7))
    rows, columns = np.nonzero(dense)
    sparse = SparseMatrix(rows, columns, dense[rows, columns], dense.shape)
    assert gram_product(sparse, probes) == pytest.approx(dense.T @ dense @ probes)


@pytest.mark.parametrize(("rank", "found"), [(3, 3), (20, 6)])
def test_randomised_svd_recovers_top_singular_values_and_vectors(rank, found):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 50))
    values, vectors = randomised_svd(
        lambda probes: gram_product(matrix, probes), 50, rank, 2
    )
    exact = np.linalg.svd(matrix)
    assert values == pytest.approx(exact.S[:found], rel=1e-4)
    assert np.abs(exact.Vh[:found] @ vectors) == pytest.approx(np.eye(found), abs=1e-3)
