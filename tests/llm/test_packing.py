"""Tests that bucketing minimizes padding and batches preserve all tokens within the budget."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgeline.llm.packing import optimal_boundaries, pack_into_batches
from pledgeline.llm.tokens import SPLIT_PATTERN, load_bpe_ranks, token_count
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_documents_df
from tests.support import frame


def total_padded_size(histogram: dict[int, int], bounds) -> int:
    return sum(
        count * min(b for b in bounds if b >= size) for size, count in histogram.items()
    )


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(0, 30), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(num_buckets - 1, len(shorter)))
    bounds = optimal_boundaries(histogram, num_buckets)
    assert len(bounds) <= num_buckets and bounds == sorted(set(bounds))
    assert total_padded_size(histogram, bounds) == min(
        total_padded_size(histogram, [*c, longest]) for c in candidates
    )


def test_per_word_token_count_matches_full_text_encoding(spark):
    fragments = [" ", "\n", "\x1c", "\N{NO-BREAK SPACE}", "a", "'s", "1", "é."]
    texts = ["".join(parts) for parts in product(fragments, repeat=4)]
    texts += [*EDGE_CASE_TEXTS, TextGenerator(0).prose(5_000), "<|endoftext|>"]
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=load_bpe_ranks(),
        special_tokens={},
    )
    counts_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", token_count("text")
    )
    expected = {
        n: len(encoding.encode_ordinary(text or "")) for n, text in enumerate(texts)
    }
    assert dict(counts_df.collect()) == expected


def test_token_count_handles_millions_of_consecutive_spaces(spark):
    docs_df = create_documents_df(spark, [(1, " " * 2_000_000 + "a")])
    assert docs_df.select(token_count("text")).first()[0] == 2_000_000


@pytest.mark.usefixtures("as_if_large")
def test_batches_fill_token_budget_and_preserve_all_tokens(spark):
    rng = random.Random(0)
    lengths = [*enumerate(rng.choice([7, rng.randrange(200)]) for _ in range(300))]
    lengths += [(300, 0), (301, None), (302, 5_000), (303, 64), (303, 64), (None, 9)]
    docs_df = frame(spark, "doc_id bigint, bucket int", lengths)
    rows = pack_into_batches(
        docs_df, "bucket", buckets=4, max_length=64, token_budget=200
    ).collect()

    chunks = Counter((row.doc_id, row.first_token, row.n_tokens) for row in rows)
    assert chunks == Counter(
        (doc_id, start, min((length or 0) - start, 64))
        for doc_id, length in lengths
        for start in range(0, length or 1, 64)
    )
    histogram = Counter(row.n_tokens for row in rows)
    min_padded_size = total_padded_size(histogram, optimal_boundaries(histogram, 4))
    assert sum(row.padded_length for row in rows) == min_padded_size

    batches = defaultdict(list)
    partial_batch_lengths = []
    for row in rows:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= 200
        partial_batch_lengths += [length] * ((len(batch) + 1) * length <= 200)
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_packing_handles_empty_input_and_null_text(spark, rows):
    packed_df = pack_into_batches(create_documents_df(spark, rows), token_count("text"))
    assert [tuple(row) for row in packed_df.collect()] == [
        (1, 0, 0, 0, 0, 0, 0, 0)
    ] * len(rows)


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="budget"):
        pack_into_batches(
            create_documents_df(spark, []), "doc_id", max_length=64, token_budget=63
        )
