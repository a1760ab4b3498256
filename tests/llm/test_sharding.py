"""Tests that shard loads exactly match sequential, largest-first greedy scheduling of groups."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pledgeline.llm.sharding import assign_shards, compute_shard_quotas
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_rows, tuples


def reference_schedule(sizes, num_shards: int) -> list[list[int]]:
    schedule = [[] for _ in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        min(schedule, key=sum).append(size)
    return schedule


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 500), st.integers(1, 40), max_size=8),
    st.integers(1, 7),
)
def test_quotas_match_greedy_schedule(counts, num_shards):
    histogram = sorted(counts.items(), reverse=True)
    schedule = reference_schedule(Counter(counts).elements(), num_shards)
    expected = [[shard.count(size) for shard in schedule] for size, _ in histogram]
    assert list(compute_shard_quotas(histogram, num_shards)) == expected


def test_quotas_scale_to_trillions_of_equal_sized_groups():
    quotas = list(compute_shard_quotas([(10**12, 1), (1, 5 * 10**12)], 3))
    assert quotas == [[1, 0, 0], [10**12, 2 * 10**12, 2 * 10**12]]


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(spark):
    rng = random.Random(0)
    texts = [
        rng.choice(["hot", f"{n:03}", "é" * rng.randrange(90)]) for n in range(300)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "hot")]
    docs_df = create_documents_df(spark, rows, "shard", "size", "group")
    result = assign_shards(docs_df, 5).collect()

    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected_metadata = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert_same_rows([row[:3] for row in result], expected_metadata)
    text_counts = Counter(text for _, text in encoded_docs)
    assert len({(row.text_crc32, row.shard) for row in result}) == len(text_counts)
    schedule = reference_schedule(
        ((len(text) + 8) * count for text, count in text_counts.items()), 5
    )
    for shard, sizes in enumerate(schedule):
        shard_rows = [row for row in result if row.shard == shard]
        assert sum(row.size for row in shard_rows) == sum(sizes)
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    assert_same_rows(assign_shards(docs_df.repartition(5), 5).collect(), result)


def test_groups_by_custom_column(spark):
    docs_df = create_documents_df(spark, enumerate("abcde")).withColumn(
        "site", F.col("doc_id") % 2
    )
    sharded_df = assign_shards(docs_df, 4, group_by="site").select("doc_id", "shard")
    assert tuples(sharded_df) == [(n, n % 2) for n in range(5)]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []
