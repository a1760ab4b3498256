"""Tests that the chosen-path join finds the same links and classes as an all-pairs comparison."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from pledgeline.llm.chosen_path import RecallPlan
from pledgeline.llm.cores import find_core_links
from pledgeline.llm.frames import BROADCAST_ROWS_SETTING
from pledgeline.llm.near_duplicates import drop_near_duplicates, jaccard_classes
from pledgeline.llm.shingles import minhash_signature, shingle_sets
from pledgeline.operators.skew import HOT_KEY_ROWS_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_documents_df
from tests.support import assert_same_rows, configured, frame, tuples


def brute_force_duplicates(texts: list[str | None]) -> list[tuple]:
    sets = []
    for text in texts:
        words = tuple(re.findall(r"[^\W_]+", (text or "").lower()))
        sets.append(
            {words[pos : pos + 5] for pos in range(len(words) - 4)}
            or {words or text or ""}
        )
    classes, link_counts = list(range(len(sets))), [0] * len(sets)
    for i, j in combinations(range(len(sets)), 2):
        if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            low, high = sorted((classes[i], classes[j]))
            classes = [low if class_id == high else class_id for class_id in classes]
    return list(zip(range(len(sets)), classes, link_counts))


def generate_edge_case_corpus() -> list[str | None]:
    gen = TextGenerator(0)
    original = gen.prose(150)
    boilerplate = gen.prose(25)
    chain = [gen.prose(200)]
    for _ in range(12):
        chain.append(gen.reworded(chain[-1], 3))
    texts = (
        [gen.prose(40)] * 100
        + chain
        + EDGE_CASE_TEXTS * 2
        + ["One, two!", "one two", "two one"]
    )
    texts += [gen.reworded(original, gen.randrange(5)) for _ in range(60)]
    texts += [f"{boilerplate} {gen.prose(60)}" for _ in range(90)]
    return gen.sample(texts, len(texts))


def test_classes_and_link_counts_match_brute_force(spark):
    texts = generate_edge_case_corpus()
    docs_df = create_documents_df(
        spark, enumerate(texts), "digest", "set_id", "class_id"
    )
    assert tuples(jaccard_classes(docs_df)) == brute_force_duplicates(texts)


def test_deep_splits_small_tiles_and_shuffle_joins_match_brute_force(spark):
    texts = generate_edge_case_corpus()
    docs_df = create_documents_df(spark, enumerate(texts))
    with configured(spark, {BROADCAST_ROWS_SETTING: 0, HOT_KEY_ROWS_SETTING: 12}):
        result_df = jaccard_classes(docs_df, bucket_size=20, block_shingles=5_000)
        assert tuples(result_df) == brute_force_duplicates(texts)


def test_classes_match_brute_force_without_link_counting(spark):
    texts = generate_edge_case_corpus()
    docs_df = create_documents_df(spark, enumerate(texts))
    result_df = jaccard_classes(docs_df, block_shingles=1_500, count_links=False)
    assert tuples(result_df) == [row[:2] for row in brute_force_duplicates(texts)]


def test_dense_cluster_with_outliers_and_duplicate_rows_matches_brute_force(spark):
    gen = TextGenerator(2)
    original = gen.prose(200)
    texts = [gen.reworded(original, gen.randrange(6)) for _ in range(150)]
    texts += texts[:20]
    docs_df = create_documents_df(spark, [*enumerate(texts), *enumerate(texts[:30])])
    assert tuples(
        jaccard_classes(docs_df, block_shingles=4_000)
    ) == brute_force_duplicates(texts)


def test_core_contains_only_near_duplicates_of_each_group(spark):
    gen = TextGenerator(3)
    rows = []
    for group in (0, 1_000):
        original = gen.prose(120)
        texts = [gen.reworded(original, 1) for _ in range(200)]
        texts += [
            gen.reworded(original, 12),
            gen.prose(120),
            f"{original} {gen.prose(60)}",
        ]
        rows += [
            (group + n, text, 2, group, len(texts)) for n, text in enumerate(texts)
        ]
    schema = "set_id bigint, text string, copies bigint, group bigint, sets bigint"
    core_links_df = find_core_links(
        frame(spark, schema, rows), shingle_words=5, threshold=0.8
    )
    assert tuples(core_links_df) == [
        (group + n, group, 398) for group in (0, 1_000) for n in range(200)
    ]


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(1_000):
        words = [f"w{pair}x{n}" for n in range(54)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 44 - pair % 2])),
        ]
    linked = (
        jaccard_classes(create_documents_df(spark, rows))
        .filter("doc_id != class_id")
        .collect()
    )
    assert all(row.doc_id % 4 == 1 for row in linked)
    assert len(linked) >= 0.99 * 500


def test_minhash_agreement_estimates_jaccard_similarity():
    words = [f"w{n}" for n in range(40_000)]
    texts = [
        " ".join(words[pos : pos + size])
        for pos in range(0, 39_000, 200)
        for size in (104, 64)
    ]
    signatures = np.array(
        [minhash_signature(shingles) for shingles in shingle_sets(texts, 5)]
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.6, abs=0.02)
    assert agreement.std() == pytest.approx((0.6 * 0.4 / 64) ** 0.5, rel=0.2)


def test_run_count_increases_with_path_length_and_recall():
    low_recall = RecallPlan(0.8, 0.9)
    high_recall = RecallPlan(0.8, 0.999)
    assert low_recall.runs(3) < high_recall.runs(3) < high_recall.runs(8)
    assert RecallPlan(1.0, 0.999).runs(8) == 1
    with pytest.raises(ValueError, match="recall"):
        RecallPlan(0.8, 1.0)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    gen = TextGenerator(1)
    text, other = gen.prose(200), gen.prose(200)
    rows = [
        (3, text),
        (2, text),
        (2, text),
        (4, gen.reworded(text, 1)),
        (5, other),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, "count", "stays")
    )
    expected = [(2, text), (5, other), (None, text)]
    assert_same_rows(
        deduplicated_df.collect(), [(*row, "own", "own") for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(create_documents_df(spark, [])).collect() == []
