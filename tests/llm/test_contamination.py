"""Tests that injected benchmark items are detected and clean texts are not flagged."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgeline.llm.contamination import find_contamination
from pledgeline.llm.subsequences import LeakRules, lcs_length
from pledgeline.llm.words import split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, create_documents_df
from tests.support import frame

BENCHMARK_ITEMS = [TextGenerator(-n).prose(12 + n) for n in range(1, 61)]


def leaks(spark, texts, items, **settings) -> list[dict[int, str]]:
    docs = create_documents_df(spark, enumerate(texts), "leaks")
    benchmark = frame(spark, "item_id bigint, text string, solution string", items)
    rows = sorted(
        find_contamination(docs, benchmark, **settings).drop("text").collect()
    )
    assert all(
        len({leak.item_id for leak in row.leaks}) == len(row.leaks) for row in rows
    )
    return [{leak.item_id: leak.kind for leak in row.leaks} for row in rows]


@settings(max_examples=200)
@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row = row[:]
        for i, right_char in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1
                if left_char == right_char
                else max(row[i], prev_row[i + 1])
            )
    assert lcs_length(left, right) == row[-1]


@pytest.mark.parametrize("options", [{"rank": 48}, {"index_characters": 8_000}])
def test_retrieval_matches_brute_force_search(spark, options):
    generator = TextGenerator(100)
    texts = [generator.around(item.upper()) for item in BENCHMARK_ITEMS]
    texts += [
        generator.around(generator.reworded(item, len(item.split()) // 5))
        for item in BENCHMARK_ITEMS
    ]
    texts += [generator.prose(200) for _ in range(100)] + [
        generator.junk(80) for _ in range(20)
    ]
    actual = leaks(spark, texts, enumerate(BENCHMARK_ITEMS), **options)
    assert actual == [{i: "copy"} for i in range(60)] * 2 + [{}] * 120

    items = split_words(BENCHMARK_ITEMS).per_text()
    rules = LeakRules()
    for text, text_leaks in zip(split_words(texts).per_text(), actual):
        assert {
            i for i, item in enumerate(items) if rules.judge_item(item, item[-3:], text)
        } == set(text_leaks)


def test_classifies_leaks_and_handles_edge_cases(spark):
    generator = TextGenerator(101)
    question = BENCHMARK_ITEMS[27]
    long_item = generator.prose(300)
    paraphrase = generator.reworded(question, 16, keep_last=3)
    items = [
        (1, question, "forty two"),
        (1, question, "forty two"),
        (1, question + " again"),
    ]
    items += [
        (2, long_item),
        (3, "short but telling"),
        (4, None),
        (5, "?"),
        (None, BENCHMARK_ITEMS[9]),
    ]
    cases = {
        generator.around(f"{paraphrase} Answer: forty-two."): {1: "paraphrase"},
        generator.around(f"{paraphrase} Answer: seven."): {},
        generator.around(" ".join(long_item.split()[100:160])): {2: "excerpt"},
        generator.around(f"{long_item} Short, but telling!"): {2: "copy", 3: "copy"},
        generator.around("short but not telling"): {},
        f"{generator.prose(100_000)} {question}": {1: "copy"},
        BENCHMARK_ITEMS[9]: {None: "copy"},
        **dict.fromkeys(EDGE_CASE_TEXTS, {}),
    }
    assert (
        leaks(spark, [*cases, *cases], items, answer="solution")
        == [*cases.values()] * 2
    )


def test_detects_high_frequency_item(spark):
    generator = TextGenerator(102)
    texts = [
        generator.around("" if i % 3 else BENCHMARK_ITEMS[3], 40) for i in range(300)
    ]
    assert (
        leaks(spark, texts, enumerate(BENCHMARK_ITEMS)) == [{3: "copy"}, {}, {}] * 100
    )


def test_empty_tables(spark):
    assert leaks(spark, [], enumerate(BENCHMARK_ITEMS)) == []
    assert leaks(spark, BENCHMARK_ITEMS[:1], []) == [{}]
