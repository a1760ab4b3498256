"""Tests for URL classification by rule, with path templates as the fallback. All URLs are fake."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pledgeline.llm.queries import URL_RULES
from pledgeline.llm.urls import classify_urls, looks_like_junk
from tests.llm.corpus import VOCABULARY, TextGenerator
from tests.support import assert_same_rows, frame, explain_plan, tuples

SCHEMA = "page_id bigint, url string, host boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 5_000
    cases = [
        (
            "https://WWW.Example.COM/en/a?x#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?next=/en/", "example.com", "", None),
        ("://net/fr/://x/\n", "net", "/fr/://x/\n", "net/fr/"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None),
        (f"http://deep.example{deep_path}", "deep.example", deep_path, None),
        *[(url, "", "", None) for url in (None, None, "", "example.com/en/")],
    ]
    pages_df = frame(spark, SCHEMA, [(None, url) for url, *_ in cases])
    result_df = classify_urls(pages_df, "host", URL_RULES)
    expected = [
        (None, *parts, URL_RULES.get(parts[-1], "allow")) for _, *parts in cases
    ]
    assert_same_rows(result_df.drop("template", "purity").collect(), expected)
    assert not re.search("Python|Arrow|Pandas", explain_plan(result_df))


@pytest.mark.usefixtures("as_if_large")
def test_templates_generalise_merge_and_classify_unlabelled_pages(spark):
    cases = {
        "shop.example/tag/{word}": (True, "/tag/*", "block"),
        "shop.example/cart/{key}/view": (True, "/cart/{id}/view", "block"),
        "shop.example/item/{n}.html": (False, "/item/{n}.html", "allow"),
        "shop.example/help/{word}": (False, "/help/*", "allow"),
        "shop.example/new/{n}": (None, "/new/{n}", "allow"),
        "blog.example/tag/{word}": (False, "/*/*", "allow"),
        "blog.example/post/{word}": (False, "/*/*", "allow"),
    }
    pages, expected, words = [], [], iter(VOCABULARY)
    for pattern, (is_bad, *outcome) in cases.items():
        for n in range(30):
            url = "https://" + pattern.format(
                word=next(words), key=f"{n:02}abcdef" * 4, n=n
            )
            expected.append((len(pages), *outcome))
            pages.append((len(pages), url, is_bad if n < 20 else None))
    expected.append((len(pages), "/*", "allow"))
    pages.append((len(pages), "https://once.example/bad", True))

    result = classify_urls(frame(spark, SCHEMA, pages), "host").collect()
    assert_same_rows(
        [(row.page_id, row.template, row.verdict) for row in result], expected
    )
    shop_prior = (40 + 4 * 41 / (121 + 4)) / (80 + 4)
    assert min(result).purity == pytest.approx((20 + 4 * shop_prior) / (20 + 4))


def test_junk_detection_uses_only_visible_text(spark):
    prose = TextGenerator(0).prose(50)
    pages = [
        f"<SCRIPT>{'$' * 900}</SCRIPT><p>{prose}&amp;",
        f"<p>{prose.upper()}",
        "<br>",
        None,
    ]
    result_df = frame(spark, "n int, html string", enumerate(pages)).select(
        "n", looks_like_junk("html")
    )
    assert tuples(result_df) == [(0, False), (1, True), (2, None), (3, None)]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(frame(spark, SCHEMA, []), F.lit(None)).collect() == []
