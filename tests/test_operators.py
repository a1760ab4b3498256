"""Test operators against brute-force implementations, using large-table plans and code paths."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pledgeline.operators import (
    components,
    filters,
    headers,
    joins,
    ordering,
    projection,
    skew,
    upsert,
)
from pledgeline.operators.aggregates import dedupe_by_key
from pledgeline.operators.neighbours import best_within_one_edit
from pledgeline.operators.quantiles import exact_quantiles
from pledgeline.settings import OutcomeRules
from tests.support import assert_same_rows, frame, tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 300 numbered rows, a third with key 0 and a sixth with a null key."""
    rng = random.Random(0)
    keys = [0] * 100 + [None] * 50 + [rng.randrange(1, 60) for _ in range(150)]
    rows = [
        (key, n, rng.randrange(-3, 4)) for n, key in enumerate(rng.sample(keys, 300))
    ]
    return frame(spark, "key bigint, n bigint, value bigint", rows).repartition(5)


def test_day_and_instant_lookbacks_differ_on_boundary_day(spark):
    days = [
        date(2025, 7, 31),
        date(2025, 8, 1),
        date(2025, 8, 2),
        date(2025, 9, 15),
        None,
    ]
    df = frame(spark, "day date", zip(days))
    as_of = datetime(2025, 8, 29, 12)
    assert tuples(filters.filter_lookback_days(df, "day", as_of, 28)) == list(
        zip(days[1:4])
    )
    assert tuples(filters.filter_lookback_instant(df, "day", as_of, 28)) == list(
        zip(days[2:4])
    )
    assert tuples(filters.filter_lookback_instant(df, "day", as_of, None)) == list(
        zip(days[:4])
    )
    assert tuples(filters.filter_not_future(df, "day", as_of)) == list(zip(days[:3]))


def test_status_overrides(spark):
    exhausted = ("999", "Max belpogingen 8")
    cases = {
        ("GG", 5): ("GG", "as is"),
        ("GG", 6): exhausted,
        ("IG", 9): exhausted,
        ("999", 1): exhausted,
        ("gg", 9): ("gg", "as is"),
        ("VM", 9): ("VM", "Voicemail"),
        ("TB", 1): ("TB", "Toekomstige terugbelafspraak"),
        (None, 9): (None, "as is"),
    }
    df = frame(spark, "status string, call_count int", cases)
    df = df.withColumn("status_label", F.lit("as is"))
    result_df = projection.apply_status_overrides(df, OutcomeRules()).drop("call_count")
    assert result_df.collect() == list(cases.values())


def test_render_as_text(spark):
    schema = "`a.b` int, day date, other date, at timestamp_ntz, x double"
    day = date(2025, 2, 1)
    rows = [
        (750, day, day, datetime(2025, 2, 1, 9, 5, 59), 1.5),
        (*[None] * 4, float("nan")),
    ]
    rendered_df = projection.render_as_text(
        frame(spark, schema, rows), {"day": "dd-MM-yyyy"}
    )
    assert rendered_df.columns[0] == "a.b"
    assert rendered_df.collect() == [
        ("750", "01-02-2025", "01-02-2025 00:00", "01-02-2025 09:05", "1.5"),
        ("",) * 5,
    ]


def test_calendar_columns_from_string_or_missing_column(spark):
    df = frame(spark, "day string", [("30-12-2024",)])
    assert projection.add_calendar_columns(df, "day").first()[1:] == (1, 12, 2025, 1)
    assert projection.add_calendar_columns(df, "absent").first()[1:] == (None,) * 4


def test_deduplicate_names():
    assert headers.deduplicate_names(["a", "a", "b", "a"]) == ["a", "a.1", "b", "a.2"]
    assert headers.deduplicate_names(["a", "a", "a.1"]) == ["a", "a.2", "a.1"]
    assert headers.deduplicate_names(["", "", "A", "a"], fold=str.lower) == [
        "",
        ".1",
        "A",
        "a.1",
    ]


HEADER_STRATEGY = st.lists(
    st.sampled_from(["", "a", "A", "a.1", "a.2", "a.1.1", ".1", "a.01"]), max_size=12
)


@given(st.lists(HEADER_STRATEGY, min_size=30, max_size=30))
def test_python_and_spark_header_names_match_and_are_unique(spark, examples):
    cells, expected = [], []
    for key, header in enumerate(examples):
        names = headers.deduplicate_names(header)
        assert len(set(names)) == len(header)
        cells += [(key, text, index) for index, text in enumerate(header)]
        expected += [
            (key, text, index, names[index]) for index, text in enumerate(header)
        ]
    df = frame(spark, "key int, header_text string, col_index int", cells)
    assert_same_rows(headers.assign_column_names(df, "key").collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    labels = [(0, "hot"), (0, "twice"), (None, "null"), (7, "plain"), (99, "unused")]
    lookup_df = frame(spark, "key bigint, label string", labels)
    assert len(skew.hot_key_hashes(skewed, ["key"])) == 2
    salted_df = joins.skew_join(skewed, lookup_df, ["key"], how, salt_from=skewed)
    assert tuples(salted_df) == tuples(skewed.join(lookup_df, "key", how))


def test_joins_reject_mismatched_key_types_and_unsupported_join_types(spark, skewed):
    with pytest.raises(TypeError, match="bigint on one side and int"):
        joins.enrich_left(skewed, frame(spark, "key int", [(1,)]), ["key"])
    with pytest.raises(ValueError, match="full"):
        joins.skew_join(skewed, skewed.select("key"), ["key"], "full")


def test_existing_and_new_row_filters_are_complementary(spark, skewed):
    target_df = frame(spark, "key bigint", [(0,), (0,), (None,), (5,)])
    existing_df = joins.filter_existing_rows(skewed, target_df, ["key"])
    assert {row.key for row in existing_df.collect()} == {0, 5}
    assert tuples(
        existing_df.union(joins.filter_new_rows(skewed, target_df, ["key"]))
    ) == tuples(skewed)


def test_enrich_replace_preserves_column_order(spark):
    df = frame(spark, "branch string, key int, n int", [("old", 1, 1), ("old", 2, 2)])
    lookup_df = frame(spark, "key int, branch string", [(1, "new")])
    assert tuples(joins.enrich_replace(df, lookup_df, ["key"])) == [
        (None, 2, 2),
        ("new", 1, 1),
    ]


def test_latest_per_group_keeps_ties_and_duplicates(skewed):
    df = skewed.select("key", "value")
    latest = dict(sorted(row for row in df.collect() if row.key is not None))
    expected = [row for row in df.collect() if latest.get(row.key) == row.value]
    assert_same_rows(joins.latest_per_group(df, ["key"], "value").collect(), expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbering_and_deduplication_are_independent_of_partitioning(
    skewed, partitions
):
    df = skewed.repartition(partitions)
    order_by = [F.desc("value"), "n"]
    sorted_rows = sorted(skewed.collect(), key=lambda row: (-row.value, row.n))
    numbered_df = ordering.assign_row_positions(df, order_by, start=2**40)
    assert_same_rows(
        numbered_df.collect(), [(*row, n) for n, row in enumerate(sorted_rows, 2**40)]
    )
    first_by_key = {row.key: row for row in reversed(sorted_rows)}
    assert_same_rows(
        dedupe_by_key(df, ["key"], order_by).collect(), first_by_key.values()
    )


def test_keys_sort_lexicographically(spark):
    df = frame(spark, "key int", [(9,), (None,), (10,), (100,), (9,)])
    assert [row.key for row in ordering.sort_by_key(df, "key").collect()] == [
        10,
        100,
        9,
        9,
        None,
    ]


def test_running_totals_match_window_aggregates(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.max("value").over(window),
    )
    value = F.col("value")
    totals_df = ordering.add_running_totals(
        skewed, "key", ["n"], {"sum": value}, {"max": value}
    )
    assert tuples(totals_df) == tuples(expected_df)


@pytest.mark.parametrize("listed_keys", [1, 500])
def test_row_number_per_group_is_independent_of_hot_key_limit(
    skewed, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
    regular_df, hot_df = skew.split_hot_groups(skewed, "key")
    assert (regular_df.count(), hot_df.count()) == (
        (0, 300) if listed_keys == 1 else (150, 150)
    )
    expected_df = skewed.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy("n"))
    )
    assert tuples(
        ordering.add_row_number_per_group(skewed, "key", ["n"], "no")
    ) == tuples(expected_df)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randrange(-(2**31), 2**31) for _ in range(101)],
        "block edges": [
            rng.randrange(-2, 3) * 2**16 + rng.randrange(-2, 2) for _ in range(90)
        ],
        "pair": [1, 2],
        "single": [5],
    }
    counts = Counter(
        (key, value) for key, values in groups.items() for value in [*values, None]
    )
    counts["no values", None] = 3
    histogram_df = frame(
        spark, "key string, v int, n bigint", [(*k, n) for k, n in counts.items()]
    )
    quantiles = {"lowest": 0, "median": 0.5, "p90": 0.9, "highest": 1}
    assert_same_rows(
        exact_quantiles(histogram_df, ["key"], "v", "n", quantiles).collect(),
        [
            (key, *np.quantile(v, list(quantiles.values())).tolist())
            for key, v in groups.items()
        ],
    )


def test_ties_get_equal_ranks_and_leave_gaps(spark):
    shares = [1.0, 0.5, 0.5, 0.5 + 1e-9, 0.0, 0.0, None]
    df = frame(spark, "n int, share double", enumerate(shares))
    ranked_df = ordering.rank_descending(df, F.col("share"), key="n", name="r")
    assert [row.r for row in ranked_df.orderBy("n").collect()] == [
        1,
        3,
        3,
        2,
        5,
        5,
        None,
    ]


def test_connected_components_converge_quickly_on_long_chains_and_hubs(
    spark, monkeypatch
):
    iterations = []
    small_star = components._small_star
    monkeypatch.setattr(
        components, "_small_star", lambda e: iterations.append(1) or small_star(e)
    )
    shuffled = random.Random(0).sample(range(1_000, 1_500), 500)
    edges = [
        *pairwise(range(-5, 500)),
        *pairwise(shuffled),
        *((2_999, leaf) for leaf in range(2_000, 2_500)),
        *[(3_001, 3_000), (3_000, 3_001), (4_000, 4_000), (4_001, None)],
    ]
    clusters = [
        range(-5, 500),
        range(1_000, 1_500),
        [*range(2_000, 2_500), 2_999],
        [3_000, 3_001],
    ]
    result_df = components.connected_components(
        frame(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert tuples(result_df) == [
        (node, nodes[0]) for nodes in clusters for node in nodes[1:]
    ]
    assert len(iterations) <= 12


def test_one_edit_neighbours_match_brute_force(spark):
    def is_within_one_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    alphabet = "1:\N{SLIGHTLY SMILING FACE}"
    words = [
        "".join(chars)
        for size in range(1, 6)
        for chars in product(alphabet, repeat=size)
    ]
    words = random.Random(0).sample(words, 120)
    ranked_df = frame(spark, "rank int, word string", enumerate(words))
    expected = [
        (
            rank,
            next(n for n, other in enumerate(words) if is_within_one_edit(word, other)),
        )
        for rank, word in enumerate(words)
    ]
    assert tuples(best_within_one_edit(ranked_df, "word", "rank")) == expected


TARGET_SCHEMA = "row_pos bigint, `own.note` string, key string, day int, cell string"
SOURCE_SCHEMA = "cell string, key string, day int, extra string"


def test_windowed_upsert(spark):
    target = [
        (2, "keep", "twice", 1, "old"),
        (3, "", "twice", 1, "new"),
        (5, "keep", "blanked", 1, "old"),
        (6, "keep", "9", -1, "too old"),
        (7, "keep", "10", None, "bad date"),
        (9, "keep", "only here", 1, "old"),
    ]
    source = [("new", key, 1, "x") for key in ("twice", "9", "10")] + [
        ("", "blanked", 2, "x")
    ]
    merged_df = upsert.upsert_windowed(
        frame(spark, TARGET_SCHEMA, target),
        frame(spark, SOURCE_SCHEMA, source),
        "key",
        F.col("day") > 0,
    )
    assert tuples(merged_df) == [
        (2, "keep", "twice", 1, "new", "updated"),
        (3, "", "twice", 1, "new", "unchanged"),
        (5, "keep", "blanked", 2, "", "updated"),
        (6, "keep", "9", -1, "too old", "kept"),
        (7, "keep", "10", None, "bad date", "kept"),
        (9, "keep", "only here", 1, "old", "kept"),
        (10, "", "10", 1, "new", "appended"),
        (11, "", "9", 1, "new", "appended"),
    ]


KEY_STRATEGY = st.sampled_from(["", " ", "1", "01", "a"])


@given(
    stored=st.lists(st.tuples(KEY_STRATEGY, st.sampled_from([None, -1, 1]))),
    fresh=st.sets(KEY_STRATEGY),
)
def test_upsert_is_idempotent(spark, stored, fresh):
    rows = [
        (position, "note", *row, "old") for position, row in enumerate(stored, start=2)
    ]
    source_df = frame(
        spark, SOURCE_SCHEMA, [("new", key, 1, "x") for key in sorted(fresh)]
    )

    def run_upsert(target_df):
        return upsert.upsert_windowed(
            target_df, source_df, "key", F.col("day") > 0
        ).drop(upsert.ACTION_COL)

    merged_df = run_upsert(frame(spark, TARGET_SCHEMA, rows))
    result = tuples(merged_df)
    assert [row[0] for row in result] == list(range(2, len(result) + 2))
    assert [row[:3] for row in result[: len(rows)]] == [row[:3] for row in rows]
    assert tuples(run_upsert(merged_df)) == result
