"""Tests that tiled top-k search matches brute-force search."""

from __future__ import annotations

import math
import random
from operator import mul

import pytest
from pyspark.sql import functions as F

from pledgeline.llm.search import quantize, top_k_search
from tests.support import frame, tuples

INTEGER_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, v)), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("tiling", [{}, {"part_values": 60, "fan_in": 3}])
def test_results_with_ties_are_independent_of_tiling(spark, tiling):
    rng = random.Random(0)
    vectors = (
        rng.choices(range(-2, 3), k=rng.choice([0, 3, 4, 4])) for _ in range(200)
    )
    rows = [
        (n - 20, [2, 2, 2, 2] if n % 3 == 0 else vector)
        for n, vector in enumerate(vectors)
    ]
    candidates_df = frame(
        spark, INTEGER_EMBEDDING_SCHEMA, rows + rows[:9] + [(None, [9]), (999, None)]
    )
    queries_df = candidates_df.filter("vec_id % 7 = 0").withColumn(
        "shard", F.lit("own")
    )
    expected = brute_force_top_k([row for row in rows if row[0] % 7 == 0], rows, 5)
    assert tuples(top_k_search(queries_df, candidates_df, 5, **tiling)) == expected


def test_scores_beyond_double_precision_are_exact_up_to_max_bigint(spark):
    query_df = frame(spark, INTEGER_EMBEDDING_SCHEMA, [(0, [2**31, 1])])
    candidates_df = frame(
        spark,
        INTEGER_EMBEDDING_SCHEMA,
        [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0])],
    )
    assert tuples(top_k_search(query_df, candidates_df)) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**61 + 1),
        (0, 3, 1, 2**61),
    ]


def test_excludes_vectors_with_null_or_non_finite_components(spark):
    vectors = [
        [0.5, -0.25],
        [-0.125, 2.0],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = frame(spark, "vec_id bigint, embedding array<float>", enumerate(vectors))
    quantized_df = df.select("vec_id", quantize("embedding", 4).alias("steps")).dropna()
    assert tuples(quantized_df) == [(0, (2, -1)), (1, (-1, 8))]
    assert tuples(top_k_search(df, df)) == [(0, 1, 1, -0.5625), (1, 1, 0, -0.5625)]
    with_self_matches_df = top_k_search(df, df, 1, exclude_own=False)
    assert tuples(with_self_matches_df.select("query_id", "vec_id")) == [(0, 0), (1, 1)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = frame(spark, INTEGER_EMBEDDING_SCHEMA, [])
    single_row_df = frame(spark, INTEGER_EMBEDDING_SCHEMA, [(1, [1])])
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_search(*inputs).collect() == []
