"""Exact, tiled top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is
scored in one task by matrix multiplication, emitting only the top ``k`` hits per query. A tree
reduction then merges the per-shard results. Neither side is broadcast, so both may be of any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pledgeline.functions.columns import ColumnOrName, column
from pledgeline.scratch import materialize

_MAX_SCORES_PER_TILE = 2_000_000
_MAX_SCORE = 2**63 - 1


def is_finite_vector(vector: ColumnOrName) -> Column:
    """Return whether all components are non-null and finite, or null for a null vector."""
    return F.forall(
        column(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    quantized = F.transform(column(vector), lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite_vector(vector), quantized)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices in index order. Ties go to the lower index."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    selected = scores >= cutoff
    tie_rows = np.flatnonzero(np.count_nonzero(selected, axis=1) > k)
    above = scores[tie_rows] > cutoff[tie_rows]
    tied = scores[tie_rows] == cutoff[tie_rows]
    remaining = k - above.sum(axis=1, keepdims=True)
    selected[tie_rows] = above | (
        tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining)
    )
    return np.flatnonzero(selected).reshape(len(scores), k) % scores.shape[1]


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding the shorter ones."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_score_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return float64, or ``object`` if integer inner products could lose precision in float64."""
    if queries.dtype.kind == "f":
        return np.float64
    max_abs = (
        max(int(m.max(initial=0)), -int(m.min(initial=0)))
        for m in (queries, candidates)
    )
    return np.float64 if math.prod(max_abs) * queries.shape[1] < 2**53 else object


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Array:
    """Return the top ``k`` candidates for each query in the block as (negated score, id)."""
    shard = shard.sort_by("vec_id")
    queries = _to_padded_matrix(block["vector"])
    candidates = _to_padded_matrix(shard["vector"])
    dim = min(queries.shape[1], candidates.shape[1])
    score_dtype = queries.dtype
    compute_dtype = _select_score_dtype(queries, candidates)
    transposed = candidates[:, :dim].astype(compute_dtype).T
    step = max(_MAX_SCORES_PER_TILE // len(shard), 1)
    indices, scores = [], []
    for start in range(0, len(block), step):
        products = (
            queries[start : start + step, :dim].astype(compute_dtype) @ transposed
        )
        if compute_dtype is object:
            products = products.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        indices.append(top_k_indices(products, k))
        scores.append(
            np.take_along_axis(products, indices[-1], axis=1).astype(score_dtype)
        )
    top_indices = np.concatenate(indices)
    hits = pa.StructArray.from_arrays(
        [
            -np.concatenate(scores).ravel(),
            shard["vec_id"].to_numpy()[top_indices.ravel()],
        ],
        ["negated", "vec_id"],
    )
    return pa.ListArray.from_arrays(
        np.arange(len(block) + 1) * top_indices.shape[1], hits
    )


def _prepare_vectors(df: DataFrame, vector_col: str, element_type: str) -> DataFrame:
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & is_finite_vector(vector_col)
    ).select(
        F.col("vec_id").cast("bigint"),
        column(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    return materialize(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _partition_and_replicate(
    df: DataFrame, part_col: str, num_parts: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Hash-partition rows by ``vec_id`` and replicate them for each partition of the other side."""
    return df.withColumn(
        part_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_parts)).cast("int")
    ).withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    vector_col: str = "embedding",
    exclude_own: bool = True,
    part_values: int = 4_000_000,
    fan_in: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` column. Ties go to the smaller id, and ``exclude_own`` drops
    self-matches. Integer vectors produce exact ``bigint`` scores, clamped to that type's range;
    other vectors produce doubles. Each block or shard holds up to roughly ``part_values`` vector
    components.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short and
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("A search needs k of at least 1 and a fan-in of at least 2")
    input_types = (
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    )
    element_type = (
        "bigint" if all(isinstance(t, IntegralType) for t in input_types) else "double"
    )
    queries, candidates = _prepare_vectors(
        queries, vector_col, element_type
    ), _prepare_vectors(candidates, vector_col, element_type)
    num_blocks, num_shards = (
        math.ceil((df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1) / part_values)
        for df in (queries, candidates)
    )
    num_shards = max(
        num_shards,
        math.ceil(queries.sparkSession.sparkContext.defaultParallelism / num_blocks),
    )
    # Fetch one extra hit to make up for the self-match, which is filtered out at the end.
    fetch_k = k + exclude_own

    def search_cogroup(key, block, shard):
        if not len(block) or not len(shard):
            return pa.table({})
        hits = _search_tile(block, shard, fetch_k)
        shard_ids = pa.repeat(key[1], len(block))
        return pa.table({"query_id": block["vec_id"], "shard": shard_ids, "hits": hits})

    hit_type = f"struct<negated: {element_type}, vec_id: bigint>"
    hits_df = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            search_cogroup, f"query_id bigint, shard int, hits array<{hit_type}>"
        )
    )
    merged_hits = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))), 1, fetch_k
    ).alias("hits")
    while num_shards > 1:
        parent_shard = F.floor(F.col("shard") / fan_in).alias("shard")
        hits_df = hits_df.groupBy("query_id", parent_shard).agg(merged_hits)
        num_shards = math.ceil(num_shards / fan_in)

    hits = F.sort_array("hits")
    if exclude_own:
        hits = F.filter(hits, lambda hit: hit.vec_id != F.col("query_id"))
    return hits_df.select(
        "query_id", F.posexplode(F.slice(hits, 1, k)).alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (-F.col("hit.negated")).alias("score"),
    )
