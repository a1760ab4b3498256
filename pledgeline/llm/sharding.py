"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows are assigned to the least-loaded shard in descending order of size. Groups of equal
size are interchangeable, so the scheduler only needs a histogram of group sizes. The groups
themselves stay in Spark, where they are numbered within each size and joined to the per-shard
quotas. The resulting loads are identical to those from scheduling one group at a time.

Distinct sizes sum to at most the table size, so a table of T bytes has at most sqrt(2 T) of them,
regardless of its row count.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.columns import or_blank
from pledgeline.llm.frames import add_row_number_per_part
from pledgeline.operators.joins import skew_join
from pledgeline.operators.ordering import add_row_number_per_group
from pledgeline.scratch import materialize

# The plan is materialized in batches of this many quotas, so it is never fully held in memory.
_QUOTAS_PER_PART = 1_000_000


def compute_shard_quotas(
    histogram: Iterable[tuple[int, int]], shards: int
) -> Iterator[list[int]]:
    """Yield the number of groups assigned to each shard for every (size, count) histogram entry.

    Entries must be sorted by descending size. Ties in load go to the lower shard number.
    """
    heap = [(0, shard) for shard in range(shards)]
    for size, count in histogram:
        quotas = [0] * shards
        if count > shards:
            # Water-filling: bulk-assign up to the load the shards would reach if groups could split.
            prefix_sums = accumulate(sorted(load for load, _ in heap))
            target_load = min(
                (size * count + total) // n for n, total in enumerate(prefix_sums, 1)
            )
            for load, shard in heap:
                quotas[shard] = max(target_load - load, 0) // size
            heap = sorted((load + quotas[shard] * size, shard) for load, shard in heap)
        for _ in range(count - sum(quotas)):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            quotas[shard] += 1
        yield quotas


def _build_shard_plan(groups: DataFrame, shards: int) -> DataFrame:
    """Return cumulative quotas per ``weight``: the 1-based number of each shard's last group."""
    histogram = (
        groups.groupBy("weight").count().toArrow().sort_by([("weight", "descending")])
    )
    weights, counts = (values.to_numpy() for values in histogram.columns)
    quotas = compute_shard_quotas(zip(map(int, weights), map(int, counts)), shards)
    parts = []
    for batch in np.array_split(weights, len(weights) * shards // _QUOTAS_PER_PART + 1):
        bounds = [
            list(accumulate(shard_quotas))
            for shard_quotas in islice(quotas, len(batch))
        ]
        table = pa.table(
            {"weight": batch, "last_places": pa.array(bounds, pa.list_(pa.int64()))}
        )
        parts.append(materialize(groups.sparkSession.createDataFrame(table), "quotas"))
    return reduce(DataFrame.union, parts)


def assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Add a ``shard`` column to ``groups``.

    The input must be materialized, with distinct ``group`` keys and a positive ``weight``.
    """
    numbered = add_row_number_per_group(groups, "weight", ["group"], "place")
    shard = F.size(F.filter("last_places", lambda bound: bound < F.col("place")))
    joined = skew_join(
        numbered, _build_shard_plan(groups, shards), ["weight"], salt_from=groups
    )
    return joined.select(*groups.columns, shard.alias("shard"))


def assign_shards(
    docs: DataFrame, shards: int, group_by: str = "text", row_overhead: int = 8
) -> DataFrame:
    """Assign each document to one of ``shards`` shards, co-locating equal ``group_by`` values.

    Returns ``doc_id``, ``size`` (the text's UTF-8 bytes plus ``row_overhead``), ``text_crc32`` for
    validating a written shard, ``shard``, and ``slot``, the 0-based position in the shard ordered
    by ``doc_id``. Null texts and group keys are treated as empty strings. Null ids and duplicate
    rows each get their own slot. A group larger than the average shard is not split and gets a
    dedicated shard. Other columns are ignored, and empty input produces an empty result.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError(
            "Both the number of shards and the overhead of a row must be positive"
        )
    text_bytes = or_blank("text").cast("binary")
    doc_sizes = docs.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + row_overhead).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.md5(or_blank(docs[group_by].cast("string")))).alias("group"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    groups = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("weight"), F.count("*").alias("rows")
    )
    assignments = materialize(
        assign_groups_to_shards(materialize(groups, "groups"), shards), "schedule"
    )
    rows_per_shard = dict(assignments.groupBy("shard").sum("rows").collect())
    sharded = skew_join(
        doc_sizes, assignments.select("group", "shard"), ["group"], salt_from=doc_sizes
    )
    return add_row_number_per_part(
        materialize(sharded.drop("group"), "placed"),
        "shard",
        [rows_per_shard.get(shard, 0) for shard in range(shards)],
        ["doc_id", "text_crc32"],
        "slot",
    )
