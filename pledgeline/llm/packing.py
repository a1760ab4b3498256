"""Length-bucketed training batches that minimise padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.columns import ColumnOrName, column
from pledgeline.llm.frames import literal_array_element, add_row_number_per_part
from pledgeline.scratch import materialize


def optimal_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``buckets`` buckets that minimise padding.

    ``histogram`` maps each length to its sequence count, and every sequence is padded to its
    bucket's upper bound. In the dynamic programming table, ``cost[b, j]`` is the minimum number of
    tokens, including padding, needed to cover the ``j`` shortest lengths with ``b`` buckets. Ties
    are broken in favour of lower bounds.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, bound in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + bound * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        backpointers[1:, end] = split_costs.argmin(axis=1)
        cost[1:, end] = split_costs[np.arange(buckets), backpointers[1:, end]]
    bounds, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return bounds[::-1]


def _split_into_sequences(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    """Split each document into consecutive sequences of at most ``max_length`` tokens."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("doc_tokens") - 1, F.lit(0)), F.lit(max_length)
    )
    sequences = doc_lengths.select(
        "*", F.posexplode(starts).alias("piece", "first_token")
    )
    length = F.least(F.col("doc_tokens") - F.col("first_token"), F.lit(max_length))
    return sequences.select("doc_id", "piece", "first_token", length.alias("n_tokens"))


def pack_into_batches(
    docs: DataFrame,
    token_count: ColumnOrName,
    buckets: int = 16,
    max_length: int = 4_096,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign every sequence of every document to a bucket, a batch and a slot in that batch.

    ``token_count`` is the document length. Documents longer than ``max_length`` are split into
    several sequences (``piece``, ``first_token``, ``n_tokens``), so no tokens are lost and the
    length histogram, the only data collected to the driver, has at most ``max_length + 1`` entries.
    A batch holds as many sequences from one bucket as fit in ``token_budget`` at their
    ``padded_length``; only a bucket's last batch may hold fewer. Batches are numbered from 0 and
    filled in a deterministic pseudo-random order based on ``doc_id``.

    A null, negative or zero length produces one empty sequence. Null ids and duplicate rows are
    packed like any other row, other columns are ignored, and empty input produces empty output.
    """
    if buckets < 1 or not 0 < max_length <= token_budget:
        raise ValueError(
            "Packing needs a bucket, and a token budget of at least max_length"
        )
    length = F.greatest(column(token_count).cast("bigint"), F.lit(0))
    doc_lengths = materialize(
        docs.select("doc_id", length.alias("doc_tokens")), "lengths"
    )
    sequences = _split_into_sequences(doc_lengths, max_length)
    histogram = dict(sequences.groupBy("n_tokens").count().collect()) or {0: 0}

    bounds = np.array(optimal_boundaries(histogram, buckets))
    bucket_sizes = np.zeros_like(bounds)
    np.add.at(
        bucket_sizes, np.searchsorted(bounds, list(histogram)), list(histogram.values())
    )
    batch_sizes = token_budget // np.maximum(bounds, 1)
    batch_offsets = np.cumsum([0, *-(-bucket_sizes // batch_sizes)])

    bucketed = sequences.withColumn(
        "bucket",
        F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens"))),
    )
    order_by = [F.xxhash64("doc_id", "piece"), "doc_id", "piece", "n_tokens"]
    bucket = F.col("bucket")
    row_number = F.col("place")
    batch_size = literal_array_element(batch_sizes, bucket)
    return add_row_number_per_part(
        bucketed, "bucket", bucket_sizes, order_by, "place"
    ).select(
        *bucketed.columns,
        literal_array_element(bounds, bucket).alias("padded_length"),
        (
            literal_array_element(batch_offsets, bucket)
            + F.floor(row_number / batch_size)
        ).alias("batch_id"),
        (row_number % batch_size).alias("slot"),
    )
