"""Helpers for running NumPy code inside Spark tasks on size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.columns import ColumnOrName, or_blank

CHUNK_BYTES = 500_000
# Added to each row's text size, so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 500
_VALUES_PER_SLICE = 8_192
_REDUCE_FAN_IN = 512


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds ``limit`` by at most the last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def iter_text_chunks(arrays: Iterable[pa.Array]) -> Iterator[list[str]]:
    """Yield the texts in order, in chunks of about ``CHUNK_BYTES``. Texts are never split."""
    for array in arrays:
        encoded = array.cast(pa.large_binary())
        sizes = pc.binary_length(encoded).to_numpy() + _ROW_OVERHEAD_BYTES
        for chunk_slice in bounded_slices(sizes, CHUNK_BYTES):
            yield [
                text.decode(errors="replace")
                for text in encoded[chunk_slice].to_pylist()
            ]


def map_texts(
    func: Callable[[Iterator[list[str]]], Iterator[pa.Array]],
    text_col: ColumnOrName,
    return_type: str,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, treating nulls as empty strings.

    ``func`` must yield one array per chunk, with one value per text.
    """

    def apply_to_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(iter_text_chunks(arrays))

    # The UDF is deterministic; the flag only stops the optimizer from evaluating it twice.
    return F.arrow_udf(apply_to_chunks, return_type).asNondeterministic()(
        or_blank(text_col)
    )


def _to_record_batches(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for start, values in totals.items():
        yield pa.record_batch({"start": [start], "values": [values.tobytes()]})


def sum_over_texts(
    df: DataFrame,
    text_col: ColumnOrName,
    add_chunk: Callable[[list[str], np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate all texts into an array of fixed ``shape``, updated in place by ``add_chunk``.

    Each task computes a partial sum over its chunks. The partial sums are sliced and merged in a
    two-level tree reduction, so the driver collects a single array regardless of the task count.
    """

    def sum_partition(batches):
        total = np.zeros(shape, dtype)
        for texts in iter_text_chunks(batch.column(0) for batch in batches):
            add_chunk(texts, total)
        flat = total.ravel()
        parts = {
            i: flat[i : i + _VALUES_PER_SLICE]
            for i in range(0, flat.size, _VALUES_PER_SLICE)
        }
        return _to_record_batches(
            {start: values for start, values in parts.items() if values.any()}
        )

    def merge_partial_sums(batches):
        totals = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        return _to_record_batches(totals)

    schema = "start bigint, values binary"
    slices_df = (
        df.select(or_blank(text_col).alias("text"))
        .mapInArrow(sum_partition, schema)
        .withColumn("branch", F.floor(F.spark_partition_id() / _REDUCE_FAN_IN))
        .repartition("start", "branch")
        .mapInArrow(merge_partial_sums, schema)
        .repartition("start")
        .mapInArrow(merge_partial_sums, schema)
    )
    result = np.zeros(shape, dtype)
    for start, values in slices_df.collect():
        result.ravel()[start : start + _VALUES_PER_SLICE] = np.frombuffer(values, dtype)
    return result
