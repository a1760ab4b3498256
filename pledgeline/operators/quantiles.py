"""Exact quantiles from histograms, for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module
starts from value counts instead and computes cumulative counts at two levels: within blocks of
adjacent values, and across block totals. No window holds the values of more than one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgeline.functions.columns import null_to_zero

# Integers that differ only in their low bits form a block of at most 65,536 distinct values.
_BLOCK_BITS = 16


def _add_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``_below`` (rows with a smaller value) and ``_size`` (group size) to each non-null value."""
    blocked_df = histogram_df.withColumn(
        "_block", F.shiftright(value_col, _BLOCK_BITS)
    ).dropna(subset=value_col)
    block_keys = [*keys, "_block"]

    def count_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return null_to_zero(
            F.sum(count_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    block_offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum(count_col).alias(count_col))
        .select(
            *block_keys,
            count_preceding(keys, "_block").alias("_block_start"),
            F.sum(count_col).over(Window.partitionBy(*keys)).alias("_size"),
        )
    )
    return blocked_df.join(block_offsets_df, block_keys).withColumn(
        "_below", F.col("_block_start") + count_preceding(block_keys, value_col)
    )


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles of an integer column per non-null key, one column per probability.

    ``histogram_df`` has one row per key and value, with the value's frequency in ``count_col``. It
    is read twice. Each quantile is linearly interpolated at position ``p * (n - 1)`` of the sorted
    non-null values. Keys with no non-null values are omitted.
    """
    count_below = F.col("_below")

    def get_value_at(position: Column) -> Column:
        in_range = (count_below <= position) & (
            position < count_below + F.col(count_col)
        )
        return F.max(F.when(in_range, F.col(value_col))).cast("double")

    def compute_quantile(probability: float) -> Column:
        position = (F.col("_size") - 1) * float(probability)
        low = get_value_at(F.floor(position))
        high = get_value_at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    return (
        _add_cumulative_counts(histogram_df, keys, value_col, count_col)
        .groupBy(*keys)
        .agg(*(compute_quantile(p).alias(name) for name, p in probabilities.items()))
    )
