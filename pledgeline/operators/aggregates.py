"""Aggregation and deduplication. Every operator reduces hot keys map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgeline.functions.columns import ColumnOrName, column


def count_having(
    df: DataFrame, keys: Sequence[str], more_than: int = 0, name: str = "row_count"
) -> DataFrame:
    """Count rows per key, keeping only keys whose count exceeds ``more_than``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias(name)).filter(column(name) > more_than)
    )


def max_per_group(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the maximum of column ``name`` per key, preserving the column name."""
    return df.groupBy(*keys).agg(F.max(name).alias(name))


def sum_with_default(
    df: DataFrame, keys: Sequence[str], name: str, default: int
) -> DataFrame:
    """Sum column ``name`` per key, falling back to ``default`` when all values are null."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(name), F.lit(default)).alias(name))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the key columns."""
    return df.select(*map(column, keys)).distinct()


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in column ``name``.

    Spark plans a bounded ``row_number`` as a window group limit on both sides of the shuffle. Each
    map task emits at most ``limit`` rows per key, so a hot key cannot overload a single task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*order_by)
    )
    return df.withColumn(name, row_number).filter(column(name) <= limit)


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. The result is deterministic if ``order_by`` breaks all ties."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")
