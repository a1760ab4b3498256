"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.columns import ColumnOrName
from pledgeline.operators.joins import skew_join
from pledgeline.operators.ordering import assign_row_positions

# Session config: maximum row count for broadcasting a narrow table (a few numbers per row).
BROADCAST_ROWS_SETTING = "spark.pledgeline.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def _fits_broadcast_limit(lookup: DataFrame, row_count: int) -> bool:
    max_rows = lookup.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return row_count <= int(max_rows)


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the broadcast limit.

    This avoids shuffling the texts it is joined to. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(lookup) if _fits_broadcast_limit(lookup, row_count) else lookup


def join_hot_keys(
    df: DataFrame, lookup: DataFrame, key: str, lookup_rows: int, how: str = "inner"
) -> DataFrame:
    """Join a narrow table of hot keys, using a broadcast join if it fits, else a salted join."""
    if _fits_broadcast_limit(lookup, lookup_rows):
        return df.join(F.broadcast(lookup), key, how)
    return skew_join(df, lookup, [key], how, salt_from=df)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def literal_array_element(values: Sequence[int] | np.ndarray, index: Column) -> Column:
    """Return the element at zero-based ``index`` of a small literal array of ``values``."""
    return F.get(F.lit(np.asarray(values, dtype=np.int64)), index)


def add_row_number_per_part(
    df: DataFrame,
    group_col: str,
    group_sizes: Sequence[int],
    order_by: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Add a zero-based row number within each group, given the sizes of groups 0, 1, 2 and so on.

    All rows are numbered in one range-partitioned sort, so a group can span any number of tasks.
    """
    numbered = assign_row_positions(df, [group_col, *order_by], 0, name)
    return numbered.withColumn(
        name,
        F.col(name)
        - literal_array_element(np.cumsum([0, *group_sizes]), F.col(group_col)),
    )
