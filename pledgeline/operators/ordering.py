"""Row numbering and running totals that avoid sending a whole table or hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgeline.functions.columns import ColumnOrName, column, null_to_zero
from pledgeline.operators.joins import join_aggregate
from pledgeline.operators.skew import split_hot_groups
from pledgeline.scratch import materialize

_SLICE_COL = "_slice"
_INDEX_COL = "_index"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort by ``key`` as a string, in code point order: ``'10'`` comes before ``'9'``.

    Ties are broken in an arbitrary but deterministic order, which lets a hot key span multiple
    partitions.
    """
    tie_breaker = F.xxhash64(*map(column, df.columns))
    return df.orderBy(column(key).cast("string").asc_nulls_last(), tie_breaker)


def assign_row_positions(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    start: int = 2,
    name: str = "row_pos",
) -> DataFrame:
    """Assign consecutive row numbers from ``start``. ``order_by`` should not produce ties.

    Rows are range partitioned, and each partition is numbered independently. The partitions are
    materialized before they are counted, so a task retry cannot change a row's number. Only one
    count per partition is collected to the driver, to compute the partition offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _SLICE_COL: F.spark_partition_id(),
                _INDEX_COL: F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
            }
        ),
        "numbered",
    )
    row_counts = dict(partitioned_df.groupBy(_SLICE_COL).count().collect())
    offsets = np.cumsum(
        [start, *(row_counts.get(n, 0) for n in range(max(row_counts, default=0)))]
    )
    position = F.lit(offsets.astype(np.int64))[F.col(_SLICE_COL)] + F.col(_INDEX_COL)
    return partitioned_df.withColumn(name, position).drop(_SLICE_COL, _INDEX_COL)


def rank_descending(df: DataFrame, value: Column, key: str, name: str) -> DataFrame:
    """Rank rows from 1 by descending ``value``. Ties share a rank and leave gaps; nulls are unranked.

    The unique ``key`` is used only to distribute ties across tasks.
    """
    order_by = [F.desc_nulls_last("_value"), key]
    numbered_df = assign_row_positions(
        df.withColumn("_value", value), order_by, 1, "_place"
    )
    ranked_df = join_aggregate(
        numbered_df, numbered_df, ["_value"], [F.min("_place").alias(name)], numbered_df
    )
    return ranked_df.drop("_value", "_place")


def add_running_totals(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    sums: dict[str, Column],
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, excluding the current row, for groups of any size.

    Rows are range partitioned regardless of group boundaries, and the window is evaluated within
    each partition. A group that continues from earlier partitions is then combined with its
    carry-over totals. At most one group crosses each partition boundary, so there are fewer
    carry-over rows than partitions and they are safe to broadcast. ``order_by`` should not produce
    ties within a key.
    """
    maxima = maxima or {}
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    partitioned_df = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            _SLICE_COL, F.spark_partition_id()
        ),
        "sliced",
    ).withColumns({**sums, **maxima})

    key_window = Window.partitionBy(key).orderBy(_SLICE_COL)
    prior_partitions = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = (
        partitioned_df.groupBy(key, _SLICE_COL)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .select(
            F.struct(
                key,
                _SLICE_COL,
                *(
                    agg_fn(name).over(prior_partitions).alias(name)
                    for name, agg_fn in agg_fns.items()
                ),
            ).alias("_carried"),
            F.row_number().over(key_window).alias("_part"),
        )
        .filter(F.col("_part") > 1)
        .select("_carried")
    )

    local_window = Window.partitionBy(key, _SLICE_COL).orderBy(*order_by)
    prior_rows = local_window.rowsBetween(Window.unboundedPreceding, -1)
    local_df = partitioned_df.withColumns(
        {name: agg_fn(name).over(prior_rows) for name, agg_fn in agg_fns.items()}
    )
    carry = F.col("_carried")
    join_condition = (carry[_SLICE_COL] == F.col(_SLICE_COL)) & carry[key].eqNullSafe(
        F.col(key)
    )
    return (
        local_df.join(F.broadcast(carry_df), join_condition, "left")
        .withColumns(
            {name: null_to_zero(name) + null_to_zero(carry[name]) for name in sums}
        )
        .withColumns({name: F.greatest(name, carry[name]) for name in maxima})
        .drop("_carried", _SLICE_COL)
    )


def add_row_number_per_group(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number the rows of each key from 1, using a plain window or, for hot keys, range partitions."""
    regular_df, hot_df = split_hot_groups(df, key)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    numbered_df = regular_df.withColumn(name, row_number.cast("bigint"))
    if hot_df is None:
        return numbered_df
    hot_counts_df = add_running_totals(hot_df, key, order_by, sums={name: F.lit(1)})
    return numbered_df.unionByName(hot_counts_df.withColumn(name, column(name) + 1))
