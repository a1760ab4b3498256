"""Skew-tolerant equi-joins.

No join in this module uses a broadcast hint. Spark broadcasts a side whose estimated or measured
size is below the session threshold. Larger joins are shuffled, and skew is handled in two ways:

* Keys that are hot in ``salt_from``, the materialized table that the left side derives from, are
  salted across all partitions. This also catches large numbers of identical rows, which compress
  too well to appear skewed by size, and does not require adaptive query execution (AQE). It costs
  one scan of that table's key columns, which is skipped if either side is small enough to
  broadcast. If no key is hot, a plain join is used, which reuses the partitioning of its inputs.
* AQE splits any partition that is large in bytes, but only if both sides come directly from a
  shuffle and no downstream step relies on the join's partitioning. A lookup that was just
  aggregated by the join key therefore silently disables it. Salted joins, and joins without
  ``salt_from``, have an extra join key column, which forces shuffles that AQE can always split.

The column order of the left side is preserved, and null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.columns import quoted
from pledgeline.operators.aggregates import distinct_keys, max_per_group
from pledgeline.operators.filters import filter_not_null
from pledgeline.operators.skew import hot_key_hashes, is_broadcastable, key_hash

_SALT_COL = "_salt"
_MAX_SALTS = 2_048


def _build_salt_columns(
    df: DataFrame, keys: Sequence[str], hot_hashes: list[int]
) -> tuple[Column, Column]:
    """Return the salt expressions for the left side and the lookup side.

    Rows with a hot key are salted by partition ID, which is stable across task retries, and their
    lookup rows are replicated for every salt. Other rows use their key hash, which does not affect
    matching.
    """
    hashed_key = key_hash(keys)
    if not hot_hashes:
        return hashed_key, hashed_key
    num_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    is_hot = hashed_key.isin(hot_hashes)
    all_salts = F.sequence(F.lit(0), F.lit(num_salts - 1).cast("bigint"))
    return (
        F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(hashed_key),
        F.explode(F.when(is_hot, all_salts).otherwise(F.array(hashed_key))),
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_from: DataFrame | None = None,
    *,
    shuffled: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that can spread hot keys of ``df`` across tasks.

    Join keys must have the same names and types on both sides. With ``shuffled``, neither side is
    broadcast regardless of its estimated size, so ``salt_from`` is always checked for hot keys.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A {how} join cannot be split, as it keeps unmatched lookup rows"
        )
    for key in keys:
        left_type, right_type = (
            side.schema[key].dataType.simpleString() for side in (df, lookup_df)
        )
        if left_type != right_type:
            raise TypeError(
                f"Join key {key} is {left_type} on one side and {right_type} on the other"
            )
    if shuffled:
        lookup_df = lookup_df.hint("merge")
    needs_salt = salt_from is not None and (
        shuffled or not (is_broadcastable(salt_from) or is_broadcastable(lookup_df))
    )
    hot_hashes = hot_key_hashes(salt_from, keys) if needs_salt else []
    if hot_hashes or salt_from is None:
        left_salt, lookup_salt = _build_salt_columns(df, keys, hot_hashes)
        salted_lookup_df = lookup_df.withColumn(_SALT_COL, lookup_salt)
        joined_df = df.withColumn(_SALT_COL, left_salt).join(
            salted_lookup_df, [*keys, _SALT_COL], how
        )
    else:
        joined_df = df.join(lookup_df, list(keys), how)
    lookup_cols = (
        []
        if how in ("semi", "anti")
        else [n for n in lookup_df.columns if n not in keys]
    )
    return joined_df.selectExpr(*map(quoted, [*df.columns, *lookup_cols]))


def enrich_left(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_from: DataFrame | None = None,
    *,
    shuffled: bool = False,
) -> DataFrame:
    """Left join the lookup's non-key columns. Unmatched rows get nulls; multiple matches fan out."""
    return skew_join(df, lookup_df, keys, "left", salt_from, shuffled=shuffled)


def enrich_replace(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_from: DataFrame | None = None,
) -> DataFrame:
    """Like ``enrich_left``, but lookup columns replace same-named columns, preserving column order."""
    lookup_cols = [name for name in lookup_df.columns if name not in keys]
    output_cols = [
        *df.columns,
        *(name for name in lookup_cols if name not in df.columns),
    ]
    enriched_df = enrich_left(df.drop(*lookup_cols), lookup_df, keys, salt_from)
    return enriched_df.selectExpr(*map(quoted, output_cols))


def filter_existing_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    salt_from: DataFrame | None = None,
) -> DataFrame:
    """Return the source rows whose key appears at least once in the target (semi join)."""
    return skew_join(source_df, distinct_keys(target_df, keys), keys, "semi", salt_from)


def filter_new_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    salt_from: DataFrame | None = None,
) -> DataFrame:
    """Return the source rows whose key does not appear in the target (anti join)."""
    return skew_join(source_df, distinct_keys(target_df, keys), keys, "anti", salt_from)


def join_dimensions(fact_df: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Inner join each dimension, in order, from its foreign key to ``id``, dropping orphaned rows.

    ``join_dimensions(orders, branch_id=branches)`` joins ``orders.branch_id`` to ``branches.id``.
    """
    for foreign_key, dim_df in dimensions.items():
        fact_df = skew_join(
            fact_df, dim_df.withColumnRenamed("id", foreign_key), [foreign_key]
        )
    return fact_df


def join_scoped_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], scope: Column
) -> DataFrame:
    """Inner join to the lookup rows that satisfy ``scope``, dropping unmatched rows."""
    return skew_join(df, lookup_df.filter(scope), keys)


def join_aggregate(
    df: DataFrame,
    details_df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_from: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``details_df`` by key, then left join the result. Unmatched rows get nulls."""
    return enrich_left(df, details_df.groupBy(*keys).agg(*aggregates), keys, salt_from)


def latest_per_group(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest ``time_col`` per key, including ties and duplicates.

    Rows with a null key or ``time_col`` are ignored. A rank window would send all ties for a key to
    one task; joining to the maximum keeps them distributed.
    """
    valid_df = filter_not_null(df, [*keys, time_col])
    max_time_df = max_per_group(valid_df, keys, time_col)
    return skew_join(
        valid_df, max_time_df, [*keys, time_col], "semi", salt_from=valid_df
    )


def join_latest_per_group(
    df: DataFrame, details_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each row to its latest detail rows, including ties. Unmatched rows get nulls.

    Here the details are the potentially skewed input, so they go on the left side of the join,
    which can be split. Rows without details are unioned in separately.
    """
    valid_df = filter_not_null(details_df, [*keys, time_col])
    max_time_df = join_aggregate(df, valid_df, keys, [F.max(time_col).alias(time_col)])
    matched_df = skew_join(valid_df, max_time_df, [*keys, time_col], salt_from=valid_df)
    return max_time_df.filter(F.col(time_col).isNull()).unionByName(
        matched_df, allowMissingColumns=True
    )
