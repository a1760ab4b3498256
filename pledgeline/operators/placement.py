"""Join hints and caching that avoid repeatedly shuffling the large side of a join.

These helpers affect only the physical plan. Results do not depend on any of the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.columns import column, null_to_false
from pledgeline.operators.skew import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from pledgeline.scratch import materialize

# Session setting: the maximum number of rows that ``materialize_lookup`` will broadcast.
LOOKUP_ROWS_SETTING = "spark.pledgeline.lookupRows"
DEFAULT_LOOKUP_ROWS = 500_000


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow lookup (a few numbers per distinct key) and hint it as the build side.

    The lookup is broadcast if its row count is within the threshold. Otherwise a shuffle hash join
    is used, which shuffles both sides but still avoids sorting the other side.
    """
    lookup_df = materialize(rows, label)
    threshold = int(
        rows.sparkSession.conf.get(LOOKUP_ROWS_SETTING, str(DEFAULT_LOOKUP_ROWS))
    )
    return lookup_df.hint(
        "broadcast" if lookup_df.count() <= threshold else "shuffle_hash"
    )


def split_by_membership(
    rows: DataFrame, members_df: DataFrame, col_name: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose integer ``col_name`` is in ``members_df`` and the rest, including nulls.

    The members are packed into a bitmap. For row positions this is up to 64 times smaller, so it
    can still be broadcast at sizes where a plain list would require a shuffle.
    """
    word_index = F.shiftright(column(col_name), 6)
    bit_index = column(col_name).bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap_df = members_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.join(
        materialize_lookup(bitmap_df, "listed-numbers"),
        word_index == F.col("_word"),
        "left",
    )
    is_member = null_to_false(F.col("_bits").bitwiseAND(bit_mask) != 0)
    return tuple(
        joined_df.filter(cond).drop("_word", "_bits")
        for cond in (is_member, ~is_member)
    )


@contextmanager
def cached_by_key(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` repartitioned by ``key`` and cached in memory or on disk.

    Uses the session's shuffle partition count, so input that is already partitioned this way is
    not shuffled again. The input must not contain hot keys.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_df = rows.repartition(num_partitions, column(key)).persist()
    try:
        # Spark knows the partitioning and size of a cache only after it is populated.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def kept_by_key(stored: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a materialized table, shuffled once for all joins and aggregations on ``key`` in the block.

    Hot keys must already be split off. A table small enough for one task is yielded unchanged.
    Otherwise it is cached in memory or on disk, and lost partitions are recomputed from ``stored``.
    """
    conf = stored.sparkSession.conf
    if stored.count() <= int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))):
        yield stored
        return
    with cached_by_key(stored, key) as cached_df:
        yield cached_df
