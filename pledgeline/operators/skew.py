"""Detection of hot keys, which have too many rows for a single task.

Group sizes are estimated from a sample of the key columns. The estimate affects only how rows are
distributed across tasks; every row is processed, and results do not depend on its accuracy.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.columns import column

# Session setting: the row count above which a key is considered hot and spread across tasks.
HOT_KEY_ROWS_SETTING = "spark.pledgeline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

MAX_LISTED_KEYS = 500
_PROBES_PER_HOT_KEY = 100

logger = logging.getLogger(__name__)
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, list[int]]] = (
    WeakKeyDictionary()
)


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which may contain nulls."""
    return F.xxhash64(*map(column, keys))


def _detect_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> list[int]:
    fraction = min(1.0, _PROBES_PER_HOT_KEY / threshold)
    sample_df = df.select(*map(column, keys)).sample(fraction, seed=0)
    counts_df = sample_df.groupBy(key_hash(keys).alias("key")).count()
    hot_keys_df = counts_df.filter(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    hot_hashes = sorted(row.key for row in hot_keys_df.take(MAX_LISTED_KEYS))
    if len(hot_hashes) == MAX_LISTED_KEYS:
        logger.info(
            "Joins on %s salt %d keys; adaptive execution splits any more",
            keys,
            len(hot_hashes),
        )
    return hot_hashes


def hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``key_hash`` of each hot key, limited to the ``MAX_LISTED_KEYS`` most frequent.

    Results are cached per DataFrame instance, keys and threshold, so repeated joins sample only once.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    cache = _hot_key_cache.setdefault(df, {})
    cache_key = (threshold, *keys)
    if cache_key not in cache:
        cache[cache_key] = _detect_hot_keys(df, keys, threshold)
    return cache[cache_key]


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold.

    This is used only to skip hot key sampling. PySpark exposes the estimate only through the JVM,
    so every table is treated as large when the JVM is not accessible.
    """
    if not hasattr(df, "_jdf"):
        return False
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()


def split_hot_groups(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys (``None`` if there are none).

    Each group ends up entirely in one of the two DataFrames. If the number of hot keys reaches
    ``MAX_LISTED_KEYS``, all rows are treated as hot.
    """
    hot_hashes = hot_key_hashes(df, [key])
    if not hot_hashes:
        return df, None
    if len(hot_hashes) == MAX_LISTED_KEYS:
        return df.limit(0), df
    is_hot = key_hash([key]).isin(hot_hashes)
    return df.filter(~is_hot), df.filter(is_hot)


def hot_key_condition(dfs: Sequence[DataFrame], key: str) -> Column | None:
    """Return a predicate matching keys that are hot in any of ``dfs``, or ``None`` if there are none.

    If any DataFrame reaches ``MAX_LISTED_KEYS`` hot keys, every key is treated as hot.
    """
    hashes_per_df = [hot_key_hashes(df, [key]) for df in dfs]
    if not any(hashes_per_df):
        return None
    if MAX_LISTED_KEYS in map(len, hashes_per_df):
        return F.lit(True)
    return key_hash([key]).isin(sorted(set().union(*hashes_per_df)))
