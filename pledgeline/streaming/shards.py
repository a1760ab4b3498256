"""Range sharding for streaming tables, designed to co-locate the rows of a batch.

Keys are assigned sequentially and timestamps increase, so a batch covers only a few key or time
ranges. It reads only those shards, regardless of how much history the table holds.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.columns import ColumnOrName, column
from pledgeline.scratch import repartition_for_write, new_scratch_path

NUM_SHARDS = 1_024
SHARD_COLUMN = "shard"

# Session config: number of consecutive keys per shard. It is fixed for the lifetime of a table.
KEYS_PER_SHARD_SETTING = "spark.pledgeline.keysPerShard"
DEFAULT_KEYS_PER_SHARD = 250_000

# Per-shard (min, max) bounds of a set of keys.
KeyRanges = dict[int, tuple[int, int]]
# Cap the number of range predicates, since each one is evaluated for every row read.
_MAX_RANGES = 32


def get_keys_per_shard(spark: SparkSession) -> int:
    """Return the number of consecutive keys per shard configured for this session."""
    return int(spark.conf.get(KEYS_PER_SHARD_SETTING, str(DEFAULT_KEYS_PER_SHARD)))


def shard_by_key(spark: SparkSession, key: ColumnOrName) -> Column:
    """Return an expression that shards by ranges of an integer key."""
    return F.pmod(F.floor(column(key) / get_keys_per_shard(spark)), NUM_SHARDS).cast(
        "int"
    )


def shard_by_id(spark: SparkSession, col_name: str) -> Column:
    """Return an expression that shards by ranges of the numeric part of a string id.

    Ids without digits are assigned to the last shard.
    """
    numeric_id = F.regexp_extract(col_name, "[0-9]{1,18}", 0).try_cast("bigint")
    return shard_by_key(spark, F.coalesce(numeric_id, F.lit(-1)))


def shard_by_week(col_name: str) -> Column:
    """Return an expression that shards by the week of a date column."""
    return F.pmod(F.floor(F.unix_date(col_name) / 7), NUM_SHARDS).cast("int")


def shard_by_month(col_name: str) -> Column:
    """Return an expression that shards by the month of a timestamp column."""
    return F.pmod(F.year(col_name) * 12 + F.month(col_name), NUM_SHARDS)


def shards_of(df: DataFrame, shard: Column) -> list[int]:
    """Collect the distinct shard ids of ``df``, of which there are at most ``NUM_SHARDS``."""
    return [
        shard_id
        for (shard_id,) in df.select(shard).distinct().collect()
        if shard_id is not None
    ]


class ShardedLookup:
    """A static lookup table, materialized once, partitioned by shard and sorted by ``key``.

    Sorting lets Parquet skip the pages of a shard that fall outside a key range.
    """

    def __init__(self, df: DataFrame, key: str, shard: Column, label: str) -> None:
        self._key, self._shard = key, shard
        sharded_df = df.withColumn(SHARD_COLUMN, shard)
        path = new_scratch_path(df.sparkSession, label)
        sorted_df = repartition_for_write(
            sharded_df, [SHARD_COLUMN]
        ).sortWithinPartitions(SHARD_COLUMN, key)
        sorted_df.write.partitionBy(SHARD_COLUMN).parquet(path)
        self._stored = df.sparkSession.read.schema(sharded_df.schema).parquet(path)

    def read(self, shards: Collection[int]) -> DataFrame:
        """Read all rows in the given shards."""
        return self._stored.filter(F.col(SHARD_COLUMN).isin(list(shards))).drop(
            SHARD_COLUMN
        )

    def ranges_of(self, keys_df: DataFrame) -> KeyRanges:
        """Return the per-shard key ranges of ``keys_df``, which must use this table's key name."""
        bounds = (
            keys_df.groupBy(self._shard)
            .agg(F.min(self._key), F.max(self._key))
            .collect()
        )
        return {
            shard: (min_key, max_key)
            for shard, min_key, max_key in bounds
            if shard is not None
        }

    def within(self, ranges: KeyRanges) -> DataFrame:
        """Read the rows in ``ranges``, or their entire shards if there are over ``_MAX_RANGES``."""
        df = self.read(ranges)
        if len(ranges) > _MAX_RANGES:
            return df
        predicates = (column(self._key).between(*bounds) for bounds in ranges.values())
        return df.filter(reduce(or_, predicates, F.lit(False)))

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching the integer keys in ``keys_df``; may include nearby keys too."""
        return self.within(self.ranges_of(keys_df))
