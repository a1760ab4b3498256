"""Tables that streaming jobs write incrementally, at a cost proportional to the batch size.

Writes are append-only and idempotent per batch. Each row stores its batch id, so a batch that is
replayed after a restart can read the table's earlier state. Rows are partitioned into shards, and
a batch reads only the shards that its own rows belong to. Compaction is tiered: a shard's folders
are merged only with others of their tier, which have been compacted the same number of times. A
row is therefore rewritten once each time the history grows by a factor of ``max_folders``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgeline.operators.aggregates import dedupe_by_key
from pledgeline.operators.joins import filter_existing_rows
from pledgeline.sinks.versioned import VersionedTable, parse_partition_value
from pledgeline.sources.literals import create_literal_table
from pledgeline.streaming.shards import SHARD_COLUMN, get_keys_per_shard, shards_of

_TIER_COLUMN = "tier"
_BATCH_ID_COLUMN = "batch_id"
_TOMBSTONE_COLUMN = "removed"


def _batch_run_id(batch_id: int) -> str:
    return f"batch {batch_id}"


class AppendOnlyTable:
    """A sharded table that each batch appends its rows to."""

    # Compaction threshold: this many folders in a shard and tier merge into one of the next tier.
    max_folders = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, shard: Column | None = None
    ) -> None:
        self._table = VersionedTable(spark, path)
        self._schema = schema
        self._shard = F.lit(0) if shard is None else shard
        self.columns = StructType.fromDDL(schema).names
        self._layout = {"keys_per_shard": get_keys_per_shard(spark)}
        if self._table.last_change().facts not in ({}, self._layout):
            raise ValueError(f"{path} was filed with {self._table.last_change().facts}")

    def shards_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct shard ids of ``df``."""
        return shards_of(df, self._shard)

    def _log(self, shards: Collection[int] | None, before: int | None) -> DataFrame:
        if self._table.last_write() is None:
            schema = f"{self._schema}, {_BATCH_ID_COLUMN} bigint"
            return create_literal_table(self._table.spark, [], schema)
        df = self._table.read(shards)
        return df if before is None else df.filter(F.col(_BATCH_ID_COLUMN) < before)

    def _condense(
        self, log_df: DataFrame, partial_shards: Collection[int] = ()
    ) -> DataFrame:
        """Return the log rows to retain. For ``partial_shards``, ``log_df`` omits some older rows."""
        return log_df

    def read(
        self, shards: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``shards`` and to batch ids below ``before``."""
        return self._condense(self._log(shards, before)).select(*self.columns)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return self._table.find(_batch_run_id(batch_id)) is not None

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by the given batch."""
        write = self._table.find(_batch_run_id(batch_id)).write
        return self._table.read_write(write).select(*self.columns)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a batch, unless it has already been committed."""
        if self.has_batch(batch_id):
            return
        run_id = _batch_run_id(batch_id)
        self._merge_crowded_shards(f"merge before {run_id}")
        sharded_df = df.select(
            *(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(self._schema)),
            F.lit(batch_id).cast("bigint").alias(_BATCH_ID_COLUMN),
            self._shard.alias(SHARD_COLUMN),
            F.lit(0).alias(_TIER_COLUMN),
        )
        self._table.append(
            run_id,
            self._table.stage(sharded_df, [SHARD_COLUMN, _TIER_COLUMN]),
            self._layout,
        )

    def _merge_crowded_shards(self, run_id: str) -> None:
        partition_by_folder = {
            folder: (
                int(parse_partition_value(folder)),
                int(parse_partition_value(folder, 1)),
            )
            for folder in self._table.folders()
        }
        folder_counts = Counter(partition_by_folder.values())
        full_partitions = [
            partition
            for partition, count in folder_counts.items()
            if count >= self.max_folders
        ]
        # Compact each shard up to its highest full tier; higher tiers hold older rows.
        if not (max_tiers := dict(sorted(full_partitions))):
            return
        folders = [
            name
            for name, (shard, tier) in partition_by_folder.items()
            if tier <= max_tiers.get(shard, -1)
        ]
        partial_shards = {
            shard for shard, tier in folder_counts if tier > max_tiers.get(shard, tier)
        }
        next_tiers = F.map_from_arrays(
            F.lit(list(max_tiers)), F.lit([t + 1 for t in max_tiers.values()])
        )
        compacted_df = self._condense(self._table.read_folders(folders), partial_shards)
        write = self._table.stage(
            compacted_df.withColumn(_TIER_COLUMN, next_tiers[self._shard]),
            [SHARD_COLUMN, _TIER_COLUMN],
        )
        self._table.commit(run_id, write, folders, self._layout)


class KeyedTable(AppendOnlyTable):
    """A table deduplicated by key, keeping the row written by the latest batch.

    If ``precedence`` is given, the first row in that sort order is kept instead, regardless of
    when it was written. The shard must be derived from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        shard: Column | None = None,
        precedence: Sequence[Column] = (),
    ) -> None:
        super().__init__(spark, path, f"{schema}, {_TOMBSTONE_COLUMN} boolean", shard)
        self.columns.remove(_TOMBSTONE_COLUMN)
        self._key = key
        self._order = [*precedence, F.desc(_BATCH_ID_COLUMN), _TOMBSTONE_COLUMN]

    def _condense(
        self, log_df: DataFrame, partial_shards: Collection[int] = ()
    ) -> DataFrame:
        latest_df = dedupe_by_key(log_df, self._key, self._order)
        return latest_df.filter(
            ~F.col(_TOMBSTONE_COLUMN) | self._shard.isin(*partial_shards)
        )

    def lookup(
        self, keys_df: DataFrame, shards: Collection[int], before: int
    ) -> DataFrame:
        """Return the rows matching ``keys_df`` as they were prior to batch ``before``.

        ``keys_df`` may contain some or all of the key columns.
        """
        log_df = filter_existing_rows(
            self._log(shards, before), keys_df, keys_df.columns
        )
        return self._condense(log_df).select(*self.columns)

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Delete the ``removed`` rows and then upsert ``df``, in a single commit."""
        changes_df = df.select(*self.columns).withColumn(
            _TOMBSTONE_COLUMN, F.lit(False)
        )
        if removed is not None:
            changes_df = changes_df.union(
                removed.select(*self.columns).withColumn(_TOMBSTONE_COLUMN, F.lit(True))
            )
        self.append(changes_df, batch_id)
