"""Streaming jobs that deduplicate uploaded recordings and match them to calls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.text import recording_url, empty_to_null
from pledgeline.operators.filters import filter_not_null
from pledgeline.operators.joins import skew_join
from pledgeline.plans.dialer import RECORDING_KEY
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sources.tables import Source, open_tables
from pledgeline.streaming.job import StreamJob, union_streams, filter_by_stream
from pledgeline.streaming.shards import shard_by_key
from pledgeline.streaming.tables import AppendOnlyTable, KeyedTable

_RECORDING_DEDUP_KEY = [*RECORDING_KEY, "ended_at", "recording_name"]


class RecordingCatalogue(StreamJob):
    """Deduplicates recordings, regardless of how often or how far apart they are uploaded.

    The catalogue itself is the deduplication state. Duplicates within a batch are combined before
    the shuffle, and the remaining rows are anti-joined to the catalogue shards for the same calls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        settings: RunSettings = DEFAULT_RUN_SETTINGS,
    ) -> None:
        super().__init__(spark, path)
        self._base_url = settings.recording_base_url
        self.catalogue = AppendOnlyTable(
            spark,
            f"{self.path}/catalogue",
            "call_pk bigint, project_pk bigint, ended_at timestamp_ntz, "
            "recording_name string, recording_url string",
            shard=shard_by_key(spark, "call_pk"),
        )

    def prepare(self, recordings: DataFrame) -> DataFrame:
        cleaned_df = recordings.withColumn(
            "recording_name", empty_to_null(F.trim("file_name"))
        )
        return filter_not_null(
            cleaned_df.select(*_RECORDING_DEDUP_KEY), _RECORDING_DEDUP_KEY
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing_recordings = self.catalogue.read(
            self.catalogue.shards_of(batch), before=batch_id
        )
        new_recordings = batch.distinct().join(
            existing_recordings, _RECORDING_DEDUP_KEY, "anti"
        )
        url = recording_url("recording_name", self._base_url)
        self.catalogue.append(new_recordings.withColumn("recording_url", url), batch_id)

    def read(self) -> DataFrame:
        return self.catalogue.read()


class RecordingMatches(StreamJob):
    """Joins calls to recordings that end within ``tolerance`` of them, and tracks unmatched calls.

    Both sides of the join are stored, since either may arrive first. A match is written by the
    batch that delivers its second side, which also deletes the call from the ``unrecorded`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        tolerance: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, path)
        self._tolerance = tolerance
        shard = shard_by_key(spark, "call_pk")
        call_ddl = "call_pk bigint, finished_at timestamp_ntz"
        recording_ddl = "ended_at timestamp_ntz, file_name string"
        self.calls = AppendOnlyTable(
            spark, f"{self.path}/calls", f"{call_ddl}, project_pk bigint", shard
        )
        self.recordings = AppendOnlyTable(
            spark,
            f"{self.path}/recordings",
            f"call_pk bigint, project_pk bigint, {recording_ddl}",
            shard,
        )
        self.matches = AppendOnlyTable(
            spark, f"{self.path}/matches", f"{call_ddl}, {recording_ddl}", shard
        )
        self.unrecorded = KeyedTable(
            spark, f"{self.path}/unrecorded", call_ddl, ["call_pk"], shard
        )

    def prepare(self, calls: DataFrame, recordings: DataFrame) -> DataFrame:
        return union_streams(
            calls=filter_not_null(calls, ["finished_at"]).select(*self.calls.columns),
            recordings=filter_not_null(recordings, [*RECORDING_KEY, "ended_at"]),
        )

    def _pair(self, recordings: DataFrame, calls: DataFrame) -> DataFrame:
        time_diff = F.abs(F.col("ended_at") - F.col("finished_at"))
        return skew_join(recordings, calls, RECORDING_KEY, salt_from=recordings).filter(
            time_diff <= F.lit(self._tolerance)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        shards = self.calls.shards_of(batch)
        new_calls = filter_by_stream(batch, "calls").select(*self.calls.columns)
        new_recordings = filter_by_stream(batch, "recordings").select(
            *self.recordings.columns
        )
        existing_calls = self.calls.read(shards, before=batch_id)
        existing_recordings = self.recordings.read(shards, before=batch_id)
        self.matches.append(
            self._pair(new_recordings, existing_calls).union(
                self._pair(existing_recordings.union(new_recordings), new_calls)
            ),
            batch_id,
        )
        matched_calls = (
            self.matches.read_batch(batch_id)
            .select(*self.unrecorded.columns)
            .distinct()
        )
        self.unrecorded.upsert(
            new_calls.join(matched_calls, "call_pk", "anti"),
            batch_id,
            removed=matched_calls.join(new_calls, "call_pk", "anti"),
        )
        self.calls.append(new_calls, batch_id)
        self.recordings.append(new_recordings, batch_id)

    def read(self) -> DataFrame:
        matched_df = self.matches.read().withColumn("matched", F.lit(True))
        unmatched_df = self.unrecorded.read().withColumn("matched", F.lit(False))
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def stream_recording_dedupe(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    output_path: str | None = None,
) -> DataFrame:
    """Replay recordings and return the deduplicated catalogue, with a URL for each recording."""
    job = RecordingCatalogue(spark, output_path, settings)
    return job.catch_up(job.replay(open_tables(spark, source), "recordings"))


def stream_call_recording_match(
    spark: SparkSession, source: Source, *, output_path: str | None = None
) -> DataFrame:
    """Replay calls and recordings, and return the matched pairs and the unmatched calls."""
    tables = open_tables(spark, source)
    job = RecordingMatches(spark, output_path)
    return job.catch_up(job.replay(tables, "calls"), job.replay(tables, "recordings"))
