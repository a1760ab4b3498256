"""Base class and helpers for checkpointed streaming jobs with idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgeline.scratch import new_scratch_path
from pledgeline.sources.tables import Tables
from pledgeline.streaming.arrivals import replay_table

_SOURCE_STREAM_COLUMN = "_origin"


class StreamJob(ABC):
    """Applies micro-batches to tables under ``path``, which also holds the checkpoint.

    Spark redelivers the unfinished batch after a restart, so ``apply`` must be idempotent wherever
    it was interrupted. If ``path`` is omitted, the job uses a scratch folder.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path or new_scratch_path(spark, "stream")).rstrip("/")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the single streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored result."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``.

        Defaults to ``availableNow``, which processes all available data and then stops.
        """
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def replay(self, tables: Tables, name: str) -> DataFrame:
        """Replay a stored source table as an input stream for this job."""
        return replay_table(tables, name, f"{self.path}/replay/{name}")

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.read()


def union_streams(**streams: DataFrame) -> DataFrame:
    """Tag streams by name and union them, so that they share micro-batches and a checkpoint."""
    tagged = (
        df.withColumn(_SOURCE_STREAM_COLUMN, F.lit(name))
        for name, df in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def filter_by_stream(batch: DataFrame, name: str) -> DataFrame:
    """Return the rows of a ``union_streams`` batch that came from the stream ``name``."""
    return batch.filter(F.col(_SOURCE_STREAM_COLUMN) == name).drop(
        _SOURCE_STREAM_COLUMN
    )
