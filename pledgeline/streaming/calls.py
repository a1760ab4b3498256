"""Streaming aggregations of finished calls per lead, per queue and per agent."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgeline.functions.columns import null_to_false
from pledgeline.operators.aggregates import count_having, top_n_per_group
from pledgeline.operators.filters import filter_not_null
from pledgeline.operators.joins import filter_existing_rows
from pledgeline.settings import DEFAULT_RUN_SETTINGS, OutcomeRules, RunSettings
from pledgeline.sources.tables import Source, open_tables
from pledgeline.streaming.job import StreamJob
from pledgeline.streaming.shards import shard_by_key, shard_by_month, shard_by_week
from pledgeline.streaming.tables import AppendOnlyTable, KeyedTable


def _format_duration(length: timedelta) -> str:
    return f"{int(length.total_seconds())} seconds"


class CallCounts(StreamJob):
    """Tracks each lead's call count, latest call, and the time it reached the attempt limit.

    Only a lead's earliest call times, up to that limit, are stored. That is enough to handle late
    calls, and keeps the state per lead bounded even for a hot key such as a catch-all lead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: OutcomeRules = OutcomeRules(),
    ) -> None:
        super().__init__(spark, path)
        self._limit = rules.attempt_limit
        self.leads = KeyedTable(
            spark,
            f"{self.path}/call_counts",
            "lead_pk bigint, call_count bigint, latest_call_pk bigint, latest_agent_pk bigint, "
            "last_called_at timestamp_ntz, limit_hit_at timestamp_ntz, "
            "earliest_times array<timestamp_ntz>",
            key=["lead_pk"],
            shard=shard_by_key(spark, "lead_pk"),
        )

    def prepare(self, calls: DataFrame) -> DataFrame:
        return filter_not_null(calls, ["lead_pk"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state_df = self.leads.lookup(
            batch.select("lead_pk"), self.leads.shards_of(batch), batch_id
        )
        incoming_df = batch.select(
            "lead_pk",
            F.lit(1).alias("call_count"),
            F.col("call_pk").alias("latest_call_pk"),
            F.col("agent_pk").alias("latest_agent_pk"),
            F.col("finished_at").alias("last_called_at"),
            F.array_compact(F.array("finished_at")).alias("earliest_times"),
        )
        combined_df = state_df.drop("limit_hit_at").unionByName(incoming_df)
        call_struct = F.struct("last_called_at", "latest_call_pk", "latest_agent_pk")
        totals = combined_df.groupBy("lead_pk").agg(
            F.sum("call_count").alias("call_count"),
            F.max(F.when(F.col("last_called_at").isNotNull(), call_struct)).alias(
                "latest"
            ),
        )
        call_times = combined_df.select(
            "lead_pk", F.explode("earliest_times").alias("time")
        )
        earliest_attempts = (
            top_n_per_group(call_times, ["lead_pk"], ["time"], self._limit, "attempt")
            .groupBy("lead_pk")
            .agg(
                F.max(F.when(F.col("attempt") == self._limit, F.col("time"))).alias(
                    "limit_hit_at"
                ),
                F.collect_list("time").alias("earliest_times"),
            )
        )
        updates = totals.select("lead_pk", "call_count", "latest.*")
        self.leads.upsert(updates.join(earliest_attempts, "lead_pk", "left"), batch_id)

    def read(self) -> DataFrame:
        return self.leads.read().drop("earliest_times")


class CallVolume(StreamJob):
    """Counts calls and active agents per dialer queue over sliding windows.

    Distinct agent counts are not additive across batches, so calls are pre-aggregated per window
    step and agent. Each batch recomputes only the windows it affects, counting an agent once, at
    their first step in each window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        length: timedelta = timedelta(hours=1),
        step: timedelta = timedelta(minutes=15),
    ) -> None:
        if length % step:
            raise ValueError("A window must last a whole number of steps")
        super().__init__(spark, path)
        self._length, self._step = length, step
        self.tallies = AppendOnlyTable(
            spark,
            f"{self.path}/tallies",
            "step_start timestamp_ntz, project_pk bigint, agent_pk bigint, calls bigint",
            shard=shard_by_month("step_start"),
        )
        self.windows = KeyedTable(
            spark,
            f"{self.path}/windows",
            "window_start timestamp_ntz, project_pk bigint, "
            "call_count bigint, unstaffed_count bigint, agent_count bigint",
            key=["window_start", "project_pk"],
            shard=shard_by_month("window_start"),
        )

    def prepare(self, calls: DataFrame) -> DataFrame:
        step_window = F.window("finished_at", _format_duration(self._step))
        return filter_not_null(calls, ["finished_at"]).select(
            step_window.start.alias("step_start"), "project_pk", "agent_pk"
        )

    def _shifted(self, steps: DataFrame, offsets: range) -> DataFrame:
        """Shift each ``step_start`` by every offset, in steps, and return the distinct results."""
        starts = F.array(
            *(F.col("step_start") + F.lit(self._step * n) for n in offsets)
        )
        return steps.select(F.explode(starts).alias("step_start")).distinct()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.tallies.append(count_having(batch, batch.columns, name="calls"), batch_id)
        batch_steps = self.tallies.read_batch(batch_id).select("step_start").distinct()
        steps_per_window = self._length // self._step
        affected_windows = self._shifted(
            batch_steps, range(1 - steps_per_window, 1)
        ).toDF("window_start")
        required_steps = self._shifted(
            batch_steps, range(1 - steps_per_window, steps_per_window)
        )
        step_counts = self.tallies.read(
            self.tallies.shards_of(required_steps), before=batch_id + 1
        )

        agent_window = Window.partitionBy("project_pk", "agent_pk").orderBy(
            "step_start"
        )
        sliding_window = F.window(
            "step_start", _format_duration(self._length), _format_duration(self._step)
        )
        has_agent = F.col("agent_pk").isNotNull()
        already_counted = null_to_false(F.col("previous_step") >= F.col("window_start"))
        window_counts = (
            filter_existing_rows(step_counts, required_steps, ["step_start"])
            .withColumn("previous_step", F.lag("step_start").over(agent_window))
            .withColumn("window_start", sliding_window.start)
            .groupBy("window_start", "project_pk")
            .agg(
                F.sum("calls").alias("call_count"),
                F.sum(F.when(has_agent, 0).otherwise(F.col("calls"))).alias(
                    "unstaffed_count"
                ),
                F.count_if(has_agent & ~already_counted).alias("agent_count"),
            )
        )
        self.windows.upsert(
            window_counts.join(affected_windows, "window_start", "semi"), batch_id
        )

    def read(self) -> DataFrame:
        return self.windows.read()


class AgentSessions(StreamJob):
    """Sessionizes each agent's calls, starting a new session after a gap longer than ``max_gap``.

    Sessions are stored per agent and day and sharded by week, so a batch recomputes only the days
    its calls fall on. Sessions that cross midnight are merged on read.

    Calls in the same tumbling window of length ``max_gap`` always share a session, so each batch
    is first pre-aggregated to one interval per agent and window. This bounds the number of
    intervals per day regardless of an agent's call volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        max_gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, path)
        self._max_gap = max_gap
        self.sessions = KeyedTable(
            spark,
            f"{self.path}/sessions",
            "agent_pk bigint, day date, first_call_at timestamp_ntz, last_call_at timestamp_ntz, "
            "call_count bigint",
            key=["agent_pk", "day", "first_call_at"],
            shard=shard_by_week("day"),
        )

    def prepare(self, calls: DataFrame) -> DataFrame:
        required_cols = ["agent_pk", "finished_at"]
        day = F.col("finished_at").cast("date").alias("day")
        return filter_not_null(calls, required_cols).select(*required_cols, day)

    def _join_spans(self, intervals: DataFrame, *keys: str) -> DataFrame:
        """Merge each key's intervals that overlap or are at most ``max_gap`` apart."""
        window = Window.partitionBy(*keys).orderBy("first_call_at")
        previous_end = F.max("last_call_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("first_call_at") > previous_end + F.lit(self._max_gap)
        return (
            intervals.withColumn("after_break", is_new_session)
            .withColumn("session_no", F.count_if("after_break").over(window))
            .groupBy(*keys, "session_no")
            .agg(
                F.min("first_call_at").alias("first_call_at"),
                F.max("last_call_at").alias("last_call_at"),
                F.sum("call_count").alias("call_count"),
            )
            .drop("session_no")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        keys = ["agent_pk", "day"]
        intervals = batch.groupBy(
            *keys, F.window("finished_at", _format_duration(self._max_gap))
        ).agg(
            F.min("finished_at").alias("first_call_at"),
            F.max("finished_at").alias("last_call_at"),
            F.count("*").alias("call_count"),
        )
        shards = self.sessions.shards_of(batch)
        state_df = self.sessions.lookup(batch.select(*keys), shards, batch_id)
        merged_df = self._join_spans(
            state_df.unionByName(intervals.drop("window")), *keys
        )
        self.sessions.upsert(merged_df, batch_id, removed=state_df)

    def read(self) -> DataFrame:
        return self._join_spans(self.sessions.read(), "agent_pk")


def stream_call_counts(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    output_path: str | None = None,
) -> DataFrame:
    """Replay calls and return each lead's call count, latest call and last allowed attempt."""
    job = CallCounts(spark, output_path, settings.rules)
    return job.catch_up(job.replay(open_tables(spark, source), "calls"))


def stream_call_volume(
    spark: SparkSession, source: Source, *, output_path: str | None = None
) -> DataFrame:
    """Replay calls and count calls and agents per queue in 1-hour windows sliding by 15 minutes."""
    job = CallVolume(spark, output_path)
    return job.catch_up(job.replay(open_tables(spark, source), "calls"))


def stream_agent_sessions(
    spark: SparkSession, source: Source, *, output_path: str | None = None
) -> DataFrame:
    """Replay calls and return each agent's work sessions."""
    job = AgentSessions(spark, output_path)
    return job.catch_up(job.replay(open_tables(spark, source), "calls"))
