"""Streaming jobs that update the stored sheet from incoming leads or precomputed report rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.operators.aggregates import distinct_keys
from pledgeline.operators.filters import filter_lookback_instant, filter_not_null
from pledgeline.operators.joins import filter_existing_rows
from pledgeline.operators.placement import materialize_lookup
from pledgeline.operators.upsert import POSITION_COL, next_position
from pledgeline.plans.dialer import (
    enrich_calls,
    filter_eligible_leads,
    get_latest_recordings,
    build_lead_details,
    count_repeat_calls,
)
from pledgeline.plans.orders import build_order_summary
from pledgeline.plans.report import (
    lead_report,
    deduplicate_by_id,
    build_report_from_details,
)
from pledgeline.plans.sync import merge_report
from pledgeline.scratch import materialize
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sinks.sheets import KEY_COLUMN, open_sheet
from pledgeline.sources.tables import Source, Tables, open_tables
from pledgeline.streaming.arrivals import replay_rows
from pledgeline.streaming.job import StreamJob
from pledgeline.streaming.shards import ShardedLookup, shard_by_id, shard_by_key
from pledgeline.streaming.tables import AppendOnlyTable


class IncrementalSync(StreamJob):
    """Upserts a stream of typed report rows into the sheet; later batches take precedence.

    A new sheet is partitioned by month, so a batch rewrites only the affected partitions. Each
    batch is committed immediately and its row counts are recorded in the sheet's commit log.
    """

    def __init__(
        self,
        tables: Tables,
        path: str | None = None,
        settings: RunSettings = DEFAULT_RUN_SETTINGS,
        sheet_path: str | None = None,
    ) -> None:
        super().__init__(tables.spark, path)
        self._tables = tables
        self._settings = settings
        self.sheet = open_sheet(
            tables, sheet_path or f"{self.path}/sheet", by_month=True
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Drop rows that have a null id or fall outside the lookback window.

        Rows outside the window would never match on upsert and would be appended every time.
        """
        settings = self._settings
        keyed_df = filter_not_null(df, [KEY_COLUMN])
        return filter_lookback_instant(
            keyed_df, "recruited_on", settings.as_of, settings.days_back
        )

    def report_for(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the report rows to upsert for a batch, deduplicated by id."""
        return deduplicate_by_id(batch_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_id = f"batch {batch_id} of {self.path}"
        merge_report(
            self.sheet,
            lambda: self.report_for(batch_df, batch_id),
            self._settings,
            run_id,
        )

    def read(self) -> DataFrame:
        return self.sheet.read()


class LeadSync(IncrementalSync):
    """Syncs the sheet with the report of all leads received so far; other tables are static.

    Per-call, per-lead and per-id lookups are computed from the static tables once per job start
    and stored in shards, so a batch reads only the parts that its leads reference. Leads with the
    same id may arrive in different batches, so each is stored with its call data, sharded by id,
    and a batch recomputes the report only for the ids it contains. Only the calls that a batch
    references are joined to their recordings and agents.
    """

    _details: AppendOnlyTable | None = None

    @cached_property
    def _calls(self) -> ShardedLookup:
        calls = self._tables["calls"].drop("lead_pk")
        return ShardedLookup(
            calls, "call_pk", shard_by_key(self.spark, "call_pk"), "calls"
        )

    @cached_property
    def _takes(self) -> ShardedLookup:
        recordings = get_latest_recordings(self._tables)
        return ShardedLookup(
            recordings, "call_pk", shard_by_key(self.spark, "call_pk"), "takes"
        )

    @cached_property
    def _call_counts(self) -> ShardedLookup:
        counts = count_repeat_calls(self._tables)
        return ShardedLookup(
            counts, "lead_pk", shard_by_key(self.spark, "lead_pk"), "call-counts"
        )

    @cached_property
    def _orders(self) -> ShardedLookup:
        orders = build_order_summary(self._tables, self._settings)
        return ShardedLookup(
            orders, KEY_COLUMN, shard_by_id(self.spark, KEY_COLUMN), "order-summary"
        )

    def prepare(self, leads: DataFrame) -> DataFrame:
        return leads

    def _last_calls(self, leads: DataFrame) -> DataFrame:
        call_refs = leads.withColumnRenamed("last_call_pk", "call_pk")
        call_keys = materialize_lookup(
            distinct_keys(call_refs, ["call_pk"]), "named-calls"
        )
        ranges = self._calls.ranges_of(call_refs)
        calls, recordings = (
            lookup.within(ranges).join(call_keys, "call_pk", "semi")
            for lookup in (self._calls, self._takes)
        )
        return enrich_calls(calls, recordings, self._tables)

    def _store_details(self, leads: DataFrame, batch_id: int) -> None:
        details_df = build_lead_details(
            leads,
            self._tables,
            self._settings,
            last_calls=self._last_calls(leads),
            call_counts=self._call_counts.around(leads),
        )
        if self._details is None:
            schema = details_df.schema.toDDL()
            shard = shard_by_id(self.spark, KEY_COLUMN)
            self._details = AppendOnlyTable(
                self.spark, f"{self.path}/details", schema, shard
            )
        self._details.append(details_df, batch_id)

    def report_for(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Persist to avoid rereading all columns of the batch's files on every use.
        leads = filter_eligible_leads(batch_df, self._settings).persist()
        try:
            self._store_details(leads, batch_id)
        finally:
            leads.unpersist()
        added_df = self._details.read_batch(batch_id)
        shards = self._details.shards_of(added_df)
        history_df = self._details.read(shards, before=batch_id + 1)
        affected_df = filter_existing_rows(
            history_df, added_df, [KEY_COLUMN], salt_from=history_df
        )
        return build_report_from_details(
            affected_df, self._orders.read(shards), self._settings
        )


def stream_report_sync(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Stream the leads into the stored sheet and return its final rows.

    The positions of appended rows depend on arrival order, so ``original_pos`` is populated only
    for rows that were already in the source sheet.
    """
    tables = open_tables(spark, source)
    job = LeadSync(tables, output_path, settings, sheet_path)
    is_new = job.sheet.table.last_write() is None
    sheet = job.catch_up(job.replay(tables, "leads"))
    # If this run imported the source sheet, its end position is recorded in the commit log.
    import_commit = job.sheet.table.find("import") if is_new else None
    end_pos = (
        import_commit.facts["next_position"]
        if import_commit
        else next_position(tables["report_sheet"])
    )
    is_source_row = F.col(POSITION_COL) < end_pos
    return sheet.withColumn(
        POSITION_COL, F.when(is_source_row, F.col(POSITION_COL))
    ).withColumnRenamed(POSITION_COL, "original_pos")


def incremental_sync(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Stream the precomputed report into the stored sheet in batches and return its final cells."""
    tables = open_tables(spark, source)
    job = IncrementalSync(tables, output_path, settings, sheet_path)
    report = materialize(lead_report(spark, tables, settings), "report")
    return job.catch_up(replay_rows(report, f"{job.path}/replay/report")).drop(
        POSITION_COL
    )
