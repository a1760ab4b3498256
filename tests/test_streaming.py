"""Tests that streaming results are independent of arrival order and restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pledgeline.plans.sync_sql import REPORT_SYNC
from pledgeline.settings import RunSettings
from pledgeline.sinks.versioned import VersionedTable
from pledgeline.sources.tables import MissingColumnError, Tables
from pledgeline.streaming import results_sql as sql
from pledgeline.streaming.arrivals import read_landing_stream
from pledgeline.streaming.calls import (
    AgentSessions,
    CallCounts,
    CallVolume,
    stream_call_counts,
)
from pledgeline.streaming.leads import LeadIngestion, UncalledLeadAlerts
from pledgeline.streaming.orders import LatestOrders
from pledgeline.streaming.recordings import RecordingCatalogue, RecordingMatches
from pledgeline.streaming.report import LeadSync
from pledgeline.streaming.shards import KEYS_PER_SHARD_SETTING
from pledgeline.streaming.tables import AppendOnlyTable, KeyedTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    configured,
    counted_work,
    frame,
    stopping_at_commit,
    tuples,
    write_table,
    write_tables,
)

BASE_TIMESTAMP = datetime(2025, 1, 10, 12)

# Job class -> (input streams, expected result SQL, a commit number within its second batch).
STREAMING_JOB_SPECS = {
    CallCounts: (["calls"], sql.STREAM_CALL_COUNTS, 2),
    CallVolume: (["calls"], sql.STREAM_CALL_VOLUME, 3),
    AgentSessions: (["calls"], sql.STREAM_AGENT_SESSIONS, 2),
    RecordingCatalogue: (["recordings"], sql.STREAM_RECORDING_DEDUPE, 2),
    RecordingMatches: (["calls", "recordings"], sql.STREAM_CALL_RECORDING_MATCH, 5),
    LeadIngestion: (["leads"], sql.STREAM_LEAD_INTAKE, 3),
    UncalledLeadAlerts: (["leads", "calls"], sql.STREAM_UNCALLED_LEADS, 5),
    LatestOrders: (["crm_orders"], sql.STREAM_CRM_STATUS_UPSERT, 2),
    LeadSync: (["leads"], sql.INCREMENTAL_SYNC, 4),
}


class FileStreamSource:
    """Landing directories that are streamed one file per micro-batch."""

    def __init__(self, spark, folder: Path, *table_names: str) -> None:
        self._spark = spark
        self._folder = folder
        self._names = table_names
        for name in table_names:
            (folder / name).mkdir()

    def deliver(
        self, table_name: str, rows: list[dict], modified_at: int | None = None
    ) -> None:
        landing_dir = self._folder / table_name
        staging_file = self._folder / "draft.parquet"
        write_table(staging_file, table_name, rows)
        if modified_at is not None:
            os.utime(staging_file, (modified_at, modified_at))
        staging_file.rename(landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet")

    def streams(self) -> list:
        return [
            read_landing_stream(self._spark, self._folder / name, name, 1)
            for name in self._names
        ]


@pytest.mark.parametrize("kind", STREAMING_JOB_SPECS)
def test_out_of_order_input_matches_sql_after_mid_batch_restart(
    spark, awkward, tmp_path, monkeypatch, kind
):
    table_names, expected_sql, last_commit = STREAMING_JOB_SPECS[kind]
    monkeypatch.setattr(AppendOnlyTable, "max_folders", 2)
    source = FileStreamSource(spark, tmp_path, *table_names)
    rows_by_table = generate_edge_case_tables(seed=1)
    for name in table_names:
        random.Random(name).shuffle(rows_by_table[name])

    def write_batch(row_slice: slice) -> None:
        for name in table_names:
            source.deliver(name, rows_by_table[name][row_slice])

    def run_job():
        context = (
            Tables.from_folder(spark, awkward)
            if kind in (LatestOrders, LeadSync)
            else spark
        )
        with configured(spark, {KEYS_PER_SHARD_SETTING: 50}):
            return kind(context, tmp_path / "job").catch_up(*source.streams())

    write_batch(slice(0, 150))
    write_batch(slice(150, 190))
    with stopping_at_commit(last_commit, after=True):
        run_job()
    assert [path.name for path in tmp_path.glob("job/progress/commits/[0-9]")] == ["0"]
    write_batch(slice(0, 0))
    write_batch(slice(190, None))
    result_df = run_job()
    assert_matches_sql(result_df.drop("row_pos"), awkward, expected_sql)
    if kind is LeadSync:
        row_positions_sql = f"SELECT row_pos FROM ({REPORT_SYNC})"
        assert_matches_sql(result_df.select("row_pos"), awkward, row_positions_sql)


def test_late_call_merges_two_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "calls")
    job = AgentSessions(spark, tmp_path / "job")
    midpoint = BASE_TIMESTAMP + timedelta(minutes=30)
    end_time = BASE_TIMESTAMP + timedelta(hours=1)
    source.deliver(
        "calls",
        [
            {"agent_pk": 1, "finished_at": timestamp}
            for timestamp in (BASE_TIMESTAMP, end_time)
        ],
    )
    assert tuples(job.catch_up(*source.streams())) == [
        (1, BASE_TIMESTAMP, BASE_TIMESTAMP, 1),
        (1, end_time, end_time, 1),
    ]
    source.deliver("calls", [{"agent_pk": 1, "finished_at": midpoint}])
    assert tuples(job.catch_up(*source.streams())) == [(1, BASE_TIMESTAMP, end_time, 3)]


def test_late_arriving_call_within_deadline_retracts_alert(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "leads", "calls")
    job = UncalledLeadAlerts(spark, tmp_path / "job")
    deadline = BASE_TIMESTAMP + timedelta(hours=48)
    lead = {"result_id": "7", "eligibility_marker": "", "imported_at": BASE_TIMESTAMP}
    source.deliver("leads", [{**lead, "lead_pk": key} for key in (1, 2)])
    assert tuples(job.catch_up(*source.streams())) == [
        (1, "7", deadline),
        (2, "7", deadline),
    ]
    after_deadline = deadline + timedelta(microseconds=1)
    calls = [
        {"lead_pk": 1, "finished_at": deadline},
        {"lead_pk": 2, "finished_at": after_deadline},
    ]
    source.deliver("calls", calls)
    assert tuples(job.catch_up(*source.streams())) == [(2, "7", deadline)]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "calls")
    job = CallCounts(spark, tmp_path / "job")
    source.deliver("calls", [{"call_pk": 1, "lead_pk": 1}])
    query = job.start(*source.streams(), processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        source.deliver("calls", [{"call_pk": 2, "lead_pk": 1}], modified_at=1)
        source.deliver("calls", [{"call_pk": 3, "lead_pk": 1}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().first().call_count == 3


def test_landing_stream_rejects_missing_column(spark, tmp_path):
    write_table(tmp_path / "0.parquet", "recordings", [])
    with pytest.raises(MissingColumnError, match="finished_at"):
        read_landing_stream(spark, tmp_path, "calls")


def test_replayed_or_empty_batch_does_not_modify_sheet(spark, awkward, tmp_path):
    tables = Tables.from_folder(spark, awkward)
    job = LeadSync(tables, tmp_path)
    job.apply(tables["leads"], 0)
    history = list(job.sheet.table.history)
    assert (
        history[-1].facts["updated_cells"] > 0
        and history[-1].facts["appended_rows"] > 0
    )
    job.apply(tables["leads"], 0)
    job.apply(tables["leads"].limit(0), 1)
    assert VersionedTable(spark, job.sheet.table.path).history == history


def test_multi_file_table_is_replayed_in_place_in_multiple_batches(
    spark, awkward, tmp_path
):
    calls_df = Tables.from_folder(spark, awkward)["calls"]
    calls_df.repartition(6).write.parquet(f"{tmp_path}/source/calls.parquet")
    for _ in range(2):
        counts_df = stream_call_counts(
            spark, f"{tmp_path}/source", output_path=f"{tmp_path}/job"
        )
        assert_matches_sql(counts_df, awkward, sql.STREAM_CALL_COUNTS)
    assert len(list(tmp_path.glob("job/progress/commits/[0-9]"))) == 3
    assert not (tmp_path / "job/replay").exists()


def test_keyed_table_handles_deletes_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(AppendOnlyTable, "max_folders", 2)
    schema = "key int, value string"
    table = KeyedTable(spark, tmp_path, schema, ["key"], shard=F.col("key") % 2)

    def make_df(*rows):
        return frame(spark, schema, rows)

    table.upsert(make_df((1, "a"), (2, "a"), (4, "a")), 0)
    table.upsert(make_df((2, "b")), 1, removed=make_df((2, "a"), (4, "a")))
    table.upsert(make_df((6, "c")), 2)
    table.upsert(make_df((6, "repeat")), 2)
    assert tuples(table.read()) == [(1, "a"), (2, "b"), (6, "c")]
    assert tuples(table.read(before=2)) == [(1, "a"), (2, "b")]
    assert tuples(table.read(table.shards_of(make_df((3, ""))))) == [(1, "a")]
    assert len(VersionedTable(spark, tmp_path).folders()) == 3


def test_tombstone_survives_compaction_that_excludes_deleted_row(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AppendOnlyTable, "max_folders", 2)
    table = KeyedTable(spark, tmp_path, "id bigint", ["id"])
    for batch_id in range(7):
        deleted_df = spark.range(1) if batch_id == 2 else None
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id, deleted_df)
        assert tuples(table.read()) == list(zip(range(batch_id >= 2, batch_id + 1)))
    assert len(VersionedTable(spark, tmp_path).folders()) == 3


def test_table_rejects_changed_keys_per_shard(spark, tmp_path):
    AppendOnlyTable(spark, tmp_path, "id bigint").append(spark.range(1), 0)
    with configured(spark, {KEYS_PER_SHARD_SETTING: 7}), pytest.raises(
        ValueError, match="filed"
    ):
        AppendOnlyTable(spark, tmp_path, "id bigint")


BATCHES, BATCH_LEADS = 9, 20


def make_monthly_batch(batch_id: int) -> dict[str, list[dict]]:
    """Build a month of new leads, each with an order and two calls, plus calls for a hot-key lead."""
    timestamp = datetime(2024, 1 + batch_id, 10)
    rows_by_table = {"leads": [], "calls": [], "recordings": [], "crm_orders": []}
    for key in range(batch_id * BATCH_LEADS, (batch_id + 1) * BATCH_LEADS):
        ids = {"lead_pk": key, "result_id": str(key), "last_call_pk": 3 * key}
        dates = {"imported_at": timestamp, "recruited_on_raw": f"{timestamp:%d-%m-%Y}"}
        rows_by_table["leads"].append(
            {**ids, **dates, "eligibility_marker": "", "last_result_code": "100"}
        )
        rows_by_table["calls"] += [
            {
                "call_pk": 3 * key + offset,
                "lead_pk": lead_pk,
                "agent_pk": key % 10,
                "finished_at": timestamp,
            }
            for offset, lead_pk in enumerate((key, key, 0))
        ]
        rows_by_table["recordings"].append(
            {"call_pk": 3 * key, "project_pk": 1, "ended_at": timestamp}
        )
        order = {
            "external_id": str(key),
            "client_project_id": 1,
            "ordered_at": timestamp,
        }
        rows_by_table["crm_orders"].append(order)
    return rows_by_table


@pytest.mark.parametrize(
    "kind", [LeadSync, UncalledLeadAlerts, AgentSessions, LatestOrders]
)
def test_batch_io_does_not_grow_with_history(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(AppendOnlyTable, "max_folders", 2)
    monthly_batches = [make_monthly_batch(batch_id) for batch_id in range(BATCHES)]
    rows_by_table = {
        name: [row for batch in monthly_batches for row in batch[name]]
        for name in monthly_batches[0]
    }
    rows_by_table["result_codes"] = [{"campaign_id": 18, "result_code": "100"}]
    rows_by_table["client_projects"], rows_by_table["crm_clients"] = [
        {"id": 1, "client_id": 11}
    ], [{"id": 11}]
    tables = Tables.from_folder(spark, write_tables(tmp_path / "all", rows_by_table))
    options = (
        {}
        if kind is AgentSessions
        else {"settings": RunSettings(BASE_TIMESTAMP, days_back=None)}
    )
    io_costs = []
    with configured(spark, {KEYS_PER_SHARD_SETTING: BATCH_LEADS}):
        job = kind(
            tables if kind in (LatestOrders, LeadSync) else spark, tmp_path, **options
        )
        for batch_id, batch in enumerate(monthly_batches):
            batch_tables = Tables.from_folder(
                spark, write_tables(tmp_path / str(batch_id), batch)
            )
            batch_df = job.prepare(
                *(batch_tables[name] for name in STREAMING_JOB_SPECS[kind][0])
            )
            with counted_work(spark) as metrics:
                if kind is LeadSync:
                    assert job.report_for(batch_df, batch_id).count() == BATCH_LEADS
                else:
                    job.apply(batch_df, batch_id)
            io_costs.append(metrics["read"] + metrics["written"])
    assert 0 < max(io_costs[2:]) <= 1.2 * io_costs[1], io_costs
