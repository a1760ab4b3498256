"""Tests for sheet state after interrupted, failed, repeated and no-op runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pledgeline.plans import sheet_sql, sync, sync_sql, worksheets_sql
from pledgeline.plans.sheet import sheet_compaction
from pledgeline.plans.worksheets import worksheet_consolidation
from pledgeline.settings import DEFAULT_RUN_SETTINGS
from pledgeline.sinks.sheets import MonthPartitionedSheet, open_sheet
from pledgeline.sinks.versioned import VersionedTable
from pledgeline.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    run_sql,
    stopping_at_commit,
    tuples,
)

# Another run with the same window and the same leads.
RUN_ONE_MINUTE_LATER = replace(
    DEFAULT_RUN_SETTINGS, as_of=DEFAULT_RUN_SETTINGS.as_of + timedelta(minutes=1)
)

parametrize_partitioning = pytest.mark.parametrize(
    "by_month", [False, True], ids=["in one piece", "by month"]
)


@pytest.fixture
def tables(spark, awkward) -> Tables:
    return Tables.from_folder(spark, awkward)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "sheet")


def get_commit_metadata(spark, path: str) -> list[dict]:
    return [
        commit.facts
        for commit in VersionedTable(spark, path).history
        if commit.run_id != "import"
    ]


@parametrize_partitioning
def test_sync_recovers_from_interruption_before_or_after_commit(
    spark, awkward, tables, path, by_month
):
    open_sheet(tables, path, by_month).import_if_new()
    with stopping_at_commit(1):
        sync.report_sync(spark, tables, sheet_path=path)
    assert tuples(open_sheet(tables, path).read()) == tuples(tables["report_sheet"])

    with stopping_at_commit(1, after=True):
        sync.report_sync(spark, tables, sheet_path=path)
    for _ in range(2):
        audit_df = sync.sync_audit_summary(
            spark, tables, sheet_path=path, output_path=f"{path}-audit"
        )
    assert_matches_sql(open_sheet(tables, path).read(), awkward, sync_sql.REPORT_SYNC)
    stored_audit_df = VersionedTable(spark, f"{path}-audit").read()
    assert_matches_sql(stored_audit_df, awkward, sync_sql.SYNC_AUDIT_SUMMARY)
    (metadata,), audit_row = get_commit_metadata(spark, path), audit_df.first()
    assert all(
        metadata[name] == audit_row[name] for name in ("updated_cells", "appended_rows")
    )
    assert (
        audit_row.updated_cells > 0
        and audit_row.appended_rows > audit_row.reappended_rows > 0
    )


@parametrize_partitioning
def test_later_sync_with_unchanged_sources_is_idempotent(spark, tables, path, by_month):
    sync.sync_sheet(tables, open_sheet(tables, path, by_month), DEFAULT_RUN_SETTINGS)
    rows_before = tuples(open_sheet(tables, path).read())
    mtimes_before = get_file_mtimes(Path(path))
    assert (
        sync.sheet_change_log(
            spark, tables, RUN_ONE_MINUTE_LATER, sheet_path=path
        ).collect()
        == []
    )
    assert get_file_mtimes(Path(path)) == mtimes_before
    assert (
        tuples(sync.report_sync(spark, tables, RUN_ONE_MINUTE_LATER, sheet_path=path))
        == rows_before
    )
    assert get_commit_metadata(spark, path)[1]["appended_rows"] == 0


def test_source_error_fails_sync_without_publishing(spark, tables, path):
    failing_df = tables["branches"].withColumn(
        "name", F.raise_error("connection lost").cast("string")
    )
    with pytest.raises(PySparkException, match="connection lost"):
        sync.report_sync(spark, tables.replacing(branches=failing_df), sheet_path=path)
    assert not Path(path).exists()


def test_empty_report_warns_and_writes_nothing(spark, tables, path, caplog):
    sheet_df = sync.report_sync(
        spark, tables, replace(DEFAULT_RUN_SETTINGS, campaign_id=0), sheet_path=path
    )
    assert tuples(sheet_df) == tuples(tables["report_sheet"])
    assert "is empty" in caplog.text
    assert not Path(path).exists()


def test_sync_preserves_user_added_columns(spark, tables, path):
    original_df = tables["report_sheet"].withColumn(
        "called back?", F.col("row_pos").cast("string")
    )
    sheet_df = sync.report_sync(
        spark, tables.replacing(report_sheet=original_df), sheet_path=path
    )
    max_row_pos = max(row.row_pos for row in original_df.collect())
    for row in sheet_df.collect():
        assert row["called back?"] == (
            str(row.row_pos) if row.row_pos <= max_row_pos else ""
        )


def test_patched_sheet_matches_synced_sheet_excluding_appends(spark, awkward, tables):
    rows_by_position = {
        row.row_pos: list(row) for row in tables["report_sheet"].collect()
    }
    for cell in sync.sheet_cell_patch(spark, tables).collect():
        rows_by_position[cell.row_pos][cell.col_index] = cell.cell_text
    synced_rows = run_sql(awkward, sync_sql.REPORT_SYNC)
    assert_same_rows(
        rows_by_position.values(),
        [row for row in synced_rows if row[0] in rows_by_position],
    )


def test_backfill_is_idempotent(spark, tables, path):
    first_df, second_df = (
        sync.report_backfill_merge(spark, tables, sheet_path=path) for _ in range(2)
    )
    assert {row.merge_action for row in first_df.collect()} >= {"updated", "appended"}
    assert {row.merge_action for row in second_df.collect()} == {"kept", "unchanged"}
    assert tuples(second_df.drop("merge_action")) == tuples(
        first_df.drop("merge_action")
    )


def test_changed_settings_create_new_run_but_retry_does_not(spark, tables, path):
    new_url_settings = replace(
        DEFAULT_RUN_SETTINGS, recording_base_url="https://moved.example/"
    )
    stricter_settings = replace(
        DEFAULT_RUN_SETTINGS, rules=replace(DEFAULT_RUN_SETTINGS.rules, attempt_limit=3)
    )
    assert (
        len(
            {
                settings.run_id
                for settings in (
                    DEFAULT_RUN_SETTINGS,
                    new_url_settings,
                    stricter_settings,
                )
            }
        )
        == 3
    )

    runs = (DEFAULT_RUN_SETTINGS, new_url_settings, new_url_settings)
    first_df, corrected_df, retried_df = (
        sync.report_sync(spark, tables, settings, sheet_path=path) for settings in runs
    )
    assert not corrected_df.filter(
        F.col("recording_url").startswith("https://moved")
    ).isEmpty()
    assert corrected_df.count() == first_df.count()
    assert tuples(retried_df) == tuples(corrected_df)
    assert len(get_commit_metadata(spark, path)) == 2


def test_audit_table_compaction_preserves_all_runs(spark, tables, path, monkeypatch):
    monkeypatch.setattr(sync, "_AUDIT_FOLDERS", 2)
    for days in (1, 2, 3):
        sync.audit_run(
            open_sheet(tables), replace(DEFAULT_RUN_SETTINGS, days_back=days), path
        )
    audit_table = VersionedTable(spark, path)
    assert (audit_table.read().count(), len(audit_table.folders())) == (3, 2)


def test_catch_up_resumes_from_first_unfinished_run(spark, awkward, tables, path):
    with stopping_at_commit(3):
        sync.report_sync_catch_up(spark, tables, sheet_path=path)
    completed_commits = VersionedTable(spark, path).history
    assert len(completed_commits) == 2

    sheet_df = sync.report_sync_catch_up(spark, tables, sheet_path=path)
    assert_matches_sql(sheet_df, awkward, sync_sql.REPORT_SYNC_CATCH_UP)
    history = VersionedTable(spark, path).history
    assert history[:2] == completed_commits
    run_dates = [commit.run_id.split()[1][:10] for commit in history]
    assert run_dates == ["2024-12-30", "2025-01-06", "2025-01-13", "2025-01-20"]
    appended_count = sum(commit.facts["appended_rows"] for commit in history)
    assert appended_count == sheet_df.count() - tables["report_sheet"].count()


def test_monthly_sync_does_not_rewrite_unaffected_partitions(
    spark, awkward, tables, path
):
    sheet = MonthPartitionedSheet(tables, path)
    sheet.import_if_new()
    paths_before = set(sheet.table.paths())
    mtimes_before = get_file_mtimes(Path(path))
    sync.report_sync_by_month(spark, tables, sheet_path=path)
    months_df = sync.report_sync_by_month(spark, tables, sheet_path=path)
    assert_matches_sql(months_df, awkward, sync_sql.REPORT_SYNC_BY_MONTH)

    retained_paths = paths_before & set(VersionedTable(spark, path).paths())
    unchanged_months = {
        row.recruited_month for row in months_df.collect() if not row.rewritten
    }
    assert (
        {folder.rpartition("=")[2] for folder in retained_paths}
        == unchanged_months
        > {"unknown"}
    )
    assert mtimes_before.items() <= get_file_mtimes(Path(path)).items()


@parametrize_partitioning
def test_sheet_compaction_is_idempotent(spark, awkward, tables, path, by_month):
    open_sheet(tables, path, by_month).import_if_new()
    first_df = sheet_compaction(spark, tables, sheet_path=path)
    assert_matches_sql(first_df, awkward, sheet_sql.SHEET_COMPACTION)
    second_df = sheet_compaction(spark, tables, sheet_path=path)
    assert all(row.row_pos == row.old_row_pos for row in second_df.collect())
    sheet = open_sheet(tables, path)
    assert tuples(sheet.read()) == tuples(first_df.drop("old_row_pos"))
    assert sheet.next_position() == first_df.count() + 2


@parametrize_partitioning
def test_consolidating_twice_appends_each_lead_once(
    spark, awkward, tables, path, by_month
):
    open_sheet(tables, path, by_month).import_if_new()
    with stopping_at_commit(1):
        worksheet_consolidation(spark, tables, sheet_path=path)
    appended_df = worksheet_consolidation(spark, tables, sheet_path=path)
    assert_matches_sql(appended_df, awkward, worksheets_sql.WORKSHEET_CONSOLIDATION)
    assert not appended_df.isEmpty()
    assert worksheet_consolidation(spark, tables, sheet_path=path).collect() == []
    expected_df = tables["report_sheet"].unionByName(appended_df.drop("sheet_name"))
    assert tuples(open_sheet(tables, path).read()) == tuples(expected_df)
