"""Test that catch-up runs reuse leads, orders and historical sheet rows across a backfill."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from pledgeline.operators.skew import HOT_KEY_ROWS_SETTING
from pledgeline.plans.sync import report_sync_catch_up, sync_sheet
from pledgeline.settings import DEFAULT_RUN_SETTINGS
from pledgeline.sinks.sheets import open_sheet
from pledgeline.sources.tables import Tables
from tests.support import (
    LARGE_DATA_CONFIG,
    configured,
    counted_work,
    tuples,
    write_tables,
)
from tests.test_report import LEAD, SAMPLE_ORDER
from tests.test_report import BASE_TABLES as ONE_DONOR

NUM_LEADS = 1_000


def test_additional_run_shuffles_only_report_and_sheet_rows_and_ids(spark, tmp_path):
    leads = [
        ONE_DONOR["leads"][0] | {"lead_pk": n, "result_id": str(n)}
        for n in range(NUM_LEADS)
    ]
    folder = write_tables(tmp_path, ONE_DONOR | {"leads": leads})
    shuffle_counts = []
    with configured(spark, LARGE_DATA_CONFIG | {HOT_KEY_ROWS_SETTING: 100}):
        for num_runs in (1, 2):
            with counted_work(spark) as metrics:
                sheet_df = report_sync_catch_up(
                    spark, folder, runs=num_runs, every=timedelta(hours=1)
                )
            assert sheet_df.count() == NUM_LEADS
            shuffle_counts.append(metrics["shuffled"])
    assert shuffle_counts[1] - shuffle_counts[0] < 3.5 * NUM_LEADS


def test_additional_run_reads_and_writes_only_rows_in_its_window(spark, tmp_path):
    leads = [LEAD | {"lead_pk": n, "result_id": str(n)} for n in range(NUM_LEADS)]
    orders = [SAMPLE_ORDER | {"external_id": str(n)} for n in range(10 * NUM_LEADS)]
    old_rows = [
        {"row_pos": n + 2, "recruited_on": "1-1-2020"} for n in range(10 * NUM_LEADS)
    ]
    sources = ONE_DONOR | {
        "leads": leads,
        "crm_orders": orders,
        "report_sheet": old_rows,
    }
    folder = write_tables(tmp_path, sources)
    run_metrics = []
    with configured(spark, LARGE_DATA_CONFIG | {HOT_KEY_ROWS_SETTING: 100}):
        for num_runs in (1, 2):
            with counted_work(spark) as metrics:
                sheet_df = report_sync_catch_up(
                    spark, folder, runs=num_runs, every=timedelta(hours=1)
                )
            assert sheet_df.count() == len(leads) + len(old_rows)
            run_metrics.append(metrics)
    incremental_cost = run_metrics[1] - run_metrics[0]
    assert incremental_cost["read"] < 4.5 * NUM_LEADS
    assert incremental_cost["written"] == NUM_LEADS
    assert incremental_cost["shuffled"] < 2.5 * NUM_LEADS


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONFIG], ids=["small", "large"])
def test_catch_up_versions_match_sequential_syncs_on_edge_cases(
    spark, tmp_path, settings
):
    # These donors are synthetic test data. All of them are imported after the first run.
    ids = [None, "", *["hot"] * 20, *map(str, range(20))]
    raw_dates = ["20-12-2024", "30-12-2024", "12-12-2024", None, "soon"]
    recent_import = {"imported_at": datetime(2025, 1, 10)}
    sources = ONE_DONOR | {
        "leads": [
            LEAD
            | recent_import
            | {"lead_pk": n, "result_id": key, "recruited_on_raw": raw_dates[n % 2]}
            for n, key in enumerate(ids)
        ],
        "crm_orders": [
            SAMPLE_ORDER
            | {"external_id": key, "branch_id": branch_id, "ordered_at": ordered_at}
            for key in ids
            for branch_id, ordered_at in [
                (1, datetime(2024, 12, 22)),
                (2, SAMPLE_ORDER["ordered_at"]),
                (1, None),
            ]
        ],
        "report_sheet": [
            {"row_pos": n + 2, "result_id": key, "recruited_on": raw_dates[n % 5]}
            for n, key in enumerate(ids)
        ],
    }
    tables = Tables.from_folder(spark, write_tables(tmp_path / "in", sources))
    with configured(spark, settings):
        report_sync_catch_up(spark, tables, runs=3, sheet_path=f"{tmp_path}/sheet")
    catch_up_sheet = open_sheet(tables, f"{tmp_path}/sheet")
    sequential_sheet = open_sheet(tables)
    noop_commit, *commits = catch_up_sheet.table.history
    assert noop_commit.write is None
    for commit, weeks_ago in zip(commits, (1, 0), strict=True):
        run_settings = replace(
            DEFAULT_RUN_SETTINGS,
            as_of=DEFAULT_RUN_SETTINGS.as_of - timedelta(weeks=weeks_ago),
        )
        expected = sync_sheet(tables, sequential_sheet, run_settings)
        assert commit.facts == expected.facts
        assert tuples(catch_up_sheet.read(commit.version)) == tuples(
            sequential_sheet.read()
        )
        actions_df = catch_up_sheet.after_merge(commit.run_id)
        assert tuples(actions_df) == tuples(
            sequential_sheet.after_merge(expected.run_id)
        )
    assert not set(catch_up_sheet.table.paths()) & set(
        catch_up_sheet.table.retired_paths()
    )
