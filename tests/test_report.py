"""Test the lead report and its parameters on hand-written tables."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, datetime

import pytest

from pledgeline.plans.dialer import build_lead_details
from pledgeline.plans.quality import QuarantineError, lead_screening
from pledgeline.plans.report import lead_report, report_full_rebuild
from pledgeline.plans.report_sql import LEAD_REPORT, build_report_sql
from pledgeline.plans.sync import report_sync, report_sync_catch_up
from pledgeline.settings import DEFAULT_RUN_SETTINGS, OutcomeRules, RunSettings
from pledgeline.sinks.versioned import VersionedTable
from pledgeline.sources.tables import Tables
from tests.support import assert_matches_sql, stopping_at_commit, tuples, write_tables

CALLED_AT = datetime(2025, 1, 3, 9, 5, 59)

# These names and personal details are synthetic test data.
LEAD = {
    "lead_pk": 1,
    "result_id": "77",
    "recruiter": "Ann",
    "recruited_on_raw": "30-12-2024",
    "amount_raw": "7,50",
    "note": "ring after six",
    "eligibility_marker": "",
    "sys_status": 1,
    "last_result_code": "401",
    "last_call_pk": 1,
    "imported_at": datetime(2024, 12, 31),
}
RECORDING = {
    "call_pk": 1,
    "project_pk": 41,
    "ended_at": CALLED_AT,
    "file_name": "20250103-1 ",
}
SAMPLE_ORDER = {
    "external_id": "77",
    "client_project_id": 1,
    "ordered_at": datetime(2024, 12, 23),
}
BASE_TABLES = {
    "leads": [LEAD],
    "calls": [
        {
            "call_pk": n,
            "lead_pk": 1,
            "agent_pk": 1,
            "project_pk": 41,
            "finished_at": CALLED_AT,
        }
        for n in range(3)
    ],
    "recordings": [
        RECORDING,
        {**RECORDING, "ended_at": datetime(2025, 1, 3), "file_name": "earlier"},
    ],
    "agents": [
        {"agent_pk": 1, "first_name": "Eva", "infix": "de", "last_name": "Proef"}
    ],
    "result_codes": [
        {
            "campaign_id": 18,
            "result_code": "401",
            "export_code": " GG",
            "caption": "Rang out",
        },
        {
            "campaign_id": 19,
            "result_code": "401",
            "export_code": "VM",
            "caption": "Other",
        },
    ],
    "crm_orders": [
        {**SAMPLE_ORDER, "branch_id": 1, "order_status_id": 4},
        {**SAMPLE_ORDER, "branch_id": 2, "order_status_id": 2},
        {**SAMPLE_ORDER, "branch_id": 2, "order_status_id": 4, "client_project_id": 2},
    ],
    "branches": [{"id": 1, "name": "North\t"}, {"id": 2, "name": "South"}],
    "client_projects": [{"id": 1, "client_id": 11}, {"id": 2, "client_id": 12}],
    "crm_clients": [{"id": 11}, {"id": 12}],
    "order_statuses": [{"id": 2}, {"id": 4}],
}


def build_single_report_row(
    spark, data_dir, settings=DEFAULT_RUN_SETTINGS, **overrides
) -> dict:
    (row,) = lead_report(
        spark, write_tables(data_dir, {**BASE_TABLES, **overrides}), settings
    ).collect()
    return row.asDict()


def test_single_donor_report_end_to_end(spark, tmp_path):
    assert build_single_report_row(spark, tmp_path) == {
        "result_id": "77",
        "recruiter": "Ann",
        "agent_name": "Eva de Proef",
        "recruited_on": date(2024, 12, 30),
        "last_called_at": CALLED_AT,
        "branch": "North",
        "status": "GG",
        "status_label": "Rang out",
        "amount": 750,
        "call_count": 3,
        "remark": "ring after six",
        "drop_reason": None,
        "reached": "Loopt nog",
        "dropped": "Loopt nog",
        "recording_url": "https://recordings.example/2025-01-03/20250103-1.mp3",
        "crm_status": "Afval",
        "iso_week": 1,
        "cal_month": 12,
        "iso_year": 2025,
        "iso_quarter": 1,
    }


def test_duplicate_recording_doubles_call_count(spark, tmp_path):
    row = build_single_report_row(spark, tmp_path, recordings=[RECORDING, RECORDING])
    assert (row["call_count"], row["status"]) == (6, "999")


def test_shared_call_with_tied_recordings_avoids_join_explosion(spark, tmp_path):
    leads = [{**LEAD, "lead_pk": n, "result_id": str(n)} for n in range(100)]
    recordings = [
        {**RECORDING, "file_name": f"2025{n}-{n}"} for n in (*range(200), 7, 8)
    ]
    data_dir = write_tables(
        tmp_path, {**BASE_TABLES, "leads": leads, "recordings": recordings}
    )
    tables = Tables.from_folder(spark, data_dir)
    assert build_lead_details(
        tables["leads"], tables, DEFAULT_RUN_SETTINGS
    ).count() == 2 * len(leads)
    assert_matches_sql(lead_report(spark, tables), data_dir, LEAD_REPORT)


def test_report_matches_sql_with_duplicate_leads_calls_and_recording_names(
    spark, tmp_path
):
    rng = random.Random(0)
    leads, calls, recordings = [], [], []
    for key in range(600):
        donor_id = key // 3
        leads.append(
            {
                **LEAD,
                "lead_pk": key,
                "result_id": str(donor_id),
                "last_call_pk": key * 2,
            }
        )
        calls += [
            {**BASE_TABLES["calls"][0], "call_pk": key * 2 + n, "lead_pk": key}
            for n in (0, 1)
        ]
        file_names = rng.choices(
            [None, *(f"{donor_id}-{n}" for n in range(7))], k=rng.randrange(6)
        )
        recordings += [
            {**RECORDING, "call_pk": key * 2, "file_name": name} for name in file_names
        ]
    data_dir = write_tables(
        tmp_path,
        {**BASE_TABLES, "leads": leads, "calls": calls, "recordings": recordings},
    )
    assert_matches_sql(lead_report(spark, data_dir), data_dir, LEAD_REPORT)


def test_catch_up_after_regular_sync_ends_with_latest_values(spark, tmp_path):
    reimported_lead = {
        **LEAD,
        "lead_pk": 2,
        "recruiter": "Abe",
        "imported_at": datetime(2025, 1, 19),
    }
    data_dir = write_tables(tmp_path, {**BASE_TABLES, "leads": [LEAD, reimported_lead]})
    sheet_path = f"{tmp_path}/sheet"
    synced = tuples(report_sync(spark, data_dir, sheet_path=sheet_path))
    assert (
        tuples(report_sync_catch_up(spark, data_dir, runs=2, sheet_path=sheet_path))
        == synced
    )


def test_unregistered_client_has_no_orders(spark, tmp_path):
    row = build_single_report_row(spark, tmp_path, crm_clients=[{"id": 12}])
    assert (row["branch"], row["crm_status"]) == (None, None)


def test_client_campaign_recording_url_and_rules_are_configurable(spark, tmp_path):
    settings = replace(
        DEFAULT_RUN_SETTINGS,
        client_id=12,
        campaign_id=19,
        recording_base_url="https://calls.example/",
        rules=OutcomeRules(voicemail_label="Machine", open_sys_status=7),
    )
    row = build_single_report_row(spark, tmp_path, settings)
    actual = [row[name] for name in ("branch", "crm_status", "status_label", "reached")]
    assert actual == ["South", "Goedgekeurd", "Machine", "Nee"]
    assert row["recording_url"].startswith("https://calls.example/")


def test_report_matches_sql_for_custom_as_of_date(spark, awkward):
    report_df = lead_report(
        spark, awkward, RunSettings(as_of=datetime(2024, 12, 30, 12))
    )
    assert_matches_sql(report_df, awkward, build_report_sql(date(2024, 12, 30)))


def test_report_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="leads.parquet"):
        lead_report(spark, str(tmp_path))


def test_full_rebuild_overwrites_table_partitioned_by_year_and_month(spark, tmp_path):
    data_dir = write_tables(tmp_path / "source", BASE_TABLES)
    output_path = f"{tmp_path}/report"
    with stopping_at_commit(1, after=True):
        report_full_rebuild(spark, data_dir, output_path=output_path)
    stored_df = report_full_rebuild(spark, data_dir, output_path=output_path)
    assert stored_df.count() == 1
    assert all(
        "/recruited_year=2024/recruited_month=12/" in file
        for file in stored_df.inputFiles()
    )


def test_screening_quarantines_invalid_leads_with_raw_values(spark, tmp_path):
    leads = [
        LEAD,
        {**LEAD, "lead_pk": 2, "recruited_on_raw": "31-2-2025"},
        {**LEAD, "lead_pk": 3, "amount_raw": "ten"},
        {**LEAD, "lead_pk": 4, "result_id": None},
    ]
    lead_screening(spark, write_tables(tmp_path / "clean", BASE_TABLES), strict=True)
    data_dir = write_tables(tmp_path / "faulty", {**BASE_TABLES, "leads": leads})
    with pytest.raises(QuarantineError, match="2 leads"):
        lead_screening(
            spark, data_dir, output_path=f"{tmp_path}/quarantine", strict=True
        )
    quarantine_df = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    assert tuples(
        quarantine_df.select("lead_pk", "recruited_on_raw", "amount_raw", "verdict")
    ) == [
        (2, "31-2-2025", "7,50", "bad_date"),
        (3, "30-12-2024", "ten", "eligible"),
    ]
