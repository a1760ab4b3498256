"""Test call, recruitment and quality metrics on five leads against hand-calculated values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from pledgeline.catalog import JOBS
from tests.support import assert_same_rows, write_tables

MONDAY = datetime(2025, 1, 6, 9)
SECONDS_PER_HOUR = 3_600
JANUARY = date(2025, 1, 1)


def after(hours: float) -> datetime:
    return MONDAY + timedelta(hours=hours)


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row)) | constants for row in rows]


# All names and notes are synthetic test data.
TABLES = {
    "leads": table(
        "lead_pk result_id recruiter recruited_on_raw sys_status last_result_code last_call_pk "
        "amount_raw amount_override_raw note",
        (1, "10", "Ann", "1-1-2025", 2, "100", 1, "750", "10,00", None),
        (2, "20", " ANN", "1-1-2025", 2, "202", 3, "600", None, "Too  dear"),
        (3, "010", "ann", "29-1-2025", 2, "200", 5, "900", "4,99", "less"),
        (4, "40", "Bob", "5-1-2025", 1, None, None, None, None, None),
        (5, "50", "Bob", "5-1-2025", 1, "403", 5, "800", None, None),
        imported_at=MONDAY,
        eligibility_marker="",
    ),
    "calls": table(
        "call_pk lead_pk agent_pk finished_at",
        (1, 1, 1, after(1)),
        (2, 2, 1, after(-1)),
        (3, 2, 1, after(2)),
        (4, 2, 1, after(23)),
        (5, 3, None, after(49)),
        project_pk=41,
    ),
    "recordings": table("call_pk project_pk", (1, 41), (1, 41), (3, 42)),
    "agents": table(
        "agent_pk first_name infix last_name", (1, "Eva", "", "Proef"), (2, "Jo")
    ),
    "result_codes": table("campaign_id result_code export_code", (18, "403", "TB ")),
    "crm_orders": table(
        "external_id order_status_id",
        ("10", 2),
        ("20", 4),
        ("40", 1),
        ("60", 1),
        client_project_id=1,
        ordered_at=MONDAY,
    ),
    "client_projects": table("id client_id", (1, 11)),
}

EXPECTED = {
    "call_attempt_yield": [
        (1, 3, 2, 2 / 3, 2 / 3),
        (2, 1, 0, 0.0, 2 / 3),
        (3, 1, 1, 1.0, 1.0),
    ],
    "time_to_first_call": [
        (
            MONDAY.date(),
            5,
            3,
            2,
            2.0 * SECONDS_PER_HOUR,
            (2 + 0.8 * 47) * SECONDS_PER_HOUR,
        )
    ],
    "call_attempt_sequence": [
        (1, 1, 1, None, 1),
        (2, 2, 1, None, 1),
        (3, 2, 2, 3 * SECONDS_PER_HOUR, 2),
        (4, 2, 3, 21 * SECONDS_PER_HOUR, 2),
        (5, 3, 1, None, 1),
    ],
    "call_hour_reach": [
        (1, 8, 1, 0, 0.0, 0.0),
        (1, 10, 1, 1, 1.0, 5 / 3),
        (1, 11, 1, 1, 1.0, 5 / 3),
        (2, 8, 1, 0, 0.0, 0.0),
        (3, 10, 1, 1, 1.0, 5 / 3),
    ],
    "open_lead_queue": [(5, "50", True, 0, None, 1), (4, "40", False, 0, None, 2)],
    "amount_revisions": [(1, 1, 1, 0, 0, 250), (None, 1, 0, 1, 1, -401)],
    "agent_scorecard": [
        (1, "Eva Proef", 4, 2, 2, 1, 2, 1, 2.0),
        (2, "Jo  ", 0, 0, 0, 0, 0, 0, None),
    ],
    "recruiter_scorecard": [
        ("ann", 3, 3, 2, 1, 2 / 3, 600.0, None),
        ("bob", 2, 0, 0, 0, None, 800.0, None),
    ],
    "recruiter_rolling_dropout": [
        ("ann", JANUARY, 2, 2, 1, 0.5, 0.5),
        ("ann", date(2025, 1, 29), 1, 1, 1, 1.0, 1.0),
        ("bob", date(2025, 1, 5), 2, 0, 0, None, 0.5),
    ],
    "top_drop_reasons": [
        (JANUARY, "200", 1, "less", 1, 1.0),
        (JANUARY, "202", 1, "too dear", 1, 1.0),
    ],
    "stale_last_call_pointers": [
        (2, 3, 4, "older", 21 * SECONDS_PER_HOUR),
        (5, 5, None, "foreign", None),
    ],
    "duplicate_lead_clusters": [(1, 1, 3), (2, 2, 1), (3, 1, 3), (4, 4, 1), (5, 1, 3)],
    "dialer_crm_reconciliation": [
        ("10", 1, "Ja", "Nee", 1, 2, "kept_but_dropped"),
        ("20", 2, "Ja", "Ja", 1, 4, "dropped_but_live"),
        ("010", 3, "Ja", "Ja", 0, None, "no_order"),
        ("40", 4, "Loopt nog", "Loopt nog", 1, 1, "no_conflict"),
        ("50", 5, "Loopt nog", "Loopt nog", 0, None, "no_order"),
        ("60", None, None, None, 1, 1, "no_lead"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("five-leads"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_values(spark, folder, job):
    assert_same_rows(JOBS[job](spark, folder).collect(), EXPECTED[job])
