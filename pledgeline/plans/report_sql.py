"""The results of ``report`` in DuckDB SQL, for the default run.

Unlike the job, the SQL forms every pair of lead, status and branch before it chooses a row.
"""

from __future__ import annotations

from datetime import date, timedelta

from pledgeline.plans.common_sql import (
    calendar_columns_sql,
    format_each,
    recording_url_sql,
    strip_whitespace_sql,
)
from pledgeline.plans.dialer_sql import build_extract_sql
from pledgeline.plans.orders_sql import branch_lookup_sql, status_lookup_sql
from pledgeline.sources.schemas import REPORT_COLUMNS


def apply_status_rules_sql(rows: str) -> str:
    """The rows with ``status`` and ``status_label`` as the report shows them."""
    return f"""
    SELECT * REPLACE (CASE status WHEN 'VM' THEN 'Voicemail'
                                  WHEN '999' THEN 'Max belpogingen 8'
                                  WHEN 'TB' THEN 'Toekomstige terugbelafspraak'
                                  ELSE status_label END AS status_label)
    FROM (SELECT * REPLACE (if(status IN ('GG', 'IG') AND call_count >= 6, '999', status) AS status)
          FROM ({rows}))
    """


def deduplicate_by_id_sql(rows: str, columns: tuple[str, ...]) -> str:
    """One row per id: called last, then smallest in the given columns."""
    return f"""
    SELECT * FROM ({rows})
    QUALIFY row_number() OVER (
        PARTITION BY result_id
        ORDER BY last_called_at DESC NULLS LAST, {format_each("{0} NULLS LAST", columns)}) = 1
    """


def _report_sql(run_day: date, first_lead_day: date, first_order_day: date) -> str:
    paired = f"""
    SELECT e.* EXCLUDE (branch), crm_status,
           {strip_whitespace_sql("b.branch")} AS branch,
           {recording_url_sql("recording_name")} AS recording_url, {calendar_columns_sql("recruited_on")}
    FROM ({apply_status_rules_sql(build_extract_sql(str(run_day), str(first_lead_day)))}) e
    LEFT JOIN ({status_lookup_sql(str(first_order_day))}) s ON s.result_id = e.result_id
    LEFT JOIN ({branch_lookup_sql(str(first_order_day))}) b ON b.result_id = e.result_id
    """
    return f"SELECT {format_each('{0}', REPORT_COLUMNS)} FROM ({deduplicate_by_id_sql(paired, REPORT_COLUMNS)})"


def build_report_sql(run_day: date) -> str:
    """The report of a run at noon that looks 28 days back."""
    return _report_sql(
        run_day, run_day - timedelta(days=27), run_day - timedelta(days=28)
    )


def render_report_sql(report: str) -> str:
    """A report as sheet text."""
    return f"""
    SELECT {format_each("coalesce(CAST({0} AS VARCHAR), '') AS {0}", REPORT_COLUMNS)}
    FROM (SELECT * REPLACE (strftime(recruited_on, '%d-%m-%Y') AS recruited_on,
                            strftime(last_called_at, '%d-%m-%Y %H:%M') AS last_called_at)
          FROM ({report}))
    """


LEAD_REPORT = build_report_sql(date(2025, 1, 20))

REPORT_FULL_REBUILD = _report_sql(date(2025, 1, 20), date.min, date.min)

RENDERED_REPORT = render_report_sql(LEAD_REPORT)
