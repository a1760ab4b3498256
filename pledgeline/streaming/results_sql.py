"""DuckDB SQL for the expected final result of each streaming job under the default run settings."""

from __future__ import annotations

from pledgeline.plans.common_sql import (
    HAS_INVALID_AMOUNT,
    ORDER_STATUS_LABEL,
    recording_url_sql,
    trim_spaces_sql,
)
from pledgeline.plans.dialer_sql import LEADS_WITH_OUTCOMES
from pledgeline.plans.orders_sql import CLIENT_ORDERS
from pledgeline.plans.sync_sql import REPORT_SYNC, SHEET_AFTER_UPSERT

STREAM_REPORT_SYNC = f"""
SELECT if(merge_action = 'appended', NULL, row_pos) AS original_pos,
       * EXCLUDE (row_pos, merge_action)
FROM ({SHEET_AFTER_UPSERT})
"""

INCREMENTAL_SYNC = f"SELECT * EXCLUDE (row_pos) FROM ({REPORT_SYNC})"

STREAM_LEAD_INTAKE = f"""
SELECT CAST(imported_at AS DATE) AS import_day,
       CASE WHEN result_id IS NULL THEN 'no_result_id'
            WHEN eligibility_marker IS NULL THEN 'no_marker'
            WHEN recruited_on IS NULL THEN 'bad_date'
            WHEN {HAS_INVALID_AMOUNT} THEN 'bad_amount'
            ELSE 'accepted' END AS verdict,
       count(*) AS lead_count
FROM ({LEADS_WITH_OUTCOMES})
GROUP BY 1, 2
"""

STREAM_UNCALLED_LEADS = """
SELECT lead_pk, result_id, imported_at + INTERVAL 48 HOURS AS due_at
FROM leads
WHERE result_id IS NOT NULL AND eligibility_marker IS NOT NULL
  AND due_at <= TIMESTAMP '2025-01-20 12:00:00'
  AND NOT EXISTS (SELECT 1 FROM calls
                  WHERE calls.lead_pk = leads.lead_pk
                    AND finished_at BETWEEN imported_at AND imported_at + INTERVAL 48 HOURS)
"""

STREAM_CALL_COUNTS = """
WITH timed AS (
    SELECT *, row_number() OVER (PARTITION BY lead_pk ORDER BY finished_at, call_pk) AS attempt,
           count(*) OVER (PARTITION BY lead_pk) AS attempts
    FROM calls WHERE finished_at IS NOT NULL
)
SELECT lead_pk, call_count, latest.call_pk AS latest_call_pk, latest.agent_pk AS latest_agent_pk,
       latest.finished_at AS last_called_at, sixth.finished_at AS limit_hit_at
FROM (SELECT lead_pk, count(*) AS call_count FROM calls WHERE lead_pk IS NOT NULL GROUP BY lead_pk)
LEFT JOIN (SELECT * FROM timed WHERE attempt = attempts) latest USING (lead_pk)
LEFT JOIN (SELECT * FROM timed WHERE attempt = 6) sixth USING (lead_pk)
"""

STREAM_CALL_VOLUME = """
SELECT time_bucket(INTERVAL 15 MINUTES, finished_at) - to_minutes(minutes_before) AS window_start,
       project_pk, count(*) AS call_count, count(*) - count(agent_pk) AS unstaffed_count,
       count(DISTINCT agent_pk) AS agent_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_before FROM calls WHERE finished_at IS NOT NULL)
GROUP BY 1, 2
"""

STREAM_AGENT_SESSIONS = """
WITH gaps AS (
    SELECT agent_pk, finished_at,
           finished_at > lag(finished_at) OVER (PARTITION BY agent_pk ORDER BY finished_at)
                         + INTERVAL 30 MINUTES AS after_break
    FROM calls WHERE agent_pk IS NOT NULL AND finished_at IS NOT NULL
)
SELECT agent_pk, min(finished_at) AS first_call_at, max(finished_at) AS last_call_at,
       count(*) AS call_count
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY agent_pk ORDER BY finished_at)
                    AS session_no
      FROM gaps)
GROUP BY agent_pk, session_no
"""

STREAM_RECORDING_DEDUPE = f"""
SELECT DISTINCT call_pk, project_pk, ended_at, {trim_spaces_sql("file_name")} AS recording_name,
       {recording_url_sql("recording_name")} AS recording_url
FROM recordings
WHERE call_pk IS NOT NULL AND project_pk IS NOT NULL AND ended_at IS NOT NULL
  AND recording_name <> ''
"""

STREAM_CALL_RECORDING_MATCH = """
SELECT c.call_pk, finished_at, ended_at, file_name, ended_at IS NOT NULL AS matched
FROM calls c
LEFT JOIN recordings r
       ON r.call_pk = c.call_pk AND r.project_pk = c.project_pk
      AND ended_at BETWEEN finished_at - INTERVAL 10 MINUTES AND finished_at + INTERVAL 10 MINUTES
WHERE finished_at IS NOT NULL
"""

STREAM_CRM_STATUS_UPSERT = f"""
SELECT external_id AS result_id, ordered_at, {ORDER_STATUS_LABEL} AS crm_status, name AS branch
FROM ({CLIENT_ORDERS}) LEFT JOIN branches ON id = branch_id
WHERE external_id IS NOT NULL AND ordered_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY external_id
                           ORDER BY ordered_at DESC, order_status_id DESC NULLS LAST,
                                    branch_id DESC NULLS LAST) = 1
"""
