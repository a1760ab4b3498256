"""DuckDB SQL equivalents of the ``dialer`` plans, using the default run settings."""

from __future__ import annotations

from pledgeline.plans.common_sql import (
    AGENT_NAME,
    REACHED_CODES,
    REASON_CODES,
    STOP_CODES,
    parse_amount_sql,
    recording_url_sql,
    parse_date_sql,
    trim_spaces_sql,
)

LEADS_WITH_OUTCOMES = f"""
SELECT *,
       {parse_date_sql("recruited_on_raw")} AS recruited_on,
       {parse_amount_sql("amount_raw")} AS original,
       {parse_amount_sql("amount_override_raw")} AS revised,
       if(amount_override_raw IS NULL, original, revised) AS amount,
       if(last_result_code IN {REASON_CODES}, NULL, note) AS remark,
       if(last_result_code IN {REASON_CODES}, note, NULL) AS drop_reason,
       if(last_result_code IN {REACHED_CODES}, 'Ja', if(sys_status = 1, 'Loopt nog', 'Nee'))
           AS reached,
       CASE WHEN sys_status IS NULL THEN 'Nee'
            WHEN sys_status = 1 THEN 'Loopt nog'
            WHEN last_result_code IN {STOP_CODES} THEN 'Ja'
            WHEN last_result_code = '200' AND least(original, revised) < 500 THEN 'Ja'
            ELSE 'Nee' END AS dropped
FROM leads
"""

NEWEST_LEADS = f"""
SELECT * FROM ({LEADS_WITH_OUTCOMES})
WHERE lead_pk IN (SELECT max(lead_pk) FROM leads WHERE result_id IS NOT NULL GROUP BY result_id)
"""

CALLS_PER_LEAD = "SELECT lead_pk, count(*) AS calls_made FROM calls GROUP BY lead_pk"

LEAD_OUTCOMES = f"""
SELECT lead_pk, amount, remark, drop_reason, reached, dropped FROM ({LEADS_WITH_OUTCOMES})
"""

LEAD_LAST_CALL = f"""
SELECT l.lead_pk, c.finished_at AS last_called_at, {AGENT_NAME} AS agent_name,
       coalesce(calls_made, 1) AS call_count
FROM leads l
LEFT JOIN ({CALLS_PER_LEAD}) USING (lead_pk)
LEFT JOIN calls c ON c.call_pk = l.last_call_pk
LEFT JOIN agents USING (agent_pk)
"""

LAST_TAKES = """
SELECT * FROM recordings
WHERE call_pk IS NOT NULL AND project_pk IS NOT NULL AND ended_at IS NOT NULL
QUALIFY rank() OVER (PARTITION BY call_pk, project_pk ORDER BY ended_at DESC) = 1
"""

LATEST_RECORDINGS = f"""
SELECT call_pk, project_pk, ended_at, {trim_spaces_sql("file_name")} AS recording_name,
       {recording_url_sql("recording_name")} AS recording_url
FROM ({LAST_TAKES})
"""


def build_extract_sql(run_date: str, start_date: str) -> str:
    """Build the extract query for leads imported by ``run_date``, recruited from ``start_date``."""
    return f"""
    SELECT result_id, recruiter, {AGENT_NAME} AS agent_name, recruited_on,
           finished_at AS last_called_at, '' AS branch,
           {trim_spaces_sql("export_code")} AS status, {trim_spaces_sql("caption")} AS status_label, amount,
           CAST(coalesce(calls_summed, 1) AS BIGINT) AS call_count,
           remark, drop_reason, reached, dropped, {trim_spaces_sql("file_name")} AS recording_name
    FROM (
        SELECT l.* EXCLUDE (lead_pk, last_call_pk, imported_at), a.* EXCLUDE (agent_pk),
               export_code, caption, finished_at, file_name,
               sum(calls_made) FILTER (calls_made > 1) AS calls_summed
        FROM ({LEADS_WITH_OUTCOMES}) l
        JOIN result_codes ON campaign_id = 18 AND result_code = last_result_code
        LEFT JOIN ({CALLS_PER_LEAD}) n ON n.lead_pk = l.lead_pk
        LEFT JOIN calls c ON c.call_pk = l.last_call_pk
        LEFT JOIN agents a ON a.agent_pk = c.agent_pk
        LEFT JOIN ({LAST_TAKES}) r ON r.call_pk = c.call_pk AND r.project_pk = c.project_pk
        WHERE result_id IS NOT NULL AND eligibility_marker IS NOT NULL
          AND CAST(imported_at AS DATE) <= DATE '{run_date}' AND recruited_on >= DATE '{start_date}'
        GROUP BY ALL
    )
    """


LEAD_EXTRACT = build_extract_sql("2025-01-20", "2024-12-24")

WHOLE_HISTORY_EXTRACT = build_extract_sql("2025-01-20", "0001-01-01")
