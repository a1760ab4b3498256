"""DuckDB SQL equivalents of the ``steps`` plans, using the default run settings."""

from __future__ import annotations

from pledgeline.plans import common_sql as sql
from pledgeline.plans.dialer_sql import (
    CALLS_PER_LEAD,
    LAST_TAKES,
    LEADS_WITH_OUTCOMES,
    WHOLE_HISTORY_EXTRACT,
)
from pledgeline.plans.orders_sql import (
    CLIENT_ORDERS,
    branch_lookup_sql,
    status_lookup_sql,
)
from pledgeline.plans.report_sql import (
    LEAD_REPORT,
    deduplicate_by_id_sql,
    render_report_sql,
    apply_status_rules_sql,
)
from pledgeline.plans.sync_sql import (
    SHEET_AFTER_UPSERT,
    SYNC_AUDIT_SUMMARY,
    WINDOW_ROWS,
)
from pledgeline.sources.schemas import DISPLAY_HEADERS, REPORT_COLUMNS

ORDER_KEYS = "SELECT external_id AS result_id, ordered_at, '' AS branch FROM crm_orders"

CALL_KEYS_AS_TEXT = """
SELECT * REPLACE (CAST(lead_pk AS VARCHAR) AS lead_pk, CAST(agent_pk AS VARCHAR) AS agent_pk)
FROM calls
"""

ORDERS_OF_CLIENT = f"SELECT *, CAST(11 AS BIGINT) AS client_id FROM ({CLIENT_ORDERS})"

MARKED_LEADS = """
SELECT lead_pk, result_id, eligibility_marker FROM leads
WHERE result_id IS NOT NULL AND eligibility_marker IS NOT NULL
"""

RECENT_ORDERS = (
    "SELECT * FROM crm_orders WHERE CAST(ordered_at AS DATE) >= DATE '2024-12-23'"
)

RECENTLY_RECRUITED_LEADS = f"""
SELECT lead_pk, recruited_on FROM ({LEADS_WITH_OUTCOMES}) WHERE recruited_on >= DATE '2024-12-24'
"""

IMPORTED_LEADS = """
SELECT lead_pk, imported_at FROM leads WHERE CAST(imported_at AS DATE) <= DATE '2025-01-20'
"""

LABELLED_ORDERS = f"""
SELECT external_id, order_status_id, {sql.ORDER_STATUS_LABEL} AS crm_status FROM crm_orders
"""

ROUTED_NOTES = f"SELECT lead_pk, remark, drop_reason FROM ({LEADS_WITH_OUTCOMES})"

REACHED_FLAGS = f"SELECT lead_pk, reached FROM ({LEADS_WITH_OUTCOMES})"

DROPPED_FLAGS = f"SELECT lead_pk, dropped FROM ({LEADS_WITH_OUTCOMES})"

OVERRIDDEN_STATUSES = f"""
SELECT result_id, status, status_label, call_count FROM ({apply_status_rules_sql(WHOLE_HISTORY_EXTRACT)})
"""

ORDERS_WITH_DIMENSIONS = """
SELECT o.*, name, client_id
FROM crm_orders o, branches b, client_projects p
WHERE b.id = branch_id AND p.id = client_project_id
  AND client_id IN (SELECT id FROM crm_clients)
  AND order_status_id IN (SELECT id FROM order_statuses)
"""

LEADS_WITH_RESULT_CODES = """
SELECT lead_pk, result_code, campaign_id, export_code, caption
FROM leads LEFT JOIN result_codes ON result_code = last_result_code
WHERE campaign_id = 18
"""

LEADS_WITH_LAST_CALL = """
SELECT l.lead_pk, last_call_pk, c.lead_pk AS called_lead_pk, c.agent_pk, project_pk, finished_at,
       first_name, infix, last_name
FROM leads l
LEFT JOIN calls c ON call_pk = last_call_pk
LEFT JOIN agents a ON a.agent_pk = c.agent_pk
"""

LEADS_WITH_CALL_TOTALS = f"""
SELECT lead_pk, calls_made AS call_count FROM leads LEFT JOIN ({CALLS_PER_LEAD}) USING (lead_pk)
"""

CALLS_WITH_LATEST_RECORDINGS = f"""
SELECT call_pk, project_pk, ended_at, file_name
FROM calls LEFT JOIN ({LAST_TAKES}) USING (call_pk, project_pk)
"""

LEADS_WITH_ORDER_STATUSES = f"""
SELECT DISTINCT lead_pk, result_id, crm_status
FROM leads LEFT JOIN ({status_lookup_sql("0001-01-01")}) USING (result_id)
"""

SHEET_WITH_CURRENT_BRANCHES = f"""
SELECT s.* REPLACE (b.branch AS branch)
FROM report_sheet s
LEFT JOIN (SELECT result_id, min({sql.strip_whitespace_sql("branch")}) AS branch
           FROM ({branch_lookup_sql("0001-01-01")}) GROUP BY result_id) b
       ON b.result_id = s.result_id
"""

ORDERS_BESIDE_DIMENSIONS = """
SELECT external_id, b.id, name, p.id AS "id.1", client_id
FROM crm_orders
LEFT JOIN branches b ON b.id = branch_id
LEFT JOIN client_projects p ON p.id = client_project_id
"""

REPEATEDLY_CALLED_LEADS = f"""
SELECT lead_pk, calls_made AS call_count FROM ({CALLS_PER_LEAD}) WHERE calls_made > 1
"""

LAST_RECORDING_TIMES = """
SELECT call_pk, project_pk, max(ended_at) AS ended_at FROM recordings GROUP BY 1, 2
"""

CALLS_PER_ID = f"""
SELECT result_id, CAST(coalesce(sum(calls_made) FILTER (calls_made > 1), 1) AS BIGINT) AS call_count
FROM leads LEFT JOIN ({CALLS_PER_LEAD}) USING (lead_pk)
GROUP BY result_id
"""

ONE_EXTRACT_ROW_PER_ID = deduplicate_by_id_sql(
    f"SELECT * EXCLUDE (recording_name) FROM ({WHOLE_HISTORY_EXTRACT})",
    REPORT_COLUMNS[: REPORT_COLUMNS.index("recording_url")],
)

SHEET_IDS_IN_ORDER = "SELECT result_id, row_pos FROM report_sheet ORDER BY result_id"

LEAD_ADDRESSES = """
SELECT lead_pk, result_id, 1 + row_number() OVER (ORDER BY result_id NULLS LAST, lead_pk) AS row_pos
FROM leads
"""

AGENT_NAMES = f"SELECT agent_pk, {sql.AGENT_NAME} AS agent_name FROM agents"

TRIMMED_NOTES = f"""
SELECT lead_pk, {sql.trim_spaces_sql("note")} AS without_spaces,
       {sql.strip_whitespace_sql("note")} AS without_whitespace
FROM leads
"""

AMOUNTS_IN_FORCE = f"""
SELECT lead_pk, amount_override_raw, amount_raw, amount FROM ({LEADS_WITH_OUTCOMES})
"""

RECORDING_LINKS = f"""
SELECT call_pk, file_name, {sql.recording_url_sql(sql.trim_spaces_sql("file_name"))} AS recording_url FROM recordings
"""

TYPED_SHEET_DATES = f"""
SELECT row_pos, {sql.parse_date_sql("recruited_on")} AS recruited_on,
       {sql.parse_datetime_sql("last_called_at")} AS last_called_at
FROM report_sheet
"""

RECOVERED_LEAD_DATES = f"""
SELECT lead_pk, coalesce({sql.parse_multi_format_date_sql("cell")}, {sql.parse_serial_date_sql("cell")}) AS recruited_on
FROM (SELECT lead_pk, {sql.trim_spaces_sql("recruited_on_raw")} AS cell FROM leads)
"""

CALL_TIMES_AS_TEXT = """
SELECT call_pk, strftime(finished_at, '%d-%m-%Y') AS call_day,
       strftime(finished_at, '%d-%m-%Y %H:%M') AS call_time
FROM calls
"""

LEAD_CALENDAR = f"""
SELECT lead_pk, recruited_on, {sql.calendar_columns_sql("recruited_on")} FROM ({LEADS_WITH_OUTCOMES})
"""

CALL_QUARTERS = f"""
SELECT call_pk, iso_quarter FROM (SELECT call_pk, {sql.calendar_columns_sql("finished_at")} FROM calls)
"""

WINDOW_IDS = f"SELECT DISTINCT result_id FROM ({WINDOW_ROWS})"

ROWS_TO_UPDATE = f"SELECT * FROM ({LEAD_REPORT}) WHERE result_id IN ({WINDOW_IDS})"

ROWS_TO_APPEND = f"SELECT * FROM ({LEAD_REPORT}) WHERE result_id NOT IN ({WINDOW_IDS})"

SHEET_AFTER_UPDATES = (
    f"SELECT * FROM ({SHEET_AFTER_UPSERT}) WHERE merge_action <> 'appended'"
)

SHEET_AFTER_APPENDS = f"""
SELECT * EXCLUDE (row_pos) FROM report_sheet
UNION ALL
SELECT *, '' FROM ({render_report_sql(ROWS_TO_APPEND)})
"""

UPSERT_COUNTS = f"SELECT * EXCLUDE (as_of) FROM ({SYNC_AUDIT_SUMMARY})"

SHEET_CELLS = f"""
SELECT row_pos, CAST(unnest(range(1, 21)) AS INTEGER) AS col_index,
       unnest([{sql.format_each("{0}", REPORT_COLUMNS)}]) AS cell_text
FROM report_sheet
"""

_UNDER_HEADINGS = ", ".join(
    f'{name} AS "{header}"' for name, header in DISPLAY_HEADERS.items()
)

SHEET_UNDER_DISPLAY_HEADERS = f"""
SELECT CAST(row_pos AS VARCHAR) AS row_pos, {_UNDER_HEADINGS}, manual_note FROM report_sheet
"""
