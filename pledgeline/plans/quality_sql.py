"""DuckDB SQL equivalents of the ``quality`` plans, for the default run settings."""

from __future__ import annotations

from pledgeline.plans.common_sql import (
    HAS_INVALID_AMOUNT,
    REACHED_CODES,
    format_each,
    parse_timestamp_strict_sql,
    seconds_between_sql,
    trim_spaces_sql,
)
from pledgeline.plans.dialer_sql import LAST_TAKES, LEADS_WITH_OUTCOMES, NEWEST_LEADS
from pledgeline.plans.orders_sql import CLIENT_ORDERS
from pledgeline.plans.report_sql import LEAD_REPORT

_CAMPAIGN_CODES = "SELECT result_code FROM result_codes WHERE campaign_id = 18"

LEAD_SCREENING = f"""
SELECT lead_pk,
       CASE WHEN result_id IS NULL THEN 'no_result_id'
            WHEN eligibility_marker IS NULL THEN 'no_marker'
            WHEN recruited_on IS NULL THEN 'bad_date'
            WHEN imported_at IS NULL OR imported_at >= DATE '2025-01-21' THEN 'not_imported'
            WHEN (last_result_code IN ({_CAMPAIGN_CODES})) IS NOT TRUE THEN 'no_code'
            WHEN recruited_on < DATE '2024-12-24' THEN 'too_old'
            ELSE 'eligible' END AS verdict,
       {HAS_INVALID_AMOUNT} AS bad_amount
FROM ({LEADS_WITH_OUTCOMES})
"""


def _foreign_key_audit_sql(name: str, parent_keys_sql: str) -> str:
    return f"""
    SELECT '{name}' AS link_name, count(*) AS total_rows, count(*) - count(v) AS null_rows,
           count(v) FILTER (missing) AS orphan_rows,
           count(DISTINCT v) FILTER (missing) AS orphan_values
    FROM (SELECT {name} AS v, ({name} IN ({parent_keys_sql})) IS NOT TRUE AS missing
          FROM {name.split(".")[0]})
    """


SOURCE_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        _foreign_key_audit_sql("leads.last_call_pk", "SELECT call_pk FROM calls"),
        _foreign_key_audit_sql("leads.last_result_code", _CAMPAIGN_CODES),
        _foreign_key_audit_sql("calls.lead_pk", "SELECT lead_pk FROM leads"),
        _foreign_key_audit_sql("calls.agent_pk", "SELECT agent_pk FROM agents"),
        _foreign_key_audit_sql("recordings.call_pk", "SELECT call_pk FROM calls"),
        _foreign_key_audit_sql("crm_orders.branch_id", "SELECT id FROM branches"),
        _foreign_key_audit_sql(
            "crm_orders.client_project_id", "SELECT id FROM client_projects"
        ),
        _foreign_key_audit_sql(
            "crm_orders.order_status_id", "SELECT id FROM order_statuses"
        ),
        _foreign_key_audit_sql(
            "client_projects.client_id", "SELECT id FROM crm_clients"
        ),
        _foreign_key_audit_sql("report_sheet.result_id", "SELECT result_id FROM leads"),
    ]
)

_TYPED_VALUES = format_each(
    "SELECT '{0}' AS field_name, {0} AS v FROM leads",
    ("result_id", "recruited_on_raw", "amount_raw", "amount_override_raw"),
    " UNION ALL ",
)

LEAD_FIELD_PROFILE = f"""
SELECT field_name,
       regexp_replace(regexp_replace(v, '[A-Za-z]+', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*) AS lead_count, count(DISTINCT v) AS value_count,
       count(*) / (SELECT count(*) FROM leads) AS share, min(v) AS example
FROM ({_TYPED_VALUES})
GROUP BY 1, 2
"""

DIALER_CRM_RECONCILIATION = f"""
WITH latest AS (
    SELECT external_id AS result_id, order_status_id,
           count(*) OVER (PARTITION BY external_id) AS orders
    FROM ({CLIENT_ORDERS}) WHERE external_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY external_id
                               ORDER BY ordered_at DESC NULLS LAST,
                                        order_status_id DESC NULLS LAST) = 1
)
SELECT result_id, lead_pk, reached, dropped, coalesce(orders, 0) AS order_count, order_status_id,
       CASE WHEN lead_pk IS NULL THEN 'no_lead'
            WHEN orders IS NULL THEN 'no_order'
            WHEN dropped = 'Ja' AND order_status_id IN (1, 4) THEN 'dropped_but_live'
            WHEN reached = 'Ja' AND dropped = 'Nee' AND order_status_id = 2 THEN 'kept_but_dropped'
            ELSE 'no_conflict' END AS verdict
FROM ({NEWEST_LEADS}) FULL JOIN latest USING (result_id)
"""

RESULT_ID_CONFLICTS = f"""
SELECT result_id,
       count(*) FILTER (origin = 'lead') AS lead_rows,
       count(*) FILTER (origin = 'order') AS order_rows,
       count(*) FILTER (origin = 'sheet') AS sheet_rows,
       count(DISTINCT last_result_code) AS code_count,
       count(DISTINCT order_status_id) AS status_count,
       count(DISTINCT branch_id) AS branch_count
FROM (SELECT 'lead' AS origin, result_id, last_result_code FROM leads
      UNION ALL BY NAME
      SELECT 'order' AS origin, external_id AS result_id, order_status_id, branch_id
      FROM ({CLIENT_ORDERS})
      UNION ALL BY NAME
      SELECT 'sheet' AS origin, result_id FROM report_sheet)
WHERE result_id IS NOT NULL
GROUP BY result_id
HAVING lead_rows > 1 OR order_rows > 1 OR sheet_rows > 1
"""

STALE_LAST_CALL_POINTERS = f"""
WITH latest AS (
    SELECT * FROM calls
    QUALIFY row_number() OVER (PARTITION BY lead_pk
                               ORDER BY finished_at DESC NULLS LAST, call_pk DESC) = 1
)
SELECT l.lead_pk, last_call_pk, latest.call_pk AS latest_call_pk,
       CASE WHEN last_call_pk IS NULL THEN 'unset'
            WHEN named.call_pk IS NULL THEN 'dangling'
            WHEN named.lead_pk IS DISTINCT FROM l.lead_pk THEN 'foreign'
            ELSE 'older' END AS problem,
       {seconds_between_sql("named.finished_at", "latest.finished_at")} AS lag_seconds
FROM leads l
LEFT JOIN latest ON latest.lead_pk = l.lead_pk
LEFT JOIN calls named ON named.call_pk = l.last_call_pk
WHERE last_call_pk IS DISTINCT FROM latest.call_pk
"""

INFLATED_CALL_COUNTS = f"""
SELECT result_id, status, call_count, calls_made,
       call_count >= 6 AND calls_made < 6 AS crosses_limit
FROM ({LEAD_REPORT})
JOIN (SELECT result_id, count(*) AS calls_made FROM leads JOIN calls USING (lead_pk) GROUP BY 1)
     USING (result_id)
WHERE call_count > calls_made
"""

_NAMED_DAY = parse_timestamp_strict_sql(
    "split_part(recording_name, '-', 1)", "[0-9]{8}", "%Y%m%d"
)

RECORDING_LINK_AUDIT = f"""
WITH takes AS (
    SELECT call_pk, project_pk, ended_at, min({trim_spaces_sql("file_name")}) AS recording_name
    FROM ({LAST_TAKES}) GROUP BY ALL
)
SELECT l.lead_pk, recording_name,
       CASE WHEN c.call_pk IS NULL THEN 'no_call'
            WHEN ended_at IS NULL THEN 'no_recording'
            WHEN coalesce(recording_name, '') = '' THEN 'no_name'
            WHEN {_NAMED_DAY} IS NULL THEN 'bad_date'
            WHEN {_NAMED_DAY} <> CAST(ended_at AS DATE) THEN 'other_day'
            ELSE 'ok' END AS finding
FROM leads l
LEFT JOIN calls c ON c.call_pk = l.last_call_pk
LEFT JOIN takes t ON t.call_pk = c.call_pk AND t.project_pk = c.project_pk
WHERE last_result_code IN {REACHED_CODES}
"""
