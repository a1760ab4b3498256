"""DuckDB SQL equivalents of the ``calls`` plans, using the default run settings."""

from __future__ import annotations

from pledgeline.plans.common_sql import (
    AGENT_NAME,
    REACHED_CODES,
    week_start_sql,
    seconds_between_sql,
    trim_spaces_sql,
)
from pledgeline.plans.dialer_sql import CALLS_PER_LEAD, LEADS_WITH_OUTCOMES

CALL_ATTEMPT_SEQUENCE = f"""
SELECT call_pk, lead_pk, row_number() OVER in_order AS attempt_no,
       {seconds_between_sql("lag(finished_at) OVER in_order", "finished_at")} AS gap_seconds,
       count(*) OVER (PARTITION BY lead_pk ORDER BY epoch_us(finished_at)
                      RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS calls_24h
FROM calls
WHERE lead_pk IS NOT NULL AND finished_at IS NOT NULL
WINDOW in_order AS (PARTITION BY lead_pk ORDER BY finished_at, call_pk)
"""

CALL_ATTEMPT_YIELD = f"""
WITH tries AS (
    SELECT least(calls_made, 9) AS attempts, last_result_code IN {REACHED_CODES} AS reached,
           CAST(unnest(range(1, least(calls_made, 9) + 1)) AS INTEGER) AS attempt_no
    FROM leads JOIN ({CALLS_PER_LEAD}) USING (lead_pk)
)
SELECT *, 1 - product(1 - reach_rate) OVER (ORDER BY attempt_no) AS cumulative_reach
FROM (SELECT attempt_no, count(*) AS leads_tried,
             count(*) FILTER (reached AND attempts = attempt_no) AS leads_reached,
             leads_reached / leads_tried AS reach_rate
      FROM tries GROUP BY attempt_no)
"""

CALL_HOUR_REACH = f"""
WITH timed AS (
    SELECT finished_at,
           EXISTS (SELECT 1 FROM leads
                   WHERE last_call_pk = call_pk AND last_result_code IN {REACHED_CODES}) AS success
    FROM calls WHERE finished_at IS NOT NULL
)
SELECT CAST(isodow(finished_at) AS INTEGER) AS iso_weekday,
       CAST(hour(finished_at) AS INTEGER) AS hour_of_day,
       count(*) AS call_count, count(*) FILTER (success) AS success_count,
       success_count / call_count AS success_rate,
       success_rate / (SELECT nullif(avg(CAST(success AS INTEGER)), 0) FROM timed) AS lift
FROM timed
GROUP BY 1, 2
"""

CALL_AGES = f"""
SELECT c.*, {seconds_between_sql("imported_at", "finished_at")} AS age
FROM calls c JOIN leads l ON l.lead_pk = c.lead_pk
WHERE finished_at >= imported_at
"""

TIME_TO_FIRST_CALL = f"""
SELECT {week_start_sql("imported_at")} AS import_week, count(*) AS lead_count, count(wait) AS called_count,
       count(*) FILTER (wait <= 172800) AS within_48h,
       quantile_cont(wait, 0.5) AS median_wait, quantile_cont(wait, 0.9) AS p90_wait
FROM leads
LEFT JOIN (SELECT lead_pk, min(age) AS wait FROM ({CALL_AGES}) GROUP BY lead_pk) USING (lead_pk)
WHERE imported_at IS NOT NULL
GROUP BY 1
"""

OPEN_LEAD_QUEUE = f"""
WITH open_leads AS (
    SELECT lead_pk, result_id,
           EXISTS (SELECT 1 FROM result_codes
                   WHERE campaign_id = 18 AND result_code = last_result_code
                     AND {trim_spaces_sql("export_code")} = 'TB') AS callback,
           (SELECT count(*) FROM calls WHERE calls.lead_pk = leads.lead_pk) AS attempts,
           (SELECT max(finished_at) FROM calls WHERE calls.lead_pk = leads.lead_pk)
               AS last_attempt_at
    FROM leads
    WHERE sys_status = 1 AND result_id IS NOT NULL AND eligibility_marker IS NOT NULL
      AND imported_at < DATE '2025-01-21'
)
SELECT *, row_number() OVER (ORDER BY callback DESC, attempts, last_attempt_at NULLS FIRST, lead_pk)
              AS queue_pos
FROM open_leads
WHERE callback OR attempts < 6
"""

_RECORDED_CALLS = "SELECT * FROM calls SEMI JOIN recordings USING (call_pk, project_pk)"

RECORDING_REVIEW_SAMPLE = f"""
SELECT call_pk, agent_pk, {week_start_sql("finished_at")} AS call_week,
       CAST(row_number() OVER (PARTITION BY agent_pk, call_week
                               ORDER BY sha256(CAST(call_pk AS VARCHAR))) AS INTEGER) AS draw_no,
       count(*) OVER (PARTITION BY agent_pk, call_week) AS candidate_count
FROM ({_RECORDED_CALLS})
WHERE agent_pk IS NOT NULL AND finished_at IS NOT NULL
QUALIFY draw_no <= 3
"""

AGENT_SCORECARD = f"""
WITH credited AS (
    SELECT agent_pk, reached, dropped
    FROM ({LEADS_WITH_OUTCOMES}) JOIN calls ON call_pk = last_call_pk
)
SELECT *, call_count / nullif(reached_count, 0) AS calls_per_reach
FROM (
    SELECT agent_pk, {AGENT_NAME} AS agent_name,
           (SELECT count(*) FROM calls WHERE agent_pk = a.agent_pk) AS call_count,
           (SELECT count(DISTINCT lead_pk) FROM calls WHERE agent_pk = a.agent_pk) AS leads_called,
           (SELECT count(DISTINCT CAST(finished_at AS DATE)) FROM calls WHERE agent_pk = a.agent_pk)
               AS active_days,
           (SELECT count(*) FROM ({_RECORDED_CALLS}) WHERE agent_pk = a.agent_pk) AS recorded_calls,
           (SELECT count(*) FROM credited WHERE agent_pk = a.agent_pk AND reached = 'Ja')
               AS reached_count,
           (SELECT count(*) FROM credited WHERE agent_pk = a.agent_pk AND dropped = 'Ja')
               AS dropped_count
    FROM agents a
)
"""

AMOUNT_REVISIONS = f"""
SELECT agent_pk, count(*) AS revised_count,
       count(*) FILTER (revised > original) AS raised_count,
       count(*) FILTER (revised < original) AS lowered_count,
       count(*) FILTER (original >= 500 AND revised < 500) AS below_minimum_count,
       CAST(sum(revised) - sum(original) AS BIGINT) AS net_change
FROM ({LEADS_WITH_OUTCOMES}) LEFT JOIN calls ON call_pk = last_call_pk
WHERE original IS NOT NULL AND revised IS NOT NULL
GROUP BY agent_pk
"""
