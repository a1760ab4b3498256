"""DuckDB SQL equivalents of the ``recruitment`` plans, for the default run settings."""

from __future__ import annotations

from pledgeline.plans.common_sql import (
    REASON_CODES,
    NORMALIZED_RECRUITER,
    WHITE_SPACE,
    calendar_columns_sql,
    month_start_sql,
    trim_spaces_sql,
)
from pledgeline.plans.dialer_sql import LEADS_WITH_OUTCOMES
from pledgeline.plans.report_sql import REPORT_FULL_REBUILD

_KEPT = "reached = 'Ja' AND dropped = 'Nee'"

RECRUITED_LEADS = f"""
SELECT * REPLACE ({NORMALIZED_RECRUITER} AS recruiter),
       reached = 'Ja' AND dropped IN ('Ja', 'Nee') AS decided
FROM ({LEADS_WITH_OUTCOMES})
WHERE {NORMALIZED_RECRUITER} IS NOT NULL
"""

WEEKLY_BRANCH_FUNNEL = f"""
SELECT iso_year, iso_week, branch, count(*) AS lead_count,
       count(*) FILTER (reached = 'Ja') AS reached_count,
       count(*) FILTER (dropped = 'Loopt nog') AS open_count,
       count(*) FILTER (dropped = 'Ja') AS dropped_count,
       count(*) FILTER ({_KEPT}) AS kept_count,
       count(*) FILTER ({_KEPT} AND crm_status = 'Goedgekeurd') AS approved_count,
       CAST(coalesce(sum(amount) FILTER ({_KEPT}), 0) AS BIGINT) AS kept_amount,
       dropped_count / nullif(dropped_count + kept_count, 0) AS dropout_rate
FROM ({REPORT_FULL_REBUILD})
GROUP BY 1, 2, 3
"""

CALENDAR_ROLLUP = f"""
SELECT CASE grouping(iso_year, iso_quarter, iso_week)
            WHEN 0 THEN 'week' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
       END AS period_level,
       iso_year, iso_quarter, iso_week,
       count(*) AS lead_count, count(DISTINCT result_id) AS id_count,
       count(*) FILTER (reached = 'Ja') AS reached_count,
       count(*) FILTER (dropped = 'Ja') AS dropped_count,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount_sum
FROM (SELECT *, {calendar_columns_sql("recruited_on")} FROM ({LEADS_WITH_OUTCOMES}))
WHERE recruited_on IS NOT NULL
GROUP BY ROLLUP (iso_year, iso_quarter, iso_week)
HAVING count(*) > 0
"""

RECRUITER_SCORECARD = f"""
WITH totals AS (
    SELECT recruiter, count(*) AS lead_count, count(*) FILTER (reached = 'Ja') AS reached_count,
           count(*) FILTER (dropped = 'Ja') AS dropped_count,
           count(*) FILTER ({_KEPT}) AS kept_count,
           dropped_count / nullif(dropped_count + kept_count, 0) AS dropout_rate,
           median(CAST(amount AS DOUBLE)) AS median_amount
    FROM ({RECRUITED_LEADS}) GROUP BY recruiter
)
SELECT * FROM totals
LEFT JOIN (SELECT recruiter, rank() OVER (ORDER BY dropout_rate DESC) AS dropout_rank
           FROM totals WHERE dropped_count + kept_count >= 20) USING (recruiter)
"""

RECRUITER_ROLLING_DROPOUT = f"""
SELECT DISTINCT recruiter, recruited_on, count(*) OVER own AS lead_count,
       count(*) FILTER (decided) OVER own AS decided_count,
       count(*) FILTER (dropped = 'Ja') OVER own AS dropped_count,
       dropped_count / nullif(decided_count, 0) AS dropout_rate,
       count(*) FILTER (dropped = 'Ja') OVER everyone
           / nullif(count(*) FILTER (decided) OVER everyone, 0) AS overall_rate
FROM ({RECRUITED_LEADS})
WHERE recruited_on IS NOT NULL
WINDOW own AS (PARTITION BY recruiter ORDER BY recruited_on RANGE INTERVAL 27 DAYS PRECEDING),
       everyone AS (ORDER BY recruited_on RANGE INTERVAL 27 DAYS PRECEDING)
"""

TIDY_NOTE = trim_spaces_sql(
    f"regexp_replace(lower(note), '[{WHITE_SPACE}]+', ' ', 'g')"
)

TOP_DROP_REASONS = f"""
WITH reasons AS (
    SELECT {month_start_sql("recruited_on")} AS recruited_month, last_result_code AS result_code,
           {TIDY_NOTE} AS reason, count(*) AS lead_count
    FROM ({LEADS_WITH_OUTCOMES})
    WHERE last_result_code IN {REASON_CODES} AND recruited_on IS NOT NULL AND reason <> ''
    GROUP BY 1, 2, 3
)
SELECT recruited_month, result_code,
       CAST(row_number() OVER (same_code ORDER BY lead_count DESC, reason) AS INTEGER)
           AS reason_rank,
       reason, lead_count, lead_count / sum(lead_count) OVER same_code AS share
FROM reasons
WINDOW same_code AS (PARTITION BY recruited_month, result_code)
QUALIFY reason_rank <= 5
"""
