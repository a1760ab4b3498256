"""DuckDB SQL equivalents of the ``sheet`` plans, using the default run settings."""

from __future__ import annotations

from pledgeline.plans.common_sql import (
    STOP_CODES,
    parse_multi_format_date_sql,
    calendar_columns_sql,
    format_each,
    month_start_sql,
    parse_serial_date_sql,
    parse_date_sql,
    parse_datetime_sql,
    trim_spaces_sql,
)
from pledgeline.plans.dialer_sql import NEWEST_LEADS
from pledgeline.plans.report_sql import LEAD_REPORT
from pledgeline.plans.sync_sql import WINDOW_ROWS, in_window
from pledgeline.sources.schemas import REPORT_COLUMNS, SHEET_CELL_COLUMNS

SHEET_WINDOW_READ = f"""
SELECT * REPLACE (strftime({parse_date_sql("recruited_on")}, '%d-%m-%Y') AS recruited_on,
                  {parse_datetime_sql("last_called_at")} AS last_called_at)
FROM ({WINDOW_ROWS})
"""

SHEET_DATE_REPAIR = f"""
WITH readings AS (
    SELECT row_pos, {trim_spaces_sql("recruited_on")} AS cell,
           {parse_multi_format_date_sql("cell")} AS from_text, {parse_serial_date_sql("cell")} AS from_serial
    FROM report_sheet
)
SELECT row_pos,
       CASE WHEN from_text IS NOT NULL THEN 'text' WHEN from_serial IS NOT NULL THEN 'serial'
            WHEN cell = '' THEN 'blank' ELSE 'invalid' END AS date_form,
       coalesce(from_text, from_serial) AS recruited_on, {calendar_columns_sql("recruited_on")}
FROM readings
"""

SHEET_COMPACTION = f"""
WITH noted AS (
    SELECT *, max(row_pos) OVER same_id AS last_pos,
           arg_max(manual_note, row_pos) FILTER (manual_note <> '') OVER same_id AS last_note
    FROM report_sheet
    WHERE {format_each("{0} <> ''", SHEET_CELL_COLUMNS, " OR ")}
    WINDOW same_id AS (PARTITION BY result_id)
)
SELECT 1 + row_number() OVER (ORDER BY noted.row_pos) AS row_pos, noted.row_pos AS old_row_pos,
       {format_each("{0}", REPORT_COLUMNS)},
       if(result_id = '', manual_note, coalesce(last_note, '')) AS manual_note
FROM noted
WHERE result_id = '' OR noted.row_pos = last_pos
"""

SHEET_MISSED_CLOSURES = f"""
SELECT row_pos, result_id, lead_pk, l.reached, l.dropped, l.amount
FROM (SELECT row_pos, result_id FROM report_sheet
      WHERE dropped = 'Loopt nog' AND result_id <> '' AND NOT {in_window()})
JOIN ({NEWEST_LEADS}) l USING (result_id)
WHERE sys_status <> 1
"""

_WITHOUT_FRACTION = trim_spaces_sql("regexp_replace(result_id, '[.]0 *$', '')")
_BARE_ID = f"nullif(ltrim({_WITHOUT_FRACTION}, '0'), '')"

SHEET_ORPHAN_ROWS = f"""
WITH reported AS MATERIALIZED (SELECT result_id, {_BARE_ID} AS bare FROM ({LEAD_REPORT})),
     orphans AS (
         SELECT row_pos, result_id,
                EXISTS (SELECT 1 FROM leads WHERE leads.result_id = w.result_id) AS has_lead,
                (SELECT min(result_id) FROM reported WHERE reported.bare = w.bare) AS similar_id
         FROM (SELECT *, {_BARE_ID} AS bare FROM ({WINDOW_ROWS})) w
         WHERE result_id NOT IN (SELECT result_id FROM reported))
SELECT row_pos, result_id,
       if(has_lead, 'screened_out', if(similar_id IS NULL, 'no_lead', 'altered_id')) AS cause,
       if(has_lead, NULL, similar_id) AS suggested_id
FROM orphans
"""

SHEET_STATUS_PIVOT = f"""
SELECT {month_start_sql(parse_date_sql("recruited_on"))} AS recruited_month, recruiter,
       count(*) FILTER (status = '100') AS confirmed,
       count(*) FILTER (status IN ('200', '201')) AS changed,
       count(*) FILTER (status IN {STOP_CODES}) AS stopped,
       count(*) FILTER (status = 'VM') AS voicemail,
       count(*) FILTER (status IN ('GG', 'IG')) AS no_answer,
       count(*) FILTER (status = 'TB') AS callback,
       count(*) FILTER (status = '999') AS exhausted,
       count(*) - confirmed - changed - stopped - voicemail - no_answer - callback - exhausted
           AS other_status,
       count(*) AS row_count
FROM report_sheet
GROUP BY 1, 2
"""

SHEET_CSV_ROUND_TRIP = "SELECT * FROM report_sheet"
