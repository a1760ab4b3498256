"""DuckDB SQL equivalents of the ``sync`` plans, using the default run settings."""

from __future__ import annotations

from datetime import date, timedelta

from pledgeline.plans.common_sql import format_each, parse_date_sql
from pledgeline.plans.report_sql import (
    RENDERED_REPORT,
    REPORT_FULL_REBUILD,
    render_report_sql,
    build_report_sql,
)
from pledgeline.sources.schemas import REPORT_COLUMNS


def in_window(start_date: date = date(2024, 12, 24)) -> str:
    """Return a SQL predicate matching sheet rows in the window that begins on ``start_date``."""
    return f"coalesce({parse_date_sql('recruited_on')} >= DATE '{start_date}', false)"


def _merge_sql(sheet: str, report_query: str, window_condition: str) -> str:
    return f"""
    WITH stored AS MATERIALIZED (SELECT *, {window_condition} AS inside FROM {sheet}),
         fresh AS MATERIALIZED ({report_query})
    SELECT s.row_pos,
           {format_each("if(f.result_id IS NULL, s.{0}, f.{0}) AS {0}", REPORT_COLUMNS)},
           s.manual_note,
           CASE WHEN f.result_id IS NULL THEN 'kept'
                WHEN {format_each("s.{0} = f.{0}", REPORT_COLUMNS, " AND ")} THEN 'unchanged'
                ELSE 'updated' END AS merge_action
    FROM stored s LEFT JOIN fresh f ON f.result_id = if(s.inside, s.result_id, NULL)
    UNION ALL
    SELECT (SELECT coalesce(max(row_pos), 1) FROM stored) + row_number() OVER (ORDER BY result_id),
           *, '', 'appended'
    FROM fresh WHERE result_id NOT IN (SELECT result_id FROM stored WHERE inside)
    """


def _synced_sheet_sql(sheet: str, run_date: date) -> str:
    merge_query = _merge_sql(
        sheet,
        render_report_sql(build_report_sql(run_date)),
        in_window(run_date - timedelta(days=27)),
    )
    return f"SELECT * EXCLUDE (merge_action) FROM ({merge_query})"


WINDOW_ROWS = f"SELECT * FROM report_sheet WHERE {in_window()}"

ADDRESSED_UPDATES = f"""
SELECT w.row_pos, r.* FROM ({WINDOW_ROWS}) w JOIN ({RENDERED_REPORT}) r ON r.result_id = w.result_id
"""

SHEET_AFTER_UPSERT = _merge_sql("report_sheet", RENDERED_REPORT, in_window())

REPORT_SYNC = _synced_sheet_sql("report_sheet", date(2025, 1, 20))

REPORT_BACKFILL_MERGE = _merge_sql(
    "report_sheet", render_report_sql(REPORT_FULL_REBUILD), "true"
)

REPORT_SYNC_CATCH_UP = f"""
WITH after_first AS MATERIALIZED ({_synced_sheet_sql("report_sheet", date(2024, 12, 30))}),
     after_second AS MATERIALIZED ({_synced_sheet_sql("after_first", date(2025, 1, 6))}),
     after_third AS MATERIALIZED ({_synced_sheet_sql("after_second", date(2025, 1, 13))})
{_synced_sheet_sql("after_third", date(2025, 1, 20))}
"""

SYNC_AUDIT_SUMMARY = f"""
WITH ids AS MATERIALIZED (SELECT result_id FROM ({RENDERED_REPORT})),
     recent AS MATERIALIZED ({WINDOW_ROWS}),
     added AS (SELECT * FROM ids ANTI JOIN recent USING (result_id)),
     overwritten AS (SELECT * FROM recent SEMI JOIN ids USING (result_id))
SELECT TIMESTAMP '2025-01-20 12:00:00' AS as_of,
       (SELECT count(*) FROM ids) AS report_rows,
       (SELECT count(*) FROM recent) AS window_rows,
       (SELECT count(DISTINCT result_id) FROM recent) AS window_ids,
       (SELECT count(DISTINCT result_id) FROM overwritten) AS updated_ids,
       (SELECT count(*) FROM overwritten) AS updated_rows,
       (SELECT count(*) * 20 FROM overwritten) AS updated_cells,
       (SELECT count(*) FROM added) AS appended_rows,
       (SELECT count(*) FROM added SEMI JOIN report_sheet USING (result_id)) AS reappended_rows,
       (SELECT count(*) FROM report_sheet) + (SELECT count(*) FROM added) AS sheet_rows
"""


def _partition_month_sql(column: str) -> str:
    return f"coalesce(strftime({parse_date_sql(column)}, '%Y-%m'), 'unknown')"


REPORT_SYNC_BY_MONTH = f"""
WITH filed AS MATERIALIZED (
    SELECT merge_action, {_partition_month_sql("a.recruited_on")} AS month_after,
           if(b.row_pos IS NULL, NULL, {_partition_month_sql("b.recruited_on")}) AS month_before
    FROM ({SHEET_AFTER_UPSERT}) a LEFT JOIN report_sheet b ON b.row_pos = a.row_pos
)
SELECT recruited_month,
       count(*) FILTER (month_before = recruited_month) AS rows_before,
       count(*) FILTER (month_after = recruited_month) AS rows_after,
       count(*) FILTER (month_after = recruited_month AND merge_action IN ('updated', 'unchanged'))
           AS rows_updated,
       count(*) FILTER (merge_action = 'appended') AS rows_appended,
       count(*) FILTER (month_after <> recruited_month) AS rows_left,
       rows_updated + rows_appended + rows_left > 0 AS rewritten
FROM (SELECT *, unnest(list_distinct([month_before, month_after])) AS recruited_month FROM filed)
GROUP BY recruited_month
"""

SHEET_CELL_PATCH = f"""
SELECT row_number() OVER (ORDER BY result_id, row_pos, col_index) AS patch_seq, *
FROM (SELECT result_id, row_pos, CAST(unnest(range(1, 21)) AS INTEGER) AS col_index,
             unnest([{format_each("{0}", REPORT_COLUMNS)}]) AS cell_text
      FROM ({ADDRESSED_UPDATES}))
"""

SHEET_CHANGE_LOG = f"""
SELECT * FROM (
    SELECT s.row_pos, unnest([{format_each("'{0}'", REPORT_COLUMNS)}]) AS column_name, s.result_id,
           unnest([{format_each("s.{0}", REPORT_COLUMNS)}]) AS old_text,
           unnest([{format_each("u.{0}", REPORT_COLUMNS)}]) AS new_text
    FROM report_sheet s JOIN ({ADDRESSED_UPDATES}) u ON u.row_pos = s.row_pos)
WHERE old_text <> new_text
"""
