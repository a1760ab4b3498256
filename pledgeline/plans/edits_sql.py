"""DuckDB reference queries for the ``edits`` plans, using the default run settings."""

from __future__ import annotations

from pledgeline.plans.common_sql import format_each
from pledgeline.plans.sync_sql import REPORT_SYNC
from pledgeline.sources.schemas import SHEET_CELL_COLUMNS

_CELLS = f"[{format_each('{0}', SHEET_CELL_COLUMNS)}]"


def _number_duplicates_sql(table: str) -> str:
    return f"""
    SELECT row_pos, result_id, {_CELLS} AS cells,
           row_number() OVER (PARTITION BY {format_each("{0}", SHEET_CELL_COLUMNS)} ORDER BY row_pos) AS copy
    FROM {table}
    """


def _unmatched_rows_sql(table: str, other_table: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY row_pos) AS nth
    FROM ({_number_duplicates_sql(table)}) own ANTI JOIN ({_number_duplicates_sql(other_table)}) other USING (cells, copy)
    """


_CHANGED_ROWS = f"""
SELECT CASE WHEN o.row_pos IS NULL THEN 'added' WHEN n.row_pos IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.row_pos AS old_row_pos, n.row_pos AS new_row_pos,
       coalesce(o.result_id, n.result_id) AS result_id, o.cells AS old_cells, n.cells AS new_cells
FROM ({_unmatched_rows_sql("report_sheet", "report_sheet_edited")}) o
FULL JOIN ({_unmatched_rows_sql("report_sheet_edited", "report_sheet")}) n
       ON nullif(o.result_id, '') = n.result_id AND o.nth = n.nth
"""

SHEET_VERSION_DIFF = f"""
SELECT * FROM (
    SELECT change_kind, old_row_pos, new_row_pos, result_id,
           unnest([{format_each("'{0}'", SHEET_CELL_COLUMNS)}]) AS column_name,
           unnest(old_cells) AS old_text, unnest(new_cells) AS new_text
    FROM ({_CHANGED_ROWS}))
WHERE old_text IS DISTINCT FROM new_text
"""

_PLACES = f"range(1, {len(SHEET_CELL_COLUMNS) + 1})"
_IS_EDITED = "old_cells[n] <> new_cells[n]"
_IS_TAKEN = "cells[n] NOT IN (old_cells[n], new_cells[n])"

SHEET_EDIT_MERGE = f"""
WITH changes AS MATERIALIZED ({_CHANGED_ROWS}),
     synced AS MATERIALIZED (SELECT row_pos, {_CELLS} AS cells FROM ({REPORT_SYNC})),
     judged AS (
         SELECT row_pos, change_kind, cells,
                CASE change_kind
                    WHEN 'removed' THEN cells <> old_cells
                    WHEN 'changed'
                        THEN len(list_filter({_PLACES}, lambda n: {_IS_EDITED} AND {_IS_TAKEN})) > 0
                    ELSE false END AS has_conflict,
                list_transform({_PLACES}, lambda n: if({_IS_EDITED} AND NOT ({_IS_TAKEN}),
                                                       new_cells[n], cells[n])) AS merged
         FROM synced LEFT JOIN changes ON old_row_pos = row_pos),
     sheet AS (
         SELECT row_pos, merged,
                CASE WHEN has_conflict THEN 'conflict' WHEN merged <> cells THEN 'edited'
                     ELSE 'kept' END AS merge_action
         FROM judged WHERE has_conflict OR change_kind IS DISTINCT FROM 'removed'
         UNION ALL
         SELECT (SELECT coalesce(max(row_pos), 1) FROM synced)
                    + row_number() OVER (ORDER BY new_row_pos),
                new_cells, 'added'
         FROM changes WHERE change_kind = 'added')
SELECT row_pos, {", ".join(f"merged[{i}] AS {name}" for i, name in enumerate(SHEET_CELL_COLUMNS, 1))},
       merge_action
FROM sheet
"""
