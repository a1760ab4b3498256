"""DuckDB SQL equivalents of the ``worksheets`` jobs, using the default run settings."""

from __future__ import annotations

from pledgeline.plans.common_sql import format_each, trim_spaces_sql
from pledgeline.plans.report_sql import RENDERED_REPORT
from pledgeline.plans.sync_sql import in_window
from pledgeline.sources.schemas import REPORT_COLUMNS, SHEET_CELL_COLUMNS

_LINES = """
SELECT *, row_number() OVER in_order AS row_pos, first_value(cells) OVER in_order AS header
FROM sheet_grids
WINDOW in_order AS (PARTITION BY sheet_name ORDER BY line_no)
"""

WORKSHEET_IMPORT = f"""
SELECT sheet_name, row_pos,
       {format_each("coalesce(cells[list_position(header, '{0}')], '') AS {0}", SHEET_CELL_COLUMNS)}
FROM ({_LINES})
WHERE row_pos > 1
"""

WORKSHEET_UNIQUE_HEADERS = f"""
WITH lines AS ({_LINES}),
     header_cells AS (
         SELECT sheet_name, header, CAST(generate_subscripts(header, 1) AS INTEGER) AS col_index,
                unnest(list_transform(header, lambda text: coalesce(text, ''))) AS header_text
         FROM lines WHERE row_pos = 1),
     counted AS (
         SELECT *,
                row_number() OVER (PARTITION BY sheet_name, header_text ORDER BY col_index) AS nth
         FROM header_cells)
SELECT sheet_name, col_index, header_text,
       if(nth = 1, header_text,
          list_filter(list_transform(range(1, len(header) + 1), lambda n: header_text || '.' || n),
                      lambda name: NOT list_contains(header, name))[nth - 1]) AS column_name,
       (SELECT count(*) FROM lines
        WHERE lines.sheet_name = counted.sheet_name AND row_pos > 1 AND cells[col_index] <> '')
           AS filled_cells
FROM counted
"""

WORKSHEET_CONSOLIDATION = f"""
SELECT (SELECT coalesce(max(row_pos), 1) FROM report_sheet) + row_number() OVER (ORDER BY result_id)
           AS row_pos,
       * EXCLUDE (row_pos)
FROM (SELECT * FROM ({WORKSHEET_IMPORT})
      WHERE result_id <> '' AND result_id NOT IN (SELECT result_id FROM report_sheet)
      QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY sheet_name, row_pos DESC) = 1)
"""

_REPORT_CELLS = format_each(
    "WHEN n = list_position(header, '{0}') THEN r.{0}", REPORT_COLUMNS, " "
)

WORKSHEET_REFRESH = f"""
WITH lines AS (
    SELECT *, cells[list_position(header, 'recruited_on')] AS recruited_on,
           if(row_pos > 1 AND {in_window()}, cells[list_position(header, 'result_id')], NULL) AS id
    FROM ({_LINES})
)
SELECT sheet_name, line_no,
       if(r.result_id IS NULL, l.cells, list_transform(
           range(1, greatest(len(l.cells), len(header)) + 1),
           lambda n: CASE {_REPORT_CELLS}
                          WHEN n > len(l.cells) THEN '' ELSE l.cells[n] END)) AS cells,
       r.result_id IS NOT NULL AS refreshed
FROM lines l LEFT JOIN ({RENDERED_REPORT}) r ON r.result_id = l.id
"""

WORKSHEET_SYNC = f"""
WITH lines AS MATERIALIZED (
         SELECT *, row_number() OVER in_order > 1 AS is_data,
                first_value(cells) OVER in_order AS header,
                max(line_no) OVER (PARTITION BY sheet_name) AS last_line
         FROM ({WORKSHEET_REFRESH})
         WINDOW in_order AS (PARTITION BY sheet_name ORDER BY line_no)),
     owners AS (
         SELECT lower({trim_spaces_sql("cells[list_position(header, 'recruiter')]")}) AS spelling,
                sheet_name, header, last_line, count(*) AS own_rows
         FROM lines
         WHERE is_data AND list_has_all(header, ['result_id', 'recruited_on', 'recruiter'])
         GROUP BY 1, 2, 3, 4
         QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY own_rows DESC, sheet_name) = 1)
SELECT sheet_name, line_no, cells, if(refreshed, 'updated', 'kept') AS sync_action FROM lines
UNION ALL
SELECT sheet_name, last_line + row_number() OVER (PARTITION BY sheet_name ORDER BY result_id),
       list_transform(header, lambda heading:
           CASE heading {format_each("WHEN '{0}' THEN r.{0}", REPORT_COLUMNS, " ")} ELSE '' END),
       'appended'
FROM ({RENDERED_REPORT}) r JOIN owners ON spelling = nullif(lower({trim_spaces_sql("recruiter")}), '')
WHERE result_id NOT IN (SELECT cells[list_position(header, 'result_id')] FROM lines WHERE refreshed)
"""
