"""Jobs for the team worksheets, which are raw cell grids that each have their own header.

Each header is resolved once per worksheet and joined to the rows as an array of cell indices. Row
counts can be heavily skewed across worksheets, so no step moves a whole worksheet into one task.

Rows and headers are never broadcast. Spark estimates table size from the files, where repeated
cells compress very well, and would otherwise collect all rows as the smaller side of a join.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.columns import or_blank
from pledgeline.functions.text import normalize_name
from pledgeline.operators.aggregates import count_having, dedupe_by_key
from pledgeline.operators.headers import assign_column_names
from pledgeline.operators.joins import enrich_left, skew_join, filter_new_rows
from pledgeline.operators.ordering import assign_row_positions, add_row_number_per_group
from pledgeline.operators.upsert import (
    APPENDED,
    KEPT,
    POSITION_COL,
    UPDATED,
    align_to_schema,
)
from pledgeline.plans.report import lead_report, render_report
from pledgeline.scratch import materialize, new_scratch_path
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sinks.sheets import KEY_COLUMN, open_sheet, in_sheet_window
from pledgeline.sinks.versioned import VersionedTable, publish
from pledgeline.sources.schemas import REPORT_COLUMNS, SHEET_CELL_COLUMNS
from pledgeline.sources.tables import Source, open_tables

logger = logging.getLogger(__name__)

# Columns a worksheet needs to accept new leads: to route by recruiter and match them in later runs.
_NEEDED_TO_APPEND = (KEY_COLUMN, "recruited_on", "recruiter")


def _extract_headers(grids: DataFrame) -> DataFrame:
    """Return each worksheet's header line number, header cells and last line number."""
    return grids.groupBy("sheet_name").agg(
        F.min("line_no").alias("header_line"),
        F.min_by("cells", "line_no").alias("header"),
        F.max("line_no").alias("last_line"),
    )


def _add_header_layout(df: DataFrame, grids: DataFrame) -> DataFrame:
    """Add ``header_line``, the header ``width`` and each sheet column's index (-1 if missing)."""
    indices = F.array(
        *(
            F.array_position("header", name).cast("int") - 1
            for name in SHEET_CELL_COLUMNS
        )
    )
    layouts = _extract_headers(grids).select(
        "sheet_name",
        "header_line",
        F.size("header").alias("width"),
        indices.alias("places"),
    )
    return skew_join(df, layouts, ["sheet_name"], salt_from=grids, shuffled=True)


def _get_cell(name: str) -> Column:
    """Return the cell for column ``name``, or null if it is missing from the header or the row.

    Requires the columns added by ``_add_header_layout``.
    """
    return F.get("cells", F.col("places")[SHEET_CELL_COLUMNS.index(name)])


def _is_data_row() -> Column:
    return F.col("line_no") > F.col("header_line")


def _map_cells_to_columns(
    df: DataFrame, grids: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return the data rows of ``df`` with their cells mapped to the sheet columns."""
    cells = (or_blank(_get_cell(name)).alias(name) for name in SHEET_CELL_COLUMNS)
    return (
        _add_header_layout(df, grids).filter(_is_data_row()).select(*keep_cols, *cells)
    )


def worksheet_import(spark: SparkSession, source: Source) -> DataFrame:
    """Combine all worksheets into one table with the sheet columns and contiguous row positions."""
    grids = open_tables(spark, source)["sheet_grids"]
    numbered = add_row_number_per_group(grids, "sheet_name", ["line_no"], POSITION_COL)
    return _map_cells_to_columns(numbered, grids, "sheet_name", POSITION_COL)


def worksheet_unique_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Assign unique column names within each worksheet and count non-empty cells per column."""
    grids = open_tables(spark, source)["sheet_grids"]
    headers = _extract_headers(grids)
    column_keys = ["sheet_name", "col_index"]

    def explode_cells(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
        return df.select("sheet_name", F.posexplode(array_col)).select(
            "sheet_name",
            (F.col("pos") + 1).alias("col_index"),
            or_blank("col").alias(output_col),
        )

    column_names = assign_column_names(
        explode_cells(headers, "header", "header_text"), "sheet_name"
    )
    bounds = headers.drop("header")
    lines = skew_join(grids, bounds, ["sheet_name"], salt_from=grids, shuffled=True)
    non_empty_cells = explode_cells(
        lines.filter(_is_data_row()), "cells", "text"
    ).filter(F.col("text") != "")
    counts = count_having(non_empty_cells, column_keys, name="filled_cells")
    return column_names.join(counts, column_keys, "left").fillna(0)


def worksheet_consolidation(
    spark: SparkSession, source: Source, *, sheet_path: str | None = None
) -> DataFrame:
    """Append leads that exist only in worksheets to the stored sheet, and return those rows.

    Duplicate ids resolve to the last matching line of the first worksheet by name. The job is
    idempotent: appended ids are then in the sheet, so a second run adds nothing.
    """
    tables = open_tables(spark, source)
    grids = tables["sheet_grids"]
    sheet = open_sheet(tables, sheet_path)
    existing = sheet.read()
    keyed_rows = _map_cells_to_columns(grids, grids, "sheet_name", "line_no").filter(
        F.col(KEY_COLUMN) != ""
    )
    new_leads = dedupe_by_key(
        filter_new_rows(keyed_rows, existing, [KEY_COLUMN]),
        [KEY_COLUMN],
        ["sheet_name", F.desc("line_no")],
    )
    numbered = assign_row_positions(
        new_leads, [KEY_COLUMN], sheet.next_position(), POSITION_COL
    )
    schema = existing.withColumn("sheet_name", F.lit("")).schema
    run_id = f"consolidation of version {sheet.table.version}"
    sheet.append(run_id, align_to_schema(numbered, schema), notes=("sheet_name",))
    return sheet.written_by(run_id).select(
        POSITION_COL, "sheet_name", *SHEET_CELL_COLUMNS
    )


def refresh_grids(
    grids: DataFrame, report: DataFrame, settings: RunSettings
) -> DataFrame:
    """Update worksheet rows in the lookback window from a rendered report, matching on id.

    The report is never broadcast: its strings compress so well that the size on disk is a poor
    estimate of the size in memory.
    """
    rows = _add_header_layout(grids, grids).withColumns(
        {n: _get_cell(n) for n in (KEY_COLUMN, "recruited_on")}
    )
    is_recent = (
        _is_data_row()
        & in_sheet_window(settings.first_window_day)
        & F.col(KEY_COLUMN).isNotNull()
    )
    updates = report.select(KEY_COLUMN, F.struct(*REPORT_COLUMNS).alias("update")).hint(
        "merge"
    )
    update_values = F.array(*(F.col("update")[name] for name in REPORT_COLUMNS))

    def update_cell(old_value: Column, cell_index: Column) -> Column:
        report_index = F.array_position("places", cell_index).cast("int") - 1
        return F.coalesce(F.get("texts", report_index), old_value)

    padded_cells = F.concat(
        "cells", F.array_repeat(F.lit(""), F.col("width") - F.size("cells"))
    )
    has_update = F.col("update").isNotNull()
    window_rows = rows.filter(is_recent)
    joined = enrich_left(window_rows, updates, [KEY_COLUMN], salt_from=window_rows)
    recent_rows = joined.withColumn("texts", update_values).select(
        "sheet_name",
        "line_no",
        F.when(has_update, F.transform(padded_cells, update_cell))
        .otherwise(F.col("cells"))
        .alias("cells"),
        has_update.alias("refreshed"),
    )
    return recent_rows.union(
        rows.filter(~is_recent).select(*grids.columns, F.lit(False))
    )


def worksheet_refresh(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    output_path: str | None = None,
) -> DataFrame:
    """Refresh all worksheets from one report, matching columns by name, and publish the grids."""
    tables = open_tables(spark, source)
    report = materialize(render_report(lead_report(spark, tables, settings)), "report")
    grids = refresh_grids(tables["sheet_grids"], report, settings)
    return publish(
        grids,
        output_path or new_scratch_path(spark, "grids"),
        f"refresh {settings.run_id}",
    )


def _assign_leads_to_worksheets(refreshed: DataFrame, report: DataFrame) -> DataFrame:
    """Return the unmatched report rows with their target ``sheet_name``, or null if there is none.

    The target is the worksheet with the most rows for the lead's recruiter, with ties broken by
    worksheet name.
    """
    rows = _add_header_layout(refreshed, refreshed).filter(_is_data_row())
    required_indices = F.array(
        *(F.col("places")[SHEET_CELL_COLUMNS.index(name)] for name in _NEEDED_TO_APPEND)
    )
    recruiter_counts = (
        rows.filter(F.array_min(required_indices) >= 0)
        .groupBy(normalize_name(_get_cell("recruiter")).alias("spelling"), "sheet_name")
        .count()
    )
    target_sheets = dedupe_by_key(
        recruiter_counts, ["spelling"], [F.desc("count"), "sheet_name"]
    ).drop("count")
    leads = report.withColumn("spelling", normalize_name("recruiter"))
    matched_keys = rows.filter("refreshed").select(
        _get_cell(KEY_COLUMN).alias(KEY_COLUMN)
    )
    new_leads = filter_new_rows(leads, matched_keys.hint("merge"), [KEY_COLUMN])
    assigned_leads = enrich_left(
        new_leads, target_sheets, ["spelling"], salt_from=leads, shuffled=True
    )
    return assigned_leads.drop("spelling")


def _build_appended_lines(assigned_leads: DataFrame, headers: DataFrame) -> DataFrame:
    """Convert report rows to lines at the end of their worksheet, one cell per header column."""
    values_by_name = F.map_from_arrays(
        F.lit(list(REPORT_COLUMNS)), F.array(*REPORT_COLUMNS)
    )
    numbered = add_row_number_per_group(
        assigned_leads, "sheet_name", [KEY_COLUMN], "nth"
    )
    with_headers = skew_join(
        numbered, headers, ["sheet_name"], salt_from=assigned_leads, shuffled=True
    )
    return with_headers.select(
        "sheet_name",
        (F.col("last_line") + F.col("nth")).alias("line_no"),
        F.transform(
            "header", lambda name: or_blank(F.try_element_at(values_by_name, name))
        ).alias("cells"),
    )


def _count_writes_per_worksheet(synced: DataFrame, headers: DataFrame) -> DataFrame:
    """Return ``updated_rows``, ``updated_cells`` and ``appended_rows`` for each worksheet."""
    row_counts = (
        F.count_if(F.col("sync_action") == a).alias(f"{a}_rows")
        for a in (UPDATED, APPENDED)
    )
    num_report_cols = F.size(F.array_intersect("header", F.lit(list(REPORT_COLUMNS))))
    return (
        synced.groupBy("sheet_name")
        .agg(*row_counts)
        .join(headers.hint("merge"), "sheet_name")
        .withColumn("updated_cells", F.col("updated_rows") * num_report_cols)
        .select("sheet_name", "updated_rows", "updated_cells", "appended_rows")
    )


def worksheet_sync(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    output_path: str | None = None,
) -> DataFrame:
    """Refresh the worksheets and append each new lead to its recruiter's worksheet.

    Appended rows follow the header of their target worksheet.

    Three tables are maintained under ``output_path``. ``grids`` holds the worksheets, initialized
    from the source; updates and appends are published atomically. ``unplaced`` holds the last run's
    new leads that have no target worksheet, and ``counts`` the write metrics per ``version`` and
    worksheet. Each run starts from the current worksheets, so reruns are idempotent.

    Returns all lines of all worksheets with their ``sync_action``.
    """
    tables = open_tables(spark, source)
    path = output_path or new_scratch_path(spark, "worksheets")
    grids_table, counts_table = (
        VersionedTable(spark, f"{path}/{name}") for name in ("grids", "counts")
    )
    grids = (
        tables["sheet_grids"]
        if grids_table.last_write() is None
        else grids_table.read()
    )
    run_id = f"worksheet sync {settings.run_id}"
    version = grids_table.version + 1
    report = materialize(render_report(lead_report(spark, tables, settings)), "report")
    if report.isEmpty():
        logger.warning(
            "The report of run '%s' is empty; the worksheets stay as they are", run_id
        )
        return grids.withColumn("sync_action", F.lit(KEPT))

    refreshed = materialize(refresh_grids(grids, report, settings), "refreshed")
    headers = materialize(_extract_headers(grids), "headers")
    new_leads = materialize(_assign_leads_to_worksheets(refreshed, report), "new-leads")
    is_assigned = F.col("sheet_name").isNotNull()
    appended = _build_appended_lines(new_leads.filter(is_assigned), headers).select(
        "*", F.lit(APPENDED)
    )
    action = F.when(F.col("refreshed"), UPDATED).otherwise(KEPT).alias("sync_action")
    lines = refreshed.select(*grids.columns, action).union(appended)
    write = grids_table.stage(lines, notes=["sync_action"])
    synced = grids_table.read_write(write)

    publish(
        new_leads.filter(~is_assigned).drop("sheet_name"), f"{path}/unplaced", run_id
    )
    write_counts = _count_writes_per_worksheet(synced, headers).withColumn(
        "version", F.lit(version)
    )
    counts_table.replace(
        run_id, counts_table.stage(write_counts, ["version"]), partitions=[version]
    )
    grids_table.replace(run_id, write)
    return synced
