"""Diff two versions of the sheet and merge user edits into a sync.

Users sort, insert and delete rows, so row position is not a reliable join key across versions.
Rows are matched on their cell values instead. Matching uses only row hashes and positions, and only
the rows that differ are joined back to their cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgeline.functions.columns import column, null_to_false
from pledgeline.operators.ordering import assign_row_positions, add_row_number_per_group
from pledgeline.operators.placement import split_by_membership
from pledgeline.operators.skew import hot_key_condition, split_hot_groups
from pledgeline.operators.upsert import (
    ACTION_COL,
    KEPT,
    POSITION_COL,
    next_position,
    upsert_windowed,
    is_inserted,
)
from pledgeline.plans.report import lead_report, render_report
from pledgeline.scratch import materialize, new_scratch_path
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sinks.sheets import KEY_COLUMN, StoredSheet, open_sheet, in_sheet_window
from pledgeline.sinks.versioned import publish
from pledgeline.sources.tables import Source, open_tables

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
EDITED, CONFLICT = "edited", "conflict"

_SIDES = ("old", "new")
_ROW_POSITION_COLUMNS = ["old_row_pos", "new_row_pos"]


def _get_cell_columns(*versions: DataFrame) -> list[str]:
    """Return the distinct cell column names across all versions, in first-seen order."""
    return list(
        dict.fromkeys(
            name for df in versions for name in df.columns if name != POSITION_COL
        )
    )


def _build_cell_array(df: DataFrame, cell_columns: Sequence[str]) -> Column:
    """Build an array of a row's cells, using an empty string for columns missing from ``df``."""
    return F.array(
        *(column(name) if name in df.columns else F.lit("") for name in cell_columns)
    )


def _pivot_side_column(side: str, col_name: str) -> Column:
    return F.max(F.when(F.col("side") == side, F.col(col_name))).alias(
        f"{side}_{col_name}"
    )


def _pair_by_occurrence(
    non_hot_df: DataFrame, hot_df: DataFrame | None, match_col: str
) -> DataFrame:
    """Pair the positions of the k-th old and k-th new row per key, with null for a missing side.

    All rows of a key must be in the same input. ``non_hot_df`` is numbered and paired with a
    single shuffle.
    """

    def pivot_positions(numbered_df: DataFrame) -> DataFrame:
        return (
            numbered_df.groupBy(*sorted({match_col, KEY_COLUMN}), "nth")
            .agg(*(_pivot_side_column(side, POSITION_COL) for side in _SIDES))
            .select(KEY_COLUMN, *_ROW_POSITION_COLUMNS)
        )

    occurrence = F.row_number().over(
        Window.partitionBy(match_col, "side").orderBy(POSITION_COL)
    )
    pairs_df = pivot_positions(
        non_hot_df.repartition(match_col).withColumn("nth", occurrence)
    )
    if hot_df is None:
        return pairs_df
    grouped_df = hot_df.withColumn("group", F.struct("side", match_col))
    return pairs_df.union(
        pivot_positions(
            add_row_number_per_group(grouped_df, "group", [POSITION_COL], "nth")
        )
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, cell_columns: Sequence[str]
) -> DataFrame:
    """Return differing rows with their ``change_kind``, id, and old and new positions and cells.

    Identical rows are matched first and excluded, even if they have moved. The remaining rows are
    matched by id, unless it is blank. Duplicates are matched in row position order.
    """

    def pack_cells(side: str, df: DataFrame) -> DataFrame:
        cell_array = _build_cell_array(df, cell_columns).alias("cells")
        return df.select(
            F.lit(side).alias("side"), POSITION_COL, KEY_COLUMN, cell_array
        )

    combined_df = DataFrame.union(*map(pack_cells, _SIDES, (old_df, new_df)))
    row_hash = F.unhex(F.sha2(F.to_json("cells"), 256))
    hashed_df = combined_df.withColumn("digest", row_hash).drop("cells")
    # Identical rows share an id, so a row hash can only be a hot key if its id is one too.
    if (is_hot := hot_key_condition((old_df, new_df), KEY_COLUMN)) is None:
        non_hot_df, hot_df = hashed_df, None
    else:
        non_hot_df = hashed_df.filter(~is_hot)
        hot_df = materialize(hashed_df.filter(is_hot), "row-digests")

    old_position, new_position = map(F.col, _ROW_POSITION_COLUMNS)
    unmatched_df = materialize(
        _pair_by_occurrence(non_hot_df, hot_df, "digest")
        .filter(old_position.isNull() | new_position.isNull())
        .select(
            KEY_COLUMN,
            F.when(new_position.isNull(), "old").otherwise("new").alias("side"),
            F.coalesce(*_ROW_POSITION_COLUMNS).alias(POSITION_COL),
        ),
        "unequal-rows",
    )
    unpaired_positions = (
        F.when(F.col("side") == side, F.col(POSITION_COL)) for side in _SIDES
    )
    pairs_df = _pair_by_occurrence(
        *split_hot_groups(unmatched_df.filter(F.col(KEY_COLUMN) != ""), KEY_COLUMN),
        KEY_COLUMN,
    ).union(
        unmatched_df.filter(F.col(KEY_COLUMN) == "").select(
            KEY_COLUMN, *unpaired_positions
        )
    )

    def get_unmatched_cells(side: str, df: DataFrame) -> DataFrame:
        differing_df, _ = split_by_membership(
            df, unmatched_df.filter(F.col("side") == side), POSITION_COL
        )
        return pack_cells(side, differing_df)

    # Force a sort-merge join: Spark estimates an array's size as that of one element, so it would
    # otherwise broadcast far too many rows.
    cells_df = DataFrame.union(
        *map(get_unmatched_cells, _SIDES, (old_df, new_df))
    ).hint("merge")
    position_by_side = F.create_map(
        F.lit("old"), old_position, F.lit("new"), new_position
    )
    change_kind = F.when(old_position.isNull(), ADDED).when(
        new_position.isNull(), REMOVED
    )
    return (
        pairs_df.select(
            *_ROW_POSITION_COLUMNS,
            F.explode(position_by_side).alias("side", POSITION_COL),
        )
        .join(cells_df, ["side", POSITION_COL])
        .groupBy(*_ROW_POSITION_COLUMNS, KEY_COLUMN)
        .agg(*(_pivot_side_column(side, "cells") for side in _SIDES))
        .withColumn("change_kind", change_kind.otherwise(CHANGED))
    )


def _explode_cells(
    df: DataFrame, cell_columns: Sequence[str], versions: Sequence[str]
) -> DataFrame:
    """Explode to one row per cell, with its ``column_name`` and its text in each version."""
    exploded_columns = F.posexplode(F.lit(list(cell_columns))).alias(
        "place", "column_name"
    )
    text_columns = {
        f"{version}_text": F.get(f"{version}_cells", "place") for version in versions
    }
    return df.select("*", exploded_columns).withColumns(text_columns)


def diff_sheet_cells(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the differing cells of changed rows and all cells of removed and added rows."""
    cell_columns = _get_cell_columns(old_df, new_df)
    return (
        _explode_cells(diff_rows(old_df, new_df, cell_columns), cell_columns, _SIDES)
        .filter(~F.col("old_text").eqNullSafe(F.col("new_text")))
        .select(
            "change_kind",
            *_ROW_POSITION_COLUMNS,
            KEY_COLUMN,
            "column_name",
            "old_text",
            "new_text",
        )
    )


def sheet_version_diff(
    spark: SparkSession,
    source: Source,
    *,
    sheet_path: str | None = None,
    versions: tuple[int, int] | None = None,
) -> DataFrame:
    """List the rows and cells that differ between two versions of the sheet, for auditing.

    With ``sheet_path``, compares two published ``versions``, by default the latest two.
    Otherwise compares the source's ``report_sheet`` with the user-edited ``report_sheet_edited``.
    Text is compared exactly, and a changed id appears as one removed and one added row.
    """
    tables = open_tables(spark, source)
    if sheet_path is None:
        return diff_sheet_cells(tables["report_sheet"], tables["report_sheet_edited"])
    sheet = open_sheet(tables, sheet_path)
    latest_versions = (max(sheet.table.version - 1, 0), sheet.table.version)
    return diff_sheet_cells(*map(sheet.read, versions or latest_versions))


def merge_edits(
    original_df: DataFrame,
    edited_df: DataFrame,
    synced_df: DataFrame,
    append_from: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Three-way merge edits from ``original_df`` to ``edited_df`` into the stored ``synced_df``.

    Returns the merged sheet with each row's ``merge_action``, and the conflicting cells. An edit
    conflicts if the sync changed the same cell to a different value, and a removal conflicts if the
    sync changed the row at all; the synced value wins in both cases. Added rows are appended from
    position ``append_from``, or after the last row by default, and existing positions are
    preserved. Unedited rows bypass the join with the edits.
    """
    cell_columns = _get_cell_columns(synced_df, original_df, edited_df)
    changes_df = materialize(diff_rows(original_df, edited_df, cell_columns), "edits")
    is_added, is_removed = (
        null_to_false(F.col("change_kind") == kind) for kind in (ADDED, REMOVED)
    )
    edits_df = changes_df.filter(~is_added).withColumnRenamed(
        "old_row_pos", POSITION_COL
    )
    affected_df, unaffected_df = split_by_membership(synced_df, edits_df, POSITION_COL)
    synced_cells = _build_cell_array(synced_df, cell_columns).alias("synced_cells")
    joined_df = materialize(
        affected_df.select(POSITION_COL, synced_cells).join(
            edits_df.hint("merge"), POSITION_COL
        ),
        "edited-rows",
    )

    def is_conflict(old: Column, new: Column, current: Column) -> Column:
        return (current != old) & (is_removed | ((new != old) & (new != current)))

    def resolve_cell(cell: Column) -> Column:
        can_apply_edit = (cell.synced_cells == cell.old_cells) & ~is_removed
        return F.when(can_apply_edit, cell.new_cells).otherwise(cell.synced_cells)

    coalesced_cells = {
        f"{side}_cells": F.coalesce(f"{side}_cells", "synced_cells") for side in _SIDES
    }
    zipped_cells = F.arrays_zip("old_cells", "new_cells", "synced_cells")
    has_conflict = F.exists(
        zipped_cells, lambda c: is_conflict(c.old_cells, c.new_cells, c.synced_cells)
    )
    merge_action = F.when(has_conflict, CONFLICT).when(
        F.col("cells") != F.col("synced_cells"), EDITED
    )
    merged_df = (
        joined_df.withColumns(coalesced_cells)
        .filter(~is_removed | has_conflict)
        .withColumn("cells", F.transform(zipped_cells, resolve_cell))
        .select(POSITION_COL, "cells", merge_action.otherwise(KEPT).alias(ACTION_COL))
        .union(unaffected_df.select(POSITION_COL, synced_cells, F.lit(KEPT)))
    )
    start_position = next_position(synced_df) if append_from is None else append_from
    added_df = assign_row_positions(
        changes_df.filter(is_added), ["new_row_pos"], start_position
    )
    sheet_df = merged_df.union(
        added_df.select(POSITION_COL, "new_cells", F.lit(ADDED))
    ).select(
        POSITION_COL,
        *(F.col("cells")[i].alias(name) for i, name in enumerate(cell_columns)),
        ACTION_COL,
    )
    text_columns = ("old_text", "new_text", "synced_text")
    conflicts_df = (
        _explode_cells(joined_df, cell_columns, (*_SIDES, "synced"))
        .filter(is_conflict(*map(F.col, text_columns)))
        .select(POSITION_COL, KEY_COLUMN, "change_kind", "column_name", *text_columns)
    )
    return sheet_df, conflicts_df.withColumnRenamed("new_text", "readers_text")


def _preview_sync(
    sheet: StoredSheet, report_df: DataFrame, in_window: Column
) -> tuple[DataFrame, int]:
    """Return the sheet as it would be after a sync, and the next free row position.

    Rows outside the window cannot change, so they are read in place rather than materialized.
    """
    stored_df = sheet.read()
    start_position = sheet.next_position()
    upserted_df = upsert_windowed(
        stored_df.filter(in_window),
        report_df,
        KEY_COLUMN,
        append_from=start_position,
        salt_from=stored_df,
    )
    recent_df = materialize(upserted_df, "synced")
    inserted_count = recent_df.filter(is_inserted()).count()
    return (
        stored_df.filter(~in_window).union(recent_df.drop(ACTION_COL)),
        start_position + inserted_count,
    )


def sheet_edit_merge(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Sync the sheet and merge in concurrent user edits, recording conflicts separately.

    The source's ``report_sheet`` is the base version that users copied, and
    ``report_sheet_edited`` is their edited copy. Conflicts are written to ``output_path`` before
    the sync and the edits are published together, so no edit is silently lost. Reruns are
    idempotent. Returns the merged sheet with each row's ``merge_action``.
    """
    tables = open_tables(spark, source)
    sheet = open_sheet(tables, sheet_path)
    run_id = f"sync with edits {settings.run_id}"
    if not sheet.has_finished(run_id):
        report_df = materialize(
            render_report(lead_report(spark, tables, settings)), "report"
        )
        synced_df, append_from = _preview_sync(
            sheet, report_df, in_sheet_window(settings.first_window_day)
        )
        versions = (tables["report_sheet"], tables["report_sheet_edited"])
        merged_df, conflicts_df = merge_edits(*versions, synced_df, append_from)
        publish(
            conflicts_df, output_path or new_scratch_path(spark, "conflicts"), run_id
        )
        sheet.replace(run_id, merged_df, notes=(ACTION_COL,))
    return sheet.written_by(run_id)
