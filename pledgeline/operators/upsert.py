"""Upserts into a table whose rows have fixed positions.

These are pure transformations; ``pledgeline.sinks`` publishes their results. Columns are always
matched by name, so the target may have a different column order and additional columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pledgeline.functions.columns import column, null_to_false, null_to_zero
from pledgeline.operators.joins import enrich_left, skew_join, filter_new_rows
from pledgeline.operators.ordering import assign_row_positions

POSITION_COL = "row_pos"
# Position 1 is reserved for the header row.
FIRST_POSITION = 2

# The merge action applied to each row.
ACTION_COL = "merge_action"
KEPT = "kept"
UPDATED = "updated"
UNCHANGED = "unchanged"
APPENDED = "appended"


def was_overwritten() -> Column:
    """Return a predicate for merged rows that were overwritten, whether or not any value changed."""
    return F.col(ACTION_COL).isin(UPDATED, UNCHANGED)


def is_inserted() -> Column:
    """Return a predicate for merged rows that were inserted."""
    return F.col(ACTION_COL) == APPENDED


def next_position(target_df: DataFrame) -> int:
    """Return the first position after the last row of the target."""
    max_position = target_df.agg(F.max(POSITION_COL)).first()[0]
    return FIRST_POSITION if max_position is None else max_position + 1


def join_target_positions(
    updates_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Join each update to the position of every target row with the same key."""
    return skew_join(
        target_df.select(POSITION_COL, column(key)),
        updates_df,
        [key],
        salt_from=target_df,
    )


def update_matched(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    window: Column | None = None,
    salt_from: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the target rows that match an update, and add ``merge_action``.

    ``updates_df`` must have at most one row per key. Empty strings and nulls overwrite like any
    other value. Columns missing from the updates are left unchanged, and unmatched updates are
    ignored. Rows that do not satisfy ``window`` bypass the join unchanged and are never shuffled.

    Hot keys are detected from ``salt_from``, which defaults to the target.
    """
    shared_cols = [name for name in target_df.columns if name in updates_df.columns]
    values = F.struct(*map(column, shared_cols))
    update = F.col("_update")
    packed_df = updates_df.select(column(key), values.alias("_update"))
    in_window = F.lit(True) if window is None else null_to_false(window)
    salt_source_df = target_df if salt_from is None else salt_from
    joined_df = enrich_left(
        target_df.filter(in_window), packed_df, [key], salt_from=salt_source_df
    )

    def merge_column(name: str) -> Column:
        if name not in shared_cols:
            return column(name)
        return F.when(update.isNull(), column(name)).otherwise(update[name]).alias(name)

    action = (
        F.when(update.isNull(), KEPT)
        .when(update == values, UNCHANGED)
        .otherwise(UPDATED)
    )
    out_of_window_df = target_df.filter(~in_window).withColumn(ACTION_COL, F.lit(KEPT))
    return out_of_window_df.union(
        joined_df.select(*map(merge_column, target_df.columns), action)
    )


def get_changed_cells(
    target_df: DataFrame, updates_df: DataFrame, key: str, col_names: Sequence[str]
) -> DataFrame:
    """Return each target row once for every text cell that its update changes.

    Adds ``column_name``, ``old_text`` and ``new_text``. ``updates_df`` must have at most one row
    per key.
    """
    packed_df = updates_df.select(
        column(key), F.array(*map(column, col_names)).alias("_new")
    )
    matched_df = skew_join(target_df, packed_df, [key], salt_from=target_df)
    cells = (
        F.struct(
            F.lit(name).alias("column_name"),
            column(name).alias("old_text"),
            F.col("_new")[index].alias("new_text"),
        )
        for index, name in enumerate(col_names)
    )
    exploded_df = matched_df.select(
        *map(column, target_df.columns), F.inline(F.array(*cells))
    )
    return exploded_df.filter(~F.col("old_text").eqNullSafe(F.col("new_text")))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with ``''`` or null."""

    def resolve_column(field: StructField) -> Column:
        if field.name in df.columns:
            return column(field.name)
        return F.lit("" if isinstance(field.dataType, StringType) else None)

    return df.select(
        *(
            resolve_column(field).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def append_aligned(target_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Append ``new_df`` to the target after aligning it to the target schema."""
    return target_df.union(align_to_schema(new_df, target_df.schema))


def upsert_windowed(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    window: Column | None = None,
    append_from: int | None = None,
    salt_from: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``source_df`` into the target and return the result with a ``merge_action`` column.

    Only target rows that satisfy ``window`` (all rows by default) can be overwritten. Source rows
    that match none of them are appended in key order, starting at position ``append_from`` or, by
    default, after the last row. No rows are deleted.

    ``source_df`` must have at most one row per key. It is read more than once, so materialize it
    first if it is expensive to compute. An upsert adds at most one row per key, so successive
    upserts can share one hot key detection pass by passing the initial target as ``salt_from``.
    """
    in_window_df = target_df if window is None else target_df.filter(window)
    source_df = source_df.drop(POSITION_COL)
    start = next_position(target_df) if append_from is None else append_from
    # Unique keys cannot be hot, so no rows need sampling and the join keeps the source's partitioning.
    unmatched_df = filter_new_rows(
        source_df, in_window_df, [key], salt_from=source_df.limit(0)
    )
    inserts_df = assign_row_positions(unmatched_df, [column(key)], start, POSITION_COL)
    updated_df = update_matched(target_df, source_df, key, window, salt_from)
    return append_aligned(
        updated_df, inserts_df.withColumn(ACTION_COL, F.lit(APPENDED))
    )


def summarize_upsert(
    merged_df: DataFrame, key: str, window: Column, cells_per_row: int
) -> DataFrame:
    """Return a single row of ID, row and cell counts for an ``upsert_windowed`` result."""
    is_kept = F.col(ACTION_COL) == KEPT
    key_counts_df = merged_df.groupBy(column(key)).agg(
        F.count_if(was_overwritten()).alias("overwritten"),
        F.count_if(is_inserted()).alias("appended"),
        F.count_if(was_overwritten() | (is_kept & window)).alias("in_window"),
        F.count("*").alias("rows"),
    )
    overwritten = F.col("overwritten")
    appended = F.col("appended")
    return key_counts_df.agg(
        F.count_if(overwritten + appended > 0).alias("report_rows"),
        null_to_zero(F.sum("in_window")).alias("window_rows"),
        F.count_if(F.col("in_window") > 0).alias("window_ids"),
        F.count_if(overwritten > 0).alias("updated_ids"),
        null_to_zero(F.sum(overwritten)).alias("updated_rows"),
        (null_to_zero(F.sum(overwritten)) * cells_per_row).alias("updated_cells"),
        null_to_zero(F.sum(appended)).alias("appended_rows"),
        F.count_if((appended > 0) & (F.col("rows") > appended)).alias(
            "reappended_rows"
        ),
        null_to_zero(F.sum("rows")).alias("sheet_rows"),
    )
