"""The stored sheet that reports are upserted into, optionally partitioned by recruitment month."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.columns import null_to_false
from pledgeline.functions.dates import format_datetime, parse_date
from pledgeline.operators.joins import enrich_left
from pledgeline.operators.upsert import (
    ACTION_COL,
    KEPT,
    next_position,
    upsert_windowed,
    is_inserted,
    was_overwritten,
)
from pledgeline.scratch import new_scratch_path
from pledgeline.sinks.versioned import (
    Commit,
    VersionedTable,
    StagedWrite,
    parse_partition_value,
)
from pledgeline.sources.schemas import REPORT_COLUMNS
from pledgeline.sources.tables import Tables

KEY_COLUMN = "result_id"
MONTH_COLUMN = "recruited_month"
UNKNOWN_MONTH = "unknown"


def build_write_metrics(updated_rows: int, appended_rows: int) -> dict[str, int]:
    """Build the write metrics recorded in the commit log for each run."""
    return {
        "updated_rows": updated_rows,
        "updated_cells": updated_rows * len(REPORT_COLUMNS),
        "appended_rows": appended_rows,
    }


def in_sheet_window(first_day: date | None) -> Column:
    """Return a predicate for rows with a valid recruitment date on or after ``first_day``.

    If ``first_day`` is ``None``, every row matches regardless of its date.
    """
    if first_day is None:
        return F.lit(True)
    return null_to_false(parse_date("recruited_on") >= F.lit(first_day))


def sheet_partition_month() -> Column:
    """Return the month partition value for a sheet row."""
    return F.coalesce(
        format_datetime(parse_date("recruited_on"), "yyyy-MM"), F.lit(UNKNOWN_MONTH)
    )


class StoredSheet:
    """An unpartitioned sheet that each run republishes in full.

    Until the first write, reads fall back to ``report_sheet`` in ``tables``, which is never
    modified. Without a ``path``, output goes to a scratch directory, making the job a dry run.
    """

    partition_by: tuple[str, ...] = ()

    def __init__(self, tables: Tables, path: str | None = None) -> None:
        self._tables = tables
        self._closed_folders: list[str] | None = None
        self.table = VersionedTable(
            tables.spark, path or new_scratch_path(tables.spark, "sheet")
        )
        write = self.table.last_write()
        if write is not None and tuple(write.partition_by) != self.partition_by:
            raise ValueError(f"The sheet at {path} is stored in another layout")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot of the sheet, or the snapshot at ``version``."""
        if self.table.last_write(version) is None:
            return self._tables["report_sheet"]
        return self.table.read(version=version).drop(*self.partition_by)

    def read_window(self, first_day: date | None) -> DataFrame:
        """Read the rows that a sync can update when its window starts on ``first_day``."""
        return self.read().filter(in_sheet_window(first_day))

    def next_position(self) -> int:
        """Return the next row position to append at, using commit metadata to avoid a scan."""
        metadata = self.table.last_change().facts
        return (
            metadata["next_position"]
            if "next_position" in metadata
            else next_position(self.read())
        )

    def has_finished(self, run_id: str) -> bool:
        """Return whether the commit log contains this run."""
        return self.table.find(run_id) is not None

    def written_by(self, run_id: str) -> DataFrame:
        """Read the rows written by a committed run, including its audit columns."""
        return self.table.read_write(self.table.find(run_id).write).drop(
            *self.partition_by
        )

    def after_merge(self, run_id: str) -> DataFrame:
        """Read the full sheet as of a run's ``upsert``, with each row's ``merge_action``."""
        commit = self.table.find(run_id)
        if commit is None or commit.write is None:
            return self.read().withColumn(ACTION_COL, F.lit(KEPT))
        unchanged = self.table.read_untouched(commit).drop(*self.partition_by)
        return self.written_by(run_id).unionByName(
            unchanged.withColumn(ACTION_COL, F.lit(KEPT))
        )

    def _stage(self, df: DataFrame, notes: tuple[str, ...]) -> StagedWrite:
        output_df = (
            df.withColumn(MONTH_COLUMN, sheet_partition_month())
            if self.partition_by
            else df
        )
        return self.table.stage(output_df, self.partition_by, notes)

    def replace(
        self, run_id: str, df: DataFrame, notes: tuple[str, ...] = ()
    ) -> Commit:
        """Overwrite the whole sheet with ``df``."""
        write = self._stage(df, notes)
        position = next_position(self.table.read_write(write))
        return self.table.replace(run_id, write, {"next_position": position})

    def append(self, run_id: str, df: DataFrame, notes: tuple[str, ...] = ()) -> Commit:
        """Append rows that already have positions, without rewriting existing data."""
        self.import_if_new()
        write = self._stage(df, notes)
        position = max(
            self.next_position(), next_position(self.table.read_write(write))
        )
        return self.table.append(run_id, write, {"next_position": position})

    def import_if_new(self) -> None:
        """Initialize the table from the source sheet if nothing has been published yet."""
        if self.table.last_write() is None:
            self.replace("import", self._tables["report_sheet"])

    @contextmanager
    def advancing_window(self) -> Iterator[None]:
        """Optimize a sequence of upserts whose window start never moves backwards.

        The block must contain only upserts. Rows that fall out of the window can no longer change,
        so they are written once to a folder shared by later versions and skipped by later upserts.
        """
        self._closed_folders = []
        try:
            yield
        finally:
            self._closed_folders = None

    def _close_rows(self, in_window: Column) -> DataFrame:
        """Stage the rows that fell out of the window since the last upsert, and return the rest."""
        if self._closed_folders:
            df = self.table.read_folders(self._open_folders())
        else:
            df = self.read()
        closed_rows = df.filter(~in_window).withColumn(ACTION_COL, F.lit(KEPT))
        self._closed_folders += self._stage(closed_rows, (ACTION_COL,)).folders
        return df.filter(in_window)

    def _open_folders(self) -> list[str]:
        return sorted(set(self.table.folders()).difference(self._closed_folders or []))

    def upsert(
        self,
        run_id: str,
        report: DataFrame,
        first_day: date | None,
        salt_from: DataFrame | None = None,
    ) -> Commit:
        """Upsert a rendered report into rows recruited on or after ``first_day`` (all if ``None``).

        Updates and appends are committed atomically, with their counts recorded in the commit log.
        ``salt_from`` is an earlier snapshot of the sheet, used to estimate the current hot keys.
        """
        start_pos = self.next_position()
        in_window = in_sheet_window(first_day)
        if self._closed_folders is None or first_day is None:
            merged = upsert_windowed(
                self.read(), report, KEY_COLUMN, in_window, start_pos, salt_from
            )
        else:
            merged = upsert_windowed(
                self._close_rows(in_window),
                report,
                KEY_COLUMN,
                None,
                start_pos,
                salt_from,
            )
        write = self._stage(merged, (ACTION_COL,))
        # An Observation would avoid this single-column scan, but in Spark 4.1 it leaves the
        # session unserializable, which breaks every subsequent MLlib job.
        count_exprs = map(F.count_if, (was_overwritten(), is_inserted()))
        num_updated, num_appended = (
            self.table.read_write(write).agg(*count_exprs).first()
        )
        metadata = {
            **build_write_metrics(num_updated, num_appended),
            "next_position": start_pos + num_appended,
        }
        full_write = replace(
            write, folders=[*(self._closed_folders or []), *write.folders]
        )
        return self.table.commit(run_id, full_write, self._open_folders(), metadata)


class MonthPartitionedSheet(StoredSheet):
    """A sheet partitioned by recruitment month, where a sync rewrites only affected partitions.

    The cost of a run scales with the size of its window rather than the full history.
    """

    partition_by = (MONTH_COLUMN,)

    def read_window(self, first_day: date | None) -> DataFrame:
        if first_day is None or self.table.last_write() is None:
            return super().read_window(first_day)
        months = {parse_partition_value(folder) for folder in self.table.folders()} - {
            UNKNOWN_MONTH
        }
        window_months = [
            month for month in months if month >= first_day.isoformat()[:7]
        ]
        return (
            self.table.read(window_months)
            .drop(MONTH_COLUMN)
            .filter(in_sheet_window(first_day))
        )

    def upsert(
        self,
        run_id: str,
        report: DataFrame,
        first_day: date | None,
        salt_from: DataFrame | None = None,
    ) -> Commit:
        self.import_if_new()
        changes_df = _count_changes_by_month(self.read_window(first_day), report)
        changes = [row.asDict() for row in changes_df.collect()]
        affected_months = [change[MONTH_COLUMN] for change in changes]
        start_pos = self.next_position()
        existing = self.table.read(affected_months).drop(MONTH_COLUMN)
        merged = upsert_windowed(
            existing,
            report,
            KEY_COLUMN,
            in_sheet_window(first_day),
            start_pos,
            salt_from,
        )
        num_appended = sum(change["rows_appended"] for change in changes)
        metadata = build_write_metrics(
            sum(change["rows_updated"] for change in changes), num_appended
        )
        metadata.update(months=changes, next_position=start_pos + num_appended)
        return self.table.replace(
            run_id, self._stage(merged, (ACTION_COL,)), metadata, affected_months
        )


def _count_changes_by_month(window_rows: DataFrame, report: DataFrame) -> DataFrame:
    """Count the rows updated into, appended to and moved out of each affected month partition."""
    existing_counts = window_rows.groupBy(
        KEY_COLUMN, sheet_partition_month().alias("old")
    ).count()
    transitions = (
        enrich_left(
            report.select(KEY_COLUMN, sheet_partition_month().alias("new")),
            existing_counts,
            [KEY_COLUMN],
        )
        .groupBy("old", "new")
        .agg(F.sum(F.coalesce("count", F.lit(1))).alias("rows"))
    )
    old = F.col("old")
    new = F.col("new")
    month = F.col(MONTH_COLUMN)

    def sum_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return (
        transitions.withColumn(
            MONTH_COLUMN,
            F.explode(F.array_distinct(F.array(new, F.coalesce(old, new)))),
        )
        .groupBy(MONTH_COLUMN)
        .agg(
            sum_rows_if((month == new) & old.isNotNull()).alias("rows_updated"),
            sum_rows_if(old.isNull()).alias("rows_appended"),
            sum_rows_if(month != new).alias("rows_left"),
        )
    )


def open_sheet(
    tables: Tables, path: str | None = None, by_month: bool = False
) -> StoredSheet:
    """Open the sheet at ``path`` with its existing layout. ``by_month`` partitions a new sheet."""
    write = VersionedTable(tables.spark, path).last_write() if path else None
    is_partitioned = by_month if write is None else bool(write.partition_by)
    return (
        MonthPartitionedSheet(tables, path)
        if is_partitioned
        else StoredSheet(tables, path)
    )
