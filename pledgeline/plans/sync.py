"""Jobs that upsert the report into the stored sheet, and that audit or preview the changes.

Every job accepts the sheet's location as ``sheet_path``. If it is omitted, the job starts from the
source's ``report_sheet`` table and publishes to a scratch directory.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.columns import or_blank
from pledgeline.functions.dates import timestamp_ntz_literal
from pledgeline.operators.joins import skew_join
from pledgeline.operators.ordering import assign_row_positions
from pledgeline.operators.placement import cached_by_key, kept_by_key
from pledgeline.operators.projection import unpivot_cells
from pledgeline.operators.skew import split_hot_groups
from pledgeline.operators.upsert import (
    POSITION_COL,
    get_changed_cells,
    join_target_positions,
    summarize_upsert,
)
from pledgeline.plans.dialer import build_lead_details, filter_to_run_window
from pledgeline.plans.orders import build_order_labels, build_order_summary
from pledgeline.plans.report import (
    lead_report,
    render_report,
    build_report_from_details,
)
from pledgeline.scratch import materialize, new_scratch_path
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sinks.sheets import (
    KEY_COLUMN,
    MONTH_COLUMN,
    MonthPartitionedSheet,
    StoredSheet,
    open_sheet,
    in_sheet_window,
    build_write_metrics,
)
from pledgeline.sinks.versioned import Commit, VersionedTable, publish
from pledgeline.sources.literals import create_literal_table
from pledgeline.sources.schemas import REPORT_COLUMNS
from pledgeline.sources.tables import Source, Tables, open_tables

logger = logging.getLogger(__name__)

# Each run adds a directory to the audit table. They are compacted into one at this threshold.
_AUDIT_FOLDERS = 64


def build_sync_run_id(settings: RunSettings) -> str:
    """Return the run id that identifies a sync in the sheet's commit log."""
    return f"sync {settings.run_id}"


def merge_report(
    sheet: StoredSheet,
    build_report: Callable[[], DataFrame],
    settings: RunSettings,
    run_id: str,
    salt_from: DataFrame | None = None,
    *,
    large: bool = False,
) -> Commit | None:
    """Render a typed report and upsert it into the sheet. Idempotent per ``run_id``.

    Returns the run's commit, or ``None`` if the report was empty and nothing was written.
    The report is materialized to determine its size, unless ``large`` marks it as too big for a
    single task. In that case it is only cached, so it should be built from materialized tables.
    """
    if sheet.has_finished(run_id):
        logger.info("Run '%s' has finished before; the sheet stays as it is", run_id)
        return sheet.table.find(run_id)
    rendered = render_report(build_report())
    report_context = (
        cached_by_key(rendered, KEY_COLUMN)
        if large
        else kept_by_key(materialize(rendered, "report"), KEY_COLUMN)
    )
    with report_context as report:
        if report.isEmpty():
            logger.warning(
                "The report of run '%s' is empty; the sheet stays as it is", run_id
            )
            return None
        commit = sheet.upsert(run_id, report, settings.first_window_day, salt_from)
    logger.info(
        "Run '%s' updated %d cells and appended %d rows",
        run_id,
        commit.facts["updated_cells"],
        commit.facts["appended_rows"],
    )
    return commit


def sync_sheet(
    tables: Tables, sheet: StoredSheet, settings: RunSettings
) -> Commit | None:
    """Build the report for one run and upsert it into the sheet."""
    build_report = partial(lead_report, tables.spark, tables, settings)
    return merge_report(sheet, build_report, settings, build_sync_run_id(settings))


def report_sync(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
) -> DataFrame:
    """Rebuild the recent report, upsert it into the stored sheet and return the published sheet.

    Sheet rows with a recruitment date in the window are updated by id, preserving their row
    positions and user-maintained columns. All other report rows are appended. The sync is atomic
    and idempotent: a failed run leaves the previous sheet in place, and a rerun is a no-op.
    """
    tables = open_tables(spark, source)
    sheet = open_sheet(tables, sheet_path)
    sync_sheet(tables, sheet, settings)
    return sheet.read()


def audit_run(sheet: StoredSheet, settings: RunSettings, audit_path: str) -> DataFrame:
    """Append a completed sync's summary row to the audit table if missing, and return that row.

    The counts are computed from the data the run published, so a retry after publishing produces
    the same row.
    """
    audit_table = VersionedTable(sheet.table.spark, audit_path)
    run_id = build_sync_run_id(settings)
    if audit_table.find(run_id) is None:
        if len(audit_table.folders()) >= _AUDIT_FOLDERS:
            audit_table.replace(
                f"merge before {run_id}",
                audit_table.stage(audit_table.read().hint("rebalance")),
            )
        window_condition = in_sheet_window(settings.first_window_day)
        summary = summarize_upsert(
            sheet.after_merge(run_id), KEY_COLUMN, window_condition, len(REPORT_COLUMNS)
        )
        audit_row = summary.select(
            timestamp_ntz_literal(settings.as_of).alias("as_of"), "*"
        )
        audit_table.append(run_id, audit_table.stage(audit_row))
    return audit_table.read_write(audit_table.find(run_id).write)


def sync_audit_summary(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Sync the sheet and record the run's id, row and cell counts in an audit table."""
    tables = open_tables(spark, source)
    sheet = open_sheet(tables, sheet_path)
    sync_sheet(tables, sheet, settings)
    return audit_run(sheet, settings, output_path or new_scratch_path(spark, "audit"))


def report_backfill_merge(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
) -> DataFrame:
    """Backfill the sheet from the full-history report, repairing old and misdated rows.

    Matches on id only and returns the merged sheet with each row's ``merge_action``. Every run
    compares against the current sheet version, so a rerun reports no updates or appends.
    """
    tables = open_tables(spark, source)
    sheet = open_sheet(tables, sheet_path)
    backfill_settings = settings.whole_history
    run_id = f"backfill {backfill_settings.run_id} of version {sheet.table.version}"
    merge_report(
        sheet,
        partial(lead_report, spark, tables, backfill_settings),
        backfill_settings,
        run_id,
    )
    return sheet.after_merge(run_id)


def catch_up(
    tables: Tables, sheet: StoredSheet, backlog: Sequence[RunSettings]
) -> None:
    """Process runs that differ only in ``as_of``, oldest first, skipping those already committed.

    Run ids are scoped to the backlog. A regular sync that ran ahead of the backlog does not count
    as a completed run, because the earlier runs would overwrite its rows with stale data.

    The sources are read once for the date range of all pending runs, and leads and orders are
    co-partitioned by id once for all reports. Hot keys are detected only in the first window, and
    rows that have aged out of the window are not read or written again.
    """
    sorted_runs = sorted(backlog, key=lambda run: run.as_of)

    def build_backlog_run_id(run: RunSettings) -> str:
        return f"{build_sync_run_id(run)} in the backlog since {sorted_runs[0].as_of.isoformat()}"

    pending = [
        run for run in sorted_runs if not sheet.has_finished(build_backlog_run_id(run))
    ]
    if not pending:
        return
    read_settings = pending[-1]
    if read_settings.days_back is not None:
        read_settings = replace(
            read_settings,
            days_back=read_settings.days_back
            + (read_settings.as_of - pending[0].as_of).days
            + 1,
        )
    details = materialize(
        build_lead_details(tables["leads"], tables, read_settings), "details"
    )
    # Ids are never null. Making the column non-nullable lets Spark infer that rendering preserves
    # the partitioning by id.
    non_skewed, skewed = split_hot_groups(
        details.withColumn(KEY_COLUMN, or_blank(KEY_COLUMN)), KEY_COLUMN
    )
    initial_window = sheet.read_window(pending[0].first_window_day)
    with (
        kept_by_key(non_skewed, KEY_COLUMN) as details_by_id,
        kept_by_key(
            materialize(build_order_labels(tables, pending[0]), "orders"), KEY_COLUMN
        ) as order_labels,
        sheet.advancing_window(),
    ):
        splits = [details_by_id] if skewed is None else [details_by_id, skewed]

        def build_report(run: RunSettings) -> DataFrame:
            orders = build_order_summary(tables, run, order_labels)
            reports = (
                build_report_from_details(filter_to_run_window(split, run), orders, run)
                for split in splits
            )
            return reduce(DataFrame.union, reports)

        for run in pending:
            build_run_report = partial(build_report, run)
            commit = merge_report(
                sheet,
                build_run_report,
                run,
                build_backlog_run_id(run),
                initial_window,
                large=details_by_id.is_cached,
            )
            if commit is None:
                sheet.table.append(
                    build_backlog_run_id(run), None, build_write_metrics(0, 0)
                )


def report_sync_catch_up(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    runs: int = 4,
    every: timedelta = timedelta(weeks=1),
    sheet_path: str | None = None,
) -> DataFrame:
    """Run missed syncs (weekly by default) up to ``as_of`` in order and return the final sheet.

    The sheet is published after each run, and a restart resumes from the first unfinished run.
    """
    tables = open_tables(spark, source)
    sheet = open_sheet(tables, sheet_path)
    backlog = [replace(settings, as_of=settings.as_of - every * n) for n in range(runs)]
    catch_up(tables, sheet, backlog)
    return sheet.read()


def report_sync_by_month(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
) -> DataFrame:
    """Sync a sheet partitioned by recruitment month, rewriting only the affected partitions.

    Returns each month's row counts before and after the run, along with its write metrics.
    """
    tables = open_tables(spark, source)
    sheet = MonthPartitionedSheet(tables, sheet_path)
    sheet.import_if_new()
    commit = sync_sheet(tables, sheet, settings)
    version_after = commit.version if commit else None
    version_before = version_after - 1 if commit else None
    row_counts = [
        sheet.table.read(version=version)
        .groupBy(MONTH_COLUMN)
        .agg(F.count("*").alias(name))
        for name, version in (
            ("rows_before", version_before),
            ("rows_after", version_after),
        )
    ]
    partition_metrics = create_literal_table(
        spark,
        commit.facts.get("months", []) if commit else [],
        f"{MONTH_COLUMN} string, rows_updated bigint, rows_appended bigint, rows_left bigint",
    )
    return (
        row_counts[0]
        .join(row_counts[1], MONTH_COLUMN, "full")
        .join(
            partition_metrics.withColumn("rewritten", F.lit(True)), MONTH_COLUMN, "left"
        )
        .fillna(0)
        .fillna(False)
    )


def _load_window_and_report(
    tables: Tables, settings: RunSettings, sheet_path: str | None
) -> tuple[DataFrame, DataFrame]:
    window_rows = open_sheet(tables, sheet_path).read_window(settings.first_window_day)
    return window_rows, render_report(lead_report(tables.spark, tables, settings))


def sheet_cell_patch(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Publish a run's updates as a sequence of cell writes, for targets updated cell by cell.

    Cells are ordered by id, row position and column index. Every row has the same number of cells,
    so only ids and positions are sorted, and cell sequence numbers are derived from the row number.
    """
    window_rows, report = _load_window_and_report(
        open_tables(spark, source), settings, sheet_path
    )
    report = materialize(report, "report")
    positions = join_target_positions(
        report.select(KEY_COLUMN), window_rows, KEY_COLUMN
    )
    numbered_positions = assign_row_positions(
        positions, [KEY_COLUMN, POSITION_COL], start=0, name="update_no"
    )
    updates = skew_join(numbered_positions, report, [KEY_COLUMN], salt_from=window_rows)
    patch = unpivot_cells(
        updates, ["update_no", KEY_COLUMN, POSITION_COL], REPORT_COLUMNS
    ).select(
        (F.col("update_no") * len(REPORT_COLUMNS) + F.col("col_index")).alias(
            "patch_seq"
        ),
        KEY_COLUMN,
        POSITION_COL,
        "col_index",
        "cell_text",
    )
    return publish(
        patch,
        output_path or new_scratch_path(spark, "patch"),
        f"patch {settings.run_id}",
    )


def sheet_change_log(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
) -> DataFrame:
    """Dry-run a sync and return the existing cells it would change, with old and new values."""
    window_rows, report = _load_window_and_report(
        open_tables(spark, source), settings, sheet_path
    )
    return get_changed_cells(window_rows, report, KEY_COLUMN, REPORT_COLUMNS).select(
        POSITION_COL, "column_name", KEY_COLUMN, "old_text", "new_text"
    )
