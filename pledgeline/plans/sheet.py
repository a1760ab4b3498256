"""Read, repair and compact the stored sheet, which users also edit manually."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.columns import column, or_blank
from pledgeline.functions.dates import (
    DISPLAY_DATE_FORMAT,
    format_datetime,
    month_start,
    parse_date,
    parse_datetime,
    parse_mixed_date,
    parse_serial_date,
)
from pledgeline.functions.outcomes import STILL_OPEN
from pledgeline.functions.text import normalize_id
from pledgeline.operators.aggregates import distinct_keys
from pledgeline.operators.joins import (
    enrich_left,
    filter_existing_rows,
    join_aggregate,
    skew_join,
    filter_new_rows,
)
from pledgeline.operators.ordering import assign_row_positions
from pledgeline.operators.projection import add_calendar_columns, cast_columns
from pledgeline.operators.upsert import FIRST_POSITION, POSITION_COL
from pledgeline.plans.dialer import (
    get_campaign_result_codes,
    filter_eligible_leads,
    get_latest_leads,
)
from pledgeline.scratch import new_scratch_path
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sinks.sheets import KEY_COLUMN, open_sheet, in_sheet_window
from pledgeline.sources.csv import read_csv_with_header, write_csv_with_header
from pledgeline.sources.schemas import DISPLAY_HEADERS, REPORT_COLUMNS
from pledgeline.sources.tables import Source, open_tables


def _read_stored_sheet(
    spark: SparkSession, source: Source, sheet_path: str | None
) -> DataFrame:
    return open_sheet(open_tables(spark, source), sheet_path).read()


def sheet_window_read(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
) -> DataFrame:
    """Read the sheet's recent rows with positions, normalized recruitment dates and parsed call times."""
    sheet = open_sheet(open_tables(spark, source), sheet_path)
    return sheet.read_window(settings.first_window_day).withColumns(
        {
            "recruited_on": format_datetime(
                parse_date("recruited_on"), DISPLAY_DATE_FORMAT
            ),
            "last_called_at": parse_datetime("last_called_at"),
        }
    )


def sheet_date_repair(
    spark: SparkSession, source: Source, *, sheet_path: str | None = None
) -> DataFrame:
    """Parse recruitment dates from mixed formats and serial numbers, and add calendar columns."""
    raw_date = F.col("cell")
    parsed_date = F.col("recruited_on")
    date_form = (
        F.when(raw_date == "", "blank")
        .when(parsed_date.isNull(), "invalid")
        .when(parse_serial_date(raw_date).isNotNull(), "serial")
        .otherwise("text")
    )
    repaired = (
        _read_stored_sheet(spark, source, sheet_path)
        .select(POSITION_COL, F.trim("recruited_on").alias("cell"))
        .withColumn("recruited_on", parse_mixed_date(raw_date))
        .select(POSITION_COL, date_form.alias("date_form"), parsed_date)
    )
    return add_calendar_columns(repaired, "recruited_on")


def compact_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Drop blank rows, keep the last row per id and renumber the result in stored order.

    User-added columns take the id's last non-blank value, so a note is not lost when its row is
    removed as a duplicate. Adds each row's previous position as ``old_row_pos``.
    """
    data_cols = [name for name in sheet.columns if name != POSITION_COL]
    user_cols = [name for name in data_cols if name not in REPORT_COLUMNS]
    has_id = F.col(KEY_COLUMN) != ""
    last_user_values = (
        F.max_by(column(name), F.when(column(name) != "", F.col(POSITION_COL))).alias(
            name
        )
        for name in user_cols
    )
    last_row = F.max_by(F.struct(POSITION_COL, *REPORT_COLUMNS), POSITION_COL).alias(
        "_last"
    )
    deduplicated = (
        sheet.filter(has_id)
        .groupBy(KEY_COLUMN)
        .agg(last_row, *last_user_values)
        .select("_last.*", *(or_blank(name).alias(name) for name in user_cols))
    )
    rows_without_id = sheet.filter(
        ~has_id & (F.concat_ws("", *map(column, data_cols)) != "")
    )
    compacted = deduplicated.unionByName(rows_without_id).withColumnRenamed(
        POSITION_COL, "old_row_pos"
    )
    renumbered = assign_row_positions(
        compacted, ["old_row_pos"], FIRST_POSITION, POSITION_COL
    )
    return renumbered.select(POSITION_COL, "old_row_pos", *map(column, data_cols))


def sheet_compaction(
    spark: SparkSession, source: Source, *, sheet_path: str | None = None
) -> DataFrame:
    """Publish the sheet without blank rows and without the duplicates that windowed syncs leave.

    Returns the published rows with their previous positions.
    """
    sheet = open_sheet(open_tables(spark, source), sheet_path)
    run_id = f"compaction of version {sheet.table.version}"
    sheet.replace(run_id, compact_sheet_rows(sheet.read()), notes=("old_row_pos",))
    return sheet.written_by(run_id)


def sheet_missed_closures(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
) -> DataFrame:
    """Find rows outside the sync window that are still open although the dialer has closed the lead.

    No regular sync will update these rows again; ``report_backfill_merge`` repairs them.
    """
    tables = open_tables(spark, source)
    sheet = _read_stored_sheet(spark, tables, sheet_path)
    stale_open_rows = sheet.filter(
        (F.col("dropped") == STILL_OPEN)
        & (F.col(KEY_COLUMN) != "")
        & ~in_sheet_window(settings.first_window_day)
    )
    closed_leads = get_latest_leads(tables["leads"], settings.rules).filter(
        F.col("sys_status") != settings.rules.open_sys_status
    )
    return skew_join(
        stale_open_rows.select(POSITION_COL, KEY_COLUMN),
        closed_leads.select(KEY_COLUMN, "lead_pk", "reached", "dropped", "amount"),
        [KEY_COLUMN],
        salt_from=sheet,
    )


def sheet_orphan_rows(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
) -> DataFrame:
    """Find recent rows that a sync skips because their id is missing from the report, and why.

    The ``cause`` is ``screened_out`` if a lead has the id but is not in the report, ``altered_id``
    if it matches a report id apart from padding, leading zeros or a trailing ``.0`` (see
    ``suggested_id``), and otherwise ``no_lead``.
    """
    tables = open_tables(spark, source)
    codes = get_campaign_result_codes(tables, settings.campaign_id)
    report_leads = filter_existing_rows(
        filter_eligible_leads(tables["leads"], settings), codes, ["last_result_code"]
    )
    window_rows = open_sheet(tables, sheet_path).read_window(settings.first_window_day)
    normalized_id = normalize_id(F.regexp_replace(KEY_COLUMN, r"\.0 *\z", "")).alias(
        "bare_id"
    )
    sheet_ids = window_rows.select(POSITION_COL, KEY_COLUMN, normalized_id)
    orphans = filter_new_rows(
        sheet_ids, report_leads, [KEY_COLUMN], salt_from=sheet_ids
    )

    lead_ids = distinct_keys(tables["leads"], [KEY_COLUMN]).withColumn(
        "has_lead", F.lit(True)
    )
    enriched = join_aggregate(
        enrich_left(orphans, lead_ids, [KEY_COLUMN], salt_from=sheet_ids),
        report_leads.select(KEY_COLUMN, normalized_id),
        ["bare_id"],
        [F.min(KEY_COLUMN).alias("similar_id")],
        salt_from=sheet_ids,
    )
    cause = (
        F.when(F.col("has_lead"), "screened_out")
        .when(F.col("similar_id").isNotNull(), "altered_id")
        .otherwise("no_lead")
    )
    suggested_id = F.when(F.col("has_lead").isNull(), F.col("similar_id"))
    return enriched.select(
        POSITION_COL,
        KEY_COLUMN,
        cause.alias("cause"),
        suggested_id.alias("suggested_id"),
    )


def sheet_status_pivot(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    sheet_path: str | None = None,
) -> DataFrame:
    """Count the sheet's call statuses per recruitment month and recruiter."""
    rules = settings.rules
    status_groups = {
        "confirmed": [rules.confirmed_code],
        "changed": [rules.amount_changed_code, rules.details_changed_code],
        "stopped": list(rules.stop_codes),
        "voicemail": [rules.voicemail_status],
        "no_answer": list(rules.unanswered_statuses),
        "callback": [rules.callback_status],
        "exhausted": [rules.exhausted_status],
    }
    known_codes = [code for codes in status_groups.values() for code in codes]
    status = F.col("status")
    return (
        _read_stored_sheet(spark, source, sheet_path)
        .groupBy(
            month_start(parse_date("recruited_on")).alias("recruited_month"),
            "recruiter",
        )
        .agg(
            *(
                F.count_if(status.isin(codes)).alias(name)
                for name, codes in status_groups.items()
            ),
            F.count_if(~status.isin(known_codes)).alias("other_status"),
            F.count("*").alias("row_count"),
        )
    )


def export_sheet(sheet: DataFrame, path: str, display_headers: bool = False) -> None:
    """Write the sheet to a new directory of CSV files, optionally with display headers."""
    write_csv_with_header(
        sheet.withColumnsRenamed(DISPLAY_HEADERS if display_headers else {}), path
    )


def import_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet from CSV files whose headers are either column names or display headers.

    Files without a ``row_pos`` column, such as those saved by spreadsheet programs, get their row
    positions from the order of their lines.
    """
    header_to_column = {header: name for name, header in DISPLAY_HEADERS.items()}
    sheet = read_csv_with_header(
        spark, path, positions=POSITION_COL
    ).withColumnsRenamed(header_to_column)
    return cast_columns(sheet, {POSITION_COL: "bigint"})


def sheet_csv_round_trip(
    spark: SparkSession,
    source: Source,
    *,
    sheet_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Export the stored sheet as CSV files with headers, and return the re-imported rows."""
    path = output_path or new_scratch_path(spark, "csv")
    export_sheet(_read_stored_sheet(spark, source, sheet_path), path)
    return import_sheet(spark, path)
