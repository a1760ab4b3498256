"""Individual transformation steps of the report, each applied to full tables.

Use these to debug an unexpected value in the sheet by inspecting the output of a single step. They
also serve as minimal usage examples for the operators and column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions import dates, text
from pledgeline.functions.amounts import parse_effective_amount
from pledgeline.operators import (
    aggregates,
    filters,
    joins,
    ordering,
    projection,
    upsert,
)
from pledgeline.operators.upsert import POSITION_COL
from pledgeline.plans import dialer, orders
from pledgeline.plans.report import lead_report, deduplicate_by_id, render_report
from pledgeline.plans.sheet import export_sheet
from pledgeline.scratch import materialize, new_scratch_path
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sinks.sheets import KEY_COLUMN, in_sheet_window
from pledgeline.sources.csv import read_csv_with_header
from pledgeline.sources.schemas import REPORT_COLUMNS
from pledgeline.sources.tables import Source, open_tables

# Projections and filters


def select_order_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Select each order's id and timestamp using report column names, and add a blank branch."""
    return projection.project_rename(
        open_tables(spark, source)["crm_orders"],
        {"external_id": KEY_COLUMN, "ordered_at": "ordered_at"},
        constants={"branch": ""},
    )


def cast_call_keys_to_string(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each call's foreign keys to strings, matching how the sheet stores keys."""
    calls = open_tables(spark, source)["calls"]
    return projection.cast_columns(calls, {"lead_pk": "string", "agent_pk": "string"})


def get_client_orders(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return all orders that belong to the configured client's projects."""
    tables = open_tables(spark, source)
    joined = joins.join_dimensions(
        tables["crm_orders"], client_project_id=tables["client_projects"]
    )
    return filters.filter_scope(joined, "client_id", settings.client_id)


def filter_leads_with_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Return leads with a non-null id and eligibility marker."""
    leads = open_tables(spark, source)["leads"].select(
        "lead_pk", KEY_COLUMN, "eligibility_marker"
    )
    return filters.filter_not_null(leads, [KEY_COLUMN, "eligibility_marker"])


def filter_recent_orders(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return orders in the lookback window, including the entire boundary day."""
    crm_orders = open_tables(spark, source)["crm_orders"]
    return filters.filter_lookback_days(
        crm_orders, "ordered_at", settings.as_of, settings.days_back
    )


def filter_recently_recruited_leads(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return leads in the lookback window, measured from the exact run timestamp."""
    leads = _parse_recruitment_dates(spark, source)
    return filters.filter_lookback_instant(
        leads, "recruited_on", settings.as_of, settings.days_back
    )


def filter_imported_leads(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return leads imported on or before the run date."""
    leads = open_tables(spark, source)["leads"].select("lead_pk", "imported_at")
    return filters.filter_not_future(leads, "imported_at", settings.as_of)


# Business rules


def label_order_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's status id and its label."""
    return open_tables(spark, source)["crm_orders"].select(
        "external_id",
        "order_status_id",
        orders.order_status_label().alias("crm_status"),
    )


def route_lead_notes(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Map each lead's note to ``remark`` or ``drop_reason`` based on its result code."""
    return dialer.lead_outcomes(spark, source, settings).select(
        "lead_pk", "remark", "drop_reason"
    )


def flag_reached_leads(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Flag whether each lead was reached."""
    return dialer.lead_outcomes(spark, source, settings).select("lead_pk", "reached")


def flag_dropped_leads(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Flag whether each lead dropped out."""
    return dialer.lead_outcomes(spark, source, settings).select("lead_pk", "dropped")


def get_overridden_statuses(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the status and label of each full-history extract row after status overrides."""
    extract = dialer.lead_extract(spark, source, settings.whole_history)
    statuses = extract.select(KEY_COLUMN, "status", "status_label", "call_count")
    return projection.apply_status_overrides(statuses, settings.rules)


# Joins


def join_orders_with_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join orders to the branch, project, client and status dimensions."""
    tables = open_tables(spark, source)
    return joins.join_dimensions(
        tables["crm_orders"],
        branch_id=tables["branches"],
        client_project_id=tables["client_projects"],
        client_id=tables["crm_clients"],
        order_status_id=tables["order_statuses"],
    )


def join_leads_with_result_codes(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Join each lead to all matching result code rows for the configured campaign."""
    tables = open_tables(spark, source)
    leads = tables["leads"].select(
        "lead_pk", F.col("last_result_code").alias("result_code")
    )
    in_campaign = F.col("campaign_id") == settings.campaign_id
    return joins.join_scoped_lookup(
        leads, tables["result_codes"], ["result_code"], in_campaign
    )


def join_leads_with_last_call(spark: SparkSession, source: Source) -> DataFrame:
    """Join each lead to the raw call referenced by ``last_call_pk`` and that call's agent."""
    tables = open_tables(spark, source)
    leads = tables["leads"].select("lead_pk", "last_call_pk")
    return dialer.join_last_call_and_agent(leads, tables["calls"], tables["agents"])


def join_leads_with_call_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Join each lead to its actual call count, which is null if it was never called."""
    tables = open_tables(spark, source)
    leads = tables["leads"].select("lead_pk")
    call_count = F.count("*").alias("call_count")
    return joins.join_aggregate(leads, tables["calls"], ["lead_pk"], [call_count])


def join_calls_with_latest_recordings(spark: SparkSession, source: Source) -> DataFrame:
    """Join each call to its latest recording, keeping ties."""
    tables = open_tables(spark, source)
    calls = tables["calls"].select(*dialer.RECORDING_KEY)
    return joins.join_latest_per_group(
        calls, tables["recordings"], dialer.RECORDING_KEY, "ended_at"
    )


def join_leads_with_order_statuses(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Left join each lead to the distinct status labels of the orders with the same id."""
    tables = open_tables(spark, source)
    statuses = orders.crm_status_lookup(
        spark, tables, settings.whole_history
    ).distinct()
    leads = tables["leads"].select("lead_pk", KEY_COLUMN)
    return joins.enrich_left(leads, statuses, [KEY_COLUMN], salt_from=leads)


def refresh_sheet_branches(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the stored sheet with each branch replaced by its current order database value."""
    tables = open_tables(spark, source)
    branches = orders.build_order_summary(tables, settings.whole_history).select(
        KEY_COLUMN, "branch"
    )
    sheet = tables["report_sheet"]
    return joins.enrich_replace(sheet, branches, [KEY_COLUMN], salt_from=sheet)


def join_orders_with_aliased_dimensions(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Left join orders to branches and projects, giving the ``id`` columns unique names."""
    tables = open_tables(spark, source)
    joined = tables["crm_orders"]
    for join_key, table_name in (
        ("branch_id", "branches"),
        ("client_project_id", "client_projects"),
    ):
        dimension = tables[table_name].select(
            F.col("id").alias(join_key), F.struct("*").alias(table_name)
        )
        joined = joins.enrich_left(joined, dimension, [join_key])
    return projection.deduplicate_column_names(
        joined.select("external_id", "branches.*", "client_projects.*")
    )


# Aggregation and sorting


def get_repeatedly_called_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the call count for each ``lead_pk`` with more than one call."""
    calls = open_tables(spark, source)["calls"]
    return aggregates.count_having(calls, ["lead_pk"], more_than=1, name="call_count")


def get_last_recording_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest recording end time per call and project."""
    recordings = open_tables(spark, source)["recordings"]
    return aggregates.max_per_group(recordings, dialer.RECORDING_KEY, "ended_at")


def count_calls_per_id(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the calls of repeatedly called leads per id, defaulting to 1 as the report does."""
    tables = open_tables(spark, source)
    leads_with_counts = tables["leads"].join(
        dialer.count_repeat_calls(tables), "lead_pk", "left"
    )
    return aggregates.sum_with_default(
        leads_with_counts, [KEY_COLUMN], "call_count", default=1
    )


def deduplicate_extract_by_id(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Deduplicate the full-history extract by id, using the report's row ranking."""
    tables = open_tables(spark, source)
    details = dialer.build_lead_details(tables["leads"], tables, settings.whole_history)
    extract = dialer.build_extract_from_details(details, settings.rules)
    return deduplicate_by_id(extract.drop("recording_name"))


def sort_sheet_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sheet's ids and row positions, sorted lexicographically by id."""
    sheet = open_tables(spark, source)["report_sheet"]
    return ordering.sort_by_key(sheet.select(KEY_COLUMN, POSITION_COL), KEY_COLUMN)


def assign_lead_row_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each lead the row position it would have in a sheet sorted by id."""
    leads = open_tables(spark, source)["leads"].select("lead_pk", KEY_COLUMN)
    return ordering.assign_row_positions(
        leads, [F.asc_nulls_last(KEY_COLUMN), "lead_pk"]
    )


# Text, amounts and dates


def _parse_recruitment_dates(spark: SparkSession, source: Source) -> DataFrame:
    recruited_on = dates.parse_date("recruited_on_raw").alias("recruited_on")
    return open_tables(spark, source)["leads"].select("lead_pk", recruited_on)


def format_agent_names(spark: SparkSession, source: Source) -> DataFrame:
    """Format each agent's name for display in the report."""
    return open_tables(spark, source)["agents"].select("agent_pk", dialer.agent_name())


def trim_lead_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Trim each lead's note in two ways: spaces only, and all whitespace characters."""
    return open_tables(spark, source)["leads"].select(
        "lead_pk",
        text.trim_text("note").alias("without_spaces"),
        text.trim_text("note", "whitespace").alias("without_whitespace"),
    )


def resolve_effective_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead's two raw amounts and the resulting effective amount in cents."""
    raw_amount_cols = ["amount_override_raw", "amount_raw"]
    leads = open_tables(spark, source)["leads"]
    return leads.select(
        "lead_pk",
        *raw_amount_cols,
        parse_effective_amount(*raw_amount_cols).alias("amount"),
    )


def build_recording_urls(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the playback URL for each recording."""
    url = text.recording_url(text.trim_text("file_name"), settings.recording_base_url)
    recordings = open_tables(spark, source)["recordings"]
    return recordings.select("call_pk", "file_name", url.alias("recording_url"))


def parse_sheet_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Strictly parse both sheet date columns, returning null for values a sync cannot parse."""
    return open_tables(spark, source)["report_sheet"].select(
        POSITION_COL,
        dates.parse_date("recruited_on").alias("recruited_on"),
        dates.parse_datetime("last_called_at").alias("last_called_at"),
    )


def parse_multi_format_lead_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each lead's recruitment date from any supported format."""
    recruited_on = dates.parse_mixed_date("recruited_on_raw").alias("recruited_on")
    return open_tables(spark, source)["leads"].select("lead_pk", recruited_on)


def format_call_times(spark: SparkSession, source: Source) -> DataFrame:
    """Format each call's date and timestamp using the sheet's display formats."""
    return open_tables(spark, source)["calls"].select(
        "call_pk",
        dates.format_datetime("finished_at", dates.DISPLAY_DATE_FORMAT).alias(
            "call_day"
        ),
        dates.format_datetime("finished_at").alias("call_time"),
    )


def build_lead_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead's recruitment date with its week, month, year and quarter."""
    return projection.add_calendar_columns(
        _parse_recruitment_dates(spark, source), "recruited_on"
    )


def get_call_quarters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ISO quarter of each call."""
    quarter = dates.iso_quarter("finished_at").alias("iso_quarter")
    return open_tables(spark, source)["calls"].select("call_pk", quarter)


# Upserting the report into the sheet


def build_rendered_report(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the report and render it as the strings that a sync writes."""
    return render_report(lead_report(spark, source, settings))


def _read_window_rows(
    spark: SparkSession, source: Source, settings: RunSettings
) -> DataFrame:
    return open_tables(spark, source)["report_sheet"].filter(
        in_sheet_window(settings.first_window_day)
    )


def window_ids(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the distinct ids in the sheet's sync window."""
    return aggregates.distinct_keys(
        _read_window_rows(spark, source, settings), [KEY_COLUMN]
    )


def get_rows_to_update(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return report rows whose id exists in the sheet's sync window."""
    report = lead_report(spark, source, settings)
    return joins.filter_existing_rows(
        report, _read_window_rows(spark, source, settings), [KEY_COLUMN]
    )


def get_rows_to_append(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return report rows whose id does not exist in the sheet's sync window."""
    report = lead_report(spark, source, settings)
    return joins.filter_new_rows(
        report, _read_window_rows(spark, source, settings), [KEY_COLUMN]
    )


def get_updates_with_positions(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Join rendered report rows to the positions of the sheet rows they overwrite."""
    report = build_rendered_report(spark, source, settings)
    return upsert.join_target_positions(
        report, _read_window_rows(spark, source, settings), KEY_COLUMN
    )


def preview_sheet_updates(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the sheet with only the run's updates applied, without appends."""
    sheet = open_tables(spark, source)["report_sheet"]
    return upsert.update_matched(
        sheet, get_updates_with_positions(spark, source, settings), POSITION_COL
    )


def preview_sheet_appends(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the sheet's cells with only the run's appends applied, without updates."""
    cells = open_tables(spark, source)["report_sheet"].drop(POSITION_COL)
    return upsert.append_aligned(
        cells, render_report(get_rows_to_append(spark, source, settings))
    )


def preview_sheet_upsert(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the sheet that a sync would publish, with each row's merge action."""
    sheet = open_tables(spark, source)["report_sheet"]
    report = materialize(build_rendered_report(spark, source, settings), "report")
    return upsert.upsert_windowed(
        sheet, report, KEY_COLUMN, in_sheet_window(settings.first_window_day)
    )


def preview_upsert_counts(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Count the ids, rows and cells that a sync would write, without publishing anything."""
    merged = preview_sheet_upsert(spark, source, settings)
    window_condition = in_sheet_window(settings.first_window_day)
    return upsert.summarize_upsert(
        merged, KEY_COLUMN, window_condition, len(REPORT_COLUMNS)
    )


def unpivot_sheet_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the stored sheet's report columns into (row position, column index, text) rows."""
    sheet = open_tables(spark, source)["report_sheet"]
    return projection.unpivot_cells(sheet, [POSITION_COL], REPORT_COLUMNS)


def export_with_display_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Export the sheet to CSV with its user-facing headers and read it back as strings."""
    path = new_scratch_path(spark, "csv")
    export_sheet(open_tables(spark, source)["report_sheet"], path, display_headers=True)
    return read_csv_with_header(spark, path)
