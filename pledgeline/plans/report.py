"""The donor follow-up report: one typed row of 20 columns per ``result_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.dates import DISPLAY_DATE_FORMAT
from pledgeline.functions.text import recording_url
from pledgeline.operators.aggregates import dedupe_by_key
from pledgeline.operators.projection import (
    add_calendar_columns,
    apply_status_overrides,
    render_as_text,
)
from pledgeline.plans.dialer import build_extract_from_details, build_lead_details
from pledgeline.plans.orders import build_order_summary
from pledgeline.scratch import new_scratch_path
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sinks.versioned import publish
from pledgeline.sources.schemas import REPORT_COLUMNS
from pledgeline.sources.tables import Source, open_tables


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the most recently called row per id. Ties go to the smallest values in column order."""
    other_cols = set(df.columns) - {"result_id", "last_called_at"}
    tie_breakers = [
        F.asc_nulls_last(name) for name in REPORT_COLUMNS if name in other_cols
    ]
    return dedupe_by_key(
        df, ["result_id"], [F.desc_nulls_last("last_called_at"), *tie_breakers]
    )


def build_report_from_details(
    details: DataFrame, orders: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build the report from the outputs of ``build_lead_details`` and ``build_order_summary``.

    Branch and order status are the same for all rows of an id. They are therefore joined last,
    when both sides have one row per id and are already partitioned by it.
    """
    candidates = (
        apply_status_overrides(
            build_extract_from_details(details, settings.rules), settings.rules
        )
        .withColumn(
            "recording_url",
            recording_url("recording_name", settings.recording_base_url),
        )
        .drop("branch", "recording_name")
    )
    enriched = deduplicate_by_id(candidates).join(orders, "result_id", "left")
    return add_calendar_columns(enriched, "recruited_on").select(*REPORT_COLUMNS)


def render_report(report: DataFrame) -> DataFrame:
    """Format the report's values as the strings stored in the sheet."""
    return render_as_text(report, {"recruited_on": DISPLAY_DATE_FORMAT})


def lead_report(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the follow-up report on recently recruited donors from the dialer and order databases.

    Large tables are first probed for hot keys; the rest is one lazy plan. An unreadable source
    fails the job instead of producing an empty report.
    """
    tables = open_tables(spark, source)
    details = build_lead_details(tables["leads"], tables, settings)
    return build_report_from_details(
        details, build_order_summary(tables, settings), settings
    )


def report_full_rebuild(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    output_path: str | None = None,
) -> DataFrame:
    """Rebuild the report for the full history and write it partitioned by recruitment year and month.

    Each rebuild replaces the entire table. Returns the rows as they were stored.
    """
    history_settings = settings.whole_history
    partition_cols = {
        "recruited_year": F.year("recruited_on"),
        "recruited_month": F.month("recruited_on"),
    }
    report = lead_report(spark, source, history_settings).withColumns(partition_cols)
    path = output_path or new_scratch_path(spark, "report")
    return publish(
        report, path, f"rebuild {history_settings.run_id}", list(partition_cols)
    ).drop(*partition_cols)
