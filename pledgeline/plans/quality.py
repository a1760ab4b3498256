"""Data quality checks that explain why the report drops, blanks or misparses a source row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.amounts import is_invalid_amount
from pledgeline.functions.columns import null_to_false, null_to_zero
from pledgeline.functions.dates import parse_date, seconds_between
from pledgeline.functions.outcomes import (
    ORDER_APPROVED,
    ORDER_DROPPED,
    ORDER_PENDING,
    case_when,
    is_reached,
    was_churned,
    was_retained,
)
from pledgeline.functions.text import extract_recording_date, value_format_pattern
from pledgeline.operators.aggregates import dedupe_by_key, distinct_keys
from pledgeline.operators.filters import filter_not_null, filter_scope
from pledgeline.operators.joins import enrich_left
from pledgeline.plans.dialer import (
    RECORDING_KEY,
    get_campaign_result_codes,
    join_last_call,
    get_latest_leads,
)
from pledgeline.plans.orders import filter_client_orders
from pledgeline.plans.report import lead_report
from pledgeline.scratch import new_scratch_path
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sinks.versioned import publish
from pledgeline.sources.tables import Source, Tables, open_tables

# Maps each key that the report joins on to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "calls.call_pk": ["leads.last_call_pk", "recordings.call_pk"],
    "result_codes.result_code": ["leads.last_result_code"],
    "leads.lead_pk": ["calls.lead_pk"],
    "leads.result_id": ["report_sheet.result_id"],
    "agents.agent_pk": ["calls.agent_pk"],
    "branches.id": ["crm_orders.branch_id"],
    "client_projects.id": ["crm_orders.client_project_id"],
    "order_statuses.id": ["crm_orders.order_status_id"],
    "crm_clients.id": ["client_projects.client_id"],
}

MANUAL_ENTRY_FIELDS = (
    "result_id",
    "recruited_on_raw",
    "amount_raw",
    "amount_override_raw",
)


class QuarantineError(RuntimeError):
    """Raised when screening in strict mode quarantines at least one lead."""


def get_lead_rejection_rules() -> list[tuple[Column, str]]:
    """Return the (condition, reason) pairs that exclude a lead from all reports, in priority order."""
    return [
        (F.col("result_id").isNull(), "no_result_id"),
        (F.col("eligibility_marker").isNull(), "no_marker"),
        (parse_date("recruited_on_raw").isNull(), "bad_date"),
    ]


def has_invalid_amount() -> Column:
    """Return whether either of a lead's amounts is present but cannot be parsed."""
    return is_invalid_amount("amount_raw") | is_invalid_amount("amount_override_raw")


def lead_screening(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    output_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Label each lead as eligible for the run or with the reason it is excluded.

    Leads with an unparseable date or amount are written to a quarantine table at ``output_path``,
    with their raw values. If ``strict``, any such lead then fails the job.
    """
    tables = open_tables(spark, source)
    codes = distinct_keys(
        get_campaign_result_codes(tables, settings.campaign_id), ["last_result_code"]
    )
    is_imported = F.col("imported_at").cast("date") <= F.lit(settings.as_of.date())
    verdict = case_when(
        [
            *get_lead_rejection_rules(),
            (~null_to_false(is_imported), "not_imported"),
            (F.col("known_code").isNull(), "no_code"),
            (
                parse_date("recruited_on_raw") < F.lit(settings.first_window_day),
                "too_old",
            ),
        ],
        otherwise="eligible",
    )
    screened_leads = (
        enrich_left(
            tables["leads"], codes.withColumn("known_code", F.lit(True)), codes.columns
        )
        .withColumns({"verdict": verdict, "bad_amount": has_invalid_amount()})
        .drop("known_code")
    )
    invalid_leads = screened_leads.filter(
        (F.col("verdict") == "bad_date") | F.col("bad_amount")
    )
    path = output_path or new_scratch_path(spark, "quarantine")
    quarantine = publish(invalid_leads, path, f"screening {settings.run_id}")
    if strict and not quarantine.isEmpty():
        raise QuarantineError(f"{quarantine.count()} leads were set aside in {path}")
    return screened_leads.select("lead_pk", "verdict", "bad_amount")


def _audit_foreign_keys(
    tables: Tables, parent_key: str, foreign_keys: list[str]
) -> DataFrame:
    """Return total, null and orphan counts for each ``table.column`` that references ``parent_key``.

    The parent key and its foreign keys are unioned and counted per value. There is no join, so hot
    keys and duplicates are pre-aggregated before the shuffle, and the parent key is shuffled only once.
    """

    def select_key_values(key_index: int, qualified_name: str) -> DataFrame:
        table, name = qualified_name.split(".")
        return tables[table].select(
            F.col(name).alias("value"), F.lit(key_index).alias("origin")
        )

    keys = [parent_key, *foreign_keys]
    counts_by_origin = F.array(
        *(F.count_if(F.col("origin") == i) for i in range(len(keys)))
    )
    value_counts = (
        reduce(
            DataFrame.union, (select_key_values(i, key) for i, key in enumerate(keys))
        )
        .groupBy("value")
        .agg(counts_by_origin.alias("rows"))
    )
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & (F.col("rows")[0] == 0)

    def build_metrics(key_index: int, foreign_key: str) -> Column:
        row_count = F.col("rows")[key_index]
        return F.struct(
            F.lit(foreign_key).alias("link_name"),
            null_to_zero(F.sum(row_count)).alias("total_rows"),
            null_to_zero(F.sum(F.when(is_null, row_count))).alias("null_rows"),
            null_to_zero(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
            F.count_if(is_orphan & (row_count > 0)).alias("orphan_values"),
        )

    metrics = F.array(
        *(build_metrics(i, key) for i, key in enumerate(foreign_keys, start=1))
    )
    return value_counts.agg(metrics.alias("links")).select(F.inline("links"))


def source_integrity_audit(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Count null and orphaned references for every foreign key that the report joins on."""
    tables = open_tables(spark, source)
    campaign_codes = filter_scope(
        tables["result_codes"], "campaign_id", settings.campaign_id
    )
    tables = tables.replacing(result_codes=campaign_codes)
    return reduce(
        DataFrame.union,
        (_audit_foreign_keys(tables, *entry) for entry in FOREIGN_KEYS.items()),
    )


def lead_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the formats of manually entered ids, dates and amounts, to spot parsing problems."""
    leads = open_tables(spark, source)["leads"]
    by_value = leads.unpivot([], MANUAL_ENTRY_FIELDS, "field_name", "value").groupBy(
        "field_name", "value"
    )
    return (
        by_value.count()
        .groupBy("field_name", value_format_pattern("value").alias("shape"))
        .agg(
            F.sum("count").alias("lead_count"),
            F.count("value").alias("value_count"),
            F.try_divide(F.sum("count"), F.lit(leads.count())).alias("share"),
            F.min("value").alias("example"),
        )
    )


def dialer_crm_reconciliation(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Reconcile the dialer with the CRM, flagging unmatched donors and conflicting outcomes."""
    tables = open_tables(spark, source)
    leads = get_latest_leads(tables["leads"], settings.rules)
    orders = filter_client_orders(
        tables["crm_orders"], tables["client_projects"], settings.client_id
    )
    latest_order = F.max(F.struct("ordered_at", "order_status_id"))
    orders_by_id = (
        filter_not_null(orders, ["result_id"])
        .groupBy("result_id")
        .agg(
            F.count("*").alias("orders"),
            latest_order.order_status_id.alias("order_status_id"),
        )
    )
    status = F.col("order_status_id")
    verdict = (
        F.when(F.col("lead_pk").isNull(), "no_lead")
        .when(F.col("orders").isNull(), "no_order")
        .when(
            was_churned() & status.isin(ORDER_PENDING, ORDER_APPROVED),
            "dropped_but_live",
        )
        .when(was_retained() & (status == ORDER_DROPPED), "kept_but_dropped")
        .otherwise("no_conflict")
    )
    return leads.join(orders_by_id, "result_id", "full").select(
        "result_id",
        "lead_pk",
        "reached",
        "dropped",
        null_to_zero("orders").alias("order_count"),
        status,
        verdict.alias("verdict"),
    )


def result_id_conflicts(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """List duplicate ids in the dialer, the orders or the sheet, and how the duplicates differ."""
    tables = open_tables(spark, source)
    orders = filter_client_orders(
        tables["crm_orders"], tables["client_projects"], settings.client_id
    )

    def count_by_id(df: DataFrame, count_alias: str, **distinct_cols: str) -> DataFrame:
        distinct_counts = (
            F.count_distinct(col).alias(name) for name, col in distinct_cols.items()
        )
        rows_with_id = filter_not_null(df, ["result_id"])
        return rows_with_id.groupBy("result_id").agg(
            F.count("*").alias(count_alias), *distinct_counts
        )

    lead_counts = count_by_id(
        tables["leads"], "lead_rows", code_count="last_result_code"
    )
    order_counts = count_by_id(
        orders, "order_rows", status_count="order_status_id", branch_count="branch_id"
    )
    sheet_counts = count_by_id(tables["report_sheet"], "sheet_rows")
    row_count_cols = ["lead_rows", "order_rows", "sheet_rows"]
    return (
        lead_counts.unionByName(order_counts, allowMissingColumns=True)
        .unionByName(sheet_counts, allowMissingColumns=True)
        .groupBy("result_id")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in [
                    *row_count_cols,
                    "code_count",
                    "status_count",
                    "branch_count",
                ]
            )
        )
        .filter(F.greatest(*row_count_cols) > 1)
    )


def stale_last_call_pointers(spark: SparkSession, source: Source) -> DataFrame:
    """Find leads whose ``last_call_pk`` does not reference their latest call, with the lag in seconds."""
    tables = open_tables(spark, source)
    calls = tables["calls"]
    latest_calls = calls.groupBy("lead_pk").agg(
        F.max(F.struct("finished_at", "call_pk")).alias("latest")
    )
    stale_leads = (
        tables["leads"]
        .join(latest_calls, "lead_pk", "left")
        .filter(~F.col("last_call_pk").eqNullSafe(F.col("latest.call_pk")))
    )
    problem = (
        F.when(F.col("last_call_pk").isNull(), "unset")
        .when(F.col("call_exists").isNull(), "dangling")
        .when(F.col("called_lead_pk") == F.col("lead_pk"), "older")
        .otherwise("foreign")
    )
    existing_calls = calls.withColumn("call_exists", F.lit(True))
    return join_last_call(
        stale_leads, existing_calls, salt_from=tables["leads"]
    ).select(
        "lead_pk",
        "last_call_pk",
        F.col("latest.call_pk").alias("latest_call_pk"),
        problem.alias("problem"),
        seconds_between("finished_at", F.col("latest.finished_at")).alias(
            "lag_seconds"
        ),
    )


def inflated_call_counts(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Find report rows whose call count exceeds the actual number of calls to leads with that id.

    The report counts a lead's calls again for each duplicate recording or result code row.
    ``crosses_limit`` flags the ids that reach the attempt limit only because of this fan-out.
    """
    tables = open_tables(spark, source)
    calls_by_id = (
        tables["leads"]
        .join(tables["calls"].groupBy("lead_pk").count(), "lead_pk")
        .groupBy("result_id")
        .agg(F.sum("count").alias("calls_made"))
    )
    reported_count = F.col("call_count")
    actual_count = F.col("calls_made")
    limit = settings.rules.attempt_limit
    crosses_limit = (reported_count >= limit) & (actual_count < limit)
    return (
        lead_report(spark, tables, settings)
        .join(calls_by_id, "result_id")
        .filter(reported_count > actual_count)
        .select(
            "result_id",
            "status",
            reported_count,
            actual_count,
            crosses_limit.alias("crosses_limit"),
        )
    )


def recording_link_audit(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Check that each reached donor's last call has a recording whose file name yields a valid URL."""
    tables = open_tables(spark, source)
    reached_leads = tables["leads"].filter(
        is_reached("last_result_code", settings.rules)
    )
    recordings = filter_not_null(tables["recordings"], [*RECORDING_KEY, "ended_at"])
    latest_recordings = dedupe_by_key(
        recordings.withColumn("recording_name", F.trim("file_name")),
        RECORDING_KEY,
        [F.desc("ended_at"), F.asc_nulls_last("recording_name")],
    )
    calls = (
        tables["calls"]
        .join(latest_recordings, list(RECORDING_KEY), "left")
        .withColumn("call_exists", F.lit(True))
    )
    file_name_date = parse_date(extract_recording_date("recording_name"), "yyyyMMdd")
    finding = (
        F.when(F.col("call_exists").isNull(), "no_call")
        .when(F.col("ended_at").isNull(), "no_recording")
        .when(~null_to_false(F.col("recording_name") != ""), "no_name")
        .when(file_name_date.isNull(), "bad_date")
        .when(file_name_date != F.col("ended_at").cast("date"), "other_day")
        .otherwise("ok")
    )
    return join_last_call(reached_leads, calls, salt_from=tables["leads"]).select(
        "lead_pk", "recording_name", finding.alias("finding")
    )
