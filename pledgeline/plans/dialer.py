"""Plans over the dialer data: lead outcomes, last calls, recordings and the campaign extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgeline.functions.dates import parse_date
from pledgeline.functions.outcomes import outcome_columns
from pledgeline.functions.text import full_name, recording_url
from pledgeline.operators.aggregates import (
    count_having,
    dedupe_by_key,
    distinct_keys,
    sum_with_default,
)
from pledgeline.operators.filters import (
    filter_lookback_instant,
    filter_not_future,
    filter_not_null,
    filter_scope,
)
from pledgeline.operators.joins import enrich_left, skew_join, latest_per_group
from pledgeline.settings import DEFAULT_RUN_SETTINGS, OutcomeRules, RunSettings
from pledgeline.sources.tables import Source, Tables, open_tables

RECORDING_KEY = ("call_pk", "project_pk")

# Joined rows that match on all of these raw columns are aggregated into one extract row.
EXTRACT_GRAIN = (
    "result_id",
    "recruiter",
    "recruited_on_raw",
    "amount_raw",
    "amount_override_raw",
    "note",
    "eligibility_marker",
    "sys_status",
    "last_result_code",
    "export_code",
    "caption",
    "finished_at",
    "first_name",
    "infix",
    "last_name",
    "file_name",
)


def agent_name() -> Column:
    """Return the agent's full name as displayed in the report."""
    return full_name("first_name", "infix", "last_name").alias("agent_name")


def add_outcome_columns(leads: DataFrame, rules: OutcomeRules) -> DataFrame:
    """Add the parsed ``recruited_on`` date and the report's five outcome columns."""
    return leads.withColumns(
        {"recruited_on": parse_date("recruited_on_raw"), **outcome_columns(rules)}
    )


def get_latest_leads(leads: DataFrame, rules: OutcomeRules) -> DataFrame:
    """Return the most recently inserted lead for each ``result_id``, with its outcome columns."""
    leads_with_id = add_outcome_columns(filter_not_null(leads, ["result_id"]), rules)
    return dedupe_by_key(leads_with_id, ["result_id"], [F.desc("lead_pk")])


def get_campaign_result_codes(tables: Tables, campaign_id: int) -> DataFrame:
    """Return a campaign's ``result_codes``, with the join key aliased to ``last_result_code``."""
    codes = filter_scope(tables["result_codes"], "campaign_id", campaign_id)
    return codes.select(
        F.col("result_code").alias("last_result_code"), "export_code", "caption"
    )


def join_last_call(
    leads: DataFrame, calls: DataFrame, salt_from: DataFrame
) -> DataFrame:
    """Left join the call referenced by each lead's ``last_call_pk``, even if it is not the latest.

    The call's own ``lead_pk``, which may refer to a different lead, is added as ``called_lead_pk``.
    """
    renamed_calls = calls.withColumnsRenamed(
        {"call_pk": "last_call_pk", "lead_pk": "called_lead_pk"}
    )
    return enrich_left(leads, renamed_calls, ["last_call_pk"], salt_from)


def join_last_call_and_agent(
    leads: DataFrame, calls: DataFrame, agents: DataFrame
) -> DataFrame:
    """Left join each lead's last call and its agent, leaving nulls where either is missing."""
    return enrich_left(
        join_last_call(leads, calls, leads), agents, ["agent_pk"], salt_from=calls
    )


def count_repeat_calls(tables: Tables) -> DataFrame:
    """Return the all-time ``call_count`` of leads with multiple calls; others are reported as 1."""
    return tables.call_counts().filter(F.col("call_count") > 1)


def lead_outcomes(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Derive each lead's amount, reached and dropped status, and remark or drop reason."""
    outcomes = outcome_columns(settings.rules)
    return (
        open_tables(spark, source)["leads"]
        .withColumns(outcomes)
        .select("lead_pk", *outcomes)
    )


def lead_last_call(spark: SparkSession, source: Source) -> DataFrame:
    """Return the time and agent of each lead's last call, and its call count (at least 1)."""
    tables = open_tables(spark, source)
    enriched_leads = join_last_call_and_agent(
        tables["leads"], tables["calls"], tables["agents"]
    )
    return enriched_leads.join(count_repeat_calls(tables), "lead_pk", "left").select(
        "lead_pk",
        F.col("finished_at").alias("last_called_at"),
        agent_name(),
        F.coalesce("call_count", F.lit(1)).alias("call_count"),
    )


def latest_recordings(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the latest recordings per call and project, including ties, with playback URLs."""
    recordings = open_tables(spark, source)["recordings"]
    file_name = F.trim("file_name")
    return latest_per_group(recordings, RECORDING_KEY, "ended_at").select(
        *RECORDING_KEY,
        "ended_at",
        file_name.alias("recording_name"),
        recording_url(file_name, settings.recording_base_url).alias("recording_url"),
    )


def filter_to_run_window(leads: DataFrame, settings: RunSettings) -> DataFrame:
    """Keep leads imported on or before the run date and recruited within the lookback window."""
    imported_leads = filter_not_future(leads, "imported_at", settings.as_of)
    return filter_lookback_instant(
        imported_leads, "recruited_on", settings.as_of, settings.days_back
    )


def filter_eligible_leads(leads: DataFrame, settings: RunSettings) -> DataFrame:
    """Keep leads in the run window with an ID and eligibility marker, and add ``recruited_on``."""
    parsed_leads = leads.withColumn("recruited_on", parse_date("recruited_on_raw"))
    return filter_to_run_window(
        filter_not_null(parsed_leads, ["result_id", "eligibility_marker"]), settings
    )


def _rank_latest_recordings(
    recordings: DataFrame, call_keys: DataFrame | None
) -> DataFrame:
    """Return the distinct latest recordings per call, optionally restricted to ``call_keys``.

    ``recording_copies`` counts duplicate rows, and ``tied`` flags a tie with another file name.
    Duplicates are aggregated first, and Spark drops a call's older recordings before the shuffle
    for the rank, so the window processes little more than each call's distinct latest file names.
    """
    valid_recordings = filter_not_null(recordings, [*RECORDING_KEY, "ended_at"])
    if call_keys is not None:
        valid_recordings = skew_join(
            valid_recordings, call_keys, ["call_pk"], "semi", salt_from=recordings
        )
    call_window = Window.partitionBy(*RECORDING_KEY)
    return (
        count_having(
            valid_recordings, valid_recordings.columns, name="recording_copies"
        )
        .withColumn("recency", F.rank().over(call_window.orderBy(F.desc("ended_at"))))
        .filter(F.col("recency") == 1)
        .withColumn("tied", F.count("*").over(call_window) > 1)
    )


def _prune_tied_recordings(recordings: DataFrame) -> DataFrame:
    """Drop tied recordings that can never be selected for the report.

    File names that are unique to one call and have the same duplicate count produce rows that
    differ only in URL, and the report keeps the smallest URL. Breaking the tie here avoids a
    many-to-many join between a call's leads and its recordings. File names shared between calls
    are kept because they can cause those calls' rows to be merged. The aggregation collapses
    shared names to one row each, and only tied, unshared names are ranked.
    """
    partition_cols = [*RECORDING_KEY, "recording_copies"]
    url = recording_url(F.trim("file_name"), base_url="")
    redundant_recordings = (
        recordings.groupBy("file_name")
        .agg(
            F.count("*").alias("calls"),
            *(F.max(name).alias(name) for name in [*partition_cols, "tied"]),
        )
        .filter((F.col("calls") == 1) & F.col("tied"))
        .withColumn(
            "place",
            F.rank().over(
                Window.partitionBy(*partition_cols).orderBy(url, "file_name")
            ),
        )
        .filter(F.col("place") > 1)
    )
    join_keys = [*RECORDING_KEY, "file_name"]
    return recordings.join(redundant_recordings.select(*join_keys), join_keys, "anti")


def get_latest_recordings(
    tables: Tables, call_keys: DataFrame | None = None, every_take: bool = False
) -> DataFrame:
    """Return ``file_name`` and ``recording_copies`` for the latest recordings of each call.

    If ``call_keys`` is given, only those calls are included.
    """
    ranked_recordings = _rank_latest_recordings(tables["recordings"], call_keys)
    selected_recordings = (
        ranked_recordings if every_take else _prune_tied_recordings(ranked_recordings)
    )
    return selected_recordings.select(*RECORDING_KEY, "file_name", "recording_copies")


def enrich_calls(calls: DataFrame, recordings: DataFrame, tables: Tables) -> DataFrame:
    """Left join any subset of the source's calls to ``get_latest_recordings`` rows and agents."""
    calls_with_recordings = calls.join(recordings, list(RECORDING_KEY), "left")
    return enrich_left(
        calls_with_recordings, tables["agents"], ["agent_pk"], salt_from=tables["calls"]
    )


def build_call_details(
    tables: Tables, leads: DataFrame | None = None, every_take: bool = False
) -> DataFrame:
    """Return all calls, or those referenced by ``leads``, with their agents and latest recordings.

    Calls and recordings are filtered to the referenced call keys first, which keeps the wide lead
    rows out of these joins. Tied recordings are pruned unless ``every_take`` is set.
    """
    calls, call_keys = tables["calls"], None
    if leads is not None:
        call_keys = distinct_keys(
            leads.withColumnRenamed("last_call_pk", "call_pk"), ["call_pk"]
        )
        calls = calls.join(call_keys, "call_pk", "semi")
    return enrich_calls(
        calls, get_latest_recordings(tables, call_keys, every_take), tables
    )


def build_lead_details(
    leads: DataFrame,
    tables: Tables,
    settings: RunSettings,
    *,
    every_take: bool = False,
    last_calls: DataFrame | None = None,
    call_counts: DataFrame | None = None,
) -> DataFrame:
    """Join the run's eligible leads to their result codes, last call, agent and recordings.

    This is the expensive stage of the report. Its output supports a report on any subset of the
    leads, so it can be reused across runs. Set ``every_take`` to keep all tied recordings, as the
    extract requires. Outputs for separate batches of leads can be unioned if their ``last_calls``
    were built from ``get_latest_recordings`` over all calls.

    Each duplicate result code or recording row counts a lead's calls again. To avoid join fan-out,
    duplicates are pre-aggregated and their counts applied as multipliers of ``call_count``.
    """
    eligible_leads = filter_eligible_leads(leads, settings)
    codes = get_campaign_result_codes(tables, settings.campaign_id)
    distinct_codes = count_having(codes, codes.columns, name="code_copies")
    if last_calls is None:
        last_calls = build_call_details(tables, eligible_leads, every_take)
    if call_counts is None:
        call_counts = count_repeat_calls(tables)
    leads_with_codes = skew_join(eligible_leads, distinct_codes, ["last_result_code"])
    leads_with_counts = leads_with_codes.join(call_counts, "lead_pk", "left")
    multiplier = F.col("code_copies") * F.coalesce("recording_copies", F.lit(1))
    return join_last_call(leads_with_counts, last_calls, salt_from=leads).select(
        *EXTRACT_GRAIN,
        "recruited_on",
        "imported_at",
        (F.col("call_count") * multiplier).alias("call_count"),
    )


def build_extract_from_details(details: DataFrame, rules: OutcomeRules) -> DataFrame:
    """Aggregate the output of ``build_lead_details`` into the 15-column extract."""
    grouped = sum_with_default(
        details, [*EXTRACT_GRAIN, "recruited_on"], "call_count", default=1
    )
    return grouped.withColumns(outcome_columns(rules)).select(
        "result_id",
        "recruiter",
        agent_name(),
        "recruited_on",
        F.col("finished_at").alias("last_called_at"),
        F.lit("").alias("branch"),
        F.trim("export_code").alias("status"),
        F.trim("caption").alias("status_label"),
        "amount",
        "call_count",
        "remark",
        "drop_reason",
        "reached",
        "dropped",
        F.trim("file_name").alias("recording_name"),
    )


def lead_extract(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the campaign's recent eligible leads with last call, result, outcome and recording.

    This is the dialer side of the report, before orders are joined. ``result_id`` may still
    contain duplicates.
    """
    tables = open_tables(spark, source)
    details = build_lead_details(tables["leads"], tables, settings, every_take=True)
    return build_extract_from_details(details, settings.rules)
