"""Call centre analytics: call attempts, timing, the open lead queue and agent performance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgeline.functions.amounts import parse_cents
from pledgeline.functions.columns import null_to_false, null_to_zero
from pledgeline.functions.dates import seconds_between, week_start
from pledgeline.functions.outcomes import is_reached, was_churned, was_reached
from pledgeline.operators.aggregates import count_having, distinct_keys, top_n_per_group
from pledgeline.operators.filters import filter_not_future, filter_not_null
from pledgeline.operators.joins import join_aggregate, skew_join
from pledgeline.operators.ordering import assign_row_positions, add_running_totals
from pledgeline.operators.quantiles import exact_quantiles
from pledgeline.operators.skew import split_hot_groups
from pledgeline.plans.dialer import (
    RECORDING_KEY,
    agent_name,
    get_campaign_result_codes,
    join_last_call,
    add_outcome_columns,
)
from pledgeline.scratch import materialize
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sources.tables import Source, open_tables

# The time within which a new lead should get its first call.
FIRST_CALL_DEADLINE = timedelta(hours=48)

_DAY = timedelta(hours=24)


def _sequence_calls_with_window(calls: DataFrame) -> DataFrame:
    """Add the sequence columns with window functions, for leads whose calls fit in one task.

    The rolling count is the difference of two expanding frames, because Spark would recompute a
    sliding frame for every row.
    """
    lead_window = Window.partitionBy("lead_pk").orderBy("finished_at", "call_pk")

    def count_calls_until(upper_bound: str) -> Column:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound}"
        return F.expr(
            f"count(*) OVER (PARTITION BY lead_pk ORDER BY finished_at {frame})"
        )

    return calls.withColumns(
        {
            "attempt_no": F.row_number().over(lead_window).cast("bigint"),
            "previous_at": F.lag("finished_at").over(lead_window),
            "calls_24h": count_calls_until("CURRENT ROW")
            - count_calls_until("INTERVAL 24 HOURS PRECEDING"),
        }
    )


def _sequence_skewed_calls(calls: DataFrame) -> DataFrame:
    """Add the sequence columns for hot leads, using running totals that can span partitions.

    Each call is exploded into three events: a +1 to the 24-hour count, a -1 a day later, and a
    probe that reads the totals after all increments and decrements at the call's timestamp.
    """
    finished_at = F.col("finished_at")

    def build_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("event_at"), F.lit(delta).alias("change"))

    events = calls.select(
        "*",
        F.inline(
            F.array(
                build_event(finished_at, 1),
                build_event(finished_at + F.lit(_DAY), -1),
                build_event(finished_at, 0),
            )
        ),
    )
    is_probe = F.col("change") == 0
    totals = add_running_totals(
        events,
        "lead_pk",
        ["event_at", is_probe, "call_pk"],
        sums={"attempts_before": is_probe.cast("int"), "calls_24h": F.col("change")},
        maxima={"previous_at": F.when(is_probe, finished_at)},
    )
    return totals.filter(is_probe).withColumn(
        "attempt_no", F.col("attempts_before") + 1
    )


def add_attempt_sequence(calls: DataFrame) -> DataFrame:
    """Add ``attempt_no``, ``gap_seconds`` and ``calls_24h``; drop calls with no lead or time."""
    regular_calls, skewed_calls = split_hot_groups(
        filter_not_null(calls, ["lead_pk", "finished_at"]), "lead_pk"
    )
    sequenced = _sequence_calls_with_window(regular_calls)
    if skewed_calls is not None:
        sequenced = sequenced.union(
            _sequence_skewed_calls(skewed_calls).select(*sequenced.columns)
        )
    gap = seconds_between("previous_at", "finished_at")
    return sequenced.withColumn("gap_seconds", gap).drop("previous_at")


def call_attempt_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each lead's calls and measure the gaps between them to find over-contacted donors."""
    calls = open_tables(spark, source)["calls"].select(
        "call_pk", "lead_pk", "finished_at"
    )
    return add_attempt_sequence(calls).select(
        "call_pk", "lead_pk", "attempt_no", "gap_seconds", "calls_24h"
    )


def call_attempt_yield(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    last_attempt: int = 9,
) -> DataFrame:
    """Compute the reach rate per attempt number. ``last_attempt`` includes all later attempts."""
    tables = open_tables(spark, source)
    leads_by_attempts = (
        tables["leads"]
        .join(tables["calls"].groupBy("lead_pk").count(), "lead_pk")
        .groupBy(F.least("count", F.lit(last_attempt)).cast("int").alias("attempts"))
        .agg(
            F.count("*").alias("leads"),
            F.count_if(is_reached("last_result_code", settings.rules)).alias("reached"),
        )
    )
    is_final_attempt = F.col("attempt_no") == F.col("attempts")
    attempt_stats = (
        leads_by_attempts.withColumn(
            "attempt_no", F.explode(F.sequence(F.lit(1), "attempts"))
        )
        .groupBy("attempt_no")
        .agg(
            F.sum("leads").alias("leads_tried"),
            F.sum(F.when(is_final_attempt, F.col("reached")).otherwise(0)).alias(
                "leads_reached"
            ),
        )
        .withColumn("reach_rate", F.col("leads_reached") / F.col("leads_tried"))
    )
    return (
        attempt_stats.withColumn(
            "up_to", F.explode(F.sequence("attempt_no", F.lit(last_attempt)))
        )
        .groupBy("up_to")
        .agg(
            F.max(F.struct(*attempt_stats.columns)).alias("last"),
            (1 - F.product(1 - F.col("reach_rate"))).alias("cumulative_reach"),
        )
        .filter(F.col("last.attempt_no") == F.col("up_to"))
        .select("last.*", "cumulative_reach")
    )


def call_hour_reach(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Compute the reach rate of calls per weekday and hour, and its lift over the overall rate."""
    tables = open_tables(spark, source)
    reached_leads = tables["leads"].filter(
        is_reached("last_result_code", settings.rules)
    )
    successful_call_keys = distinct_keys(reached_leads, ["last_call_pk"])
    hourly_stats = (
        filter_not_null(tables["calls"], ["finished_at"])
        .join(successful_call_keys, F.col("call_pk") == F.col("last_call_pk"), "left")
        .groupBy(
            (F.weekday(F.col("finished_at").cast("date")) + 1).alias("iso_weekday"),
            F.hour("finished_at").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("call_count"),
            F.count("last_call_pk").alias("success_count"),
        )
        .withColumn("success_rate", F.col("success_count") / F.col("call_count"))
    )
    # The collected list is bounded at 168 elements, one per hour of the week.
    overall_stats = hourly_stats.agg(
        F.collect_list(F.struct(*hourly_stats.columns)).alias("hours"),
        (F.sum("success_count") / F.sum("call_count")).alias("overall_rate"),
    )
    return overall_stats.select(F.inline("hours"), "overall_rate").select(
        *hourly_stats.columns,
        F.try_divide("success_rate", "overall_rate").alias("lift"),
    )


def get_calls_since_import(calls: DataFrame, leads: DataFrame) -> DataFrame:
    """Return calls at or after their lead's ``imported_at``, with elapsed seconds as ``age``."""
    return (
        skew_join(
            calls, leads.select("lead_pk", "imported_at"), ["lead_pk"], salt_from=calls
        )
        .filter(F.col("finished_at") >= F.col("imported_at"))
        .withColumn("age", seconds_between("imported_at", "finished_at"))
    )


def time_to_first_call(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the seconds between a lead's import and its first call, per import week."""
    tables = open_tables(spark, source)
    leads = filter_not_null(tables["leads"], ["imported_at"])
    calls = get_calls_since_import(tables["calls"], leads)
    first_calls = calls.groupBy("lead_pk").agg(F.min("age").alias("wait"))
    wait_histogram = materialize(
        leads.join(first_calls, "lead_pk", "left")
        .groupBy(week_start("imported_at").alias("import_week"), "wait")
        .agg(F.count("*").alias("leads")),
        "waits",
    )

    def count_leads_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("leads")).otherwise(0))

    counts = wait_histogram.groupBy("import_week").agg(
        F.sum("leads").alias("lead_count"),
        count_leads_if(F.col("wait").isNotNull()).alias("called_count"),
        count_leads_if(F.col("wait") <= FIRST_CALL_DEADLINE.total_seconds()).alias(
            "within_48h"
        ),
    )
    quantiles = exact_quantiles(
        wait_histogram,
        ["import_week"],
        "wait",
        "leads",
        {"median_wait": 0.5, "p90_wait": 0.9},
    )
    return counts.join(quantiles, "import_week", "left")


def open_lead_queue(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Rank the leads still to call: callbacks first, then fewest attempts, then longest waiting."""
    tables = open_tables(spark, source)
    rules = settings.rules
    eligible_leads = filter_not_null(
        tables["leads"], ["result_id", "eligibility_marker"]
    )
    open_leads = filter_not_future(
        eligible_leads, "imported_at", settings.as_of
    ).filter(F.col("sys_status") == rules.open_sys_status)
    flagged_leads = join_aggregate(
        open_leads,
        get_campaign_result_codes(tables, settings.campaign_id),
        ["last_result_code"],
        [F.bool_or(F.trim("export_code") == rules.callback_status).alias("callback")],
    )
    call_history = (
        tables["calls"]
        .groupBy("lead_pk")
        .agg(
            F.count("*").alias("attempts"),
            F.max("finished_at").alias("last_attempt_at"),
        )
    )
    queued_leads = (
        flagged_leads.join(call_history, "lead_pk", "left")
        .select(
            "lead_pk",
            "result_id",
            null_to_false(F.col("callback")).alias("callback"),
            null_to_zero("attempts").alias("attempts"),
            "last_attempt_at",
        )
        .filter(F.col("callback") | (F.col("attempts") < rules.attempt_limit))
    )
    sort_order = [
        F.desc("callback"),
        "attempts",
        F.asc_nulls_first("last_attempt_at"),
        "lead_pk",
    ]
    return assign_row_positions(queued_leads, sort_order, start=1, name="queue_pos")


def recording_review_sample(
    spark: SparkSession, source: Source, draws: int = 3
) -> DataFrame:
    """Deterministically sample recorded calls per agent and week for quality review."""
    tables = open_tables(spark, source)
    group_keys = ["agent_pk", "call_week"]
    candidates = (
        filter_not_null(tables["calls"], ["agent_pk", "finished_at"])
        .join(
            distinct_keys(tables["recordings"], RECORDING_KEY),
            list(RECORDING_KEY),
            "semi",
        )
        .select("call_pk", "agent_pk", week_start("finished_at").alias("call_week"))
    )
    call_hash = F.sha2(F.col("call_pk").cast("string"), 256)
    return (
        top_n_per_group(candidates, group_keys, [call_hash], draws, "draw_no")
        .join(count_having(candidates, group_keys, name="candidate_count"), group_keys)
        .select("call_pk", *group_keys, "draw_no", "candidate_count")
    )


def agent_scorecard(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Summarize each agent's workload, recording coverage and outcomes (last-call attribution)."""
    tables = open_tables(spark, source)
    recording_keys = distinct_keys(tables["recordings"], RECORDING_KEY)
    workload = (
        tables["calls"]
        .join(
            recording_keys.withColumn("recorded", F.lit(True)),
            list(RECORDING_KEY),
            "left",
        )
        .groupBy("agent_pk", F.col("finished_at").cast("date").alias("day"))
        .agg(F.count("recorded").alias("recorded"))
        .groupBy("agent_pk")
        .agg(
            F.count("day").alias("active_days"),
            F.sum("recorded").alias("recorded_calls"),
        )
    )
    # Aggregated separately from active days: two distinct counts in one pass would triple the rows.
    contact_counts = (
        tables["calls"]
        .groupBy("agent_pk")
        .agg(
            F.count("*").alias("call_count"),
            F.count_distinct("lead_pk").alias("leads_called"),
        )
    )
    reached_leads = add_outcome_columns(tables["leads"], settings.rules).filter(
        was_reached()
    )
    outcome_counts = (
        join_last_call(reached_leads, tables["calls"], tables["leads"])
        .groupBy("agent_pk")
        .agg(
            F.count("*").alias("reached_count"),
            F.count_if(was_churned()).alias("dropped_count"),
        )
    )
    return (
        tables["agents"]
        .select("agent_pk", agent_name())
        .join(contact_counts, "agent_pk", "left")
        .join(workload, "agent_pk", "left")
        .join(outcome_counts, "agent_pk", "left")
        .fillna(0)
        .withColumn("calls_per_reach", F.try_divide("call_count", "reached_count"))
    )


def amount_revisions(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Count each agent's pledges raised or lowered by phone, and those cut below the minimum."""
    tables = open_tables(spark, source)
    amounts = tables["leads"].select(
        "last_call_pk",
        parse_cents("amount_raw").alias("original"),
        parse_cents("amount_override_raw").alias("revised"),
    )
    original = F.col("original")
    revised = F.col("revised")
    minimum = settings.rules.minimum_amount
    return (
        join_last_call(
            filter_not_null(amounts, ["revised", "original"]), tables["calls"], amounts
        )
        .groupBy("agent_pk")
        .agg(
            F.count("*").alias("revised_count"),
            F.count_if(revised > original).alias("raised_count"),
            F.count_if(revised < original).alias("lowered_count"),
            F.count_if((original >= minimum) & (revised < minimum)).alias(
                "below_minimum_count"
            ),
            F.sum(revised.cast("bigint") - original).alias("net_change"),
        )
    )
