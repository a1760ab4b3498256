"""Recruitment metrics by branch, period and recruiter, and donor dropout reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgeline.functions.columns import null_to_zero
from pledgeline.functions.dates import month_start, parse_date
from pledgeline.functions.outcomes import (
    ORDER_APPROVED,
    ORDER_STATUS_LABELS,
    STILL_OPEN,
    has_final_outcome,
    was_churned,
    was_retained,
    was_reached,
)
from pledgeline.functions.text import normalize_name, normalize_note
from pledgeline.operators.aggregates import count_having, top_n_per_group
from pledgeline.operators.filters import filter_not_null
from pledgeline.operators.joins import skew_join
from pledgeline.operators.ordering import rank_descending
from pledgeline.operators.projection import add_calendar_columns
from pledgeline.operators.quantiles import exact_quantiles
from pledgeline.plans.dialer import add_outcome_columns
from pledgeline.plans.report import lead_report
from pledgeline.scratch import materialize
from pledgeline.settings import DEFAULT_RUN_SETTINGS, OutcomeRules, RunSettings
from pledgeline.sources.tables import Source, open_tables


def _dropout_rate() -> Column:
    return F.try_divide("dropped_count", F.col("dropped_count") + F.col("kept_count"))


def get_recruited_leads(leads: DataFrame, rules: OutcomeRules) -> DataFrame:
    """Return leads that have a recruiter, with outcome columns and a normalized recruiter name."""
    recruited_leads = add_outcome_columns(leads, rules).filter(
        F.trim("recruiter") != ""
    )
    return recruited_leads.withColumn("recruiter", normalize_name("recruiter"))


def aggregate_by_recruiter(
    leads: DataFrame, rules: OutcomeRules
) -> tuple[DataFrame, DataFrame]:
    """Return outcome counts and ``median_amount`` per recruiter, from a single scan of the leads."""
    count_exprs = {
        "lead_count": F.count("*"),
        "reached_count": F.count_if(was_reached()),
        "dropped_count": F.count_if(was_churned()),
        "kept_count": F.count_if(was_retained()),
    }
    counts_by_amount = materialize(
        get_recruited_leads(leads, rules)
        .groupBy("recruiter", "amount")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items())),
        "recruiter-amounts",
    )
    return (
        counts_by_amount.groupBy("recruiter").agg(
            *(F.sum(name).alias(name) for name in count_exprs)
        ),
        exact_quantiles(
            counts_by_amount,
            ["recruiter"],
            "amount",
            "lead_count",
            {"median_amount": 0.5},
        ),
    )


def weekly_branch_funnel(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Compute the sign-up to approval funnel and the retained amount per branch and ISO week."""
    is_approved = F.col("crm_status") == ORDER_STATUS_LABELS[ORDER_APPROVED]
    return (
        lead_report(spark, source, settings.whole_history)
        .groupBy("iso_year", "iso_week", "branch")
        .agg(
            F.count("*").alias("lead_count"),
            F.count_if(was_reached()).alias("reached_count"),
            F.count_if(F.col("dropped") == STILL_OPEN).alias("open_count"),
            F.count_if(was_churned()).alias("dropped_count"),
            F.count_if(was_retained()).alias("kept_count"),
            F.count_if(was_retained() & is_approved).alias("approved_count"),
            null_to_zero(F.sum(F.when(was_retained(), F.col("amount")))).alias(
                "kept_amount"
            ),
        )
        .withColumn("dropout_rate", _dropout_rate())
    )


def calendar_rollup(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Roll up recruitment and its outcomes by ISO week, quarter and year, with a grand total."""
    leads = add_outcome_columns(open_tables(spark, source)["leads"], settings.rules)
    period_level = (
        F.when(F.col("iso_week").isNotNull(), "week")
        .when(F.col("iso_quarter").isNotNull(), "quarter")
        .when(F.col("iso_year").isNotNull(), "year")
        .otherwise("all")
    )
    return (
        add_calendar_columns(filter_not_null(leads, ["recruited_on"]), "recruited_on")
        .rollup("iso_year", "iso_quarter", "iso_week")
        .agg(
            F.count("*").alias("lead_count"),
            F.count_distinct("result_id").alias("id_count"),
            F.count_if(was_reached()).alias("reached_count"),
            F.count_if(was_churned()).alias("dropped_count"),
            null_to_zero(F.sum("amount")).alias("amount_sum"),
        )
        .select(period_level.alias("period_level"), "*")
    )


def recruiter_scorecard(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    min_decided: int = 20,
) -> DataFrame:
    """Rank recruiters by dropout rate; those with under ``min_decided`` final outcomes are unranked."""
    counts, medians = aggregate_by_recruiter(
        open_tables(spark, source)["leads"], settings.rules
    )
    is_rankable = F.col("dropped_count") + F.col("kept_count") >= min_decided
    metrics = counts.withColumn("dropout_rate", _dropout_rate()).join(
        medians, "recruiter", "left"
    )
    ranking_rate = F.when(is_rankable, F.col("dropout_rate"))
    return rank_descending(metrics, ranking_rate, key="recruiter", name="dropout_rank")


def recruiter_rolling_dropout(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    period_days: int = 28,
) -> DataFrame:
    """Compute each recruiter's rolling dropout rate and the overall rate for the same window.

    Leads are pre-aggregated by day, so a recruiter's window holds one row per day however many
    leads they have.
    """
    leads = get_recruited_leads(open_tables(spark, source)["leads"], settings.rules)
    count_exprs = {
        "lead_count": F.count("*"),
        "decided_count": F.count_if(has_final_outcome()),
        "dropped_count": F.count_if(was_churned()),
    }
    daily_counts = materialize(
        filter_not_null(leads, ["recruited_on"])
        .groupBy("recruiter", "recruited_on")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items())),
        "recruiter-days",
    )
    rate = F.try_divide("dropped_count", "decided_count")
    recruiter_window = Window.partitionBy("recruiter").orderBy(
        F.unix_date("recruited_on")
    )
    rolling_window = recruiter_window.rangeBetween(1 - period_days, Window.currentRow)
    rolling_counts = daily_counts.withColumns(
        {name: F.sum(name).over(rolling_window) for name in count_exprs}
    )

    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    overall_rates = (
        daily_counts.groupBy("recruited_on")
        .agg(*sum_exprs)
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(period_days - 1)))
        )
        .groupBy(F.date_add("recruited_on", "days_later").alias("recruited_on"))
        .agg(*sum_exprs)
        .select("recruited_on", rate.alias("overall_rate"))
    )
    return skew_join(
        rolling_counts.withColumn("dropout_rate", rate), overall_rates, ["recruited_on"]
    )


def top_drop_reasons(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    top: int = 5,
) -> DataFrame:
    """Return the most frequent reasons for stopping or changing a donation, per month and result code."""
    group_cols = ["recruited_month", "result_code"]
    reasons = (
        open_tables(spark, source)["leads"]
        .filter(F.col("last_result_code").isin(*settings.rules.reason_codes))
        .select(
            month_start(parse_date("recruited_on_raw")).alias("recruited_month"),
            F.col("last_result_code").alias("result_code"),
            normalize_note("note").alias("reason"),
        )
    )
    reason_counts = count_having(
        filter_not_null(reasons, reasons.columns), reasons.columns, name="lead_count"
    )
    totals = reason_counts.groupBy(*group_cols).agg(F.sum("lead_count").alias("total"))
    ranked = top_n_per_group(
        reason_counts, group_cols, [F.desc("lead_count"), "reason"], top, "reason_rank"
    )
    share = F.col("lead_count") / F.col("total")
    return ranked.join(totals, group_cols).select(
        *group_cols, "reason_rank", "reason", "lead_count", share.alias("share")
    )
