"""Daily call volume forecasts per dialer queue."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.columns import null_to_zero
from pledgeline.operators.filters import filter_not_null
from pledgeline.scratch import materialize
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sources.tables import Source, open_tables

# Exponential decay factor: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.5
# Fraction of the recent weekly growth that is expected to continue.
_TREND_DAMPING = 0.5
# Pseudo-count that smooths week-over-week ratios, which are noisy on low-volume days.
_RATIO_PRIOR_CALLS = 20
# Prior weight, in calls, that shrinks a queue's weekday seasonality towards that of all queues.
_PATTERN_PRIOR_CALLS = 50


def _recency_weight(offset: Column) -> Column:
    """Return a day's weight: 1 in the week before the forecast, decaying with each earlier week."""
    return F.pow(F.lit(_WEEKLY_DECAY), -F.floor(offset / 7) - 1)


def _weekly_growth(daily_totals: DataFrame) -> float:
    """Return the recency-weighted median week-over-week call ratio, which is robust to holidays."""
    offset, calls = F.col("offset"), F.col("calls")
    lagged_totals = daily_totals.select(
        (offset + 7).alias("offset"), calls.alias("earlier")
    )
    ratio = (calls + _RATIO_PRIOR_CALLS) / (F.col("earlier") + _RATIO_PRIOR_CALLS)
    weighted_median = F.percentile(ratio, 0.5, F.ceil(_recency_weight(offset) * 1e9))
    return (
        daily_totals.join(lagged_totals, "offset").agg(weighted_median).first()[0]
        or 1.0
    )


def forecast_daily_calls(calls: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast calls per queue for ``days`` days from ``first_day``, using all earlier history.

    The forecast is the product of the queue's weekly volume, its weekday share and a damped trend
    shared by all queues. All three components give recent weeks the most weight.
    """
    offset = F.col("offset")
    daily_counts = materialize(
        filter_not_null(calls, ["project_pk", "finished_at"])
        .withColumn(
            "offset", F.date_diff(F.col("finished_at").cast("date"), F.lit(first_day))
        )
        .groupBy("project_pk", "offset")
        .agg(F.count("*").alias("calls")),
        "daily-calls",
    )
    is_past = offset < 0
    weekday = F.pmod(offset, F.lit(7))

    def sum_if(value: Column, condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, value)))

    weighted_calls = F.col("calls") * _recency_weight(offset)
    by_weekday = F.array(
        *(sum_if(weighted_calls, is_past & (weekday == day)) for day in range(7))
    )
    weekday_totals = daily_counts.agg(by_weekday).first()[0]
    global_shares = F.lit(
        [total / (sum(weekday_totals) or 1) for total in weekday_totals]
    )
    growth = _weekly_growth(
        daily_counts.filter(is_past).groupBy(offset).agg(F.sum("calls").alias("calls"))
    )

    queue_stats = (
        daily_counts.groupBy("project_pk")
        .agg(
            F.min(offset).alias("first_offset"),
            sum_if(weighted_calls, is_past).alias("volume"),
            by_weekday.alias("by_weekday"),
            F.array(
                *(sum_if(F.col("calls"), offset == day) for day in range(days))
            ).alias("actual"),
        )
        .filter(F.col("first_offset") < 0)
    )
    weekday_share = (
        F.col("by_weekday")[weekday] + _PATTERN_PRIOR_CALLS * global_shares[weekday]
    ) / (F.col("volume") + _PATTERN_PRIOR_CALLS)
    # The weekly weights since a queue's first call form a geometric series.
    effective_weeks = (1 - _WEEKLY_DECAY * _recency_weight(F.col("first_offset"))) / (
        1 - _WEEKLY_DECAY
    )
    trend = F.pow(
        F.lit(growth), _TREND_DAMPING * (effective_weeks + F.floor(offset / 7))
    )
    return queue_stats.select(
        "*", F.posexplode("actual").alias("offset", "actual_calls")
    ).select(
        "project_pk",
        F.date_add(F.lit(first_day), offset).alias("call_day"),
        "actual_calls",
        (F.col("volume") / effective_weeks * weekday_share * trend).alias(
            "forecast_calls"
        ),
    )


def call_volume_forecast(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    days: int = 14,
    first_day: date | None = None,
) -> DataFrame:
    """Forecast daily calls per dialer queue for staffing, alongside the actual call counts.

    By default this backtests the ``days`` days before the run date, so the forecast can be
    compared with actuals. Pass a later ``first_day`` to forecast future dates.
    """
    start_date = first_day or settings.as_of.date() - timedelta(days=days)
    return forecast_daily_calls(open_tables(spark, source)["calls"], start_date, days)
