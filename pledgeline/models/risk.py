"""Models for new-donor dropout risk and call reach probability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.amounts import parse_cents
from pledgeline.functions.columns import null_to_false
from pledgeline.functions.dates import timestamp_ntz_literal, seconds_between
from pledgeline.functions.outcomes import is_reached, has_final_outcome, was_churned
from pledgeline.functions.text import normalize_name
from pledgeline.models.probability import (
    scoring_start_date,
    log_bucket,
    predict_probability,
)
from pledgeline.operators.filters import filter_not_null
from pledgeline.operators.joins import skew_join
from pledgeline.plans.calls import add_attempt_sequence
from pledgeline.plans.dialer import add_outcome_columns
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sources.tables import Source, open_tables

_SECONDS_PER_HOUR = 3_600
# Cap on the attempt feature. A lead with this many attempts is a catch-all record, not a donor.
_HIGH_ATTEMPT_COUNT = 16


def dropout_risk_model(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Predict dropout risk for donors in the window, using features known before the first call.

    Trains on leads with a final outcome that were recruited before the window. The output ``label``
    is the outcome to date; it is included for evaluation and does not affect the prediction.
    """
    leads = add_outcome_columns(open_tables(spark, source)["leads"], settings.rules)
    labelled_leads = filter_not_null(leads, ["recruited_on"]).withColumns(
        {
            "label": F.when(has_final_outcome(), was_churned().cast("int")),
            "recruiter": normalize_name("recruiter"),
        }
    )
    days_to_import = F.date_diff(F.col("imported_at").cast("date"), "recruited_on")
    return predict_probability(
        labelled_leads,
        key="lead_pk",
        is_scored=F.col("recruited_on") >= F.lit(scoring_start_date(settings)),
        groups=["recruiter"],
        categories={
            "pledge": log_bucket(parse_cents("amount_raw"), steps_per_doubling=2),
            "weekday": F.weekday("recruited_on"),
            "import_delay": log_bucket(days_to_import),
        },
        name="risk",
    )


def call_reach_model(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Predict the probability that each call in the window reaches its donor, for call scheduling.

    Trains on calls before the window and uses only features known at dial time: time, queue and
    agent, plus the lead's previous attempts, recruiter, pledge and time since import.
    """
    tables = open_tables(spark, source)
    reached = is_reached("last_result_code", settings.rules)
    leads = tables["leads"].select(
        "lead_pk",
        "imported_at",
        normalize_name("recruiter").alias("recruiter"),
        parse_cents("amount_raw").alias("amount"),
        F.when(reached, F.col("last_call_pk")).alias("deciding_call_pk"),
    )
    attempts = add_attempt_sequence(tables["calls"])
    calls = skew_join(attempts, leads, ["lead_pk"], salt_from=tables["calls"])
    label = null_to_false(F.col("call_pk") == F.col("deciding_call_pk")).cast("int")
    return predict_probability(
        calls.withColumn("label", label),
        key="call_pk",
        is_scored=F.col("finished_at")
        >= timestamp_ntz_literal(scoring_start_date(settings)),
        groups=["agent_pk", "recruiter"],
        categories={
            "hour": F.hour("finished_at"),
            "weekday": F.weekday(F.col("finished_at").cast("date")),
            "queue": F.col("project_pk"),
            "attempt": F.least("attempt_no", F.lit(_HIGH_ATTEMPT_COUNT)),
            "hours_since_attempt": log_bucket(F.col("gap_seconds") / _SECONDS_PER_HOUR),
            "hours_since_import": log_bucket(
                seconds_between("imported_at", "finished_at") / _SECONDS_PER_HOUR
            ),
            "pledge": log_bucket(F.col("amount")),
        },
        name="reach_chance",
    )
