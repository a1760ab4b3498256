"""Streaming jobs for imported leads: validation on ingestion and alerts for uncalled leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.amounts import parse_cents
from pledgeline.functions.dates import timestamp_ntz_literal, parse_date
from pledgeline.functions.outcomes import case_when
from pledgeline.operators.filters import filter_not_null
from pledgeline.operators.joins import skew_join, filter_new_rows
from pledgeline.plans.calls import FIRST_CALL_DEADLINE
from pledgeline.plans.quality import has_invalid_amount, get_lead_rejection_rules
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sources.schemas import SCHEMAS
from pledgeline.sources.tables import Source, open_tables
from pledgeline.streaming.job import StreamJob, union_streams, filter_by_stream
from pledgeline.streaming.shards import shard_by_key
from pledgeline.streaming.tables import AppendOnlyTable, KeyedTable

ACCEPTED = "accepted"


class LeadIngestion(StreamJob):
    """Ingests each lead once, parsing valid rows and quarantining the rest raw with a reason."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        super().__init__(spark, path)
        self.accepted = AppendOnlyTable(
            spark,
            f"{self.path}/accepted",
            "lead_pk bigint, result_id string, recruiter string, recruited_on date, amount int, "
            "amount_override int, note string, eligibility_marker string, sys_status int, "
            "last_result_code string, last_call_pk bigint, imported_at timestamp_ntz",
            shard=shard_by_key(spark, "lead_pk"),
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{self.path}/quarantine",
            f"{SCHEMAS['leads'].toDDL()}, verdict string",
            shard=shard_by_key(spark, "lead_pk"),
        )

    def prepare(self, leads: DataFrame) -> DataFrame:
        rejection_rules = [
            *get_lead_rejection_rules(),
            (has_invalid_amount(), "bad_amount"),
        ]
        return leads.withColumn(
            "verdict", case_when(rejection_rules, otherwise=ACCEPTED)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("verdict") == ACCEPTED
        parsed_cols = {
            "recruited_on": parse_date("recruited_on_raw"),
            "amount": parse_cents("amount_raw"),
            "amount_override": parse_cents("amount_override_raw"),
        }
        self.accepted.append(batch.filter(is_valid).withColumns(parsed_cols), batch_id)
        self.quarantine.append(batch.filter(~is_valid), batch_id)

    def read(self) -> DataFrame:
        """Return the number of ingested leads per import day and verdict."""
        accepted_df = self.accepted.read().select(
            "imported_at", F.lit(ACCEPTED).alias("verdict")
        )
        return (
            accepted_df.union(self.quarantine.read().select(*accepted_df.columns))
            .groupBy(F.col("imported_at").cast("date").alias("import_day"), "verdict")
            .agg(F.count("*").alias("lead_count"))
        )


class UncalledLeadAlerts(StreamJob):
    """Flags eligible leads that were not called between their import and their deadline.

    Each new lead is checked once against the calls received so far, and stored as pending if none
    was on time. An on-time call removes it, however late that call is logged. Alerts are the
    pending leads whose deadline has passed, so they reflect ``as_of`` without needing new input.

    A call for a known lead is evaluated immediately and not stored, so a catch-all lead does not
    accumulate state. Calls that arrive before their lead are buffered, and read only by batches
    that contain a lead in the same shard.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        settings: RunSettings = DEFAULT_RUN_SETTINGS,
    ) -> None:
        super().__init__(spark, path)
        self._as_of = settings.as_of
        shard = shard_by_key(spark, "lead_pk")
        self.arrived = AppendOnlyTable(
            spark, f"{self.path}/arrived", "lead_pk bigint", shard
        )
        self.early_calls = AppendOnlyTable(
            spark,
            f"{self.path}/early_calls",
            "lead_pk bigint, finished_at timestamp_ntz",
            shard,
        )
        self.waiting = KeyedTable(
            spark,
            f"{self.path}/waiting",
            "lead_pk bigint, result_id string, due_at timestamp_ntz",
            key=["lead_pk"],
            shard=shard,
        )

    def prepare(self, leads: DataFrame, calls: DataFrame) -> DataFrame:
        """Union both streams. Ineligible leads get a null ``due_at`` and only mark a key as seen."""
        is_eligible = (
            F.col("result_id").isNotNull() & F.col("eligibility_marker").isNotNull()
        )
        due_at = F.when(is_eligible, F.col("imported_at") + F.lit(FIRST_CALL_DEADLINE))
        call_cols = self.early_calls.columns
        return union_streams(
            leads=leads.select("lead_pk", "result_id", due_at.alias("due_at")),
            calls=filter_not_null(calls.select(*call_cols), call_cols),
        )

    def _served(self, leads: DataFrame, calls: DataFrame) -> DataFrame:
        """Return the leads that have a call in ``calls`` between their import and deadline."""
        due_at = F.col("due_at")
        is_on_time = F.col("finished_at").between(
            due_at - F.lit(FIRST_CALL_DEADLINE), due_at
        )
        on_time_calls = skew_join(calls, leads, ["lead_pk"], salt_from=calls).filter(
            is_on_time
        )
        return on_time_calls.select(*leads.columns).distinct()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_leads = filter_by_stream(batch, "leads").select(*self.waiting.columns)
        new_calls = filter_by_stream(batch, "calls").select(*self.early_calls.columns)
        lead_shards, call_shards = map(self.waiting.shards_of, (new_leads, new_calls))
        eligible_leads = filter_not_null(new_leads, ["due_at"])
        candidate_calls = self.early_calls.read(lead_shards, before=batch_id).union(
            new_calls
        )
        called_leads = self.waiting.lookup(
            new_calls.select("lead_pk"), call_shards, batch_id
        )
        self.waiting.upsert(
            eligible_leads.join(
                self._served(eligible_leads, candidate_calls), "lead_pk", "anti"
            ),
            batch_id,
            removed=self._served(called_leads, new_calls),
        )
        self.arrived.append(new_leads, batch_id)
        known_leads = self.arrived.read(call_shards, before=batch_id + 1)
        self.early_calls.append(
            filter_new_rows(new_calls, known_leads, ["lead_pk"], new_calls), batch_id
        )

    def read(self) -> DataFrame:
        return self.waiting.read().filter(
            F.col("due_at") <= timestamp_ntz_literal(self._as_of)
        )


def stream_lead_intake(
    spark: SparkSession, source: Source, *, output_path: str | None = None
) -> DataFrame:
    """Replay leads into the accepted and quarantine tables, and return counts per import day."""
    job = LeadIngestion(spark, output_path)
    return job.catch_up(job.replay(open_tables(spark, source), "leads"))


def stream_uncalled_leads(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    output_path: str | None = None,
) -> DataFrame:
    """Replay leads and calls, and return alerts for leads not called within 48 hours of import."""
    tables = open_tables(spark, source)
    job = UncalledLeadAlerts(spark, output_path, settings)
    return job.catch_up(job.replay(tables, "leads"), job.replay(tables, "calls"))
