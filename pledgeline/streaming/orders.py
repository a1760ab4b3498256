"""Streaming upsert of each donor's latest order status and branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.operators.aggregates import dedupe_by_key
from pledgeline.operators.filters import filter_not_null
from pledgeline.operators.joins import enrich_left
from pledgeline.plans.orders import (
    get_branch_names,
    filter_client_orders,
    order_status_label,
)
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sources.tables import Source, Tables, open_tables
from pledgeline.streaming.job import StreamJob
from pledgeline.streaming.shards import shard_by_id
from pledgeline.streaming.tables import KeyedTable


class LatestOrders(StreamJob):
    """Maintains one row per donor, taken from their latest order.

    Precedence is based on event time rather than arrival order. A late-arriving older order
    therefore cannot overwrite a newer one, and a batch never has to read the stored table.
    """

    def __init__(
        self,
        tables: Tables,
        path: str | None = None,
        settings: RunSettings = DEFAULT_RUN_SETTINGS,
    ) -> None:
        super().__init__(tables.spark, path)
        self._tables = tables
        self._client_id = settings.client_id
        self._latest_first = [
            F.desc_nulls_last(name)
            for name in ("ordered_at", "order_status_id", "branch_id")
        ]
        self.donors = KeyedTable(
            self.spark,
            f"{self.path}/donors",
            "result_id string, ordered_at timestamp_ntz, crm_status string, branch string, "
            "order_status_id bigint, branch_id bigint",
            key=["result_id"],
            shard=shard_by_id(self.spark, "result_id"),
            precedence=self._latest_first,
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        valid_orders = filter_not_null(orders, ["external_id", "ordered_at"])
        return filter_client_orders(
            valid_orders, self._tables["client_projects"], self._client_id
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest_orders = dedupe_by_key(batch, ["result_id"], self._latest_first)
        enriched_df = enrich_left(
            latest_orders, get_branch_names(self._tables), ["branch_id"]
        )
        self.donors.upsert(
            enriched_df.withColumn("crm_status", order_status_label()), batch_id
        )

    def read(self) -> DataFrame:
        return self.donors.read().drop("order_status_id", "branch_id")


def stream_crm_status_upsert(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    *,
    output_path: str | None = None,
) -> DataFrame:
    """Replay orders and return each donor's latest order status and branch."""
    tables = open_tables(spark, source)
    job = LatestOrders(tables, output_path, settings)
    return job.catch_up(job.replay(tables, "crm_orders"))
