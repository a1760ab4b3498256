"""Lookups and aggregates of donor order status and recruiting branch from the order database."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgeline.functions.columns import null_to_false
from pledgeline.functions.dates import month_start
from pledgeline.functions.outcomes import (
    ORDER_APPROVED,
    ORDER_DROPPED,
    ORDER_LAPSED,
    ORDER_PENDING,
    ORDER_STATUS_LABELS,
    decode_codes,
)
from pledgeline.functions.text import trim_text
from pledgeline.operators.aggregates import max_per_group
from pledgeline.operators.filters import filter_lookback_days, filter_scope
from pledgeline.operators.joins import enrich_left, join_dimensions
from pledgeline.operators.projection import project_rename
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sources.statements import run_parameterized_query
from pledgeline.sources.tables import Source, Tables, open_tables

ORDERS_BY_STATUS_STATEMENT = """
SELECT :days_back AS days_back,
       o.order_status_id,
       count(*) AS order_count,
       count(DISTINCT o.external_id) AS id_count,
       min(o.ordered_at) AS first_ordered_at
FROM {crm_orders} AS o
JOIN {client_projects} AS p ON p.id = o.client_project_id
WHERE p.client_id = :client_id
  AND o.ordered_at >= CAST(date_sub(:as_of, :days_back) AS TIMESTAMP_NTZ)
GROUP BY o.order_status_id
"""


def order_status_label() -> Column:
    """Map an order's status to its report label, or null if the status has no label."""
    return decode_codes("order_status_id", ORDER_STATUS_LABELS)


def get_branch_names(tables: Tables) -> DataFrame:
    """Return each ``branch_id`` with its raw name as ``branch``."""
    return project_rename(tables["branches"], {"id": "branch_id", "name": "branch"})


def filter_client_orders(
    orders_df: DataFrame, projects_df: DataFrame, client_id: int
) -> DataFrame:
    """Filter orders to one client's projects and rename ``external_id`` to ``result_id``."""
    client_projects_df = filter_scope(projects_df, "client_id", client_id).select("id")
    return join_dimensions(
        orders_df, client_project_id=client_projects_df
    ).withColumnRenamed("external_id", "result_id")


def _get_registered_projects(tables: Tables) -> DataFrame:
    return join_dimensions(tables["client_projects"], client_id=tables["crm_clients"])


def get_run_orders(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return the orders in the lookback window for the projects of the run's registered client."""
    recent_df = filter_lookback_days(
        tables["crm_orders"], "ordered_at", settings.as_of, settings.days_back
    )
    return filter_client_orders(
        recent_df, _get_registered_projects(tables), settings.client_id
    )


def crm_status_lookup(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the status label of each of the client's recent orders, for joining to leads."""
    tables = open_tables(spark, source)
    orders_df = get_run_orders(tables, settings)
    return join_dimensions(orders_df, order_status_id=tables["order_statuses"]).select(
        "result_id", order_status_label().alias("crm_status")
    )


def crm_branch_lookup(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the recruiting branch of each of the client's recent orders, for joining to leads."""
    tables = open_tables(spark, source)
    orders_df = join_dimensions(
        get_run_orders(tables, settings), branch_id=tables["branches"]
    )
    return project_rename(orders_df, {"result_id": "result_id", "name": "branch"})


def _join_order_labels(tables: Tables, settings: RunSettings) -> DataFrame:
    branches_df = get_branch_names(tables).withColumn(
        "branch", trim_text("branch", "whitespace")
    )
    statuses_df = project_rename(
        tables["order_statuses"], {"id": "order_status_id"}
    ).withColumn("crm_status", order_status_label())
    orders_df = enrich_left(
        get_run_orders(tables, settings), branches_df, ["branch_id"]
    )
    return enrich_left(orders_df, statuses_df, ["order_status_id"])


def build_order_labels(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return the latest ``ordered_at`` for each distinct id, ``branch`` and ``crm_status``.

    ``build_order_summary`` can reuse the result for this run and any whose lookback starts later.
    """
    labelled_df = _join_order_labels(tables, settings)
    return max_per_group(
        labelled_df, ["result_id", "branch", "crm_status"], "ordered_at"
    )


def build_order_summary(
    tables: Tables, settings: RunSettings, labels_df: DataFrame | None = None
) -> DataFrame:
    """Return the ``branch`` and ``crm_status`` that the report shows for each id.

    The report is defined as the minimum pair in the cross product of the statuses and branches for
    a lead's id. That equals the minimum branch with the minimum status, so a single aggregation
    over the orders replaces both lookups and avoids the join fan-out. If ``labels_df`` from an
    earlier run of ``build_order_labels`` is provided, the orders are not read at all.
    """
    if labels_df is None:
        recent_df = _join_order_labels(tables, settings)
    else:
        recent_df = filter_lookback_days(
            labels_df, "ordered_at", settings.as_of, settings.days_back
        )
    return recent_df.groupBy("result_id").agg(
        F.min("branch").alias("branch"), F.min("crm_status").alias("crm_status")
    )


def orders_by_status(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Count the client's recent orders per status using a parameterized SQL query."""
    if settings.days_back is None:
        raise ValueError("The stored statement needs a number of days to look back")
    tables = open_tables(spark, source)
    params = {
        "as_of": settings.as_of.date(),
        "days_back": settings.days_back,
        "client_id": settings.client_id,
    }
    return run_parameterized_query(tables, ORDERS_BY_STATUS_STATEMENT, params)


def parameterized_order_query(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    lookbacks: Sequence[int] = (7, 28, 90),
) -> DataFrame:
    """Compare the client's orders per status over several lookback periods."""
    tables = open_tables(spark, source)
    result_dfs = (
        orders_by_status(spark, tables, replace(settings, days_back=days))
        for days in lookbacks
    )
    return reduce(DataFrame.union, result_dfs)


def crm_client_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order status counts and approval rates per client, branch and month.

    Each row also includes the previous calendar month's approval rate, if there is one.
    """
    tables = open_tables(spark, source)
    dated_orders_df = tables["crm_orders"].filter(F.col("ordered_at").isNotNull())
    status = F.col("order_status_id")
    status_counts_df = (
        join_dimensions(
            dated_orders_df, client_project_id=_get_registered_projects(tables)
        )
        .groupBy(
            "client_id", "branch_id", month_start("ordered_at").alias("order_month")
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(status == ORDER_PENDING).alias("pending_count"),
            F.count_if(status == ORDER_DROPPED).alias("dropped_count"),
            F.count_if(status == ORDER_LAPSED).alias("lapsed_count"),
            F.count_if(status == ORDER_APPROVED).alias("approved_count"),
            F.count_if(~null_to_false(status.isin(*ORDER_STATUS_LABELS))).alias(
                "other_count"
            ),
        )
        .withColumn("approval_rate", F.col("approved_count") / F.col("order_count"))
    )
    month_window = Window.partitionBy("client_id", "branch_id").orderBy("order_month")
    is_consecutive_month = F.lag("order_month").over(month_window) == F.add_months(
        "order_month", -1
    )
    return status_counts_df.withColumn(
        "previous_rate",
        F.when(is_consecutive_month, F.lag("approval_rate").over(month_window)),
    )
