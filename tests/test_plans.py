"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.operators.joins import skew_join, latest_per_group
from pledgeline.operators.ordering import assign_row_positions, add_row_number_per_group
from pledgeline.operators.skew import HOT_KEY_ROWS_SETTING, hot_key_hashes
from pledgeline.plans.dialer import lead_outcomes
from pledgeline.plans.orders import orders_by_status
from pledgeline.plans.report import lead_report
from pledgeline.plans.sync import report_sync
from pledgeline.sinks.sheets import open_sheet
from pledgeline.sources.tables import Tables
from tests.support import configured, counted_work, explain_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def hot_third(spark):
    """Yield 60,000 rows in 16 partitions, a third with key 0, under cluster-like settings."""
    settings = {
        **NO_BROADCAST,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        HOT_KEY_ROWS_SETTING: 5_000,
    }
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    with configured(spark, settings):
        yield spark.range(60_000, numPartitions=16).withColumn("key", key)


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def find_scan_nodes(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


def test_report_pushes_down_filters_and_prunes_columns(spark, sample):
    plan = explain_plan(lead_report(spark, sample))
    (orders_scan,) = find_scan_nodes(plan, "crm_orders")
    assert "GreaterThanOrEqual(ordered_at,2024-12-23T00:00)" in orders_scan
    assert all(
        "LessThan(imported_at,2025-01-21T00:00)" in scan
        for scan in find_scan_nodes(plan, "leads")
    )
    assert sum("note:string" in scan for scan in find_scan_nodes(plan, "leads")) == 1
    assert "EqualTo(campaign_id,18)" in find_scan_nodes(plan, "result_codes")[0]
    assert any(
        "ReadSchema: struct<lead_pk:bigint>" in scan
        for scan in find_scan_nodes(plan, "calls")
    )


def test_report_scans_recordings_once(spark, sample):
    report_df = lead_report(spark, sample)
    report_df.collect()
    executed_plan = (
        report_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*ended_at", executed_plan)) == 1


def test_bound_parameters_are_pushed_down_to_scan(spark, sample):
    (orders_scan,) = find_scan_nodes(
        explain_plan(orders_by_status(spark, sample)), "crm_orders"
    )
    assert "GreaterThanOrEqual(ordered_at,2024-12-23T00:00)" in orders_scan


def test_report_forces_no_broadcast_and_reuses_partitioning(spark, sample):
    with configured(spark, NO_BROADCAST):
        plan = explain_plan(lead_report(spark, sample))
    assert "Broadcast" not in plan
    assert len(re.findall(r"\(\d+\) Exchange\n", plan)) <= 32


@pytest.mark.usefixtures("as_if_large")
def test_report_applies_window_group_limit_before_shuffle(spark, awkward):
    plan = explain_plan(lead_report(spark, awkward))
    assert (
        plan.count(", 1, Partial")
        == len(re.findall(r"AS (recency|_place)#", plan))
        == 3
    )


def test_published_sheet_returns_next_position_without_scan(spark, sample, tmp_path):
    last_position = (
        report_sync(spark, sample, sheet_path=str(tmp_path))
        .agg(F.max("row_pos"))
        .first()[0]
    )
    with counted_work(spark) as metrics:
        position = open_sheet(
            Tables.from_folder(spark, sample), str(tmp_path)
        ).next_position()
    assert (position, metrics["jobs"]) == (last_position + 1, 0)


def test_hot_key_detection_is_cached_per_table_and_key(spark, hot_third):
    assert len(hot_key_hashes(hot_third, ["key"])) == 1
    with counted_work(spark) as metrics:
        skew_join(
            hot_third, hot_third.groupBy("key").count(), ["key"], salt_from=hot_third
        )
    assert metrics["jobs"] == 0


def test_lead_classification_does_not_shuffle(spark, sample):
    assert "Exchange" not in explain_plan(lead_outcomes(spark, sample))


def test_aqe_splits_skewed_partitions_in_join_with_aggregate(spark, hot_third):
    counts_df = hot_third.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    def uses_aqe_skew_join(joined_df: DataFrame) -> bool:
        aggregated_df = joined_df.groupBy("key").agg(
            F.sum(F.col("id") * F.col("count"))
        )
        aggregated_df.collect()
        return "skew=true" in explain_plan(aggregated_df)

    with configured(spark, low_skew_thresholds):
        assert not uses_aqe_skew_join(hot_third.join(counts_df, "key"))
        assert uses_aqe_skew_join(skew_join(hot_third, counts_df, ["key"]))


def test_latest_per_group_avoids_partition_skew_on_duplicate_rows(hot_third):
    duplicates_df = hot_third.select("key", (F.col("key") * 2).alias("moment"))
    assert (
        max_partition_share(
            duplicates_df.join(duplicates_df.distinct(), ["key", "moment"], "semi")
        )
        > 1 / 3
    )
    assert (
        max_partition_share(latest_per_group(duplicates_df, ["key"], "moment")) < 0.15
    )


def test_row_numbering_avoids_partition_skew(hot_third):
    numbered_df = add_row_number_per_group(hot_third, "key", ["id"], "n")
    assert max_partition_share(numbered_df.filter(F.col("n") > 0)) < 0.15
    assert max_partition_share(assign_row_positions(hot_third, ["key", "id"])) < 0.25
