"""Fast approximate aggregations using mergeable sketches, whose size does not grow with the data.

When only a few groups would receive a sketch from every map task, the sketches are merged in two
stages so that no single task has to merge them all.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.columns import null_to_zero
from pledgeline.functions.dates import week_start
from pledgeline.operators.filters import filter_not_null
from pledgeline.plans.calls import get_calls_since_import
from pledgeline.sources.tables import Source, Tables, open_tables

KEY_FIELDS = (
    "calls.lead_pk",
    "calls.agent_pk",
    "leads.result_id",
    "leads.recruiter",
    "crm_orders.external_id",
)
ID_FIELDS = {
    "dialer": "leads.result_id",
    "orders": "crm_orders.external_id",
    "sheet": "report_sheet.result_id",
}

# HyperLogLog sketches of 2^14 and 2^16 registers have standard errors of about 0.8% and 0.4%.
_DAILY_SKETCH_BITS = 14
_ID_SKETCH_BITS = 16
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch of this size has a count error below 0.05% of the total rows.
_MAX_TRACKED_ITEMS = 6_000
_MERGE_BUCKETS = 64


def _merge_bucket() -> Column:
    """Assign each map task's sketch to a first-stage merge bucket. Any assignment is valid."""
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def _stack_field_values(
    tables: Tables, fields: dict[str, str], label_col: str
) -> DataFrame:
    """Union the non-null values of several ``table.column`` fields as labelled strings."""

    def select_values(label: str, field: str) -> DataFrame:
        table_name, column_name = field.split(".")
        return filter_not_null(tables[table_name], [column_name]).select(
            F.lit(label).alias(label_col),
            F.col(column_name).cast("string").alias("value"),
        )

    stacked_df = reduce(
        DataFrame.union,
        (select_values(label, field) for label, field in fields.items()),
    )
    return stacked_df.select("*", _merge_bucket())


def approx_rolling_leads_called(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct leads called per dialer queue, daily and over a rolling 28-day window.

    Calls are scanned once to build a sketch per queue and day. Each sketch is then merged into the
    28 windows that contain its day.
    """
    calls_df = filter_not_null(
        open_tables(spark, source)["calls"], ["lead_pk", "finished_at"]
    )
    daily_df = calls_df.groupBy(
        "project_pk", F.col("finished_at").cast("date").alias("day")
    ).agg(
        F.count("*").alias("calls"),
        F.hll_sketch_agg("lead_pk", _DAILY_SKETCH_BITS).alias("leads"),
    )
    is_same_day = F.col("day") == F.col("call_day")
    return (
        daily_df.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(27))))
        .withColumn("call_day", F.date_add("day", "days_later"))
        .groupBy("project_pk", "call_day")
        .agg(
            F.max(F.when(is_same_day, F.col("calls"))).alias("call_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("leads"))).alias(
                "leads_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("leads")).alias("leads_28d"),
        )
        .filter(F.col("call_count").isNotNull())
    )


def approx_lead_age_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of lead age in seconds at call time, per dialer queue and week."""
    tables = open_tables(spark, source)
    quantiles = {"p50_age": 0.5, "p90_age": 0.9, "p99_age": 0.99}
    age_quantiles = F.percentile_approx(
        "age", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        get_calls_since_import(tables["calls"], tables["leads"])
        .groupBy("project_pk", week_start("finished_at").alias("call_week"))
        .agg(
            F.count("*").alias("call_count"),
            *(age_quantiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_catch_all_values(
    spark: SparkSession, source: Source, min_share: float = 0.003
) -> DataFrame:
    """Find placeholder values in roughly ``min_share`` or more of a key column's non-null rows."""
    fields = {field: field for field in KEY_FIELDS}
    values_df = _stack_field_values(open_tables(spark, source), fields, "field_name")
    max_items = F.lit(_MAX_TRACKED_ITEMS)
    sketches_df = (
        values_df.groupBy("field_name", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", "value", max_items).alias(
                "sketch"
            ),
        )
        .groupBy("field_name")
        .agg(
            F.sum("rows").alias("filled_rows"),
            F.call_function("approx_top_k_combine", "sketch", max_items).alias(
                "sketch"
            ),
        )
    )
    frequent_items = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", max_items)
    )
    return sketches_df.select(
        "field_name",
        frequent_items.alias("value_text", "estimated_rows"),
        "filled_rows",
    ).filter(F.col("estimated_rows") >= F.col("filled_rows") * min_share)


def approx_id_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the pairwise id overlap between the dialer, the order database and the sheet."""
    ids_df = _stack_field_values(
        open_tables(spark, source), ID_FIELDS, "system"
    ).filter(F.col("value") != "")
    sketch = F.hll_sketch_agg("value", _ID_SKETCH_BITS)
    sketches_df = ids_df.groupBy("system", "lane").agg(sketch.alias("ids"))

    def estimate_cardinality(*systems: str) -> Column:
        selected_sketches = F.when(F.col("system").isin(*systems), F.col("ids"))
        return null_to_zero(F.hll_sketch_estimate(F.hll_union_agg(selected_sketches)))

    def estimate_overlap(left: str, right: str) -> Column:
        left_count = estimate_cardinality(left)
        right_count = estimate_cardinality(right)
        union_count = estimate_cardinality(left, right)
        intersection_count = F.greatest(
            left_count + right_count - union_count, F.lit(0)
        )
        return F.struct(
            F.lit(left).alias("left_system"),
            F.lit(right).alias("right_system"),
            left_count.alias("left_ids"),
            right_count.alias("right_ids"),
            union_count.alias("union_ids"),
            F.least(intersection_count, left_count, right_count).alias("shared_ids"),
        )

    overlaps = F.array(
        *(estimate_overlap(*pair) for pair in combinations(sorted(ID_FIELDS), 2))
    )
    return sketches_df.agg(overlaps.alias("pairs")).select(F.inline("pairs"))
