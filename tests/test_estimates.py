"""Test that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pledgeline.plans import estimates
from pledgeline.plans.calls_sql import CALL_AGES
from pledgeline.plans.common_sql import week_start_sql
from pledgeline.sources.tables import Tables
from tests.support import run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def get_value_counts(folder: str, field: str) -> dict[str, int]:
    table, column = field.split(".")
    sql = f"SELECT {column}::VARCHAR, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
    return dict(run_sql(folder, sql))


def test_daily_and_rolling_distinct_leads_are_within_tolerance(spark, folder):
    sql = """
    SELECT DISTINCT project_pk, day, count(*) OVER one_day, count(DISTINCT lead_pk) OVER one_day,
           count(DISTINCT lead_pk) OVER (PARTITION BY project_pk ORDER BY day
                                         RANGE INTERVAL 27 DAYS PRECEDING)
    FROM (SELECT *, CAST(finished_at AS DATE) AS day FROM calls)
    WHERE lead_pk IS NOT NULL AND day IS NOT NULL
    WINDOW one_day AS (PARTITION BY project_pk, day)
    """
    exact_counts = {row[:2]: row[2:] for row in run_sql(folder, sql)}
    rows = estimates.approx_rolling_leads_called(spark, folder).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        call_count, leads_day, leads_28d = exact_counts[row.project_pk, row.call_day]
        assert row.call_count == call_count
        assert row.leads_day == pytest.approx(leads_day, rel=0.03)
        assert row.leads_28d == pytest.approx(leads_28d, rel=0.03)


def test_age_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = f"""
    SELECT project_pk, {week_start_sql("finished_at")}, list(age ORDER BY age)
    FROM ({CALL_AGES}) GROUP BY 1, 2
    """
    ages_by_group = {row[:2]: row[2] for row in run_sql(folder, sql)}
    rows = estimates.approx_lead_age_quantiles(spark, folder).collect()
    assert len(rows) == len(ages_by_group)
    for row in rows:
        ages = ages_by_group[row.project_pk, row.call_week]
        assert row.call_count == len(ages)
        assert row.p50_age <= row.p90_age <= row.p99_age
        for quantile, age in (
            (0.5, row.p50_age),
            (0.9, row.p90_age),
            (0.99, row.p99_age),
        ):
            assert age in ages
            assert bisect_left(ages, age) / len(ages) <= quantile + 0.005
            assert bisect_right(ages, age) / len(ages) >= quantile - 0.005


def test_detects_heavy_hitters_and_excludes_rare_values(spark, folder):
    rows = estimates.approx_catch_all_values(spark, folder).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    for field in estimates.KEY_FIELDS:
        exact_counts = get_value_counts(folder, field)
        total = sum(exact_counts.values())
        heavy_hitters = {row.value_text: row for row in rows if row.field_name == field}
        assert {
            value for value, n in exact_counts.items() if n >= 0.004 * total
        } <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert exact_counts[value] >= 0.002 * total
            assert abs(row.estimated_rows - exact_counts[value]) <= 0.002 * total
            assert row.filled_rows == total


def test_id_overlap(spark, folder):
    fields = estimates.ID_FIELDS
    ids = {
        system: set(get_value_counts(folder, field)) - {""}
        for system, field in fields.items()
    }
    rows = estimates.approx_id_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(ids), 2))
    for row in rows:
        left = ids[row.left_system]
        right = ids[row.right_system]
        assert row.left_ids == pytest.approx(len(left), rel=0.03)
        assert row.right_ids == pytest.approx(len(right), rel=0.03)
        assert row.union_ids == pytest.approx(len(left | right), rel=0.03)
        assert abs(row.shared_ids - len(left & right)) <= 0.05 * len(left | right)
        assert 0 <= row.shared_ids <= min(row.left_ids, row.right_ids)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, empty):
    num_rows = 600_000
    id_col = F.col("id")
    external_id = (
        F.when(id_col % 3 == 0, "manual")
        .when(id_col % 240 == 1, "test")
        .when(id_col % 600 == 2, "rare")
        .otherwise(id_col.cast("string"))
    )
    tables = Tables.from_folder(spark, empty)

    def populate_table(name: str, **columns):
        generated_df = spark.range(num_rows, numPartitions=12).withColumns(columns)
        return tables[name].unionByName(generated_df, allowMissingColumns=True)

    tables = tables.replacing(
        crm_orders=populate_table("crm_orders", external_id=external_id),
        leads=populate_table("leads", result_id=id_col.cast("string")),
    )
    heavy_hitters = estimates.approx_catch_all_values(spark, tables).collect()
    assert {
        row.value_text: row.estimated_rows for row in heavy_hitters
    } == pytest.approx(
        {"manual": num_rows / 3, "test": num_rows / 240}, abs=0.001 * num_rows
    )
    overlap = (
        estimates.approx_id_overlap(spark, tables)
        .filter("right_system = 'orders'")
        .first()
    )
    assert overlap.union_ids == pytest.approx(num_rows, rel=0.03)
    assert overlap.shared_ids == pytest.approx(
        num_rows * (2 / 3 - 1 / 240 - 1 / 600), abs=0.05 * num_rows
    )
