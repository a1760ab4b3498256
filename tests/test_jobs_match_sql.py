"""Test that every job with an exact result matches its reference SQL on three datasets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from pledgeline.catalog import JOBS, JOBS_BY_TOPIC
from pledgeline.plans import (
    calls_sql,
    dialer_sql,
    edits_sql,
    identity_sql,
    orders_sql,
    quality_sql,
    recruitment_sql,
    report_sql,
    sheet_sql,
    staging_sql,
    steps_sql,
    sync_sql,
    worksheets_sql,
)
from pledgeline.streaming import results_sql
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    configured,
    explain_plan,
    run_sql,
)

SQL_MODULES = (
    calls_sql,
    dialer_sql,
    edits_sql,
    identity_sql,
    orders_sql,
    quality_sql,
    recruitment_sql,
    report_sql,
    results_sql,
    sheet_sql,
    staging_sql,
    steps_sql,
    sync_sql,
    worksheets_sql,
)

# Each reference SQL constant is named after its job, in uppercase.
STATEMENTS = {
    name: statement
    for module in SQL_MODULES
    for name in JOBS
    if isinstance(statement := getattr(module, name.upper(), None), str)
}

# Matches joins without a join key, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\((?:specified|\S+ [AD]E?SC)"
)

SPARK_CONFIG_BY_DATASET = {"awkward": LARGE_DATA_CONFIG, "sample": {}, "empty": {}}


def compare(spark: SparkSession, job: str, folder: str, settings: dict) -> None:
    session = spark.newSession()
    with configured(session, settings):
        result_df = JOBS[job](session, folder)
        assert_matches_sql(result_df, folder, STATEMENTS[job])
        assert not UNSCALABLE_PLAN_PATTERN.findall(explain_plan(result_df))


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (job, dataset): pool.submit(
            compare,
            spark,
            job,
            request.getfixturevalue(dataset),
            SPARK_CONFIG_BY_DATASET[dataset],
        )
        for job, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("tables", SPARK_CONFIG_BY_DATASET)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()


def test_all_reference_queries_return_rows_on_edge_case_dataset(awkward):
    assert [
        job for job, statement in STATEMENTS.items() if not run_sql(awkward, statement)
    ] == []


def test_only_estimates_and_models_lack_reference_sql():
    approximate_jobs = {
        job.__name__
        for topic in ("Estimates", "Models")
        for job in JOBS_BY_TOPIC[topic]
    }
    assert set(JOBS) - set(STATEMENTS) == approximate_jobs
