"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pledgeline.operators.skew import HOT_KEY_ROWS_SETTING
from pledgeline.sources import files
from pledgeline.sources.schemas import SCHEMAS

# Disable automatic broadcast joins and partition coalescing, lower the hot-key threshold to 12
# rows, and use a session time zone with daylight saving time.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "Europe/Amsterdam",
    HOT_KEY_ROWS_SETTING: 12,
}

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write one Parquet file with the named source table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name])), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all source tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return sort_rows(rows.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted with nulls first."""
    return sorted(map(_to_hashable, rows), key=_sort_key)


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        non_float_keys = [
            _sort_key(item) for item in value if not isinstance(item, float)
        ]
        return True, non_float_keys, [item for item in value if isinstance(item, float)]
    return value is not None, type(value).__name__, value


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order."""
    actual, expected = sort_rows(actual), sort_rows(expected)
    if len(actual) == len(expected) and all(
        all(map(_values_equal, left, right)) for left, right in zip(actual, expected)
    ):
        return
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    raise AssertionError(
        f"{len(actual)} rows for {len(expected)} expected\n"
        f"unexpected: {list(extra)[:3]}\nmissing: {list(missing)[:3]}"
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query against ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        expected_schema = [
            (name, str(data_type)) for name, data_type, *_ in cursor.description
        ]
        expected = cursor.fetchall()
    actual_schema = [
        (name, DUCKDB_TYPES[data_type]) for name, data_type in result_df.dtypes
    ]
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} differs from {expected_schema}"
    assert_same_rows(result_df.collect(), expected)


def explain_plan(rows: DataFrame) -> str:
    """Return the query plan that ``explain("formatted")`` prints."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), "formatted")


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's Spark metrics on exit.

    ``jobs`` is the job count, and ``read``, ``shuffled`` and ``written`` are row counts.
    ``collected`` is the number of bytes tasks returned to the driver, including for broadcasts.
    """
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    store = context.statusStore()
    metrics = Counter()
    first_job_id = scheduler.numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, scheduler.numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # Long-running sessions evict skipped stages immediately. These stages perform no I/O.
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = store.lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["collected"] += stage.resultSize()


def load_database(
    rows: DataFrame, jdbc_url: str, table: str, column_mapping: Mapping[str, str]
) -> None:
    """Load rows into a database embedded in the test JVM, renaming columns by ``column_mapping``.

    Spark writes strings there as CLOBs, which cannot be compared. A view casts the result codes
    to VARCHAR to match their type in a real database.
    """
    renamed_df = rows.withColumnsRenamed(column_mapping)
    renamed_df.write.jdbc(jdbc_url, f"raw_{table}")
    select_exprs = (
        (
            f'CAST("{db_col}" AS VARCHAR(9)) AS "{db_col}"'
            if "result_code" in df_col
            else f'"{db_col}"'
        )
        for df_col, db_col in zip(rows.columns, renamed_df.columns)
    )
    view_ddl = (
        f"CREATE VIEW {table} AS SELECT {', '.join(select_exprs)} FROM raw_{table}"
    )
    connection = rows.sparkSession._jvm.java.sql.DriverManager.getConnection(jdbc_url)
    connection.createStatement().execute(view_ddl)
    connection.close()


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or just after the job's n-th commit across all tables."""
    create_text = files.create_text
    call_counter = count(1)

    def commit_or_crash(*args) -> None:
        should_crash = next(call_counter) == number
        if after or not should_crash:
            create_text(*args)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with patch.object(files, "create_text", commit_or_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
