"""Test source tables, scratch storage and atomic publishing."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pledgeline import scratch
from pledgeline.sinks.versioned import ConcurrentWriteError, VersionedTable, publish
from pledgeline.sources import files
from pledgeline.sources.schemas import SCHEMAS
from pledgeline.sources.tables import MissingColumnError, Tables
from tests.support import frame, stopping_at_commit, tuples, write_tables


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Return a minimal SparkSession stub for resolving the checkpoint directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1), "test").inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in file


def test_checkpoint_dir_is_required_outside_local_mode():
    configured_session = make_stub_session(
        "yarn", {scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    assert scratch.get_checkpoint_dir(make_stub_session("local[2]", {})).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(make_stub_session("yarn", {}))


def test_dropped_source_column_raises_on_next_read(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    assert Tables.from_folder(spark, data_dir)["agents"].schema == SCHEMAS["agents"]
    file = tmp_path / "agents.parquet"
    pq.write_table(pq.read_table(file).drop_columns("infix"), file)
    with pytest.raises(MissingColumnError, match="agents lacks the columns infix"):
        Tables.from_folder(spark, data_dir)["agents"]


def test_dataframes_are_conformed_to_declared_schema(spark):
    df = frame(spark, "extra int, NAME string, id int", [(0, "North", 1)])
    branches_df = Tables.from_frames(spark, branches=df)["branches"]
    assert (branches_df.dtypes, tuples(branches_df)) == (
        [("id", "bigint"), ("name", "string")],
        [(1, "North")],
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(2), tmp_path, "first")
    failing_col = F.when(F.col("id") == 7, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException, match="disk full"):
        publish(spark.range(8).select(failing_col.alias("id")), tmp_path, "second")
    table = VersionedTable(spark, tmp_path)
    table.stage(spark.range(5))
    assert tuples(table.read()) == [(0,), (1,)]
    assert [commit.run_id for commit in table.history] == ["first"]


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    slow_writer = VersionedTable(spark, tmp_path)
    fast_writer = VersionedTable(spark, tmp_path)
    staged = slow_writer.stage(spark.range(5))
    fast_writer.replace("fast", fast_writer.stage(spark.range(1)))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.replace("slow", staged)
    assert tuples(VersionedTable(spark, tmp_path).read()) == [(0,)]


def test_overwrite_replaces_or_clears_partitions_and_keeps_old_versions_readable(
    spark, tmp_path
):
    schema = "part string, n int"
    initial_rows = [("01", 1), ("02", 2), ("03", 3)]
    table = VersionedTable(spark, tmp_path / "with space")
    table.replace("all", table.stage(frame(spark, schema, initial_rows), ["part"]))
    staged = table.stage(frame(spark, schema, [("02", 9)]), ["part"])
    table.replace("some", staged, partitions=["02", "03"])
    assert tuples(table.read()) == [("01", 1), ("02", 9)]
    assert tuples(table.read(["03"])) == []
    assert tuples(table.read(version=1)) == initial_rows
    assert [Path(path).name for path in table.retired_paths()] == ["part=02", "part=03"]
    assert all(Path(path).is_dir() for path in table.paths() + table.retired_paths())


def test_table_open_and_run_lookup_do_not_scan_commit_log(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace("first", table.stage(spark.range(2)))
    table.append("idle", None)
    empty_commit = json.loads((tmp_path / "commits/00000002.json").read_text())
    for version in range(3, 2_001):
        entry = json.dumps(empty_commit | {"version": version})
        (tmp_path / f"commits/{version:08d}.json").write_text(entry)

    with (
        patch.object(files, "read_text", wraps=files.read_text) as read_text_spy,
        patch.object(files, "exists", wraps=files.exists) as exists_spy,
    ):
        reopened = VersionedTable(spark, tmp_path)
        assert (reopened.version, tuples(reopened.read())) == (2_000, [(0,), (1,)])
        assert (reopened.find("first").version, reopened.find("unknown")) == (1, None)
    assert read_text_spy.call_count == 3
    assert exists_spy.call_count < 20


def test_run_interrupted_before_commit_is_not_treated_as_committed(spark, tmp_path):
    with stopping_at_commit(1):
        publish(spark.range(1), tmp_path, "stopped")
    assert VersionedTable(spark, tmp_path).find("stopped") is None
    publish(spark.range(2), tmp_path, "another")
    assert VersionedTable(spark, tmp_path).find("stopped") is None
