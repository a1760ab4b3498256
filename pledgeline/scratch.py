"""Materialize intermediate tables on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_WRITE_BUCKETS = 16
_PARTITIONS_PER_NARROW_FILE = 8


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="pledgeline-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temp one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(Path(_get_process_temp_dir().name).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_dir(spark)}/pledgeline-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance to limit files per output partition, while splitting large ones across tasks."""
    if not partition_by:
        return df
    salted = df.withColumn("_lane", F.spark_partition_id() % _WRITE_BUCKETS)
    return salted.hint("rebalance", *partition_by, "_lane").drop("_lane")


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``df`` once, write it as Parquet and read it back.

    This truncates the lineage, freezes any values that depend on partitioning, and gives the
    optimizer accurate size statistics and column pruning for downstream queries.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    repartition_for_write(df, partition_by).write.partitionBy(*partition_by).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


def materialize_narrow(df: DataFrame, prefix: str) -> DataFrame:
    """Coalesce and materialize a DataFrame with a few numeric columns, such as keys or edges.

    Shuffle partitions are sized for the wide source rows, so narrow rows would produce many small
    files. The coalesce target is at least the default parallelism, to keep all cores busy.
    """
    spark = df.sparkSession
    num_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_NARROW_FILE
    )
    return materialize(
        df.coalesce(max(num_files, spark.sparkContext.defaultParallelism)), prefix
    )
