"""Streaming sources that read files from a landing folder or replay a stored table."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgeline.sinks.versioned import VersionedTable
from pledgeline.sources.schemas import SCHEMAS
from pledgeline.sources.tables import Tables, require_columns

REPLAY_BATCHES = 3
FILES_PER_BATCH = 1_000
# By default Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def _read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int
) -> DataFrame:
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(str(folder))


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of ``table``.

    If the folder already contains files, they are checked for missing columns first.
    """
    try:
        require_columns(table, spark.read.parquet(str(folder)).columns)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return _read_file_stream(spark, folder, SCHEMAS[table], files_per_batch)


def _replay_folder(df: DataFrame, folder: str) -> DataFrame:
    max_files = min(max(len(df.inputFiles()) // REPLAY_BATCHES, 1), FILES_PER_BATCH)
    return _read_file_stream(df.sparkSession, folder, df.schema, max_files)


def replay_rows(df: DataFrame, path: str) -> DataFrame:
    """Replay ``df`` as a stream of several micro-batches by staging it as files at ``path``.

    The files are written only once, so a restarted job sees the same batches.
    """
    staging_table = VersionedTable(df.sparkSession, path)
    if staging_table.last_write() is None:
        rows_per_file = math.ceil(df.count() / REPLAY_BATCHES)
        staging_table.append(
            "cut into files", staging_table.stage(df, rows_per_file=rows_per_file)
        )
    return _replay_folder(staging_table.read(), *staging_table.paths())


def replay_table(tables: Tables, name: str, path: str) -> DataFrame:
    """Replay an entire source table as a stream of several micro-batches.

    A batch consists of whole files. A table with enough files is streamed in place; otherwise it
    is first split into files at ``path``.
    """
    df, folder = tables[name], tables.path(name)
    if folder is not None and len(df.inputFiles()) >= REPLAY_BATCHES:
        return _replay_folder(df, folder)
    return replay_rows(df, path)
