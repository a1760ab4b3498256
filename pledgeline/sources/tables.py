"""A single interface to the source tables, independent of how they are stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgeline.functions.columns import column
from pledgeline.sources.files import get_modification_time
from pledgeline.sources.schemas import FLEXIBLE_SCHEMA_TABLES, SCHEMAS


class MissingColumnError(ValueError):
    """Raised when a source is missing a column of its declared schema."""


def require_columns(table: str, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` unless ``columns`` includes every declared column of ``table``.

    Spark reads a declared column that is missing from a file as nulls, which would silently produce
    an empty report.
    """
    available = {name.lower() for name in columns}
    missing = [name for name in SCHEMAS[table].names if name not in available]
    if missing:
        raise MissingColumnError(
            f"Table {table} lacks the columns {', '.join(missing)}"
        )


def _build_read_schema(table: str, stored_schema: StructType) -> StructType:
    require_columns(table, stored_schema.names)
    declared_schema = SCHEMAS[table]
    if table not in FLEXIBLE_SCHEMA_TABLES:
        return declared_schema
    fields_by_name = {field.name: field for field in declared_schema}
    return StructType(
        [fields_by_name.get(field.name.lower(), field) for field in stored_schema]
    )


@lru_cache(maxsize=256)
def _get_stored_schema(spark: SparkSession, path: str, last_change: int) -> StructType:
    """Return the Parquet schema, cached by modification time as reading it takes a Spark job."""
    return spark.read.parquet(path).schema


def read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of ``table``."""
    stored_schema = _get_stored_schema(spark, path, get_modification_time(spark, path))
    return spark.read.schema(_build_read_schema(table, stored_schema)).parquet(path)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the declared schema of ``table``."""
    schema = _build_read_schema(table, df.schema)
    return df.select(
        *(column(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


class Tables:
    """Lazily loaded source tables, accessed by name as in ``tables["leads"]``."""

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        folder: str | None = None,
        count_calls: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._folder = folder
        self._count_calls = count_calls
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Load tables from ``<folder>/<name>.parquet``, each a file or a folder of files."""
        tables = cls(
            spark,
            lambda name: read_parquet_table(spark, tables.path(name), name),
            folder,
        )
        return tables

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        """Wrap DataFrames that the caller has already loaded, for example from a catalog."""
        return cls(spark, lambda name: conform_to_schema(frames[name], name))

    def replacing(self, **frames: DataFrame) -> Tables:
        """Return a copy in which ``frames`` override the tables of the same name."""
        overrides = Tables.from_frames(self.spark, **frames)
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in frames else self[name],
            count_calls=None if "calls" in frames else self._count_calls,
        )

    def call_counts(self) -> DataFrame:
        """Return the all-time ``call_count`` per ``lead_pk``, pushed down where supported."""
        if self._count_calls is not None:
            return self._count_calls()
        return (
            self["calls"]
            .groupBy("lead_pk")
            .count()
            .withColumnRenamed("count", "call_count")
        )

    def path(self, name: str) -> str | None:
        """Return the table's Parquet path, or ``None`` if the tables are not backed by a folder."""
        return (
            None
            if self._folder is None
            else f"{self._folder.rstrip('/')}/{name}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]


# The input of every job: the path to a folder of Parquet tables, or a ``Tables`` instance.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve ``source`` to a ``Tables`` instance."""
    return (
        source if isinstance(source, Tables) else Tables.from_folder(spark, str(source))
    )
