"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place loses the old table if the job fails midway, and is not possible while
the job reads that folder. Instead, each write goes to its own folder, and a small commit file then
lists the folders that make up the table::

    <table>/data/write=v00000001-<random>/[<partition>=<value>/...]*.parquet
    <table>/commits/00000001.json
    <table>/runs/<run id hash>/00000001

Readers see only committed folders. Each commit stores its run id, so the commit log also records
which runs have completed. Reading the table or looking up a run takes at most two commit files,
regardless of the log's length. Nothing is ever deleted, so earlier versions remain readable.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgeline.functions.columns import column
from pledgeline.scratch import repartition_for_write
from pledgeline.sources import files
from pledgeline.sources.literals import create_literal_table


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this one had opened it."""


@dataclass(frozen=True)
class StagedWrite:
    """Data files that have been written but not necessarily committed.

    ``notes`` lists audit columns that describe the write itself, such as each row's merge action.
    They are stored in the files but are not part of the table schema.
    """

    folders: list[str]
    schema: dict
    partition_by: list[str]
    notes: list[str]


@dataclass(frozen=True)
class Commit:
    """The commit log entry for a completed run, including the table's resulting ``folders``.

    ``write`` is ``None`` for a no-op run; ``written_at`` is the latest version that has a write.
    """

    run_id: str
    version: int = 0
    write: StagedWrite | None = None
    written_at: int = 0
    folders: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    facts: dict = field(default_factory=dict)


def parse_partition_value(folder: str, level: int = 0) -> str:
    """Parse the value of a partition column, by default the first, from a data folder path."""
    return folder.split("/")[level + 1].partition("=")[2]


class VersionedTable:
    """A snapshot of a Parquet table as of when it was opened, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._data = f"{self.path}/data"
        self._commits = f"{self.path}/commits"
        self._latest = self._load(self._count_commits())

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._latest.version

    @property
    def history(self) -> list[Commit]:
        """All commits in order. This reads every commit file."""
        return [self._at(version) for version in range(1, self.version + 1)]

    def _count_commits(self) -> int:
        """Count commits by binary search instead of listing them, as versions are contiguous."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, f"{self._commits}/{version:08d}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 16
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _load(self, version: int) -> Commit:
        if version == 0:
            return Commit("no run yet")
        entry = json.loads(
            files.read_text(self.spark, f"{self._commits}/{version:08d}.json")
        )
        return Commit(
            **{**entry, "write": entry["write"] and StagedWrite(**entry["write"])}
        )

    def _at(self, version: int | None) -> Commit:
        return self._latest if version in (None, self.version) else self._load(version)

    def _attempts(self, run_id: str) -> str:
        """Return the folder where a run writes a marker file before each commit attempt."""
        return f"{self.path}/runs/{hashlib.sha256(run_id.encode()).hexdigest()}"

    def find(self, run_id: str) -> Commit | None:
        """Return the latest commit for a run, or ``None`` if the run has not committed."""
        attempted_versions = map(
            int, reversed(files.list_names(self.spark, self._attempts(run_id)))
        )
        commits = (
            self._at(version)
            for version in attempted_versions
            if version <= self.version
        )
        return next((commit for commit in commits if commit.run_id == run_id), None)

    def last_change(self, version: int | None = None) -> Commit:
        """Return the latest commit with a write as of ``version``, or an empty commit if none."""
        return self._at(self._at(version).written_at)

    def last_write(self, version: int | None = None) -> StagedWrite | None:
        """Return the latest write as of ``version``, or ``None`` if nothing has been written."""
        return self.last_change(version).write

    def folders(self, version: int | None = None) -> list[str]:
        """Return the folders that make up the table at ``version``, by default the latest."""
        return self._at(version).folders

    def paths(self) -> list[str]:
        """Return the full paths of the current data folders, for external readers."""
        return [f"{self._data}/{folder}" for folder in self.folders()]

    def retired_paths(self) -> list[str]:
        """Return the paths referenced only by earlier versions, for use by a retention policy."""
        return [
            f"{self._data}/{folder}"
            for commit in self.history
            for folder in commit.retired
        ]

    def read(
        self, partitions: Collection | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, optionally at ``version`` or pruned on its first partition column."""
        commit = self.last_change(version)
        if (write := commit.write) is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return self._scan(
            write, _filter_partition_folders(commit.folders, partitions)
        ).drop(*write.notes)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read a subset of the table's current folders."""
        write = self.last_write()
        return self._scan(write, folders).drop(*write.notes)

    def read_write(self, write: StagedWrite) -> DataFrame:
        """Read the rows of a single write, including its audit columns."""
        return self._scan(write, write.folders)

    def read_untouched(self, commit: Commit) -> DataFrame:
        """Read the folders that ``commit`` did not rewrite. The commit must have a write."""
        folders = set(commit.folders) - set(commit.write.folders)
        return self._scan(commit.write, sorted(folders)).drop(*commit.write.notes)

    def _scan(self, write: StagedWrite, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(write.schema)
        if not folders:
            return create_literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{folder}" for folder in folders))
        return df.select(*map(column, schema.names))

    def stage(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Sequence[str] = (),
        rows_per_file: int | None = None,
    ) -> StagedWrite:
        """Write ``df`` to a new folder that is not visible to readers until committed."""
        root = f"write=v{self.version + 1:08d}-{uuid.uuid4().hex}"
        writer = repartition_for_write(df, partition_by).write.partitionBy(
            *partition_by
        )
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{self._data}/{root}")
        folders = [root]
        for _ in partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in files.list_names(self.spark, f"{self._data}/{parent}")
            ]
        return StagedWrite(
            folders, df.schema.jsonValue(), list(partition_by), list(notes)
        )

    def append(
        self, run_id: str, write: StagedWrite | None, metadata: Mapping | None = None
    ) -> Commit:
        """Commit a staged write as an append to the existing data."""
        return self.commit(run_id, write, [], metadata)

    def replace(
        self,
        run_id: str,
        write: StagedWrite,
        metadata: Mapping | None = None,
        partitions: Collection | None = None,
    ) -> Commit:
        """Commit a staged write as an overwrite of the whole table or the given partitions."""
        return self.commit(
            run_id,
            write,
            _filter_partition_folders(self.folders(), partitions),
            metadata,
        )

    def commit(
        self,
        run_id: str,
        write: StagedWrite | None,
        retired: Sequence[str],
        metadata: Mapping | None = None,
    ) -> Commit:
        """Commit a staged write, replacing the ``retired`` folders."""
        version = self.version + 1
        folders = (
            set(self.folders())
            .difference(retired)
            .union(write.folders if write else ())
        )
        written_at = version if write else self._latest.written_at
        commit = Commit(
            run_id,
            version,
            write,
            written_at,
            sorted(folders),
            list(retired),
            dict(metadata or {}),
        )
        name = f"{version:08d}"
        entry = json.dumps(asdict(commit))
        files.touch(self.spark, f"{self._attempts(run_id)}/{name}")
        try:
            files.create_text(self.spark, self._commits, f"{name}.json", entry)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} changed during run {run_id}"
            ) from exc
        self._latest = commit
        return commit


def _filter_partition_folders(
    folders: list[str], partitions: Collection | None
) -> list[str]:
    if partitions is None:
        return folders
    partition_values = {str(value) for value in partitions}
    return [
        folder
        for folder in folders
        if parse_partition_value(folder) in partition_values
    ]


def publish(
    df: DataFrame, path: str, run_id: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df`` and return the stored table."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(run_id, table.stage(df, partition_by))
    return table.read()
