"""Versioned Parquet target tables, updated with the write-audit-publish pattern.

Parquet files are immutable, and overwriting a directory while reading it destroys the data. A job
therefore stages the changed date partitions in a new directory, audits them, and then publishes a
small JSON manifest listing the table's current directories. A failure before publishing leaves the
old version, a failure after it leaves the new one, and unchanged partitions are never copied::

    TABLE/data/<write id>/event_date=2024-01-24/part-....parquet
    TABLE/versions/0000000002.json
    TABLE/runs/<job>-<run id>.json

A table supports one writer at a time. Nothing is ever deleted; see ``unused_folders``.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Container, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StringType, StructField, StructType

from daybook.layouts import EVENT_SCHEMA, SESSION_SCHEMA
from daybook.sources import files
from daybook.sources.parquet import read_parquet
from daybook.sources.workspace import Run

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_DAY_FOLDERS = 8

# A date partition filter. A None element selects rows with a null timestamp; passing None as the
# filter selects all partitions.
Days = Container[date | None] | None


@dataclass(frozen=True)
class DatePartitioning:
    """Partitioning by the date of ``time_column``, into directories named ``day_column=DATE``."""

    day_column: str
    time_column: str


SESSION_PARTITIONING = DatePartitioning("session_date", "primeira_mensagem_do_cliente")
EVENT_PARTITIONING = DatePartitioning("event_date", "data_hora")


@dataclass(frozen=True)
class _Version:
    """A version manifest: the data directories, the run that committed it and that run's counts."""

    number: int = 0
    untouched: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    run: str | None = None
    counts: dict[str, int] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return self.untouched + self.written


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table that jobs can update.

    Until the first commit, reads return the Parquet data at ``initial``, if given. That data is
    never modified: the first commit migrates all of it into the table's own directories.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dating: DatePartitioning | None = None
    initial: str | None = None

    def read(self, tag: str | None = None, days: Days = None) -> DataFrame:
        """Read the current version. ``days`` prunes partitions, but other dates may still appear.

        Jobs write a string column, such as ``action`` or ``origin``, that records what they did to
        each row. Pass its name as ``tag`` to include its values from the latest commit; it is null
        for rows that the commit didn't write.
        """
        if tag is None:
            return read_parquet(self.spark, self.schema, *self.folders(days))
        version = self._current()
        unchanged_paths = self._paths(version, self._on_days(version.untouched, days))
        written_paths = map(self._locate, self._on_days(version.written, days))
        tagged_schema = StructType([*self.schema, StructField(tag, StringType())])
        return read_parquet(self.spark, tagged_schema, *written_paths).unionByName(
            read_parquet(self.spark, self.schema, *unchanged_paths),
            allowMissingColumns=True,
        )

    def n_changes(self) -> int:
        return files.find_last_file_number(self.spark, f"{self.path}/versions")

    def counts_of(self, job: str, run: Run) -> dict[str, int] | None:
        """Return the counts the run published in any version, or None if it hasn't published."""
        version = self._current()
        run_name = f"{job}-{run.run_id}"
        if version.run == run_name:
            return version.counts
        run_file = self._record_of(run_name)
        return (
            files.read_json(self.spark, run_file)
            if files.exists(self.spark, run_file)
            else None
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], days: Days = None
    ) -> StagedChange:
        """Stage a rewrite that replaces the rows in ``days`` with the output of ``transform``.

        Output rows for other dates are appended to their partitions. ``transform`` must pass
        unrelated rows through: the first commit rewrites the whole table, and partitions
        fragmented by many appends are also included for compaction.
        """
        self._check_folder()
        version = self._current()
        input_dirs = sorted(
            {*self._on_days(version.folders, days), *self._crowded(version.folders)}
        )
        replaced_df = read_parquet(
            self.spark, self.schema, *self._paths(version, input_dirs)
        )
        df = transform(replaced_df)
        self._check_columns(df)
        unchanged_dirs = sorted(set(version.folders) - set(input_dirs))
        return StagedChange(
            self, version, unchanged_dirs, self._write(df), df.schema, replaced_df
        )

    def replace(self, df: DataFrame) -> StagedChange:
        """Stage a full overwrite of the table with ``df``."""
        return self.rewrite(lambda _: df)

    def append(self, df: DataFrame) -> StagedChange:
        """Stage an append of ``df``, matching columns by name."""
        return self.rewrite(lambda existing_df: existing_df.unionByName(df), days=())

    def days_of(self, df: DataFrame) -> Days:
        """Return the partition dates to read or rewrite to cover the rows in ``df``.

        Collects only distinct dates. Returns None (all partitions) without collecting if the table
        is unpartitioned or has no commits yet.
        """
        if self.dating is None or self.n_changes() == 0:
            return None
        days_df = df.select(to_date(self.dating.time_column)).distinct()
        return {row[0] for row in days_df.collect()}

    def folders(self, days: Days = None) -> list[str]:
        """Return the current version's Parquet directories, which any engine can read."""
        version = self._current()
        return self._paths(version, self._on_days(version.folders, days))

    def unused_folders(self) -> list[str]:
        """Return data directories not in the current version, for a retention job to delete."""
        active_dirs = set(self._current().folders)
        write_ids = files.list_names(self.spark, f"{self.path}/data")
        all_dirs = [
            folder for write_id in write_ids for folder in self._folders_of(write_id)
        ]
        return [
            self._locate(folder) for folder in all_dirs if folder not in active_dirs
        ]

    def _current(self) -> _Version:
        number = self.n_changes()
        return _Version(
            **files.read_json(self.spark, self._version_file(number)) if number else {}
        )

    def _version_file(self, number: int) -> str:
        return files.numbered_path(f"{self.path}/versions", number)

    def _record_of(self, run_name: str) -> str:
        return f"{self.path}/runs/{run_name}.json"

    def _locate(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _paths(self, version: _Version, folders: list[str]) -> list[str]:
        if version.number == 0 and self.initial:
            return [self.initial]
        return [self._locate(folder) for folder in folders]

    def _on_days(self, folders: list[str], days: Days) -> list[str]:
        if days is None or (days and self.dating is None):
            return folders
        return [
            folder
            for folder in folders
            if self.dating and _parse_partition_date(folder) in days
        ]

    def _crowded(self, folders: list[str]) -> list[str]:
        counts = Counter(map(_parse_partition_date, folders)) if self.dating else {}
        return self._on_days(
            folders, {day for day, n in counts.items() if n >= _MAX_DAY_FOLDERS}
        )

    def _check_folder(self) -> None:
        if set(files.list_names(self.spark, self.path)) - {"data", "versions", "runs"}:
            raise ValueError(
                f"{self.path} holds other data; start a new table from it instead"
            )

    def _check_columns(self, df: DataFrame) -> None:
        dtypes = {col.name: col.dataType for col in df.schema}
        mismatched = [
            col.name for col in self.schema if dtypes.get(col.name) != col.dataType
        ]
        if mismatched:
            raise ValueError(
                f"Rows for {self.path} lack columns or have other types: {mismatched}"
            )

    def _write(self, df: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        if self.dating is None:
            df.write.parquet(self._locate(write_id))
        else:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            day = self.dating.day_column
            dated_df = df.withColumn(day, to_date(self.dating.time_column))
            dated_df.hint("rebalance", day).write.partitionBy(day).parquet(
                self._locate(write_id)
            )
        return self._folders_of(write_id)

    def _folders_of(self, write_id: str) -> list[str]:
        if self.dating is None:
            return [write_id]
        return [
            f"{write_id}/{day}"
            for day in files.list_names(self.spark, self._locate(write_id))
        ]


def _parse_partition_date(folder: str) -> date | None:
    day = folder.rpartition("=")[2]
    return None if day == _NULL_PARTITION else date.fromisoformat(day)


@dataclass(frozen=True)
class StagedChange:
    """A write that isn't visible to readers yet. ``replaced`` holds the rows it supersedes."""

    table: StoredTable
    base: _Version
    untouched: list[str]
    written: list[str]
    schema: StructType
    replaced: DataFrame

    @cached_property
    def rows(self) -> DataFrame:
        """The staged rows, read back with all their columns."""
        return read_parquet(
            self.table.spark, self.schema, *map(self.table._locate, self.written)
        )

    def count_by(self, tag: str) -> dict[str, int]:
        """Count the staged rows for each value of the ``tag`` column."""
        return dict(self.rows.groupBy(tag).count().collect())

    def publish(
        self, job: str, run: Run, counts: Mapping[str, int] | None = None
    ) -> None:
        """Commit the change, recording the run in the manifest so that a restart can skip it.

        The previous run's record is first saved to its own file, so a failure can never leave a
        committed run unrecorded.
        """
        table, base = self.table, self.base
        if base.run and not files.exists(table.spark, table._record_of(base.run)):
            files.create_json(table.spark, table._record_of(base.run), base.counts)
        name = f"{job}-{run.run_id}"
        version = _Version(
            base.number + 1, self.untouched, self.written, name, dict(counts or {})
        )
        files.create_json(
            table.spark, table._version_file(version.number), asdict(version)
        )


def sessions_table(
    spark: SparkSession, path: str, initial: str | None = None
) -> StoredTable:
    """Return the sessions target table, partitioned by start date."""
    return StoredTable(spark, path, SESSION_SCHEMA, SESSION_PARTITIONING, initial)


def staging_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the sessions staging table, which every load fully overwrites."""
    return StoredTable(spark, path, SESSION_SCHEMA)


def events_table(
    spark: SparkSession, path: str, initial: str | None = None
) -> StoredTable:
    """Return the person-events target table, partitioned by event date."""
    return StoredTable(spark, path, EVENT_SCHEMA, EVENT_PARTITIONING, initial)
