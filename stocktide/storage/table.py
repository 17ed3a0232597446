"""Versioned Parquet tables with atomic commits.

Plain Parquet has no atomic overwrite, so Spark writes each load to a new folder. A single journal
entry then records the added and removed folders along with the progress of each input. Readers
never see a partial commit, and a rerun can detect which batches were already applied. Spark
handles file listing, splitting and data skipping within the folders.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stocktide.session import (
    FILE_LISTING_SETTINGS,
    TIMESTAMP_STATISTICS_SETTINGS,
    with_defaults,
)
from stocktide.storage.files import FileSystem
from stocktide.storage.journal import Journal, WriteConflict
from stocktide.storage.views import refresh_views

Progress = Mapping[str, int]
"""The last applied batch ID for each named input, such as a stream."""

# Journal entries at this interval list all folders, which bounds log replay for readers.
_FULL_ENTRY_INTERVAL = 100
# Spark's folder name placeholder for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A table snapshot, with folders ordered oldest first. Version 0 is the empty table."""

    number: int = 0
    folders: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)

    def covers(self, progress: Progress | None) -> bool:
        """Return whether this version already includes the change identified by ``progress``."""
        return bool(progress) and all(
            name in self.progress and self.progress[name] >= batch_id
            for name, batch_id in progress.items()
        )

    def changed(
        self, add: Iterable[str], drop: Iterable[str], progress: Progress
    ) -> Version:
        """Return the next version, with the folder changes and progress applied."""
        dropped = set(drop)
        folders = dict.fromkeys([*(f for f in self.folders if f not in dropped), *add])
        return Version(self.number + 1, tuple(folders), {**self.progress, **progress})


class Table:
    """A table with a declared schema, stored under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.ddl = schema
        self.schema = StructType.fromDDL(schema)
        self.partition_by = tuple(partition_by)
        self._journal = Journal(spark, f"{root}/_versions")
        self._last_seen = Version()

    def version(self, number: int) -> Version:
        """Reconstruct the given table version by replaying the journal."""
        snapshot = self._last_seen
        before_full_entry = max(number - number % _FULL_ENTRY_INTERVAL - 1, 0)
        if not before_full_entry < snapshot.number <= number:
            snapshot = Version(before_full_entry)
        while snapshot.number < number:
            snapshot = snapshot.changed(**self._journal.entry(snapshot.number + 1))
        return snapshot

    def current(self) -> Version:
        """Return the latest version, including commits from other writers."""
        self._last_seen = latest = self.version(self._journal.last_number())
        return latest

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._journal.last_number() > 0

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. Later commits don't affect the result."""
        return self.read_folders((version or self.current()).folders)

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders using the table's schema."""
        if not folders:
            null_exprs = [_build_cast_expr("null", column) for column in self.schema]
            return self.spark.range(1).selectExpr(*null_exprs).filter("false")
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", self.root)
        with with_defaults(self.spark, FILE_LISTING_SETTINGS):
            return reader.parquet(*folders).select(*self.schema.names)

    def write(self, df: DataFrame, split_by: str | None = None) -> list[str]:
        """Stage rows in a new folder per partition. Readers don't see them until ``publish``.

        An unpartitioned table gets one folder, or one per value of the extra column
        ``split_by``, so that later updates can avoid rewriting most of them.
        """
        load_path = f"{self.root}/load=w{uuid4().hex}"
        partition_cols = self.partition_by
        columns = [_cast_to_declared_type(column) for column in self.schema]
        if split_by:
            partition_cols = (split_by,)
            columns = [*columns, split_by]
        with with_defaults(df.sparkSession, TIMESTAMP_STATISTICS_SETTINGS):
            df.selectExpr(*columns).write.partitionBy(*partition_cols).parquet(
                load_path
            )
        return FileSystem(self.spark, load_path).partition_folders(
            load_path, len(partition_cols)
        )

    def publish(
        self,
        base: Version,
        add: Collection[str] = (),
        drop: Collection[str] = (),
        progress: Progress | None = None,
    ) -> Version:
        """Commit a version on top of ``base``, removing the ``drop`` folders and adding ``add``.

        Raises ``WriteConflict`` if ``base`` is no longer the current version.
        """
        version = base.changed(add, drop, progress or {})
        entry_folders = (
            add if version.number % _FULL_ENTRY_INTERVAL else version.folders
        )
        entry = {
            "add": list(entry_folders),
            "drop": list(drop),
            "progress": version.progress,
        }
        self._journal.add(version.number, entry)
        self._last_seen = version
        refresh_views(self.spark, self.root)
        return version

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows, unless ``progress`` has already been committed."""
        base = self.current()
        if not base.covers(progress):
            self.publish(base, self.write(df), progress=progress)

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Replace all rows, unless ``progress`` has already been committed."""
        base = self.current()
        if not base.covers(progress):
            self.publish(base, self.write(df), base.folders, progress)

    def point_to(self, folders: Collection[str]) -> Version:
        """Point the table at existing folders for a zero-copy clone or rollback.

        A partitioned table can only reference its own folders.
        """
        base = self.current()
        return self.publish(base, folders, base.folders)

    def swap(
        self, old_folders: Collection[str], new_folders: Collection[str]
    ) -> Version:
        """Replace folders with rewrites of the same data, preserving concurrent appends."""
        latest = self.current()
        if not set(old_folders) <= set(latest.folders):
            raise WriteConflict(
                f"rows of {self.root} were changed while it was being rewritten"
            )
        return self.publish(latest, add=new_folders, drop=old_folders)

    def partition_of(self, folder: str) -> tuple[str, ...]:
        """Return a folder's partition as one ``column=value`` string per partition column."""
        segments = folder.split("/")
        return tuple(map(unquote, segments[len(segments) - len(self.partition_by) :]))

    def folders_in(
        self, version: Version, partitions: Iterable[Sequence[str | None]]
    ) -> list[str]:
        """Return a version's folders in the given partitions, each specified as string values."""
        target_partitions = {
            tuple(
                f"{name}={value or _NULL_PARTITION_VALUE}"
                for name, value in zip(self.partition_by, values)
            )
            for values in partitions
        }
        return [
            folder
            for folder in version.folders
            if self.partition_of(folder) in target_partitions
        ]

    def folders_with(self, version: Version, condition: Column) -> list[str]:
        """Return a version's folders that contain at least one row matching ``condition``."""
        if not version.folders:
            return []
        files = (
            self.read(version)
            .filter(condition)
            .selectExpr("_metadata.file_path as file")
        )
        file_per_folder = files.groupBy(F.regexp_replace("file", "[^/]+$", "")).agg(
            F.min("file")
        )
        paths = [
            unquote(uri).replace(":///", ":/", 1)
            for _, uri in file_per_folder.collect()
        ]
        path_prefixes = {
            path.rsplit("/", depth)[0]
            for path in paths
            for depth in range(path.count("/"))
        }
        return [folder for folder in version.folders if folder in path_prefixes]


def _build_cast_expr(expression: str, column: StructField) -> str:
    return f"cast({expression} as {column.dataType.simpleString()}) as `{column.name}`"


def _cast_to_declared_type(column: StructField) -> str:
    value = f"`{column.name}`"
    if not column.nullable:
        value = f"coalesce({value}, raise_error('{column.name} must not be null'))"
    return _build_cast_expr(value, column)
