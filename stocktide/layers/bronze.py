"""Bronze layer: raw records as received, with ingestion time and source metadata.

The layer is append-only and partitioned by ingestion date, so late-arriving files land in today's
partition and history is never rewritten. The silver layer handles deduplication and event dates.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import timestamp_literal, utc_date
from stocktide.operators.layout import compact_small_folders
from stocktide.operators.merge import unseen_rows
from stocktide.operators.micro_batches import run_batches
from stocktide.schemas import BUSINESS_TEXT
from stocktide.session import with_defaults
from stocktide.sources.landing import SOURCE_SYSTEMS, LandingZone, file_format
from stocktide.storage.store import Store
from stocktide.storage.table import Progress

log = logging.getLogger(__name__)

_BRONZE_SCHEMA = f"""
    {BUSINESS_TEXT}, corrupt_record string, source_system string, source_file string,
    batch_id string, ingestion_timestamp timestamp, ingestion_date date,
    year int, month int, day int
"""
_PARTITION_COLUMNS = ("year", "month", "day")


class BronzeLayer:
    """Manages one table per source system and a registry of ingested files."""

    def __init__(self, store: Store) -> None:
        self._store = store.section("bronze")
        self.tables = {
            system: self._store.table(system, _BRONZE_SCHEMA, _PARTITION_COLUMNS)
            for system in SOURCE_SYSTEMS
        }
        self.register = self._store.table(
            "files", "file_name string, source_system string"
        )

    def read(self, systems: Iterable[str] = tuple(SOURCE_SYSTEMS)) -> DataFrame:
        """Read the stored records. Filters on ``ingestion_date`` use partition pruning."""
        return _with_ingestion_date(self.tables[system].read() for system in systems)

    def position(self) -> Progress:
        """Return the current table version per source system, for use with ``added_between``."""
        return {system: table.current().number for system, table in self.tables.items()}

    def added_between(self, start: Progress, end: Progress) -> DataFrame:
        """Read the records appended between the ``start`` and ``end`` table versions."""

        def read_appended(system: str) -> DataFrame:
            table = self.tables[system]
            start_version = table.version(start.get(system, 0))
            end_version = table.version(end[system])
            return table.read_folders(
                set(end_version.folders).difference(start_version.folders)
            )

        return _with_ingestion_date(map(read_appended, self.tables))

    def ingest(
        self,
        landing: LandingZone,
        source_system: str,
        ingested_at: Column | None = None,
    ) -> None:
        """Run ``ingest_new`` for one source system. Raises ``ValueError`` if it is unknown."""
        file_format(source_system)
        self.ingest_new(landing, ingested_at, [source_system])

    def ingest_new(
        self,
        landing: LandingZone,
        ingested_at: Column | None = None,
        systems: Sequence[str] = tuple(SOURCE_SYSTEMS),
        max_batches: int | None = None,
    ) -> None:
        """Incrementally ingest new files. ``ingested_at`` defaults to the current time.

        If a read or write fails, no records from that system's batch become visible and the
        exception propagates to the caller.
        """
        incoming_files = landing.arrivals().filter(
            F.col("source_system").isin(*systems)
        )
        if not incoming_files.isStreaming:
            self._take(landing, incoming_files, ingested_at)
            return
        checkpoint = self._store.path(f"checkpoints/{'-'.join(sorted(systems))}")

        def process_batch(batch: DataFrame, _: Progress) -> None:
            self._take(landing, batch, ingested_at)

        with with_defaults(self._store.spark, landing.read_defaults()):
            run_batches(incoming_files, process_batch, checkpoint, max_batches)

    def file_audit(self) -> DataFrame:
        """Count the stored records and distinct batches for each registered file."""
        counts_by_file = (
            self.read()
            .groupBy(F.col("source_file").alias("file_name"), "source_system")
            .agg(
                F.count("*").alias("stored_records"),
                F.count_distinct("batch_id").alias("batches"),
            )
        )
        return (
            self.register.read()
            .join(counts_by_file, ["file_name", "source_system"], "left")
            .fillna(0)
        )

    def _take(
        self,
        landing: LandingZone,
        incoming_files: DataFrame,
        ingested_at: Column | None,
    ) -> None:
        self._complete_register()
        with unseen_rows(
            self.register, incoming_files, self.register.schema.names
        ) as new_files:
            files, systems = _deduplicate_files(new_files)
            filtered_landing = landing.only(files)
            for system in systems:
                self._append(filtered_landing, system, ingested_at)
            if systems:
                versions = {
                    system: self.tables[system].current().number for system in systems
                }
                self.register.append(files, versions)
                compact_small_folders(
                    self.register, lambda df: df.sortWithinPartitions("file_name")
                )

    def _complete_register(self) -> None:
        """Register the files from a run that was interrupted after writing their records."""
        registered_versions = self.register.current().progress
        current_versions = self.position()
        if any(
            current_versions[system] > registered_versions.get(system, 0)
            for system in current_versions
        ):
            records = self.added_between(registered_versions, current_versions)
            files = records.selectExpr(
                "source_file as file_name", "source_system"
            ).distinct()
            self.register.append(files, current_versions)

    def _append(
        self, landing: LandingZone, source_system: str, ingested_at: Column | None
    ) -> None:
        batch_id = str(uuid4())
        if ingested_at is None:
            ingested_at = timestamp_literal(datetime.now(timezone.utc))
        try:
            records = _add_ingestion_metadata(
                landing.records(source_system), source_system, batch_id, ingested_at
            )
            self.tables[source_system].append(records)
        except Exception:
            log.error("batch %s of %s was not ingested", batch_id, source_system)
            raise
        log.info("ingested batch %s of %s", batch_id, source_system)


def _deduplicate_files(files: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return distinct files and their systems, shuffling contents only if a name is duplicated."""
    has_duplicates = F.count("*") > F.count_distinct("file_name")
    has_duplicates_by_system = dict(
        files.groupBy("source_system").agg(has_duplicates).collect()
    )
    if any(has_duplicates_by_system.values()):
        files = files.dropDuplicates(["source_system", "file_name"])
    return files, sorted(has_duplicates_by_system)


def _add_ingestion_metadata(
    records: DataFrame, source_system: str, batch_id: str, ingested_at: Column
) -> DataFrame:
    ingestion_date = utc_date(ingested_at)
    return records.withColumns(
        {
            "source_system": F.lit(source_system),
            "source_file": F.col("file_name"),
            "batch_id": F.lit(batch_id),
            "ingestion_timestamp": ingested_at,
            "ingestion_date": ingestion_date,
            **{
                part: F.date_part(F.lit(part), ingestion_date)
                for part in _PARTITION_COLUMNS
            },
        }
    )


def _with_ingestion_date(sources: Iterable[DataFrame]) -> DataFrame:
    # Derive the date from the partition columns so that filters on it can prune partitions.
    records = reduce(DataFrame.unionByName, sources)
    return records.withColumn("ingestion_date", F.make_date(*_PARTITION_COLUMNS)).drop(
        *_PARTITION_COLUMNS
    )
