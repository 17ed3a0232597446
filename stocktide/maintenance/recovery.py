"""Disaster recovery: verified snapshots in a standby region, and reader failover to them.

Tables are replicated in *slices*, partitioned by row write time. Replication is incremental: a
snapshot reuses each slice of the previous one whose row count and checksum are unchanged, so a
late-arriving row recopies at most its month. The standby region holds everything needed to recover.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta
from time import monotonic

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    as_utc,
    timestamp_literal,
    to_micros,
    utc_month,
)
from stocktide.operators.layout import rebalance_by_partition
from stocktide.quality.reconcile import checksum
from stocktide.quality.verdict import QualityError
from stocktide.storage.journal import Journal
from stocktide.storage.store import Store
from stocktide.storage.table import Table

log = logging.getLogger(__name__)

# Maximum acceptable data loss window (RPO) and recovery duration (RTO).
RECOVERY_POINT_OBJECTIVE = 15 * MINUTE
RECOVERY_TIME_OBJECTIVE = 2 * HOUR

_EPOCH = as_utc(date(1970, 1, 1))


@dataclass(frozen=True)
class ProtectedTable:
    """A primary-region table to replicate, with its optional write timestamp column."""

    rows: DataFrame
    written_at: str | None = None

    def written_between(self, start: datetime, end: datetime) -> tuple[int, timedelta]:
        """Return the count of rows written in ``[start, end)`` and their maximum age at ``end``."""
        if not self.written_at:
            return 0, timedelta()
        write_time = F.col(self.written_at)
        in_range = self.rows.filter(
            (write_time >= timestamp_literal(start))
            & (write_time < timestamp_literal(end))
        )
        count, earliest_micros = in_range.agg(
            F.count("*"), F.unix_micros(F.min(write_time))
        ).first()
        return count, (
            as_utc(end) - _micros_to_datetime(earliest_micros) if count else timedelta()
        )


@dataclass(frozen=True)
class TableSlice:
    """Row count, checksum, latest write time and replica ``folder`` of one slice."""

    rows: int
    checksum: int
    last_written: int | None
    folder: str | None = None


@dataclass(frozen=True)
class TableReplica:
    """One table in a snapshot, with its slices keyed by start time in epoch microseconds."""

    schema: str
    slices: Mapping[str, TableSlice]

    @property
    def rows(self) -> int:
        """Total row count across all slices."""
        return sum(table_slice.rows for table_slice in self.slices.values())

    @property
    def folders(self) -> list[str]:
        """Storage folders of all slices."""
        return [table_slice.folder for table_slice in self.slices.values()]

    @property
    def last_written_at(self) -> datetime | None:
        """Latest write time across all slices, or None if unknown."""
        write_times = [
            table_slice.last_written
            for table_slice in self.slices.values()
            if table_slice.last_written is not None
        ]
        return _micros_to_datetime(max(write_times)) if write_times else None


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time copy of all protected tables."""

    number: int
    taken_at: datetime
    tables: Mapping[str, TableReplica]


@dataclass(frozen=True)
class Cutover:
    """The snapshot that readers failed over to, and the store for all subsequent loads."""

    snapshot: Snapshot
    store: Store
    duration: timedelta

    @property
    def within_time_objective(self) -> bool:
        """Whether the cutover met the recovery time objective."""
        return self.duration <= RECOVERY_TIME_OBJECTIVE


class StandbyRegion:
    """Manages snapshots and reader routing in the standby region."""

    def __init__(self, store: Store) -> None:
        self._store = store.section("recovery")
        self._snapshots = Journal(store.spark, self._store.path("snapshots"))
        self._routing = Journal(store.spark, self._store.path("routing"))

    def snapshots(self) -> list[Snapshot]:
        """Return the completed snapshots, oldest first."""
        numbers = range(1, self._snapshots.last_number() + 1)
        return sorted(
            map(self._snapshot, numbers), key=lambda snapshot: snapshot.taken_at
        )

    def read(self, snapshot: Snapshot, name: str) -> DataFrame:
        """Read a table as of the given snapshot."""
        replica = snapshot.tables[name]
        return self._copies(name, replica.schema).read_folders(replica.folders)

    def replicate(
        self,
        tables: Mapping[str, ProtectedTable],
        snapshot_times: Iterable[datetime],
        everything: bool = False,
    ) -> None:
        """Create any missing snapshots at ``snapshot_times``, each with the rows written before it.

        If ``everything`` is set, include all rows regardless of write time. A snapshot is committed
        only after all its tables are copied and verified; a mismatch raises ``QualityError``.
        """
        existing = self.snapshots()
        existing_times = {snapshot.taken_at for snapshot in existing}
        if not (
            missing_times := sorted(set(map(as_utc, snapshot_times)) - existing_times)
        ):
            return
        month_start = as_utc(missing_times[0].date().replace(day=1))
        boundaries = [
            to_micros(ts - _EPOCH)
            for ts in {*existing_times, *missing_times}
            if ts >= month_start
        ]
        cutoffs = [
            float("inf") if everything else to_micros(ts - _EPOCH)
            for ts in missing_times
        ]
        previous_replicas = existing[-1].tables if existing else {}
        replicas = {
            name: self._copy(
                name, table, boundaries, cutoffs[-1], previous_replicas.get(name)
            )
            for name, table in tables.items()
        }
        for ts, cutoff in zip(missing_times, cutoffs):
            manifest = {
                name: asdict(_keep_slices_before(replica, cutoff))
                for name, replica in replicas.items()
            }
            entry = {"taken_at": ts.isoformat(), "tables": manifest}
            self._snapshots.add(self._snapshots.last_number() + 1, entry)

    def live(self) -> Cutover | None:
        """Return the active cutover, or None if readers are using the primary."""
        number = self._routing.last_number()
        entry = self._routing.entry(number) if number else {}
        if not entry:
            return None
        snapshot = self._snapshot(entry["snapshot"])
        store = self._store.section(f"live-{number}")
        return Cutover(snapshot, store, timedelta(seconds=entry["seconds"]))

    def cut_over(self, outage_at: datetime) -> Cutover:
        """Verify the latest snapshot at or before the outage and atomically switch readers to it.

        Nothing is visible before the switch, so a failed recovery needs no rollback. Raises
        ``QualityError`` if a table is corrupt. An already active cutover is returned unchanged.
        """
        if active_cutover := self.live():
            return active_cutover
        start_time = monotonic()
        candidates = [
            snapshot
            for snapshot in self.snapshots()
            if snapshot.taken_at <= as_utc(outage_at)
        ]
        if not candidates:
            raise RuntimeError(f"there is no snapshot from {outage_at} or before")
        snapshot = candidates[-1]
        for name, replica in snapshot.tables.items():
            _verify_replica(name, self.read(snapshot, name), replica.slices.values())
        self._route({"snapshot": snapshot.number, "seconds": monotonic() - start_time})
        return self.live()

    def fail_back(self) -> None:
        """Route readers back to the primary, for example after a recovery drill."""
        self._route({})

    def _route(self, entry: dict) -> None:
        self._routing.add(self._routing.last_number() + 1, entry)
        log.info("readers now use the %s region", "standby" if entry else "primary")

    def _snapshot(self, number: int) -> Snapshot:
        entry = self._snapshots.entry(number)
        tables = {
            name: TableReplica(
                replica["schema"],
                {
                    key: TableSlice(**fields)
                    for key, fields in replica["slices"].items()
                },
            )
            for name, replica in entry["tables"].items()
        }
        return Snapshot(number, datetime.fromisoformat(entry["taken_at"]), tables)

    def _copies(self, name: str, schema: str) -> Table:
        return self._store.table(f"copies/{name}", schema)

    def _copy(
        self,
        name: str,
        table: ProtectedTable,
        boundaries: Sequence[int],
        cutoff: float,
        previous: TableReplica | None,
    ) -> TableReplica:
        """Replicate the slices that start before ``cutoff``, copying only new or changed ones."""
        columns = table.rows.columns
        schema = table.rows.schema.toNullable().toDDL()
        write_micros = (
            F.unix_micros(table.written_at)
            if table.written_at
            else F.lit(None).cast("long")
        )
        start = _slice_start(table, boundaries)
        sliced = table.rows.filter(start < cutoff).withColumn("slice", start)
        digests = sliced.groupBy("slice").agg(
            F.count("*"), checksum(columns), F.max(write_micros)
        )
        slices = {
            str(key): TableSlice(count, int(digest), latest)
            for key, count, digest, latest in digests.collect()
        }

        previous_slices = (
            previous.slices if previous and previous.schema == schema else {}
        )
        replicated = {
            key: stored
            for key, stored in previous_slices.items()
            if slices.get(key) == replace(stored, folder=None)
        }
        if changed_keys := slices.keys() - replicated.keys():
            target = self._copies(name, schema)
            is_changed = F.col("slice").isin(*map(int, changed_keys))
            folders = target.write(
                rebalance_by_partition(sliced.filter(is_changed), "slice"),
                split_by="slice",
            )
            _verify_replica(
                name,
                target.read_folders(folders),
                [slices[key] for key in changed_keys],
            )
            for folder in folders:
                key = folder.rpartition("=")[2]
                replicated[key] = replace(slices[key], folder=folder)
        return TableReplica(schema, replicated)


def _micros_to_datetime(microseconds: int) -> datetime:
    return _EPOCH + timedelta(microseconds=microseconds)


def _slice_start(table: ProtectedTable, boundaries: Sequence[int]) -> Column:
    """Return the later of a row's month start and last boundary reached. Null times sort first."""
    min_start = F.lit(-(2**62))
    if not table.written_at:
        return min_start
    month_start = F.unix_date(utc_month(table.written_at)).cast("long") * to_micros(DAY)
    lower_bounds = (
        F.when(F.unix_micros(table.written_at) >= boundary, boundary)
        for boundary in boundaries
    )
    return F.greatest(min_start, month_start, *lower_bounds)


def _keep_slices_before(replica: TableReplica, cutoff: float) -> TableReplica:
    return replace(
        replica,
        slices={
            key: table_slice
            for key, table_slice in replica.slices.items()
            if int(key) < cutoff
        },
    )


def _verify_replica(name: str, df: DataFrame, expected: Iterable[TableSlice]) -> None:
    actual_count, actual_checksum = df.agg(F.count("*"), checksum(df.columns)).first()
    slices = list(expected)
    if (actual_count, int(actual_checksum)) != (
        sum(s.rows for s in slices),
        sum(s.checksum for s in slices),
    ):
        raise QualityError(
            f"the copy of {name} in the standby region differs from its original"
        )
