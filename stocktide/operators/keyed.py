"""Merge-on-read state tables with one row per key, where a batch writes only its changes.

Each batch is aggregated to one row per key and appended. Readers merge the appended rows with the
older ones, and small folders are periodically compacted into one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.folds import latest_per_key, sum_per_key
from stocktide.operators.joins import fits_broadcast, semi_join, anti_join
from stocktide.operators.layout import compact_small_folders
from stocktide.operators.merge import build_range_filter
from stocktide.storage.store import Store
from stocktide.storage.table import Progress, Table, Version

Aggregator = Callable[[DataFrame], DataFrame]
"""Reduces rows to at most one per key. Must be order-independent and accept its own output."""


class AggregateTable:
    """A table that holds, for each key, the aggregate of all rows merged into it."""

    def __init__(self, log: Table, keys: Sequence[str], aggregator: Aggregator) -> None:
        self.log = log
        self.keys = list(keys)
        self._fold = aggregator

    @classmethod
    def of_sums(cls, log: Table, keys: Sequence[str]) -> AggregateTable:
        """Create a table that sums every non-key column."""
        return cls(log, keys, partial(sum_per_key, keys=keys))

    def merge(self, changes: DataFrame, progress: Progress | None = None) -> None:
        """Merge changes without reading stored rows. Skip if ``progress`` is already committed."""
        self.merge_folded(self._fold(changes), progress)

    def merge_folded(
        self, changes: DataFrame, progress: Progress | None = None
    ) -> None:
        """Like ``merge``, for changes already aggregated to one row per key."""
        self.log.append(changes.sortWithinPartitions(*self.keys), progress)
        compact_small_folders(
            self.log, lambda df: self._fold(df).sortWithinPartitions(*self.keys)
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Return one row per key. If the changed keys fit a broadcast, only their rows shuffle."""
        folders = (version or self.log.current()).folders
        base = self.log.read_folders(folders[:1])
        if len(folders) < 2:
            return self._shown(base)
        changes = self.log.read_folders(folders[1:])
        if not fits_broadcast(changes.select(*self.keys)):
            return self._shown(self._fold(base.union(changes)))
        merged = self._fold(semi_join(base, changes, self.keys).union(changes))
        return self._shown(anti_join(base, changes, self.keys)).union(
            self._shown(merged)
        )

    def matching(self, df: DataFrame, version: Version | None = None) -> DataFrame:
        """Return the table's rows whose keys occur in ``df``."""
        keys = self.keys
        version = version or self.log.current()
        stored = self.log.read(version)
        if version.folders:
            stored = semi_join(stored.filter(build_range_filter(df, keys[0])), df, keys)
        return self._shown(self._fold(stored) if len(version.folders) > 1 else stored)

    def merged_between(self, before: Version, after: Version) -> DataFrame:
        """Return a superset of the keys merged between two versions."""
        new_folders = set(after.folders).difference(before.folders)
        return self.log.read_folders(new_folders).select(*self.keys)

    def changed_rows(self, before: Version, after: Version) -> DataFrame:
        """Return the rows added or removed between two versions."""
        merged_keys = self.merged_between(before, after)
        old_rows = self.matching(merged_keys, version=before).withColumn(
            "_copies", F.lit(-1)
        )
        new_rows = self.matching(merged_keys, version=after).withColumn(
            "_copies", F.lit(1)
        )
        net_counts = sum_per_key(old_rows.union(new_rows), old_rows.columns[:-1])
        return net_counts.filter("_copies != 0").drop("_copies")

    def _shown(self, aggregated: DataFrame) -> DataFrame:
        return aggregated.select(
            *(F.col(c.name).cast(c.dataType) for c in self.log.schema)
        )


class UpsertTable(AggregateTable):
    """A table that holds the latest upserted row for each key, unless it was since deleted."""

    def __init__(
        self, store: Store, name: str, schema: str, keys: Sequence[str]
    ) -> None:
        log = store.table(name, f"{schema}, _change bigint, _is_live boolean")
        super().__init__(
            log, keys, partial(latest_per_key, keys=keys, order=["_change", "_is_live"])
        )
        self.columns = log.schema.names[:-2]

    def replace(
        self,
        df: DataFrame,
        stale: DataFrame | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Delete the keys in ``stale``, then upsert ``df``, which must have one row per key."""
        seq = F.lit(self.log.current().number + 1)
        upserts = df.select(*self.columns).withColumns(
            {"_change": seq, "_is_live": F.lit(True)}
        )
        if stale is None or not self.log.current().folders:
            self.merge_folded(upserts, progress)
            return
        deletes = stale.select(*self.keys).withColumns(
            {"_change": seq, "_is_live": F.lit(False)}
        )
        self.merge(upserts.unionByName(deletes, allowMissingColumns=True), progress)

    def _shown(self, aggregated: DataFrame) -> DataFrame:
        return aggregated.filter("_is_live").select(*self.columns)
