"""Archive old transactions to cold storage while keeping the full history queryable."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import timestamp_literal, utc_date
from stocktide.maintenance.layout import write_clustered
from stocktide.operators.layout import cluster_by_range
from stocktide.storage.store import Store
from stocktide.storage.table import Table, Version

_ARCHIVE = "cold archive"


class TieredFact:
    """The hot fact table and its cold archive, which can use cheaper storage.

    Each fact table version references its matching archive version. Rows therefore move between
    tiers atomically, and an archive version written by an interrupted run is never read.
    """

    def __init__(self, hot: Table, archive_store: Store) -> None:
        self.hot = hot
        self.cold = archive_store.table(
            "archive/transactions", f"{hot.ddl}, year int", ["year"]
        )

    def archive_before(self, cutoff: date | datetime) -> None:
        """Archive transactions before ``cutoff``, rewriting only the folders that contain them."""
        base_version = self.hot.current()
        is_cold = F.col("transaction_timestamp") < timestamp_literal(cutoff)
        to_archive = self.hot.read(base_version).filter(is_cold)
        if to_archive.isEmpty():
            return
        with_year = to_archive.withColumn(
            "year", F.year(utc_date("transaction_timestamp"))
        )
        cold_folders = self.cold.write(
            cluster_by_range(with_year, "year", "transaction_timestamp")
        )
        archive_version = self.cold.point_to(
            [*self._archive_of(base_version).folders, *cold_folders]
        )
        affected_folders = self.hot.folders_with(base_version, is_cold)
        hot_folders = write_clustered(
            self.hot, self.hot.read_folders(affected_folders).filter(~is_cold)
        )
        self.hot.publish(
            base_version,
            hot_folders,
            affected_folders,
            {_ARCHIVE: archive_version.number},
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read each transaction exactly once, with its ``tier``, as of a fact table version."""
        version = version or self.hot.current()
        hot = self.hot.read(version).withColumn("tier", F.lit("hot"))
        cold = self.cold.read(self._archive_of(version)).withColumn(
            "tier", F.lit("cold")
        )
        return hot.unionByName(cold.drop("year"))

    def _archive_of(self, hot: Version) -> Version:
        return self.cold.version(hot.progress.get(_ARCHIVE, 0))
