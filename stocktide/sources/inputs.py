"""Input tables for the built-in jobs, stored as named Parquet tables in one directory."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from stocktide import schemas
from stocktide.sources.feeds import read_folder

# Default reporting period: three years through the end of June 2025.
REPORT_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)
REPORT_DAY = REPORT_TIME.date() - timedelta(days=1)
REPORT_MONTHS = 36

TABLES = {
    **schemas.STAR_SCHEMA,
    "landing_files": schemas.LANDING_FILES,
    "inventory_raw": schemas.RAW_TRANSACTIONS,
    "stock_positions": schemas.STOCK_POSITIONS,
    "stock_counts": schemas.STOCK_COUNTS,
    "stream_records": schemas.STREAM_RECORDS,
    "consumer_offsets": schemas.CONSUMER_OFFSETS,
    "table_catalog": schemas.TABLE_CATALOG,
    "scan_log": schemas.SCAN_LOG,
    "query_log": schemas.QUERY_LOG,
    "error_log": schemas.ERROR_LOG,
    "query_text": schemas.QUERY_TEXT,
}


class Inputs:
    """Reads ``<folder>/<name>.parquet`` (a file or directory) using its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def paths(self, name: str) -> list[str]:
        """Return the paths to a table's data files."""
        return [f"{self._folder}/{name}.parquet"]

    def table(self, name: str) -> DataFrame:
        """Read a table using the schema declared in ``TABLES``."""
        return self._spark.read.schema(TABLES[name]).parquet(*self.paths(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table using the schema inferred from its files."""
        return self._spark.read.parquet(*self.paths(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream that also picks up new files."""
        schema = self.table(name).schema
        # The file stream source rejects a single file path but accepts a glob that matches it.
        return read_folder(self._spark, f"{self._folder}/{{{name}.parquet}}", schema)

    @property
    def raw(self) -> DataFrame:
        """Raw transactions as received from the source systems."""
        return self.table("inventory_raw")

    @property
    def fact(self) -> DataFrame:
        """The inventory transactions fact table."""
        return self.table("fact_inventory_transactions")

    @property
    def warehouses(self) -> DataFrame:
        """The warehouse dimension."""
        return self.table("dim_warehouses")

    @property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self.table("dim_products")

    @property
    def positions(self) -> DataFrame:
        """End-of-day stock by storage zone, as reported by the warehouses."""
        return self.table("stock_positions")

    @property
    def records(self) -> DataFrame:
        """The stored records of all topics."""
        return self.table("stream_records")
