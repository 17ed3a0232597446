"""The physical layout of the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.inventory import WAREHOUSE_PRODUCT_KEY
from stocktide.functions.times import utc_date
from stocktide.operators.layout import cluster_by_range
from stocktide.storage.table import Table

DISTRIBUTION_KEY = "warehouse_id"
SORT_KEY = ("transaction_timestamp", "warehouse_id", "product_id")


def write_clustered(
    table: Table,
    df: DataFrame,
    distribute_by: str = DISTRIBUTION_KEY,
    sort_by: Sequence[str] = SORT_KEY,
) -> list[str]:
    """Write transactions partitioned by year and return the partition directories.

    Within a year, each file is sorted and covers a narrow range of the distribution key. Readers
    can prune files by year and distribution key, and row groups and pages by sort key. Unlike hash
    partitioning, range partitioning splits a very large warehouse across several files by time.
    """
    with_year_df = df.withColumn("year", F.year(utc_date("transaction_timestamp")))
    clustered_df = cluster_by_range(
        with_year_df, "year", distribute_by, *sort_by, sort_by=["year", *sort_by]
    )
    return table.write(clustered_df, split_by="year")


def rewrite_table(table: Table, previous: Table) -> None:
    """Recluster the table, swap in the result, and keep the old version as ``previous``.

    Rows appended during the rewrite are preserved.
    """
    base_version = table.current()
    new_folders = write_clustered(table, table.read(base_version))
    previous.point_to(base_version.folders)
    table.swap(base_version.folders, new_folders)


def save_bucketed(
    df: DataFrame,
    table_name: str,
    path: str,
    buckets: int,
    keys: Sequence[str] = WAREHOUSE_PRODUCT_KEY,
) -> DataFrame:
    """Save a new bucketed catalog table for shuffle-free joins with identically bucketed tables.

    The default keys include the product to avoid skew, as bucketing by warehouse alone would put a
    large site into a single bucket.
    """
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    writer.saveAsTable(table_name, format="parquet", path=path)
    return df.sparkSession.table(table_name)


def compute_key_skew(df: DataFrame, candidate_keys: Sequence[str]) -> DataFrame:
    """Compute skew statistics for each candidate key. A ``skew_ratio`` of 1 means no skew."""
    stats_df = (
        df.unpivot([], list(candidate_keys), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
            F.max("count").alias("top_rows"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
    )
    return stats_df.withColumn(
        "skew_ratio", stats_df.top_share * stats_df.distinct_values
    )
