"""Caching and materialization helpers for reusing a DataFrame. All tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from stocktide.session import CACHE_COALESCING_SETTINGS, with_defaults
from stocktide.storage.files import FileSystem
from stocktide.storage.store import scratch_folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    with with_defaults(rows.sparkSession, CACHE_COALESCING_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing to the shared checkpoint folder.

    Unlike ``checkpoint``, Parquet gives downstream steps column pruning and accurate size stats.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, for large data: compress with zstd and delete the files on exit."""
    spark = rows.sparkSession
    parent = scratch_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        rows.write.parquet(f"{folder}/rows", compression="zstd")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")
