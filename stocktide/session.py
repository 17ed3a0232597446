"""Spark session tuning for the jobs. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from stocktide.storage.files import FileSystem

# Static settings that must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch needs more generated classes than the 100 Spark caches by default, and streams
    # share them only with artifact isolation disabled. Otherwise every batch recompiles them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Without this, cached DataFrames keep every shuffle partition and are written as many small files.
CACHE_COALESCING_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# The default timestamp encoding has no min/max statistics, which prevents data skipping.
TIMESTAMP_STATISTICS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
# Listing a few hundred paths on the driver is faster than launching a Spark job to list them.
FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256"
}
# Without this, shuffle files from completed steps remain until the next garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Applied only where neither the cluster nor the caller has set a value.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    **CACHE_COALESCING_SETTINGS,
    **TIMESTAMP_STATISTICS_SETTINGS,
    **FILE_LISTING_SETTINGS,
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Overrides the shuffle partition count in batch plans without affecting streaming state.
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
# Above this partition count, tracking shuffle blocks costs more than spilling.
_MAX_PARTITIONS = 50_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("stocktide")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, _SQL_DEFAULTS)
    return spark


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of the ``with`` block."""
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the initial shuffle partition count from the input size, unless already configured.

    Adaptive query execution coalesces the partitions when a job shuffles less data.
    """
    if spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS, None
    ):
        return
    target_partitions = (
        FileSystem(spark, data_dir).size(data_dir) // _INPUT_BYTES_PER_PARTITION
    )
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(
        _INITIAL_PARTITIONS, max(cores, min(target_partitions, _MAX_PARTITIONS))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count for batch plans."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_SHUFFLE_PARTITIONS)
    )


def build_shuffle_defaults(spark: SparkSession, min_partitions: int) -> dict[str, str]:
    """Return defaults that start batch shuffles with at least ``min_partitions`` partitions."""
    return {
        _INITIAL_PARTITIONS: str(max(min_partitions, get_shuffle_partitions(spark)))
    }


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply ``defaults`` to unset config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
