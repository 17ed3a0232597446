"""Incident report jobs that read a directory of catalog and log tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.times import DAY, HOUR, MINUTE
from stocktide.monitoring import disk, statements, writers
from stocktide.sources.inputs import REPORT_TIME, Inputs


def node_capacity_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disk utilization for each storage node, highest first.

    A single full node stops queries regardless of free space on the other nodes.
    """
    return disk.compute_node_usage(Inputs(spark, data_dir).table("table_catalog"))


def largest_tables(spark: SparkSession, data_dir: str, *, top: int = 20) -> DataFrame:
    """List the largest user tables, as the first step in triaging a disk space incident."""
    return disk.get_largest_tables(Inputs(spark, data_dir).table("table_catalog"), top)


def vacuum_candidates(
    spark: SparkSession, data_dir: str, *, above_percent: float = 5.0
) -> DataFrame:
    """List the tables whose percentage of unsorted rows exceeds ``above_percent``.

    Tables whose scans would benefit most from sorting come first.
    """
    return disk.find_unsorted_tables(
        Inputs(spark, data_dir).table("table_catalog"), above_percent
    )


def temp_table_bloat(spark: SparkSession, data_dir: str) -> DataFrame:
    """List per-slice disk usage of temporary and internal tables, largest first.

    These tables are identified by a keyword anywhere in their name.
    """
    return disk.get_work_table_slices(Inputs(spark, data_dir).table("table_catalog"))


def archive_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    idle_days: int = disk.ArchiveRule.idle.days,
    lookback_days: int = disk.ArchiveRule.lookback.days,
    min_size_gb: int = disk.ArchiveRule.min_size_gb,
    top: int = 20,
) -> DataFrame:
    """List large, idle tables as candidates for archiving.

    Tables with no completed scan in the lookback window come first.
    """
    inputs = Inputs(spark, data_dir)
    rule = disk.ArchiveRule(idle_days * DAY, lookback_days * DAY, min_size_gb)
    catalog = inputs.table("table_catalog")
    scans = inputs.table("scan_log")
    return disk.get_longest_idle_tables(
        disk.find_idle_tables(catalog, scans, as_of, rule), top
    )


def disk_reclaim_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    target_percent: int = 85,
    unused_days: int = 14,
) -> DataFrame:
    """Propose tables to drop or archive to bring each node's disk usage down to ``target_percent``.

    Only work tables with no scans for ``unused_days`` are proposed for dropping. Returns numbered
    steps per node for manual review; nothing is dropped.
    """
    inputs = Inputs(spark, data_dir)
    catalog = inputs.table("table_catalog")
    scans = inputs.table("scan_log")
    unused_work_tables = disk.find_unused_work_tables(
        catalog, scans, since=as_of - unused_days * DAY
    )
    idle_tables = disk.find_idle_tables(catalog, scans, as_of)
    return disk.plan_space_reclamation(
        catalog, unused_work_tables, idle_tables, target_percent
    )


def disk_spill_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disk spill for each job and ad hoc user.

    Each row includes its share of total spill and its top-spilling statement, for the postmortem
    of a disk space incident.
    """
    return disk.summarize_spills(Inputs(spark, data_dir).table("query_log"))


def serialization_errors(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME, hours: int = 6
) -> DataFrame:
    """List recent statements that hit a serialization error, with user and reason.

    The database raises this error when concurrent writes conflict. Returns one row per error, most
    recent statement first.
    """
    inputs = Inputs(spark, data_dir)
    since = as_of - hours * HOUR
    return statements.get_failures_since(
        inputs.table("query_log"), inputs.table("error_log"), since
    )


def failed_statement_text(
    spark: SparkSession, data_dir: str, *, query_ids: tuple[int, ...] = ()
) -> DataFrame:
    """Reassemble the full SQL of each statement that hit a serialization error.

    The log stores statements in chunks. Duplicate chunks are dropped and missing ones are skipped.
    ``query_ids`` filters the result to the statements under investigation.
    """
    inputs = Inputs(spark, data_dir)
    chunks = inputs.table("query_text")
    if query_ids:
        chunks = chunks.filter(chunks.query_id.isin(*query_ids))
    return statements.get_failed_statement_texts(chunks, inputs.table("error_log"))


def recent_serialization_error_count(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_TIME,
    minutes: int = 30,
) -> DataFrame:
    """Count recent serialization errors to verify that a fix worked."""
    errors = Inputs(spark, data_dir).table("error_log")
    return statements.count_failures_after(errors, as_of - minutes * MINUTE)


def retry_storms(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 5
) -> DataFrame:
    """Find bursts of repeated serialization errors in scheduled jobs.

    These retries worsen the contention that caused them. Returns one row per burst of two or more
    failures that are at most ``gap_minutes`` apart.
    """
    inputs = Inputs(spark, data_dir)
    max_gap = gap_minutes * MINUTE
    return statements.find_failure_bursts(
        inputs.table("query_log"), inputs.table("error_log"), max_gap
    )


def conflicting_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the concurrent writes to the same table for each failed write.

    This confirms the cause of a serialization error and identifies the earliest conflicting write.
    """
    inputs = Inputs(spark, data_dir)
    return writers.find_write_conflicts(
        inputs.table("query_log"), inputs.table("query_text"), inputs.table("error_log")
    )


def writer_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign scheduled jobs to pools so that jobs in different pools share no target table.

    Running one job at a time per pool prevents write conflicts between jobs. Returns one row per
    job that writes to a table.
    """
    inputs = Inputs(spark, data_dir)
    return writers.assign_job_pools(
        inputs.table("query_log"), inputs.table("query_text")
    )
