"""Reports for low disk space incidents: current usage and reclaimable space."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.text import contains_any
from stocktide.functions.times import DAY, timestamp_literal, utc_date
from stocktide.operators.joins import join_dimension
from stocktide.operators.ordered import split_into_balanced_chunks

# Built-in database schemas.
SYSTEM_SCHEMAS = ("information_schema", "pg_catalog")
# Table name keywords that identify temporary work tables.
WORK_TABLE_KEYWORDS = ("temp", "worktable", "internal")

MB_PER_GB = 1024


@dataclass(frozen=True)
class ArchiveRule:
    """Archival criteria for user tables: at least ``min_size_gb``, no completed scan for ``idle``.

    Scans that started more than ``lookback`` ago are ignored, so a table may appear never scanned.
    """

    idle: timedelta = 60 * DAY
    lookback: timedelta = 180 * DAY
    min_size_gb: int = 10


def compute_node_usage(catalog: DataFrame) -> DataFrame:
    """Return disk utilization per node in descending order, with unknown capacities first."""
    nodes = _aggregate_by_node(catalog)
    percent_used = F.try_divide(
        nodes.used_mb.cast("decimal(19,0)") * 100, nodes.capacity_mb
    )
    usage = nodes.withColumn("percent_used", percent_used.cast("decimal(18,2)"))
    return usage.orderBy(F.desc_nulls_first("percent_used"), "node")


def get_largest_tables(catalog: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` largest user tables."""
    size_gb = (F.col("size_mb").cast("decimal(19,0)") / MB_PER_GB).cast("decimal(18,2)")
    return (
        _filter_user_tables(catalog)
        .select(
            "table_id", "schema_name", "table_name", "size_mb", size_gb.alias("size_gb")
        )
        .orderBy(F.desc("size_mb"), "table_id")
        .limit(limit)
    )


def find_unsorted_tables(catalog: DataFrame, threshold_percent: float) -> DataFrame:
    """Return tables whose unsorted percentage exceeds the threshold, by descending sort benefit."""
    return (
        catalog.filter(F.col("unsorted") > threshold_percent)
        .select("table_id", "table_name", "unsorted", "vacuum_sort_benefit")
        .orderBy(F.desc_nulls_first("vacuum_sort_benefit"), "table_id")
    )


def get_work_table_slices(catalog: DataFrame) -> DataFrame:
    """Return the work table slices that use disk space, largest first."""
    return (
        catalog.filter(contains_any(F.col("table_name"), *WORK_TABLE_KEYWORDS))
        .select("table_id", "table_name", F.inline("slices"))
        .filter("size_mb > 0")
        .select(
            "table_id", "table_name", "slice_no", "row_count", "unsorted", "size_mb"
        )
        .orderBy(F.desc("size_mb"), "table_id", "slice_no")
    )


def find_idle_tables(
    catalog: DataFrame,
    scans: DataFrame,
    as_of: datetime,
    rule: ArchiveRule = ArchiveRule(),
) -> DataFrame:
    """Return the tables that meet the archive rule at ``as_of``."""
    last_scans = (
        scans.filter(F.col("starttime") >= timestamp_literal(as_of - rule.lookback))
        .groupBy("table_id")
        .agg(F.max("endtime").alias("last_scan_time"))
    )
    recently_scanned = F.col("last_scan_time") >= timestamp_literal(as_of - rule.idle)
    idle_days = F.datediff(
        utc_date(timestamp_literal(as_of)), utc_date("last_scan_time")
    )
    return (
        _filter_user_tables(catalog)
        .filter(F.col("size_mb") >= rule.min_size_gb * MB_PER_GB)
        .join(last_scans, "table_id", "left")
        .filter(~recently_scanned.eqNullSafe(True))
        .select(
            "table_id",
            "schema_name",
            "table_name",
            (F.col("size_mb") / MB_PER_GB).alias("size_gb"),
            "tbl_rows",
            "last_scan_time",
            idle_days.alias("days_since_last_scan"),
        )
    )


def get_longest_idle_tables(idle_tables: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of ``find_idle_tables`` by longest idle time, then by size."""
    sort_order = (F.asc_nulls_first("last_scan_time"), F.desc("size_gb"), "table_id")
    return idle_tables.orderBy(*sort_order).limit(limit)


def find_unused_work_tables(
    catalog: DataFrame, scans: DataFrame, since: datetime
) -> DataFrame:
    """Return the IDs of user tables named as work tables with no scan at or after ``since``.

    A keyword must match a whole token in the name, so ``pick_attempts`` is not a work table.
    Aborted scans also count as usage.
    """
    is_work_table = F.col("table_name").rlike(
        rf"(?i)(?<!\pL)({'|'.join(WORK_TABLE_KEYWORDS)})(?!\pL)"
    )
    recent_scans = scans.filter(
        F.greatest("starttime", "endtime") >= timestamp_literal(since)
    )
    work_tables = _filter_user_tables(catalog).filter(is_work_table).select("table_id")
    return work_tables.join(
        recent_scans.select("table_id").distinct(), "table_id", "left_anti"
    )


def plan_space_reclamation(
    catalog: DataFrame,
    unused_work_tables: DataFrame,
    idle_tables: DataFrame,
    target_percent: int,
) -> DataFrame:
    """List the tables to drop or archive to bring each node down to the target utilization.

    ``unused_work_tables`` come first because they can be dropped immediately, then ``idle_tables``.
    Each group is ordered by space freed on that node, largest first. If they don't free enough
    space, the final step remains above the target.
    """
    used = F.col("used_mb")
    capacity = F.col("capacity_mb")
    nodes_over_target = _aggregate_by_node(catalog).filter(
        (capacity > 0) & (used * 100 > capacity * target_percent)
    )
    candidates = join_dimension(
        _compute_reclaimable_space(catalog, unused_work_tables, idle_tables),
        nodes_over_target,
        "node",
    ).withColumns(
        {"_later": F.col("action") == "archive", "_smaller": -F.col("freed_mb")}
    )
    chunks, chunked_order = split_into_balanced_chunks(
        candidates, ["node"], ["_later", "_smaller", "table_id"]
    )
    measures = {"steps_before": F.lit(1), "freed_before": F.col("freed_mb")}
    used_before_step = used - F.col("freed_before")
    return (
        chunked_order.with_totals_before(chunks, measures)
        .filter(used_before_step * 100 > capacity * target_percent)
        .select(
            "node",
            (F.col("steps_before") + 1).alias("step"),
            "action",
            "table_id",
            "table_name",
            "freed_mb",
            ((used_before_step - F.col("freed_mb")) * 100 / capacity).alias(
                "percent_used_after"
            ),
        )
        .orderBy("node", "step")
    )


def summarize_spills(statements: DataFrame) -> DataFrame:
    """Aggregate disk spill by job and user, with the top-spilling query and share of the total."""
    spill_mb = F.when(F.col("spill_mb") > 0, F.col("spill_mb"))
    overall_spill_mb = statements.filter("spill_mb > 0").agg(F.sum("spill_mb")).scalar()
    largest_spill = F.min(F.when(spill_mb.isNotNull(), F.struct(-spill_mb, "query_id")))
    return (
        statements.groupBy("job_name", "userid")
        .agg(
            F.count("*").alias("statements"),
            F.count(spill_mb).alias("spilling_statements"),
            F.sum(spill_mb).alias("total_spill_mb"),
            largest_spill["query_id"].alias("worst_query_id"),
        )
        .filter("spilling_statements > 0")
        .withColumn("spill_share", F.col("total_spill_mb") / overall_spill_mb)
    )


def _filter_user_tables(catalog: DataFrame) -> DataFrame:
    return catalog.filter(~F.col("schema_name").isin(*SYSTEM_SCHEMAS))


def _aggregate_by_node(catalog: DataFrame) -> DataFrame:
    slices = catalog.select(F.inline("slices")).filter("node is not null")
    return slices.groupBy("node").agg(
        F.zeroifnull(F.sum("size_mb")).alias("used_mb"),
        F.max("node_capacity_mb").alias("capacity_mb"),
    )


def _compute_reclaimable_space(
    catalog: DataFrame, unused_work_tables: DataFrame, idle_tables: DataFrame
) -> DataFrame:
    """Compute the space freed per node by dropping or archiving each candidate table."""
    actions = (
        unused_work_tables.selectExpr("table_id", "'drop' as action")
        .join(idle_tables.select("table_id"), "table_id", "full")
        .fillna({"action": "archive"})
    )
    return (
        catalog.join(actions, "table_id")
        .select("action", "table_id", "table_name", F.inline("slices"))
        .groupBy("node", "action", "table_id", "table_name")
        .agg(F.sum("size_mb").alias("freed_mb"))
        .filter("freed_mb > 0")
    )
