"""Built-in maintenance jobs. Each operates on a stored copy and leaves input tables unchanged."""

from __future__ import annotations

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.times import DAY, HOUR, MINUTE, as_utc, month_start
from stocktide.layers.star import FACT_TABLE_NAME
from stocktide.maintenance import layout
from stocktide.maintenance.recovery import (
    RECOVERY_POINT_OBJECTIVE,
    ProtectedTable,
    StandbyRegion,
)
from stocktide.maintenance.statistics import compute_column_statistics
from stocktide.plans.loads import split_into_loads
from stocktide.quality.verdict import QualityError
from stocktide.reports.monthly import MEASURES, add_up, compute_contributions
from stocktide.sources.inputs import REPORT_TIME
from stocktide.storage.files import FileSystem
from stocktide.storage.store import Store
from stocktide.warehouse import Warehouse

log = logging.getLogger(__name__)


def fact_column_statistics(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Profile each fact table column: nulls, distinct values, range and maximum string length.

    Use these statistics to choose keys and types, and to detect data drift after a load.
    """
    return compute_column_statistics(Warehouse(spark, data_dir, store).fact)


def distribution_key_skew(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    candidates: tuple[str, ...] = ("warehouse_id", "product_id", "supplier_id"),
) -> DataFrame:
    """Measure the skew of each candidate distribution key in the fact table.

    Run this before changing the layout. Returns one row per candidate with its most frequent value
    and that value's share of rows.
    """
    return layout.compute_key_skew(Warehouse(spark, data_dir, store).fact, candidates)


def fact_layout_rewrite(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Recluster the fact table by year, warehouse and time, keeping the old table as a backup.

    Queries that filter on warehouse or period can then skip most of the data. Readers see the old
    table until the new one is complete and swapped in. Returns the rows, which are unchanged.
    """
    warehouse = Warehouse(spark, data_dir, store)
    fact = warehouse.stored_fact().hot
    layout.rewrite_table(
        fact, previous=warehouse.store.table(f"star/{FACT_TABLE_NAME}_old", fact.ddl)
    )
    return fact.read()


def hot_cold_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    as_of: datetime = REPORT_TIME,
    hot_months: int = 36,
) -> DataFrame:
    """Archive fact rows older than ``hot_months`` to the cold tier.

    Each row is in exactly one tier at all times. Returns totals by tier, month and warehouse from a
    combined read of both tiers.
    """
    tiers = Warehouse(spark, data_dir, store).stored_fact()
    tiers.archive_before(month_start(as_utc(as_of), -hot_months))
    keys = ["tier", "month", "warehouse_id"]
    return add_up(compute_contributions(tiers.read(), "tier"), keys).select(
        *keys, *MEASURES
    )


def dr_snapshot_replication(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    standby: str | None = None,
    since: datetime = REPORT_TIME - DAY,
    until: datetime = REPORT_TIME,
    every_hours: int = 8,
    manual: tuple[datetime, ...] = (),
    runs: int = 2,
) -> DataFrame:
    """Replicate verified snapshots of the fact, raw and dimension tables to a standby region.

    Snapshots are taken on a schedule and at any ``manual`` times, and contain the rows written
    before their timestamp. Those missing from ``standby`` are copied in ``runs`` batches. Returns
    one row per snapshot and table in the standby region.
    """
    tables = _get_protected_tables(spark, data_dir, store)
    region = StandbyRegion(Store(spark, standby))
    start = as_utc(since)
    interval = every_hours * HOUR
    schedule = [
        start + n * interval for n in range((as_utc(until) - start) // interval + 1)
    ]
    for snapshot_times in split_into_loads(
        sorted([*schedule, *map(as_utc, manual)]), runs
    ):
        region.replicate(tables, snapshot_times)

    rows, prev_counts = [], {}
    for snapshot in region.snapshots():
        for name, replica in snapshot.tables.items():
            new_rows, prev_counts[name] = (
                replica.rows - prev_counts.get(name, 0),
                replica.rows,
            )
            rows.append(
                (
                    snapshot.taken_at,
                    name,
                    replica.rows,
                    new_rows,
                    replica.last_written_at,
                )
            )
    schema = """snapshot_at timestamp, table_name string, row_count bigint, new_rows bigint,
        last_written_at timestamp"""
    return spark.createDataFrame(rows, schema)


def dr_cutover(
    spark: SparkSession,
    data_dir: str,
    *,
    standby: str,
    outage_at: datetime,
    store: str | None = None,
    declared_down: bool = False,
    gate: bool = False,
) -> DataFrame:
    """Restore the latest replicated snapshot after an outage and permanently switch readers to it.

    Raises ``RuntimeError`` if the primary's directory is reachable, unless ``declared_down`` is set.
    Lost rows are counted if the primary is reachable; otherwise data loss is reported as the
    snapshot's age. Missing the two-hour recovery time objective logs a warning and, with ``gate``,
    raises ``QualityError`` after the cutover.
    """
    is_reachable = _is_reachable(spark, data_dir)
    if is_reachable and not declared_down:
        raise RuntimeError(
            "the primary is available; declare it down to cut over all the same"
        )
    region = StandbyRegion(Store(spark, standby))
    cutover = region.cut_over(outage_at)
    message = f"recovery took {cutover.duration}; within two hours: {cutover.within_time_objective}"
    log.log(logging.INFO if cutover.within_time_objective else logging.WARNING, message)
    if gate and not cutover.within_time_objective:
        raise QualityError(message)

    warehouse = Warehouse(spark, data_dir, standby=standby)
    taken_at = cutover.snapshot.taken_at
    primary_tables = (
        _get_protected_tables(spark, data_dir, store) if is_reachable else {}
    )
    rows = []
    for name in cutover.snapshot.tables:
        lost_rows = None
        loss_window = as_utc(outage_at) - taken_at
        if name in primary_tables:
            lost_rows, loss_window = primary_tables[name].written_between(
                taken_at, outage_at
            )
        restored_rows = warehouse.table(name).count()
        rows.append(
            (
                name,
                taken_at,
                restored_rows,
                lost_rows,
                loss_window / MINUTE,
                loss_window <= RECOVERY_POINT_OBJECTIVE,
            )
        )
    schema = """table_name string, snapshot_at timestamp, restored_rows bigint, lost_rows bigint,
        data_loss_minutes double, rpo_met boolean"""
    return spark.createDataFrame(rows, schema)


def dr_failover_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    standby: str | None = None,
    snapshot_at: datetime = REPORT_TIME,
    outage_at: datetime = REPORT_TIME + 4 * HOUR,
) -> DataFrame:
    """Run a failover drill on the star schema and report the result for each table.

    All rows are replicated to a drill area of the standby region and verified there. Readers of
    that area fail over and then fail back. By default, the outage falls midway between two
    snapshots of the eight-hour schedule, which misses the recovery point objective.
    """
    region = StandbyRegion(Store(spark, standby).section("drill"))
    tables = _get_protected_tables(spark, data_dir, store)
    del tables["inventory_raw"]
    region.replicate(tables, [snapshot_at], everything=True)
    snapshot = region.cut_over(outage_at).snapshot
    loss_window = as_utc(outage_at) - snapshot.taken_at
    rows = []
    try:
        for name, replica in snapshot.tables.items():
            restored_rows = region.read(region.live().snapshot, name).count()
            timing = (
                snapshot.taken_at,
                loss_window / MINUTE,
                loss_window <= RECOVERY_POINT_OBJECTIVE,
            )
            count_check = (replica.rows, restored_rows, restored_rows == replica.rows)
            rows.append((name, snapshot.number, *timing, *count_check, "standby"))
    finally:
        region.fail_back()
    schema = """table_name string, snapshot_id int, snapshot_taken_at timestamp,
        data_loss_minutes double, within_objective boolean, expected_rows bigint,
        restored_rows bigint, verified boolean, served_from string"""
    return spark.createDataFrame(rows, schema)


def _get_protected_tables(
    spark: SparkSession, data_dir: str, store: str | None
) -> dict[str, ProtectedTable]:
    primary = Warehouse(spark, data_dir, store, follow_cutover=False)
    return {
        FACT_TABLE_NAME: ProtectedTable(primary.fact, "transaction_timestamp"),
        "inventory_raw": ProtectedTable(primary.raw, "ingestion_timestamp"),
        "dim_warehouses": ProtectedTable(primary.warehouses),
        "dim_products": ProtectedTable(primary.products),
    }


def _is_reachable(spark: SparkSession, path: str) -> bool:
    try:
        return FileSystem(spark, path).exists(path)
    except Py4JJavaError as exc:
        log.warning("%s cannot be reached: %s", path, exc.java_exception.getMessage())
        return False
