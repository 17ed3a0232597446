"""Data quality jobs that run on a directory of input tables.

Given a ``store``, the checks on cleaned transactions read the output of ``silver_transactions``
from it. Otherwise they clean the raw rows on the fly, so they can run before a load.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.text import standard_text
from stocktide.functions.times import DateFilter
from stocktide.layers.gold import GoldLayer
from stocktide.layers.silver import SilverLayer, clean_daily_transactions
from stocktide.quality import cleaned, raw, star
from stocktide.quality.constraints import count_violations
from stocktide.quality.reconcile import reconcile_fact
from stocktide.quality.snapshot import check_snapshot
from stocktide.quality.verdict import QualityError, CheckResult
from stocktide.sources.inputs import REPORT_TIME, Inputs
from stocktide.sources.landing import LandingTable
from stocktide.warehouse import Warehouse


def silver_column_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    gate: bool = False,
) -> DataFrame:
    """Run the declared column tests on each day's cleaned transactions.

    Returns one row per day and test with its number of failures, passing tests included. With
    ``gate``, a failed test raises ``QualityError``.
    """
    cleaned_df = _read_cleaned_days(
        spark, data_dir, store, DateFilter(first_day, last_day)
    )
    return _get_gated_report(
        cleaned.check_columns(cleaned_df, Inputs(spark, data_dir).warehouses), gate
    )


def silver_quality_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    gate: bool = False,
) -> DataFrame:
    """List the days that exceed the duplicate, critical null or invalid warehouse rate thresholds.

    The thresholds are 0.1%, 1% and 0%, respectively. Returns one row per day and breached threshold
    with the measured rate. With ``gate``, a breach raises ``QualityError``.
    """
    cleaned_df = _read_cleaned_days(
        spark, data_dir, store, DateFilter(first_day, last_day)
    )
    return _get_gated_report(cleaned.check_thresholds(cleaned_df), gate)


def gold_snapshot_tests(
    spark: SparkSession, data_dir: str, *, store: str | None = None, gate: bool = False
) -> DataFrame:
    """Validate the stored daily snapshot's keys, values and flags, and reconcile its totals.

    The snapshot is built first if missing. Totals are compared with the reported positions, so a
    stale or corrupt snapshot fails ``matches_source``. Returns one row per date and test. With
    ``gate``, a failed test raises ``QualityError``.
    """
    warehouse = Warehouse(spark, data_dir, store)
    gold = GoldLayer(warehouse.store)
    if not gold.reported.exists():
        gold.rebuild_reported(warehouse.positions, DateFilter())
    snapshot_df = gold.reported.read()
    result = check_snapshot(
        snapshot_df, warehouse.positions, warehouse.warehouses, warehouse.products
    )
    return _get_gated_report(result, gate)


def dq_flag_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Count quality flags by day and source system to identify feeds that send bad data.

    Rows are counted after cleaning and deduplication. A row can have multiple flags.
    """
    return cleaned.count_flags(
        _read_cleaned_days(spark, data_dir, store, DateFilter(first_day, last_day))
    )


def dq_duplicate_ids(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """List duplicate transaction ids, whether resent unchanged or corrected.

    One version indicates exact duplicates; multiple versions indicate conflicting records.
    Duplicates across days survive daily deduplication and are only removed by the merge.
    """
    return raw.find_duplicate_ids(Warehouse(spark, data_dir, store).raw)


def dq_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Check each source system's data freshness against its expected cadence.

    Returns one row per system, including systems that have never delivered.
    """
    return raw.compute_freshness(Warehouse(spark, data_dir, store).raw, as_of)


def dq_feed_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """List the periods in which a source system missed runs, to locate possible data gaps.

    A run counts as missed once it is late by half its cadence. Returns one row per outage. The end
    is null if it is ongoing at ``as_of``, and the start is null if the system has never delivered.
    """
    return raw.find_outages(Warehouse(spark, data_dir, store).raw, as_of)


def dq_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and unexpected fields in each JSON and CSV landing file.

    A renamed field would otherwise only surface as nulls downstream. Conforming files are omitted.
    """
    landing = LandingTable(Inputs(spark, data_dir).table("landing_files"))
    return raw.detect_schema_drift(landing, "wms").unionByName(
        raw.detect_schema_drift(landing, "ecommerce")
    )


def late_arrivals(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count raw rows by ingestion date and business date to find the dates that need a rebuild.

    Returns one row per source system and pair of dates. Rows with an unparseable timestamp have a
    null business date.
    """
    return raw.compute_lateness(Warehouse(spark, data_dir, store).raw)


def dq_star_unique_keys(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """List duplicate transaction ids in the fact table and duplicate SKUs in the product dimension.

    These keys are not enforced, and duplicates inflate every total. An empty result means both are
    unique.
    """
    warehouse = Warehouse(spark, data_dir, store)
    return star.find_duplicate_keys(warehouse.fact, "transaction_id").unionByName(
        star.find_duplicate_keys(warehouse.products, "sku", standard_text("sku"))
    )


def dq_orphan_keys(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """List the warehouse and product ids in the fact table that have no matching dimension row.

    Reports that join the dimensions drop these rows, so each id is listed with its row count, total
    value and time range.
    """
    warehouse = Warehouse(spark, data_dir, store)
    return star.find_orphan_keys(
        warehouse.fact, warehouse.warehouses, "warehouse_id"
    ).unionByName(
        star.find_orphan_keys(warehouse.fact, warehouse.products, "product_id")
    )


def dq_value_consistency(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Compare the booked value with quantity times unit cost, by month and source system.

    A group passes only if every row matches within the rounding tolerance.
    """
    return star.compute_value_consistency(Warehouse(spark, data_dir, store).fact)


def dq_star_constraints(
    spark: SparkSession, data_dir: str, *, gate: bool = False
) -> DataFrame:
    """Count not-null and length constraint violations in the fact and dimension tables.

    Parquet enforces neither. Returns one row per constraint. With ``gate``, a violation raises
    ``QualityError``.
    """
    inputs = Inputs(spark, data_dir)
    table_names = ("fact_inventory_transactions", "dim_warehouses", "dim_products")
    counts = [count_violations(name, inputs.table(name)) for name in table_names]
    report_df = reduce(DataFrame.unionByName, counts)
    return _get_gated_report(
        CheckResult("star schema constraints", report_df, "passed"), gate
    )


def verify_restore(
    spark: SparkSession, data_dir: str, *, restored_dir: str, gate: bool = False
) -> DataFrame:
    """Reconcile the fact table in ``restored_dir`` with the original, row by row.

    Returns one row per month with counts of the rows found on only one side. A schema mismatch
    always raises ``QualityError``; row mismatches raise it only with ``gate``.
    """
    table_name = "fact_inventory_transactions"
    primary_df, restored_df = (
        Inputs(spark, path).as_stored(table_name) for path in (data_dir, restored_dir)
    )
    return _get_gated_report(reconcile_fact(primary_df, restored_df), gate)


def _read_cleaned_days(
    spark: SparkSession, data_dir: str, store: str | None, date_filter: DateFilter
) -> DataFrame:
    date_predicate = date_filter.include("ingestion_date")
    warehouse = Warehouse(spark, data_dir, store)
    if store is None:
        return clean_daily_transactions(
            warehouse.raw.filter(date_predicate), warehouse.warehouses
        )
    daily_table = SilverLayer(warehouse.store).daily
    if not daily_table.exists():
        raise QualityError(f"{store} holds no cleaned transactions to check")
    return daily_table.read().filter(date_predicate)


def _get_gated_report(result: CheckResult, gate: bool) -> DataFrame:
    if gate:
        result.raise_if_failed()
    return result.report
