"""Jobs that build the batch layers from a directory of input tables.

Jobs that share a ``store`` build on each other: cleaning reads the data ingested there, and the
snapshots read the rows appended to the fact table. Each file is ingested only once, from the
``landing_files`` table or, if ``landing_dir`` is set, from ``<landing_dir>/<source system>/``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stocktide import schemas
from stocktide.functions.times import DAY, DateFilter
from stocktide.layers import silver, star
from stocktide.layers.bronze import BronzeLayer
from stocktide.layers.dates import build_date_dimension
from stocktide.layers.gold import GoldLayer
from stocktide.layers.suppliers import build_supplier_dimension
from stocktide.plans.loads import split_into_loads
from stocktide.sources.inputs import REPORT_TIME
from stocktide.sources.topics import DELIVERIES, events
from stocktide.streaming.deliveries import get_completed_deliveries
from stocktide.warehouse import Warehouse


def bronze_ingest_wms(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append the WMS JSON files to the bronze layer, keeping corrupt records.

    Each line becomes a row of raw text, tagged with its source file, batch and ingestion time,
    so that downstream layers can be audited and rebuilt. Returns this source's bronze rows.
    """
    return _ingest(Warehouse(spark, data_dir, store), landing_dir, "wms")


def bronze_ingest_ecommerce(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append the e-commerce CSV files to the bronze layer, parsing each with its own header.

    Columns may come in any order. Empty and missing fields become null and extra fields are
    ignored; nothing else is changed. Returns this source's bronze rows.
    """
    bronze_df = _ingest(Warehouse(spark, data_dir, store), landing_dir, "ecommerce")
    return bronze_df.drop("corrupt_record")


def bronze_ingest_erp(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append the ERP system's typed Parquet rows to the bronze layer as strings.

    Casting to strings lets them share the cleaning logic of the other sources. Returns this
    source's bronze rows.
    """
    return _ingest(Warehouse(spark, data_dir, store), landing_dir, "erp").drop(
        "corrupt_record"
    )


def bronze_ingest_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing_dir: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Ingest each new file from all source systems exactly once, across runs and restarts.

    Files are processed in ``runs`` runs, all but the last of which stop after one micro-batch;
    scheduled jobs should pass 1. Returns one row per file with its stored record and batch counts.
    """
    inputs = Warehouse(spark, data_dir, store)
    layer = BronzeLayer(inputs.store)
    for max_batches in [1] * (runs - 1) + [None]:
        layer.ingest_new(inputs.landing(landing_dir), max_batches=max_batches)
    return layer.file_audit()


def silver_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Cast, flag and deduplicate the raw transactions for each ingestion date in a range.

    Unparseable values become null, and invalid rows are flagged but kept. The latest ingested row
    is kept per date and id. Only the partitions in the range are read, overwritten and returned.
    """
    inputs = Warehouse(spark, data_dir, store)
    layer = silver.SilverLayer(inputs.store)
    return layer.clean_days(
        inputs.raw, inputs.warehouses, DateFilter(first_day, last_day)
    )


def silver_merge(
    spark: SparkSession, data_dir: str, *, store: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally upsert the cleaned daily data into a table with one row per transaction.

    The latest ingested row wins, which applies late corrections and deduplicates across days.
    Loads are idempotent and order-independent. Returns the merged table.
    """
    inputs = Warehouse(spark, data_dir, store)
    layer = silver.SilverLayer(inputs.store)
    for days in split_into_loads(silver.ingestion_days(inputs.raw), loads):
        load_df = inputs.raw.filter(
            DateFilter(days[0], days[-1]).include("ingestion_date")
        )
        layer.clean_and_merge(load_df, inputs.warehouses)
    return layer.merged.read()


def star_fact_conform(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Stage the cleaned transactions that fit the fact table, and store the rest with a reason.

    A row fits if it is complete, its warehouse, product and supplier are known, and its values are
    within the fact's lengths and precisions. The transactions are those that ``silver_merge`` has
    stored, or else the raw ones, cleaned in the same way. Returns the staged rows.
    """
    inputs = Warehouse(spark, data_dir, store)
    merged = silver.SilverLayer(inputs.store).merged
    staging = star.Staging(inputs.store)
    if merged.log.exists():
        staging.fill(merged.read(), inputs.products)
    else:
        staging.fill(
            silver.clean_across_days(inputs.raw, inputs.warehouses), inputs.products
        )
    return staging.accepted.read()


def fact_staging_append(
    spark: SparkSession, data_dir: str, *, store: str | None = None, runs: int = 2
) -> DataFrame:
    """Append new staged transactions to the fact table as its next batch.

    The load locks the table and is atomic, so retries and concurrent writers neither lose nor
    duplicate a transaction. It is executed ``runs`` times; only the first run appends any rows.
    Returns the full fact table.
    """
    inputs = Warehouse(spark, data_dir, store)
    staged_df = star_fact_conform(spark, data_dir, store=inputs.store.root)
    for _ in range(runs):
        star.append_staged(inputs.stored_fact(), staged_df)
    return inputs.fact


def dim_date(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    fiscal_start_month: int = 1,
    holidays: tuple[date, ...] = (),
) -> DataFrame:
    """Write the date dimension, with calendar and fiscal attributes, for the fact table's years.

    A fiscal year is named after the calendar year in which it ends. Returns one row per day.
    """
    inputs = Warehouse(spark, data_dir, store)
    table = inputs.store.table("star/dim_date", schemas.DATES)
    table.overwrite(build_date_dimension(inputs.fact, fiscal_start_month, holidays))
    return table.read()


def dim_suppliers(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    as_of: datetime = REPORT_TIME,
    idle_days: int = 90,
) -> DataFrame:
    """Write the supplier dimension, derived from products, transactions and deliveries.

    Every referenced supplier id gets a row, so joins to it drop no rows. The rating, from 0 to 5,
    is proportional to the in-full delivery rate. A supplier is inactive after ``idle_days``
    without a transaction. No source provides a country, so it is set to Unknown.
    """
    inputs = Warehouse(spark, data_dir, store)
    deliveries_df = get_completed_deliveries(events(inputs.records, DELIVERIES))
    suppliers_df = build_supplier_dimension(
        inputs.products, inputs.fact, deliveries_df, as_of, idle_days * DAY
    )
    table = inputs.store.table("star/dim_suppliers", schemas.SUPPLIERS)
    table.overwrite(suppliers_df)
    return table.read()


def gold_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write daily stock, days of supply, reorder flag and stockout risk from reported positions.

    Under seven days of supply triggers a reorder, and under three is high risk. Only dates in the
    range are rebuilt. Returns the stored table: one row per date, warehouse and product.
    """
    inputs = Warehouse(spark, data_dir, store)
    layer = GoldLayer(inputs.store)
    layer.rebuild_reported(inputs.positions, DateFilter(first_day, last_day))
    return layer.reported.read()


def gold_snapshot_from_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Write the daily snapshot with stock and sales rate derived from the fact table.

    Reported stock positions are not needed. Dates before ``first_day`` are left unchanged. Returns
    the stored table: one row per warehouse, product and day with a stock movement.
    """
    inputs = Warehouse(spark, data_dir, store)
    layer = GoldLayer(inputs.store)
    layer.rebuild_derived(inputs.fact, first_day)
    return layer.read_derived()


def _ingest(
    inputs: Warehouse, landing_dir: str | None, source_system: str
) -> DataFrame:
    layer = BronzeLayer(inputs.store)
    layer.ingest(inputs.landing(landing_dir, streamed=False), source_system)
    return layer.read([source_system])
