"""Pipeline jobs that run on a directory of input tables."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.times import DateFilter, MonthRange, as_utc, month_start
from stocktide.layers.silver import SilverLayer
from stocktide.layers.star import Staging, append_staged
from stocktide.plans.audit import audit_load
from stocktide.plans.finance import FinancePipeline
from stocktide.plans.medallion import MedallionPipeline
from stocktide.reports.trends import compute_year_over_year
from stocktide.sources.inputs import REPORT_MONTHS, REPORT_TIME
from stocktide.sources.landing import LandingFolder
from stocktide.warehouse import Warehouse

log = logging.getLogger(__name__)


def medallion_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Process new files through bronze, silver and the quality tests, and return the daily snapshot.

    Files are read from ``landing_dir`` if given, otherwise from the ``landing_files`` table.
    Test failures are recorded but don't fail the run. An interrupted run is completed by the next
    one, and a run with no new data is a no-op.
    """
    warehouse = Warehouse(spark, data_dir, store)
    pipeline = MedallionPipeline(
        warehouse.store, warehouse.warehouses, warehouse.table("inventory_raw")
    )
    return pipeline.run(warehouse.landing(landing_dir))


def finance_close(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    landing_dir: str | None = None,
    time_in_names: bool = False,
    as_of: datetime = REPORT_TIME,
    hot_months: int = 36,
    last_month: date = REPORT_TIME.date(),
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Load new files into the fact table, update the monthly summary and build the trend report.

    Previously loaded transactions are never updated. Fact rows older than ``hot_months`` are
    archived without affecting reports. With ``time_in_names``, file names in ``landing_dir`` start
    with their arrival time in Unix microseconds. Returns the trend report with transaction counts.
    """
    warehouse = Warehouse(spark, data_dir, store)
    landing = warehouse.landing(landing_dir)
    if landing_dir and time_in_names:
        arrival_micros = F.regexp_extract("_metadata.file_name", r"^-?\d+", 0).cast(
            "long"
        )
        landing = LandingFolder(
            spark, landing_dir, arrived_at=F.timestamp_micros(arrival_micros)
        )
    FinancePipeline(warehouse).run(
        landing, archive_before=month_start(as_utc(as_of), -hot_months)
    )
    warehouse.name_tables()
    summary_df = spark.table("gold_monthly_summary")
    warehouses_df = spark.table("star_warehouses")
    return compute_year_over_year(
        summary_df, warehouses_df, MonthRange(last_month, months), "transaction_count"
    )


def layer_load_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    runs: int = 2,
    gate: bool = False,
) -> DataFrame:
    """Load bronze into the fact table, register all tables for SQL, and reconcile record counts.

    Each record is classified as a same-day duplicate, superseded on another day, rejected, already
    loaded, or appended. The load runs ``runs`` times; 0 audits the store without loading. A failed
    reconciliation is logged, or raises ``QualityError`` if ``gate`` is set.
    """
    warehouse = Warehouse(spark, data_dir, store)
    silver = SilverLayer(warehouse.store)
    staging = Staging(warehouse.store)
    fact = warehouse.stored_fact()
    for _ in range(runs):
        # Bronze is append-only, so its row count shows whether there is new data to clean.
        progress = {"raw records": warehouse.raw.count()}
        if not staging.rejected.current().covers(progress):
            silver.merge_load(
                silver.clean_days(warehouse.raw, warehouse.warehouses, DateFilter())
            )
            staging.fill(silver.merged.read(), warehouse.products, progress)
        append_staged(fact, staging.accepted.read())

    warehouse.name_tables()
    initial_batch_id = (
        fact.hot.read(fact.hot.version(1)).agg(F.max("batch_id")).first()[0]
    )
    result = audit_load(spark, initial_batch_id)
    if gate:
        result.raise_if_failed()
    level = logging.INFO if result.passed else logging.WARNING
    log.log(level, "every raw record is accounted for: %s", result.passed)
    return result.report.drop(result.passed_column)
