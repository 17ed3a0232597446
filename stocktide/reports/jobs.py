"""Jobs that build monthly summaries and trend reports from a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.times import MonthRange
from stocktide.reports import monthly, trends
from stocktide.reports.refresh import (
    IncrementalSummary,
    RestatedSummary,
    read_latest_summary,
    plan_refresh_batches,
    get_summary_tables,
)
from stocktide.sources.inputs import REPORT_DAY, REPORT_MONTHS, Inputs
from stocktide.warehouse import Warehouse


def monthly_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    region: str = monthly.REPORT_REGION,
    since: date = monthly.REPORT_SINCE,
    rebuild: bool = False,
) -> DataFrame:
    """Materialize a region's monthly quantity and value per warehouse and product.

    An existing table is reused unless ``rebuild`` is set. Transactions for unknown products are
    excluded. Returns the stored table.
    """
    inputs = Warehouse(spark, data_dir, store)
    return monthly.materialize_product_totals(
        inputs.store,
        inputs.fact,
        inputs.warehouses,
        inputs.products,
        region,
        since,
        rebuild,
    ).read()


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    region: str = monthly.REPORT_REGION,
    since: date = monthly.REPORT_SINCE,
) -> DataFrame:
    """Return the sorted monthly report from the table materialized by ``monthly_inventory``.

    The fact table is scanned only if that table is missing. Rows are sorted by month and then by
    value, both descending.
    """
    product_totals = monthly_inventory(
        spark, data_dir, store=store, region=region, since=since
    )
    return monthly.format_report(product_totals)


def monthly_category_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    region: str = monthly.REPORT_REGION,
    since: date = monthly.REPORT_SINCE,
) -> DataFrame:
    """Report a region's monthly quantity and value by warehouse name and category.

    Reads the fact table directly and needs no materialized table. Rows are sorted by month and then
    by value, both descending.
    """
    inputs = Warehouse(spark, data_dir, store)
    return monthly.build_category_report(
        inputs.fact, inputs.warehouses, inputs.products, region, since
    )


def monthly_category_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    rebuild: bool = True,
) -> DataFrame:
    """Materialize totals per month, warehouse and category for the trend reports.

    The summary's size depends on that grain rather than on transaction volume, so reports on it run
    in seconds. If ``rebuild`` is false, an existing summary is reused. The summary written by
    ``summary_incremental_refresh`` is returned instead if it includes a later batch.
    """
    inputs = Warehouse(spark, data_dir, store)
    full_table, incremental_table = get_summary_tables(inputs.store)
    if rebuild or not (full_table.exists() or incremental_table.exists()):
        totals = monthly.compute_category_totals(
            inputs.fact, inputs.warehouses, inputs.products
        )
        full_table.overwrite(totals.sortWithinPartitions("month"))
    return read_latest_summary(inputs.store)


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, *, store: str | None = None, refreshes: int = 3
) -> DataFrame:
    """Incrementally refresh the monthly summary from new fact batches.

    The backlog is split into ``refreshes`` steps. Each rewrites only the affected month partitions,
    including older ones with late-arriving rows. The last step is submitted twice to simulate a
    retry and is applied only once.
    """
    inputs = Warehouse(spark, data_dir, store)
    summary = IncrementalSummary(inputs.store, inputs.warehouses, inputs.products)
    batch_cutoffs = plan_refresh_batches(summary.table, inputs.fact, refreshes)
    for last_batch in batch_cutoffs + batch_cutoffs[-1:]:
        summary.refresh(inputs.fact, through_batch=last_batch)
    return summary.table.read()


def summary_restatement(
    spark: SparkSession, data_dir: str, *, store: str | None = None, refreshes: int = 3
) -> DataFrame:
    """Refresh a monthly summary in which corrections supersede the original transactions.

    Rows that share a transaction ID are versions of one transaction, and only the last one loaded
    counts. The previous version's contribution is reversed, even if it falls in another month.
    """
    inputs = Warehouse(spark, data_dir, store)
    summary = RestatedSummary(inputs.store, inputs.warehouses, inputs.products)
    for last_batch in plan_refresh_batches(summary.table, inputs.fact, refreshes):
        summary.refresh(inputs.fact, through_batch=last_batch)
    return summary.table.read()


def yoy_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    last_month: date = REPORT_DAY,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Report year-over-year value by month, warehouse and category from the summary.

    The summary is built only if it is missing. If the same month of the prior year has no rows, the
    comparison is null, with no fallback to another month.
    """
    summary = monthly_category_summary(spark, data_dir, store=store, rebuild=False)
    warehouses = Inputs(spark, data_dir).warehouses
    return trends.compute_year_over_year(
        summary, warehouses, MonthRange(last_month, months)
    )


def yoy_top_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    last_month: date = REPORT_DAY,
    months: int = REPORT_MONTHS,
    places: int = 5,
) -> DataFrame:
    """Rank warehouse and category pairs by their year-over-year increase or decrease in value.

    Returns the top ``places`` rows per month, region and direction. Uses the materialized summary
    if a store is available.
    """
    period = MonthRange(last_month, months)
    summary = _load_summary(spark, data_dir, store, period.with_year_before())
    return trends.find_top_movers(
        summary, Inputs(spark, data_dir).warehouses, period, places
    )


def executive_rollup(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Report quarterly quantity and value by region and category, with all subtotals.

    All levels are computed in a single pass, so dashboard figures always reconcile. Uses the
    materialized summary if a store is available.
    """
    summary = _load_summary(spark, data_dir, store)
    return trends.compute_quarterly_rollup(summary, Inputs(spark, data_dir).warehouses)


def value_trend_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    last_month: date = REPORT_DAY,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Fit a linear trend to the monthly value of each warehouse and category.

    The slope measures growth or decline, and ``r_squared`` the goodness of fit. Months without rows
    count as 0. Uses the materialized summary if a store is available.
    """
    period = MonthRange(last_month, months)
    return trends.fit_trend_lines(_load_summary(spark, data_dir, store, period), period)


def active_products_approx(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Estimate distinct products with transactions per region, by month and trailing 12 months.

    The estimates use HyperLogLog sketches and are typically accurate to within 1%.
    """
    inputs = Warehouse(spark, data_dir, store)
    return trends.active_products(inputs.fact, inputs.warehouses)


def _load_summary(
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    period: MonthRange | None = None,
) -> DataFrame:
    """Load the materialized summary or, without a store, aggregate fact rows for ``period``."""
    inputs = Warehouse(spark, data_dir, store)
    if inputs.has_store:
        return monthly_category_summary(spark, data_dir, store=store, rebuild=False)
    fact = (
        monthly.between(inputs.fact, period.start, period.end)
        if period
        else inputs.fact
    )
    return monthly.compute_category_totals(fact, inputs.warehouses, inputs.products)
