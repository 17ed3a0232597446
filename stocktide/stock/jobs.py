"""Built-in stock reporting jobs that run on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.times import MonthRange
from stocktide.session import get_shuffle_partitions
from stocktide.sources.inputs import REPORT_DAY, REPORT_MONTHS, Inputs
from stocktide.sources.topics import DELIVERIES, events
from stocktide.stock import (
    aging,
    assortment,
    balances,
    planning,
    replenishment,
    valuation,
)
from stocktide.stock.shrinkage import ColocatedFacts, compute_count_variances
from stocktide.streaming.deliveries import get_completed_deliveries
from stocktide.warehouse import Warehouse

_LAST_QUARTER = MonthRange(REPORT_DAY, 3)


def on_hand_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first_day: date = _LAST_QUARTER.start,
    last_day: date = REPORT_DAY,
) -> DataFrame:
    """Compute end-of-day stock for every day in a period, including days without movements.

    The balance covers the full transaction history and may be negative. Returns one row per day,
    warehouse and product, starting at the product's first movement in that warehouse.
    """
    return balances.on_hand(Warehouse(spark, data_dir, store).fact, first_day, last_day)


def trailing_sales_7d(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Compute each product's trailing seven-day sales rate per warehouse and day.

    The window uses calendar days. Only days with a sale in their window are returned.
    """
    return balances.compute_trailing_sales(Warehouse(spark, data_dir, store).fact)


def month_end_stock_value(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    last_month: date = REPORT_DAY,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Report month-end stock quantity and value by warehouse and category.

    Stock is valued at its latest unit cost. Months without movements are forward-filled.
    """
    inputs = Warehouse(spark, data_dir, store)
    period = MonthRange(last_month, months)
    return valuation.calculate_month_end_value(
        inputs.fact, inputs.warehouses, inputs.products, period
    )


def moving_average_cost(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Value stock at moving average cost per warehouse and product.

    Each receipt updates the weighted average cost of the stock on hand, over the full history.
    Products with no receipts have no cost.
    """
    return valuation.calculate_moving_average_value(
        Warehouse(spark, data_dir, store).fact
    )


def stock_aging(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Report the age and FIFO value of stock on hand.

    Aged stock with no recent sales is a candidate for write-down. Returns one row per warehouse
    and product in stock at the end of ``day``, with units broken down by age band.
    """
    return aging.compute_stock_aging(Warehouse(spark, data_dir, store).fact, day)


def inventory_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    last_month: date = REPORT_DAY,
    months: int = 12,
) -> DataFrame:
    """Report inventory turnover per warehouse and category for a period.

    Turnover is the cost of sales divided by the average month-end stock value. Low turnover
    indicates capital tied up in inventory.
    """
    inputs = Warehouse(spark, data_dir, store)
    period = MonthRange(last_month, months)
    return assortment.compute_turnover(
        inputs.fact, inputs.warehouses, inputs.products, period
    )


def abc_xyz_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    last_month: date = REPORT_DAY,
    months: int = 12,
) -> DataFrame:
    """Classify each warehouse's products by sales share and demand variability.

    Class A covers the top 80% of sales value and needs the closest monitoring; class C covers
    the bottom 5%. Class X products have stable monthly demand, while class Z products have
    erratic demand.
    """
    return assortment.classify_abc_xyz(
        Warehouse(spark, data_dir, store).fact, MonthRange(last_month, months)
    )


def reorder_points(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    last_day: date = REPORT_DAY,
    history_days: int = 91,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the safety stock and reorder point for each product a warehouse sells.

    Both are derived from recent daily sales and supplier lead times. ``service_level`` is the
    target probability of avoiding a stockout before the delivery arrives.
    """
    inputs = Warehouse(spark, data_dir, store)
    demand_df = planning.daily_demand(inputs.fact, last_day, history_days)
    deliveries_df = get_completed_deliveries(events(inputs.records, DELIVERIES))
    return planning.compute_reorder_points(
        demand_df, inputs.products, deliveries_df, service_level
    )


def stock_transfer_plan(
    spark: SparkSession, data_dir: str, *, keep_days: int = 14
) -> DataFrame:
    """Propose transfers within each region that cover shortages from other warehouses' surplus.

    Transfers are faster than supplier orders. A warehouse only sends stock in excess of
    ``keep_days`` days of supply. Returns one row per product, source and destination warehouse.
    """
    inputs = Inputs(spark, data_dir)
    return planning.plan_transfers(inputs.positions, inputs.warehouses, keep_days)


def reorder_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the products each warehouse must reorder, with supplier and shortfall quantity.

    Includes products with less than seven days of supply on the latest reported day, ranked by
    ascending days of supply.
    """
    inputs = Inputs(spark, data_dir)
    return replenishment.build_reorder_list(inputs.positions, inputs.products)


def stockout_risk_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of stockout risk per warehouse and product.

    A long period indicates a replenishment problem rather than a single late delivery. Returns
    one row per run of consecutive days with less than three days of supply.
    """
    return replenishment.find_stockout_risk_periods(Inputs(spark, data_dir).positions)


def warehouse_stock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse's daily stock, value, capacity utilization and at-risk products.

    Returns one row per reported day and known warehouse.
    """
    inputs = Inputs(spark, data_dir)
    return replenishment.compute_warehouse_health(inputs.positions, inputs.warehouses)


def stock_count_variance(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Reconcile physical stock counts with the book balance at the time of each count.

    Uses each product's latest count per day. New variance is the change in variance since the
    previous count; a negative value is shrinkage, valued at the latest cost.
    """
    inputs = Warehouse(spark, data_dir, store)
    return compute_count_variances(inputs.table("stock_counts"), inputs.fact)


def warehouse_shrinkage(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Report each warehouse's monthly shrinkage against its cost of sales, from co-located facts.

    Movements and count variances are bucketed identically, so the report aggregates and joins
    them without a shuffle. ``buckets`` defaults to the number of shuffle partitions.
    """
    inputs = Warehouse(spark, data_dir, store)
    star_store = inputs.store.section("star")
    counts_df = inputs.table("stock_counts")
    facts = ColocatedFacts.build(
        star_store, inputs.fact, counts_df, buckets or get_shuffle_partitions(spark)
    )
    return facts.monthly_shrinkage(inputs.warehouses)
