"""Inventory planning: reorder points and inter-warehouse stock transfers."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.inventory import (
    WAREHOUSE_PRODUCT_KEY,
    REORDER_DAYS,
    DaysOfSupply,
    is_sale,
)
from stocktide.functions.times import DAY, HOUR, utc_date
from stocktide.layers.gold import get_latest_stock
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize
from stocktide.reports.monthly import between

_REGION_PRODUCT_KEYS = ("region", "product_id")


def daily_demand(fact_df: DataFrame, last_day: date, history_days: int) -> DataFrame:
    """Compute daily sales mean and variance per warehouse and product; missing days count as 0."""
    sales_df = between(
        fact_df.filter(is_sale()), last_day - (history_days - 1) * DAY, last_day + DAY
    )
    units_sold = F.col("sold")
    variance_numerator = F.sum(units_sold * units_sold) * history_days - F.sum(
        units_sold
    ) * F.sum(units_sold)
    return (
        sales_df.groupBy(*WAREHOUSE_PRODUCT_KEY, utc_date("transaction_timestamp"))
        .agg(F.sum("quantity").alias("sold"))
        .groupBy(*WAREHOUSE_PRODUCT_KEY)
        .agg(
            (F.sum(units_sold).cast("double") / history_days).alias("daily_demand"),
            (variance_numerator.cast("double") / history_days**2).alias(
                "demand_variance"
            ),
        )
        .filter("daily_demand > 0")
    )


def compute_reorder_points(
    demand_df: DataFrame,
    products_df: DataFrame,
    deliveries_df: DataFrame,
    service_level: float,
) -> DataFrame:
    """Compute reorder points that cover lead time demand with probability ``service_level``.

    Lead time demand is assumed to be normally distributed, with variance from both
    ``daily_demand`` and the supplier's ``lead_hours``. If a product's supplier is unknown or has
    no deliveries, lead time statistics across all suppliers are used as a fallback.
    """
    lead_days = F.col("lead_hours") / (DAY / HOUR)
    lead_stats = F.struct(
        F.avg(lead_days).alias("days"), F.var_pop(lead_days).alias("variance")
    )
    lead_stats_df = materialize(
        deliveries_df.rollup("supplier_id").agg(lead_stats.alias("lead"))
    )
    global_lead_stats = (
        lead_stats_df.filter("supplier_id is null").select("lead").scalar()
    )
    product_lead_stats_df = join_dimension(
        products_df.select("product_id", "supplier_id"),
        lead_stats_df,
        "supplier_id",
        "left",
    )

    avg_demand = F.col("daily_demand")
    avg_lead_days = F.col("lead.days")
    variance = avg_lead_days * F.col(
        "demand_variance"
    ) + avg_demand * avg_demand * F.col("lead.variance")
    safety_stock = NormalDist().inv_cdf(service_level) * F.sqrt(variance)
    # Each product has at most one row per warehouse, so the join key is not skewed.
    return (
        demand_df.join(product_lead_stats_df, "product_id", "left")
        .withColumns(
            {
                "has_own_lead_time": F.isnotnull("lead"),
                "lead": F.coalesce("lead", global_lead_stats),
            }
        )
        .select(
            *WAREHOUSE_PRODUCT_KEY,
            "supplier_id",
            "daily_demand",
            avg_lead_days.alias("lead_days"),
            "has_own_lead_time",
            safety_stock.alias("safety_stock"),
            (avg_demand * avg_lead_days + safety_stock).alias("reorder_point"),
        )
    )


def plan_transfers(
    positions_df: DataFrame, warehouses_df: DataFrame, keep_days: int
) -> DataFrame:
    """Plan transfers from warehouses with a surplus to those with a shortage in the same region.

    Destinations are replenished up to the reorder threshold, and sources retain ``keep_days`` days
    of supply. The most urgent shortage is filled first, from the largest surplus.

    Shortages and surpluses are each mapped to consecutive ranges of cumulative units. Each overlap
    of a shortage and a surplus range is one transfer, so no zero-quantity pairs are generated.
    """
    if keep_days < REORDER_DAYS:
        raise ValueError(
            f"a warehouse must keep at least {REORDER_DAYS} days, not {keep_days}"
        )
    warehouse_id = F.col("warehouse_id")
    boundaries_df = (
        _build_allocation_ranges(positions_df, warehouses_df, keep_days)
        .groupBy(*_REGION_PRODUCT_KEYS, "end")
        .agg(
            F.max(F.when(~F.col("is_short"), warehouse_id)).alias("giver"),
            F.max(F.when(F.col("is_short"), warehouse_id)).alias("taker"),
        )
    )
    descending_window = Window.partitionBy(*_REGION_PRODUCT_KEYS).orderBy(F.desc("end"))
    return boundaries_df.select(
        *_REGION_PRODUCT_KEYS,
        F.last("giver", ignorenulls=True)
        .over(descending_window)
        .alias("from_warehouse_id"),
        F.last("taker", ignorenulls=True)
        .over(descending_window)
        .alias("to_warehouse_id"),
        (F.col("end") - F.lead("end", 1, 0).over(descending_window)).alias("units"),
    ).dropna(subset=["from_warehouse_id", "to_warehouse_id"])


def _build_allocation_ranges(
    positions_df: DataFrame, warehouses_df: DataFrame, keep_days: int
) -> DataFrame:
    """Compute the cumulative range ``end`` of each shortage and surplus per region and product.

    Each group has at most one row per warehouse, and all steps on it share a single shuffle.
    """
    supply = DaysOfSupply("total_quantity")
    is_short = supply.lasts_less_than(REORDER_DAYS)
    shortage = supply.units_short_of(REORDER_DAYS)
    surplus = supply.units_beyond(keep_days)
    priority_window = Window.partitionBy(*_REGION_PRODUCT_KEYS, "is_short").orderBy(
        F.when(is_short, supply.days_to_six_places()), F.desc("units"), "warehouse_id"
    )
    return (
        join_dimension(
            get_latest_stock(positions_df),
            warehouses_df.select("warehouse_id", "region"),
            "warehouse_id",
        )
        .withColumns(
            {
                "is_short": is_short,
                "units": F.when(is_short, shortage).otherwise(surplus),
            }
        )
        .filter("units > 0")
        .repartition(*_REGION_PRODUCT_KEYS)
        .withColumn("end", F.sum("units").over(priority_window))
    )
