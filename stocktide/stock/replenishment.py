"""Replenishment and stock health reports built from reported warehouse stock positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.inventory import (
    HIGH_RISK_DAYS,
    WAREHOUSE_PRODUCT_KEY,
    REORDER_DAYS,
    DaysOfSupply,
)
from stocktide.layers.gold import (
    get_latest_snapshot_date,
    get_latest_stock,
    aggregate_reported_stock,
)
from stocktide.operators.joins import join_dimension
from stocktide.operators.ordered import split_into_balanced_chunks

_SUPPLY = DaysOfSupply("total_quantity")


def build_reorder_list(positions: DataFrame, products: DataFrame) -> DataFrame:
    """Return products to reorder as of the latest snapshot, ranked by urgency per warehouse."""
    low_stock = (
        get_latest_stock(positions)
        .filter(_SUPPLY.lasts_less_than(REORDER_DAYS))
        .select(
            *WAREHOUSE_PRODUCT_KEY,
            "total_quantity",
            _SUPPLY.days().alias("days_of_supply"),
            _SUPPLY.risk().alias("stockout_risk"),
            _SUPPLY.units_short_of(REORDER_DAYS).alias("shortfall_units"),
            _SUPPLY.days_to_six_places().alias("urgency"),
        )
    )
    chunks, urgency_order = split_into_balanced_chunks(
        low_stock, ["warehouse_id"], ["urgency", "product_id"]
    )
    ranked = urgency_order.with_rank(chunks, "priority")
    product_lookup = products.select("product_id", "sku", "supplier")
    # Each product has at most one row per warehouse here, so the join key is not skewed.
    return ranked.join(product_lookup, "product_id", "left").select(
        *WAREHOUSE_PRODUCT_KEY,
        "sku",
        "supplier",
        "total_quantity",
        "days_of_supply",
        "stockout_risk",
        "shortfall_units",
        F.col("priority").cast("int"),
    )


def find_stockout_risk_periods(positions: DataFrame) -> DataFrame:
    """Find periods of consecutive days at high stockout risk; an unreported day ends a period."""
    stock = aggregate_reported_stock(positions.dropna(subset=WAREHOUSE_PRODUCT_KEY))
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*WAREHOUSE_PRODUCT_KEY).orderBy("snapshot_date")
    )
    return (
        stock.filter(_SUPPLY.lasts_less_than(HIGH_RISK_DAYS))
        .withColumn("spell", F.date_sub("snapshot_date", row_number))
        .groupBy(*WAREHOUSE_PRODUCT_KEY, "spell")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.count("*").alias("spell_days"),
            F.count_if(F.col("total_quantity") <= 0).alias("empty_days"),
        )
        .withColumn(
            "is_ongoing",
            F.col("end_date") == F.lit(get_latest_snapshot_date(positions)),
        )
        .drop("spell")
    )


def compute_warehouse_health(positions: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute daily quantity, value, utilization and low-stock product counts per warehouse."""
    has_product_id = F.col("product_id").isNotNull()
    daily_totals = (
        aggregate_reported_stock(positions)
        .groupBy("snapshot_date", "warehouse_id")
        .agg(
            F.sum("total_quantity").cast("decimal(28,2)").alias("units"),
            F.sum("total_value").alias("total_value"),
            F.count_if(has_product_id).alias("products"),
            F.count_if(has_product_id & _SUPPLY.lasts_less_than(REORDER_DAYS)).alias(
                "short"
            ),
            F.count_if(has_product_id & _SUPPLY.lasts_less_than(HIGH_RISK_DAYS)).alias(
                "at_risk"
            ),
        )
    )
    warehouse_lookup = warehouses.select("warehouse_id", "region", "capacity")
    utilization_pct = F.when(
        F.col("capacity") > 0, F.col("units").cast("double") * 100 / F.col("capacity")
    )
    return join_dimension(daily_totals, warehouse_lookup, "warehouse_id").select(
        "snapshot_date",
        "warehouse_id",
        "region",
        F.col("units").alias("total_quantity"),
        "total_value",
        utilization_pct.alias("utilization_pct"),
        "products",
        F.col("short").alias("reorder_products"),
        F.col("at_risk").alias("high_risk_products"),
    )
