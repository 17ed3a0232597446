"""Stock aging, used by finance to determine inventory write-downs."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.inventory import (
    WAREHOUSE_PRODUCT_KEY,
    is_receipt,
    is_sale,
    signed_quantity,
    value_at_cost,
)
from stocktide.functions.times import DAY, timestamp_literal, utc_date

# Lower bound of each age band, in days. The last band has no upper bound.
AGE_BANDS = (0, 30, 90, 365)


def compute_stock_aging(transactions_df: DataFrame, as_of_date: date) -> DataFrame:
    """Compute the age and FIFO value of stock on hand at the end of ``as_of_date``.

    Under FIFO, stock on hand comes from the latest receipts. Each day's receipts form one lot at
    their average cost, which limits the window to one row per day even for high-volume products.
    Stock in excess of total receipts comes from returns and adjustments; it is assigned no age
    or value and is reported as ``units_without_receipt``.
    """
    lots_df = _with_remaining_units(_aggregate_daily_lots(transactions_df, as_of_date))
    units_left = F.col("units_left")
    age_days = F.datediff(F.lit(as_of_date), "day")
    lot_unit_cost = F.try_divide(F.col("received_value").cast("double"), "received")
    return lots_df.groupBy(*WAREHOUSE_PRODUCT_KEY).agg(
        _cast_quantity(F.max("on_hand")).alias("quantity_on_hand"),
        F.zeroifnull(F.sum(units_left * lot_unit_cost)).alias("fifo_value"),
        F.try_divide(
            F.sum(units_left * age_days).cast("double"), F.sum(units_left)
        ).alias("avg_age_days"),
        F.min(F.when(units_left > 0, F.col("day"))).alias("oldest_receipt_date"),
        F.max(F.when(F.col("has_sale"), F.col("day"))).alias("last_sale_date"),
        *(
            _cast_quantity(F.sum(F.when(in_band, units_left).otherwise(0))).alias(name)
            for name, in_band in _build_age_band_conditions(age_days).items()
        ),
        _cast_quantity(F.max("on_hand") - F.sum(units_left)).alias(
            "units_without_receipt"
        ),
    )


def _aggregate_daily_lots(transactions_df: DataFrame, as_of_date: date) -> DataFrame:
    return (
        transactions_df.filter(
            F.col("transaction_timestamp") < timestamp_literal(as_of_date + DAY)
        )
        .groupBy(*WAREHOUSE_PRODUCT_KEY, utc_date("transaction_timestamp").alias("day"))
        .agg(
            F.sum(signed_quantity()).alias("moved"),
            F.sum(F.when(is_receipt(), F.col("quantity")).otherwise(0)).alias(
                "received"
            ),
            F.sum(F.when(is_receipt(), value_at_cost())).alias("received_value"),
            F.bool_or(is_sale()).alias("has_sale"),
        )
    )


def _with_remaining_units(lots_df: DataFrame) -> DataFrame:
    """Allocate stock on hand to lots, newest first, capped at each lot's received quantity."""
    window = Window.partitionBy(*WAREHOUSE_PRODUCT_KEY).orderBy(F.desc("day"))
    all_lots_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    newer_lots_window = window.rowsBetween(Window.unboundedPreceding, -1)
    unallocated_units = F.col("on_hand") - F.zeroifnull("received_later")
    return (
        lots_df.withColumns(
            {
                "on_hand": F.sum("moved").over(all_lots_window),
                "received_later": F.sum("received").over(newer_lots_window),
            }
        )
        .filter("on_hand > 0")
        .withColumn(
            "units_left", F.greatest(F.least("received", unallocated_units), F.lit(0))
        )
    )


def _build_age_band_conditions(age_days: Column) -> dict[str, Column]:
    bounded_bands = {
        f"units_{start}_to_{end - 1}_days": age_days.between(start, end - 1)
        for start, end in pairwise(AGE_BANDS)
    }
    return bounded_bands | {
        f"units_from_{AGE_BANDS[-1]}_days": age_days >= AGE_BANDS[-1]
    }


def _cast_quantity(quantity: Column) -> Column:
    return quantity.cast("decimal(28,2)")
