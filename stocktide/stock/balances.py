"""Daily stock balances and sales derived from transactions.

Transactions are aggregated by day before any window function is applied, so window partition
size depends on the number of calendar days rather than on a product's transaction volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stocktide.functions.inventory import (
    WAREHOUSE_PRODUCT_KEY,
    SALES_RATE_DAYS,
    is_sale,
    signed_quantity,
)
from stocktide.functions.times import DAY, timestamp_literal, utc_date


def on_hand(transactions_df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute end-of-day stock for each day in a period, starting at a product's first movement."""
    day = utc_date("transaction_timestamp")
    # Roll all earlier history into the first day of the period as the opening balance.
    daily_movements_df = (
        transactions_df.filter(
            F.col("transaction_timestamp") < timestamp_literal(last_day + DAY)
        )
        .groupBy(*WAREHOUSE_PRODUCT_KEY, F.greatest(day, F.lit(first_day)).alias("day"))
        .agg(
            F.sum(signed_quantity()).alias("added"),
            F.sum(F.when(day >= first_day, signed_quantity()).otherwise(0)).alias(
                "moved"
            ),
        )
    )
    window = Window.partitionBy(*WAREHOUSE_PRODUCT_KEY).orderBy("day")
    balances_df = daily_movements_df.withColumns(
        {
            "quantity_on_hand": _running_sum("added", window).cast("decimal(28,2)"),
            "next_day": F.coalesce(F.lead("day").over(window), F.lit(last_day + DAY)),
        }
    )
    return _forward_fill_days(balances_df, "snapshot_date").selectExpr(
        "snapshot_date",
        *WAREHOUSE_PRODUCT_KEY,
        "if(snapshot_date = day, moved, 0) as net_movement",
        "quantity_on_hand",
    )


def compute_trailing_sales(transactions_df: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day units sold for dates with a sale in that window.

    Each day's sales produce a positive delta on that day and a negative delta seven days later.
    Only the deltas are sorted and summed; days with an unchanged total are forward-filled last.
    """
    deltas_df = (
        transactions_df.filter(is_sale())
        .groupBy(*WAREHOUSE_PRODUCT_KEY, utc_date("transaction_timestamp").alias("day"))
        .agg(F.sum("quantity").alias("sold"))
        .repartition(*WAREHOUSE_PRODUCT_KEY)
        .selectExpr(
            *WAREHOUSE_PRODUCT_KEY,
            f"stack(2, day, 1, sold, day + {SALES_RATE_DAYS}, -1, -sold) as (day, sign, units)",
        )
    )
    window = Window.partitionBy(*WAREHOUSE_PRODUCT_KEY).orderBy("day", "sign")
    trailing_sales_df = (
        deltas_df.withColumns(
            {
                "units_7d": _running_sum("units", window).cast("decimal(28,2)"),
                "sales_days": _running_sum("sign", window),
                "next_day": F.lead("day").over(window),
            }
        )
        .filter("sales_days > 0 and next_day > day")
        .withColumn(
            "avg_daily_sales_7d", F.col("units_7d").cast("double") / SALES_RATE_DAYS
        )
    )
    return _forward_fill_days(trailing_sales_df, "sales_date").selectExpr(
        "sales_date",
        *WAREHOUSE_PRODUCT_KEY,
        "if(sales_date = day and sign = 1, units, 0) as units_sold",
        "units_7d",
        "avg_daily_sales_7d",
    )


def _running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _forward_fill_days(df: DataFrame, date_column: str) -> DataFrame:
    """Repeat each row for every date from ``day`` (inclusive) to ``next_day`` (exclusive)."""
    offsets = F.sequence(F.lit(0), F.datediff("next_day", "day") - 1)
    return df.withColumn(date_column, F.explode(offsets)).withColumn(
        date_column, F.date_add("day", date_column)
    )
