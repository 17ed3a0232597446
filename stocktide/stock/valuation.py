"""Inventory valuation at latest cost and moving average cost."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.inventory import (
    WAREHOUSE_PRODUCT_KEY,
    is_receipt,
    signed_quantity,
)
from stocktide.functions.times import MonthRange, timestamp_literal, utc_month
from stocktide.operators.folds import sum_per_key
from stocktide.operators.ordered import chunk_if_skewed
from stocktide.reports.monthly import SUMMARY_KEYS, with_dimensions

# The order in which a product's transactions are applied.
_TRANSACTION_ORDER = (
    "transaction_timestamp",
    "transaction_id",
    "transaction_type",
    "quantity",
    "unit_cost",
)


def calculate_month_end_value(
    fact: DataFrame, warehouses: DataFrame, products: DataFrame, months: MonthRange
) -> DataFrame:
    """Calculate closing stock per month, warehouse and category at each product's latest cost.

    A product's value changes only in months with transactions. These deltas are aggregated by
    category first, so inactive months are forward-filled per category rather than per product.
    """
    month = F.greatest(utc_month("transaction_timestamp"), F.lit(months.start))
    latest_transaction = F.max(
        F.struct("transaction_timestamp", "transaction_id", "unit_cost")
    )
    product_window = Window.partitionBy(*WAREHOUSE_PRODUCT_KEY).orderBy("month")
    product_months = (
        fact.filter(F.col("transaction_timestamp") < timestamp_literal(months.end))
        .groupBy(*WAREHOUSE_PRODUCT_KEY, month.alias("month"))
        .agg(
            F.sum(signed_quantity()).alias("moved"),
            latest_transaction["unit_cost"].alias("cost"),
        )
        .withColumn("value", F.sum("moved").over(product_window) * F.col("cost"))
        .withColumn(
            "revalued", F.col("value") - F.lag("value", 1, 0).over(product_window)
        )
    )

    category_window = Window.partitionBy("warehouse_id", "product_category").orderBy(
        "month"
    )
    next_change_month = F.coalesce(
        F.lead("month").over(category_window), F.lit(months.end)
    )
    closing_balances = (
        with_dimensions(product_months, warehouses, products)
        .groupBy(*SUMMARY_KEYS)
        .agg(F.sum("moved").alias("moved"), F.sum("revalued").alias("revalued"))
        .select(
            *SUMMARY_KEYS,
            F.sum("moved")
            .over(category_window)
            .cast("decimal(28,2)")
            .alias("closing_quantity"),
            F.sum("revalued").over(category_window).alias("closing_value"),
            F.add_months(next_change_month, -1).alias("through"),
        )
    )
    exploded_months = F.explode(F.expr("sequence(month, through, interval 1 month)"))
    return closing_balances.withColumn("month", exploded_months).drop("through")


def calculate_moving_average_value(fact: DataFrame) -> DataFrame:
    """Calculate the final quantity, moving average cost and value per warehouse and product.

    A receipt updates the cost ``c`` to ``kept * c + added``, where ``kept`` is the prior stock's
    share of the new total. These affine updates compose, so no single task has to process a hot
    key's full history: updates are composed within each chunk, then across chunks.
    """
    movements = fact.select(
        *WAREHOUSE_PRODUCT_KEY, *_TRANSACTION_ORDER, signed_quantity().alias("moved")
    )
    # Exact duplicates are adjacent in sort order, so they can be summed into one movement.
    sum_duplicates = partial(
        sum_per_key, keys=[*WAREHOUSE_PRODUCT_KEY, *_TRANSACTION_ORDER]
    )
    chunked, ordering = chunk_if_skewed(
        movements, WAREHOUSE_PRODUCT_KEY, _TRANSACTION_ORDER, merge_ties=sum_duplicates
    )
    with_balances = ordering.with_totals_before(
        chunked, {"stock_before": F.col("moved")}
    )

    order = [*_TRANSACTION_ORDER, "stock_before"]
    chunk_updates = _compose_cost_updates(
        _cost_steps(with_balances), ordering.chunk_keys, order
    )
    # Stock on hand before the first receipt is valued at that receipt's cost.
    average_cost = F.col("kept") * F.col("first_cost") + F.col("added")
    return _compose_cost_updates(
        chunk_updates, WAREHOUSE_PRODUCT_KEY, [ordering.chunk]
    ).select(
        *WAREHOUSE_PRODUCT_KEY,
        F.col("moved").cast("decimal(28,2)").alias("quantity_on_hand"),
        average_cost.alias("average_cost"),
        (F.col("moved") * average_cost).alias("stock_value"),
    )


def _cost_steps(booked: DataFrame) -> DataFrame:
    """Add each movement's average cost update coefficients. Negative stock has zero weight."""
    prior_qty = F.greatest(F.col("stock_before").cast("double"), F.lit(0.0))
    moved_qty = F.col("moved")
    cost = F.col("unit_cost").cast("double")
    return booked.withColumns(
        {
            "kept": F.when(is_receipt(), prior_qty / (prior_qty + moved_qty)).otherwise(
                1.0
            ),
            "added": F.when(
                is_receipt(), moved_qty / (prior_qty + moved_qty) * cost
            ).otherwise(0.0),
            "first_cost": F.when(is_receipt(), cost),
        }
    )


def _compose_cost_updates(
    updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compose each group's cost updates into one, weighting each by all later ``kept`` factors."""
    desc_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    later_rows_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    weighted = updates.withColumns(
        {
            "surviving": F.coalesce(
                F.product("kept").over(later_rows_window), F.lit(1.0)
            ),
            "age": F.row_number().over(desc_window),
        }
    )
    return weighted.groupBy(*keys).agg(
        F.product("kept").alias("kept"),
        F.sum(F.col("added") * F.col("surviving")).alias("added"),
        F.expr(
            "max_by(first_cost, age) filter (where first_cost is not null) as first_cost"
        ),
        F.sum("moved").alias("moved"),
    )
