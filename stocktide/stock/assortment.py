"""Assortment analysis per warehouse: ABC/XYZ classification and inventory turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.inventory import WAREHOUSE_PRODUCT_KEY, is_sale
from stocktide.functions.times import MonthRange
from stocktide.operators.joins import join_dimension
from stocktide.operators.ordered import split_into_balanced_chunks
from stocktide.reports.monthly import (
    add_up,
    between,
    compute_category_totals,
    compute_contributions,
)
from stocktide.stock.valuation import calculate_month_end_value

# Cumulative percentage of a warehouse's sales covered by class A, and by classes A and B.
A_PERCENT, B_PERCENT = 80, 95
# Maximum coefficient of variation (stddev / mean) of monthly sales for classes X and Y.
X_VARIATION, Y_VARIATION = 0.5, 1.0


def classify_abc_xyz(fact_df: DataFrame, period: MonthRange) -> DataFrame:
    """Classify each warehouse's products by sales share (ABC) and demand variability (XYZ).

    Sales are valued at cost, and products without positive net sales are excluded. A product whose
    sales push the cumulative total past a threshold stays in the higher class.
    """
    sales_df = _aggregate_product_sales(fact_df, period).withColumn(
        "_rank_by", -F.col("sales_value")
    )
    chunked_df, sales_ordering = split_into_balanced_chunks(
        sales_df, ["warehouse_id"], ["_rank_by", "product_id"]
    )
    ranked_df = sales_ordering.with_totals_before(
        chunked_df, {"products_ahead": F.lit(1), "value_ahead": F.col("sales_value")}
    )
    totals_df = chunked_df.groupBy("warehouse_id").agg(
        F.sum("sales_value").alias("all_value")
    )

    preceding_value = F.col("value_ahead")
    total_value = F.col("all_value")
    variation = F.col("variation")
    return join_dimension(ranked_df, totals_df, "warehouse_id").select(
        *WAREHOUSE_PRODUCT_KEY,
        (F.col("products_ahead") + 1).alias("sales_rank"),
        "sales_value",
        ((preceding_value + F.col("sales_value")).cast("double") / total_value).alias(
            "cumulative_share"
        ),
        F.when(preceding_value * 100 < total_value * A_PERCENT, "A")
        .when(preceding_value * 100 < total_value * B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
        "variation",
        F.when(variation <= X_VARIATION, "X")
        .when(variation <= Y_VARIATION, "Y")
        .otherwise("Z")
        .alias("xyz_class"),
    )


def compute_turnover(
    fact_df: DataFrame,
    warehouses_df: DataFrame,
    products_df: DataFrame,
    period: MonthRange,
) -> DataFrame:
    """Compute turnover (cost of sales / average month-end stock value) per warehouse and category.

    ``turns`` is null unless the stock value is positive; ``days_in_stock`` also requires sales.
    """
    sales_df = between(fact_df.filter(is_sale()), period.start, period.end)
    category_sales_df = compute_category_totals(sales_df, warehouses_df, products_df)
    month_end_stock_df = calculate_month_end_value(
        fact_df, warehouses_df, products_df, period
    )
    stock_value = F.col("avg_stock_value")
    turns = F.col("turns")
    return (
        month_end_stock_df.unionByName(category_sales_df, allowMissingColumns=True)
        .groupBy("warehouse_id", "product_category")
        .agg(
            F.zeroifnull(F.sum("total_value")).alias("cost_of_sales"),
            (F.sum("closing_value").cast("double") / period.count).alias(
                "avg_stock_value"
            ),
        )
        .withColumn(
            "turns", F.when(stock_value > 0, F.col("cost_of_sales") / stock_value)
        )
        .withColumn(
            "days_in_stock", F.when(turns > 0, (period.end - period.start).days / turns)
        )
    )


def _aggregate_product_sales(fact_df: DataFrame, period: MonthRange) -> DataFrame:
    """Compute sales value and monthly coefficient of variation per warehouse and product.

    Months without sales count as 0. They do not affect the sums, so need no generated rows.
    """
    sales_df = between(fact_df.filter(is_sale()), period.start, period.end)
    monthly_quantity = F.col("total_quantity")
    totals_df = (
        add_up(compute_contributions(sales_df), ["month", *WAREHOUSE_PRODUCT_KEY])
        .groupBy(*WAREHOUSE_PRODUCT_KEY)
        .agg(
            F.sum("total_value").alias("sales_value"),
            F.sum(monthly_quantity).alias("units"),
            F.sum(monthly_quantity * monthly_quantity).alias("squares"),
        )
        .filter("sales_value > 0 and units > 0")
    )
    units_squared = totals_df.units * totals_df.units
    variation = F.sqrt(
        (totals_df.squares * period.count - units_squared).cast("double")
        / units_squared
    )
    return totals_df.select(
        *WAREHOUSE_PRODUCT_KEY, "sales_value", variation.alias("variation")
    )
