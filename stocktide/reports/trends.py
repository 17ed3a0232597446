"""Trend reports. All except ``active_products`` read the monthly category summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.inventory import WAREHOUSE_PRODUCT_KEY
from stocktide.functions.times import MonthRange, month_index, utc_month
from stocktide.operators.joins import fits_broadcast, join_dimension

_SERIES_KEYS = ("warehouse_id", "product_category")

# HLL sketches with 2**14 registers have a standard error below 1% and use at most 16 KB each.
_SKETCH_BITS = 14


def compute_year_over_year(
    summary: DataFrame, warehouses: DataFrame, period: MonthRange, *extra_measures: str
) -> DataFrame:
    """Compare each month's value with the same month of the prior year, where available."""
    warehouse_names = warehouses.select("warehouse_id", "warehouse_name")
    enriched_df = join_dimension(
        _with_prior_year(summary, period), warehouse_names, "warehouse_id"
    )
    pct_change = F.try_divide(
        F.col("yoy_change").cast("double") * 100, F.abs("prior_year_value")
    )
    return enriched_df.select(
        "month",
        "warehouse_id",
        "warehouse_name",
        "product_category",
        *extra_measures,
        "total_quantity",
        "total_value",
        "prior_year_value",
        "yoy_change",
        pct_change.alias("yoy_pct"),
    )


def find_top_movers(
    summary: DataFrame, warehouses: DataFrame, period: MonthRange, top_n: int
) -> DataFrame:
    """Return the largest year-over-year increases and decreases in value per month and region."""
    changed_df = _with_prior_year(summary, period).filter("yoy_change != 0")
    regions = warehouses.select("warehouse_id", "region")
    partition_keys = ("month", "region", "direction")
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.abs("yoy_change").desc(), *_SERIES_KEYS
    )
    return (
        join_dimension(changed_df, regions, "warehouse_id")
        .withColumn(
            "direction", F.when(F.col("yoy_change") > 0, "up").otherwise("down")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*partition_keys, "place", *_SERIES_KEYS, "total_value", "yoy_change")
    )


def compute_quarterly_rollup(summary: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute quarterly totals by region and category, with subtotals and a grand total."""
    regions = warehouses.select("warehouse_id", "region")
    enriched_df = join_dimension(summary, regions, "warehouse_id").withColumn(
        "quarter_start", F.trunc("month", "quarter")
    )
    # Must be in grouping ID order, because grouping_id() indexes into the keys.
    grouping_sets = {
        "region_category": ["quarter_start", "region", "product_category"],
        "region": ["quarter_start", "region"],
        "category": ["quarter_start", "product_category"],
        "total": ["quarter_start"],
    }
    rollup_df = enriched_df.groupingSets(
        list(grouping_sets.values()), *grouping_sets["region_category"]
    ).agg(
        F.lit(list(grouping_sets))[F.grouping_id()].alias("grain"),
        F.sum("total_quantity").cast("decimal(28,2)").alias("total_quantity"),
        F.sum("total_value").alias("total_value"),
        F.count_distinct("warehouse_id").alias("active_warehouses"),
    )
    value = F.col("total_value").cast("double")
    grand_total = F.max(F.when(rollup_df.grain == "total", value)).over(
        Window.partitionBy("quarter_start")
    )
    return rollup_df.select(
        "quarter_start",
        "grain",
        "region",
        "product_category",
        "total_quantity",
        "total_value",
        "active_warehouses",
        F.try_divide(value, grand_total).alias("value_share"),
    )


def fit_trend_lines(summary: DataFrame, period: MonthRange) -> DataFrame:
    """Fit a least-squares line to the monthly value of each warehouse and category.

    Months without rows count as 0. They add nothing to the sums, so no rows are generated for
    them; only the total sum of squares needs adjusting.
    """
    n = period.count
    if n < 2:
        raise ValueError("a trend needs at least two months")
    x = month_index("month") - month_index(F.lit(period.start))
    stats = (
        summary.filter(period.include("month"))
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.count("*").alias("active_months"),
            F.sum("total_value").cast("double").alias("total"),
            # Twice the deviation of x from its mean is an integer, which keeps the sum exact.
            (F.sum((x * 2 - (n - 1)) * F.col("total_value")).cast("double") / 2).alias(
                "xy_spread"
            ),
            F.var_pop("total_value").alias("active_variance"),
            F.min("total_value").alias("lowest"),
            F.max("total_value").alias("highest"),
        )
    )
    n_active = stats.active_months
    slope = stats.xy_spread / (n * (n * n - 1) / 12)
    ss_total = n_active * stats.active_variance + stats.total**2 * (n - n_active) / (
        n_active * n
    )
    is_constant = (stats.lowest == stats.highest) & (
        (n_active == n) | (stats.highest == 0)
    )
    return stats.select(
        *_SERIES_KEYS,
        "active_months",
        slope.alias("slope_per_month"),
        (stats.total / n - slope * (n - 1) / 2).alias("intercept"),
        F.when(~is_constant, F.try_divide(slope * stats.xy_spread, ss_total)).alias(
            "r_squared"
        ),
    )


def active_products(fact: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Estimate distinct products with transactions per region, by month and trailing 12 months.

    One fact table scan builds a HyperLogLog sketch per region and month. The trailing estimate
    is computed from the union of the monthly sketches.
    """
    movements = fact.select(
        utc_month("transaction_timestamp").alias("month"), *WAREHOUSE_PRODUCT_KEY
    )
    regions = warehouses.select("warehouse_id", "region")
    if not fits_broadcast(regions):
        movements = movements.distinct()
    sketches = (
        join_dimension(movements, regions, "warehouse_id")
        .groupBy("region", "month")
        .agg(F.hll_sketch_agg("product_id", _SKETCH_BITS).alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("region").orderBy(month_index("month")).rangeBetween(-11, 0)
    )
    return sketches.select(
        "region",
        "month",
        F.hll_sketch_estimate("sketch").alias("active_products"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "active_products_12m"
        ),
    )


def _with_prior_year(summary: DataFrame, period: MonthRange) -> DataFrame:
    # Use a range frame on the month index: a 12-row offset picks the wrong month after a gap.
    prior_year_window = (
        Window.partitionBy(*_SERIES_KEYS)
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    return (
        summary.filter(period.with_year_before().include("month"))
        .withColumn("prior_year_value", F.max("total_value").over(prior_year_window))
        .filter(period.include("month"))
        .withColumn("yoy_change", F.col("total_value") - F.col("prior_year_value"))
    )
