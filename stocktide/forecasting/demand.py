"""Seasonal forecast of monthly sales by product category.

Each month is forecast from the same calendar month in all prior years, adjusted for overall
business growth. Growth is pooled across categories because a single category has too few sales to
estimate a trend. Seasonality varies too much to pool, so it is estimated per category.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.inventory import is_sale
from stocktide.functions.times import MonthRange, month_index, utc_month
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Exponential decay factor: each year's weight relative to the following year.
_YEARLY_DISCOUNT = 0.8


@dataclass(frozen=True)
class GrowthModel:
    """Annual growth trend, either compound (``factor``) or linear (``step``)."""

    factor: float = 1.0
    step: float = 0.0

    def size(self, years_ago: Numbers) -> Numbers:
        """Return the trend level at ``years_ago``, normalized to 1 in the first forecast year."""
        return (1 - self.step * years_ago) / self.factor**years_ago


def aggregate_monthly_demand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the ``units`` sold per product category and month."""
    month = utc_month("transaction_timestamp").alias("month")
    categories = products.select("product_id", "product_category")
    sales = join_dimension(fact.filter(is_sale()), categories, "product_id")
    return sales.groupBy("product_category", month).agg(
        F.sum("quantity").alias("units")
    )


def backtest(demand: DataFrame, months: MonthRange) -> DataFrame:
    """Forecast demand for ``months`` and join the actual units sold."""
    demand = materialize(demand)
    joined = forecast_demand(demand, months).join(
        demand, ["product_category", "month"], "left"
    )
    actual_units = F.zeroifnull("units").cast("decimal(28,2)")
    return joined.withColumn("actual_units", actual_units).drop("units")


def forecast_demand(demand: DataFrame, months: MonthRange) -> DataFrame:
    """Compute ``forecast_units`` per category for ``months``, using only earlier demand."""
    history = demand.filter(F.col("month") < months.start).select(
        "product_category",
        (month_index(F.lit(months.start)) - month_index("month")).alias("months_ago"),
        "units",
    )
    growth = fit_growth(dict(history.groupBy("months_ago").sum("units").collect()))
    steps = F.explode(F.sequence(F.lit(0), F.lit(months.count - 1)))
    step = F.col("step")
    # Categories with less than a year of history fall back to their mean for unobserved months.
    base_units = F.coalesce(F.try_element_at("seasons", step % 12), "mean")
    units = F.greatest(base_units * growth.size(-F.floor(step / 12)), F.lit(0.0))
    return (
        _build_seasonal_profiles(history, growth)
        .withColumn("step", steps)
        .select(
            "product_category",
            F.add_months(F.lit(months.start), step).alias("month"),
            F.round(units, 4).alias("forecast_units"),
        )
    )


def fit_growth(units_by_months_ago: Mapping[int, Decimal]) -> GrowthModel:
    """Fit linear and compound growth and return the model with the lower year-over-year error."""
    num_months = max(units_by_months_ago, default=0)
    monthly_units = np.array(
        [units_by_months_ago.get(lag, 0) for lag in range(1, num_months + 1)],
        dtype=float,
    )
    actual = monthly_units[:-12]
    prior_year = monthly_units[12:]
    if min(actual.sum(), prior_year.sum()) <= 0:
        return GrowthModel()
    years_ago = np.arange(len(actual)) // 12 + 1

    def compute_error(growth: GrowthModel) -> float:
        predicted = prior_year * growth.size(years_ago) / growth.size(years_ago + 1)
        return np.abs(np.bincount(years_ago, predicted - actual)).sum().round(2)

    compound_model = GrowthModel(factor=float(actual.sum() / prior_year.sum()))
    slope = (actual - prior_year).mean()
    next_year_level = monthly_units[:12].mean() + slope
    # A linear trend is unusable if it reaches zero between the earliest year and the forecast year.
    if min(next_year_level, next_year_level - slope * (years_ago[-1] + 1)) <= 0:
        return compound_model
    return min(
        GrowthModel(step=float(slope / next_year_level)),
        compound_model,
        key=compute_error,
    )


def _build_seasonal_profiles(history: DataFrame, growth: GrowthModel) -> DataFrame:
    """For each category, map each month of the first forecast year (0 to 11) to expected units."""
    # After a category's first sale, months without sales count as zero demand.
    all_months = F.explode(F.sequence(F.lit(1), F.max("months_ago"))).alias(
        "months_ago"
    )
    month_spine = history.groupBy("product_category").agg(all_months)
    series = month_spine.join(history, ["product_category", "months_ago"], "left")

    years_ago = F.ceil(F.col("months_ago") / 12)
    weight = _YEARLY_DISCOUNT**years_ago
    units = F.sum(weight * F.zeroifnull("units")) / F.sum(
        weight * growth.size(years_ago)
    )
    season = F.pmod(-F.col("months_ago"), F.lit(12)).alias("season")
    seasonal_demand = series.groupBy("product_category", season).agg(
        units.alias("units")
    )
    return seasonal_demand.groupBy("product_category").agg(
        F.map_from_entries(F.collect_list(F.struct("season", "units"))).alias(
            "seasons"
        ),
        F.avg("units").alias("mean"),
    )
