"""Predict the probability that an in-stock product runs out within the forecast horizon.

Each earlier day with a known outcome provides a training example. A logistic regression predicts
that outcome from days of supply and the product's stock history.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.inventory import WAREHOUSE_PRODUCT_KEY, DaysOfSupply
from stocktide.functions.times import DAY
from stocktide.layers.gold import aggregate_reported_stock
from stocktide.operators.lineage import materialize

HORIZON_DAYS = 7

_FEATURES = ("cover", "usual_cover", "lowest_cover", "units", "empty_share")
_REGULARIZATION = 0.001
# Added to every sales rate to keep days of supply finite for products with no sales.
_MIN_SALES_RATE = 0.05


class UntrainedModelWarning(UserWarning):
    """Emitted when the training data is insufficient and a heuristic model is used instead."""


@dataclass(frozen=True)
class StockoutModel:
    """Logistic model over ``build_examples`` features; ``learned`` is false for a heuristic."""

    intercept: float
    weights: Mapping[str, float]
    learned: bool = True

    def probability(self) -> Column:
        """Return the stockout probability, from 0 to 1."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def predict_stockouts(
    positions: DataFrame, as_of_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the stockout ``probability`` per warehouse and product in stock on ``as_of_date``.

    Reports after ``as_of_date`` do not affect the prediction. They only populate ``ran_out``, the
    actual outcome.
    """
    examples = materialize(
        build_examples(positions, horizon_days).filter(
            F.col("snapshot_date") <= as_of_date
        )
    )
    training_data = examples.filter(
        F.col("snapshot_date") <= as_of_date - horizon_days * DAY
    )
    probability = train(training_data, horizon_days).probability().alias("probability")
    return examples.filter(F.col("snapshot_date") == as_of_date).select(
        *WAREHOUSE_PRODUCT_KEY, probability, "ran_out"
    )


def build_examples(positions: DataFrame, horizon_days: int) -> DataFrame:
    """Build point-in-time features and a ``ran_out`` label per day, warehouse and in-stock product."""
    stock = aggregate_reported_stock(
        positions.dropna(subset=WAREHOUSE_PRODUCT_KEY)
    ).select(
        "snapshot_date",
        F.unix_date("snapshot_date").alias("day_number"),
        *WAREHOUSE_PRODUCT_KEY,
        F.col("total_quantity").cast("double").alias("stock"),
        DaysOfSupply("total_quantity").daily_sales().alias("rate"),
    )
    product_window = Window.partitionBy(*WAREHOUSE_PRODUCT_KEY).orderBy("day_number")
    is_out_of_stock = F.col("stock") <= 0
    avg_rate = F.avg("rate").over(product_window)
    return stock.withColumns(
        {
            "cover": _log_days_of_supply(
                F.col("stock"), F.last("rate", ignorenulls=True).over(product_window)
            ),
            "usual_cover": _log_days_of_supply(F.col("stock"), avg_rate),
            "lowest_cover": _log_days_of_supply(
                F.min("stock").over(product_window), avg_rate
            ),
            "units": F.log1p("stock"),
            "empty_share": F.avg(is_out_of_stock.cast("int")).over(product_window),
            "ran_out": F.count_if(is_out_of_stock).over(
                product_window.rangeBetween(1, horizon_days)
            )
            > 0,
        }
    ).filter("stock > 0")


def train(training_data: DataFrame, horizon_days: int) -> StockoutModel:
    """Fit the logistic regression model.

    If either class is missing, emit an ``UntrainedModelWarning`` and return a heuristic based only
    on days of supply. It predicts a probability of 0.5 when days of supply equals the horizon.
    """
    if training_data.select("ran_out").distinct().count() < 2:
        message = "the history lacks one of the two outcomes; the odds follow days of supply alone"
        warnings.warn(message, UntrainedModelWarning, stacklevel=2)
        return StockoutModel(
            2 * math.log1p(horizon_days), {"cover": -2.0}, learned=False
        )
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(training_data)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION, tol=1e-4
    )
    model = regression.fit(
        vectors.select("features", F.expr("double(ran_out) as label"))
    )
    # Round off floating-point noise caused by nondeterministic task completion order.
    weights = {
        name: round(float(w), 6) for name, w in zip(_FEATURES, model.coefficients)
    }
    return StockoutModel(round(model.intercept, 6), weights)


def _log_days_of_supply(stock: Column, rate: Column) -> Column:
    return F.log1p(
        F.greatest(stock, F.lit(0.0)) / (F.greatest(rate, F.lit(0.0)) + _MIN_SALES_RATE)
    )
