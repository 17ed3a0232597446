"""Forecasting jobs that read a directory of input tables and return predictions with actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.forecasting import demand, stockouts
from stocktide.functions.times import DAY, MonthRange
from stocktide.layers.gold import get_latest_snapshot_date
from stocktide.sources.inputs import REPORT_DAY, Inputs
from stocktide.warehouse import Warehouse


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    last_month: date = REPORT_DAY,
    months: int = 6,
) -> DataFrame:
    """Forecast monthly sales per category for a period, using earlier sales.

    The period ends with ``last_month``. Its data is held out from the forecast, so the comparison
    with actual sales is an out-of-sample backtest.
    """
    warehouse = Warehouse(spark, data_dir, store)
    monthly_demand = demand.aggregate_monthly_demand(warehouse.fact, warehouse.products)
    return demand.backtest(monthly_demand, MonthRange(last_month, months))


def stockout_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    horizon_days: int = stockouts.HORIZON_DAYS,
) -> DataFrame:
    """Predict stockouts after a given day, by default the latest day with a known outcome.

    Returns the stockout probability and actual outcome for each warehouse and product in stock on
    that day. The model is trained only on reports up to that day. If the training data does not
    contain both classes, the job falls back to a heuristic and emits an ``UntrainedModelWarning``.
    """
    positions = Inputs(spark, data_dir).positions
    day = (
        day or (get_latest_snapshot_date(positions) or REPORT_DAY) - horizon_days * DAY
    )
    return stockouts.predict_stockouts(positions, day, horizon_days)
