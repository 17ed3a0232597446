from datetime import date

import pytest
from pyspark.sql import functions as F

from stocktide.forecasting import demand, jobs, stockouts
from stocktide.forecasting.sql import MONTHLY_SALES, STOCKOUT_OUTCOMES
from stocktide.functions.times import MonthRange, month_start
from stocktide.schemas import STOCK_POSITIONS
from stocktide.sources.inputs import Inputs
from tests.build import make_df
from tests.compare import assert_matches_sql, run_sql, to_sorted_tuples

DEMAND_SCHEMA = "product_category string, month date, units decimal(28,2)"


def test_forecast_halves_the_error_of_prior_year_mean_baseline(spark, sample_dir):
    sales = {
        (c, m): u
        for c, m, u in zip(*run_sql(MONTHLY_SALES, sample_dir).to_pydict().values())
    }
    rows = to_sorted_tuples(jobs.demand_forecast(spark, sample_dir))
    assert len(rows) == 6 * len(
        {category for category, month in sales if month.year < 2025}
    )
    forecast_error = baseline_error = 0.0
    for category, month, forecast, actual in rows:
        assert actual == sales.get((category, month), 0)
        prior_year_mean = (
            sum(sales.get((category, date(2024, m, 1)), 0) for m in range(1, 13)) / 12
        )
        forecast_error += abs(forecast - float(actual))
        baseline_error += abs(float(prior_year_mean) - float(actual))
    assert forecast_error <= 0.5 * baseline_error


@pytest.mark.parametrize("growth", [3, 1.5, 0.8, 0.2])
def test_forecast_extrapolates_seasonality_and_trend_and_ignores_future_data(growth):
    def expected_units(step):
        return (400 if step % 12 == 1 else 100) * growth ** (step // 12)

    months = [month_start(date(2022, 1, 1), step) for step in range(50)]
    past_rows = [
        ("a", month, round(expected_units(step), 2))
        for step, month in enumerate(months[:36])
    ]
    future_rows = [("a", months[36], 10**6), ("new", months[37], 5)]
    forecast_df = demand.forecast_demand(
        make_df(DEMAND_SCHEMA, past_rows + future_rows), MonthRange(months[-1], 14)
    )
    assert to_sorted_tuples(forecast_df) == [
        ("a", months[s], pytest.approx(expected_units(s))) for s in range(36, 50)
    ]


def test_linear_growth_is_not_compounded():
    past_rows = [
        ("a", month_start(date(2022, 1, 1), step), 100 + step // 12 * 50)
        for step in range(36)
    ]
    forecast_df = demand.forecast_demand(
        make_df(DEMAND_SCHEMA, past_rows), MonthRange(date(2026, 1, 1), 13)
    )
    assert to_sorted_tuples(forecast_df, "forecast_units") == [(250,)] * 12 + [(300,)]


def test_forecast_from_one_month_is_flat_and_never_negative():
    history_df = make_df(
        DEMAND_SCHEMA, [("returns", "2024-12-01", -5), ("young", "2024-12-01", 8)]
    )
    forecast_df = demand.forecast_demand(history_df, MonthRange(date(2025, 6, 1), 6))
    assert set(to_sorted_tuples(forecast_df.drop("month"))) == {
        ("returns", 0),
        ("young", 8),
    }


def test_stockout_prediction_meets_auc_threshold_on_held_out_data(spark, sample_dir):
    predictions_df = jobs.stockout_prediction(spark, sample_dir)
    assert_matches_sql(
        predictions_df.drop("probability"), STOCKOUT_OUTCOMES, sample_dir
    )
    rows = predictions_df.collect()
    positives = [row.probability for row in rows if row.ran_out]
    negatives = [row.probability for row in rows if not row.ran_out]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert u_statistic / len(positives) / len(negatives) >= 0.75
    assert all(0 <= row.probability <= 1 for row in rows)


def test_stockout_prediction_does_not_leak_future_data(spark, sample_dir):
    positions_df = Inputs(spark, sample_dir).positions
    as_of_date = date(2025, 6, 21)
    history_df = positions_df.filter(F.col("snapshot_date") <= as_of_date).repartition(
        3
    )
    actual_df, expected_df = (
        stockouts.predict_stockouts(df, as_of_date).drop("ran_out")
        for df in (positions_df, history_df)
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    "history", [[], [("06-01", 1, 1), ("06-02", 1, 0), ("06-01", 2, 90)]]
)
def test_stockout_prediction_with_little_or_no_history(history, recwarn):
    snapshots = [*history, ("06-20", 1, 1), ("06-20", 2, 90)]
    rows = [
        (f"2025-{day}", 1, product_id, "shelf", qty, 1, 1)
        for day, product_id, qty in snapshots
    ]
    predictions_df = stockouts.predict_stockouts(
        make_df(STOCK_POSITIONS, rows), date(2025, 6, 20)
    )
    warned = any(
        warning.category is stockouts.UntrainedModelWarning for warning in recwarn
    )
    assert warned == (not history)
    (_, low_stock_prob), (_, high_stock_prob) = to_sorted_tuples(
        predictions_df, "product_id", "probability"
    )
    assert 1 >= low_stock_prob > high_stock_prob >= 0
