"""Test stock valuation and planning on cases small enough to verify by hand or row by row."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from stocktide import schemas
from stocktide.functions.times import MINUTE, MonthRange
from stocktide.operators.ordered import WINDOW_ROWS_SETTING
from stocktide.operators.skew import MIN_HOT_ROWS_SETTING
from stocktide.stock import aging, assortment, planning, valuation
from tests.build import make_df, utc
from tests.compare import to_sorted_tuples
from tests.settings import changed_settings

DAY = date(2025, 6, 30)


def movements(*rows):
    """Build fact rows for warehouse 1 from (product, time, type, quantity, cost) tuples."""
    fact_rows = [
        (
            1,
            timestamp,
            1,
            product_id,
            "a",
            7,
            transaction_type,
            quantity,
            cost,
            0,
            "wms",
            1,
        )
        for product_id, timestamp, transaction_type, quantity, cost in rows
    ]
    return make_df(schemas.FACT, fact_rows)


def test_moving_average_with_hot_key_matches_row_by_row_reference(as_on_a_cluster):
    rng = Random(3)
    rows = [
        (
            rng.choice([0, rng.randrange(40)]),
            utc("2025-06-01") + rng.randrange(20) * 20 * MINUTE,
            rng.choice(["pick", "receipt", "return"]),
            rng.choice([-9, 1, 5]),
            rng.choice([1, 4]),
        )
        for _ in range(800)
    ]
    stock, avg_costs = {}, {}
    for product_id, _, transaction_type, quantity, price in sorted(rows):
        on_hand = stock.get(product_id, 0)
        if transaction_type == "receipt" and quantity > 0:
            if on_hand > 0 and product_id in avg_costs:
                price = (on_hand * avg_costs[product_id] + quantity * price) / (
                    on_hand + quantity
                )
            avg_costs[product_id] = price
        stock[product_id] = on_hand + (
            -quantity if transaction_type == "pick" else quantity
        )

    valuation_df = valuation.calculate_moving_average_value(movements(*rows))
    expected = [
        (product_id, on_hand, pytest.approx(avg_costs.get(product_id)))
        for product_id, on_hand in stock.items()
    ]
    assert (
        to_sorted_tuples(valuation_df, "product_id", "quantity_on_hand", "average_cost")
        == expected
    )


@pytest.mark.parametrize("busiest", [0, 700])
def test_moving_average_avoids_partition_skew(spark, monkeypatch, busiest):
    product_ids = [0] * busiest + [1 + n % 530 for n in range(5300)]
    start = utc("2025-06-01")
    rows = [
        (product_id, start + n * MINUTE, "receipt", 1, n % 7)
        for n, product_id in enumerate(product_ids)
    ]
    partition_sizes = []
    original_cost_steps = valuation._cost_steps

    def cost_steps_spy(df):
        partition_ids_df = df.select(
            F.spark_partition_id().alias("task"), "stock_before"
        )
        partition_sizes.extend(partition_ids_df.toPandas()["task"].value_counts())
        return original_cost_steps(df)

    monkeypatch.setattr(valuation, "_cost_steps", cost_steps_spy)
    with changed_settings(
        spark, {WINDOW_ROWS_SETTING: "150", MIN_HOT_ROWS_SETTING: "1"}
    ):
        valuation_df = valuation.calculate_moving_average_value(movements(*rows))
        actual = dict(to_sorted_tuples(valuation_df, "product_id", "average_cost"))
    assert sum(partition_sizes) == len(rows) and max(partition_sizes) < 700
    costs = {
        product_id: [row[-1] for row in rows if row[0] == product_id]
        for product_id in set(product_ids)
    }
    assert actual == pytest.approx(
        {product_id: sum(prices) / len(prices) for product_id, prices in costs.items()}
    )


def test_aging_allocates_on_hand_stock_to_latest_receipts():
    fact_df = movements(
        (1, "2024-01-01", "receipt", 10, 1),
        (1, "2025-05-31", "receipt", 10, 2),
        (1, "2025-06-01", "receipt", 4, 3),
        (1, "2025-06-02", "pick", 18, 9),
        (1, "2025-07-01", "receipt", 99, 9),
        (2, "2025-06-01", "return", 5, 1),
        (3, "2025-06-01", "pick", 5, 1),
    )
    expected_age = pytest.approx((4 * 29 + 2 * 30) / 6)
    assert to_sorted_tuples(
        aging.compute_stock_aging(fact_df, DAY).drop("warehouse_id")
    ) == [
        (1, 6, 16, expected_age, date(2025, 5, 31), date(2025, 6, 2), 4, 2, 0, 0, 0),
        (2, 5, 0, None, None, None, 0, 0, 0, 0, 5),
    ]


def test_abc_xyz_classification_at_threshold_boundaries():
    monthly_units_by_product = {1: (60, 20), 2: (15, 0), 3: (6, -1), 4: (1, -1)}
    fact_df = movements(
        *(
            (product_id, month, "pick", units_sold, 1)
            for product_id, monthly_units in monthly_units_by_product.items()
            for month, units_sold in zip(("2025-05-01", "2025-06-01"), monthly_units)
        )
    )
    classes_df = assortment.classify_abc_xyz(fact_df, MonthRange(DAY, 2))
    assert to_sorted_tuples(
        classes_df, "cumulative_share", "abc_class", "variation", "xyz_class"
    ) == [
        (0.8, "A", 0.5, "X"),
        (0.95, "B", 1.0, "Y"),
        (1.0, "C", 1.4, "Z"),
    ]


def test_constant_demand_needs_safety_stock_only_when_lead_time_varies():
    demand_df = make_df(
        "warehouse_id bigint, product_id bigint, daily_demand double, demand_variance double",
        [(1, product_id, 10.0, 0.0) for product_id in (1, 2)],
    )
    products_df = make_df("product_id bigint, supplier_id bigint", [(1, 7), (2, None)])
    deliveries_df = make_df(
        "supplier_id bigint, lead_hours double", [(7, 24.0), (8, 72.0)]
    )
    reorder_points_df = planning.compute_reorder_points(
        demand_df, products_df, deliveries_df, service_level=0.975
    )
    assert to_sorted_tuples(
        reorder_points_df, "product_id", "has_own_lead_time", "reorder_point"
    ) == [
        (1, True, 10),
        (2, False, pytest.approx(20 + 19.6, abs=0.01)),
    ]


def test_transfers_are_prioritized_by_urgency_and_stay_within_region():
    stock_by_site = {1: 0, 2: 2, 3: 6, 4: 22, 5: "16.5", 6: 14, 7: 500}
    positions = [
        (DAY, site, 1, "shelf", units, 1, 1) for site, units in stock_by_site.items()
    ]
    regions = [(site, "far" if site == 7 else "near") for site in stock_by_site]
    warehouses_df = make_df("warehouse_id bigint, region string", regions)
    input_dfs = (make_df(schemas.STOCK_POSITIONS, positions), warehouses_df)
    plan_df = planning.plan_transfers(*input_dfs, keep_days=14)
    transfers = to_sorted_tuples(
        plan_df, "from_warehouse_id", "to_warehouse_id", "units"
    )
    assert transfers == [(4, 1, 7), (4, 2, 1), (5, 2, 2)]
    with pytest.raises(ValueError, match="at least 7 days"):
        planning.plan_transfers(*input_dfs, keep_days=6)
