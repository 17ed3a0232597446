"""Per-date data quality checks on the daily snapshot, run before dashboards consume it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.inventory import WAREHOUSE_PRODUCT_KEY, value_at_cost
from stocktide.operators.folds import negate_measures, sum_per_key
from stocktide.quality.column_tests import (
    NotNull,
    Relationship,
    Rule,
    Unique,
    run_column_tests,
)
from stocktide.quality.verdict import CheckResult

SNAPSHOT_TESTS = (
    *map(NotNull, (*WAREHOUSE_PRODUCT_KEY, "total_quantity")),
    Unique("product_id", within=("warehouse_id",)),
    Relationship("warehouse_id", parent="dim_warehouses"),
    Relationship("product_id", parent="dim_products"),
    Rule("total_quantity", "not_negative", "total_quantity >= 0"),
    Rule("avg_daily_sales_7d", "not_negative", "avg_daily_sales_7d >= 0"),
    Rule(
        "stockout_risk",
        "accepted_values",
        "stockout_risk in ('HIGH','MEDIUM','LOW','UNKNOWN')",
    ),
    Rule(
        "reorder_flag",
        "agrees_with_risk",
        "reorder_flag = (stockout_risk in ('HIGH','MEDIUM'))",
    ),
)

_WAREHOUSE_DAY_KEYS = ("snapshot_date", "warehouse_id")
_TOTAL_COLUMNS = ("total_quantity", "total_value")


def check_snapshot(
    snapshot_df: DataFrame,
    positions_df: DataFrame,
    warehouses_df: DataFrame,
    products_df: DataFrame,
) -> CheckResult:
    """Run ``SNAPSHOT_TESTS`` and count warehouses whose totals differ from their reported positions."""
    parent_tables = {"dim_warehouses": warehouses_df, "dim_products": products_df}
    column_result = run_column_tests(
        snapshot_df, SNAPSHOT_TESTS, "snapshot_date", parent_tables
    )
    reconciliation_rules = [
        Rule(column, "matches_source", f"{column} = 0") for column in _TOTAL_COLUMNS
    ]
    totals_result = run_column_tests(
        _diff_totals(snapshot_df, positions_df),
        reconciliation_rules,
        "snapshot_date",
        {},
    )
    return CheckResult(
        "snapshot tests",
        column_result.report.unionByName(totals_result.report),
        "passed",
    )


def _diff_totals(snapshot_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    reported_df = positions_df.select(
        *_WAREHOUSE_DAY_KEYS,
        F.col("quantity_on_hand").alias("total_quantity"),
        value_at_cost("quantity_on_hand").alias("total_value"),
    )
    combined_df = snapshot_df.select(*_WAREHOUSE_DAY_KEYS, *_TOTAL_COLUMNS).unionByName(
        negate_measures(reported_df, _WAREHOUSE_DAY_KEYS)
    )
    return sum_per_key(combined_df, _WAREHOUSE_DAY_KEYS)
