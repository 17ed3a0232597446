from datetime import date

import pytest
from pyspark.sql import functions as F

from stocktide.layers.gold import build_snapshot_from_positions
from stocktide.layers.jobs import silver_transactions
from stocktide.quality import jobs, sql
from stocktide.quality.cleaned import check_thresholds
from stocktide.quality.column_tests import (
    NotNull,
    Relationship,
    Unique,
    run_column_tests,
)
from stocktide.quality.raw import find_outages
from stocktide.quality.reconcile import reconcile_fact
from stocktide.quality.snapshot import check_snapshot
from stocktide.quality.verdict import QualityError
from stocktide.schemas import STOCK_POSITIONS
from tests.build import make_df, utc
from tests.compare import assert_matches_sql, to_sorted_tuples

MOVEMENT_SCHEMA = "transaction_timestamp timestamp, quantity decimal(18,2), sku string"


def test_column_tests_count_failures_per_test_type():
    df = make_df(
        "day int, id int", [(1, None), (1, None), (1, 5), (1, 5), (1, 5), (2, 6)]
    )
    tests = [NotNull("id"), Unique("id"), Relationship("id", parent="ids")]
    parent_tables = {"ids": make_df("id int", [(6,), (6,), (None,)])}
    result = run_column_tests(df, tests, "day", parent_tables)
    assert to_sorted_tuples(result.failures, "day", "test_name", "failures") == [
        (1, "not_null", 2),
        (1, "relationships", 3),
        (1, "unique", 1),
    ]
    assert result.report.count() == 6
    with pytest.raises(QualityError):
        result.raise_if_failed()
    run_column_tests(
        df.filter("day = 2"), tests, "day", parent_tables
    ).raise_if_failed()


@pytest.mark.parametrize(
    ("beyond", "rates"), [(0, []), (1, [(0.001,), (0.002,), (0.011,)])]
)
def test_rate_passes_at_threshold_and_fails_one_row_above(spark, beyond, rates):
    cleaned_df = spark.range(1000).selectExpr(
        "date'2025-06-01' as ingestion_date",
        f"greatest(id, {1 + beyond}) as transaction_id",
        f"id < {10 + beyond} as has_null_in_critical_cols",
        f"id < {beyond} as is_invalid_warehouse_id",
    )
    result = check_thresholds(cleaned_df)
    assert to_sorted_tuples(result.report, "metric_value") == rates
    assert result.passed == (not beyond)


def test_checks_read_stored_partitions_and_raise_on_empty_store(
    spark, store, awkward_dir, empty_dir
):
    with pytest.raises(QualityError, match="no cleaned transactions"):
        jobs.silver_column_tests(spark, awkward_dir, store=store.root)
    silver_transactions(spark, awkward_dir, store=store.root)
    counts_df = jobs.dq_flag_counts(
        spark, empty_dir, store=store.root, first_day=date(2025, 6, 30)
    )
    expected_sql = f"FROM ({sql.FLAG_COUNTS}) WHERE ingestion_date >= '2025-06-30'"
    assert_matches_sql(counts_df, expected_sql, awkward_dir)


def test_snapshot_checks_detect_duplicate_and_mislabelled_rows(awkward):
    positions_df = make_df(
        STOCK_POSITIONS,
        [("2025-06-01", warehouse_id, 1, "a", 1, 2, 1) for warehouse_id in (1, 2)],
    )
    snapshot_df = build_snapshot_from_positions(positions_df)
    dimensions = (awkward.warehouses, awkward.products)
    assert check_snapshot(snapshot_df, positions_df, *dimensions).passed

    invalid_df = snapshot_df.filter("warehouse_id = 1").withColumn(
        "stockout_risk", F.lit("high")
    )
    result = check_snapshot(snapshot_df.union(invalid_df), positions_df, *dimensions)
    assert to_sorted_tuples(
        result.failures, "test_name", "column_name", "failures"
    ) == [
        ("accepted_values", "stockout_risk", 1),
        ("agrees_with_risk", "reorder_flag", 1),
        ("matches_source", "total_quantity", 1),
        ("matches_source", "total_value", 1),
        ("unique", "product_id", 1),
    ]


def test_outages_include_runs_half_an_interval_late_and_sources_without_data():
    runs = [
        ("wms", f"2025-06-30 {run_time}")
        for run_time in ("08:00:01", "08:22:30", "08:45", "11:00")
    ]
    raw_df = make_df("source_system string, ingestion_timestamp timestamp", runs)
    outages_df = find_outages(raw_df, utc("2025-06-30 10:00")).withColumn(
        "ended", F.isnotnull("silent_until")
    )
    assert to_sorted_tuples(
        outages_df, "source_system", "silent_minutes", "missed_runs", "ended"
    ) == [
        ("ecommerce", None, None, False),
        ("erp", None, None, False),
        ("wms", 22.5, 1, True),
        ("wms", 75, 4, False),
    ]


def test_star_schema_constraints_are_validated(spark, awkward_dir, sample_dir):
    failures_df = jobs.dq_star_constraints(spark, awkward_dir).filter("not passed")
    assert to_sorted_tuples(failures_df) == [
        ("dim_warehouses", "location", "max_length", 1, False)
    ]
    assert jobs.dq_star_constraints(spark, sample_dir, gate=True).count() == 32


def test_reconciliation_detects_row_differences_when_counts_and_sums_match():
    matching = ("2025-01-31 23:59", 1, "a")
    missing = ("2025-02-01", 2, "b")
    duplicated = ("2025-02-01", 2, "c")
    primary_df = make_df(
        MOVEMENT_SCHEMA,
        [matching, matching, missing, duplicated, ("2025-03-01", 3, "d")],
    )
    restored_df = make_df(
        MOVEMENT_SCHEMA,
        [
            matching,
            duplicated,
            duplicated,
            matching,
            ("2025-03-01", 3, "D"),
            ("2025-04-01", 4, "e"),
        ],
    )
    result = reconcile_fact(primary_df, restored_df)
    assert to_sorted_tuples(result.report) == [
        (date(2025, 1, 1), 2, 2, 2, 2, 0, 0, True),
        (date(2025, 2, 1), 2, 2, 4, 4, 1, 1, False),
        (date(2025, 3, 1), 1, 1, 3, 3, 1, 1, False),
        (date(2025, 4, 1), 0, 1, 0, 4, 0, 1, False),
    ]
    assert not result.passed
    assert reconcile_fact(
        primary_df, primary_df.select(*primary_df.columns[::-1])
    ).passed


def test_reconciliation_raises_on_schema_mismatch(awkward):
    restored_df = awkward.fact.withColumn(
        "quantity", F.col("quantity").cast("double")
    ).drop("sku")
    with pytest.raises(
        QualityError, match="sku: .* found none; quantity: .* found double"
    ):
        reconcile_fact(awkward.fact, restored_df)
