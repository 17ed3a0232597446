from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from stocktide import schemas
from stocktide.monitoring import jobs as monitoring
from stocktide.monitoring.disk import find_unused_work_tables
from stocktide.monitoring.sql import FAILED_STATEMENT_TEXTS
from stocktide.plans.loads import split_into_loads
from stocktide.reports import jobs, sql
from stocktide.reports.refresh import (
    IncrementalSummary,
    RestatedSummary,
    plan_refresh_batches,
)
from tests.build import make_df, utc
from tests.compare import assert_matches_sql, run_sql, to_sorted_tuples
from tests.crashes import run_with_injected_crashes


def make_transactions(*rows):
    """Build fact rows from (id, day, quantity, batch) for product 1, warehouse 1, unit cost 1."""
    fact_rows = [
        (n, day, 1, 1, "a", 7, "pick", qty, 1, qty, "wms", batch)
        for n, day, qty, batch in rows
    ]
    return make_df(schemas.FACT, fact_rows)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.monthly_report, ["month", "total_value"]),
        (jobs.monthly_category_report, ["month", "total_value"]),
        (monitoring.node_capacity_used, ["percent_used"]),
        (monitoring.largest_tables, ["size_mb"]),
        (monitoring.vacuum_candidates, ["vacuum_sort_benefit"]),
        (monitoring.temp_table_bloat, ["size_mb"]),
        (monitoring.archive_candidates, ["days_since_last_scan"]),
        (monitoring.serialization_errors, ["starttime"]),
    ],
)
def test_rows_are_sorted_descending_with_nulls_first(spark, awkward_dir, job, columns):
    rows = job(spark, awkward_dir).collect()
    sort_keys = [[(row[name] is None, row[name]) for name in columns] for row in rows]
    assert sort_keys == sorted(sort_keys, reverse=True)


@pytest.mark.parametrize(
    ("build", "report", "expected"),
    [
        (jobs.monthly_inventory, jobs.monthly_report, sql.PRODUCT_REPORT),
        (jobs.monthly_category_summary, jobs.yoy_trend, sql.YEAR_OVER_YEAR),
        (jobs.monthly_category_summary, jobs.executive_rollup, sql.QUARTERLY_ROLLUP),
        (jobs.monthly_category_summary, jobs.value_trend_fit, sql.TREND_LINES),
    ],
    ids=["monthly", "trend", "rollup", "fit"],
)
def test_report_reads_only_the_materialized_table(
    spark, store, awkward_dir, sample_dir, build, report, expected
):
    materialized_df = build(spark, awkward_dir, store=store.root)
    report_df = report(spark, sample_dir, store=store.root)
    assert {f for f in report_df.inputFiles() if "dim_warehouses" not in f} == set(
        materialized_df.inputFiles()
    )
    assert_matches_sql(
        report(spark, awkward_dir, store=store.root), expected, awkward_dir
    )


def test_period_and_region_are_configurable(spark, awkward_dir):
    trend_df = jobs.yoy_trend(
        spark, awkward_dir, last_month=date(2024, 1, 15), months=2
    )
    expected_sql = (
        f"FROM ({sql.YEAR_OVER_YEAR}) WHERE month IN ('2023-12-01', '2024-01-01')"
    )
    assert_matches_sql(trend_df, expected_sql, awkward_dir)
    april = date(2025, 4, 1)
    regional_df = jobs.monthly_inventory(
        spark, awkward_dir, region="north america", since=april
    )
    assert to_sorted_tuples(
        regional_df.groupBy("warehouse_id").agg(F.min("month"))
    ) == [(4, april)]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (IncrementalSummary, sql.SUMMARY_WITH_LAST_BATCH),
        (RestatedSummary, sql.LATEST_VERSIONS_SUMMARY),
    ],
    ids=["incremental", "restated"],
)
def test_refresh_is_crash_safe_and_idempotent(
    store, awkward, awkward_dir, kind, expected
):
    summary = kind(store, awkward.warehouses, awkward.products)
    for through_batch in (-1, 2, 0, 9):
        run_with_injected_crashes(partial(summary.refresh, awkward.fact, through_batch))
    assert plan_refresh_batches(summary.table, awkward.fact) == []
    assert_matches_sql(summary.table.read(), expected, awkward_dir)


@pytest.mark.parametrize("kind", [IncrementalSummary, RestatedSummary])
def test_late_row_rewrites_only_its_month_partition(store, awkward, kind):
    fact_df = make_transactions(
        (1, "2025-01-05", 1, 1), (2, "2025-02-05", 2, 1), (3, "2025-01-06", 4, 2)
    )
    summary = kind(store, awkward.warehouses, awkward.products)
    summary.refresh(fact_df, 1)
    initial_folders = set(summary.table.current().folders)
    summary.refresh(fact_df, 2)
    unchanged_folders = initial_folders & set(summary.table.current().folders)
    assert [summary.table.partition_of(folder) for folder in unchanged_folders] == [
        ("month=2025-02-01",)
    ]
    assert to_sorted_tuples(summary.table.read(), "total_quantity") == [(2,), (5,)]


def test_correction_retracts_original_row_after_category_change(store, awkward):
    fact_df = make_transactions((1, "2025-01-05", 1, 1), (1, "2025-02-05", 2, 2))
    RestatedSummary(store, awkward.warehouses, awkward.products).refresh(fact_df, 1)
    recategorized_df = awkward.products.withColumn(
        "product_category", F.lit("Hardware")
    )
    summary = RestatedSummary(store, awkward.warehouses, recategorized_df)
    summary.refresh(fact_df, 2)
    assert to_sorted_tuples(summary.table.read()) == [
        (date(2025, 2, 1), 1, "Hardware", 1, 2, 2)
    ]


def test_failed_statement_text_filters_by_query_id(spark, awkward_dir):
    statements_df = monitoring.failed_statement_text(
        spark, awkward_dir, query_ids=tuple(range(20))
    )
    assert_matches_sql(
        statements_df,
        f"FROM ({FAILED_STATEMENT_TEXTS}) WHERE query_id < 20",
        awkward_dir,
    )


def test_drop_candidates_are_unused_and_match_a_whole_temp_keyword():
    names = [
        "pick_attempts",
        "templates",
        "TEMP_load",
        "load_temp2",
        "temp_read",
        "temp_aborted",
    ]
    tables = [
        (table_id, "gold", name, 1, 1, None, None, [])
        for table_id, name in enumerate(names)
    ]
    scans = [
        (2, "2025-06-01", "2025-06-01"),
        (4, "2025-06-09", "2025-06-10"),
        (5, "2025-06-20", None),
    ]
    catalog_df = make_df(schemas.TABLE_CATALOG, tables)
    scan_log_df = make_df(schemas.SCAN_LOG, scans)
    assert to_sorted_tuples(
        find_unused_work_tables(catalog_df, scan_log_df, since=utc("2025-06-10"))
    ) == [(2,), (3,)]


def test_backlog_is_split_into_balanced_loads():
    assert split_into_loads([1, 2, 3, 4], 3) == [[1], [2], [3, 4]]
    assert split_into_loads([1, 2], 3) == [[1], [2]]
    assert split_into_loads([], 3) == []


def test_backlog_is_split_by_batch_regardless_of_row_count(store, awkward):
    summary = IncrementalSummary(store, awkward.warehouses, awkward.products)
    batch_ids = [1] * 50 + [7, 2**63 - 2]
    fact_df = make_transactions(
        *((n, "2025-01-05", 1, batch_id) for n, batch_id in enumerate(batch_ids))
    )
    assert plan_refresh_batches(summary.table, fact_df, 3) == [1, 7, 2**63 - 2]
    assert plan_refresh_batches(summary.table, fact_df.filter("batch_id = 7"), 3) == [7]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approx_active_product_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_records = run_sql(sql.EXACT_ACTIVE_PRODUCTS, data_dir).to_pylist()
    exact_rows = sorted(tuple(row.values()) for row in exact_records)
    approx_rows = to_sorted_tuples(jobs.active_products_approx(spark, data_dir))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.02)
