"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from stocktide.functions.inventory import WAREHOUSE_PRODUCT_KEY
from stocktide.functions.times import DateFilter, timestamp_literal
from stocktide.layers import silver
from stocktide.layers.bronze import BronzeLayer
from stocktide.maintenance.layout import save_bucketed
from stocktide.monitoring import jobs as monitoring
from stocktide.operators.intervals import count_overlaps
from stocktide.operators.keyed import AggregateTable
from stocktide.quality import jobs as quality
from stocktide.quality.reconcile import reconcile_fact
from stocktide.reports import jobs as reports
from stocktide.reports.monthly import compute_category_totals
from stocktide.sources.landing import LandingTable
from stocktide.sources.topics import CHANGES, events
from stocktide.stock import jobs as stock
from stocktide.streaming import jobs as streaming


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_nodes(plan_text, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (quality.dq_flag_counts, 3),
        (quality.silver_column_tests, 4),
        (quality.dq_value_consistency, 1),
        (reports.yoy_top_movers, 3),
        (stock.on_hand_daily, 2),
        (stock.trailing_sales_7d, 2),
        (stock.stockout_risk_spells, 2),
        (stock.warehouse_shrinkage, 0),
        (monitoring.largest_tables, 0),
        (streaming.fulfillment_funnel, 2),
        (streaming.stream_latency_percentiles, 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, plan, job, shuffles
):
    plan_text = plan(job(spark, sample_dir))
    assert count_nodes(plan_text, "Exchange") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_report_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan):
    plan_text = plan(reports.monthly_category_report(spark, sample_dir))
    assert "GreaterThanOrEqual(transaction_timestamp" in plan_text
    assert "EqualTo(region,North America)" in plan_text
    assert not re.search("sku|batch_id|source_system", plan_text)


def test_small_dimensions_are_broadcast_and_only_aggregates_are_shuffled(awkward, plan):
    plan_text = plan(
        compute_category_totals(awkward.fact, awkward.warehouses, awkward.products)
    )
    assert (
        count_nodes(plan_text, "BroadcastHashJoin"),
        count_nodes(plan_text, "Exchange"),
    ) == (2, 1)


def test_large_dimensions_are_not_broadcast(awkward, plan, as_on_a_cluster):
    totals_df = compute_category_totals(
        awkward.fact, awkward.warehouses, awkward.products
    )
    assert "Broadcast" not in plan(totals_df)


def test_payload_is_parsed_once_and_topic_filter_is_pushed_down(awkward, plan):
    plan_text = plan(events(awkward.records, CHANGES).filter("qty < 10 and wh = 1"))
    assert plan_text.count("from_json") == 1
    assert "EqualTo(topic,inventory_cdc)" in plan_text


def test_cleaning_a_day_prunes_the_raw_partitions(store, awkward, plan):
    bronze, day = BronzeLayer(store), date(2025, 7, 1)
    bronze.ingest(
        LandingTable(awkward.table("landing_files")), "erp", timestamp_literal(day)
    )
    raw_df = bronze.read().filter(DateFilter.only(day).include("ingestion_date"))
    plan_text = plan(silver.clean_daily_transactions(raw_df, awkward.warehouses))
    assert re.search(r"PartitionFilters: .*make_date\(year.*2025-07-01", plan_text)


def test_key_lookup_pushes_down_range_filter(spark, store, plan):
    table = AggregateTable(
        store.table("ids", "id bigint"), ["id"], lambda df: df.distinct()
    )
    table.merge(spark.range(100))
    plan_text = plan(table.matching(spark.range(90, 95)))
    assert "GreaterThanOrEqual(id,90), LessThanOrEqual(id,94)" in plan_text


def test_bucketed_tables_join_without_a_shuffle(store, awkward, plan, as_on_a_cluster):
    fact_df = save_bucketed(
        awkward.fact, "bucketed_fact", store.path("fact"), buckets=4
    )
    stock_df = save_bucketed(
        awkward.positions, "bucketed_stock", store.path("stock"), buckets=4
    )
    joined_df = stock_df.join(
        fact_df.groupBy(*WAREHOUSE_PRODUCT_KEY).agg(F.sum("quantity")),
        list(WAREHOUSE_PRODUCT_KEY),
    )
    assert "Exchange" not in plan(joined_df)
    assert (
        joined_df.count()
        == awkward.positions.join(
            awkward.fact, list(WAREHOUSE_PRODUCT_KEY), "left_semi"
        ).count()
    )


def test_moving_average_cost_scans_only_chunks_for_skewed_product(
    spark, awkward_dir, plan, as_on_a_cluster
):
    plan_text = plan(stock.moving_average_cost(spark, awkward_dir))
    assert "fact_inventory_transactions" not in plan_text
    assert count_nodes(plan_text, "Scan parquet") == 2
    assert count_nodes(plan_text, "Exchange") <= 5


def test_zero_length_intervals_add_no_plan_nodes(spark, plan):
    def count_overlap_plan_nodes(min_duration):
        bounds = (
            "timestamp_seconds(id) as s",
            f"timestamp_seconds(id + id % 3 + {min_duration}) as e",
        )
        intervals_df = spark.range(20).selectExpr("0 as g", "id", *bounds)
        return count_nodes(
            plan(count_overlaps(intervals_df, "g", "id", "s", "e")), r"\w+"
        )

    assert count_overlap_plan_nodes(min_duration=0) == count_overlap_plan_nodes(
        min_duration=1
    )


@pytest.mark.parametrize("job", [quality.dq_duplicate_ids, quality.dq_star_unique_keys])
def test_only_rows_with_duplicate_keys_are_shuffled(spark, sample_dir, plan, job):
    assert "BroadcastHashJoin LeftSemi" in plan(job(spark, sample_dir))


def test_reconciliation_compares_only_rows_in_mismatched_buckets(awkward, plan):
    assert "BroadcastHashJoin LeftSemi" in plan(
        reconcile_fact(awkward.fact, awkward.fact).report
    )
