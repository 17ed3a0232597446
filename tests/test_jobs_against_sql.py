"""Compare each deterministic job's output with its reference SQL query."""

import pytest

from stocktide.layers import jobs as layers
from stocktide.layers import sql as layers_sql
from stocktide.layers import suppliers_sql
from stocktide.maintenance import jobs as maintenance
from stocktide.maintenance import sql as maintenance_sql
from stocktide.monitoring import jobs as monitoring
from stocktide.monitoring import sql as monitoring_sql
from stocktide.plans import jobs as plans
from stocktide.plans import sql as plans_sql
from stocktide.quality import jobs as quality
from stocktide.quality import sql as quality_sql
from stocktide.reports import jobs as reports
from stocktide.reports import sql as reports_sql
from stocktide.stock import jobs as stock
from stocktide.stock import sql as stock_sql
from stocktide.streaming import jobs as streaming
from stocktide.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql, assert_same_table, run_sql

EXPECTED_SQL = {
    layers.bronze_ingest_resume: layers_sql.RECORDS_PER_FILE,
    layers.silver_transactions: layers_sql.CLEANED_PER_DAY,
    layers.silver_merge: layers_sql.CLEANED_AND_MERGED,
    layers.star_fact_conform: layers_sql.STAGED_FACT_ROWS,
    layers.fact_staging_append: layers_sql.FACT_AFTER_APPEND,
    layers.dim_date: layers_sql.CALENDAR,
    layers.dim_suppliers: suppliers_sql.SUPPLIERS,
    layers.gold_daily_snapshot: layers_sql.SNAPSHOT_FROM_POSITIONS,
    layers.gold_snapshot_from_movements: layers_sql.SNAPSHOT_FROM_MOVEMENTS,
    plans.medallion_end_to_end: plans_sql.SNAPSHOT_FROM_LANDED_FILES,
    plans.layer_load_audit: plans_sql.LOAD_AUDIT,
    quality.silver_column_tests: quality_sql.COLUMN_TEST_RESULTS,
    quality.silver_quality_thresholds: quality_sql.THRESHOLD_BREACHES,
    quality.gold_snapshot_tests: quality_sql.SNAPSHOT_TEST_RESULTS,
    quality.dq_flag_counts: quality_sql.FLAG_COUNTS,
    quality.dq_duplicate_ids: quality_sql.DUPLICATE_IDS,
    quality.dq_freshness: quality_sql.FRESHNESS,
    quality.dq_feed_outages: quality_sql.OUTAGES,
    quality.dq_schema_drift: quality_sql.SCHEMA_DRIFT,
    quality.late_arrivals: quality_sql.LATENESS,
    quality.dq_star_unique_keys: quality_sql.DUPLICATE_KEYS,
    quality.dq_orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.dq_value_consistency: quality_sql.VALUE_CONSISTENCY,
    reports.monthly_inventory: reports_sql.PRODUCT_TOTALS,
    reports.monthly_report: reports_sql.PRODUCT_REPORT,
    reports.monthly_category_report: reports_sql.CATEGORY_REPORT,
    reports.monthly_category_summary: reports_sql.CATEGORY_SUMMARY,
    reports.summary_incremental_refresh: reports_sql.SUMMARY_WITH_LAST_BATCH,
    reports.summary_restatement: reports_sql.LATEST_VERSIONS_SUMMARY,
    reports.yoy_trend: reports_sql.YEAR_OVER_YEAR,
    reports.yoy_top_movers: reports_sql.TOP_MOVERS,
    reports.executive_rollup: reports_sql.QUARTERLY_ROLLUP,
    reports.value_trend_fit: reports_sql.TREND_LINES,
    stock.on_hand_daily: stock_sql.ON_HAND,
    stock.trailing_sales_7d: stock_sql.TRAILING_SALES,
    stock.month_end_stock_value: stock_sql.MONTH_END_VALUE,
    stock.moving_average_cost: stock_sql.MOVING_AVERAGE_VALUE,
    stock.stock_aging: stock_sql.STOCK_BY_AGE,
    stock.inventory_turnover: stock_sql.TURNOVER,
    stock.abc_xyz_classes: stock_sql.PRODUCT_CLASSES,
    stock.reorder_points: stock_sql.REORDER_LEVELS,
    stock.stock_transfer_plan: stock_sql.TRANSFERS,
    stock.reorder_worklist: stock_sql.REORDER_LIST,
    stock.stockout_risk_spells: stock_sql.STOCKOUT_RISK_PERIODS,
    stock.warehouse_stock_health: stock_sql.WAREHOUSE_HEALTH,
    stock.stock_count_variance: stock_sql.COUNT_VARIANCES,
    stock.warehouse_shrinkage: stock_sql.MONTHLY_SHRINKAGE,
    streaming.stream_bronze_archive: streaming_sql.ARCHIVE,
    streaming.cdc_event_log: streaming_sql.EVENT_LOG,
    streaming.cdc_rejects: streaming_sql.REJECTS,
    streaming.cdc_dedup: streaming_sql.DISTINCT_CHANGES,
    streaming.cdc_fanout: streaming_sql.RECEIVED_PER_CONSUMER,
    streaming.cdc_current_state: streaming_sql.CURRENT_STOCK,
    streaming.cdc_merge_into_stock: streaming_sql.LIVE_STOCK,
    streaming.state_topic_table: streaming_sql.COMPACTED_TOPIC,
    streaming.cdc_state_history: streaming_sql.STOCK_HISTORY,
    streaming.cdc_replay_backfill: streaming_sql.DAILY_STOCK,
    streaming.cdc_batch_totals: streaming_sql.BATCH_TOTALS,
    streaming.cdc_kpi_5min: streaming_sql.REGION_ACTIVITY,
    streaming.cdc_kpi_hourly: streaming_sql.HOURLY_STOCK_CHANGE,
    streaming.moves_live_dashboard: streaming_sql.HOURLY_MOVES,
    streaming.low_stock_alerts: streaming_sql.LOW_STOCK_ALERTS,
    streaming.anomaly_alerts: streaming_sql.ANOMALIES,
    streaming.restock_signals: streaming_sql.RESTOCK_SIGNALS,
    streaming.supplier_delivery_matching: streaming_sql.MATCHED_DELIVERIES,
    streaming.supplier_lead_times: streaming_sql.LEAD_TIMES,
    streaming.order_lifecycle: streaming_sql.ORDER_STATUS,
    streaming.fulfillment_funnel: streaming_sql.FUNNEL,
    streaming.stream_offset_audit: streaming_sql.OFFSET_AUDIT,
    streaming.stream_throughput: streaming_sql.HOURLY_THROUGHPUT,
    streaming.stock_alert_messages: streaming_sql.ACTIVE_ALERTS,
    streaming.moves_into_fact: streaming_sql.VALUED_MOVES,
    streaming.consumer_lag: streaming_sql.HOURLY_LAG,
    maintenance.distribution_key_skew: maintenance_sql.KEY_SKEW,
    maintenance.fact_layout_rewrite: maintenance_sql.UNCHANGED_FACT,
    maintenance.hot_cold_archive: maintenance_sql.TOTALS_BY_TIER,
    maintenance.dr_snapshot_replication: maintenance_sql.SNAPSHOT_SIZES,
    monitoring.node_capacity_used: monitoring_sql.NODE_USAGE,
    monitoring.largest_tables: monitoring_sql.LARGEST_TABLES,
    monitoring.vacuum_candidates: monitoring_sql.UNSORTED_TABLES,
    monitoring.temp_table_bloat: monitoring_sql.WORK_TABLE_SLICES,
    monitoring.archive_candidates: monitoring_sql.IDLE_TABLES,
    monitoring.disk_reclaim_plan: monitoring_sql.RECLAIM_STEPS,
    monitoring.disk_spill_by_job: monitoring_sql.SPILLS,
    monitoring.serialization_errors: monitoring_sql.RECENT_FAILURES,
    monitoring.failed_statement_text: monitoring_sql.FAILED_STATEMENT_TEXTS,
    monitoring.recent_serialization_error_count: monitoring_sql.RECENT_FAILURE_COUNT,
    monitoring.retry_storms: monitoring_sql.FAILURE_BURSTS,
    monitoring.conflicting_writers: monitoring_sql.WRITE_CONFLICTS,
    monitoring.writer_pools: monitoring_sql.JOB_POOLS,
}

# Columns excluded from the comparison because their values are implementation-defined.
IGNORED_COLUMNS = {
    streaming.stock_alert_messages: ["message"],
    streaming.moves_into_fact: ["batch_id"],
}

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: job.__name__
)


def drop_ignored_columns(job, result):
    return result.drop(*IGNORED_COLUMNS.get(job, []))


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(
        drop_ignored_columns(job, job(spark, sample_dir)), EXPECTED_SQL[job], sample_dir
    )


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, awkward_dir, as_on_a_cluster, job
):
    assert_matches_sql(
        drop_ignored_columns(job, job(spark, awkward_dir)),
        EXPECTED_SQL[job],
        awkward_dir,
    )


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    result = drop_ignored_columns(job, job(spark, empty_dir))
    assert_same_table(result.toArrow(), run_sql(EXPECTED_SQL[job], empty_dir))
