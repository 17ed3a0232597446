"""Test that resuming a job on its store after new data arrives matches a single full run."""

import shutil
from datetime import date
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stocktide.layers import jobs as layers
from stocktide.plans import jobs as plans
from stocktide.streaming import jobs, sql
from stocktide.streaming.notices import replay_alert_messages
from tests.build import utc
from tests.compare import assert_matches_sql, to_sorted_tuples
from tests.test_jobs_against_sql import EXPECTED_SQL, drop_ignored_columns

ARRIVAL = pc.field("arrived_at")
# Select the records available to the first run. Some of the remaining records are older than
# these, so they arrive out of order.
INITIAL_LOAD_FILTERS = {
    "stream_records": (ARRIVAL < utc("2025-06-29")) & (pc.field("partition_id") == 0),
    "stock_positions": pc.field("snapshot_date") < date(2025, 6, 28),
    "landing_files": ARRIVAL < utc("2025-07-01 00:30"),
}

RESUMABLE_JOBS = [
    jobs.stream_bronze_archive,
    jobs.cdc_event_log,
    jobs.cdc_rejects,
    jobs.cdc_dedup,
    jobs.cdc_fanout,
    jobs.cdc_current_state,
    jobs.cdc_merge_into_stock,
    jobs.state_topic_table,
    jobs.cdc_state_history,
    jobs.cdc_replay_backfill,
    jobs.cdc_batch_totals,
    jobs.cdc_kpi_5min,
    jobs.cdc_kpi_hourly,
    jobs.moves_live_dashboard,
    jobs.low_stock_alerts,
    jobs.anomaly_alerts,
    jobs.restock_signals,
    jobs.stock_alert_messages,
    jobs.moves_into_fact,
    jobs.supplier_delivery_matching,
    jobs.order_lifecycle,
    jobs.stream_throughput,
    layers.bronze_ingest_resume,
    plans.medallion_end_to_end,
]


@pytest.fixture
def growing_dir(awkward_dir, tmp_path):
    """Return a generator yielding one directory twice: with the initial load, then all rows."""

    def write_increments():
        ignore_split_tables = shutil.ignore_patterns(
            *(f"{name}.parquet" for name in INITIAL_LOAD_FILTERS)
        )
        input_dir = shutil.copytree(
            awkward_dir, tmp_path / "inputs", ignore=ignore_split_tables
        )
        for part in ("first", "rest"):
            for name, initial_filter in INITIAL_LOAD_FILTERS.items():
                source_table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
                increment = source_table.filter(
                    initial_filter if part == "first" else ~initial_filter
                )
                pq.write_table(
                    increment, input_dir / f"{name}.parquet" / f"{part}.parquet"
                )
            yield str(input_dir)

    return write_increments()


@pytest.mark.parametrize("job", RESUMABLE_JOBS, ids=lambda job: job.__name__)
def test_resumed_run_matches_full_run(spark, store, growing_dir, awkward_dir, job):
    *_, result_df = (job(spark, data_dir, store=store.root) for data_dir in growing_dir)
    assert_matches_sql(
        drop_ignored_columns(job, result_df), EXPECTED_SQL[job], awkward_dir
    )


def test_messages_are_queued_until_kafka_is_configured(
    spark, store, growing_dir, awkward_dir
):
    received = []
    with patch.object(
        jobs, "write_kafka", lambda df, servers: received.extend(df.collect())
    ):
        for data_dir in growing_dir:
            jobs.restock_alert_messages(spark, data_dir, store=store.root)
        assert not received
        for _ in range(2):
            stored_df = jobs.restock_alert_messages(
                spark, data_dir, store=store.root, servers="b:1"
            )
    assert sorted(received) == to_sorted_tuples(stored_df)

    signal_schema = """warehouse_id bigint, product_id bigint, qty bigint, avg_daily_sales_7d double,
        days_of_supply double, stockout_risk string"""
    sequenced_rows = [
        (sequence, message.key, message.value)
        for sequence, message in enumerate(received)
    ]
    messages_df = spark.createDataFrame(
        sequenced_rows, "sequence int, key string, value string"
    )
    replayed_df = replay_alert_messages(
        messages_df, signal_schema, ["warehouse_id", "product_id"]
    )
    assert_matches_sql(
        replayed_df.drop("message_key", "message"), sql.RESTOCK_SIGNALS, awkward_dir
    )
