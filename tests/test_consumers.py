"""Test that consumer results are independent of record order, batching, redelivery and crashes."""

import json
import math
from collections import Counter
from random import Random
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stocktide.functions.times import HOUR
from stocktide.layers.star import get_or_create_fact_table
from stocktide.maintenance.tiering import TieredFact
from stocktide.schemas import STOCK_POSITIONS, STREAM_RECORDS
from stocktide.sources.feeds import read_folder
from stocktide.sources.inputs import REPORT_TIME
from stocktide.sources.topics import CHANGES, MOVES, STOCK_LEVELS
from stocktide.streaming import (
    alerts,
    deliveries,
    health,
    history,
    jobs,
    kpis,
    logs,
    orders,
    sql,
    state,
)
from stocktide.streaming.consumer import fan_out
from stocktide.streaming.fact_load import MovementFactLoader
from stocktide.streaming.notices import Outbox
from tests.build import make_change_payload, make_df, records
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_sorted_tuples,
)
from tests.crashes import run_with_injected_crashes
from tests.settings import changed_settings


def live_stock(store, inputs):
    consumer = state.LiveStock(store, inputs.products)
    consumer.open_with(inputs.positions)
    return consumer


# Maps each reference SQL query name to a factory that builds its consumer from a store and inputs.
CONSUMERS = {
    "ARCHIVE": lambda store, _: logs.Archive(store),
    "EVENT_LOG": lambda store, _: logs.EventLog(store, CHANGES),
    "REJECTS": lambda store, _: logs.Quarantine(store, CHANGES),
    "DISTINCT_CHANGES": lambda store, _: logs.DistinctEvents(store, CHANGES),
    "CURRENT_STOCK": lambda store, _: state.CurrentStock(store),
    "LIVE_STOCK": live_stock,
    "COMPACTED_TOPIC": lambda store, _: state.CompactedTopic(store),
    "STOCK_HISTORY": lambda store, _: history.StockHistory(store),
    "DAILY_STOCK": lambda store, _: history.DailyClosingStock(store),
    "BATCH_TOTALS": lambda store, _: kpis.BatchTotals(store),
    "REGION_ACTIVITY": lambda store, inputs: kpis.RegionActivity(
        store, inputs.warehouses
    ),
    "HOURLY_STOCK_CHANGE": lambda store, _: kpis.HourlyStockChange(store),
    "HOURLY_MOVES": lambda store, inputs: kpis.MovesDashboard(store, inputs.warehouses),
    "LOW_STOCK_ALERTS": lambda store, _: alerts.LowStockAlerts(store),
    "RESTOCK_SIGNALS": lambda store, inputs: alerts.RestockSignals(
        store, inputs.positions
    ),
    "ANOMALIES": lambda store, _: alerts.AnomalyAlerts(store),
    "MATCHED_DELIVERIES": lambda store, _: deliveries.DeliveryMatching(store),
    "ORDER_STATUS": lambda store, _: orders.OrderTracking(store),
    "HOURLY_THROUGHPUT": lambda store, _: health.Throughput(store),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def stream(spark, inbox):
    """Return a stream that reads one inbox file per micro-batch."""
    return read_folder(spark, str(inbox), STREAM_RECORDS, bytes_per_batch=1)


def apply_batch(consumer, batch_id, topic, *payloads):
    batch_df = consumer.prepare(
        records(topic.name, payloads, first_offset=100 * batch_id)
    )
    consumer.apply(batch_df, {"test": batch_id})


@pytest.mark.parametrize("definition", CONSUMERS)
def test_handles_reordering_redelivery_and_crashes(
    store, inbox, stream, awkward, awkward_dir, definition
):
    consumer = CONSUMERS[definition](store, awkward)
    unordered = pq.read_table(f"{awkward_dir}/stream_records.parquet")
    batch_size = unordered.num_rows // 3

    pq.write_table(unordered[:batch_size], inbox / "1.parquet")
    consumer.catch_up(stream)
    if isinstance(consumer, state.CompactedTopic):
        consumer.purge(REPORT_TIME)
    pq.write_table(unordered[batch_size - 50 : 2 * batch_size], inbox / "2.parquet")
    pq.write_table(unordered[2 * batch_size - 50 :], inbox / "3.parquet")
    assert run_with_injected_crashes(lambda: consumer.catch_up(stream)) > 0

    if isinstance(consumer, state.CompactedTopic):
        consumer.purge(REPORT_TIME)
    is_order_tracking = isinstance(consumer, orders.OrderTracking)
    result_df = (
        consumer.status(REPORT_TIME, 72 * HOUR)
        if is_order_tracking
        else consumer.read()
    )
    assert_matches_sql(result_df, getattr(sql, definition), awkward_dir)


def test_batch_limit_defers_remaining_batches_to_next_run(store, inbox, stream):
    for offset in range(3):
        pq.write_table(
            records("t", ["x"], offset).toArrow(), inbox / f"{offset}.parquet"
        )
    archive = logs.Archive(store)
    row_counts = [
        archive.catch_up(stream, limit).read().count() for limit in (1, 1, None)
    ]
    assert row_counts == [1, 2, 3]


def test_throughput_handles_offset_gaps_duplicates_and_future_timestamps(
    store, inbox, stream
):
    consumer = health.Throughput(store)
    for year, offsets in ((2030, [99]), (2025, [0, 7, 7, 2**40]), (2025, [7])):
        df = make_df(
            STREAM_RECORDS, [("t", 0, n, f"{year}-01-01", None, None) for n in offsets]
        )
        pq.write_table(df.toArrow(), inbox / f"{year}-{len(offsets)}.parquet")
        consumer.catch_up(stream)
    assert to_sorted_tuples(consumer.read(), "first_offset", "records") == [
        (0, 3),
        (99, 1),
    ]


def test_anomaly_is_withdrawn_when_no_longer_an_outlier(store):
    consumer = alerts.AnomalyAlerts(store)
    apply_batch(
        consumer,
        0,
        CHANGES,
        *(make_change_payload(f"08:{n:02}", 90 if n == 0 else 5) for n in range(20)),
    )
    apply_batch(
        consumer, 1, CHANGES, *(make_change_payload(f"09:{n:02}", 90) for n in range(5))
    )
    notices = to_sorted_tuples(
        consumer.board.notices.read(), "sequence", "notice", "qty"
    )
    assert notices == [(1, "raised", 90), (2, "withdrawn", 90)]


def test_invalid_and_unmatched_records_are_quarantined(store, awkward, awkward_dir):
    stream = awkward.stream("stream_records")
    current = state.CurrentStock(store.section("current")).catch_up(stream)
    assert_matches_sql(current.quarantine.read(), sql.REJECTS, awkward_dir)
    live = live_stock(store.section("live"), awkward).catch_up(stream)
    unmatched_sql = f"FROM ({sql.DISTINCT_CHANGES}) WHERE sku NOT IN ('a', 'grün') AND ts >= '2025-06-29'"
    assert_matches_sql(live.unmatched.read(), unmatched_sql, awkward_dir)


def test_fact_loader_quarantines_invalid_movements_with_a_reason(store, awkward):
    def make_move(move_id, warehouse_id=1, product_id=1, qty=2, year=2025):
        dimension_keys = {"warehouse_id": warehouse_id, "product_id": product_id}
        fields = {"move_id": move_id, "type": "pick", "qty": qty} | dimension_keys
        return json.dumps(fields | {"ts": f"{year}-06-29T08:00:00.000Z"})

    fact = get_or_create_fact_table(store)
    fact.append(
        make_df(fact.ddl, [(1, "2025-01-01", 2, 1, "a", 7, "pick", 1, 3, 3, "wms", 4)])
    )
    tiers = TieredFact(fact, store)
    consumer = MovementFactLoader(
        store.section("moves"), tiers, awkward.warehouses, awkward.products
    )
    consumer.open()
    invalid_moves = [
        make_move(3, warehouse_id=9),
        make_move(4, product_id=9),
        make_move(5, year=2024),
        make_move(6, qty=10**15),
    ]
    for batch_id in (0, 0, 1):
        apply_batch(
            consumer,
            batch_id,
            MOVES,
            make_move(1),
            make_move(2),
            *invalid_moves,
            "garbled",
        )
    assert to_sorted_tuples(
        consumer.read(), "transaction_id", "total_value", "batch_id"
    ) == [(2, 6, 5)]
    reasons = [
        reason
        for _, reason in to_sorted_tuples(
            consumer.set_aside.read(), "move_id", "reason"
        )
    ]
    assert reasons == [
        "unknown_warehouse",
        "unknown_product",
        "no_cost",
        "amount_too_large",
    ]
    assert to_sorted_tuples(consumer.quarantine.read(), "reason") == [("bad_json",)] * 2


def test_late_event_withdraws_alert_and_retry_is_idempotent(store):
    consumer = alerts.LowStockAlerts(store)
    apply_batch(
        consumer,
        0,
        CHANGES,
        make_change_payload("08:00", 50),
        make_change_payload("10:00", 5),
    )
    apply_batch(
        consumer,
        1,
        CHANGES,
        make_change_payload("10:00", 5),
        make_change_payload("11:00", 4),
    )
    apply_batch(consumer, 2, CHANGES, make_change_payload("12:00", 10))
    apply_batch(consumer, 3, CHANGES, make_change_payload("09:00", 9))
    apply_batch(consumer, 3, CHANGES, make_change_payload("09:00", 9))
    assert to_sorted_tuples(
        consumer.board.notices.read(), "sequence", "notice", "qty"
    ) == [
        (1, "raised", 5),
        (3, "updated", 5),
        (4, "raised", 9),
        (4, "withdrawn", 5),
    ]
    assert to_sorted_tuples(consumer.read(), "qty") == [(9,)]


def test_each_notice_is_published_once_and_in_order_despite_a_failed_send(store):
    consumer = alerts.LowStockAlerts(store)
    received = []

    def publish(send=lambda messages_df: received.extend(messages_df.collect())):
        Outbox(store).take(consumer.board, alerts.ALERT_TOPIC, ["wh", "sku"])
        Outbox(store).deliver(send)

    apply_batch(consumer, 0, CHANGES, make_change_payload("10:00", 5))
    with pytest.raises(ConnectionError):
        publish(Mock(side_effect=ConnectionError))
    apply_batch(consumer, 1, CHANGES, make_change_payload("12:00", 10))
    publish()
    apply_batch(consumer, 2, CHANGES, make_change_payload("11:00", 10))
    for _ in range(2):
        publish()
    assert [json.loads(message.value)["sequence"] for message in received] == [1, 2, 3]
    assert len({(message.topic, message.key) for message in received}) == 1
    assert to_sorted_tuples(Outbox(store).messages.read().drop("sequence")) == sorted(
        received
    )


def test_published_messages_deserialize_to_active_restock_signals(spark, sample_dir):
    signal_schema = """warehouse_id bigint, product_id bigint, qty bigint, avg_daily_sales_7d double,
        days_of_supply double, stockout_risk string"""
    messages_df = jobs.restock_alert_messages(spark, sample_dir)
    decoded_df = messages_df.select(
        F.from_json("value", signal_schema).alias("signal")
    ).select("signal.*")
    assert_matches_sql(decoded_df, sql.RESTOCK_SIGNALS, sample_dir)


def test_restock_signal_is_withdrawn_when_stock_recovers(store):
    positions_df = make_df(STOCK_POSITIONS, [("2025-06-28", 1, 2, "shelf", 0, 1, 2)])
    consumer = alerts.RestockSignals(store, positions_df)
    for batch_id, qty in enumerate([13, 5, "garbled", 14]):
        df = records(
            STOCK_LEVELS.name,
            [make_change_payload("08:00", qty)],
            first_offset=batch_id,
        )
        consumer.apply(
            consumer.prepare(df.withColumn("record_key", F.lit("1:2"))), {"": batch_id}
        )
    notices = consumer.board.notices.read().orderBy("sequence").collect()
    assert [(notice.notice, notice.stockout_risk) for notice in notices] == [
        ("raised", "MEDIUM"),
        ("updated", "HIGH"),
        ("withdrawn", "HIGH"),
    ]
    assert consumer.read().isEmpty()


def test_three_sigma_threshold_is_exclusive_and_large_quantities_do_not_overflow(store):
    quantities_by_sku = {
        "edge": [1000] * 17 + [999, 1001],
        "huge": [0] * 40 + [2**63 - 1] * 2,
        "flat": [5] * 9,
    }
    payloads = [
        make_change_payload(f"08:{minute:02}", qty, sku=sku)
        for sku, quantities in quantities_by_sku.items()
        for minute, qty in enumerate(quantities)
    ]
    consumer = alerts.AnomalyAlerts(store)
    apply_batch(consumer, 0, CHANGES, *payloads)
    assert to_sorted_tuples(consumer.read(), "sku", "qty") == [("huge", 2**63 - 1)] * 2


def test_purge_blocks_stale_records_only_for_purged_keys(store):
    consumer = state.CompactedTopic(store)
    df = consumer.prepare(records(STOCK_LEVELS.name, ["level", None]))
    consumer.apply(df, {"test": 0})
    consumer.purge(REPORT_TIME)
    assert to_sorted_tuples(consumer.read(), "is_tombstone") == [(True,)]
    consumer.purge(REPORT_TIME + HOUR)
    consumer.apply(df.filter("payload is not null"), {"test": 1})
    assert consumer.read().isEmpty()
    new_key_df = df.filter("payload is not null").withColumn(
        "record_key", F.lit("other")
    )
    consumer.apply(new_key_df, {"test": 2})
    assert to_sorted_tuples(consumer.read(), "record_key") == [("other",)]


def test_fan_out_isolates_consumer_failures(store, awkward, awkward_dir):
    class FailingEventLog(logs.EventLog):
        def apply(self, df, batch):
            raise OSError("disk full")

    stream = awkward.stream("stream_records")
    healthy = logs.EventLog(store.section("b"), CHANGES)
    with pytest.raises(ExceptionGroup):
        fan_out(stream, [FailingEventLog(store.section("a"), CHANGES), healthy])
    assert_matches_sql(healthy.read(), sql.EVENT_LOG, awkward_dir)
    recovered = logs.EventLog(store.section("a"), CHANGES).catch_up(stream)
    assert_same_rows(recovered.read(), healthy.read())


def test_jobs_read_from_configured_kafka_brokers(
    spark, awkward, awkward_dir, empty_dir
):
    kafka_stream = awkward.stream("stream_records")
    with (
        changed_settings(spark, {jobs.KAFKA_SERVERS_CONFIG_KEY: "broker:9092"}),
        patch.object(jobs, "read_kafka", return_value=kafka_stream) as read_kafka_mock,
    ):
        received_df = jobs.cdc_fanout(spark, empty_dir, runs=1)
    read_kafka_mock.assert_called_once_with(spark, "broker:9092", [CHANGES.name])
    assert_matches_sql(received_df, sql.RECEIVED_PER_CONSUMER, awkward_dir)


def test_second_backfill_replaces_the_first(spark, store, sample_dir, awkward_dir):
    jobs.cdc_replay_backfill(spark, sample_dir, store=store.root)
    backfill_df = jobs.cdc_replay_backfill(spark, awkward_dir, store=store.root)
    assert_matches_sql(backfill_df, sql.DAILY_STOCK, awkward_dir)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(
    store, inbox, stream
):
    keys = (
        ["third"] * 20_000
        + ["just hot"] * 600
        + ["mild"] * 299
        + list(map(str, range(39_101)))
    )
    true_counts = Counter(keys)
    Random(0).shuffle(keys)
    rows = [("t", 0, n, REPORT_TIME, key, None) for n, key in enumerate([*keys, None])]
    make_df(STREAM_RECORDS, rows).repartition(3).write.mode("append").parquet(
        str(inbox)
    )
    consumer = health.HotKeys(store)
    assert run_with_injected_crashes(lambda: consumer.catch_up(stream)) == 1
    hot_keys = to_sorted_tuples(
        consumer.read(), "record_key", "estimated_rows", "topic_rows"
    )
    assert hot_keys == [
        (key, pytest.approx(true_counts[key], abs=60), 60_000)
        for key in ("just hot", "third")
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_latency_percentiles_are_within_rank_error_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = sorted(
        tuple(row.values())
        for row in run_sql(sql.SORTED_LATENCIES, data_dir).to_pylist()
    )
    actual = to_sorted_tuples(jobs.stream_latency_percentiles(spark, data_dir))
    for (*group, count, p50, p95, p99, max_latency), (*key, latencies) in zip(
        actual, expected, strict=True
    ):
        assert (group, count, max_latency) == (key, len(latencies), latencies[-1])
        for quantile, value in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            assert (
                value in latencies[min_rank - 1 : math.ceil((quantile + 0.001) * count)]
            )
