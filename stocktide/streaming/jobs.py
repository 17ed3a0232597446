"""Predefined jobs over the ``stream_records`` table.

Streaming jobs process all available records and then stop. When rerun with the same ``store``, they
resume from their checkpoint. If the session config ``spark.stocktide.kafkaServers`` is set, they
read their topics from those brokers instead of from the table.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.times import DAY, HOUR
from stocktide.sources.feeds import read_kafka, write_kafka
from stocktide.sources.inputs import REPORT_TIME, Inputs
from stocktide.sources.topics import (
    ALL_TOPICS,
    CHANGES,
    DELIVERIES,
    FULFILLMENT,
    MOVES,
    STOCK_LEVELS,
    Topic,
    events,
)
from stocktide.storage.store import Store
from stocktide.streaming import (
    alerts,
    deliveries,
    health,
    history,
    kpis,
    logs,
    orders,
    state,
)
from stocktide.streaming.consumer import fan_out
from stocktide.streaming.fact_load import MovementFactLoader
from stocktide.streaming.lag import calculate_hourly_lag
from stocktide.streaming.notices import Outbox
from stocktide.warehouse import Warehouse

KAFKA_SERVERS_CONFIG_KEY = "spark.stocktide.kafkaServers"


def stream_bronze_archive(
    spark: SparkSession, data_dir: str, *, store: str | None = None, runs: int = 2
) -> DataFrame:
    """Archive the raw records of all topics to keep them beyond the broker's retention period.

    Processing is split into ``runs`` runs with a restart between them; scheduled jobs pass 1.
    Redelivered records are deduplicated.
    """
    archive = logs.Archive(_folder(spark, store, "archive"))
    return archive.catch_up_in_runs(
        _read_stream(spark, data_dir, *ALL_TOPICS), runs
    ).read()


def cdc_event_log(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Append each valid CDC record to a table of typed events for analytics.

    Redelivered records are deduplicated. Producer retries have their own offsets and are kept.
    """
    consumer = logs.EventLog(_folder(spark, store, "event_log"), CHANGES)
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def cdc_rejects(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Quarantine malformed CDC records with their rejection reason.

    Malformed records never fail the stream. Every record lands either here or in the event log.
    """
    consumer = logs.Quarantine(_folder(spark, store, "rejects"), CHANGES)
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def cdc_dedup(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Store CDC events, deduplicating producer retries and redeliveries.

    Events with identical values are duplicates, regardless of how far apart they arrive.
    """
    consumer = logs.DistinctEvents(_folder(spark, store, "distinct_events"), CHANGES)
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def cdc_fanout(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    alerts_from: datetime = REPORT_TIME - DAY,
    runs: int = 2,
) -> DataFrame:
    """Fan out the CDC stream to two independent consumers and report what each received.

    The alerting consumer reads records arriving from ``alerts_from`` onward and runs throughout.
    The analytics consumer reads all records in ``runs`` runs with a restart between them; scheduled
    jobs pass 1. Returns one row per consumer and partition.
    """
    job_store = _folder(spark, store, "fanout")
    analytics = logs.DecodedRecordLog(job_store.section("analytics"), CHANGES)
    alerting = logs.DecodedRecordLog(job_store.section("alerts"), CHANGES).starting_at(
        alerts_from
    )
    records = _read_stream(spark, data_dir, CHANGES)
    if runs == 1:
        fan_out(records, [analytics, alerting])
    else:
        with alerting.running(records):
            analytics.catch_up_in_runs(records, runs)
    return (
        analytics.received()
        .select(F.lit("analytics").alias("consumer"), "*")
        .union(alerting.received().select(F.lit("alerts"), "*"))
    )


def cdc_current_state(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the current stock table.

    Changes are ordered by event time rather than arrival time, so a late event cannot overwrite a
    newer one or restore a deleted key. Returns one row per warehouse and SKU.
    """
    consumer = state.CurrentStock(_folder(spark, store, "current_stock"))
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def cdc_merge_into_stock(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Merge subsequent CDC events into the latest stock snapshot.

    Events are joined to products on SKU, and unmatched events are quarantined. Returns one row per
    warehouse and product, including unchanged rows.
    """
    inputs = Inputs(spark, data_dir)
    consumer = state.LiveStock(_folder(spark, store, "live_stock"), inputs.products)
    consumer.open_with(inputs.positions)
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def state_topic_table(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Keep the latest record per key of the stock level topic and purge expired tombstones.

    As on the broker, records are ordered by arrival and tombstones are retained for a day.
    """
    consumer = state.CompactedTopic(_folder(spark, store, "stock_levels"))
    consumer.catch_up(_read_stream(spark, data_dir, STOCK_LEVELS)).purge(as_of)
    return consumer.read()


def cdc_state_history(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Maintain a history of stock levels with their validity intervals (SCD Type 2).

    A key's intervals never overlap, so the table supports point-in-time queries. A late event
    splits the interval it falls into.
    """
    consumer = history.StockHistory(_folder(spark, store, "stock_history"))
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def cdc_replay_backfill(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Backfill end-of-day stock by replaying all CDC events, for example after data loss.

    Replaces any previous backfill without affecting live consumers. Returns one row per date,
    warehouse and SKU.
    """
    job_store = _folder(spark, store, "backfill")
    return history.backfill_daily_stock(
        _read_stream(spark, data_dir, CHANGES), job_store
    ).read()


def cdc_batch_totals(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Aggregate each five-minute arrival window into one row per warehouse and SKU.

    This avoids downstream writes that would be overwritten immediately. Each row contains the event
    count and the latest event.
    """
    consumer = kpis.BatchTotals(_folder(spark, store, "batch_totals"))
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def cdc_kpi_5min(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count CDC events per five-minute window and region for the live dashboard.

    Events are deduplicated, and a late event updates its event-time window.
    """
    warehouses = Inputs(spark, data_dir).warehouses
    consumer = kpis.RegionActivity(_folder(spark, store, "region_activity"), warehouses)
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def cdc_kpi_hourly(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Report each warehouse's hourly activity and net stock change.

    Net changes across all hours sum to the current stock, so a late event also updates the hour
    of the next event.
    """
    consumer = kpis.HourlyStockChange(_folder(spark, store, "hourly_change"))
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def moves_live_dashboard(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Sum each warehouse's receipts, picks and adjustments by hour.

    Movements are deduplicated, and a late movement updates its event-time window.
    """
    warehouses = Inputs(spark, data_dir).warehouses
    consumer = kpis.MovesDashboard(_folder(spark, store, "moves"), warehouses)
    return consumer.catch_up(_read_stream(spark, data_dir, MOVES)).read()


def low_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    threshold: int = alerts.LOW_STOCK_UNITS,
) -> DataFrame:
    """Raise an alert when a SKU's stock falls below the threshold, and clear it on recovery.

    Stock that stays low raises no further alerts. Late events update or withdraw earlier alerts.
    Returns the current state of the alerts.
    """
    consumer = alerts.LowStockAlerts(_folder(spark, store, "low_stock"), threshold)
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    deviations: int = alerts.ANOMALY_STDDEV_THRESHOLD,
) -> DataFrame:
    """Track each SKU's mean stock level and alert on outliers.

    Outliers often indicate a miscount. Returns one row per event more than ``deviations`` standard
    deviations from the mean for its warehouse and SKU. New events shift the mean, so earlier alerts
    for that SKU are re-evaluated.
    """
    consumer = alerts.AnomalyAlerts(_folder(spark, store, "anomalies"), deviations)
    return consumer.catch_up(_read_stream(spark, data_dir, CHANGES)).read()


def restock_signals(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Raise restock signals for products whose live stock covers less than a week of sales.

    Uses the latest reported sales rates, and new rates apply to all stock. A signal is withdrawn
    when the stock recovers. Returns the active signals.
    """
    return _run_restock_consumer(spark, data_dir, store).read()


def restock_alert_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    servers: str | None = None,
) -> DataFrame:
    """Publish each raised, updated and withdrawn restock signal to the alert topic.

    Each run sends pending messages to the Kafka brokers in ``servers``. If none are given, the
    messages stay in the outbox for a later run. Returns all messages, both sent and pending.
    """
    consumer = _run_restock_consumer(spark, data_dir, store)
    outbox = Outbox(consumer.store)
    outbox.take(consumer.board, alerts.ALERT_TOPIC, ["record_key"])
    if servers:
        outbox.deliver(partial(write_kafka, servers=servers))
    return outbox.messages.read().drop("sequence")


def stock_alert_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    servers: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Publish each raised, updated and withdrawn low-stock or anomaly alert as a keyed message.

    The stream writes messages to the outbox in ``runs`` runs with a restart between them. They are
    then sent to the Kafka brokers in ``servers``, or left for a later run if none are given.
    Returns the alerts a subscriber sees after applying all messages, each with its latest message.
    """
    job_store = _folder(spark, store, "stock_alerts")
    rules = {
        "low_stock": alerts.LowStockRule(job_store.section("low_stock")),
        "anomaly": alerts.AnomalyRule(job_store.section("anomaly")),
    }
    consumer = alerts.AlertMessages(job_store, rules)
    consumer.catch_up_in_runs(_read_stream(spark, data_dir, CHANGES), runs)
    if servers:
        consumer.outbox.deliver(partial(write_kafka, servers=servers))
    return consumer.read()


def moves_into_fact(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Append each streamed movement to the fact table once, using the product cost at event time.

    Movements already in the fact table are skipped, and those that cannot be loaded are quarantined
    with a reason. Returns the rows added by the stream.
    """
    warehouse = Warehouse(spark, data_dir, store)
    job_store = warehouse.store.section("streams/fact_load")
    fact = warehouse.stored_fact()
    consumer = MovementFactLoader(
        job_store, fact, warehouse.warehouses, warehouse.products
    )
    return consumer.catch_up(_read_stream(spark, data_dir, MOVES)).read()


def supplier_delivery_matching(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Reconcile shipments with receipts as in transit, unannounced, short, complete or over.

    Shipments and receipts may be partial and arrive in any order. Returns one row per delivery.
    """
    consumer = deliveries.DeliveryMatching(_folder(spark, store, "deliveries"))
    return consumer.catch_up(_read_stream(spark, data_dir, DELIVERIES)).read()


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead times and delivery completeness per supplier.

    Lead time is measured from a delivery's first shipment to its last receipt. Unfinished
    deliveries are excluded.
    """
    return deliveries.calculate_lead_times(
        events(Inputs(spark, data_dir).records, DELIVERIES)
    )


def order_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    as_of: datetime = REPORT_TIME,
    stalled_hours: int = 72,
) -> DataFrame:
    """Track each order's fulfillment stages and flag stalled or out-of-sequence orders.

    The stages are pick, pack, ship and deliver. An order is stalled if it is undelivered and has
    had no events for more than ``stalled_hours``.
    """
    consumer = orders.OrderTracking(_folder(spark, store, "orders"))
    consumer.catch_up(_read_stream(spark, data_dir, FULFILLMENT))
    return consumer.status(as_of, stalled_hours * HOUR)


def fulfillment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse's order count per stage and average time between stages.

    Each order is attributed to the warehouse that handled it first.
    """
    return orders.calculate_funnel(events(Inputs(spark, data_dir).records, FULFILLMENT))


def stream_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered offsets per topic partition.

    Gaps are expected in compacted topics; in other topics they indicate data loss.
    """
    return health.audit_offsets(Inputs(spark, data_dir).records)


def consumer_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = REPORT_TIME - 2 * DAY,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Report hourly lag per consumer group and partition.

    Lag is reported as the number of unread records and the age of the oldest one. Missing offsets
    are not counted, and a group without a committed offset follows its ``start_from`` setting.
    """
    inputs = Inputs(spark, data_dir)
    return calculate_hourly_lag(
        inputs.table("consumer_offsets"), inputs.records, since, as_of
    )


def stream_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event-to-arrival latency percentiles by topic and day.

    Use these to verify that updates arrive within seconds. The count and maximum latency are exact.
    """
    return health.calculate_latency(Inputs(spark, data_dir).records)


def stream_throughput(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count records per topic partition and hour, deduplicating redeliveries.

    The counts show whether a topic has enough partitions for its load.
    """
    consumer = health.Throughput(_folder(spark, store, "throughput"))
    return consumer.catch_up(_read_stream(spark, data_dir, *ALL_TOPICS)).read()


def stream_hot_keys_approx(
    spark: SparkSession, data_dir: str, *, store: str | None = None, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for at least ``share`` of a topic's records.

    All records with the same key go to one partition and one consumer, which a hot key can
    overload. Counts are approximate.
    """
    consumer = health.HotKeys(_folder(spark, store, "hot_keys"), share)
    return consumer.catch_up(_read_stream(spark, data_dir, *ALL_TOPICS)).read()


def _run_restock_consumer(
    spark: SparkSession, data_dir: str, store: str | None
) -> alerts.RestockSignals:
    positions = Inputs(spark, data_dir).positions
    consumer = alerts.RestockSignals(_folder(spark, store, "restock"), positions)
    return consumer.catch_up(_read_stream(spark, data_dir, STOCK_LEVELS))


def _folder(spark: SparkSession, store: str | None, consumer: str) -> Store:
    return Store(spark, store).section(f"streams/{consumer}")


def _read_stream(spark: SparkSession, data_dir: str, *topics: Topic) -> DataFrame:
    if servers := spark.conf.get(KAFKA_SERVERS_CONFIG_KEY, None):
        return read_kafka(spark, servers, [topic.name for topic in topics])
    return Inputs(spark, data_dir).stream("stream_records")
