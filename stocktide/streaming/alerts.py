"""Low-stock, anomaly and restock alerts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.inventory import (
    WAREHOUSE_PRODUCT_KEY,
    REORDER_DAYS,
    DaysOfSupply,
)
from stocktide.layers.gold import get_latest_stock
from stocktide.operators.joins import join_dimension, semi_join
from stocktide.operators.keyed import AggregateTable
from stocktide.operators.lineage import cached
from stocktide.quality.reconcile import checksum
from stocktide.sources.topics import CHANGES, STOCK_LEVELS, decode
from stocktide.storage.store import Store
from stocktide.storage.table import Progress
from stocktide.streaming.changes import (
    STOCK_KEY,
    filter_affected_rows,
    build_event_order_window,
)
from stocktide.streaming.consumer import Consumer
from stocktide.streaming.logs import DeduplicatingConsumer
from stocktide.streaming.notices import AlertChangelog, Outbox, replay_alert_messages
from stocktide.streaming.state import KEYED_RECORD_SCHEMA, last_record

LOW_STOCK_UNITS = 10
ANOMALY_STDDEV_THRESHOLD = 3
# The topic on which operations expect low-stock alerts and restock signals.
ALERT_TOPIC = "restock.alerts"
ANOMALY_TOPIC = "inventory.anomalies"

_TRIGGER_EVENT_SCHEMA = (
    "wh bigint, sku string, raised_at timestamp, op string, qty bigint"
)
_ALERT_KEY = ("raised_at", *STOCK_KEY, "op", "qty")


class ChangeRule(Protocol):
    """A rule that evaluates change events and maintains an alert changelog for ``topic``."""

    board: AlertChangelog
    topic: str

    def judge(
        self, new_events: DataFrame, consumer: DeduplicatingConsumer, batch: Progress
    ) -> None:
        """Update the alert changelog for events the consumer has not seen before."""


class LowStockRule:
    """Raises an alert each time a SKU's stock becomes low and clears it on recovery or deletion."""

    topic = ALERT_TOPIC

    def __init__(self, store: Store, threshold: int = LOW_STOCK_UNITS) -> None:
        self.board = AlertChangelog(
            store, f"{_TRIGGER_EVENT_SCHEMA}, cleared_at timestamp", _ALERT_KEY
        )
        self._threshold = threshold

    def judge(
        self, new_events: DataFrame, consumer: DeduplicatingConsumer, batch: Progress
    ) -> None:
        """Re-evaluate each key starting from its earliest new event.

        The only earlier history needed is the trigger event of an alert still open at that time.
        """
        affected_alerts = filter_affected_rows(
            self.board.standing(), "cleared_at", new_events
        )
        later_events = filter_affected_rows(
            consumer.seen_since(new_events), "ts", new_events
        ).select(*new_events.columns)
        with cached(later_events):
            trigger_events = affected_alerts.filter(
                "raised_at < since"
            ).withColumnRenamed("raised_at", "ts")
            changes = new_events.unionByName(later_events).unionByName(
                trigger_events.select(*new_events.columns)
            )
            self.board.revise(
                affected_alerts, find_low_stock_periods(changes, self._threshold), batch
            )


def find_low_stock_periods(changes: DataFrame, threshold: int) -> DataFrame:
    """Return the first event and end time of each low-stock period, given deduplicated events."""
    chunked_df, key_window = build_event_order_window(changes)
    flagged_df = chunked_df.withColumn(
        "is_low", (F.col("qty") < threshold).eqNullSafe(True)
    )
    transitions = key_window.with_previous(flagged_df, "was_low", "is_low").filter(
        "is_low != (was_low is true)"
    )
    return (
        key_window.with_next(transitions.drop("was_low"), "cleared_at", "ts")
        .filter("is_low")
        .selectExpr(*STOCK_KEY, "ts as raised_at", "op", "qty", "cleared_at")
    )


class AnomalyRule:
    """Raises an alert for each event whose stock level is an outlier for its SKU and warehouse.

    ``baseline`` holds incrementally updated aggregates per key. A new event shifts the mean, so the
    key's earlier events are re-evaluated, but only if its minimum or maximum level is an outlier.
    """

    topic = ANOMALY_TOPIC

    def __init__(
        self, store: Store, stddev_threshold: int = ANOMALY_STDDEV_THRESHOLD
    ) -> None:
        score_schema = "baseline_mean double, baseline_stddev double, z_score double"
        self.board = AlertChangelog(
            store, f"{_TRIGGER_EVENT_SCHEMA}, {score_schema}", _ALERT_KEY
        )
        baseline_table = store.table(
            "baseline",
            """wh bigint, sku string, n decimal(38,0), total decimal(38,0), squares decimal(38,0),
            rough_squares double, lowest bigint, highest bigint""",
        )
        self.baseline = AggregateTable(baseline_table, STOCK_KEY, self._added_up)
        self._deviations = stddev_threshold

    def judge(
        self, new_events: DataFrame, consumer: DeduplicatingConsumer, batch: Progress
    ) -> None:
        """Merge new stock levels into the baseline and re-evaluate their keys against it."""
        new_levels = new_events.filter("op != 'DELETE'")
        partial_aggregates = new_levels.selectExpr(
            *STOCK_KEY,
            "1 as n",
            "cast(qty as decimal(19,0)) as total",
            "try_multiply(total, total) as squares",
            "pow(qty, 2) as rough_squares",
            "qty as lowest",
            "qty as highest",
        )
        self.baseline.merge(partial_aggregates, batch)
        with cached(new_levels.select(*STOCK_KEY).distinct()) as changed_keys:
            outlier_baselines = self._described(
                self.baseline.matching(changed_keys)
            ).filter(self._is_unusual("lowest") | self._is_unusual("highest"))
            history = (
                consumer.seen.read()
                .filter("op != 'DELETE'")
                .select(*new_levels.columns)
            )
            alerts = (
                join_dimension(new_levels.union(history), outlier_baselines, STOCK_KEY)
                .filter(self._is_unusual("qty"))
                .withColumns(
                    {"raised_at": F.col("ts"), "z_score": self._z_score("qty")}
                )
            )
            existing_alerts = semi_join(self.board.standing(), changed_keys, STOCK_KEY)
            self.board.revise(existing_alerts, alerts, batch)

    @staticmethod
    def _added_up(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy(*STOCK_KEY).agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.expr("if(count(squares) = count(*), try_sum(squares), null) as squares"),
            F.sum("rough_squares").alias("rough_squares"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )

    @staticmethod
    def _described(baseline_df: DataFrame) -> DataFrame:
        """Keep the keys whose stock levels vary and add their mean and standard deviation.

        ``spread`` is the variance times n(n-1). It is an integer, so comparisons at the threshold
        are exact. It is null on overflow, in which case the comparison falls back to doubles.
        """
        approx_spread = "double(n) * rough_squares - pow(total, 2)"
        return baseline_df.filter("lowest < highest").selectExpr(
            "*",
            "try_multiply(n, squares) - try_multiply(total, total) as spread",
            "double(total) / n as baseline_mean",
            f"sqrt(try_divide(coalesce(double(spread), greatest({approx_spread}, 0)) / n, n - 1))"
            " as baseline_stddev",
        )

    @staticmethod
    def _z_score(qty_col: str) -> Column:
        return F.expr(f"try_divide(double(n * {qty_col} - total) / n, baseline_stddev)")

    def _is_unusual(self, qty_col: str) -> Column:
        # Scale the deviation from the mean by n so that it is also an integer.
        scaled_deviation = f"n * {qty_col} - total"
        exact_condition = F.expr(
            f"try_multiply(try_multiply({scaled_deviation}, {scaled_deviation}), n - 1)"
            f" > try_multiply(spread, n * {self._deviations**2})"
        )
        return F.coalesce(
            exact_condition, F.abs(self._z_score(qty_col)) > self._deviations
        )


class ChangeAlerts(DeduplicatingConsumer):
    """Applies a single alert rule to the change stream."""

    def __init__(self, store: Store, rule: ChangeRule) -> None:
        super().__init__(store, CHANGES)
        self.board, self._rule = rule.board, rule

    def add(self, new_events: DataFrame, batch: Progress) -> None:
        self._rule.judge(new_events, self, batch)

    def read(self) -> DataFrame:
        return self.board.standing()


class LowStockAlerts(ChangeAlerts):
    """Applies ``LowStockRule`` to the change stream."""

    def __init__(self, store: Store, threshold: int = LOW_STOCK_UNITS) -> None:
        super().__init__(store, LowStockRule(store, threshold))


class AnomalyAlerts(ChangeAlerts):
    """Applies ``AnomalyRule`` to the change stream."""

    def __init__(
        self, store: Store, stddev_threshold: int = ANOMALY_STDDEV_THRESHOLD
    ) -> None:
        super().__init__(store, AnomalyRule(store, stddev_threshold))

    def read(self) -> DataFrame:
        return super().read().withColumnRenamed("raised_at", "ts")


class AlertMessages(DeduplicatingConsumer):
    """Applies several rules to the change stream and writes all messages to one ``outbox``."""

    def __init__(self, store: Store, rules: Mapping[str, ChangeRule]) -> None:
        super().__init__(store, CHANGES)
        self.outbox, self._rules = Outbox(store), rules

    def add(self, new_events: DataFrame, batch: Progress) -> None:
        for alert_type, rule in self._rules.items():
            rule.judge(new_events, self, batch)
            self.outbox.take(rule.board, rule.topic, STOCK_KEY, alert_type=alert_type)

    def read(self) -> DataFrame:
        schema = f"alert_type string, {_TRIGGER_EVENT_SCHEMA}, cleared_at timestamp, z_score double"
        return replay_alert_messages(
            self.outbox.messages.read(), schema, ["alert_type", *_ALERT_KEY]
        )


class RestockSignals(Consumer):
    """Signals when a product's live stock covers less than a week, and retracts on recovery.

    Uses the latest sales rates reported by the warehouses. If these have changed since the previous
    run, all stored stock levels are re-evaluated before any new records are processed.
    """

    _KEY = ("record_key",)

    def __init__(self, store: Store, positions: DataFrame) -> None:
        super().__init__(store)
        levels_table = store.table("levels", f"{KEYED_RECORD_SCHEMA}, qty bigint")
        self.levels = AggregateTable(levels_table, self._KEY, last_record)
        self.board = AlertChangelog(
            store,
            """record_key string, warehouse_id bigint, product_id bigint, qty bigint,
            avg_daily_sales_7d double, days_of_supply double, stockout_risk string""",
            self._KEY,
        )
        self._rates = get_latest_stock(positions).select(
            F.concat_ws(":", *WAREHOUSE_PRODUCT_KEY).alias("record_key"),
            *WAREHOUSE_PRODUCT_KEY,
            "sold_units",
            "sold_days",
        )

    def open(self) -> None:
        rates_checksum = int(self._rates.agg(checksum(self._rates.columns)).first()[0])
        snapshot = self.levels.log.current()
        if snapshot.progress.get("rates") != rates_checksum:
            if snapshot.folders:
                self.board.revise(
                    self.board.standing(), self._signals(self.levels.read(snapshot))
                )
            self.levels.log.publish(snapshot, progress={"rates": rates_checksum})

    def prepare(self, records: DataFrame) -> DataFrame:
        valid_df = decode(records, STOCK_LEVELS).filter(
            "payload is null or reason is null"
        )
        return valid_df.filter("record_key is not null").select(
            *self.levels.log.schema.names
        )

    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        with cached(last_record(batch_df)) as latest_records:
            self.levels.merge_folded(latest_records, batch)
            existing_signals = semi_join(
                self.board.standing(), latest_records, self._KEY
            )
            self.board.revise(
                existing_signals,
                self._signals(self.levels.matching(latest_records)),
                batch,
            )

    def read(self) -> DataFrame:
        return self.board.standing().drop("record_key")

    def _signals(self, levels: DataFrame) -> DataFrame:
        supply = DaysOfSupply("qty")
        low_supply_df = levels.join(self._rates, "record_key").filter(
            supply.lasts_less_than(REORDER_DAYS)
        )
        return low_supply_df.withColumns(
            {
                "avg_daily_sales_7d": supply.daily_sales(),
                "days_of_supply": supply.days(),
                "stockout_risk": supply.risk(),
            }
        )
