"""Windowed metrics for live dashboards. Late events update the window they belong to."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.times import HOUR, MINUTE, interval_start
from stocktide.operators.folds import negate_measures
from stocktide.operators.joins import join_dimension, semi_join
from stocktide.operators.keyed import AggregateTable, UpsertTable
from stocktide.operators.lineage import cached
from stocktide.operators.merge import build_range_filter
from stocktide.sources.topics import CHANGES, MOVES, events
from stocktide.storage.store import Store
from stocktide.storage.table import Progress
from stocktide.streaming.changes import (
    STOCK_KEY,
    filter_affected_rows,
    aggregate_count_and_last_change,
)
from stocktide.streaming.consumer import Consumer
from stocktide.streaming.logs import DeduplicatingConsumer

# Store quantity sums as wide decimals so that a single event cannot overflow and fail the stream.
_SUM_TYPE = "decimal(38,0)"


class RegionActivity(DeduplicatingConsumer):
    """Counts CDC events per window and region. Unknown warehouses fall under a null region."""

    def __init__(
        self, store: Store, warehouses: DataFrame, width: timedelta = 5 * MINUTE
    ) -> None:
        super().__init__(store, CHANGES)
        metrics_table = store.table(
            "figures",
            f"""window_start timestamp, region string, inserts bigint, updates bigint,
            deletes bigint, total_qty {_SUM_TYPE}""",
        )
        self.table = AggregateTable.of_sums(metrics_table, ["window_start", "region"])
        self._regions = warehouses.selectExpr("warehouse_id as wh", "region")
        self._width = width

    def add(self, new_events: DataFrame, batch: Progress) -> None:
        counts = (
            join_dimension(new_events, self._regions, "wh", "left")
            .withColumn("window_start", interval_start("ts", self._width))
            .selectExpr(
                "window_start",
                "region",
                "int(op = 'INSERT') as inserts",
                "int(op = 'UPDATE') as updates",
                "int(op = 'DELETE') as deletes",
                f"cast(qty as {_SUM_TYPE}) as total_qty",
            )
        )
        self.table.merge(counts, batch)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "window_start",
            "region",
            "inserts + updates + deletes as events",
            "inserts",
            "updates",
            "deletes",
            "try_divide(double(total_qty), inserts + updates) as avg_qty",
        )


class HourlyStockChange(DeduplicatingConsumer):
    """Tracks event count, changed SKU count and net stock change per hour and warehouse.

    A SKU's hourly net change is its closing level minus that of its previous active hour.
    ``levels`` therefore stores one row per SKU and active hour, and the metrics are updated
    incrementally from each batch's delta to those rows.
    """

    _KEYS = ("window_start", "wh")
    _LEVEL_KEYS = ("hour", *STOCK_KEY)

    def __init__(self, store: Store) -> None:
        super().__init__(store, CHANGES)
        metrics_table = store.table(
            "figures",
            f"""window_start timestamp, wh bigint, events bigint, skus_changed bigint,
            net_change {_SUM_TYPE}""",
        )
        self.table = AggregateTable.of_sums(metrics_table, self._KEYS)
        levels_schema = (
            f"hour timestamp, next_hour timestamp, events bigint, {CHANGES.schema}"
        )
        self.levels = UpsertTable(store, "levels", levels_schema, self._LEVEL_KEYS)

    def add(self, new_events: DataFrame, batch: Progress) -> None:
        changes = new_events.withColumns(
            {"hour": interval_start("ts", HOUR), "events": F.lit(1)}
        )
        old_levels = filter_affected_rows(
            self.levels.read(), "next_hour", changes, at="hour"
        )
        merged = changes.unionByName(old_levels.select(*changes.columns))
        new_levels = aggregate_count_and_last_change(
            merged, self._LEVEL_KEYS
        ).withColumn(
            "next_hour",
            F.lead("hour").over(Window.partitionBy(*STOCK_KEY).orderBy("hour")),
        )
        with cached(new_levels):
            delta = self._effects(new_levels).union(
                negate_measures(self._effects(old_levels), self._KEYS)
            )
            self.table.merge(delta, batch)
            self.levels.replace(new_levels, progress=batch)

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "net_change", F.col("net_change").try_cast("bigint")
        )

    @staticmethod
    def _effects(levels: DataFrame) -> DataFrame:
        """Return deltas that add each level in its own hour and subtract it in ``next_hour``."""
        return (
            levels.withColumn("level", F.zeroifnull("qty").cast(_SUM_TYPE))
            .selectExpr(
                "wh",
                """stack(2, hour, events, 1, level, next_hour, 0L, 0, -level)
                as (window_start, events, skus_changed, net_change)""",
            )
            .filter("window_start is not null")
        )


class MovesDashboard(DeduplicatingConsumer):
    """Sums received, picked and adjusted quantities per hour and warehouse."""

    _UNITS = {
        "received_qty": "receipt",
        "picked_qty": "pick",
        "adjusted_qty": "adjustment",
    }

    def __init__(self, store: Store, warehouses: DataFrame) -> None:
        super().__init__(store, MOVES)
        qty_schema = ", ".join(f"{name} {_SUM_TYPE}" for name in self._UNITS)
        metrics_table = store.table(
            "figures",
            f"window_start timestamp, warehouse_id bigint, moves bigint, {qty_schema}",
        )
        self.table = AggregateTable.of_sums(
            metrics_table, ["window_start", "warehouse_id"]
        )
        self._regions = warehouses.select("warehouse_id", "region")

    def add(self, new_events: DataFrame, batch: Progress) -> None:
        qty_exprs = [
            f"cast(if(type = '{movement_type}', qty, 0) as {_SUM_TYPE}) as {name}"
            for name, movement_type in self._UNITS.items()
        ]
        hourly = new_events.withColumn("window_start", interval_start("ts", HOUR))
        self.table.merge(
            hourly.selectExpr(*self.table.keys, "1 as moves", *qty_exprs), batch
        )

    def read(self) -> DataFrame:
        metrics = self.table.read()
        metrics_with_region = join_dimension(
            metrics, self._regions, "warehouse_id", "left"
        )
        return metrics_with_region.selectExpr(
            "window_start",
            "warehouse_id",
            "region",
            "moves",
            *(f"try_cast({name} as bigint) as {name}" for name in self._UNITS),
            "try_cast(received_qty - picked_qty + adjusted_qty as bigint) as net_qty",
        )


class BatchTotals(Consumer):
    """Aggregates CDC events into one row per arrival-time window, warehouse and SKU.

    Each event is assigned to the window of its first arrival, tracked in ``arrivals``. If a
    duplicate with an earlier arrival is read later, the event is reassigned and both windows are
    recomputed.
    """

    _KEYS = ("batch_start", *STOCK_KEY)

    def __init__(self, store: Store, width: timedelta = 5 * MINUTE) -> None:
        super().__init__(store)
        arrivals = store.table("arrivals", f"{CHANGES.schema}, batch_start timestamp")
        self.arrivals = AggregateTable(arrivals, CHANGES.key, self._first_arrivals)
        self.table = UpsertTable(
            store, "totals", f"{arrivals.ddl}, events bigint", self._KEYS
        )
        self._width = width

    def prepare(self, records: DataFrame) -> DataFrame:
        batch_start = interval_start("arrived_at", self._width).alias("batch_start")
        return events(records, CHANGES, batch_start)

    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        with cached(self._first_arrivals(batch_df)) as incoming:
            stored_duplicates = self.arrivals.matching(incoming)
            affected_keys = (
                incoming.unionByName(stored_duplicates).select(*self._KEYS).distinct()
            )
            in_range = self.arrivals.read().filter(
                build_range_filter(affected_keys, "batch_start")
            )
            existing = semi_join(in_range, affected_keys, self._KEYS)
            deduped = self._first_arrivals(incoming.unionByName(existing))
            totals = aggregate_count_and_last_change(
                deduped.withColumn("events", F.lit(1)), self._KEYS
            )
            self.table.replace(totals, stale=affected_keys, progress=batch)
            self.arrivals.merge_folded(incoming, batch)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self._KEYS, "events", "op as last_op", "qty as last_qty", "ts as last_ts"
        )

    @staticmethod
    def _first_arrivals(arrivals: DataFrame) -> DataFrame:
        return arrivals.groupBy(*CHANGES.key).agg(
            F.min("batch_start").alias("batch_start")
        )
