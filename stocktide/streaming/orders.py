"""Order fulfillment tracking across the pick, pack, ship and deliver stages."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import HOUR, elapsed, timestamp_literal
from stocktide.operators.keyed import AggregateTable
from stocktide.sources.topics import FULFILLMENT, STAGES, events
from stocktide.storage.store import Store
from stocktide.storage.table import Progress
from stocktide.streaming.consumer import Consumer

# Maps each stage to the column that records when an order first reached it.
_STAGE_TIMESTAMP_COLUMNS = dict(
    zip(STAGES, ("picked_at", "packed_at", "shipped_at", "delivered_at"))
)


class OrderTracking(Consumer):
    """Maintains one row per order using only min/max aggregates, so duplicates have no effect."""

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        ts_cols = (
            "first_event_at",
            "last_event_at",
            *_STAGE_TIMESTAMP_COLUMNS.values(),
        )
        schema = ", ".join(f"{name} timestamp" for name in ts_cols)
        orders = store.table(
            "orders", f"order_id bigint, warehouse_id bigint, {schema}"
        )
        self.table = AggregateTable(orders, ["order_id"], _aggregate_by_order)

    def prepare(self, records: DataFrame) -> DataFrame:
        return _to_partial_orders(events(records, FULFILLMENT))

    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        self.table.merge(batch_df, batch)

    def read(self) -> DataFrame:
        """Return each order with its furthest stage, flagging skipped or out-of-order stages."""
        reached_stages = [
            F.when(F.isnotnull(ts_col), stage)
            for stage, ts_col in _STAGE_TIMESTAMP_COLUMNS.items()
        ]
        out_of_sequence_sql = " or ".join(
            f"({next_col} is not null and ({prev_col} is null or {next_col} < {prev_col}))"
            for prev_col, next_col in pairwise(_STAGE_TIMESTAMP_COLUMNS.values())
        )
        return self.table.read().withColumns(
            {
                "stage": F.coalesce(*reversed(reached_stages)),
                "out_of_sequence": F.expr(out_of_sequence_sql),
            }
        )

    def status(self, as_of: datetime, stalled_after: timedelta) -> DataFrame:
        """Return orders from ``read``, flagging undelivered ones idle beyond ``stalled_after``."""
        is_idle = F.col("last_event_at") < timestamp_literal(as_of - stalled_after)
        orders = self.read().withColumn(
            "is_stalled", F.isnull("delivered_at") & is_idle
        )
        return orders.drop("first_event_at", "last_event_at")


def calculate_funnel(order_events: DataFrame) -> DataFrame:
    """Return each warehouse's order count per stage and average hours from the previous stage."""
    stage_counts = [
        F.count(ts_col).alias(ts_col.removesuffix("_at"))
        for ts_col in _STAGE_TIMESTAMP_COLUMNS.values()
    ]
    avg_durations = []
    for prev_stage, stage in pairwise(STAGES):
        hours = elapsed(
            _STAGE_TIMESTAMP_COLUMNS[prev_stage], _STAGE_TIMESTAMP_COLUMNS[stage], HOUR
        )
        avg_durations.append(
            F.avg(F.when(hours >= 0, hours)).alias(f"avg_{stage}_hours")
        )
    orders = _aggregate_by_order(_to_partial_orders(order_events))
    return orders.groupBy("warehouse_id").agg(
        F.count("*").alias("order_count"), *stage_counts, *avg_durations
    )


def _to_partial_orders(order_events: DataFrame) -> DataFrame:
    """Convert each event to a partial order row with a single stage timestamp set."""
    return order_events.selectExpr(
        "order_id",
        "warehouse_id",
        "ts as first_event_at",
        "ts as last_event_at",
        *(
            f"if(stage = '{stage}', ts, null) as {ts_col}"
            for stage, ts_col in _STAGE_TIMESTAMP_COLUMNS.items()
        ),
    )


def _aggregate_by_order(parts: DataFrame) -> DataFrame:
    """Merge partial rows into one per order, attributed to the warehouse that handled it first."""
    return parts.groupBy("order_id").agg(
        F.min(F.struct("first_event_at", "warehouse_id"))["warehouse_id"].alias(
            "warehouse_id"
        ),
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
        *(F.min(ts_col).alias(ts_col) for ts_col in _STAGE_TIMESTAMP_COLUMNS.values()),
    )
