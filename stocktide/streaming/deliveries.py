"""Supplier deliveries: shipments matched with their receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import HOUR, elapsed
from stocktide.operators.keyed import AggregateTable
from stocktide.operators.ordered import split_into_balanced_chunks
from stocktide.sources.topics import DELIVERIES
from stocktide.storage.store import Store
from stocktide.storage.table import Progress
from stocktide.streaming.logs import DeduplicatingConsumer


class DeliveryMatching(DeduplicatingConsumer):
    """Merges shipments and receipts into one row per delivery, regardless of arrival order."""

    def __init__(self, store: Store) -> None:
        super().__init__(store, DELIVERIES)
        deliveries_table = store.table(
            "deliveries",
            """delivery_id bigint, supplier_id bigint, shipped_at timestamp,
            shipped_qty decimal(38,0), received_at timestamp, received_qty decimal(38,0)""",
        )
        self.table = AggregateTable(
            deliveries_table, ["delivery_id"], _aggregate_by_delivery
        )

    def add(self, new_events: DataFrame, batch: Progress) -> None:
        self.table.merge(_to_partial_deliveries(new_events), batch)

    def read(self) -> DataFrame:
        shipped = F.col("shipped_qty")
        received = F.col("received_qty")
        status = (
            F.when(received.isNull(), "in_transit")
            .when(shipped.isNull(), "unannounced")
            .when(received < shipped, "short")
            .when(received > shipped, "over")
            .otherwise("complete")
        )
        return self.table.read().withColumns(
            {
                "shipped_qty": shipped.try_cast("bigint"),
                "received_qty": received.try_cast("bigint"),
                "status": status,
            }
        )


def get_completed_deliveries(delivery_events: DataFrame) -> DataFrame:
    """Return deliveries received at or after their shipment time, with their ``lead_hours``."""
    return (
        _aggregate_by_delivery(_to_partial_deliveries(delivery_events.distinct()))
        .withColumn("lead_hours", elapsed("shipped_at", "received_at", HOUR))
        .filter("lead_hours >= 0")
        .drop("shipped_at", "received_at")
    )


def calculate_lead_times(delivery_events: DataFrame) -> DataFrame:
    """Calculate each supplier's lead times and fill rate from ``get_completed_deliveries``.

    The 90th percentile is exact. It is selected by rank because Spark's ``percentile_disc`` would
    collect all of a large supplier's values in a single task.
    """
    completed_df = get_completed_deliveries(delivery_events)
    chunked_df, lead_time_window = split_into_balanced_chunks(
        completed_df, ["supplier_id"], ["lead_hours", "delivery_id"]
    )
    supplier_stats = chunked_df.groupBy("supplier_id").agg(
        F.count("*").alias("deliveries"),
        F.expr("count_if(received_qty < shipped_qty) as short_deliveries"),
        F.avg("lead_hours").alias("avg_lead_hours"),
        F.expr("try_divide(double(sum(received_qty)), sum(shipped_qty)) as fill_rate"),
        F.expr("(count(*) * 9 + 9) div 10 as rank"),
    )
    ranked_df = lead_time_window.with_rank(chunked_df, "rank").select(
        "supplier_id", "rank", "lead_hours"
    )
    return supplier_stats.join(ranked_df, ["supplier_id", "rank"]).selectExpr(
        "supplier_id",
        "deliveries",
        "short_deliveries",
        "avg_lead_hours",
        "lead_hours as p90_lead_hours",
        "fill_rate",
    )


def _to_partial_deliveries(delivery_events: DataFrame) -> DataFrame:
    """Convert each event to a delivery row with only its shipment or receipt columns populated."""
    return delivery_events.selectExpr(
        "delivery_id",
        "supplier_id",
        "if(event = 'shipment', ts, null) as shipped_at",
        "if(event = 'shipment', cast(qty as decimal(38,0)), null) as shipped_qty",
        "if(event = 'receipt', ts, null) as received_at",
        "if(event = 'receipt', cast(qty as decimal(38,0)), null) as received_qty",
    )


def _aggregate_by_delivery(parts: DataFrame) -> DataFrame:
    return parts.groupBy("delivery_id").agg(
        F.min("supplier_id").alias("supplier_id"),
        F.min("shipped_at").alias("shipped_at"),
        F.sum("shipped_qty").alias("shipped_qty"),
        F.max("received_at").alias("received_at"),
        F.sum("received_qty").alias("received_qty"),
    )
