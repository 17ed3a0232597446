"""Consumers that maintain the current stock as one row per key.

Deleted keys are retained as soft-delete markers hidden from readers. Otherwise a late-arriving
older event would reinsert the key.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.inventory import WAREHOUSE_PRODUCT_KEY
from stocktide.functions.text import standard_text
from stocktide.functions.times import as_utc, timestamp_literal, utc_date
from stocktide.layers.gold import get_latest_snapshot_date, get_stock_on_date
from stocktide.operators.folds import latest_per_key
from stocktide.operators.joins import join_dimension
from stocktide.operators.keyed import AggregateTable
from stocktide.operators.lineage import cached
from stocktide.operators.merge import insert_if_absent
from stocktide.sources.topics import CHANGES, STOCK_LEVELS, events, filter_by_topic
from stocktide.storage.store import Store
from stocktide.storage.table import Progress
from stocktide.streaming.changes import STOCK_KEY, last_change
from stocktide.streaming.consumer import Consumer
from stocktide.streaming.logs import Quarantine

TOMBSTONE_RETENTION = timedelta(days=1)

KEYED_RECORD_SCHEMA = (
    "record_key string, arrived_at timestamp, partition_id bigint, record_offset bigint"
)


class CurrentStock(Consumer):
    """Maintain current stock per warehouse and SKU. Malformed records go to ``quarantine``."""

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.table = AggregateTable(
            store.table("stock", CHANGES.schema), STOCK_KEY, last_change
        )
        self.quarantine = Quarantine(store.section("quarantine"), CHANGES)

    def prepare(self, records: DataFrame) -> DataFrame:
        return self.quarantine.decode_all(records)

    def apply(self, df: DataFrame, batch: Progress) -> None:
        with cached(df):
            self.table.merge(self.quarantine.sift(df, batch), batch)

    def read(self) -> DataFrame:
        active_df = self.table.read().filter("op != 'DELETE'")
        return active_df.select(*STOCK_KEY, "qty", F.col("ts").alias("updated_at"))


class LiveStock(Consumer):
    """Apply CDC events on top of the latest stock snapshot, per warehouse and product.

    Each SKU maps to its lowest product ID. Events with unknown SKUs go to ``unmatched``.
    The snapshot and the latest change per key are stored separately, so a newer snapshot takes
    effect without a replay: only changes after the snapshot date are applied.
    """

    def __init__(self, store: Store, products_df: DataFrame) -> None:
        super().__init__(store)
        key_schema = "warehouse_id bigint, product_id bigint"
        self.opening = store.table(
            "opening", f"{key_schema}, total_quantity decimal(28,2)"
        )
        changes_table = store.table(
            "stock", f"{key_schema}, op string, qty decimal(28,2), ts timestamp"
        )
        self.table = AggregateTable(
            changes_table,
            WAREHOUSE_PRODUCT_KEY,
            partial(last_change, keys=WAREHOUSE_PRODUCT_KEY),
        )
        self.unmatched = store.table("unmatched", CHANGES.schema)
        self._products = products_df.groupBy(standard_text("sku").alias("sku")).agg(
            F.min("product_id").alias("product_id")
        )

    def open_with(self, positions_df: DataFrame) -> None:
        """Load the latest snapshot as the opening stock, unless it is already loaded."""
        if snapshot_date := get_latest_snapshot_date(positions_df):
            row_count = positions_df.filter(
                F.col("snapshot_date") == snapshot_date
            ).count()
            progress = {"day": snapshot_date.toordinal(), "reports": row_count}
            if (current_version := self.opening.current()).progress != progress:
                written = self.opening.write(
                    get_stock_on_date(positions_df, snapshot_date)
                )
                self.opening.publish(
                    current_version, written, current_version.folders, progress
                )

    def prepare(self, records: DataFrame) -> DataFrame:
        return self._after_opening(events(records, CHANGES))

    def apply(self, df: DataFrame, batch: Progress) -> None:
        with cached(join_dimension(df, self._products, "sku", "left")) as joined_df:
            unmatched_df = joined_df.filter("product_id is null").select(
                *CHANGES.columns
            )
            insert_if_absent(self.unmatched, unmatched_df, CHANGES.key, batch)
            changes_df = joined_df.filter("product_id is not null").selectExpr(
                "wh as warehouse_id", "product_id", "op", "qty", "ts"
            )
            self.table.merge(changes_df, batch)

    def read(self) -> DataFrame:
        joined_df = self.opening.read().join(
            self._after_opening(self.table.read()), list(WAREHOUSE_PRODUCT_KEY), "full"
        )
        return joined_df.filter("op is distinct from 'DELETE'").selectExpr(
            *WAREHOUSE_PRODUCT_KEY,
            "coalesce(qty, total_quantity) as quantity",
            "ts as changed_at",
        )

    def _after_opening(self, changes_df: DataFrame) -> DataFrame:
        snapshot_ordinal = self.opening.current().progress.get("day")
        return (
            changes_df.filter(utc_date("ts") > date.fromordinal(snapshot_ordinal))
            if snapshot_ordinal
            else changes_df
        )


class CompactedTopic(Consumer):
    """Keep the latest record per key of the stock level topic. A null payload is a tombstone."""

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        state_table = store.table(
            "state", f"{KEYED_RECORD_SCHEMA}, payload string, is_purged boolean"
        )
        self.table = AggregateTable(state_table, ["record_key"], last_record)

    def prepare(self, records: DataFrame) -> DataFrame:
        keyed_df = filter_by_topic(records, STOCK_LEVELS).filter(
            "record_key is not null"
        )
        return keyed_df.withColumn("is_purged", F.lit(False)).select(
            *self.table.log.schema.names
        )

    def apply(self, df: DataFrame, batch: Progress) -> None:
        self.table.merge(df, batch)

    def purge(
        self, as_of: datetime, retention: timedelta = TOMBSTONE_RETENTION
    ) -> None:
        """Mark expired tombstones as purged, hiding them from readers.

        Only their keys and log positions are retained, so that a late-arriving older record
        cannot reinsert a deleted key. All other records are processed regardless of age.
        """
        is_expired = F.col("arrived_at") < timestamp_literal(as_utc(as_of) - retention)
        tombstones_df = self.table.read().filter("payload is null and not is_purged")
        self.table.merge_folded(
            tombstones_df.filter(is_expired).withColumn("is_purged", F.lit(True))
        )

    def read(self) -> DataFrame:
        visible_df = self.table.read().filter("not is_purged")
        return visible_df.selectExpr(
            "record_key", "payload", "arrived_at", "payload is null as is_tombstone"
        )


def last_record(records: DataFrame) -> DataFrame:
    """Return the latest record per key in broker order, ignoring event time."""
    return latest_per_key(
        records, ["record_key"], ["arrived_at", "partition_id", "record_offset"]
    )
