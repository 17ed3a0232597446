"""Historical stock levels derived from the change stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.times import utc_date
from stocktide.operators.keyed import AggregateTable, UpsertTable
from stocktide.operators.layout import rebalance_by_partition
from stocktide.operators.lineage import cached
from stocktide.sources.topics import CHANGES, events
from stocktide.storage.store import Store
from stocktide.storage.table import Progress, Table
from stocktide.streaming.changes import (
    STOCK_KEY,
    filter_affected_rows,
    build_event_order_window,
    last_change,
)
from stocktide.streaming.consumer import Consumer


class StockHistory(Consumer):
    """Maintains an SCD Type 2 history of stock levels and their validity intervals.

    A late event splits the interval that it falls into.
    """

    _KEYS = ("ts", *STOCK_KEY)

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        schema = f"{CHANGES.schema}, valid_to timestamp, is_current boolean"
        self.table = UpsertTable(store, "history", schema, self._KEYS)

    def prepare(self, records: DataFrame) -> DataFrame:
        return events(records, CHANGES)

    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        with cached(batch_df):
            affected_df = filter_affected_rows(
                self.table.read(), "valid_to", batch_df
            ).select(*CHANGES.columns)
            with cached(
                last_change(batch_df.unionByName(affected_df), self._KEYS)
            ) as levels:
                self.table.replace(self._intervals(levels), progress=batch)

    def read(self) -> DataFrame:
        intervals = self.table.read().filter("op != 'DELETE'")
        return intervals.selectExpr(
            *STOCK_KEY, "ts as valid_from", "valid_to", "qty", "is_current"
        )

    @staticmethod
    def _intervals(levels: DataFrame) -> DataFrame:
        """End each validity interval at the key's next event. Expects one event per key and time."""
        chunked_df, key_window = build_event_order_window(levels)
        intervals = key_window.with_next(chunked_df, "valid_to", "ts")
        return intervals.withColumn("is_current", F.isnull("valid_to"))


class DailyClosingStock(Consumer):
    """Tracks end-of-day stock for each date with at least one change event."""

    _KEYS = ("event_date", *STOCK_KEY)

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        closing_stock_table = store.table(
            "closings", f"{CHANGES.schema}, event_date date"
        )
        self.table = AggregateTable(
            closing_stock_table, self._KEYS, partial(last_change, keys=self._KEYS)
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return events(records, CHANGES).withColumn("event_date", utc_date("ts"))

    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        self.table.merge(batch_df, batch)

    def read(self) -> DataFrame:
        """Return each key's closing stock, forward-filled until its next change."""
        closing_stock_df = self.table.read()
        dates = closing_stock_df.agg(F.collect_set("event_date")).scalar()
        key_window = Window.partitionBy(*STOCK_KEY).orderBy("event_date")
        fill_dates_expr = "filter(dates, day -> day >= event_date and (day < next_change) is not false)"
        return (
            closing_stock_df.withColumn(
                "next_change", F.lead("event_date").over(key_window)
            )
            .filter("op != 'DELETE'")
            .withColumn("dates", dates)
            .selectExpr(
                f"explode({fill_dates_expr}) as stock_date",
                *STOCK_KEY,
                "qty",
                "ts as updated_at",
            )
        )


def backfill_daily_stock(records: DataFrame, store: Store) -> Table:
    """Replay the stream from the beginning and overwrite the end-of-day stock table.

    The replay uses its own temporary checkpoint, so live consumers' offsets are unaffected.
    """
    schema = "stock_date date, wh bigint, sku string, qty bigint, updated_at timestamp"
    table = store.table("daily_stock", schema, ["stock_date"])
    replay_consumer = DailyClosingStock(Store(store.spark)).catch_up(records)
    table.overwrite(
        rebalance_by_partition(replay_consumer.read(), "stock_date", *STOCK_KEY)
    )
    return table
