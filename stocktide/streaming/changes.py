"""Change event helpers. Each event sets a SKU's stock in one warehouse as of its event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.operators.folds import latest_per_key
from stocktide.operators.joins import join_dimension
from stocktide.operators.ordered import ChunkedWindow, chunk_if_skewed
from stocktide.sources.topics import OPERATIONS

STOCK_KEY = ("wh", "sku")


def operation_rank() -> Column:
    """Return the operation's rank, which breaks ties between events with the same key and time."""
    return F.array_position(F.lit(list(OPERATIONS)), F.col("op"))


def last_change(changes: DataFrame, keys: Sequence[str] = STOCK_KEY) -> DataFrame:
    """Return each key's latest event by event time, operation and quantity, not arrival order."""
    return latest_per_key(changes, keys, ["ts", operation_rank(), "qty"])


def aggregate_count_and_last_change(
    changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the sum of ``events`` and the latest event's op, qty and ts for each key."""
    latest_event = F.max(F.struct("ts", operation_rank(), "qty", "op"))
    totals = changes.groupBy(*keys).agg(
        F.sum("events").alias("events"), latest_event.alias("last")
    )
    return totals.select(*keys, "events", "last.op", "last.qty", "last.ts")


def build_event_order_window(changes: DataFrame) -> tuple[DataFrame, ChunkedWindow]:
    """Return the events and an ordered per-key window. Cache ``changes``, as it is read twice."""
    ranked_df = changes.withColumn("rank", operation_rank())
    return chunk_if_skewed(ranked_df, STOCK_KEY, ["ts", "rank", "qty"])


def filter_affected_rows(
    stored_df: DataFrame, end_col: str, changes: DataFrame, at: str = "ts"
) -> DataFrame:
    """Return stored rows ending at or after their key's earliest change time, added as ``since``.

    A null ``end_col`` is open-ended. The scan skips rows that ended before the earliest change
    overall, so a batch's cost depends on event lateness rather than on the length of the history.
    """
    earliest_per_key = changes.groupBy(*STOCK_KEY).agg(F.min(at).alias("since"))
    min_change_time = changes.agg(F.min(at)).scalar()
    recent_df = stored_df.filter(
        F.isnull(end_col) | (F.col(end_col) >= min_change_time)
    )
    matched_df = join_dimension(recent_df, earliest_per_key, STOCK_KEY)
    return matched_df.filter(f"{end_col} is null or {end_col} >= since")
