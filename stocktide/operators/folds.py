"""Reductions to one row per key. Map-side partial aggregation avoids extra cost for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` value (nulls sort lowest).

    Null keys are grouped like any other key. The remaining columns break ties from left to right,
    so the result is deterministic regardless of row order.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    sortable_row = F.struct(F.struct(*order).alias("_order"), *value_columns)
    latest = rows.groupBy(*keys).agg(F.max(sortable_row).alias("_row"))
    return latest.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every non-key column."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums)


def negate_measures(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Negate every non-key column, producing rows that offset the originals in ``sum_per_key``."""
    return rows.withColumns(
        {name: -F.col(name) for name in rows.columns if name not in keys}
    )
