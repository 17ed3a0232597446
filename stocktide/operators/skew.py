"""Detect hot keys: keys with too many rows for a single task.

Splitting a key across tasks adds overhead, so joins and windows first measure which keys need it.
Rows are counted in a fixed number of slots (hash buckets) by key. This takes one pass over the key
columns, and the result stays small regardless of key cardinality. A key that collides with a hot
key is split too, which does not affect results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.session import get_shuffle_partitions

# Session config key for the row count below which a key is never considered hot.
MIN_HOT_ROWS_SETTING = "spark.stocktide.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 20_000

_SLOTS = 8192
# A hot slot holds at least this share of the rows, so at most 1,024 slots are hot.
_MIN_HOT_SHARE = 1 / 1024


@dataclass(frozen=True)
class SkewProfile:
    """The hot keys of a DataFrame, as expressions for any DataFrame with the same key columns."""

    slot_sql: str
    parts_by_slot: Mapping[int, int]
    total_rows: int

    def is_hot(self) -> Column:
        """Return whether a row's key is hot. With no hot keys, this literal is optimized away."""
        if not self.parts_by_slot:
            return F.lit(False)
        return F.expr(f"{self.slot_sql} in ({', '.join(map(str, self.parts_by_slot))})")

    def parts(self) -> Column:
        """Return the number of average-sized parts to split a row's key into; 1 unless hot."""
        if not self.parts_by_slot:
            return F.lit(1)
        entries = ", ".join(
            f"{slot}, {parts}" for slot, parts in self.parts_by_slot.items()
        )
        return F.when(
            self.is_hot(), F.expr(f"map({entries})[{self.slot_sql}]")
        ).otherwise(1)


def measure_skew(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> SkewProfile:
    """Find the keys whose row count exceeds ``max_rows`` or half an average shuffle partition."""
    # The hash depends on the type, which may differ on the other side of a join.
    typed_keys = (
        f"try_cast(`{key}` as {df.schema[key].dataType.simpleString()})" for key in keys
    )
    slot_sql = f"int(pmod(xxhash64({', '.join(typed_keys)}), {_SLOTS}))"
    counts = dict(df.groupBy(F.expr(slot_sql)).count().collect())

    spark = df.sparkSession
    total_rows = sum(counts.values())
    threshold = max(
        min(total_rows / get_shuffle_partitions(spark) / 2, max_rows),
        total_rows * _MIN_HOT_SHARE,
        int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))),
    )
    avg_rows = max(total_rows / _SLOTS, 1)
    parts_by_slot = {
        slot: math.ceil(n / avg_rows) for slot, n in counts.items() if n > threshold
    }
    return SkewProfile(slot_sql, parts_by_slot, total_rows)
