"""Partial overwrites and insert-if-absent for stored tables, implemented as Spark joins.

Rows are written in key order. When the first key increases over time (an ID, an hour), Parquet
statistics skip older data, so a write's cost scales with the affected data, not the table size.

A write is skipped if the table has already committed its ``progress`` marker. That makes it safe
to retry a micro-batch or a load after a failure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from stocktide.functions.times import DateFilter
from stocktide.operators.joins import semi_join, anti_join
from stocktide.operators.layout import (
    rebalance_by_partition,
    cluster_by_range,
    compact_small_folders,
)
from stocktide.operators.lineage import cached
from stocktide.storage.table import Progress, Table, Version


def merge_partitions(
    table: Table,
    changes: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    progress: Progress | None = None,
) -> None:
    """Merge changes into the affected partitions, leaving other partitions untouched."""
    base = table.current()
    if base.covers(progress):
        return
    (partition,) = table.partition_by
    with cached(changes):
        affected = (
            _compute_scan_bounds(changes, partition, [partition]).partitions
            if base.folders
            else []
        )
        folders = table.folders_in(base, affected)
        merged = (
            aggregate(table.read_folders(folders).unionByName(changes))
            if folders
            else changes
        )
        table.publish(
            base,
            table.write(rebalance_by_partition(merged, partition)),
            folders,
            progress,
        )


def replace_where(
    table: Table,
    condition: Column,
    rows: DataFrame | None = None,
    progress: Progress | None = None,
) -> None:
    """Delete the stored rows that match ``condition``, and insert ``rows`` if given."""
    base = table.current()
    if base.covers(progress):
        return
    folders = table.folders_with(base, condition)
    new_folders = [] if rows is None else table.write(rows)
    if folders:
        retained_rows = table.read_folders(folders).filter(~condition.eqNullSafe(True))
        new_folders += [] if retained_rows.isEmpty() else table.write(retained_rows)
    table.publish(base, new_folders, folders, progress)


def replace_days(
    table: Table, days: DateFilter, rows: DataFrame, *sort_by: str
) -> None:
    """Overwrite the selected days of a date-partitioned table, leaving other days untouched.

    A single day is written without a shuffle. Multiple days are rebalanced first; otherwise each
    task would write a small file per day.
    """
    (date_col,) = table.partition_by
    output = (
        rows if days.is_single else rebalance_by_partition(rows, date_col, *sort_by)
    )
    replace_where(table, days.include(date_col), output)


def append_sorted(
    table: Table, rows: DataFrame, keys: Sequence[str], progress: Progress | None = None
) -> None:
    """Append rows sorted by their lookup keys."""
    cluster = _make_key_clusterer(table, keys)
    table.append(cluster(rows), progress)
    compact_small_folders(table, cluster)


def insert_if_absent(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    progress: Progress | None = None,
    on_new: Callable[[DataFrame], None] | None = None,
) -> None:
    """Deduplicate ``rows`` and append those with new keys. Rows with equal keys must be identical.

    ``on_new`` receives the new rows after they are written but before they are committed. If it
    fails, the next attempt therefore treats them as new again.
    """
    base = table.current()
    cluster = _make_key_clusterer(table, keys)
    if base.covers(progress):
        return
    with unseen_rows(table, rows.distinct(), keys, base) as new_rows:
        new_folders = table.write(cluster(new_rows))
    if on_new:
        on_new(table.read_folders(new_folders))
    table.publish(base, new_folders, progress=progress)
    compact_small_folders(table, cluster)


@contextmanager
def unseen_rows(
    table: Table, rows: DataFrame, keys: Sequence[str], base: Version | None = None
) -> Iterator[DataFrame]:
    """Yield a cached DataFrame of the rows whose keys are not in the table.

    The keys must determine the table's partition columns, since only the partitions present in
    ``rows`` are scanned.
    """
    base = base or table.current()
    with cached(rows):
        if not base.folders:
            yield rows
            return
        bounds = _compute_scan_bounds(rows, keys[0], table.partition_by)
        folders = table.folders_in(base, bounds.partitions)
        stored = table.read_folders(folders).filter(bounds.in_range)
        # A direct anti join would always shuffle the table. This semi join broadcasts a small batch
        # and is pushed below the distinct; a large batch is joined to the deduplicated keys.
        existing_keys = semi_join(stored.select(*keys).distinct(), rows, keys)
        with cached(anti_join(rows, existing_keys, keys)) as new_rows:
            yield new_rows


def build_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a range filter matching every ``key`` value, using literals for predicate pushdown."""
    return _compute_scan_bounds(rows, key, partition_by=()).in_range


class _ScanBounds(NamedTuple):
    """Bounds for pruning a scan: a filter on the first key, and partition values as strings."""

    in_range: Column
    partitions: list[list[str | None]]


def _compute_scan_bounds(
    rows: DataFrame, key: str, partition_by: Sequence[str]
) -> _ScanBounds:
    dtype = rows.schema[key].dataType
    partition = F.array(*(F.col(name).cast("string") for name in partition_by))
    low, high, has_null, partitions = rows.agg(
        _to_python(F.min(key), dtype),
        _to_python(F.max(key), dtype),
        F.bool_or(F.isnull(key)),
        F.collect_set(partition) if partition_by else F.array(partition),
    ).first()
    in_range = F.col(key).between(_from_python(low, dtype), _from_python(high, dtype))
    return _ScanBounds(in_range | (F.isnull(key) & bool(has_null)), partitions)


def _to_python(value: Column, dtype: DataType) -> Column:
    """Encode a value for the driver, avoiding Python's local time zone shift and date limits."""
    return F.unix_micros(value) if dtype == TimestampType() else value.cast("string")


def _from_python(value: int | str | None, dtype: DataType) -> Column:
    return (
        F.timestamp_micros(F.lit(value))
        if dtype == TimestampType()
        else F.lit(value).cast(dtype)
    )


def _make_key_clusterer(
    table: Table, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: cluster_by_range(rows, *table.partition_by, *keys)
