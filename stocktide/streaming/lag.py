"""Consumer group lag per topic partition."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.arrays import count_less_than, search_steps
from stocktide.functions.times import HOUR, SECOND, timestamp_literal, to_micros
from stocktide.operators.folds import latest_per_key
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize

_PARTITION_KEY = ("topic", "partition_id")
_CONSUMER_PARTITION_KEY = ("consumer_group", *_PARTITION_KEY)
_HOUR_MICROS = to_micros(HOUR)


def calculate_hourly_lag(
    commits: DataFrame, records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each group's unread record count and oldest unread age at each full hour in a period.

    Offsets need not increase with arrival time. Each partition's records are pre-aggregated into
    buckets bounded by the hours and by every group's position at those hours. A bucket is therefore
    either fully read or fully unread, so committed offsets can be joined to the buckets, whose
    count does not grow with record volume.
    """
    last_hour = _ceil_to_hour(F.unix_micros(timestamp_literal(end)) + 1) - _HOUR_MICROS
    offsets = materialize(
        _get_hourly_committed_offsets(
            commits, F.unix_micros(timestamp_literal(start)), last_hour
        )
    )
    buckets = _cells(records, offsets, last_hour)

    has_arrived = F.col("first_arrival") <= F.col("hour")
    is_unread = has_arrived & F.expr(
        "coalesce(last >= committed_offset, first_arrival > joined, true)"
    )
    oldest_unread_at = F.min(F.when(is_unread, F.col("first_arrival")))
    return (
        offsets.join(buckets, list(_PARTITION_KEY), "left")
        .groupBy("hour", *_CONSUMER_PARTITION_KEY, "committed_offset")
        .agg(
            F.max(F.when(has_arrived, F.col("last"))).alias("last_offset"),
            F.sum(F.when(is_unread, F.col("records")).otherwise(0)).alias(
                "lag_records"
            ),
            F.zeroifnull((F.col("hour") - oldest_unread_at) / to_micros(SECOND)).alias(
                "lag_seconds"
            ),
        )
        .select(F.timestamp_micros("hour").alias("checked_at"), "*")
        .drop("hour")
    )


def _ceil_to_hour(epoch_micros: Column) -> Column:
    return epoch_micros + F.pmod(-epoch_micros, F.lit(_HOUR_MICROS))


def _get_hourly_committed_offsets(
    commits: DataFrame, start: Column, last_hour: Column
) -> DataFrame:
    """Return the latest commit per consumer group and partition as of each ``hour``.

    ``joined`` is the join time of a group that starts from ``latest`` with no committed offset.
    """
    commit_micros = F.unix_micros("committed_at")
    hourly = commits.filter(commit_micros <= last_hour).withColumns(
        {
            "hour": _ceil_to_hour(F.greatest(commit_micros, start)),
            "joined": F.when(
                F.expr("committed_offset is null and start_from = 'latest'"),
                commit_micros,
            ),
        }
    )
    latest = latest_per_key(
        hourly, [*_CONSUMER_PARTITION_KEY, "hour"], ["committed_at", "commit_id"]
    )
    valid_until = (
        F.lead("hour").over(
            Window.partitionBy(*_CONSUMER_PARTITION_KEY).orderBy("hour")
        )
        - _HOUR_MICROS
    )
    commit_intervals = latest.withColumn("until", F.coalesce(valid_until, last_hour))
    hours = F.explode(F.sequence("hour", "until", F.lit(_HOUR_MICROS))).alias("hour")
    return commit_intervals.select(
        hours, *_CONSUMER_PARTITION_KEY, "committed_offset", "joined"
    )


def _cells(records: DataFrame, offsets: DataFrame, last_hour: Column) -> DataFrame:
    boundaries = offsets.groupBy(*_PARTITION_KEY).agg(
        F.sort_array(F.collect_set(F.try_subtract("committed_offset", F.lit(1)))).alias(
            "read_to"
        ),
        F.sort_array(F.collect_set("joined")).alias("joinings"),
    )
    arrivals = records.select(
        *_PARTITION_KEY, "record_offset", F.unix_micros("arrived_at").alias("at")
    )
    with_boundaries = join_dimension(
        arrivals.filter(F.col("at") <= last_hour),
        materialize(boundaries),
        _PARTITION_KEY,
    )

    def get_bucket_index(bounds_col: str, value_col: str) -> Column:
        return count_less_than(
            F.col(bounds_col), F.col(value_col), search_steps(F.size(bounds_col))
        )

    bucket_indexes = {
        "read_to": get_bucket_index("read_to", "record_offset"),
        "joinings": get_bucket_index("joinings", "at"),
    }
    return (
        with_boundaries.withColumns(bucket_indexes)
        .distinct()
        .groupBy(*_PARTITION_KEY, _ceil_to_hour(F.col("at")), *bucket_indexes)
        .agg(
            F.count("*").alias("records"),
            F.min("at").alias("first_arrival"),
            F.max("record_offset").alias("last"),
        )
    )
