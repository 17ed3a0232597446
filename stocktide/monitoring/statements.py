"""Reports on statements that failed because concurrent writes could not be serialized."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.text import contains_any
from stocktide.functions.times import (
    timestamp_literal,
    interval_start,
    to_micros,
    micros_between,
)
from stocktide.operators.joins import join_dimension

# Substring that identifies a serialization error, and the length error reasons are truncated to.
SERIALIZATION_ERROR_SUBSTRING = "serializ"
MAX_REASON_LENGTH = 200


def filter_serialization_failures(errors: DataFrame) -> DataFrame:
    """Filter the error log to serialization errors."""
    return errors.filter(
        contains_any(F.col("err_reason"), SERIALIZATION_ERROR_SUBSTRING)
    )


def get_first_failures(errors: DataFrame) -> DataFrame:
    """Return the time of the first serialization error per ``query_id`` as ``failed_at``."""
    failures = filter_serialization_failures(errors)
    return failures.groupBy("query_id").agg(F.min("starttime").alias("failed_at"))


def get_failures_since(
    statements: DataFrame, errors: DataFrame, since: datetime
) -> DataFrame:
    """Return serialization errors for statements started at or after ``since``, newest first.

    Statements with no user name are excluded.
    """
    reasons = filter_serialization_failures(errors).select(
        "query_id",
        F.substring("err_reason", 1, MAX_REASON_LENGTH).alias("err_reason"),
        F.col("starttime").alias("logged_at"),
    )
    output_columns = ("query_id", "starttime", "endtime", "usename")
    recent = statements.filter(
        F.isnotnull("usename") & (F.col("starttime") >= timestamp_literal(since))
    )
    return (
        join_dimension(reasons, recent.select(*output_columns), "query_id")
        .orderBy(F.desc("starttime"), "query_id", "logged_at")
        .select(*output_columns, "err_reason")
    )


def count_failures_after(errors: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a single row with the count of serialization errors logged after ``cutoff``."""
    recent = filter_serialization_failures(errors).filter(
        F.col("starttime") > timestamp_literal(cutoff)
    )
    return recent.agg(F.count("*").alias("error_count"))


def assemble_statement_texts(chunks: DataFrame) -> DataFrame:
    """Reassemble each statement's SQL from its logged chunks.

    Chunks are deduplicated before the shuffle, so a group is never larger than one statement.
    """
    sorted_chunks = F.sort_array(F.collect_set(F.struct("chunk_no", "chunk")))
    chunks_by_query = chunks.groupBy("query_id").agg(sorted_chunks.alias("pieces"))
    return chunks_by_query.select(
        "query_id",
        F.array_join("pieces.chunk", "").alias("full_sql"),
        F.size("pieces").cast("bigint").alias("chunks"),
    )


def get_failed_statement_texts(chunks: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the reassembled SQL of statements that hit a serialization error."""
    return assemble_statement_texts(
        join_dimension(chunks, get_first_failures(errors), "query_id", "left_semi")
    )


def find_failure_bursts(
    statements: DataFrame, errors: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Sessionize each job's failures into bursts of two or more, with gaps of at most ``max_gap``.

    Failures in the same time bucket of that length always share a burst, so they are pre-aggregated
    by bucket. A continuously failing job then contributes only one row per bucket.
    """
    time_bucket = interval_start("failed_at", max(max_gap, timedelta.resolution))
    buckets = (
        statements.filter("job_name is not null")
        .join(get_first_failures(errors), "query_id")
        .groupBy("job_name", time_bucket)
        .agg(
            F.min("failed_at").alias("first"),
            F.max("failed_at").alias("last"),
            F.count("*").alias("failures"),
        )
    )
    job_window = Window.partitionBy("job_name").orderBy("first")
    is_new_burst = micros_between(F.lag("last").over(job_window), "first") > to_micros(
        max_gap
    )
    return (
        buckets.withColumn("after_pause", is_new_burst)
        .withColumn("burst", F.count_if("after_pause").over(job_window))
        .groupBy("job_name", "burst")
        .agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("failures").alias("failures"),
        )
        .filter("failures > 1")
        .drop("burst")
    )
