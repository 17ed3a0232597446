"""Data quality checks on source data: landing files and the bronze layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.text import parse_business_time, parse_id
from stocktide.functions.times import (
    MINUTE,
    elapsed,
    timestamp_literal,
    interval_start,
    utc_date,
)
from stocktide.operators.repeats import find_duplicates
from stocktide.schemas import BUSINESS_COLUMNS
from stocktide.sources.landing import SOURCE_SYSTEMS, LandingZone

# Grace period before a late run counts as missed, as a fraction of its cadence.
_GRACE_FACTOR = 0.5


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return duplicate transaction ids with their counts of distinct versions and ingestion dates.

    The ids alone are counted first, so full records are only shuffled for duplicated ids.
    """
    payload = F.struct(*(name for name in BUSINESS_COLUMNS if name != "transaction_id"))
    parsed_df = raw_df.withColumn("transaction_id", parse_id(raw_df.transaction_id))
    return (
        find_duplicates(parsed_df, "transaction_id")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(payload).alias("versions"),
            F.count_distinct("ingestion_date").alias("ingestion_days"),
            F.min("ingestion_timestamp").alias("first_ingested_at"),
            F.max("ingestion_timestamp").alias("last_ingested_at"),
        )
    )


def compute_freshness(raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Report whether each source system's latest ingestion is within its cadence at ``as_of``."""
    as_of_ts = timestamp_literal(as_of)
    latest_ingestions = [
        F.struct(
            F.lit(name).alias("source_system"),
            F.lit(system.cadence // MINUTE).alias("allowed_minutes"),
            F.max(
                F.when(raw_df.source_system == name, raw_df.ingestion_timestamp)
            ).alias("last_ingested_at"),
        )
        for name, system in SOURCE_SYSTEMS.items()
    ]
    return (
        raw_df.filter(raw_df.ingestion_timestamp <= as_of_ts)
        .agg(F.array(*latest_ingestions).alias("deliveries"))
        .select(F.inline("deliveries"))
        .withColumn("age_minutes", elapsed("last_ingested_at", as_of_ts, MINUTE))
        .withColumn("is_fresh", F.expr("(age_minutes <= allowed_minutes) is true"))
    )


def find_outages(raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each gap in which a source system missed a run. Ongoing outages have a null end.

    A system that has never delivered has a single outage with a null start and duration.
    Every outage is longer than the shortest cadence, so each source is pre-aggregated to one row
    per interval of that length before sorting.
    """
    cadences = {name: system.cadence for name, system in SOURCE_SYSTEMS.items()}
    source = F.col("source_system")
    ingested_at = F.col("ingestion_timestamp")
    as_of_ts = timestamp_literal(as_of)
    intervals_df = (
        raw_df.filter(source.isin(*cadences) & (ingested_at <= as_of_ts))
        .groupBy(source, interval_start(ingested_at, min(cadences.values())))
        .agg(
            F.min(ingested_at).alias("first_run"),
            F.max(ingested_at).alias("silent_from"),
        )
    )
    next_run = F.lead("first_run").over(Window.partitionBy(source).orderBy("first_run"))
    gap_minutes = elapsed("silent_from", F.coalesce("silent_until", as_of_ts), MINUTE)
    cadence_minutes = F.coalesce(
        *(
            F.when(source == name, cadence / MINUTE)
            for name, cadence in cadences.items()
        )
    )
    systems_df = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(list(cadences))).alias("source_system")
    )
    return (
        systems_df.join(intervals_df, "source_system", "left")
        .select(source, "silent_from", next_run.alias("silent_until"))
        .withColumns(
            {
                "silent_minutes": gap_minutes,
                "missed_runs": F.floor(gap_minutes / cadence_minutes - _GRACE_FACTOR),
            }
        )
        .filter("missed_runs > 0 or silent_from is null")
    )


def compute_lateness(raw_df: DataFrame) -> DataFrame:
    """Return row counts and days late per source system, ingestion date and business date."""
    event_date = utc_date(parse_business_time(raw_df.timestamp_string)).alias(
        "event_date"
    )
    return (
        raw_df.groupBy("source_system", "ingestion_date", event_date)
        .agg(F.count("*").alias("records"))
        .withColumn("days_late", F.datediff("ingestion_date", "event_date"))
        .withColumn("is_late", F.expr("(days_late > 0) is true"))
    )


def detect_schema_drift(landing: LandingZone, source_system: str) -> DataFrame:
    """Return the missing business columns and unexpected fields in a source system's text files.

    Each record's field names are unioned with the expected ones, so one pass finds both.
    """
    expected_fields = F.lit(list(BUSINESS_COLUMNS))
    field_name = F.col("field_name")
    is_present = F.col("is_sent")
    return (
        landing.field_names(source_system)
        .distinct()
        .withColumn("field_name", F.explode(F.array_union("names", expected_fields)))
        .groupBy("file_name", "field_name")
        .agg(F.bool_or(F.array_contains("names", field_name)).alias("is_sent"))
        .filter(is_present != field_name.isin(*BUSINESS_COLUMNS))
        .select(
            "file_name",
            F.lit(source_system).alias("source_system"),
            "field_name",
            F.when(is_present, "unexpected").otherwise("missing").alias("issue"),
        )
    )
