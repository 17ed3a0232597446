"""Supplier dimension, derived from other source data because no source system provides one."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import timestamp_literal, utc_date

# Placeholder for required attributes that no source provides.
UNKNOWN = "Unknown"
MAX_RATING = 5


def build_supplier_dimension(
    products_df: DataFrame,
    fact_df: DataFrame,
    deliveries_df: DataFrame,
    as_of: datetime,
    idle_threshold: timedelta,
) -> DataFrame:
    """Build one row per supplier referenced by a product, transaction or completed delivery.

    The rating is the in-full delivery rate scaled to ``MAX_RATING``, or null without deliveries.
    ``created_date`` is the date of the first transaction, falling back to ``as_of``. A supplier
    becomes inactive after ``idle_threshold`` without a transaction.
    """
    supplier_products_df = products_df.filter("supplier_id is not null")
    names_df = supplier_products_df.groupBy("supplier_id").agg(
        F.min("supplier").alias("name")
    )
    activity_df = fact_df.groupBy("supplier_id").agg(
        F.min("transaction_timestamp").alias("first_trade"),
        F.max("transaction_timestamp").alias("last_trade"),
    )
    in_full_count = F.count_if(F.col("received_qty") >= F.col("shipped_qty")).cast(
        "decimal(19,0)"
    )
    ratings_df = deliveries_df.groupBy("supplier_id").agg(
        (in_full_count * MAX_RATING / F.count("*")).cast("decimal(3,2)").alias("rating")
    )
    is_active = F.col("last_trade") >= timestamp_literal(as_of - idle_threshold)
    return (
        names_df.join(activity_df, "supplier_id", "full")
        .join(ratings_df, "supplier_id", "full")
        .select(
            "supplier_id",
            F.coalesce("name", F.lit(UNKNOWN)).alias("supplier_name"),
            F.lit(UNKNOWN).alias("country"),
            "rating",
            F.when(is_active, "Active").otherwise("Inactive").alias("status"),
            utc_date(F.coalesce("first_trade", timestamp_literal(as_of))).alias(
                "created_date"
            ),
        )
    )
