"""Data quality checks for star schema keys and values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.inventory import value_at_cost
from stocktide.functions.times import utc_month
from stocktide.operators.joins import fits_broadcast
from stocktide.operators.repeats import find_duplicates

# Maximum rounding error for booked values, which have four decimal places.
BOOKING_TOLERANCE = Decimal("0.00005")


def find_duplicate_keys(
    df: DataFrame, column_name: str, key_expr: Column | None = None
) -> DataFrame:
    """Return key values that occur in multiple rows. The key defaults to ``column_name``.

    ``versions`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    keyed_df = df.withColumn(
        "key_value", F.col(column_name) if key_expr is None else key_expr
    )
    duplicates = find_duplicates(keyed_df, "key_value")
    versions = duplicates.groupBy(*keyed_df.columns).agg(F.count("*").alias("_copies"))
    return (
        versions.groupBy("key_value")
        .agg(F.sum("_copies").alias("copies"), F.count("*").alias("versions"))
        .select(
            F.lit(column_name).alias("column_name"),
            F.col("key_value").cast("string"),
            "copies",
            "versions",
        )
    )


def find_orphan_keys(fact: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Return foreign keys missing from a dimension, with their fact row count and value."""
    dimension_keys = dimension.select(join_key)

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(join_key).agg(
            F.count("*").alias("orphan_rows"),
            F.sum(value_at_cost()).alias("orphan_value"),
            F.min("transaction_timestamp").alias("first_seen"),
            F.max("transaction_timestamp").alias("last_seen"),
        )

    if fits_broadcast(dimension_keys):
        orphans = aggregate_by_key(
            fact.join(F.broadcast(dimension_keys), join_key, "left_anti")
        )
    else:
        orphans = aggregate_by_key(fact).join(dimension_keys, join_key, "left_anti")
    labeled_df = orphans.select(F.lit(join_key).alias("column_name"), "*")
    return labeled_df.withColumnRenamed(join_key, "missing_id")


def compute_value_consistency(fact: DataFrame) -> DataFrame:
    """Reconcile booked value with quantity times unit cost, per month and source system.

    Rows are compared individually, so errors that cancel out in the totals still fail the check.
    """
    is_mismatch = F.abs(F.col("total_value") - value_at_cost()) > F.lit(
        BOOKING_TOLERANCE
    )
    return (
        fact.groupBy(utc_month("transaction_timestamp").alias("month"), "source_system")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("total_value").alias("booked_value"),
            F.sum(value_at_cost()).alias("computed_value"),
            F.count_if(is_mismatch).alias("mismatched_rows"),
        )
        .withColumn("passed", F.col("mismatched_rows") == 0)
    )
