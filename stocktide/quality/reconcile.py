"""Reconcile a restored table with the original."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import utc_month
from stocktide.operators.joins import semi_join
from stocktide.operators.lineage import materialize
from stocktide.quality.constraints import diff_schemas
from stocktide.quality.verdict import QualityError, CheckResult

# Number of hash buckets per month used to compare rows.
_BUCKETS = 1024


def row_hash(columns: Sequence[str]) -> Column:
    """Return a row hash. Null indicators are included because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum that ignores row order but is sensitive to duplicates."""
    return F.coalesce(F.sum(row_hash(columns).cast("decimal(38,0)")), F.lit(0))


def reconcile_fact(primary_df: DataFrame, restored_df: DataFrame) -> CheckResult:
    """Compare two fact tables row by row and report the differences by month.

    Missing rows count as ``only_in_primary``, duplicated rows as ``only_in_restored``, and modified
    rows as both. Counts and checksums are compared per bucket first, so only rows in mismatched
    buckets are shuffled. Raises ``QualityError`` if the schemas differ.
    """
    if differences := diff_schemas(primary_df.schema, restored_df.schema):
        raise QualityError(
            f"the restored table has another schema: {'; '.join(differences)}"
        )
    combined_df = primary_df.withColumn("_side", F.lit(1)).unionByName(
        restored_df.withColumn("_side", F.lit(-1))
    )
    side = F.col("_side")
    hash_value = row_hash(primary_df.columns)
    bucket_keys = ["month", "_bucket"]
    bucketed_df = combined_df.withColumns(
        {
            "month": utc_month("transaction_timestamp"),
            "_bucket": F.pmod(hash_value, _BUCKETS),
        }
    )
    bucket_stats_df = materialize(
        bucketed_df.groupBy(*bucket_keys).agg(
            F.count_if(side > 0).alias("primary_rows"),
            F.count_if(side < 0).alias("restored_rows"),
            F.sum(F.when(side > 0, F.col("quantity")).otherwise(0)).alias(
                "primary_quantity"
            ),
            F.sum(F.when(side < 0, F.col("quantity")).otherwise(0)).alias(
                "restored_quantity"
            ),
            F.sum(hash_value.cast("decimal(20,0)") * side).alias("imbalance"),
        )
    )
    mismatched_buckets_df = bucket_stats_df.filter(
        "primary_rows != restored_rows or imbalance != 0"
    ).select(*bucket_keys)
    candidates_df = semi_join(
        bucketed_df, materialize(mismatched_buckets_df), bucket_keys
    )
    count_diff_df = candidates_df.groupBy("month", *primary_df.columns).agg(
        F.sum(side).alias("surplus")
    )
    report_df = (
        bucket_stats_df.unionByName(
            count_diff_df.select("month", "surplus"), allowMissingColumns=True
        )
        .groupBy("month")
        .agg(
            F.sum("primary_rows").alias("primary_rows"),
            F.sum("restored_rows").alias("restored_rows"),
            F.sum("primary_quantity").cast("decimal(28,2)").alias("primary_quantity"),
            F.sum("restored_quantity").cast("decimal(28,2)").alias("restored_quantity"),
            F.expr("sum(greatest(surplus, 0)) as only_in_primary"),
            F.expr("sum(greatest(-surplus, 0)) as only_in_restored"),
        )
        .withColumn("intact", F.expr("only_in_primary = 0 and only_in_restored = 0"))
    )
    return CheckResult("restore", report_df, passed_column="intact")
