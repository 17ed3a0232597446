"""Checks on cleaned transactions, each ingestion day by itself."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.layers.silver import CRITICAL_COLUMNS, QUALITY_FLAGS
from stocktide.quality.column_tests import (
    NotNull,
    Relationship,
    Unique,
    run_column_tests,
)
from stocktide.quality.verdict import CheckResult

COLUMN_TESTS = (
    *map(NotNull, CRITICAL_COLUMNS),
    Unique("transaction_id"),
    Relationship("warehouse_id", parent="dim_warehouses"),
)


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum allowed fraction of a day's rows for each data quality issue."""

    duplicates: float = 0.001
    critical_nulls: float = 0.01
    invalid_warehouses: float = 0.0


def check_columns(cleaned_df: DataFrame, warehouses_df: DataFrame) -> CheckResult:
    """Run ``COLUMN_TESTS`` for each ingestion date."""
    return run_column_tests(
        cleaned_df, COLUMN_TESTS, "ingestion_date", {"dim_warehouses": warehouses_df}
    )


def check_thresholds(
    cleaned_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> CheckResult:
    """Report each ingestion date and test whose failure rate exceeds its threshold.

    Rows with a null id cannot be uniquely identified, so they count as duplicates.
    """
    daily_df = cleaned_df.groupBy("ingestion_date").agg(
        F.count("*").alias("records"),
        F.count_distinct("transaction_id").alias("ids"),
        F.count_if("has_null_in_critical_cols").alias("incomplete"),
        F.count_if("is_invalid_warehouse_id").alias("misplaced"),
    )
    tests = {
        "duplicate_rate_exceeded": (
            daily_df.records - daily_df.ids,
            thresholds.duplicates,
        ),
        "null_rate_exceeded": (daily_df.incomplete, thresholds.critical_nulls),
        "invalid_warehouse_rate_exceeded": (
            daily_df.misplaced,
            thresholds.invalid_warehouses,
        ),
    }
    metrics = [
        F.struct(
            F.lit(name).alias("test_name"),
            (failure_count / daily_df.records).alias("metric_value"),
            F.lit(float(threshold)).alias("allowed"),
        )
        for name, (failure_count, threshold) in tests.items()
    ]
    rates_df = daily_df.select("ingestion_date", F.inline(F.array(*metrics)))
    return CheckResult(
        "quality thresholds", rates_df.filter("metric_value > allowed").drop("allowed")
    )


def count_flags(cleaned_df: DataFrame) -> DataFrame:
    """Count the rows with each quality flag, per ingestion date and source system."""
    return cleaned_df.groupBy("ingestion_date", "source_system").agg(
        F.count("*").alias("records"),
        *(
            F.count_if(flag).alias(flag.removeprefix("is_").removeprefix("has_"))
            for flag in QUALITY_FLAGS
        ),
        F.count_if(~F.greatest(*QUALITY_FLAGS)).alias("clean_records"),
    )
