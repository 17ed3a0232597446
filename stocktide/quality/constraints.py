"""Checks for the star schema's not-null and length constraints, which Parquet cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.layers.star import get_violation_conditions


def count_violations(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per declared constraint with its violation count, using a single scan."""
    counts = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count_if(is_violation).alias("failures"),
        )
        for (column, rule), is_violation in get_violation_conditions(table_name).items()
    ]
    counts_df = df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    return counts_df.withColumn("passed", F.col("failures") == 0)


def diff_schemas(expected: StructType, actual: StructType) -> list[str]:
    """List the column name and type differences between two schemas, ignoring column order."""
    expected_types, actual_types = (
        {c.name: c.dataType.simpleString() for c in s} for s in (expected, actual)
    )
    return [
        f"{name}: expected {expected_types.get(name, 'no such column')}, found {actual_types.get(name, 'none')}"
        for name in {**expected_types, **actual_types}
        if expected_types.get(name) != actual_types.get(name)
    ]
