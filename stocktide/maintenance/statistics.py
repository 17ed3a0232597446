"""Column statistics for choosing keys and data types and for detecting data drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column in one scan. Only distinct counts are approximate."""
    stats = df.agg(F.array(*map(_build_statistics_struct, df.schema)).alias("columns"))
    return stats.select(F.inline("columns"))


def _build_statistics_struct(column: StructField) -> Column:
    value = F.col(column.name)
    length = (
        F.length(value) if column.dataType == StringType() else F.lit(None).cast("int")
    )
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
    )
    return F.struct(
        F.lit(column.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        _cast_to_string(F.min(value), column).alias("min_value"),
        _cast_to_string(F.max(value), column).alias("max_value"),
        F.max(length).alias("max_length"),
    )


def _cast_to_string(value: Column, column: StructField) -> Column:
    if column.dataType == TimestampType():
        # A plain cast would format the timestamp in the session time zone instead of UTC.
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        value = F.timestamp_add("microsecond", F.unix_micros(value), epoch)
    return value.cast("string")
