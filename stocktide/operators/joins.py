"""Skew-aware dimension joins and null-safe semi and anti joins for large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.skew import measure_skew


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. For stored data, this is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= limit


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a dimension with an inner, left, semi or anti join.

    A small dimension is broadcast. Otherwise the join keys are counted first and hot keys are
    salted. Only their dimension rows are replicated, so the dimension at most roughly doubles.
    The salt derives from the source partition ID: unlike a hash of the values it spreads exact
    duplicates, and unlike a random number it is stable across task retries.

    If ``df`` is expensive to compute, pass its source as ``skewed_like`` to measure skew there.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(dimension):
        return df.join(F.broadcast(dimension), keys, how)
    skew = measure_skew(df if skewed_like is None else skewed_like, keys)
    if not skew.parts_by_slot:
        return df.join(dimension, keys, how)
    salted = df.withColumn("_salt", F.pmod(F.spark_partition_id(), skew.parts()))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), skew.parts() - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*keys).toDF(*(f"_other_{key}" for key in keys))
    join_condition = " and ".join(f"`{key}` <=> `_other_{key}`" for key in keys)
    return df.join(other_keys, F.expr(join_condition), how)
