"""Find the few rows with duplicate keys without shuffling the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize


def find_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null ``key`` occurs more than once.

    Only the keys are counted. The duplicate keys are materialized to get an accurate size estimate,
    so the semi join broadcasts them whenever they are small enough.
    """
    counts = df.select(key).dropna().groupBy(key).count()
    return join_dimension(
        df, materialize(counts.filter("count > 1").select(key)), key, "left_semi"
    )
