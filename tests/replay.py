"""Replay a static DataFrame in batches to simulate a streaming source."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.sources.feeds import read_folder


class Replay:
    """Feeds rows to a file stream in batches, ordered by ``arrived_at``."""

    def __init__(self, df: DataFrame, folder: str) -> None:
        self._rows = df
        self._folder = folder

    def stream(self) -> DataFrame:
        return read_folder(
            self._rows.sparkSession, f"{self._folder}/*.parquet", self._rows.schema
        )

    def deliver(self, num_batches: int) -> Iterator[int]:
        """Append one batch to the source folder per iteration and yield its index."""
        arrival_micros = F.unix_micros("arrived_at")
        quantiles = [i / num_batches for i in range(1, num_batches)]
        cutoffs = (
            self._rows.agg(F.percentile_approx(arrival_micros, quantiles)).first()[0]
            or []
        )
        batch_col = sum(
            ((arrival_micros > cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
        )
        for batch_index in range(num_batches):
            self._rows.filter(batch_col == batch_index).write.mode("append").parquet(
                self._folder
            )
            yield batch_index
