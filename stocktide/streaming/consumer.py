"""Base class and helpers for streaming consumers.

Events can arrive arbitrarily late and more than once, so any watermark would drop data.
Consumers therefore keep their state in persisted tables rather than on the executors:
a micro-batch reads and writes only the keys it affects, and the rest stays on disk.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocktide.functions.times import timestamp_literal
from stocktide.operators.micro_batches import run_batches, start_batches
from stocktide.storage.store import Store
from stocktide.storage.table import Progress


class Consumer(ABC):
    """Updates tables from a stream of records. ``store`` is this consumer's dedicated directory."""

    output_mode = "append"

    def __init__(self, store: Store) -> None:
        self.store = store
        self._starts_at: datetime | None = None

    def open(self) -> None:
        """Run setup before each start of the stream. Does nothing by default."""

    @abstractmethod
    def prepare(self, records: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query plan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        """Write a micro-batch of prepared rows. The same batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def starting_at(self, start_time: datetime) -> Self:
        """Skip records that arrived before ``start_time``. By default, all are processed."""
        self._starts_at = start_time
        return self

    def start(
        self, records: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval``, or run until caught up if None."""
        checkpoint = self.store.path("checkpoint")
        return start_batches(
            self._opened(records), self.apply, checkpoint, interval, self.output_mode
        )

    def catch_up(self, records: DataFrame, max_batches: int | None = None) -> Self:
        """Process all available records, or at most ``max_batches`` micro-batches, then stop."""
        checkpoint = self.store.path("checkpoint")
        run_batches(
            self._opened(records), self.apply, checkpoint, max_batches, self.output_mode
        )
        return self

    def catch_up_in_runs(self, records: DataFrame, num_runs: int) -> Self:
        """Catch up with restarts in between. Each run but the last stops after one micro-batch."""
        for _ in range(num_runs - 1):
            self.catch_up(records, max_batches=1)
        return self.catch_up(records)

    @contextmanager
    def running(
        self, records: DataFrame, interval: timedelta = timedelta()
    ) -> Iterator[None]:
        """Run the query in the background during a ``with`` block and catch up on exit."""
        query = self.start(records, interval)
        try:
            yield
            query.processAllAvailable()
        finally:
            query.stop()

    def _opened(self, records: DataFrame) -> DataFrame:
        self.open()
        if self._starts_at:
            records = records.filter(
                F.col("arrived_at") >= timestamp_literal(self._starts_at)
            )
        return self.prepare(records)


def fan_out(records: DataFrame, consumers: Iterable[Consumer]) -> None:
    """Run several consumers concurrently until caught up, each as its own query.

    A failed query does not stop the others. Failures are raised once all queries have terminated.
    """
    failures = []
    for query in [consumer.start(records) for consumer in consumers]:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise ExceptionGroup("consumers failed", failures)
