"""Append-only consumers that store each record or event exactly once."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import utc_date
from stocktide.operators.merge import insert_if_absent
from stocktide.schemas import STREAM_RECORDS
from stocktide.sources.topics import Topic, decode, events
from stocktide.storage.store import Store
from stocktide.storage.table import Progress
from stocktide.streaming.consumer import Consumer

_RECORD_POSITION_SCHEMA = (
    "partition_id bigint, record_offset bigint, arrived_at timestamp"
)


class _RecordLog(Consumer):
    """Stores one row per record, partitioned by arrival date.

    Redelivered records keep their arrival time, so deduplication only scans files for that time.
    """

    def __init__(self, store: Store, schema: str, within: Sequence[str] = ()) -> None:
        super().__init__(store)
        table_schema = f"{schema}, arrival_date date"
        self.table = store.table("records", table_schema, [*within, "arrival_date"])
        self._keys = ["arrived_at", *within, "partition_id", "record_offset"]

    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        with_date = batch_df.withColumn("arrival_date", utc_date("arrived_at"))
        insert_if_absent(
            self.table, with_date.select(*self.table.schema.names), self._keys, batch
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("arrival_date")


class Archive(_RecordLog):
    """Stores the raw records of all topics beyond the broker's retention period."""

    def __init__(self, store: Store) -> None:
        super().__init__(store, STREAM_RECORDS, within=["topic"])

    def prepare(self, records: DataFrame) -> DataFrame:
        # Partition paths cannot distinguish an empty string from null; ``read`` restores it.
        return records.withColumn("topic", F.expr("nullif(topic, '')"))

    def read(self) -> DataFrame:
        return self.table.read().fillna({"topic": ""})


class EventLog(_RecordLog):
    """Stores a topic's valid records as typed events. Producer retries remain separate rows."""

    def __init__(self, store: Store, topic: Topic) -> None:
        super().__init__(store, f"{_RECORD_POSITION_SCHEMA}, {topic.schema}")
        self._topic = topic

    def prepare(self, records: DataFrame) -> DataFrame:
        return decode(records, self._topic).filter("reason is null").drop("payload")


class Quarantine(_RecordLog):
    """Stores a topic's malformed records with their payload and rejection reason."""

    def __init__(self, store: Store, topic: Topic) -> None:
        super().__init__(
            store, f"{_RECORD_POSITION_SCHEMA}, payload string, reason string"
        )
        self._topic = topic

    def prepare(self, records: DataFrame) -> DataFrame:
        return decode(records, self._topic).filter("reason is not null")

    def decode_all(self, records: DataFrame) -> DataFrame:
        """Decode all records for ``sift``, keeping the raw payload only for malformed ones."""
        malformed_payload = F.when(F.isnotnull("reason"), F.col("payload"))
        return decode(records, self._topic).withColumn("payload", malformed_payload)

    def sift(self, decoded: DataFrame, batch: Progress) -> DataFrame:
        """Quarantine a batch's malformed records and return its valid events."""
        self.apply(decoded.filter("reason is not null"), batch)
        return decoded.filter("reason is null").select(*self._topic.columns)


class DecodedRecordLog(_RecordLog):
    """Stores all of a topic's records, decoded on a best-effort basis."""

    def __init__(self, store: Store, topic: Topic) -> None:
        super().__init__(
            store, f"{_RECORD_POSITION_SCHEMA}, {topic.schema}, reason string"
        )
        self._topic = topic

    def prepare(self, records: DataFrame) -> DataFrame:
        return decode(records, self._topic).drop("payload")

    def received(self) -> DataFrame:
        """Return the record counts and offset range received from each partition."""
        return (
            self.read()
            .groupBy("partition_id")
            .agg(
                F.count("*").alias("records"),
                F.count_if(F.isnull("reason")).alias("valid_records"),
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
            )
        )


class DeduplicatingConsumer(Consumer):
    """Passes each event to ``add`` exactly once, no matter how often or how late it is resent.

    Payloads have no event ID, so events are deduplicated by value. Processed events are stored in
    the ``seen`` table, partitioned by event date, and each batch scans only its own event dates.
    """

    def __init__(self, store: Store, topic: Topic) -> None:
        super().__init__(store)
        self.seen = store.table(
            "events", f"{topic.schema}, event_date date", ["event_date"]
        )
        self._topic = topic

    @abstractmethod
    def add(self, new_events: DataFrame, batch: Progress) -> None:
        """Process events that are not yet in ``seen``."""

    def prepare(self, records: DataFrame) -> DataFrame:
        return self.dated(events(records, self._topic))

    @staticmethod
    def dated(df: DataFrame) -> DataFrame:
        """Add the ``event_date`` partition column that ``apply`` expects."""
        return df.withColumn("event_date", utc_date("ts"))

    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        def process_new_events(new_events: DataFrame) -> None:
            self.add(new_events.drop("event_date"), batch)

        insert_if_absent(
            self.seen, batch_df, self._topic.key, batch, on_new=process_new_events
        )

    def seen_since(self, new_events: DataFrame) -> DataFrame:
        """Return seen events on or after the earliest new event date, pruning older partitions."""
        min_event_date = new_events.agg(utc_date(F.min("ts"))).scalar()
        return (
            self.seen.read()
            .filter(F.col("event_date") >= min_event_date)
            .drop("event_date")
        )


class DistinctEvents(DeduplicatingConsumer):
    """Stores a topic's deduplicated events."""

    def add(self, new_events: DataFrame, batch: Progress) -> None:
        """Do nothing, as the ``seen`` table is the only output."""

    def read(self) -> DataFrame:
        return self.seen.read().drop("event_date")
