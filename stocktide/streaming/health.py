"""Topic health metrics: offset gaps, latency, throughput and key skew."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import HOUR, SECOND, elapsed, interval_start, utc_date
from stocktide.operators.keyed import AggregateTable
from stocktide.operators.ordered import ChunkedWindow
from stocktide.sources.topics import with_event_time
from stocktide.storage.store import Store
from stocktide.storage.table import Progress
from stocktide.streaming.consumer import Consumer

_PARTITION_KEY = ("topic", "partition_id")

# A block spans 2**12 offsets, and a chunk 2**12 blocks.
_BLOCK_BITS = 12


def audit_offsets(records: DataFrame) -> DataFrame:
    """Count the redelivered and missing offsets in each topic partition.

    To avoid sorting a whole partition, gaps are detected within small blocks of offsets and between
    the last offset of one block and the first of the next.
    """
    blocks = (
        records.groupBy(
            *_PARTITION_KEY, F.shiftright("record_offset", _BLOCK_BITS).alias("block")
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.sort_array(F.collect_set("record_offset")).alias("offsets"),
        )
        .selectExpr(
            *_PARTITION_KEY,
            f"shiftright(block, {_BLOCK_BITS}) as chunk",
            "deliveries",
            "size(offsets) as records",
            "offsets[0] as first",
            "element_at(offsets, -1) as last",
            "transform(offsets, (offset, i) -> offset - get(offsets, i - 1) - 1) as skipped",
            "size(filter(skipped, gap -> gap > 0)) as gaps",
            "array_max(skipped) as longest",
        )
        .drop("skipped")
    )
    lagged_df = ChunkedWindow(_PARTITION_KEY, "chunk", ["first"]).with_previous(
        blocks, "before", "last"
    )
    return (
        lagged_df.withColumn("leading_gap", F.expr("first - before - 1"))
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.expr("sum(records) as records"),
            F.expr("sum(deliveries - records) as redeliveries"),
            F.expr("min(first) as first_offset"),
            F.expr("max(last) as last_offset"),
            F.expr("max(last) - min(first) - sum(records) + 1 as missing_offsets"),
            F.expr("sum(gaps) + count_if(leading_gap > 0) as gaps"),
            F.expr("max(greatest(longest, leading_gap, 0)) as longest_gap"),
        )
    )


def calculate_latency(records: DataFrame) -> DataFrame:
    """Calculate event-to-arrival seconds per topic and day. Percentiles are within 0.01% by rank."""
    delays = (
        with_event_time(records)
        .select(
            *_PARTITION_KEY,
            "record_offset",
            utc_date("arrived_at").alias("arrival_date"),
            elapsed("ts", "arrived_at", SECOND).alias("delay"),
        )
        .distinct()
    )
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx("delay", [p / 100 for p in percentiles], 10_000)
    return delays.groupBy("topic", "arrival_date").agg(
        F.count("*").alias("records"),
        *(
            quantiles[index].alias(f"p{p}_seconds")
            for index, p in enumerate(percentiles)
        ),
        F.max("delay").alias("max_seconds"),
    )


class Throughput(Consumer):
    """Tracks the record count and maximum payload size per partition and arrival-time window.

    Seen offsets are stored in bitmaps, one bit each, so redelivered records are counted once,
    missing offsets are not counted, and late records are never dropped.
    """

    _KEYS = ("window_start", *_PARTITION_KEY)

    def __init__(self, store: Store, width: timedelta = HOUR) -> None:
        super().__init__(store)
        offsets_table = store.table(
            "offsets",
            """window_start timestamp, topic string, partition_id bigint, block bigint,
            offsets binary, first_offset bigint, last_offset bigint, max_payload_bytes int""",
        )
        self.table = AggregateTable(offsets_table, [*self._KEYS, "block"], self._united)
        self._width = width

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {
                "window_start": interval_start("arrived_at", self._width),
                "block": F.bitmap_bucket_number("record_offset"),
                "first_offset": F.col("record_offset"),
                "last_offset": F.col("record_offset"),
                "max_payload_bytes": F.zeroifnull(F.octet_length("payload")),
            }
        ).drop("record_key", "payload")

    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        offset_bitmap = F.bitmap_construct_agg(
            F.bitmap_bit_position("record_offset")
        ).alias("offsets")
        self.table.merge_folded(
            batch_df.groupBy(*self.table.keys).agg(offset_bitmap, *self._extremes()),
            batch,
        )

    def read(self) -> DataFrame:
        record_count = F.sum(F.bitmap_count("offsets")).alias("records")
        return (
            self.table.read().groupBy(*self._KEYS).agg(*self._extremes(), record_count)
        )

    def _united(self, blocks: DataFrame) -> DataFrame:
        offset_bitmap = F.bitmap_or_agg("offsets").alias("offsets")
        return blocks.groupBy(*self.table.keys).agg(offset_bitmap, *self._extremes())

    @staticmethod
    def _extremes() -> list[Column]:
        max_exprs = (
            F.max(name).alias(name) for name in ("last_offset", "max_payload_bytes")
        )
        return [F.min("first_offset").alias("first_offset"), *max_exprs]


class HotKeys(Consumer):
    """Finds keys with at least ``min_share`` of their topic's records, including redeliveries.

    The streaming state is one fixed-size frequent-items sketch per topic, regardless of key
    cardinality. The error is at most a tenth of ``min_share``, and keys within that margin of the
    threshold are also reported.
    """

    output_mode = "complete"

    def __init__(self, store: Store, min_share: float = 0.01) -> None:
        super().__init__(store)
        self.table = store.table(
            "hot_keys",
            "topic string, record_key string, estimated_rows bigint, topic_rows bigint",
        )
        self._reported_share = 0.9 * min_share
        # The sketch's count error is at most 3.5 * total rows / number of counters.
        self._counters = int(40 / min_share)
        self._candidates = int(2 / min_share)

    def prepare(self, records: DataFrame) -> DataFrame:
        top_keys = F.expr(
            f"approx_top_k(record_key, {self._candidates}, {self._counters})"
        )
        keyed_df = records.filter("record_key is not null")
        return keyed_df.groupBy("topic").agg(
            top_keys.alias("keys"), F.count("*").alias("topic_rows")
        )

    def apply(self, batch_df: DataFrame, batch: Progress) -> None:
        key_counts = batch_df.selectExpr(
            "*", "inline(keys) as (record_key, estimated_rows)"
        )
        hot_keys = key_counts.filter(
            key_counts.estimated_rows >= key_counts.topic_rows * self._reported_share
        )
        self.table.overwrite(hot_keys)

    def read(self) -> DataFrame:
        return self.table.read()
