"""Streaming sources for Kafka topics and directories of Parquet files.

Consumers receive records with the ``schemas.STREAM_RECORDS`` schema regardless of the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maximum micro-batch size when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30
RECORDS_PER_BATCH = 2_000_000_000

# Producer settings that prevent message loss and duplication when a send is retried.
_IDEMPOTENT_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "lz4",
}


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default Spark ignores new files dated over a week before the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_kafka(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    records_per_batch: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """Stream topics from ``earliest`` for a full replay or ``latest`` for new records only.

    Requires the Spark Kafka connector on the classpath.
    """
    messages = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", records_per_batch)
        .load()
    )
    return from_kafka(messages)


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``schemas.STREAM_RECORDS`` schema."""
    return messages.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka(df: DataFrame, topic: str, keys: Sequence[str]) -> DataFrame:
    """Serialize rows, such as alert notifications, as JSON messages for Spark's Kafka sink."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.concat_ws(":", *keys).alias("key"),
        F.to_json(F.struct(*df.columns), {"timeZone": "UTC"}).alias("value"),
    )


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Publish ``to_kafka`` messages. Requires the Spark Kafka connector on the classpath."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
    writer.options(**_IDEMPOTENT_PRODUCER_OPTIONS).save()
