"""The corpus schema and DataFrame helpers shared by all operators.

A corpus has an integer ``doc_id`` and a ``text``. Both are nullable, and duplicate rows are
allowed. Null text is treated as empty. Operators read only the columns they reference, so other
columns can have any name.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.operators.joins import estimate_size_bytes

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_FIELD = "doc_key struct<doc_id: long, text_hash: long>"

# Broadcast results up to this size to avoid shuffling the documents.
_MAX_BROADCAST_BYTES = 32 * 2**20
_SMALL_INPUT_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if the input is a few small files."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(docs) <= _SMALL_INPUT_BYTES
        and len(docs.inputFiles()) < parallelism
    ):
        return docs.repartition(parallelism)
    return docs


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_key() -> Column:
    """Return a non-null join key shared only by rows with the same id and text."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of a row's id assigns it to ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def join_by_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join materialized results to documents on ``doc_key``, as a single struct column.

    Return the joined DataFrame and the struct column's name. The results are broadcast if they are
    small enough. Otherwise both sides are shuffled.
    """
    struct_col = f"findings_{uuid4().hex}"
    nested_results = results.select(F.struct(*results.columns).alias(struct_col))
    if estimate_size_bytes(results) <= _MAX_BROADCAST_BYTES:
        nested_results = F.broadcast(nested_results)
    return (
        docs.join(nested_results, doc_key() == F.col(struct_col)["doc_key"], how),
        struct_col,
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_key``, keeping all document columns."""
    return join_by_doc_key(docs, excluded.select("doc_key"), "left_anti")[0]
