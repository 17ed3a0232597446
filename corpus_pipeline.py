"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage and is materialized to Parquet before the
next starts, so losing an executor recomputes at most one stage's tasks. All stages but the last
preserve the input columns, including any extra ones. Null text is treated as empty and filtered out
by the first stage. Null or duplicate ids get no special handling, and empty input returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm.corpus import read_documents
from stocktide.llm.jobs import SEQUENCE_LENGTH, SOURCE_WEIGHTS, WORD_VOCABULARY
from stocktide.llm.line_dedup import deduplicate_lines
from stocktide.llm.mixing import mix_sources, repeat_documents
from stocktide.llm.near_duplicates import drop_near_duplicates
from stocktide.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from stocktide.llm.quality_rules import drop_low_quality
from stocktide.llm.subwords import get_vocabulary_path
from stocktide.operators.lineage import materialize

END_ID = 1


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside their perplexity range."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents and recompute ``n_chars``."""
    return deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source to match its target share of words."""
    return repeat_documents(docs, mix_sources(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    chunks = tokenize_and_chunk(
        docs, get_vocabulary_path(WORD_VOCABULARY), END_ID, SEQUENCE_LENGTH
    )
    return assign_chunks_to_sequences(chunks, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
