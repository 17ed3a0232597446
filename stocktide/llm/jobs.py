"""Predefined jobs over the ``documents`` table. Each runs one operator and summarizes its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm.corpus import (
    doc_id,
    doc_key,
    in_fold,
    read_documents,
    read_table,
    text_or_empty,
)
from stocktide.llm.fingerprints import signature_to_hex, order_minhash
from stocktide.llm.language_model import LanguageModel
from stocktide.llm.line_dedup import LineDedupConfig, deduplicate_lines
from stocktide.llm.mixing import mix_sources
from stocktide.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from stocktide.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from stocktide.llm.quality_classifier import (
    classify,
    extract_features,
    train_classifier,
)
from stocktide.llm.quality_rules import evaluate_quality
from stocktide.llm.records import RecordFiles
from stocktide.llm.sharding import assign_shards, link_exact_duplicates
from stocktide.llm.subwords import (
    ID_BYTES,
    BroadcastEncoder,
    narrowest_id_type,
    subword_ids,
    get_vocabulary_path,
    get_vocabulary_size,
)
from stocktide.llm.unigrams import UnigramModel
from stocktide.llm.word_measures import measure_words
from stocktide.operators.lineage import materialize
from stocktide.storage.store import scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating exact duplicates."""
    text_bytes = text_or_empty().cast("binary")
    doc_stats = materialize(
        read_table(spark, data_dir, "documents").select(
            doc_id(),
            (F.length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.xxhash64(text_bytes).alias("text_hash"),
        )
    )
    assignments = assign_shards(
        doc_stats, link_exact_duplicates(doc_stats, "text_hash"), shards
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack tokenized documents into sequences and return each chunk with its assigned position."""
    tokenizer_file = tokenizer_file or get_vocabulary_path(WORD_VOCABULARY)
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer_file, end_id, sequence_length
    )
    chunk_metadata = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) as ids_crc32", "doc_tokens"
    )
    return assign_chunks_to_sequences(chunk_metadata, sequence_length)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint, whose similarity tracks edit distance."""
    fingerprint = signature_to_hex(order_minhash(F.col("text"))).alias("fingerprint")
    return read_documents(spark, data_dir).select(doc_id(), fingerprint)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents by shingle overlap and select one to keep per group."""
    config = SimilarityConfig(shingle_words, percent)
    return find_near_duplicates(read_documents(spark, data_dir), config).drop("doc_key")


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove long lines shared by many documents and report the number dropped per document."""
    docs = read_documents(spark, data_dir).select(doc_id(), text_or_empty())
    with_line_counts = docs.withColumn(
        "n_lines", F.size(F.split("text", "\n")).cast("long")
    )
    deduplicated = deduplicate_lines(
        with_line_counts, LineDedupConfig(min_chars, min_documents), report="dropped"
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) as n_dropped",
        "sha2(text, 256) as kept_sha256",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Train an attention model on 80% of the documents and score all against a unigram baseline."""
    tokenizer_file = tokenizer_file or get_vocabulary_path(WORD_VOCABULARY)
    end_id = get_vocabulary_size(tokenizer_file)
    id_type = narrowest_id_type(end_id + 1)

    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(1, 5)
    unigram_model = UnigramModel(docs.filter(~is_held_out))
    encoder = BroadcastEncoder(docs, tokenizer_file, end_id)
    features = measure_words(
        docs, unigram_model.first_look(), subword_ids(encoder, id_type)
    )
    baseline = unigram_model.score(features)

    encoded = features.select("row", "doc_id", is_held_out.alias("held_out"), "ids")
    model = LanguageModel.train(
        encoded.filter("not held_out"), end_id + 1, id_type=id_type
    )
    scores = model.score(encoded).join(baseline, "row")
    return scores.select(
        "doc_id", "held_out", *baseline.columns[1:], "score", "n_subwords"
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    budget: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    mix = mix_sources(read_documents(spark, data_dir), weights, [budget], max_epochs)
    return mix.selectExpr(
        "doc_key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents' token ids as record files to a new folder, and read them back."""
    record_files = RecordFiles(spark, folder or scratch_folder(spark))
    docs = read_table(spark, data_dir, "documents")
    record_files.write(
        docs, tokenizer_file or get_vocabulary_path(BYTE_VOCABULARY), end_id
    )
    return record_files.scan().selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_BYTES} as n_tokens",
        "crc32(ids) as ids_crc32",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, max_examples: int = 200_000
) -> DataFrame:
    """Train a quality classifier on two thirds of the labels and score all documents."""
    is_held_out = in_fold(1, 3)
    features = materialize(extract_features(read_documents(spark, data_dir)))
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality as label"
    )
    scores = classify(
        features, train_classifier(features, labels.filter(~is_held_out), max_examples)
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the length, repetition and perplexity rules."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
        "form_perplexity",
        "min_form_perplexity",
        "max_form_perplexity",
    )
