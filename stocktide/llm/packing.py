"""Shortest-pack-first packing of documents into training sequences.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan is
built from the length histogram alone, so its size depends on the sequence length and not on the
corpus size. Each chunk is then matched to the plan by its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import lengths_to_offsets, concat_ranges, to_binary
from stocktide.llm.corpus import doc_id, text_or_empty
from stocktide.llm.subwords import BroadcastEncoder
from stocktide.llm.tasks import Columns, map_partitions, slices
from stocktide.operators.lineage import materialize
from stocktide.operators.ordered import split_into_balanced_chunks

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class Placement(NamedTuple):
    """Maps consecutively ranked chunks of one length to consecutive sequences at a fixed offset."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    offset: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, seq_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split ``ids`` into full chunks and a remainder.

    A null or empty text yields one chunk containing only the EOS token. Every row is processed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns
    no rows.
    """
    encoder = BroadcastEncoder(docs, tokenizer_file, eos_id)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, "text"):
            token_ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // seq_length)
            doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            starts = (
                concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * seq_length
            )
            lengths = np.minimum(token_counts[doc_indices] - starts, seq_length)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary(token_ids, lengths_to_offsets(lengths)),
            }

    return map_partitions(
        docs.select(doc_id(), text_or_empty()), chunk_partition, _CHUNK_SCHEMA
    )


def plan_packing(histogram: Mapping[int, int], seq_length: int) -> list[Placement]:
    """Assign chunk lengths, longest first, to the currently shortest packs.

    Packs with the same layout are tracked as one pattern with a count. Each length creates at most
    one pattern and splits at most one, so there are no more than ``2 * seq_length`` patterns.
    """
    if not all(length is not None and 0 < length <= seq_length for length in histogram):
        raise ValueError(f"every piece must have 1 to {seq_length} tokens")
    patterns: list[tuple[int, int, int]] = []
    placements, num_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < count:
            if patterns and patterns[0][0] + length <= seq_length:
                offset, first_seq, num_packs = heapq.heappop(patterns)
            else:
                offset = 0
                first_seq = num_sequences
                num_packs = -(-(count - placed) // (seq_length // length))
                num_sequences += num_packs
            num_chunks = min(num_packs, count - placed)
            placements.append(Placement(length, placed, num_chunks, first_seq, offset))
            heapq.heappush(patterns, (offset + length, first_seq, num_chunks))
            if num_chunks < num_packs:
                heapq.heappush(
                    patterns, (offset, first_seq + num_chunks, num_packs - num_chunks)
                )
            placed += num_chunks
    return placements


def assign_chunks_to_sequences(chunks: DataFrame, seq_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    Both start at 0 and leave no gaps. Chunks of equal length are ranked by ``doc_id`` (nulls first)
    and ``start``; duplicate chunks each get their own position. Existing ``sequence_id`` and
    ``offset`` columns are overwritten, and all others are preserved. Chunks are materialized once
    and ranked without their token ids, which are shuffled at most once.
    """
    chunk = F.struct("*").alias("piece")
    row_id = F.monotonically_increasing_id().alias("row")
    materialized = materialize(
        chunks.drop("sequence_id", "offset").select(row_id, chunk)
    )
    lengths = materialized.select("row", "piece.length", "piece.doc_id", "piece.start")
    placements = plan_packing(
        dict(lengths.groupBy("length").count().collect()), seq_length
    )
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    balanced, window = split_into_balanced_chunks(
        lengths, ["length"], ["doc_id", "start"]
    )
    ranked = window.with_totals_before(balanced, {"rank": F.lit(1)})
    index = F.col("rank") - F.col("first_rank")
    matched = ranked.join(F.broadcast(plan), "length").filter(
        index.between(0, F.col("pieces") - 1)
    )
    assignments = matched.select(
        "row", (F.col("first_sequence") + index).alias("sequence_id"), "offset"
    )
    # Use a shuffle hash join so the token ids are streamed rather than sorted.
    return materialized.join(assignments.hint("shuffle_hash"), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded ``ids`` and attention mask spans (``pieces``).

    A sequence cannot have more chunks than tokens, so each group is small.
    """
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(chunks.alias("parts"))
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    spans = F.transform("parts", lambda chunk: chunk.dropFields("ids"))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), spans.alias("pieces")
    )
