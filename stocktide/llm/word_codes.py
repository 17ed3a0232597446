"""Build the word and form encodings of a corpus with only two tokenization passes.

The first pass detects duplicates and selects the vocabulary that gets short codes. The second
stores each text in those codes, along with the shapes of its out-of-vocabulary (OOV) words.
Function words and each text's form encoding are derived from the stored data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.llm.arrays import (
    TokenizedTexts,
    find_sorted,
    from_binary,
    stable_order,
    to_binary,
)
from stocktide.llm.copy_weights import DuplicateWeights, compute_duplicate_sketches
from stocktide.llm.corpus import DOC_KEY_FIELD, doc_key, text_or_empty
from stocktide.llm.held_out import CodeCounts, HeldOutScorer
from stocktide.llm.ngrams import (
    NUM_FUNCTION_WORDS,
    SHAPE_TOKENS,
    CommonWords,
    WordShapeEncoder,
    WordEncoder,
)
from stocktide.llm.tasks import Columns, map_partitions, slices
from stocktide.llm.trigram_blocks import encode_token_bytes
from stocktide.llm.trigram_buckets import END, UNLISTED
from stocktide.llm.unigrams import MAX_VOCAB_WORD_BYTES
from stocktide.operators.lineage import stored_briefly

_MAX_PENDING_WORDS = 500_000
_SLICE_TOKENS = 400_000


def build_weights_and_vocabulary(
    docs: DataFrame, max_words: int = UNLISTED
) -> tuple[DuplicateWeights, CommonWords]:
    """Return the duplicate weights of all texts and up to ``max_words`` of the batches' top words.

    Word counts are only lower bounds. They affect how well texts compress, but never the results.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in slices(batches, "text"):
            words = TokenizedTexts.of(batch["text"])
            nulls = pa.nulls(batch.num_rows)
            sketches = compute_duplicate_sketches(words)
            yield {
                "doc_key": batch["doc_key"],
                "sketch": sketches,
                "word": nulls,
                "count": nulls,
            }
            pending.append(
                _select_top_words(
                    words.distinct, np.bincount(words.codes), max_words // 2
                )
            )
            if sum(map(len, pending)) > _MAX_PENDING_WORDS:
                pending = [_merge_word_counts(pending, max_words)]
        if pending:
            merged = _merge_word_counts(pending, max_words)
            nulls = pa.nulls(len(merged))
            yield {
                "doc_key": nulls,
                "sketch": nulls,
                "word": merged["word"],
                "count": merged["count"],
            }

    schema = f"{DOC_KEY_FIELD}, sketch array<long>, word string, count long"
    texts = docs.select(doc_key(), text_or_empty())
    with stored_briefly(map_partitions(texts, scan_partition, schema)) as scan_df:
        weights = DuplicateWeights.of_sketches(scan_df.filter("count is null"))
        counts_df = (
            scan_df.filter("count > 0")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        return weights, CommonWords.among(counts_df, max_words)


def build_form_coder(
    docs: DataFrame,
    weights: DuplicateWeights,
    word_scorer: HeldOutScorer,
    counts: CodeCounts,
) -> WordShapeEncoder:
    """Build a word shape encoder from the existing code counts.

    Falls back to ``WordShapeEncoder.of`` only if an OOV word could be a function word.
    """
    words = word_scorer.listed_words
    vocab = pa.record_batch(
        {"word": words, "weight": counts.weights[END + 1 :][: len(words)]}
    )
    ranked = vocab.sort_by([("weight", "descending"), ("word", "ascending")])
    common = CommonWords(ranked["word"], ranked["weight"].to_numpy())
    threshold = (
        common.counts[NUM_FUNCTION_WORDS - 1] if len(words) >= NUM_FUNCTION_WORDS else 1
    )
    return (
        WordShapeEncoder.among(common)
        if counts.unlisted_limit < threshold
        else WordShapeEncoder.of(docs, weights)
    )


def convert_to_forms(
    measures_df: DataFrame,
    prefix: str,
    word_scorer: HeldOutScorer,
    encoder: WordShapeEncoder,
    form_scorer: HeldOutScorer,
) -> DataFrame:
    """Re-encode the shape-annotated first-pass columns of ``word_scorer`` for ``form_scorer``."""
    vocab_forms = form_scorer.short_codes(encoder.tokens(word_scorer.listed_words))
    code_to_form = np.pad(vocab_forms, (END + 1, UNLISTED - END - len(vocab_forms)))
    shape_forms = form_scorer.short_codes(SHAPE_TOKENS)
    tokens = np.pad(encoder.tokens(word_scorer.listed_words), (END + 1, 0))
    hashes = WordEncoder().tokens(encoder.function_words)
    oov_idx = np.flatnonzero(word_scorer.short_codes(hashes) == UNLISTED)
    oov_idx = oov_idx[np.argsort(hashes[oov_idx])]
    hashes, function_tokens = (
        hashes[oov_idx],
        encoder.tokens(encoder.function_words)[oov_idx],
    )
    # An OOV word maps to its shape unless it is a function word. Those are indexed after the shapes.
    rare_tokens = np.append(SHAPE_TOKENS, function_tokens)
    rare_forms = np.append(shape_forms, form_scorer.short_codes(function_tokens))

    renames = {
        f"{prefix}_{suffix}": suffix for suffix in ("low", "high", "rare", "marks")
    }
    passthrough_schema = measures_df.drop(*renames).schema

    def convert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, "low", _SLICE_TOKENS):
            codes, offsets = encode_token_bytes(batch)
            function_idx = find_sorted(hashes, from_binary(batch["rare"], "<u8")[0])
            shapes = from_binary(batch["marks"], "u1")[0]
            lookup_idx = np.where(
                function_idx < 0, shapes, len(SHAPE_TOKENS) + function_idx
            )
            forms = code_to_form.take(codes)
            rare_idx = np.flatnonzero(codes == UNLISTED)
            forms[rare_idx] = rare_forms.take(lookup_idx)

            long_idx = np.flatnonzero(forms == UNLISTED)
            long_codes = tokens.take(codes[long_idx], mode="clip")
            is_rare = codes[long_idx] == UNLISTED
            long_codes[is_rare] = rare_tokens[
                lookup_idx[np.searchsorted(rare_idx, long_idx[is_rare])]
            ]
            yield {
                **{column: batch[column] for column in passthrough_schema.names},
                f"{prefix}_low": to_binary(forms.view("u1")[0::2], offsets),
                f"{prefix}_high": to_binary(forms.view("u1")[1::2], offsets),
                f"{prefix}_rare": to_binary(
                    long_codes, np.searchsorted(long_idx, offsets)
                ),
            }

    form_schema = StructType.fromDDL(
        f"{prefix}_low binary, {prefix}_high binary, {prefix}_rare binary"
    )
    return map_partitions(
        measures_df.withColumnsRenamed(renames),
        convert_partition,
        StructType([*passthrough_schema, *form_schema]),
    )


def _select_top_words(
    words: pa.Array, counts: np.ndarray, max_words: int
) -> pa.RecordBatch:
    """Return the top ``max_words`` words within the vocabulary's byte limit, with their counts."""
    eligible_idx = np.flatnonzero(
        pc.binary_length(words).to_numpy() <= MAX_VOCAB_WORD_BYTES
    )
    top_idx = eligible_idx[
        stable_order(counts.max(initial=0) - counts[eligible_idx])[:max_words]
    ]
    return pa.record_batch({"word": words.take(top_idx), "count": counts[top_idx]})


def _merge_word_counts(batches: list[pa.RecordBatch], max_words: int) -> pa.RecordBatch:
    combined = pa.concat_batches(batches)
    words = combined["word"].dictionary_encode()
    counts = np.bincount(words.indices.to_numpy(), combined["count"].to_numpy())
    return _select_top_words(words.dictionary, counts.astype(np.int64), max_words)
