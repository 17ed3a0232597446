"""N-gram extraction and counting in Spark.

A token is a 64-bit hash, and an n-gram stores its tokens in reverse order. Its key is the XOR of
the tokens, each bit-rotated by its position. NumPy and Spark compute identical keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import (
    TokenizedTexts,
    from_binary,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from stocktide.llm.copy_weights import WEIGHT_SCALE, DuplicateWeights
from stocktide.llm.corpus import text_or_empty
from stocktide.llm.tasks import Columns, map_partitions, slices
from stocktide.llm.unigrams import MAX_VOCAB_WORD_BYTES, count_words

# A word's shape is a bitmask of the patterns it matches: capitalized, two consecutive capitals, a
# digit, a symbol uncommon in prose, trailing punctuation, and at least eight characters.
_SHAPE_PATTERNS = (
    r"^\p{Lu}",
    r"\p{Lu}{2}",
    r"\d",
    r"[#*$%&|<>=_~^{}@/\\]",
    r"[.,;:!?]$",
    r"^.{8}",
)
_CAPITALIZED, _TWO_CAPITALS, _DIGIT, _SYMBOL, _CLOSING, _LONG, _NOT_ASCII = (
    2**n for n in range(7)
)
_BEGIN, _END = mix64(np.arange(2))
_FIRST_SHAPE_ID = 2
_FIRST_WORD_ID = _FIRST_SHAPE_ID + 2 ** len(_SHAPE_PATTERNS)
SHAPE_TOKENS = mix64(np.arange(_FIRST_SHAPE_ID, _FIRST_WORD_ID))
_MAX_PENDING_NGRAMS = 1_500_000
_NGRAMS_PER_BATCH = 200_000
NUM_FUNCTION_WORDS = 500


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words and their weighted counts, with ties broken alphabetically."""

    words: pa.Array
    counts: np.ndarray

    @classmethod
    def of(
        cls, docs: DataFrame, weights: DuplicateWeights, words: int = 2**16
    ) -> CommonWords:
        """Count words across the corpus and keep the top ``words``, most frequent first."""
        word_counts = count_words(weights.texts(docs), lower_case=False, weighted=True)
        return cls.among(word_counts, words)

    @classmethod
    def among(cls, word_counts: DataFrame, words: int) -> CommonWords:
        """Like ``of``, using precomputed ``word`` and ``count`` columns."""
        eligible = word_counts.filter(F.octet_length("word") <= MAX_VOCAB_WORD_BYTES)
        top_words = eligible.orderBy(F.desc("count"), "word").limit(words).toArrow()
        return cls(top_words["word"].combine_chunks(), top_words["count"].to_numpy())


@dataclass(frozen=True, kw_only=True)
class NgramEncoder(ABC):
    """Base class for encoding texts as n-grams of ``order`` tokens."""

    order: int = 3

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("the order must be positive")

    @property
    @abstractmethod
    def size(self) -> int:
        """The vocabulary size: the number of distinct tokens that can follow a context."""

    @abstractmethod
    def tokens(self, words: pa.Array) -> np.ndarray:
        """Return the token for each word."""

    def ngrams(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram matrix (one column per word or end token) and the per-text offsets."""
        padded_offsets = lengths_to_offsets(words.counts + self.order)
        starts = padded_offsets[:-1] + self.order - 1
        tokens = np.full(padded_offsets[-1], _BEGIN)
        tokens[concat_ranges(starts, words.counts)] = self.tokens(words.distinct)[
            words.codes
        ]
        tokens[padded_offsets[1:] - 1] = _END
        ngram_ends = concat_ranges(starts, words.counts + 1)
        return tokens[ngram_ends - np.arange(self.order)[:, None]], lengths_to_offsets(
            words.counts + 1
        )


@dataclass(frozen=True)
class WordEncoder(NgramEncoder):
    """Encodes each word as its hash.

    The vocabulary spans the whole hash space, so any given unseen word has very low probability.
    """

    @property
    def size(self) -> int:
        return 2**64

    def tokens(self, words: pa.Array) -> np.ndarray:
        return hash_strings(words)[:, 0]


@dataclass(frozen=True)
class WordShapeEncoder(NgramEncoder):
    """Encodes text structure by keeping function words and mapping other words to their shapes."""

    function_words: pa.Array

    @classmethod
    def of(
        cls, docs: DataFrame, weights: DuplicateWeights, words: int = NUM_FUNCTION_WORDS
    ) -> WordShapeEncoder:
        """Use the most frequent words as function words, breaking ties alphabetically."""
        return cls.among(CommonWords.of(docs, weights, words), words)

    @classmethod
    def among(
        cls, vocabulary: CommonWords, words: int = NUM_FUNCTION_WORDS
    ) -> WordShapeEncoder:
        """Like ``of``, using a precomputed vocabulary."""
        return cls(pa.array(vocabulary.words[:words].to_pylist(), pa.string()))

    @property
    def size(self) -> int:
        return _FIRST_WORD_ID + len(self.function_words) - 1

    def tokens(self, words: pa.Array) -> np.ndarray:
        shape_ids = _FIRST_SHAPE_ID + word_shapes(words)
        vocab_indices = (
            pc.index_in(words, value_set=self.function_words).fill_null(-1).to_numpy()
        )
        return mix64(
            np.where(vocab_indices >= 0, _FIRST_WORD_ID + vocab_indices, shape_ids)
        )


def word_shapes(words: pa.Array) -> np.ndarray:
    """Return each word's shape bitmask, using a per-byte lookup table for ASCII words."""
    word_bytes, offsets = from_binary(words, "u1")
    flags = _build_byte_shape_table().take(word_bytes)
    starts = offsets[:-1]
    two_capitals = (flags & np.roll(flags, 1) & _CAPITALIZED) * _TWO_CAPITALS
    two_capitals[starts] = 0
    shapes = np.bitwise_or.reduceat(
        flags & (_DIGIT | _SYMBOL | _NOT_ASCII) | two_capitals, starts
    )
    shapes |= flags[starts] & _CAPITALIZED | flags[offsets[1:] - 1] & _CLOSING
    shapes[np.flatnonzero(np.diff(offsets) >= 8)] |= _LONG
    non_ascii = np.flatnonzero(shapes >= _NOT_ASCII)
    shapes[non_ascii] = _match_shape_patterns(words.take(non_ascii))
    return shapes


@cache
def _build_byte_shape_table() -> np.ndarray:
    ascii_shapes = _match_shape_patterns(pa.array(list(map(chr, range(128)))))
    return np.append(ascii_shapes, np.full(128, _NOT_ASCII, "u1"))


def _match_shape_patterns(words: pa.Array) -> np.ndarray:
    shapes = np.zeros(len(words), "u1")
    for bit, pattern in enumerate(_SHAPE_PATTERNS):
        shapes |= np.asarray(pc.match_substring_regex(words, pattern), "u1") << bit
    return shapes


def token_columns(length: int) -> list[str]:
    """Return the column names for the last ``length`` tokens of an n-gram."""
    return [f"token_{position}" for position in range(length)]


def compute_ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Compute the 64-bit key of each n-gram."""
    keys = ngrams[0].copy()
    for position, tokens in enumerate(ngrams[1:], 1):
        keys ^= tokens << position | tokens >> (64 - position)
    return keys.view(np.int64)


def key_column(length: int, skip: int = 0) -> Column:
    """Build the key column for an n-gram's last ``length`` tokens, excluding the final ``skip``."""
    key = F.lit(0).cast("long")
    for position, token in enumerate(token_columns(length)[skip:], skip):
        rotated = F.shiftleft(token, position).bitwiseOR(
            F.shiftrightunsigned(token, -position % 64)
        )
        key = key.bitwiseXOR(rotated)
    return key


def count_ngrams(
    docs: DataFrame, encoder: NgramEncoder, weights: DuplicateWeights | None = None
) -> DataFrame:
    """Return each n-gram's tokens, raw ``occurrences`` and weighted ``count`` (at least 1)."""
    token_cols = token_columns(encoder.order)

    def sum_by_key(*partials: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        ngrams, *measures = map(np.hstack, zip(*partials))
        codes = (
            pa.array(compute_ngram_keys(ngrams)).dictionary_encode().indices.to_numpy()
        )
        unique_indices = np.empty(codes.max() + 1, np.int64)
        unique_indices[codes] = np.arange(len(codes))
        sums = (np.bincount(codes, measure).astype(np.int64) for measure in measures)
        return ngrams.take(unique_indices, axis=1), *sums

    def flush_counts(partials: list[tuple[np.ndarray, ...]]) -> Iterator[Columns]:
        ngrams, *sums = sum_by_key(*partials)
        columns = dict(
            zip([*token_cols, "occurrences", "weight"], [*ngrams.view(np.int64), *sums])
        )
        for i in range(0, ngrams.shape[1], _NGRAMS_PER_BATCH):
            yield {
                name: values[i : i + _NGRAMS_PER_BATCH]
                for name, values in columns.items()
            }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in slices(batches, "text"):
            ngrams, offsets = encoder.ngrams(TokenizedTexts.of(batch["text"]))
            weight = batch["weight"].to_numpy()
            pending.append(
                sum_by_key(
                    (ngrams, np.ones(offsets[-1]), weight.repeat(np.diff(offsets)))
                )
            )
            if sum(ngrams.shape[1] for ngrams, *_ in pending) > _MAX_PENDING_NGRAMS:
                yield from flush_counts(pending)
                pending = []
        if pending:
            yield from flush_counts(pending)

    schema = ", ".join(
        f"{name} long" for name in [*token_cols, "occurrences", "weight"]
    )
    unweighted = docs.select(text_or_empty(), F.lit(WEIGHT_SCALE).alias("weight"))
    partial_counts = map_partitions(
        weights.texts(docs) if weights else unweighted, count_partition, schema
    )
    # Near-duplicate weights sum to about 1. Round to nearest so a small excess does not count as 2.
    count = F.greatest(F.floor(F.sum("weight") / WEIGHT_SCALE + 0.5), F.lit(1))
    # Counts are pre-aggregated per task, so repartition first to skip Spark's map-side aggregation.
    grouped = partial_counts.repartition(*token_cols).groupBy(*token_cols)
    return grouped.agg(F.sum("occurrences").alias("occurrences"), count.alias("count"))
