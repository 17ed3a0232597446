"""Per-bucket trigram counting and scoring, and the compressed format used to shuffle trigrams.

Trigrams are bucketed by their middle token, which their context and their suffix have in common, so
nearly all Kneser-Ney statistics are local to a bucket. The exceptions are the *shared sums*, which
are aggregated across buckets: the count of each last token, and the statistics of contexts whose
middle token is so frequent that it is split across buckets by the following token.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stocktide.llm.arrays import lengths_to_offsets, stable_order
from stocktide.llm.copy_weights import WEIGHT_SCALE

# Frequent tokens have short codes between ``END`` and ``UNLISTED``. Others use their 64-bit value.
BEGIN, END, UNLISTED = 0, 1, 2**16 - 1
# Shared sums are keyed by two codes. These two are safe sentinels, as neither is ever a middle token.
LAST_TOKEN, _MIDDLE_TOKEN = END, UNLISTED

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS, _KEY_BITS = 31, 63
_ODD_FACTOR = 0x9E3779B1
_HEADER_BYTES = 12
# Number of n-grams scored per chunk, sized to fit in the CPU cache.
_CACHED_NGRAMS = 2**14
_USUAL_WAVES, _MAX_WAVES = 6, 16
_MIN_BUCKETS_PER_WAVE = 6
# Relative storage size of trigrams whose middle token has a short or a long code.
_SHORT_ROOM, _LONG_ROOM = 1, 2


@dataclass(frozen=True)
class BucketAssignment:
    """Mapping from each short middle code to its ``first`` bucket and its number of ``parts``.

    Out-of-vocabulary tokens share the parts of ``UNLISTED``, with each token in exactly one part.
    """

    first: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, code_counts: np.ndarray, bucket_capacity: int) -> BucketAssignment:
        """Fill buckets sequentially, splitting only the codes that exceed a bucket's capacity."""
        first = np.zeros(UNLISTED + 1, np.int32)
        parts = np.zeros(UNLISTED + 1, np.int32)
        num_buckets = remaining = 0
        for code in np.flatnonzero(code_counts).tolist():
            count = int(code_counts[code])
            parts[code] = num_parts = -(-count // bucket_capacity)
            if count > remaining:
                num_buckets = num_buckets + num_parts
                remaining = bucket_capacity
            first[code], remaining = num_buckets - num_parts, remaining - count
        return cls(first, parts)

    @property
    def buckets(self) -> int:
        """The number of tasks that count trigrams."""
        return max(int((self.first + self.parts).max()), 1)

    @property
    def shards(self) -> int:
        """The number of tasks that aggregate the shared sums."""
        return -(-self.buckets // 4)

    def waves(self, merge_factor: int = 1) -> list[range]:
        """Split the buckets into waves of similar data size, coalesced by ``merge_factor``.

        More buckets mean smaller payloads that compress less well, so more waves are used.
        """
        target = min(
            max(isqrt(self.buckets // _MIN_BUCKETS_PER_WAVE), _USUAL_WAVES), _MAX_WAVES
        )
        num_waves = max(
            min(target // merge_factor, self.buckets // _MIN_BUCKETS_PER_WAVE), 1
        )
        num_long = self.parts[UNLISTED]
        offsets = lengths_to_offsets(
            np.repeat([_SHORT_ROOM, _LONG_ROOM], [self.buckets - num_long, num_long])
        )
        bounds = np.searchsorted(
            offsets, offsets[-1] * np.arange(num_waves + 1) // num_waves
        )
        return [range(*span) for span in pairwise(bounds.tolist())]

    def is_split(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the middle tokens that are split across multiple buckets."""
        return (self.parts.take(to_short_codes(codes)) > 1) & (codes < UNLISTED)

    def parts_of(self, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return each trigram's part index. Parts are numbered consecutively across all codes."""
        short_codes = to_short_codes(middle)
        offsets = self._first_parts.take(short_codes)
        parts = self.parts.take(short_codes)
        if parts.max(initial=1) == 1:
            return offsets
        return offsets + (
            _hash_codes(np.where(middle < UNLISTED, last, middle)) * parts >> _HASH_BITS
        )

    @cached_property
    def _first_parts(self) -> np.ndarray:
        return lengths_to_offsets(self.parts)


class TrigramEntries(NamedTuple):
    """Trigrams stored as rows of first, middle and last short ``codes``, with their ``weights``.

    ``unlisted`` holds the 64-bit token for each ``UNLISTED`` code, in row-major order.
    """

    codes: np.ndarray
    unlisted: np.ndarray
    weights: np.ndarray

    @classmethod
    def unpack(cls, packed: bytes) -> TrigramEntries:
        """Deserialize entries produced by ``pack``."""
        width, size, payload = _decompress(packed)
        codes, weights, tokens = np.split(payload, [6 * size, (6 + width) * size])
        return cls(
            _merge_byte_planes(codes, 2).reshape(3, size),
            tokens.view("<u8"),
            _merge_byte_planes(weights, width),
        )

    def pack(self) -> bytes:
        """Serialize the entries with lossless compression."""
        width = int(self.weights.max()).bit_length() // 8 + 1
        planes = [
            *_split_byte_planes(self.codes.ravel(), 2),
            *_split_byte_planes(self.weights, width),
        ]
        return _compress(width, len(self.weights), [*planes, self.unlisted])


class NgramBucket:
    """Unigram, bigram and trigram counts for one bucket, built from each text block's entries.

    All data is sorted by code, so results do not depend on the order in which entries arrive.
    """

    def __init__(
        self, batches: Sequence[TrigramEntries], assignment: BucketAssignment
    ) -> None:
        codes, (first, middle, last) = _index_codes(batches)
        self._bits = bits = len(codes).bit_length()
        mask = 2**bits - 1
        pairs = middle.astype(np.int64) << bits | last
        # If three codes do not fit in one sort key, replace the (middle, last) pair with its rank.
        pair_keys = pairs - pairs.min() if 3 * bits <= _KEY_BITS else distinct(pairs)[1]
        # The low bits of a key may be sorted last, so spread out the codes of frequent tokens.
        self._order = stable_order(pair_keys << bits | first * _ODD_FACTOR & mask)
        pairs = pairs.take(self._order)
        first = first.take(self._order)
        self._bounds = find_run_boundaries(pairs, first)
        self._first = first.take(self._bounds[:-1])
        bigrams, self._suffix = _factorize_sorted(pairs.take(self._bounds[:-1]))
        middle_ids, self._middle = _factorize_sorted(bigrams >> bits)
        continuation_counts = np.bincount(bigrams & mask)
        last_ids = np.flatnonzero(continuation_counts > 0)
        self._last = (np.cumsum(continuation_counts > 0) - 1).take(bigrams & mask)

        weights = np.concatenate([entries.weights for entries in batches]).take(
            self._order
        )
        weights = np.diff(lengths_to_offsets(weights).take(self._bounds))
        # Near-duplicate weights sum to about one. Round so a slight excess does not count as two.
        self.trigram_counts = np.maximum(
            (weights + WEIGHT_SCALE // 2) // WEIGHT_SCALE, 1
        )
        # Lower orders use continuation counts: the number of distinct tokens preceding an n-gram.
        self.bigram_counts = np.bincount(self._suffix)
        self._preceded = continuation_counts.take(last_ids)

        tokens = codes.take(last_ids)
        kinds = np.full(len(last_ids), LAST_TOKEN, np.uint64)
        # A split token has dedicated buckets, so either all contexts are shared or none are.
        self._is_split = assignment.is_split(middle_ids[:1]).any()
        if self._is_split:
            first_codes = codes.take(self._contexts[0] & mask)
            tokens = np.hstack([tokens, codes[middle_ids], first_codes])
            kinds = np.array([LAST_TOKEN, _MIDDLE_TOKEN, *middle_ids], np.uint64)
            kinds = kinds.repeat([len(last_ids), 1, len(first_codes)])
        shards = _hash_codes(tokens) * assignment.shards >> _HASH_BITS
        self._by_shard = shards.astype(np.min_scalar_type(assignment.shards)).argsort(
            kind="stable"
        )
        self.shared_names = np.stack([tokens, kinds]).take(self._by_shard, axis=1)
        self.shards = shards.take(self._by_shard)

    def shared_sums(self) -> np.ndarray:
        """Return this bucket's partial aggregates, as one column of four values per shared sum."""
        last_sums = np.pad(self._preceded[None], ((0, 3), (0, 0)))
        sums = (
            np.hstack([last_sums, *self._own_sums()]) if self._is_split else last_sums
        )
        return sums.take(self._by_shard, axis=1)

    def held_out(
        self,
        shared_totals: np.ndarray,
        unigram_sums: np.ndarray,
        discounts: Sequence[Sequence[float]],
        uniform_prob: float,
    ) -> np.ndarray:
        """Return the leave-one-out probability of each entry's trigram."""
        sums = np.empty(shared_totals.shape, np.int64)
        for row, totals in zip(sums, shared_totals):
            row[self._by_shard] = totals
        last_sums, *higher_sums = np.hsplit(
            sums, [len(self._preceded), len(self._preceded) + 1]
        )
        middle_sums, context_sums = higher_sums if self._is_split else self._own_sums()
        zeros = np.zeros(last_sums.shape[1], np.int64)
        orders = (
            (last_sums[0], unigram_sums[:, None], zeros, zeros),
            (self.bigram_counts, middle_sums, self._middle, self._last),
            (self.trigram_counts, context_sums, self._contexts[1], self._suffix),
        )
        probs = np.full((2, 1), uniform_prob)
        for (count, (total, *count_of_counts), context, suffix), order_discounts in zip(
            orders, discounts
        ):
            backoff_mass = sum(
                n * discount for n, discount in zip(count_of_counts, order_discounts)
            )
            lower_probs = probs
            probs = np.empty((2, len(count)))
            for start in range(0, len(count), _CACHED_NGRAMS):
                chunk = slice(start, start + _CACHED_NGRAMS)
                args = (
                    total.take(context[chunk]),
                    backoff_mass.take(context[chunk]),
                    *lower_probs.take(suffix[chunk], 1),
                )
                probs[0, chunk], probs[1, chunk] = _interpolate_probabilities(
                    count[chunk], order_discounts, *args
                )
        held_out = np.empty(len(self._order))
        held_out[self._order] = probs[1].repeat(np.diff(self._bounds))
        return held_out

    @cached_property
    def _contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct context keys (first code in the low bits) and each trigram's context index."""
        return distinct(self._middle.take(self._suffix) << self._bits | self._first)

    def _own_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket-local statistics for one-token and two-token contexts."""
        middle_sums = _compute_context_stats(self._middle, self.bigram_counts)
        return middle_sums, _compute_context_stats(
            self._contexts[1], self.trigram_counts
        )


def pack(matrix: np.ndarray, width: int = 3) -> bytes:
    """Losslessly compress a matrix of 64-bit values, most of which fit in ``width`` bytes."""
    values = matrix.ravel().view("<u8")
    limit = 256**width - 1
    clipped = np.minimum(values, limit).astype(
        "<u4" if width <= 4 else "<u8", copy=False
    )
    overflow = values.take(np.flatnonzero(clipped == limit))
    return _compress(*matrix.shape, [*_split_byte_planes(clipped, width), overflow])


def unpack(packed: bytes, width: int = 3) -> np.ndarray:
    """Decompress a matrix packed with the same ``width`` into unsigned 64-bit values."""
    num_rows, num_cols, payload = _decompress(packed)
    values = _merge_byte_planes(payload[: width * num_rows * num_cols], width)
    overflow_idx = np.flatnonzero(values == 256**width - 1)
    values = values.astype("<u8", copy=False)
    values[overflow_idx] = payload[width * len(values) :].view("<u8")
    return values.reshape(num_rows, num_cols)


def to_short_codes(codes: np.ndarray) -> np.ndarray:
    """Return the codes as int64, with long codes replaced by ``UNLISTED``."""
    return np.minimum(codes, UNLISTED).astype(np.uint64, copy=False).view(np.int64)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    if keys.max(initial=0) < len(keys):
        is_present = np.zeros(len(keys), bool)
        is_present[keys] = True
        return (
            np.flatnonzero(is_present).astype(keys.dtype),
            (np.cumsum(is_present) - 1)[keys],
        )
    order = stable_order(keys)
    inverse = np.empty(len(keys), np.int64)
    unique_keys, inverse[order] = _factorize_sorted(keys.take(order))
    return unique_keys, inverse


def _factorize_sorted(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``distinct``, for keys that are already sorted."""
    is_new = np.ones(len(sorted_keys), bool)
    is_new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return sorted_keys.take(np.flatnonzero(is_new)), np.cumsum(is_new) - 1


def _index_codes(batches: Sequence[TrigramEntries]) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary (all short codes, then observed long codes) and each token's index."""
    long_codes, long_indices = distinct(
        np.concatenate([entries.unlisted for entries in batches])
    )
    long_indices += UNLISTED + 1
    indices = [entries.codes.astype("u4") for entries in batches]
    bounds = pairwise(
        lengths_to_offsets([len(entries.unlisted) for entries in batches])
    )
    for matrix, (start, end) in zip(indices, bounds):
        matrix.ravel()[np.flatnonzero(matrix == UNLISTED)] = long_indices[start:end]
    dictionary = np.append(np.arange(UNLISTED + 1, dtype=np.uint64), long_codes)
    return dictionary, np.hstack(indices)


def _split_byte_planes(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Split values into byte planes, since bytes of equal significance compress well together."""
    return [(values >> 8 * i).astype("u1") for i in range(width)]


def _merge_byte_planes(planes: np.ndarray, width: int) -> np.ndarray:
    """Reassemble values from ``width`` byte planes, using the smallest dtype that fits."""
    *lower_planes, top_plane = planes.reshape(width, -1)
    values = top_plane.astype(np.min_scalar_type(256**width - 1))
    for plane in reversed(lower_planes):
        values <<= 8
        values |= plane
    return values


def _compress(num_rows: int, num_cols: int, buffers: Sequence[np.ndarray]) -> bytes:
    payload = b"".join(buffers)
    header = np.array([num_rows, num_cols, len(payload)], "<u4").tobytes()
    return header + pa.compress(payload, "zstd", asbytes=True)


def _decompress(packed: bytes) -> tuple[int, int, np.ndarray]:
    num_rows, num_cols, length = np.frombuffer(packed[:_HEADER_BYTES], "<u4").tolist()
    return (
        num_rows,
        num_cols,
        np.frombuffer(pa.decompress(packed[_HEADER_BYTES:], length, "zstd"), "u1"),
    )


def _interpolate_probabilities(
    count: np.ndarray,
    discounts: Sequence[float],
    total: np.ndarray,
    backoff_mass: np.ndarray,
    lower_prob: np.ndarray,
    lower_held_out_prob: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-count and leave-one-out interpolated probabilities of each n-gram."""
    discount, held_out_discount = (
        np.take([0.0, *discounts], n, mode="clip") for n in (count, count - 1)
    )
    # Holding out an n-gram's only occurrence also removes it from the lower-order counts.
    backoff_prob = np.where(count == 1, lower_held_out_prob, lower_prob)
    mass = (
        count
        - 1
        - held_out_discount
        + (backoff_mass - discount + held_out_discount) * backoff_prob
    )
    prob = (count - discount + backoff_mass * lower_prob) / total
    return prob, np.where(total > 1, mass / np.maximum(total - 1, 1), backoff_prob)


def _compute_context_stats(contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each context's total count and its number of n-grams with counts of 1, 2 and 3+."""
    num_contexts = contexts.max() + 1
    sums = np.bincount(
        np.minimum(counts, 3) * num_contexts + contexts, minlength=4 * num_contexts
    )
    np.add.at(sums, contexts, counts)
    return sums.reshape(4, num_contexts)


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    return (codes * _HASH_MULTIPLIER >> 64 - _HASH_BITS).view(np.int64)
