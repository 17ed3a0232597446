"""Per-task aggregation of a block of texts: sort their trigrams by bucket and merge duplicates.

Three short codes and a text index pack into 64 bits, so trigrams of listed tokens are sorted as
plain integers. Only trigrams with an unlisted token need separate columns reordered after the sort.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktide.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    stable_order,
)
from stocktide.llm.trigram_buckets import (
    BEGIN,
    END,
    UNLISTED,
    BucketAssignment,
    TrigramEntries,
    find_run_boundaries,
    to_short_codes,
)

# Each text is padded with two leading BEGIN markers and one trailing END marker.
_BOUNDARY_PADDING = {
    "low": (bytes([BEGIN, BEGIN]), bytes([END])),
    "high": (bytes(2), bytes(1)),
}
_TIE_BITS = 10

_Arrays = tuple[np.ndarray, ...]


def encode_token_bytes(
    batch: pa.RecordBatch | Mapping[str, pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Combine the ``low`` and ``high`` bytes into short codes, returned with per-text offsets."""
    (low, offsets), (high, _) = (
        from_binary(batch[name], "u1") for name in ("low", "high")
    )
    return high.astype(np.uint16) << 8 | low, offsets


class TrigramBlock:
    """Buffers the trigrams of up to ``max_texts`` texts for one wave (a range of buckets)."""

    def __init__(self, assignment: BucketAssignment, wave: range) -> None:
        bucket_offsets = np.searchsorted(
            concat_ranges(assignment.first, assignment.parts), [*wave, wave.stop]
        )
        self._dealing, self._wave = assignment, wave
        # Part indices are relative to the wave's first part, and each maps to one middle code.
        self._first_part = bucket_offsets[0]
        self._cuts = bucket_offsets - bucket_offsets[0]
        self._middles = np.arange(2**16, dtype="u2").repeat(assignment.parts)[
            bucket_offsets[0] : bucket_offsets[-1]
        ]
        self._text_bits = 32 - len(self._middles).bit_length()
        self.max_texts = 2**self._text_bits
        self._clear()

    def add(self, batch: pa.RecordBatch) -> None:
        """Add a batch of texts, given as stored token codes with a ``weight`` column."""
        short_codes, offsets = encode_token_bytes(
            {
                name: _add_boundary_markers(batch[name], name)
                for name in _BOUNDARY_PADDING
            }
        )
        middles = short_codes[1:-1]
        is_rare = short_codes == UNLISTED
        is_candidate = (
            (middles >= self._middles[0])
            & (middles <= self._middles[-1])
            & (short_codes[2:] != BEGIN)
        )
        has_rare = is_rare[:-2] | is_rare[1:-1] | is_rare[2:]

        parts, first, _, last, text_indices = self._trigrams(
            short_codes, is_candidate & ~has_rare, offsets
        )
        self._listed.append(
            ((parts << 16 | last) << 16 | first) << self._text_bits | text_indices
        )
        self.trigrams += len(text_indices)

        codes = short_codes.astype(np.uint64)
        codes[np.flatnonzero(is_rare)] = from_binary(batch["rare"], "<u8")[0]
        parts, first, middle, last, text_indices = self._trigrams(
            codes, is_candidate & has_rare, offsets
        )
        keys = (parts << 16 | to_short_codes(last)) << _TIE_BITS
        keys |= (first + middle + last).view(np.int64) & 2**_TIE_BITS - 1
        self._others.append((keys, first, middle, last, text_indices))
        self.trigrams += len(text_indices)

        # Copy the weights, since a view would keep the whole batch in memory.
        self._weights.append(batch["weight"].to_numpy().copy())
        self.texts += batch.num_rows

    def drain(self) -> Iterator[tuple[int, TrigramEntries, np.ndarray]]:
        """Flush the block, yielding each bucket with its entries and each occurrence's text index.

        Text indices are shifted left by one bit, and the low bit flags an entry's first occurrence.
        """
        if not self.texts:
            return
        weights = np.concatenate(self._weights)
        listed_groups = self._by_bucket(weights, *self._merged_listed())
        unlisted_groups = self._by_bucket(weights, *self._merged_others())
        self._clear()
        for bucket, *groups in zip(self._wave, listed_groups, unlisted_groups):
            (short_codes, full_codes), weight_sums, flagged_indices = zip(*groups)
            if short_codes.size or full_codes.size:
                codes = np.hstack(
                    [short_codes, np.minimum(full_codes, UNLISTED).astype("u2")]
                )
                unlisted_codes = full_codes.take(np.flatnonzero(full_codes >= UNLISTED))
                yield bucket, TrigramEntries(
                    codes, unlisted_codes, np.hstack(weight_sums)
                ), np.hstack(flagged_indices)

    def _clear(self) -> None:
        self._listed, self._others, self._weights = [], [], []
        self.texts = self.trigrams = 0

    def _trigrams(
        self, codes: np.ndarray, mask: np.ndarray, offsets: np.ndarray
    ) -> _Arrays:
        """Return the part, three codes and text index of each selected trigram in the wave."""
        starts = np.flatnonzero(mask)
        middle, last = codes[1:].take(starts), codes[2:].take(starts)
        parts = self._dealing.parts_of(middle, last) - self._first_part
        is_in_wave = (parts >= 0) & (parts < len(self._middles))
        if not is_in_wave.all():
            indices = np.flatnonzero(is_in_wave)
            starts, parts, middle, last = (
                array.take(indices) for array in (starts, parts, middle, last)
            )
        trigram_counts = np.diff(np.searchsorted(starts, offsets))
        text_indices = np.arange(
            self.texts, self.texts + len(trigram_counts), dtype="u4"
        ).repeat(trigram_counts)
        return parts, codes.take(starts), middle, last, text_indices

    def _merged_listed(self) -> _Arrays:
        """Return each occurrence's text index and the merged entries' boundaries, parts and codes."""
        keys = np.concatenate(self._listed).view(np.uint64)
        keys.sort()
        text_indices = keys.astype("u4") & self.max_texts - 1
        keys >>= self._text_bits
        boundaries = find_run_boundaries(keys)
        keys = keys.take(boundaries[:-1]).view(np.int64)
        parts = keys >> 32
        last = (keys >> 16).astype("u2")
        first = keys.astype("u2")
        return (
            text_indices,
            boundaries,
            parts,
            np.stack([first, self._middles.take(parts), last]),
        )

    def _merged_others(self) -> _Arrays:
        """Like ``_merged_listed``, but sort key collisions can leave some duplicates unmerged."""
        keys, *codes, text_indices = zip(*self._others)
        keys = np.concatenate(keys)
        order = stable_order(keys)
        codes = [np.concatenate(chunks).take(order) for chunks in codes]
        boundaries = find_run_boundaries(*codes)
        parts = keys.take(order.take(boundaries[:-1])) >> 16 + _TIE_BITS
        codes = np.stack([column.take(boundaries[:-1]) for column in codes])
        return np.concatenate(text_indices).take(order), boundaries, parts, codes

    def _by_bucket(
        self,
        weights: np.ndarray,
        text_indices: np.ndarray,
        boundaries: np.ndarray,
        parts: np.ndarray,
        codes: np.ndarray,
    ) -> list[_Arrays]:
        """Split the codes, their summed weights and the flagged text indices by bucket."""
        weight_sums = np.diff(
            lengths_to_offsets(weights.take(text_indices)).take(boundaries)
        )
        flagged_indices = text_indices << 1
        flagged_indices[boundaries[:-1]] |= 1
        return [
            (
                codes[:, start:end],
                weight_sums[start:end],
                flagged_indices[boundaries[start] : boundaries[end]],
            )
            for start, end in pairwise(np.searchsorted(parts, self._cuts).tolist())
        ]


def _add_boundary_markers(column: pa.Array, name: str) -> pa.Array:
    prefix, suffix, separator = pa.array([*_BOUNDARY_PADDING[name], b""], column.type)
    return pc.binary_join_element_wise(prefix, column, suffix, separator)
