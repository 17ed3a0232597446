"""Helpers for a batch of texts stored as flat arrays, with one contiguous segment per text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def pad_segments(
    values: np.ndarray, lengths: np.ndarray, pad_widths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Pad around segments with ``fill_value``. There is one more pad width than segments."""
    spans = np.empty(len(lengths) + len(pad_widths), np.int64)
    spans[0::2], spans[1::2] = pad_widths, lengths
    is_value = np.repeat(np.arange(len(spans)) % 2 == 1, spans)
    result = np.full(len(is_value), fill_value, values.dtype)
    result[is_value] = values
    return result


def take_segments(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather segments by index, copying each as one block, and return the values and offsets."""
    return from_binary(
        _as_large_binary(values, offsets).take(indices), values.dtype.str
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit dtype. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys.

    Sorting values is far faster than argsort, so each index is packed into the low bits of its key.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 63, 0)
    order = (keys >> dropped_bits).astype(np.int64, copy=False)
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= 2**index_bits - 1
    if dropped_bits:
        # Large keys lost their low bits to make room for the indices, which rarely affects order.
        nearly_sorted = keys.take(order)
        if (nearly_sorted[1:] < nearly_sorted[:-1]).any():
            return order[np.argsort(nearly_sorted, kind="stable")]
    return order


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment's bytes as one Arrow binary value."""
    return _as_large_binary(values, offsets).cast(pa.binary())


def from_binary(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a non-null string or binary column into a flat array and its segment offsets."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each string as a row of two uint64 values."""
    digests = map(
        xxhash.xxh3_128_digest, strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(digests, "S16", len(strings)).view("<u8").reshape(-1, 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        counts = sum_segments(
            is_word, lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        )
        encoded = (
            tokens if is_word.all() else tokens.filter(is_word)
        ).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per distinct word, over each text's words."""
        return sum_segments(np.asarray(vocab_values)[self.codes], self.offsets)

    def spelled(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word to its segment of ``values``; return the flat array and text offsets."""
        expanded, word_offsets = take_segments(values, offsets, self.codes)
        return expanded, word_offsets[self.offsets]


def _as_large_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
