"""A cuckoo filter: a compact probabilistic set that supports deletion and has no false negatives.

Based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). With four 16-bit tags
(fingerprints) per bucket, the false positive rate is about 1 in 10,000. Keys are 128-bit hashes,
passed as rows of two unsigned 64-bit integers.
"""

from __future__ import annotations

import random

import numpy as np

_SLOTS_PER_BUCKET = 4
_EMPTY = 0
_MAX_EVICTIONS = 500
# An odd multiplier that spreads a tag across the bits of a bucket index.
_HASH_MULTIPLIER = 0x5BD1E995


class FilterFullError(Exception):
    """An insert found no free slot. A key was lost in eviction, so the filter must be rebuilt."""


class CuckooFilter:
    """A hash table of tags with a power-of-two number of buckets."""

    def __init__(self, data: bytes) -> None:
        self._table = np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        self._mask = len(self._table) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct keys, with a load factor of at most 50%."""
        num_buckets = 1 << (2 * len(keys) // _SLOTS_PER_BUCKET).bit_length()
        while True:
            cuckoo_filter = cls(
                np.zeros((num_buckets, _SLOTS_PER_BUCKET), "<u2").tobytes()
            )
            try:
                cuckoo_filter.insert(keys)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        """Serialize the filter in the format the constructor accepts."""
        return self._table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        tags, buckets = self._locate(keys)
        stored_tags = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, tags)]]
        )
        return (stored_tags == tags[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Add keys that are not in the filter yet."""
        rng = random.Random(0)
        for tag, bucket in zip(*(part.tolist() for part in self._locate(keys))):
            if self._replace(bucket, _EMPTY, tag):
                continue
            for _ in range(_MAX_EVICTIONS):
                bucket = self._other(bucket, tag)
                if self._replace(bucket, _EMPTY, tag):
                    break
                slot = rng.randrange(_SLOTS_PER_BUCKET)
                self._table[bucket, slot], tag = tag, int(self._table[bucket, slot])
            else:
                raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Remove previously inserted keys. Deleting an absent key may remove another key's tag."""
        for tag, bucket in zip(*(part.tolist() for part in self._locate(keys))):
            if not self._replace(bucket, tag, _EMPTY):
                self._replace(self._other(bucket, tag), tag, _EMPTY)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tags = keys[:, 1] % (2**16 - 1) + 1
        buckets = keys[:, 0] & self._mask
        return tags.astype(np.int64), buckets.astype(np.int64)

    def _other(
        self, bucket: int | np.ndarray, tag: int | np.ndarray
    ) -> int | np.ndarray:
        return (bucket ^ tag * _HASH_MULTIPLIER) & self._mask

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self._table[bucket].tolist()
        if old_tag in tags:
            self._table[bucket, tags.index(old_tag)] = new_tag
        return old_tag in tags
