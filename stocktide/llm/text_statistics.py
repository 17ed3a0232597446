"""Text quality statistics, vectorized over a slice of complete texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktide.llm.arrays import (
    TokenizedTexts,
    from_binary,
    sum_segments,
    mix64,
    stable_order,
)

SYMBOLS = "#*$%&|<>"
BASE_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_WINDOW_WORDS = 3
_SLOTS_PER_WORD, _SLOT_BITS = 4, 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def compute_base_statistics(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": count_characters(words, SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def count_characters(words: TokenizedTexts, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text's words."""
    byte_mask = np.zeros(256, bool)
    byte_mask[list(characters.encode("ascii"))] = True
    data, offsets = from_binary(words.distinct, "u1")
    return words.total(sum_segments(byte_mask[data], offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    keys = np.sort((text_indices << 32 | codes)[has_word[codes]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by a window that repeats within its text, comparing 64-bit hashes."""
    text_indices = words.owners
    num_windows = max(len(text_indices) - _WINDOW_WORDS + 1, 0)
    is_within_text = text_indices[:num_windows] == text_indices[_WINDOW_WORDS - 1 :]
    starts = np.flatnonzero(
        is_within_text & _flag_duplicate_candidates(words, num_windows)
    )
    hashes = mix64(text_indices.take(starts) << 32 | words.codes.take(starts))
    for shift in range(1, _WINDOW_WORDS):
        hashes = mix64(hashes + words.codes.take(starts + shift).astype(np.uint64))
    order = stable_order(hashes)
    starts = starts.take(order)
    duplicates = np.flatnonzero(np.diff(hashes.take(order)) == 0)
    is_covered = np.zeros(len(text_indices), bool)
    for shift in range(_WINDOW_WORDS):
        is_covered[starts[duplicates] + shift] = is_covered[
            starts[duplicates + 1] + shift
        ] = True
    return sum_segments(is_covered, words.offsets)


def _flag_duplicate_candidates(words: TokenizedTexts, num_windows: int) -> np.ndarray:
    """Flag windows that collide in a hash table, as duplicate windows within a text always do.

    Most windows do not collide and need no sorting. A text's slots are adjacent for cache locality.
    """
    hashes = np.zeros(num_windows, np.uint32)
    codes = words.codes.astype(np.uint32)
    for shift in range(_WINDOW_WORDS):
        hashes += codes[shift : shift + num_windows]
        hashes *= _HASH_MULTIPLIER
    slots = (words.offsets[:-1] * _SLOTS_PER_WORD).repeat(words.counts)[:num_windows]
    slots += hashes >> 32 - _SLOT_BITS
    window_indices = np.arange(num_windows, dtype=np.uint32)
    hash_table = np.empty(slots.max(initial=0) + 1, np.uint32)
    hash_table[slots] = window_indices
    stored_indices = hash_table.take(slots)
    has_collision = stored_indices != window_indices
    has_collision[stored_indices.take(np.flatnonzero(has_collision))] = True
    return has_collision
