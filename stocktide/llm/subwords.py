"""Encode text as subword ids using a vocabulary file from the ``tokenizers`` library.

If a tokenizer never merges across word boundaries, a text's token ids are the concatenation of its
words' ids. Each worker therefore encodes a word once and caches the result, which is several
times faster than encoding the full text and produces the same ids.
"""

from __future__ import annotations

import os
from itertools import chain, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from stocktide.llm.arrays import (
    TokenizedTexts,
    find_sorted,
    from_binary,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    take_segments,
    to_binary,
)
from stocktide.llm.tasks import Columns, get_or_create_on_worker
from stocktide.llm.word_measures import WordMeasure

# Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

# A worker clears its word cache once it holds this many ids, about 150 MB in total.
_MAX_CACHED_IDS = 12_000_000
_WORDS_PER_CALL = 2048
# Tokenizers have high per-text overhead, so uncached words are batched into lines with a separator
# after each word. This is safe for words that always have a split point on both sides.
_WORDS_PER_LINE = 64
_SEPARATOR = b" |"
_SEPARABLE_WORD_PATTERN = r"^ [^|]*[!-{]$"
# Plain words go directly to the tokenizer's model if its other stages do not affect these probes.
_PLAIN_WORD_PATTERN = r"^ [a-z]+$"
_PLAIN_PROBES = (ascii_lowercase * 9, *map("".join, product(ascii_lowercase, repeat=2)))
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0xC2, 0x9A, 0xA0, 0x80, 0x81)
# If encoding these word by word changes their ids, the tokenizer is always given whole texts.
_PROBES = (
    "It's  in the\n\n end. \tNew York,\r\n12 3456 e.g., U.S... ok \n",
    " café  au\nlait!\n\nÉ x  ",
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def get_vocabulary_size(tokenizer_file: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values()) + 1


def narrowest_id_type(vocabulary_size: int) -> str:
    """Return the smallest dtype, 16-bit or 32-bit, that fits every id in the vocabulary."""
    return "<u2" if vocabulary_size <= 2**16 else ID_TYPE


def subword_ids(encoder: BroadcastEncoder, id_type: str = ID_TYPE) -> WordMeasure:
    """Build a measure that encodes each text's words plus EOS as ``ids``, normalizing whitespace."""

    def compute_ids(words: TokenizedTexts) -> Columns:
        return {"ids": to_binary(*encoder.encode_words(words, id_type))}

    return WordMeasure(compute_ids, "ids binary")


class BroadcastEncoder:
    """A tokenizer for tasks over ``df``. It is broadcast, so executors need no access to its file."""

    def __init__(self, df: DataFrame, tokenizer_file: str, eos_id: int) -> None:
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._definition = df.sparkSession.sparkContext.broadcast(tokenizer_json)
        self._end_id = eos_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the EOS id after each text, and per-text offsets."""
        return self._closed(*self._of_worker().encode(texts))

    def encode_words(
        self, words: TokenizedTexts, id_type: str = ID_TYPE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but for pre-tokenized texts. Each word is prefixed with one space."""
        prefixed_words = pc.binary_join_element_wise("", words.distinct, " ")
        word_token_ids, offsets = self._of_worker().encode(prefixed_words)
        return self._closed(*words.spelled(word_token_ids.astype(id_type), offsets))

    def _of_worker(self) -> CachingWordEncoder:
        tokenizer_json = self._definition.value
        return get_or_create_on_worker(
            tokenizer_json, lambda: CachingWordEncoder(tokenizer_json)
        )

    def _closed(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class CachingWordEncoder:
    """A tokenizer with a bounded cache of word encodings, indexed by arrays sorted by hash."""

    def __init__(
        self, tokenizer_json: str, max_remembered_ids: int = _MAX_CACHED_IDS
    ) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._limit = max_remembered_ids
        self._forget()
        probes = pa.array(_PROBES)
        wordwise_ids, _ = _tokenize(self._tokenizer, _pretokenize(probes)[0])
        self._wordwise = np.array_equal(
            wordwise_ids, _tokenize(self._tokenizer, probes)[0]
        )
        self._plain_tokenizer = _simplify_for_plain_words(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        if not self._wordwise:
            return _tokenize(self._tokenizer, texts)
        words, text_offsets = _pretokenize(texts)
        encoded = words.dictionary_encode()
        starts, lengths = self._recall(encoded.dictionary)
        word_token_ids = self._ids[concat_ranges(starts, lengths)]
        ids, offsets = take_segments(
            word_token_ids, lengths_to_offsets(lengths), encoded.indices.to_numpy()
        )
        return ids, offsets[text_offsets]

    def _forget(self) -> None:
        self._hashes, self._checks = np.empty(0, np.uint64), np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and length of each distinct word's ids, caching any misses."""
        if len(self._ids) + len(self._hashes) > self._limit:
            self._forget()
        hashes, check_hashes = hash_strings(words).T
        order = np.argsort(hashes)
        positions = find_sorted(self._hashes, hashes[order])
        hits = order[positions >= 0]
        candidates = self._entries[positions[positions >= 0]]
        entries = np.full(len(words), -1)
        entries[hits] = np.where(
            self._checks[candidates] == check_hashes[hits], candidates, -1
        )

        misses = order[entries[order] < 0]
        entries[misses] = len(self._checks) + np.arange(len(misses))
        ids, offsets = self._tokenize_words(words.take(misses))
        insertion_points = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[misses])
        self._entries = np.insert(self._entries, insertion_points, entries[misses])
        _extend(self._checks, check_hashes[misses])
        _extend(self._offsets, offsets[1:] + len(self._ids))
        _extend(self._ids, ids)
        return (
            self._offsets[entries],
            self._offsets[entries + 1] - self._offsets[entries],
        )

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets, using the fastest safe method for each word."""
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        is_separable = np.asarray(
            pc.match_substring_regex(words, _SEPARABLE_WORD_PATTERN)
        )
        group_indices = [
            np.flatnonzero(mask)
            for mask in (is_plain, is_separable & ~is_plain, ~is_separable)
        ]
        ids, offsets = zip(
            _tokenize_in_lines(self._plain_tokenizer, words.take(group_indices[0])),
            _tokenize_in_lines(self._tokenizer, words.take(group_indices[1])),
            _tokenize(self._tokenizer, words.take(group_indices[2])),
        )
        lengths = np.concatenate([np.diff(group_offsets) for group_offsets in offsets])
        inverse_order = np.argsort(np.concatenate(group_indices))
        return take_segments(
            np.concatenate(ids), lengths_to_offsets(lengths), inverse_order
        )


def _extend(array: np.ndarray, values: np.ndarray) -> None:
    """Append in place, which usually avoids a copy. The array must not have any views."""
    old_length = len(array)
    array.resize(old_length + len(values), refcheck=False)
    array[old_length:] = values


def _simplify_for_plain_words(tokenizer: Tokenizer) -> Tokenizer:
    simplified = Tokenizer(tokenizer.model)
    simplified.pre_tokenizer = WhitespaceSplit()
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probes = pa.array(
        [f" {word.strip().lower()}" for word in chain(_PLAIN_PROBES, added_tokens)]
    )
    probes = probes.filter(pc.match_substring_regex(probes, _PLAIN_WORD_PATTERN))
    ids_match = np.array_equal(
        _tokenize(simplified, probes)[0], _tokenize(tokenizer, probes)[0]
    )
    return simplified if ids_match else tokenizer


def _tokenize(
    tokenizer: Tokenizer, texts: pa.Array, batch_size: int = _WORDS_PER_CALL
) -> tuple[np.ndarray, np.ndarray]:
    raw_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ids, lengths = [], []
    for start in range(0, len(raw_texts), batch_size):
        strings = [
            text.decode(errors="replace") for text in raw_texts[start:][:batch_size]
        ]
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        batch_ids = [encoding.ids for encoding in encodings]
        ids.extend(chain.from_iterable(batch_ids))
        lengths.extend(map(len, batch_ids))
    return np.array(ids, ID_TYPE), lengths_to_offsets(np.array(lengths, np.int64))


def _tokenize_in_lines(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize words in lines, falling back to ``_tokenize`` unless a single id delimits them."""
    data, offsets = from_binary(
        pc.binary_join_element_wise(words, _SEPARATOR, b""), "u1"
    )
    lines = to_binary(data, np.append(offsets[:-1:_WORDS_PER_LINE], offsets[-1]))
    ids, _ = _tokenize(tokenizer, lines, _WORDS_PER_CALL // _WORDS_PER_LINE)
    separator_ids, _ = _tokenize(tokenizer, pa.array([_SEPARATOR]))
    word_ends = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(word_ends) != len(words):
        return _tokenize(tokenizer, words)
    return np.delete(ids, word_ends), lengths_to_offsets(
        np.diff(word_ends, prepend=-1) - 1
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words with their leading whitespace, and the index of each text's first word.

    A period or comma after a letter starts a new word, which greatly reduces word cardinality.
    """
    data, offsets = from_binary(texts, "u1")
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _WIDE_SPACE_BYTES
    )
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_boundary[punct_positions] = (data[punct_positions - 1] | 0x20) - np.uint8(
        ord("a")
    ) < 26
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)
