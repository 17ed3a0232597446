import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stocktide.llm.copy_weights import WEIGHT_SCALE
from stocktide.llm.held_out import _send_trigrams
from stocktide.llm.trigram_buckets import (
    BEGIN,
    END,
    UNLISTED,
    NgramBucket,
    BucketAssignment,
    TrigramEntries,
    unpack,
)

TOKENS = np.array([2, 3, 256, 257, UNLISTED - 1, 2**16, 2**40, 2**64 - 1], np.uint64)


def encode_and_plan_buckets(
    texts, row_ids, weights, bucket_trigrams, binary_type=pa.binary()
):
    """Encode tokenized texts as a record batch and return it with its bucket assignment."""
    short_codes = [np.minimum(text, UNLISTED).astype("<u2") for text in texts]
    columns = {
        "row": row_ids,
        "weight": weights,
        "low": pa.array([codes.tobytes()[0::2] for codes in short_codes], binary_type),
        "high": pa.array([codes.tobytes()[1::2] for codes in short_codes], binary_type),
        "rare": pa.array(
            [text[text > UNLISTED].tobytes() for text in texts], binary_type
        ),
    }
    code_counts = np.bincount(np.hstack(short_codes), minlength=2**16)
    code_counts[BEGIN] = len(texts)
    return pa.record_batch(columns), BucketAssignment.of(code_counts, bucket_trigrams)


def assert_trigrams_preserved(
    texts, row_ids, weights, bucket_trigrams, binary_type=pa.binary()
):
    expected_counts = Counter()
    expected_weights = Counter()
    for text, row_id, weight in zip(texts, row_ids, weights):
        tokens = [BEGIN, BEGIN, *text.tolist(), END]
        for trigram in zip(tokens, tokens[1:], tokens[2:]):
            expected_counts[trigram, row_id] += 1
            expected_weights[trigram] += weight

    batch, assignment = encode_and_plan_buckets(
        texts, row_ids, weights, bucket_trigrams, binary_type
    )
    actual_counts = Counter()
    actual_weights = Counter()
    bucket_by_suffix = {}
    for wave in assignment.waves():
        for messages in _send_trigrams(
            assignment, wave, bucket_trigrams, True, [batch[:7], batch[7:]]
        ):
            count_columns = (
                messages[name][0::2] for name in ("receiver", "sender", "content")
            )
            for bucket_id, row_id, packed, markers in zip(
                *count_columns, messages["content"][1::2]
            ):
                entries, (markers,) = TrigramEntries.unpack(packed), unpack(
                    markers
                ).astype(int)
                tokens = entries.codes.astype(np.uint64)
                tokens[tokens == UNLISTED] = entries.unlisted
                trigrams = list(zip(*tokens.tolist()))
                for trigram, weight in zip(trigrams, entries.weights.tolist()):
                    actual_weights[trigram] += weight
                    assert (
                        bucket_by_suffix.setdefault(trigram[1:], bucket_id) == bucket_id
                    )
                occurrences = zip(
                    np.cumsum(markers & 1) - 1, (row_id + (markers >> 1)).tolist()
                )
                actual_counts.update(
                    (trigrams[index], text_id) for index, text_id in occurrences
                )
    assert actual_counts == expected_counts
    assert actual_weights == expected_weights


@pytest.mark.parametrize("binary", [pa.binary(), pa.large_binary()])
@pytest.mark.parametrize("bucket_trigrams", [20, 500, 10**6])
def test_each_trigram_is_routed_to_one_bucket_with_row_ids_and_weights(
    bucket_trigrams, binary
):
    rng = np.random.default_rng(0)
    texts = [rng.choice(TOKENS, n % 25) for n in range(120)]
    row_ids = [n + 2**33 * (n // 50) for n in range(120)]
    weights = [WEIGHT_SCALE // (n % 3 + 1) for n in range(120)]
    assert_trigrams_preserved(texts, row_ids, weights, bucket_trigrams, binary)


def test_texts_are_split_into_blocks_when_row_count_exceeds_key_capacity():
    texts = list(np.arange(END + 1, UNLISTED, dtype=np.uint64)[:, None]) + [TOKENS] * 10
    assert_trigrams_preserved(
        texts, list(range(5, len(texts) + 5)), [1] * len(texts), 10**6
    )


def test_sorting_in_vocabulary_trigrams_uses_under_64_bytes_each():
    texts = list(np.random.default_rng(0).integers(2, 30, (500, 1000), np.uint64))
    batch, assignment = encode_and_plan_buckets(
        texts, list(range(500)), [WEIGHT_SCALE] * 500, 10**6
    )
    batches = [batch.slice(start, 50) for start in range(0, 500, 50)]
    tracemalloc.start()
    try:
        assert list(_send_trigrams(assignment, range(1), 10**6, False, batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / 500_000 < 64


@pytest.mark.parametrize("heaviest", [1, 255, 256, WEIGHT_SCALE, 2**32, 2**50])
def test_entries_round_trip_with_weights_of_any_bit_width(heaviest):
    codes = np.array([[BEGIN, UNLISTED], [2, 300], [UNLISTED, END]], "u2")
    entries = TrigramEntries(codes, TOKENS[-2:], np.array([1, heaviest]))
    assert all(map(np.array_equal, TrigramEntries.unpack(entries.pack()), entries))


def test_bucket_counts_ngrams_when_vocabulary_overflows_packed_trigram_key():
    size = 2**21 // 3 + 1
    tokens = np.random.default_rng(0).permutation(3 * size).astype(np.uint64) + 2**20
    base_entries = TrigramEntries(
        np.full((3, size), UNLISTED, "u2"), tokens, np.full(size, WEIGHT_SCALE)
    )
    first, middle, last = tokens[::size]
    extra_tokens = np.array([first, last, middle, middle, last, last])
    extra_entries = TrigramEntries(
        base_entries.codes[:, :2], extra_tokens, base_entries.weights[:2]
    )
    bucket = NgramBucket(
        [base_entries, extra_entries],
        BucketAssignment.of(np.bincount([UNLISTED]), size),
    )
    assert np.bincount(bucket.trigram_counts).tolist() == [0, size, 1]
    assert np.bincount(bucket.bigram_counts).tolist() == [0, size - 1, 1]
