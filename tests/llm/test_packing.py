import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.llm.jobs import WORD_VOCABULARY, packed_pieces
from stocktide.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
    plan_packing,
)
from stocktide.llm.subwords import get_vocabulary_path
from tests.compare import to_sorted_tuples
from tests.llm.corpora import as_bytes, documents, sort_rows, encode_texts


def check_and_count_sequence_tokens(chunks, capacity):
    """Assert that the packing is contiguous and within capacity, and return tokens per sequence."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(chunks):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    assert all(n_tokens <= capacity for n_tokens in token_counts.values())
    return list(token_counts.values())


def planned_pieces(histogram, capacity):
    plan = plan_packing(histogram, capacity)
    ranks = Counter((p.length, p.first_rank + n) for p in plan for n in range(p.pieces))
    assert ranks == {
        (length, rank): 1
        for length, count in histogram.items()
        for rank in range(count)
    }
    return [
        (p.first_sequence + n, p.offset, p.length)
        for p in plan
        for n in range(p.pieces)
    ]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
@settings(deadline=None, database=None, derandomize=True)
def test_plan_assigns_every_chunk_without_overlap(histogram):
    check_and_count_sequence_tokens(planned_pieces(histogram, 32), 32)


def test_plan_fills_shortest_pack_first_and_groups_equal_length_chunks():
    assert check_and_count_sequence_tokens(
        planned_pieces({7: 1, 6: 1, 3: 1}, 10), 10
    ) == [7, 9]
    assert check_and_count_sequence_tokens(planned_pieces({2: 10}, 10), 10) == [10, 10]
    assert len(plan_packing({3: 10**12, 7: 10**12}, 10)) == 2
    with pytest.raises(ValueError, match="1 to 10"):
        plan_packing({11: 1}, 10)


def test_each_token_belongs_to_exactly_one_chunk(
    spark, rows, corpus_dir, as_on_a_cluster
):
    packed_df = packed_pieces(spark, corpus_dir)
    expected = [
        (row[0], start, zlib.crc32(as_bytes(ids[start : start + 2048])), len(ids))
        for row, ids in zip(
            rows, encode_texts(WORD_VOCABULARY, [row[1] for row in rows], 1)
        )
        for start in range(0, len(ids), 2048)
    ]
    assert to_sorted_tuples(
        packed_df, "doc_id", "start", "ids_crc32", "doc_tokens"
    ) == sort_rows(expected)
    check_and_count_sequence_tokens(
        to_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 2048
    )


def test_sample_needs_under_one_percent_padding(spark, sample_dir):
    token_counts = check_and_count_sequence_tokens(
        to_sorted_tuples(
            packed_pieces(spark, sample_dir), "sequence_id", "offset", "length"
        ),
        2048,
    )
    assert sum(token_counts) > 0.99 * 2048 * len(token_counts)


def test_sequences_concatenate_chunk_tokens_in_order():
    texts = ["a b c d", "e f"]
    chunks = tokenize_and_chunk(
        documents(list(enumerate(texts))), get_vocabulary_path(WORD_VOCABULARY), 1, 8
    )
    (sequence,) = assemble_sequences(assign_chunks_to_sequences(chunks, 8)).collect()
    assert sequence.ids == as_bytes(sum(encode_texts(WORD_VOCABULARY, texts, 1), []))
    assert [(chunk.doc_id, chunk.offset) for chunk in sequence.pieces] == [
        (0, 0),
        (1, 5),
    ]
