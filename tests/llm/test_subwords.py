import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import Replace

from stocktide.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from stocktide.llm.subwords import (
    BroadcastEncoder,
    CachingWordEncoder,
    subword_ids,
    get_vocabulary_path,
)
from stocktide.llm.tasks import slices
from stocktide.llm.word_measures import measure_words
from tests.compare import to_sorted_tuples
from tests.llm.corpora import as_bytes, lower, generate_text, encode_texts, words

TEXT_FRAGMENTS = [*"  \n\t\r\v\x1c\x85\xa0 ᠎   　aBΣé́日😀1.,'", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [(WORD_VOCABULARY, False), (BYTE_VOCABULARY, False), (BYTE_VOCABULARY, True)],
)
def test_cached_word_encoding_matches_full_text_tokenization(name, prefix_space):
    config = json.loads(Path(get_vocabulary_path(name)).read_text())
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    encoder = CachingWordEncoder(json.dumps(config), max_remembered_ids=2000)

    @given(TEXTS)
    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
@pytest.mark.parametrize("rewritten", [None, ("7", " | "), ("|", ""), ("|", "| |")])
def test_uncached_words_encode_correctly_when_normalizer_changes_separators(
    name, rewritten
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    if rewritten:
        tokenizer.normalizer = Replace(*rewritten)
    suffixes = ["", "|", " |", "é", "<", "'", "\n", " "]
    text = " ".join(f"word{n}{suffixes[n % len(suffixes)]}" for n in range(5000))
    ids, _ = CachingWordEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
@pytest.mark.parametrize("step", [None, "normalizer", "added token"])
def test_normalizer_and_added_tokens_apply_to_plain_words(name, step):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    if step == "normalizer":
        tokenizer.normalizer = Replace("ka", "q")
    elif step == "added token":
        tokenizer.add_tokens(["lomitu"])
    text = generate_text(0, 5000)
    ids, _ = CachingWordEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_pretokenized_texts_get_subword_ids_and_unique_row_ids(name, rows, docs):
    encoded_df = measure_words(
        docs, subword_ids(BroadcastEncoder(docs, get_vocabulary_path(name), 7))
    )
    normalized = ["".join(f" {word}" for word in words(lower(row[1]))) for row in rows]
    expected = zip(
        (row[0] for row in rows), map(as_bytes, encode_texts(name, normalized, 7))
    )
    assert Counter(to_sorted_tuples(encoded_df, "doc_id", "ids")) == Counter(expected)
    assert len(set(to_sorted_tuples(encoded_df, "row"))) == len(rows)


def test_batches_are_sliced_only_at_text_boundaries():
    texts = ["a" * 2**22, "", "b" * 2**20, "c" * 2**20, "d"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slices([pa.record_batch({"text": texts})], "text")
    ]
    assert chunks == [texts[:1], texts[1:4], texts[4:]]
