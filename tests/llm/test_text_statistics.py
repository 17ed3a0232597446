from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from stocktide.llm.arrays import TokenizedTexts, stable_order
from stocktide.llm.text_statistics import compute_base_statistics


def generate_texts(lengths, vocab_size):
    rng = np.random.default_rng(0)
    return [
        " ".join(f"w{n}" for n in rng.integers(vocab_size, size=length))
        for length in lengths
    ]


def assert_repeats_are_counted(texts):
    expected = []
    for words in map(str.split, texts):
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeat_starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        expected.append(
            len({start + offset for start in repeat_starts for offset in range(3)})
        )
    column = pa.array(texts)
    assert (
        compute_base_statistics(column, TokenizedTexts.of(column))[
            "n_repeat_words"
        ].tolist()
        == expected
    )


def test_most_unique_trigrams_are_filtered_before_sorting(monkeypatch):
    sort_spy = Mock(wraps=stable_order)
    monkeypatch.setattr("stocktide.llm.text_statistics.stable_order", sort_spy)
    assert_repeats_are_counted(generate_texts([500] * 100, 40))
    assert sum(len(call.args[0]) for call in sort_spy.call_args_list) < 500 * 100 / 3


@pytest.mark.parametrize("vocabulary", [1, 3, 60])
@pytest.mark.parametrize("lengths", [[0], [1], [1, 1], [0, 2, 3, 0, 4, 100_000, 7, 1]])
def test_detects_repeated_trigrams_in_texts_of_any_length(lengths, vocabulary):
    assert_repeats_are_counted(generate_texts(lengths, vocabulary))
