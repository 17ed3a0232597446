import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from stocktide.llm.attention import AttentionNetwork
from stocktide.llm.jobs import WORD_VOCABULARY, language_model_scores
from stocktide.llm.language_model import LanguageModel
from stocktide.llm.subwords import narrowest_id_type
from stocktide.llm.unigrams import UnigramModel
from stocktide.llm.word_measures import measure_words
from tests.build import make_df
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    as_bytes,
    documents,
    assign_fold,
    sort_rows,
    lower,
    generate_text,
    encode_texts,
    words,
)

SMALL_NETWORK = AttentionNetwork(context=6, stride=4, width=4, symbols=16, classes=5)


def compute_unigram_scores(rows, train_rows):
    counts = Counter(
        token for row in train_rows for token in [*words(lower(row[1])), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*words(lower(text)), None]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


def assert_base_scores(scores, rows, train_rows):
    expected = [
        (*row, pytest.approx(score))
        for *row, score in sort_rows(compute_unigram_scores(rows, train_rows))
    ]
    assert (
        to_sorted_tuples(
            scores, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
        )
        == expected
    )


@pytest.fixture
def model():
    untrained = LanguageModel.untrained(np.arange(12.0), SMALL_NETWORK)
    return replace(
        untrained,
        weights=np.random.default_rng(0).normal(0, 0.7, len(untrained.weights)),
    )


def compute_log_probabilities(model, *sequences):
    offsets = np.cumsum([0, *map(len, sequences)])
    return np.split(
        model.log_probabilities(np.concatenate(sequences).astype(int), offsets),
        offsets[1:-1],
    )


def test_gradient_matches_finite_differences(model):
    ((windows, targets, mask),) = model.batches(
        np.arange(22) % 12, np.array([0, 9, 22])
    )

    def loss(weights):
        return -SMALL_NETWORK.log_probabilities(weights, windows, targets)[mask].sum()

    steps = np.eye(len(model.weights)) * 1e-6
    expected = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    assert SMALL_NETWORK.gradient(
        model.weights, windows, targets, mask
    ) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("known", [0, 3, 4, 9])
def test_next_token_distribution_is_normalized_and_causal(model, known):
    prefix = list(range(known))
    scores = compute_log_probabilities(
        model, *([*prefix, token, 5] for token in range(12)), [], prefix
    )
    assert sum(
        math.exp(log_probs[known]) for log_probs in scores[:12]
    ) == pytest.approx(1)
    assert all(
        log_probs[:known] == pytest.approx(scores[-1]) for log_probs in scores[:12]
    )


def test_first_token_in_window_attends_to_end_of_previous_window(model):
    original, modified = compute_log_probabilities(
        model, [1, 2, 3, 4, 5], [1, 9, 3, 4, 5]
    )
    assert original[4] != pytest.approx(modified[4])


def test_scores_are_independent_of_token_id_dtype(model):
    sequences = [[], [3], list(range(12)) * 3]
    expected = [
        pytest.approx(log_probs.sum() / math.log(10))
        for log_probs in compute_log_probabilities(model, *sequences)
    ]
    for vocab_size, byte_width in ((2**16, 2), (2**16 + 1, 4)):
        id_type = narrowest_id_type(vocab_size)
        rows = [
            (n, np.array(ids, f"<u{byte_width}").tobytes())
            for n, ids in enumerate(sequences)
        ]
        scores = replace(model, id_type=id_type).score(
            make_df("n int, ids binary", rows)
        )
        assert [
            score for _, score in to_sorted_tuples(scores, "n", "score")
        ] == expected


def test_training_learns_to_attend_two_tokens_back():
    pairs = np.random.default_rng(0).integers(8, size=(6200, 2)).tolist()
    encoded_df = make_df(
        "n int, ids binary",
        [(n, as_bytes((pair * 200)[n % 150 :])) for n, pair in enumerate(pairs)],
    )
    model = LanguageModel.train(
        encoded_df.filter("n >= 200").repartition(2), vocabulary=8
    )
    held_out_scores = model.score(encoded_df.filter("n < 200"))
    total_score, n_tokens = held_out_scores.groupBy().sum("score", "n_subwords").first()
    assert (
        10 ** (-total_score / n_tokens) < 2.5
    ), "a model without context has a perplexity of 8"


def test_rare_word_join_matches_reference_unigram_scores(monkeypatch, as_on_a_cluster):
    monkeypatch.setattr("stocktide.llm.unigrams._FREQUENT_SHARE", 0.01)
    rows = [(n, generate_text(n, 100).title()) for n in range(10)]
    unigrams = UnigramModel(documents(rows[3:]))
    metrics_df = measure_words(documents(rows), unigrams.first_look())
    scores = unigrams.score(metrics_df).join(metrics_df.select("row", "doc_id"), "row")
    assert_base_scores(scores, rows, rows[3:])


def test_long_frequent_word_is_scored_without_shuffle(monkeypatch):
    monkeypatch.setattr("stocktide.llm.unigrams._FREQUENT_SHARE", 0.05)
    docs = documents([(n, f"word{n} {'=' * 100}") for n in range(10)])
    metrics_df = measure_words(docs, UnigramModel(docs).first_look())
    assert to_sorted_tuples(metrics_df, "doc_id", "rare") == [
        (n, [f"word{n}"]) for n in range(10)
    ]


def test_edge_cases_get_exact_base_scores_and_finite_model_scores(
    spark, rows, corpus_dir
):
    scores = language_model_scores(spark, corpus_dir)
    assert_base_scores(
        scores, rows, [row for row in rows if assign_fold(row[0], 5) != 1]
    )
    actual = to_sorted_tuples(scores, "doc_id", "held_out", "n_subwords", "score")
    encoded_texts = encode_texts(WORD_VOCABULARY, [row[1] for row in rows], 0)
    expected = sort_rows(
        (row[0], assign_fold(row[0], 5) == 1, len(ids))
        for row, ids in zip(rows, encoded_texts)
    )
    assert [row[:3] for row in actual] == expected
    assert all(-math.inf < score < 0 for *_, score in actual)
