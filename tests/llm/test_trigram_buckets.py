from unittest.mock import Mock

import numpy as np

from stocktide.llm.copy_weights import DuplicateWeights
from stocktide.llm.held_out import BUCKET_TRIGRAMS_SETTING
from stocktide.llm.kneser_ney import KneserNeyModel
from stocktide.llm.ngrams import WordShapeEncoder
from stocktide.llm.trigram_buckets import END, UNLISTED, BucketAssignment
from stocktide.operators.lineage import materialize
from tests.llm.corpora import documents, generate_text
from tests.llm.test_quality_rules import compute_perplexities
from tests.settings import changed_settings


def make_decreasing_counts(total):
    weights = np.hstack([np.zeros(END + 1), 1 / np.arange(1, UNLISTED - END), 2.5])
    return (weights / weights.sum() * total).astype(np.int64)


def test_word_shape_trigrams_are_shuffled_in_multiple_waves(spark, monkeypatch):
    docs = documents([(n, generate_text(n, 250)) for n in range(20)])
    weights = DuplicateWeights.measure(docs)
    scorer = KneserNeyModel.train(
        docs, WordShapeEncoder.of(docs, weights), weights
    ).training_scorer()
    expected = compute_perplexities(scorer, docs)

    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr("stocktide.llm.held_out.materialize", materialize_spy)
    with changed_settings(spark, {BUCKET_TRIGRAMS_SETTING: "100"}):
        assert compute_perplexities(scorer, docs) == expected
    assert materialize_spy.call_count > 1


def test_only_tokens_that_overflow_a_bucket_are_split():
    counts = make_decreasing_counts(10**9)
    assignment = BucketAssignment.of(counts, 10**6)
    codes = np.arange(UNLISTED)
    assert np.array_equal(assignment.is_split(codes), counts[codes] > 10**6)
    is_unsplit = assignment.parts == 1
    assert np.bincount(assignment.first[is_unsplit], counts[is_unsplit]).max() <= 10**6


def test_wave_count_grows_with_corpus_and_each_bucket_is_in_one_wave():
    assignments = [
        BucketAssignment.of(make_decreasing_counts(total), 10**6)
        for total in (0, 10**8, 10**9)
    ]
    empty, small, large = (len(assignment.waves()) for assignment in assignments)
    assert empty < small < large
    for assignment in assignments:
        assert all(assignment.waves())
        assert [n for wave in assignment.waves() for n in wave] == list(
            range(assignment.buckets)
        )
