import numpy as np
import pytest

from stocktide.llm.additive import AdditiveModel, BoostingParams
from stocktide.llm.jobs import quality_scores
from tests.compare import to_sorted_tuples
from tests.llm.corpora import assign_fold, sort_rows


def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, sample_quality, tmp_path
):
    scores = to_sorted_tuples(quality_scores(spark, sample_dir))
    is_correct = [
        sample_quality[doc_id] == label
        for doc_id, held_out, _, label in scores
        if held_out and doc_id in sample_quality
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

    flipped_labels = [
        (doc_id, label ^ (assign_fold(doc_id, 3) == 1))
        for doc_id, label in sample_quality.items()
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert to_sorted_tuples(quality_scores(spark, str(tmp_path))) == scores


def test_edge_cases_get_valid_probabilities(spark, rows, corpus_dir):
    scores = to_sorted_tuples(quality_scores(spark, corpus_dir))
    assert [row[:2] for row in scores] == sort_rows(
        (row[0], assign_fold(row[0], 3) == 1) for row in rows
    )
    assert all(0 < score < 1 and label == (score >= 0.5) for *_, score, label in scores)


@pytest.mark.parametrize(("pairs", "least", "most"), [(0, 0.4, 0.6), (1, 0.95, 1)])
def test_learning_xor_requires_pairwise_interaction(pairs, least, most):
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    model = AdditiveModel.fit(
        features[1000:], labels[1000:], BoostingParams(pairs=pairs)
    )
    assert [term.features for term in model.terms[5:]] == [(1, 3)] * pairs
    assert (
        least
        <= np.mean((model.probabilities(features[:1000]) >= 0.5) == labels[:1000])
        <= most
    )


def test_model_fits_non_monotonic_effect():
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, size=(20_000, 1))
    labels = rng.random(20_000) < np.where(abs(features[:, 0]) < 1, 0.9, 0.2)
    actual = AdditiveModel.fit(features, labels).probabilities(
        np.array([[-2], [0], [2], [99]])
    )
    assert actual == pytest.approx([0.2, 0.9, 0.2, 0.2], abs=0.05)


def test_empty_or_single_class_labels_give_constant_predictions():
    features = np.arange(8.0).reshape(4, 2)
    assert set(AdditiveModel.fit(features[:0], np.ones(0)).probabilities(features)) == {
        0.5
    }
    (probability,) = set(
        AdditiveModel.fit(features, np.ones(4)).probabilities(features)
    )
    assert 0.5 < probability < 1
