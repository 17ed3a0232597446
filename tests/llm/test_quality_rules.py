import re
from collections import Counter
from random import Random
from string import ascii_lowercase
from tempfile import mkdtemp

import numpy as np
import pyarrow as pa
import pytest

from stocktide.llm.arrays import TokenizedTexts, mix64
from stocktide.llm.copy_weights import WEIGHT_SCALE, DuplicateWeights
from stocktide.llm.held_out import BUCKET_TRIGRAMS_SETTING
from stocktide.llm.jobs import quality_verdicts
from stocktide.llm.kneser_ney import (
    KneserNeyModel,
    PerplexityScorer,
    estimate_discounts,
)
from stocktide.llm.ngrams import WordShapeEncoder, WordEncoder, token_columns
from stocktide.llm.quality_rules import evaluate_quality
from stocktide.llm.sql import TEXT_STATISTICS
from stocktide.llm.text_statistics import compute_base_statistics
from stocktide.llm.trigram_buckets import pack, stable_order, unpack
from stocktide.llm.word_measures import WordMeasure, measure_words
from tests.compare import assert_matches_sql, to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, generate_text, words
from tests.settings import changed_settings


def reference_kneser_ney_probability(counts, ngram, vocab_size, discount_counts=None):
    """Compute the interpolated modified Kneser-Ney probability from highest-order n-gram counts.

    Discounts are estimated from ``discount_counts``, which defaults to ``counts``.
    """
    if not ngram:
        return 1 / vocab_size
    discount_counts = discount_counts or counts
    lower_counts, lower_discount_counts = (
        Counter(gram[1:] for gram in counter) for counter in (counts, discount_counts)
    )
    lower_order_prob = reference_kneser_ney_probability(
        lower_counts, ngram[1:], vocab_size, lower_discount_counts
    )
    discounts = (
        0,
        *estimate_discounts(
            [list(discount_counts.values()).count(freq) for freq in (1, 2, 3, 4)]
        ),
    )
    context_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
    return (
        counts[ngram]
        - discounts[min(counts[ngram], 3)]
        + backoff_mass * lower_order_prob
    ) / sum(context_counts)


def extract_ngrams(encoder, texts):
    ngrams, _ = encoder.ngrams(TokenizedTexts.of(pa.array(texts)))
    return list(map(tuple, ngrams[::-1].T.view(np.int64).tolist()))


def compute_perplexities(scorer, docs):
    length_measure = WordMeasure(
        lambda tokenized: {"n_words": tokenized.counts}, "n_words long"
    )
    metrics_df = measure_words(docs, length_measure, scorer.first_look("value"))
    scored_df = metrics_df.join(scorer.score(metrics_df, "value"), "row")
    return [value for _, value in to_sorted_tuples(scored_df, "doc_id", "value")]


def test_model_probabilities_match_reference_and_sum_to_one(spark):
    texts = [generate_text(n, 100) for n in range(20)] + [""]
    docs = documents(list(enumerate(texts)))
    weights = DuplicateWeights.measure(docs)
    encoder = WordShapeEncoder.of(docs, weights, words=60)
    model = KneserNeyModel.train(docs, encoder, weights)
    counts = Counter(extract_ngrams(encoder, texts))

    eval_ngrams = extract_ngrams(encoder, [generate_text(99, 80) + " NEW 42!"])
    tokens = mix64(np.arange(encoder.size) + 1).view(np.int64).tolist()
    query_ngrams = [(*ngram[:-1], token) for ngram in eval_ngrams for token in tokens]
    probabilities_df = model.probabilities(
        spark.createDataFrame(query_ngrams, token_columns(3)[::-1])
    )
    actual = {row[:-1]: row[-1] for row in to_sorted_tuples(probabilities_df)}
    expected = [
        reference_kneser_ney_probability(counts, ngram, encoder.size)
        for ngram in eval_ngrams
    ]
    assert [actual[ngram] for ngram in eval_ngrams] == pytest.approx(expected, rel=1e-5)
    for ngram in eval_ngrams:
        assert sum(actual[*ngram[:-1], token] for token in tokens) == pytest.approx(1)


def test_perplexity_is_independent_of_broadcast_size(as_on_a_cluster):
    texts = [generate_text(n, 100) for n in range(20)]
    model = KneserNeyModel.train(documents(list(enumerate(texts))))
    encoder = model.coder
    counts = Counter(extract_ngrams(model.coder, texts))

    def reference_perplexity(text):
        probs = [
            reference_kneser_ney_probability(counts, ngram, encoder.size)
            for ngram in extract_ngrams(encoder, [text])
        ]
        return np.exp(-np.log(probs).mean())

    eval_texts = [texts[0], generate_text(99, 40) + " new", ""]
    docs = documents(list(enumerate(eval_texts)))
    broadcast_scores, join_scores = (
        compute_perplexities(model.scorer(docs, limit), docs) for limit in (10**6, 100)
    )
    assert (
        broadcast_scores
        == join_scores
        == pytest.approx(list(map(reference_perplexity, eval_texts)), rel=1e-6)
    )


def test_training_scorer_uses_leave_one_out_counts():
    texts = [generate_text(n, 60) + " and so on" for n in range(8)] + [""]
    docs = documents(list(enumerate(texts)))
    model = KneserNeyModel.train(docs)
    encoder = model.coder
    counts = Counter(extract_ngrams(model.coder, texts))

    def leave_one_out_probability(ngram):
        return reference_kneser_ney_probability(
            counts - Counter([ngram]), ngram, encoder.size, counts
        )

    mean_log_probs = [
        np.log(
            list(map(leave_one_out_probability, extract_ngrams(encoder, [text])))
        ).mean()
        for text in texts
    ]
    actual = compute_perplexities(model.training_scorer(100), docs)
    assert actual == pytest.approx(np.exp(-np.array(mean_log_probs)), rel=1e-6)


@pytest.mark.parametrize("of_forms", [False, True])
def test_batched_bucket_scoring_matches_table_based_perplexities(spark, of_forms):
    texts = (
        [generate_text(n, 100) + " and so on" * n for n in range(20)]
        + [generate_text(3, 300)] * 7
        + ["", "a"]
    )
    docs = documents(list(enumerate(texts)))
    weights = DuplicateWeights.measure(docs)
    encoder = (
        WordShapeEncoder.of(docs, weights, words=60) if of_forms else WordEncoder()
    )
    model = KneserNeyModel.train(docs, encoder, weights)
    table_scorer = PerplexityScorer(
        encoder, model.levels[-1].withColumnRenamed("held_out", "probability"), 100
    )

    scorer = model.training_scorer(30)
    length_measure = WordMeasure(
        lambda tokenized: {"n_words": tokenized.counts}, "n_words long"
    )
    metrics_df = measure_words(docs, length_measure, scorer.first_look("value"))
    with pytest.raises(ValueError, match="weights"):
        scorer.score(metrics_df, "value")
    metrics_df = metrics_df.join(
        weights.texts(docs, docs["doc_id"]).hint("broadcast"), "doc_id"
    )
    with changed_settings(spark, {BUCKET_TRIGRAMS_SETTING: "180"}):
        scored_df = metrics_df.join(scorer.score(metrics_df, "value"), "row")
    actual = [value for _, value in to_sorted_tuples(scored_df, "doc_id", "value")]
    assert actual == pytest.approx(compute_perplexities(table_scorer, docs), rel=1e-9)


def test_quality_evaluation_scratch_data_is_under_half_of_input_size(spark, tmp_path):
    texts = [generate_text(n, 2000) for n in range(100)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "stocktide.operators.lineage.scratch_folder",
            lambda _: mkdtemp(dir=tmp_path),
        )
        quality_df = evaluate_quality(documents(list(enumerate(texts))))
    scratch_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < scratch_bytes < sum(map(len, texts)) / 2
    assert quality_df.filter("perplexity > 1 and form_perplexity > 1").count() == len(
        texts
    )


def test_packing_and_stable_sort_are_exact_for_small_and_large_integers():
    table = np.array([[0, 2**24 - 2, 2**24 - 1], [2**24, 2**64 - 1, 7]], np.uint64)
    assert unpack(pack(table)).tolist() == table.tolist()
    assert stable_order(np.array([5, 0, 5, 1])).tolist() == [1, 3, 0, 2]
    assert stable_order(np.array([2**62, 0, 2**62, 1])).tolist() == [1, 3, 0, 2]


def test_rejects_prose_like_gibberish(spark, sample_dir, sample_quality):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = to_sorted_tuples(sample_df, "doc_id", "text", "lang")
    common_words = dict(
        Counter(word for _, text, _ in rows for word in words(text)).most_common(500)
    )
    rng = Random(0)

    # Synthetic gibberish: one text per language, with letters randomized except in common words.
    def garble(word):
        randomized = re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), word)
        return word if word in common_words else randomized

    long_rows = (
        row for row in rows if sample_quality.get(row[0]) and len(words(row[1])) > 300
    )
    clean_by_lang = {lang: (doc_id, text) for doc_id, text, lang in long_rows}
    gibberish_rows = [
        (~doc_id, " ".join(map(garble, words(text))), lang)
        for lang, (doc_id, text) in clean_by_lang.items()
    ]
    is_kept = dict(
        to_sorted_tuples(
            evaluate_quality(documents(rows + gibberish_rows)), "doc_id", "kept"
        )
    )
    assert [
        (is_kept[doc_id], is_kept[~doc_id]) for doc_id, _ in clean_by_lang.values()
    ] == [(True, False)] * 4


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([60, 20, 10, 5]) == pytest.approx((0.6, 1.1, 1.8))
    assert (
        estimate_discounts([5, 0, 0, 0])
        == estimate_discounts([1, 1, 100, 1])
        == (0.5, 1.0, 1.5)
    )


def test_sample_filtering_agrees_with_quality_labels(spark, sample_dir, sample_quality):
    quality_df = quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        quality_df.select(quality_df.columns[:7]), TEXT_STATISTICS, sample_dir
    )
    predictions = to_sorted_tuples(
        quality_df.filter("not base_failed"), "doc_id", "kept"
    )
    confusion_matrix = Counter(
        (sample_quality[doc_id], is_kept)
        for doc_id, is_kept in predictions
        if doc_id in sample_quality
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_applies_lower_and_upper_perplexity_bounds_per_language():
    def generate_counting_text(seed, max_step):
        rng, numbers = Random(seed), [0]
        while len(numbers) < 120:
            numbers.append((numbers[-1] + rng.randint(1, max_step)) % 200)
        return " ".join(f"n{number}" for number in numbers)

    def make_typical_rows(seeds):
        return [
            (
                (n, generate_counting_text(n, 2), "tidy")
                if n % 2
                else (n, generate_text(n, 120))
            )
            for n in seeds
        ]

    model = KneserNeyModel.train(documents(make_typical_rows(range(1000, 1400))))
    outliers = [
        (200, generate_text(200, 120), "tidy"),
        (201, generate_counting_text(201, 2)),
    ]
    rejected_df = evaluate_quality(
        documents(make_typical_rows(range(80)) + outliers), model=model
    ).filter("not kept")
    violations_df = rejected_df.selectExpr(
        "doc_id", "perplexity > max_perplexity", "perplexity < min_perplexity"
    )
    assert to_sorted_tuples(violations_df) == [(200, True, False), (201, False, True)]


def test_keeps_prose_regardless_of_duplicate_count(sample_texts, sample_quality):
    clean_texts = [
        text
        for doc_id, text in sample_texts.items()
        if sample_quality.get(doc_id) and len(words(text)) > 99
    ]
    duplicate_text = clean_texts[0]
    base_words = words(clean_texts[1])
    near_duplicates = [
        " ".join([*base_words[: n % 99], f"edit{n}", *base_words[n % 99 + 1 :]])
        for n in range(300)
    ]
    texts = [*[duplicate_text] * 300, *near_duplicates, *clean_texts]
    rejected_df = evaluate_quality(documents(list(enumerate(texts)))).filter("not kept")
    assert to_sorted_tuples(rejected_df, "doc_id") == []


def test_high_volume_boilerplate_does_not_widen_perplexity_bounds(
    spark, sample_dir, sample_quality
):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
        "lang = 'en'"
    )
    rows = to_sorted_tuples(sample_df, "doc_id", "text")
    clean_texts = [
        text
        for doc_id, text in rows
        if sample_quality.get(doc_id) and len(words(text)) > 99
    ]
    vocabulary = sorted({word for text in clean_texts for word in words(text)})

    # Synthetic menu boilerplate: exact duplicates in one language, distinct menus in the other.
    menus = [
        " | ".join(Random(n).sample(vocabulary, 150))
        for n in range(len(clean_texts) // 4 + 1)
    ]
    boilerplate_rows = [(menus[0], "copies")] * len(clean_texts) + [
        (menu, "source") for menu in menus[1:]
    ]
    clean_rows = [
        (text, ("copies", "source")[n % 2]) for n, text in enumerate(clean_texts)
    ]
    docs = documents([(n, *row) for n, row in enumerate(clean_rows + boilerplate_rows)])
    filtered_df = evaluate_quality(docs).filter("kept")
    assert to_sorted_tuples(filtered_df, "doc_id") == [
        (n,) for n in range(len(clean_rows))
    ]


def test_duplicate_clusters_of_any_size_are_weighted_without_collecting(
    monkeypatch, as_on_a_cluster
):
    sizes = [1, 2, 3, 200]
    docs = documents(
        [
            (size * 10 + n % 2, generate_text(size, 80))
            for size in sizes
            for n in range(size)
        ]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs), "toArrow", lambda _: pytest.fail("counts must stay in Spark")
        )
        weighted_df = DuplicateWeights.measure(docs).texts(docs, docs["doc_id"])
    actual = Counter(
        (doc_id // 10, weight)
        for doc_id, weight in to_sorted_tuples(weighted_df, "doc_id", "weight")
    )
    assert actual == {(size, WEIGHT_SCALE // size): size for size in sizes}


def test_windows_and_lines_do_not_cross_document_boundaries():
    texts = pa.array(
        ["a b", "c a b c", "", "x y z x y z w", " \n \né|\né|\né| ", "a a a a"]
    )
    statistics = compute_base_statistics(texts, TokenizedTexts.of(texts))
    assert {name: list(values) for name, values in statistics.items()} == {
        "n_words": [2, 4, 0, 7, 3, 4],
        "word_chars": [2, 4, 0, 7, 6, 4],
        "n_symbols": [0, 0, 0, 0, 3, 0],
        "n_dup_lines": [0, 0, 0, 0, 1, 0],
        "n_repeat_words": [0, 0, 0, 6, 0, 4],
    }


def test_edge_cases_are_kept_iff_they_are_prose(spark, rows, corpus_dir):
    expected = [
        (doc_id, len(words(text)), len(words(text)) >= 50 and doc_id != 9)
        for doc_id, text, *_ in rows
    ]
    actual = to_sorted_tuples(
        quality_verdicts(spark, corpus_dir), "doc_id", "n_words", "kept"
    )
    assert actual == sort_rows(expected)
