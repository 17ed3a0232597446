"""Filter out documents that are too short, too repetitive, or perplexity outliers.

Under an n-gram model, gibberish has much higher perplexity than prose, and menus, lists and spam
much lower. Typical perplexity varies by language, so each gets a band around its own median.

A text must fall within the bands of two models. The word model catches gibberish, even when it is
formatted like prose. The word shape (form) model catches menus and markup, whose mix of very common
and very rare words averages out to a normal perplexity under the word model.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.llm.arrays import TokenizedTexts
from stocktide.llm.corpus import doc_key, exclude_documents
from stocktide.llm.kneser_ney import KneserNeyModel
from stocktide.llm.ngrams import WordEncoder, word_shapes
from stocktide.llm.tasks import Columns, map_partitions, map_texts
from stocktide.llm.text_statistics import (
    BASE_STATISTICS_SCHEMA,
    compute_base_statistics,
)
from stocktide.llm.word_codes import (
    convert_to_forms,
    build_form_coder,
    build_weights_and_vocabulary,
)
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize, stored_briefly
from stocktide.session import SHUFFLE_CLEANUP_SETTINGS, with_defaults

# Half of a normal distribution lies within this many standard deviations of its median.
_MAD_SCALE = 0.6745


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the perplexity bands.

    On a log scale, a band extends ``deviations`` robust standard deviations on either side of the
    median, and at least a factor of ``min_factor``. This is not a percentile cutoff, so nothing is
    dropped from a clean corpus. Short texts have noisier perplexity and get wider bands: a text of
    ``noisy_words`` words is assumed to have twice the variance of a long one. Each group of
    duplicates is weighted as one text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 5.0
    min_factor: float = 1.8
    noisy_words: int = 60


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return one row per document with its statistics, perplexities, bands and pass/fail flags.

    ``perplexity`` is the word-level perplexity under ``model``, which defaults to a model trained
    on ``docs``. The model for ``form_perplexity`` is always trained on ``docs``.

    ``base_failed`` documents are never ``kept`` and are excluded when computing the bands. Null or
    empty text has no words and fails. A null ``lang`` is treated as its own language, and band
    bounds are inclusive. Ids are passed through, so duplicate rows get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    with with_defaults(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        scored = _score_documents(docs, rules, model)
    evaluated, is_kept = scored, ~F.col("base_failed")
    half_width = F.col("reach") * F.sqrt(
        1 + rules.noisy_words / F.greatest("n_words", F.lit(1))
    )
    lower = F.exp(F.col("median") - half_width)
    upper = F.exp(F.col("median") + half_width)
    for metric in ("perplexity", "form_perplexity"):
        with_bands = join_dimension(
            evaluated,
            materialize(_compute_perplexity_bands(scored, metric, rules)),
            "language",
            "left",
        )
        bounds = {f"min_{metric}": lower, f"max_{metric}": upper}
        evaluated = with_bands.withColumns(bounds).drop("median", "reach")
        is_kept &= F.col(metric).between(*map(F.col, bounds))
    result = evaluated.select(
        "doc_key.doc_id", "language.lang", "*", is_kept.alias("kept")
    )
    return result.drop("language", "weight")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop documents whose id and text match any row rejected by ``evaluate_quality``.

    All columns are preserved.
    """
    rejected_keys = evaluate_quality(docs, rules).filter("not kept").select("doc_key")
    return exclude_documents(docs, materialize(rejected_keys))


def _score_documents(
    docs: DataFrame, rules: QualityRules, model: KneserNeyModel | None
) -> DataFrame:
    """Materialize each document's statistics, both perplexities and the ``base_failed`` flag."""
    weights, vocabulary = build_weights_and_vocabulary(docs)
    word_scorer = KneserNeyModel.train(docs, WordEncoder(), weights).training_scorer(
        common=vocabulary
    )
    pretrained_scorer = model.scorer(docs) if model else None
    extractors = [word_scorer.first_look("codes", word_shapes)]
    if pretrained_scorer:
        extractors.append(pretrained_scorer.first_look("perplexity"))

    def compute_features(texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts)
        columns = {
            name: values
            for extractor in extractors
            for name, values in extractor.of(words).items()
        }
        return {**compute_base_statistics(texts, words), **columns}

    language = F.struct(F.col("lang").cast("string").alias("lang")).alias("language")
    schema = ", ".join(
        [BASE_STATISTICS_SCHEMA, *(extractor.schema for extractor in extractors)]
    )
    features = map_texts(
        weights.texts(docs, doc_key(), language), compute_features, schema
    )
    stat_cols = StructType.fromDDL(BASE_STATISTICS_SCHEMA).names
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = ((F.col("n_words") < rules.min_words) | is_repetitive).alias(
        "base_failed"
    )
    with ExitStack() as stack:
        # Form codes are much smaller than word codes and replace them in storage after word scoring.
        with stored_briefly(
            features.withColumn("row", F.monotonically_increasing_id())
        ) as words:
            counts = word_scorer.count(words, "codes")
            if pretrained_scorer:
                word_scores = pretrained_scorer.score(words, "perplexity")
            else:
                word_scores = word_scorer.score(words, "codes", counts)
            word_scores = materialize(word_scores.toDF("row", "perplexity"))
            form_encoder = build_form_coder(docs, weights, word_scorer, counts)
            form_scorer = KneserNeyModel.train(
                docs, form_encoder, weights
            ).training_scorer(common=vocabulary)
            form_codes = convert_to_forms(
                words, "codes", word_scorer, form_encoder, form_scorer
            )
            forms = stack.enter_context(stored_briefly(form_codes))
        form_scores = form_scorer.score(forms, "codes").toDF("row", "form_perplexity")
        scored = forms.join(word_scores, "row").join(form_scores, "row")
        output_cols = (*stat_cols, "perplexity", "form_perplexity", base_failed)
        return materialize(scored.select("doc_key", "language", "weight", *output_cols))


def _compute_perplexity_bands(
    scored: DataFrame, perplexity_col: str, rules: QualityRules
) -> DataFrame:
    # Exact medians need a weight per distinct value. Rounding leaves a few thousand per language.
    log_perplexity = F.round(F.log(perplexity_col), 3).alias("level")
    grouped = scored.filter("not base_failed").groupBy("language", log_perplexity)
    bins = grouped.agg(F.sum("weight").alias("weight")).groupBy("language")
    histograms = bins.agg(F.collect_list(F.struct("level", "weight")).alias("bins"))

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            stats = [
                _median_and_robust_std(*map(np.asarray, hist.values.flatten()))
                for hist in batch["bins"]
            ]
            medians, robust_stds = map(np.array, zip(*stats))
            half_widths = np.maximum(
                rules.deviations * robust_stds, np.log(rules.min_factor)
            )
            yield {
                "language": batch["language"],
                "median": medians,
                "reach": half_widths,
            }

    schema = "language struct<lang: string>, median double, reach double"
    return map_partitions(histograms, compute_bands, schema)


def _median_and_robust_std(
    values: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the median and a standard deviation estimated from the median absolute deviation."""
    median = _weighted_median(values, weights)
    return median, _weighted_median(np.abs(values - median), weights) / _MAD_SCALE


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median, averaging the two middle values if the weight splits evenly."""
    order = np.argsort(values)
    cum_weights = np.cumsum(weights[order])
    middle = [
        np.searchsorted(cum_weights, cum_weights[-1] / 2, side)
        for side in ("left", "right")
    ]
    return values[order[middle]].mean()
