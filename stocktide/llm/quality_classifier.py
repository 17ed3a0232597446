"""Train a text quality classifier on labelled documents and score the corpus.

The model is additive, so each score can be traced to the features that raised or lowered it.
Features are derived from the text only.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.additive import AdditiveModel, BoostingParams
from stocktide.llm.arrays import TokenizedTexts
from stocktide.llm.corpus import doc_id, text_or_empty
from stocktide.llm.tasks import Columns, map_partitions, map_texts
from stocktide.llm.text_statistics import compute_base_statistics, count_characters

FEATURES = (
    "words",
    "word_length",
    "words_per_line",
    "distinct_words",
    "commonest_word",
    "repeated_words",
    "repeated_lines",
    "short_words",
    "long_words",
    "upper_case_words",
    "capitalized_words",
    "letterless_words",
    "symbols",
    "digits",
    "stops_and_commas",
    "exclamations",
)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id`` and the ``FEATURES`` of its full text.

    Null text is treated as empty, and all its features are 0. Ids are passed through, so they may
    be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    return map_texts(
        docs.select(doc_id(), text_or_empty()),
        _compute_features,
        "features array<float>",
    )


def train_classifier(
    features: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model to the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    At most ``max_examples`` rows are sampled by hash and collected to the driver. Other labels,
    including null, are ignored. Labels are deduplicated, and an id with both labels is used as an
    example of both classes.
    """
    valid_labels = (
        labels.select(doc_id(), F.col("label").cast("int"))
        .filter("label in (0, 1)")
        .distinct()
    )
    examples = features.join(valid_labels, "doc_id")
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample first, or every task would send its own top rows to a single final sort.
    downsampled = examples.filter(sample_key * examples.count() <= 2 * max_examples)
    sample = (
        downsampled.orderBy(sample_key, "label", "features")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
    return AdditiveModel.fit(
        feature_matrix, sample["label"].to_numpy(), boosting_params
    )


def classify(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``score`` (probability of label 1) and ``predicted`` label (1 on a tie)."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "score": model.probabilities(_to_feature_matrix(batch["features"])),
            }

    scored = map_partitions(
        features.select("doc_id", "features"),
        score_partition,
        "doc_id long, score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _compute_features(texts: pa.Array) -> Columns:
    words = TokenizedTexts.of(texts)
    stats = compute_base_statistics(texts, words)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    per_word = 1 / np.maximum(words.counts, 1)
    per_char = 1 / np.maximum(stats["word_chars"], 1)
    per_line = 1 / (pc.count_substring(texts, "\n").to_numpy() + 1)
    has_letter = np.asarray(pc.match_substring_regex(words.distinct, r"\pL"))

    doc_word_keys, term_freqs = np.unique(
        words.owners << 32 | words.codes, return_counts=True
    )
    max_term_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freq, doc_word_keys >> 32, term_freqs)

    features = {
        "words": words.counts,
        "word_length": stats["word_chars"] * per_word,
        "words_per_line": words.counts * per_line,
        "distinct_words": np.bincount(doc_word_keys >> 32, minlength=len(texts))
        * per_word,
        "commonest_word": max_term_freq * per_word,
        "repeated_words": stats["n_repeat_words"] * per_word,
        "repeated_lines": stats["n_dup_lines"] * per_line,
        "short_words": words.total(has_letter & (lengths <= 3)) * per_word,
        "long_words": words.total(lengths >= 15) * per_word,
        "upper_case_words": words.total(pc.utf8_is_upper(words.distinct)) * per_word,
        "capitalized_words": words.total(pc.utf8_is_title(words.distinct)) * per_word,
        "letterless_words": words.total(~has_letter) * per_word,
        "symbols": stats["n_symbols"] * per_char,
        "digits": count_characters(words, string.digits) * per_char,
        "stops_and_commas": count_characters(words, ".,") * per_word,
        "exclamations": count_characters(words, "!?") * per_word,
    }
    flat = (
        np.column_stack([features[name] for name in FEATURES])
        .astype(np.float32)
        .ravel()
    )
    return {
        "features": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), flat
        )
    }
