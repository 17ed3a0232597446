import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stocktide.llm.arrays import TokenizedTexts
from stocktide.llm.copy_weights import DuplicateWeights
from stocktide.llm.kneser_ney import KneserNeyModel
from stocktide.llm.ngrams import WordShapeEncoder, WordEncoder, word_shapes
from stocktide.llm.quality_rules import evaluate_quality
from stocktide.llm.tasks import map_texts
from stocktide.llm.word_codes import (
    convert_to_forms,
    build_form_coder,
    build_weights_and_vocabulary,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import documents, generate_text


def run_first_pass(docs, weights, measure):
    texts_df = weights.texts(docs, F.col("doc_id").alias("row"))
    return map_texts(
        texts_df, lambda batch: measure.of(TokenizedTexts.of(batch)), measure.schema
    )


def test_quality_evaluation_reads_each_text_only_twice(spark):
    docs = documents([(n, generate_text(n, 100)) for n in range(20)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert (
        evaluate_quality(docs.mapInArrow(count_rows, docs.schema))
        .filter("kept")
        .count()
        == 20
    )
    assert rows_read.value == 2 * 20


@pytest.mark.parametrize("most", [30, 10**6])
def test_shape_codes_from_stored_word_codes_match_direct_encoding(most):
    texts = (
        [generate_text(n, 300) + f" No.{n} ÄÖ|" for n in range(20)]
        + [generate_text(3, 500)] * 7
        + ["", None]
    )
    docs = documents(list(enumerate(texts)))
    weights, vocabulary = build_weights_and_vocabulary(docs)
    assert sorted(weights.copied.collect()) == sorted(
        DuplicateWeights.measure(docs).copied.collect()
    )

    word_scorer = KneserNeyModel.train(docs, WordEncoder(), weights).training_scorer(
        most, vocabulary
    )
    words_df = run_first_pass(
        docs, weights, word_scorer.first_look("codes", word_shapes)
    )
    encoder = build_form_coder(
        docs, weights, word_scorer, word_scorer.count(words_df, "codes")
    )
    assert encoder.function_words == WordShapeEncoder.of(docs, weights).function_words

    shape_scorer = KneserNeyModel.train(docs, encoder, weights).training_scorer(
        most, vocabulary
    )
    expected_df = run_first_pass(docs, weights, shape_scorer.first_look("codes"))
    assert to_sorted_tuples(
        convert_to_forms(words_df, "codes", word_scorer, encoder, shape_scorer)
    ) == to_sorted_tuples(expected_df)


def test_word_shapes_are_character_based_and_respect_word_boundaries():
    ascii_shapes = {
        "A": 1,
        "Bc": 1,
        "aBC": 2,
        "4": 4,
        "a\\": 8,
        "a.": 16,
        ".a": 0,
        "abcdefgH": 32,
    }
    shapes = {"Ät": 1, "éÄÖ1|?": 30, "ééééééé": 0, "éééééééé": 32, **ascii_shapes}
    assert word_shapes(pa.array(list(shapes))).tolist() == list(shapes.values())
    assert word_shapes(pa.array([], pa.string())).tolist() == []
