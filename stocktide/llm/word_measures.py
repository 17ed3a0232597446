"""Compute all word-based measures in a single pass over a corpus.

Reading texts and finding their distinct words costs more than most downstream steps, so measures
that use the same tokenization share that work.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import TokenizedTexts
from stocktide.llm.corpus import doc_id, text_or_empty
from stocktide.llm.tasks import LONG_SLICE_BYTES, Columns, map_texts
from stocktide.operators.lineage import materialize


class WordMeasure(NamedTuple):
    """A function mapping tokenized texts to columns with one value per text, and their schema."""

    of: Callable[[TokenizedTexts], Columns]
    schema: str


def measure_words(docs: DataFrame, *measures: WordMeasure) -> DataFrame:
    """Materialize each document's ``doc_id``, a unique ``row`` ID and the columns of all measures.

    ASCII letters are lowercased and null text is treated as empty. Duplicate rows are preserved,
    other columns are ignored, and empty input produces an empty result.
    """

    def apply_measures(texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        return {
            name: values
            for measure in measures
            for name, values in measure.of(words).items()
        }

    schema = ", ".join(measure.schema for measure in measures)
    measures_df = map_texts(
        docs.select(doc_id(), text_or_empty()), apply_measures, schema, LONG_SLICE_BYTES
    )
    return materialize(measures_df.withColumn("row", F.monotonically_increasing_id()))
