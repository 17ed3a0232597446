"""Downweight exact and near duplicates so each group counts about as much as a single text.

A model that counts every duplicate memorizes the text and gives it an artificially low perplexity.
A text's duplicate count is estimated from a sketch of its smallest shingle hashes, as the median
number of sketches containing each hash. Sharing only a small part of a text does not affect it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import TokenizedTexts, lengths_to_offsets, concat_ranges
from stocktide.llm.corpus import join_by_doc_key, doc_key, text_or_empty
from stocktide.llm.near_duplicates import SimilarityConfig
from stocktide.llm.tasks import map_texts
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize

# The weight of a text with no duplicates. Integer weights make sums independent of order.
WEIGHT_SCALE = 2**18

_SKETCH_SIZE = 11


@dataclass(frozen=True)
class DuplicateWeights:
    """The ``weight`` of each ``doc_key`` whose text has duplicates."""

    copied: DataFrame

    @classmethod
    def measure(cls, docs: DataFrame) -> DuplicateWeights:
        """Sketch each document and compute its weight from the corpus-wide counts of its hashes."""
        sketches = map_texts(
            docs.select(doc_key(), text_or_empty()),
            lambda texts: {
                "sketch": compute_duplicate_sketches(TokenizedTexts.of(texts))
            },
            "sketch array<long>",
        )
        return cls.of_sketches(sketches)

    @classmethod
    def of_sketches(cls, sketches: DataFrame) -> DuplicateWeights:
        """Like ``measure``, but from each document's ``doc_key`` and precomputed ``sketch``."""
        sketch_counts = materialize(sketches.groupBy("doc_key", "sketch").count())
        # Descending rank of the median. A text with fewer shared hashes has no duplicates.
        median_rank = F.expr("int((size(sketch) + 1) div 2)").alias("rank")
        hashes = sketch_counts.select(
            "doc_key", "count", median_rank, F.explode("sketch").alias("value")
        )
        hash_counts = hashes.groupBy("value").agg(F.sum("count").alias("texts"))
        shared_hashes = join_dimension(
            hashes, materialize(hash_counts.filter("texts > 1")), "value"
        )
        sorted_counts = F.sort_array(F.collect_list("texts"), asc=False)
        candidates = shared_hashes.groupBy("doc_key", "rank").agg(
            sorted_counts.alias("texts")
        )
        weight_expr = f"greatest({WEIGHT_SCALE} div texts[rank - 1], 1) as weight"
        return cls(
            materialize(
                candidates.filter("size(texts) >= rank").selectExpr(
                    "doc_key", weight_expr
                )
            )
        )

    def texts(self, docs: DataFrame, *columns: Column) -> DataFrame:
        """Select the given columns, ``text`` and a ``weight`` from 1 to ``WEIGHT_SCALE``."""
        joined, struct_col = join_by_doc_key(docs, self.copied)
        weight = F.coalesce(F.col(struct_col)["weight"], F.lit(WEIGHT_SCALE)).alias(
            "weight"
        )
        return joined.select(*columns, text_or_empty(), weight)


def compute_duplicate_sketches(words: TokenizedTexts) -> pa.ListArray:
    """Return a bottom-k sketch of each text's shingle hashes."""
    lowercased = replace(words, distinct=pc.ascii_lower(words.distinct))
    hashes, offsets = SimilarityConfig(shingle_words=3).sets_of_words(lowercased)
    sizes = np.minimum(np.diff(offsets), _SKETCH_SIZE)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sizes), hashes[concat_ranges(offsets[:-1], sizes)]
    )
