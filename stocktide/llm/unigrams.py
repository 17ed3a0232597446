"""Exact corpus word counts, and the unigram score used as a baseline for other models.

Frequent words are broadcast and scored map-side. Rare words are unbounded in number but contain no
hot keys, so they are joined to their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import TokenizedTexts, lengths_to_offsets
from stocktide.llm.corpus import text_or_empty
from stocktide.llm.tasks import Columns, map_partitions, slices
from stocktide.llm.word_measures import WordMeasure
from stocktide.operators.lineage import materialize

# A task flushes its partial counts to Spark once it has buffered more than this many.
_MAX_PENDING_WORDS = 1_000_000
# A word is frequent if it has this share of all tokens per 32 bytes of its length. This caps the
# frequent words at 64 MB, while even a long word is broadcast before it becomes a hot key.
_FREQUENT_SHARE = 2**-21
MAX_VOCAB_WORD_BYTES = 32


def count_words(docs: DataFrame, lower_case: bool, weighted: bool = False) -> DataFrame:
    """Return the ``count`` of each ``word``, optionally lowercased and weighted by ``weight``."""

    def merge_counts(tables: list[pa.Table]) -> Columns:
        totals = pa.concat_tables(tables).group_by("word", use_threads=False)
        totals = totals.aggregate([("n", "sum")])
        return {
            "word": totals["word"].combine_chunks(),
            "count": totals["n_sum"].combine_chunks(),
        }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in slices(batches, "text"):
            words = TokenizedTexts.of(
                pc.ascii_lower(batch["text"]) if lower_case else batch["text"]
            )
            weights = (
                np.repeat(batch["weight"].to_numpy(), words.counts)
                if weighted
                else None
            )
            counts = np.bincount(words.codes, weights).astype(np.int64)
            pending.append(pa.table({"word": words.distinct, "n": counts}))
            if sum(map(len, pending)) > _MAX_PENDING_WORDS:
                yield merge_counts(pending)
                pending = []
        if pending:
            yield merge_counts(pending)

    texts = (
        docs.select(text_or_empty(), "weight")
        if weighted
        else docs.select(text_or_empty())
    )
    partial_counts = map_partitions(texts, count_partition, "word string, count long")
    # Counts are already combined per task, so skip Spark's partial aggregation before the shuffle.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


class UnigramModel:
    """Unigram model over the lowercased words of the training texts, plus one end token per text.

    ``added`` is the additive smoothing constant, applied to every token and to one extra unknown
    token. Duplicate rows are counted each time. With no training rows, every token is unknown.
    """

    def __init__(self, train_df: DataFrame, added: float = 0.5) -> None:
        counts = materialize(count_words(train_df, lower_case=True))
        num_docs = train_df.count()
        vocab_size, num_words = counts.agg(
            F.count("*"), F.zeroifnull(F.sum("count"))
        ).first()
        self._added = added
        self._ends = num_docs
        self._tokens = num_words + num_docs
        self._log_total = math.log10(
            self._tokens + added * (vocab_size + (num_docs > 0) + 1)
        )
        size_factor = F.ceil(F.octet_length("word") / MAX_VOCAB_WORD_BYTES)
        is_frequent = F.col("count") >= size_factor * self._tokens * _FREQUENT_SHARE
        frequent = counts.filter(is_frequent).toArrow()
        self._rare = counts.filter(~is_frequent)
        self._frequent = train_df.sparkSession.sparkContext.broadcast(frequent)

    def first_look(self) -> WordMeasure:
        """Return a measure that scores frequent and end tokens, deferring rare words to ``score``."""
        frequent = self._frequent
        smoothing = self._added
        end_count = self._ends

        def score_frequent_words(words: TokenizedTexts) -> Columns:
            lookup = frequent.value
            matched = lookup["count"].take(
                pc.index_in(words.distinct, value_set=lookup["word"])
            )
            counts = matched.fill_null(0).to_numpy()
            num_known = words.total(counts > 0)
            rare = words.distinct.take(words.codes[(counts == 0)[words.codes]])
            return {
                "n_tokens": words.counts + 1,
                "known": num_known + (end_count > 0),
                "logs": words.total(np.log10(counts + smoothing))
                + math.log10(end_count + smoothing),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(words.counts - num_known), rare
                ),
            }

        return WordMeasure(
            score_frequent_words,
            "n_tokens long, known long, logs double, rare array<string>",
        )

    def score(self, measures_df: DataFrame) -> DataFrame:
        """Compute the log10 probability ``base_score`` per ``row`` from the ``first_look`` columns.

        ``n_known`` is how many of the row's ``n_tokens`` occur in the training data, and
        ``train_tokens`` is the total number of training tokens.
        """
        # The first pass scored all rare words as unknown. Correct for those seen in training.
        rare_words = measures_df.select("row", F.explode("rare").alias("word"))
        gain = F.log10(1 + F.col("count") / self._added)
        corrections = (
            rare_words.join(self._rare.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(F.count("*").alias("seen"), F.sum(gain).alias("gain"))
        )
        score = (
            F.col("logs") + F.zeroifnull("gain") - F.col("n_tokens") * self._log_total
        )
        return measures_df.join(corrections, "row", "left").select(
            "row",
            "n_tokens",
            (F.col("known") + F.zeroifnull("seen")).alias("n_known"),
            F.lit(self._tokens).cast("long").alias("train_tokens"),
            score.alias("base_score"),
        )
