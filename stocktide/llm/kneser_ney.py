"""An interpolated modified Kneser-Ney word n-gram model, trained on Spark.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). Every n-gram of every document is counted, but duplicate documents share one weight.

The model is stored as one Spark table per n-gram order. For scoring, frequent n-grams are broadcast
and looked up map-side. Rare n-grams are joined: their number is unbounded, but none is a hot key.
These tables are many times larger than the input texts, so a trigram model scores its training
documents without materializing them; see ``held_out``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.arrays import (
    TokenizedTexts,
    find_sorted,
    lengths_to_offsets,
    sum_segments,
)
from stocktide.llm.copy_weights import DuplicateWeights
from stocktide.llm.held_out import HeldOutScorer
from stocktide.llm.ngrams import (
    CommonWords,
    NgramEncoder,
    WordEncoder,
    count_ngrams,
    key_column,
    compute_ngram_keys,
    token_columns,
)
from stocktide.llm.smoothing import STEPS_PER_NAT, estimate_discounts
from stocktide.llm.tasks import Columns
from stocktide.llm.word_measures import WordMeasure
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize
from stocktide.operators.skew import measure_skew

_MAX_BROADCAST_NGRAMS = 1_000_000


@dataclass(frozen=True)
class KneserNeyModel:
    """A Kneser-Ney language model. N-grams are counted lazily, on first use."""

    coder: NgramEncoder
    docs: DataFrame
    weights: DuplicateWeights

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        encoder: NgramEncoder = WordEncoder(),
        weights: DuplicateWeights | None = None,
    ) -> KneserNeyModel:
        """Train on all documents, computing their duplicate weights if none are provided."""
        return cls(encoder, docs, weights or DuplicateWeights.measure(docs))

    @cached_property
    def levels(self) -> Sequence[DataFrame]:
        """One probability table per n-gram order, starting with unigrams.

        ``chance`` is the probability of the ``ngram``, ``left_over`` is the backoff weight of its
        ``context``, and ``held_out`` is its leave-one-out probability (its count reduced by one).
        """
        encoder = self.coder
        counts = [materialize(count_ngrams(self.docs, encoder, self.weights))]
        for order in range(encoder.order - 1, 0, -1):
            # Lower orders use continuation counts: the number of distinct preceding tokens.
            counts.insert(
                0, materialize(counts[0].groupBy(*token_columns(order)).count())
            )
        levels = []
        for order, order_counts in enumerate(counts, 1):
            level = _estimate_order(
                order_counts, order, levels[-1] if levels else None, 1 / encoder.size
            )
            levels.append(materialize(level) if order < encoder.order else level)
        return levels

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add the ``probability`` of each n-gram's last token given its context, seen or unseen."""
        scored = ngrams.withColumn("probability", F.lit(1 / self.coder.size))
        for order, level in enumerate(self.levels, 1):
            keyed = scored.withColumns(_keys(order))
            contexts = materialize(
                level.select("context", "left_over").dropDuplicates(["context"])
            )
            joined = join_dimension(
                keyed, level.select("ngram", "chance"), "ngram", "left"
            )
            joined = join_dimension(
                joined, contexts, "context", "left", skewed_like=keyed
            )
            prob = F.coalesce(
                "chance", F.col("left_over") * F.col("probability"), "probability"
            )
            scored = materialize(
                joined.select(*ngrams.columns, prob.alias("probability"))
            )
        return scored

    def scorer(
        self, docs: DataFrame, max_broadcast: int = _MAX_BROADCAST_NGRAMS
    ) -> PerplexityScorer:
        """Build a perplexity scorer for the given documents."""
        ngrams = self.probabilities(materialize(count_ngrams(docs, self.coder)))
        return PerplexityScorer(
            self.coder, ngrams.withColumns(_keys(self.coder.order)), max_broadcast
        )

    def training_scorer(
        self,
        max_broadcast: int = _MAX_BROADCAST_NGRAMS,
        common: CommonWords | None = None,
    ) -> HeldOutScorer | PerplexityScorer:
        """Build a leave-one-out scorer for the full training set, excluding each token's own count.

        Otherwise singleton n-grams, which are typical of gibberish, would predict themselves.
        The ``common`` words are computed from the documents if they are not provided.
        """
        if self.coder.order == 3:
            common = common or CommonWords.of(self.docs, self.weights)
            return HeldOutScorer(self.coder, self.weights, common, max_broadcast)
        ngrams = self.levels[-1].withColumnRenamed("held_out", "probability")
        return PerplexityScorer(self.coder, ngrams, max_broadcast)


class PerplexityScorer:
    """Computes document perplexity from the ``probability`` of each ``ngram``.

    At most ``max_broadcast`` n-grams are broadcast; this affects the query plan but not the result.
    They are selected by raw ``occurrences``, since even a low-weight text may have many duplicates.
    """

    def __init__(
        self, encoder: NgramEncoder, ngrams: DataFrame, max_broadcast: int
    ) -> None:
        cost = F.rint(-F.log("probability") * STEPS_PER_NAT).cast("long").alias("cost")
        costs = materialize(ngrams.select("ngram", "occurrences", cost))
        total = costs.agg(F.zeroifnull(F.sum("occurrences"))).first()[0]
        is_frequent = F.col("occurrences") >= total / max_broadcast
        frequent = (
            costs.filter(is_frequent).drop("occurrences").toArrow().sort_by("ngram")
        )
        self._coder = encoder
        self._rare = costs.filter(~is_frequent)
        self._frequent = ngrams.sparkSession.sparkContext.broadcast(
            (frequent["ngram"].to_numpy(), np.append(frequent["cost"].to_numpy(), 0))
        )

    def first_look(self, output_col: str) -> WordMeasure:
        """Build the map-side pass: sum frequent n-gram costs and defer rare ones to ``score``."""
        encoder, frequent_bc = self._coder, self._frequent

        def compute_partial_costs(words: TokenizedTexts) -> Columns:
            frequent_keys, costs = frequent_bc.value
            ngrams, offsets = encoder.ngrams(words)
            keys = compute_ngram_keys(ngrams)
            # Look up keys in ascending order for CPU cache locality.
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            indices = find_sorted(frequent_keys, unique_keys)[inverse]
            rare_offsets = lengths_to_offsets(sum_segments(indices < 0, offsets))
            return {
                f"{output_col}_cost": sum_segments(costs[indices], offsets),
                f"{output_col}_rare": pa.ListArray.from_arrays(
                    rare_offsets, keys[indices < 0]
                ),
            }

        return WordMeasure(
            compute_partial_costs,
            f"{output_col}_cost long, {output_col}_rare array<long>",
        )

    def score(self, metrics: DataFrame, output_col: str) -> DataFrame:
        """Compute each ``row``'s perplexity from the ``first_look`` output.

        The cost is averaged over ``n_words`` tokens plus one end-of-text token.
        """
        rare_ngrams = metrics.select(
            "row", F.explode(f"{output_col}_rare").alias("ngram")
        )
        rare_costs = (
            rare_ngrams.join(self._rare, "ngram")
            .groupBy("row")
            .agg(F.sum("cost").alias("rest"))
        )
        nats = (F.col(f"{output_col}_cost") + F.zeroifnull("rest")) / STEPS_PER_NAT
        perplexity = F.exp(nats / (F.col("n_words") + 1))
        return metrics.join(rare_costs, "row", "left").select(
            "row", perplexity.alias(output_col)
        )


def _keys(order: int) -> dict[str, Column]:
    return {
        "ngram": key_column(order),
        "context": key_column(order, skip=1),
        "suffix": key_column(order - 1),
    }


def _estimate_order(
    counts: DataFrame, order: int, lower_level: DataFrame | None, uniform_prob: float
) -> DataFrame:
    """Estimate probabilities for one order. Unigrams interpolate with the uniform distribution."""
    count, total = F.col("count"), F.col("total")
    discounts = estimate_discounts(
        counts.agg(*(F.count_if(count == k) for k in (1, 2, 3, 4))).first()
    )
    keyed = counts.withColumns(_keys(order)).drop(*token_columns(order))
    count_of_counts = {
        f"seen_{k}": F.count_if(F.least(count, F.lit(3)) == k) for k in (1, 2, 3)
    }
    stats = _with_context_sums(keyed, {"total": F.sum(count), **count_of_counts})
    stats = stats.withColumn(
        "freed", sum(F.col(name) * d for name, d in zip(count_of_counts, discounts))
    )
    if lower_level is None:
        stats = stats.withColumns(
            {"lower": F.lit(uniform_prob), "lower_held_out": F.lit(uniform_prob)}
        )
    else:
        suffixes = lower_level.selectExpr(
            "ngram as suffix", "chance as lower", "held_out as lower_held_out"
        )
        stats = join_dimension(stats, suffixes, "suffix", skewed_like=keyed)

    def get_discount(ngram_count: Column) -> Column:
        return F.lit([0.0, *discounts])[F.least(ngram_count, F.lit(3))]

    backoff_mass = F.col("freed")
    prob = (count - get_discount(count) + backoff_mass * F.col("lower")) / total
    # Holding out a singleton n-gram also removes it from the lower order's continuation count.
    backoff_prob = F.when(count == 1, F.col("lower_held_out")).otherwise(F.col("lower"))
    held_out_backoff_mass = backoff_mass - get_discount(count) + get_discount(count - 1)
    held_out_mass = (
        count - 1 - get_discount(count - 1) + held_out_backoff_mass * backoff_prob
    )
    held_out_prob = F.when(total > 1, held_out_mass / (total - 1)).otherwise(
        backoff_prob
    )
    estimates = {
        "left_over": backoff_mass / total,
        "chance": prob,
        "held_out": held_out_prob,
    }
    return stats.withColumns(estimates).select(
        *keyed.drop("suffix", "count").columns, *estimates
    )


def _with_context_sums(ngrams: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Add per-context sums. Hot keys use an aggregate and join, not a window, to avoid skew."""
    skew = measure_skew(ngrams, ["context"])
    window = Window.partitionBy("context")
    unskewed = ngrams.filter(~skew.is_hot()).withColumns(
        {k: v.over(window) for k, v in aggs.items()}
    )
    if not skew.parts_by_slot:
        return unskewed
    skewed = ngrams.filter(skew.is_hot())
    totals = skewed.groupBy("context").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return unskewed.unionByName(join_dimension(skewed, materialize(totals), "context"))
