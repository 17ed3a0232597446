"""Text scoring with a causal self-attention model over subword ids, trained on Spark.

The network predicts a token's frequency class. Probabilities within a class come from exact
training counts, so the model is a normalized distribution over the whole vocabulary while needing
only a small output layer.

Training runs for one epoch. Documents are hash-partitioned into a few phases of increasing size.
In each phase, all tasks start from the same weights and their trained weights are averaged. A
failed task restarts from the phase's initial weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    pad_segments,
    concat_ranges,
    sum_segments,
)
from stocktide.llm.attention import Adam, AttentionNetwork
from stocktide.llm.subwords import ID_TYPE
from stocktide.llm.tasks import Columns, map_partitions, slices

# Each phase's exclusive end bucket (out of 16 document hash buckets) and learning rate.
_TRAINING_PHASES = ((1, 0.02), (4, 0.01), (16, 0.004))
_WINDOWS_PER_BATCH = 192
# With fewer tokens, each task takes too few optimizer steps for the averaged model to learn much.
_MIN_TOKENS_PER_TASK = 1_000_000
# Task weights are pre-aggregated in this many partitions before being collected to the driver.
_NUM_PARTIAL_SUMS = 16
_WEIGHTED_SUM_SCHEMA = "tokens long, weighted binary"
_START_SYMBOL = 0
_NO_CLASS = -1


@dataclass(frozen=True)
class LanguageModel:
    """A network plus each token id's input symbol, class and within-class log probability."""

    network: AttentionNetwork
    weights: np.ndarray
    symbols: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    id_type: str = ID_TYPE

    @classmethod
    def train(
        cls,
        encoded: DataFrame,
        vocabulary: int,
        network: AttentionNetwork = AttentionNetwork(),
        seed: int = 0,
        id_type: str = ID_TYPE,
    ) -> LanguageModel:
        """Train on the ``ids`` column, scanning the input once for token counts and once per phase.

        Rows are not deduplicated. Empty input gives a uniform distribution over the vocabulary.
        ``id_type`` is the storage dtype of the ids, for both training and later scoring.
        """
        counts = _count_ids(encoded.select("ids"), vocabulary, id_type)
        model = replace(cls.untrained(counts, network, seed), id_type=id_type)
        ids_df = encoded.select("ids").coalesce(
            int(counts.sum()) // _MIN_TOKENS_PER_TASK + 1
        )
        bucket = F.pmod(F.xxhash64("ids", F.lit(seed)), _TRAINING_PHASES[-1][0])
        start = 0
        for end, learning_rate in _TRAINING_PHASES:
            model = model._trained_on(
                ids_df.filter(bucket.between(start, end - 1)), learning_rate
            )
            start = end
        return model

    @classmethod
    def untrained(
        cls, counts: np.ndarray, network: AttentionNetwork, seed: int = 0
    ) -> LanguageModel:
        """Initialize a model from token counts, with classes of roughly equal probability mass.

        The most frequent ids each get their own input symbol; the rest share half of the symbols.
        """
        unigram_probs = (counts + 0.5) / (counts + 0.5).sum()
        order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(order)
        half = network.symbols // 2
        symbols = np.where(ranks + 1 < half, ranks + 1, half + ranks % half)
        preceding_mass = (np.cumsum(unigram_probs[order]) - unigram_probs[order])[ranks]
        classes = np.minimum(ranks, (preceding_mass * network.classes).astype(np.int64))
        class_probs = np.bincount(classes, unigram_probs, network.classes)
        weights = network.initial_weights(class_probs, seed)
        in_class_log_probs = np.log(unigram_probs / class_probs[classes])
        # Windows are read in random order, so a smaller dtype keeps more of them in the CPU cache.
        dtype = np.min_scalar_type(-max(network.symbols, network.classes))
        return cls(
            network,
            weights,
            symbols.astype(dtype),
            classes.astype(dtype),
            in_class_log_probs,
        )

    def score(self, encoded: DataFrame) -> DataFrame:
        """Replace ``ids`` with the token count (``n_subwords``) and log10 probability (``score``).

        Every token is scored once, regardless of text length. Null ``ids`` are treated as empty and
        score 0. Rows are scored independently. Existing ``n_subwords`` and ``score`` columns are
        overwritten; all other columns are passed through.
        """
        model_bc = encoded.sparkSession.sparkContext.broadcast(self)
        input_df = encoded.drop("n_subwords", "score").withColumn(
            "ids", F.ifnull("ids", F.lit(b""))
        )
        passthrough_df = input_df.drop("ids")

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in slices(batches, "ids"):
                ids, offsets = from_binary(chunk["ids"], model_bc.value.id_type)
                log_probs = sum_segments(
                    model_bc.value.log_probabilities(ids, offsets), offsets
                )
                scores = {
                    "n_subwords": np.diff(offsets),
                    "score": log_probs / math.log(10),
                }
                yield {name: chunk[name] for name in passthrough_cols} | scores

        passthrough_cols = passthrough_df.columns
        schema = passthrough_df.selectExpr(
            "*", "0L as n_subwords", "0D as score"
        ).schema
        return map_partitions(input_df, score_partition, schema)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability given the preceding tokens in its text."""
        log_probs, position = self.log_shares[ids], 0
        for windows, targets, mask in self.batches(ids, offsets):
            class_log_probs = self.network.log_probabilities(
                self.weights, windows, targets
            )[mask]
            log_probs[position : position + len(class_log_probs)] += class_log_probs
            position += len(class_log_probs)
        return log_probs

    def batches(
        self, ids: np.ndarray, offsets: np.ndarray, shuffled: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sliding windows, target classes and a mask of non-padding targets.

        Windows advance by the stride and predict that many tokens, so each token is predicted
        once. Each text is left-padded with start symbols, and no window crosses into another text.
        """
        context = self.network.context
        stride = self.network.stride
        lengths = np.diff(offsets)
        left_pad = context - stride + 1
        n_windows = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(n_windows * stride + left_pad)
        right_pad = np.append(0, n_windows * stride - lengths)
        padding = right_pad + np.append(np.full_like(lengths, left_pad), context)
        inputs = pad_segments(self.symbols[ids], lengths, padding, _START_SYMBOL)
        starts = (
            np.repeat(padded_offsets[:-1], n_windows)
            + concat_ranges(np.zeros_like(n_windows), n_windows) * stride
        )
        targets = pad_segments(
            self.classes[ids], lengths, right_pad, _NO_CLASS
        ).reshape(-1, stride)

        windows = sliding_window_view(inputs, context)
        order = np.arange(len(starts))
        if shuffled:
            np.random.default_rng(0).shuffle(order)
        for batch_start in range(0, len(order), _WINDOWS_PER_BATCH):
            indices = order[batch_start : batch_start + _WINDOWS_PER_BATCH]
            batch_targets = targets.take(indices, axis=0).ravel().astype(np.intp)
            yield windows[starts[indices]], np.maximum(
                batch_targets, 0
            ), batch_targets != _NO_CLASS

    def _trained_on(self, ids_df: DataFrame, learning_rate: float) -> LanguageModel:
        """Train on each partition independently and average the results weighted by token count."""
        model_bc = ids_df.sparkSession.sparkContext.broadcast(self)

        def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            model = model_bc.value
            weights, n_tokens = model.weights.copy(), 0
            optimizer = Adam(weights, learning_rate)
            for chunk in slices(batches, "ids"):
                ids, offsets = from_binary(chunk["ids"], model.id_type)
                n_tokens += len(ids)
                for batch in model.batches(ids, offsets, shuffled=True):
                    optimizer.step(model.network.gradient(weights, *batch))
            if n_tokens:
                yield {
                    "tokens": [n_tokens],
                    "weighted": [(weights.astype(float) * n_tokens).tobytes()],
                }

        task_weights = map_partitions(
            ids_df.dropna(), train_partition, _WEIGHTED_SUM_SCHEMA
        )
        sums = map_partitions(
            task_weights.repartition(_NUM_PARTIAL_SUMS),
            _sum_weighted_params,
            _WEIGHTED_SUM_SCHEMA,
        ).collect()
        model_bc.unpersist()
        if not sums:
            return self
        mean = sum(np.frombuffer(row.weighted) for row in sums) / sum(
            row.tokens for row in sums
        )
        return replace(self, weights=mean.astype(np.float32))


def _sum_weighted_params(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    n_tokens, total = 0, 0.0
    for batch in batches:
        n_tokens += int(batch["tokens"].to_numpy().sum())
        total += (
            from_binary(batch["weighted"], "<f8")[0]
            .reshape(batch.num_rows, -1)
            .sum(axis=0)
        )
    if n_tokens:
        yield {"tokens": [n_tokens], "weighted": [total.tobytes()]}


def _count_ids(ids_df: DataFrame, vocabulary: int, id_type: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocabulary, np.int64)
        for chunk in slices(batches, "ids"):
            counts += np.bincount(
                from_binary(chunk["ids"], id_type)[0], minlength=vocabulary
            )
        yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(ids_df.dropna(), count_partition, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), vocabulary)
