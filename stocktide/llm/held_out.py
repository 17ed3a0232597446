"""Count a corpus's trigrams and score its documents, using about as much disk as the corpus itself.

Most trigrams occur once, so one row per trigram would be many times larger than the texts. Instead,
they are shuffled as packed messages, one from each block of texts to each bucket, and never stored:

1. Each bucket counts its trigrams and emits partial sums for the keys it shares with other buckets.
2. The partial sums are merged, and the totals are sent back.
3. Each bucket recounts, now tracking which texts contain each trigram, and emits per-text costs
   (negative log probabilities).

Each step runs in waves, more of them for a larger corpus, so only one wave's shuffle files are
needed at a time. Results do not depend on the number of buckets or waves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import (
    TokenizedTexts,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from stocktide.llm.copy_weights import WEIGHT_SCALE, DuplicateWeights
from stocktide.llm.ngrams import CommonWords, NgramEncoder
from stocktide.llm.smoothing import STEPS_PER_NAT, estimate_discounts
from stocktide.llm.tasks import Columns, map_partitions, slices
from stocktide.llm.trigram_blocks import TrigramBlock, encode_token_bytes
from stocktide.llm.trigram_buckets import (
    BEGIN,
    END,
    LAST_TOKEN,
    UNLISTED,
    NgramBucket,
    BucketAssignment,
    TrigramEntries,
    distinct,
    pack,
    find_run_boundaries,
    unpack,
)
from stocktide.llm.word_measures import WordMeasure
from stocktide.operators.lineage import materialize, stored_briefly

# Spark config key for the number of trigrams a task processes at once.
BUCKET_TRIGRAMS_SETTING = "spark.stocktide.bucketTrigrams"
_DEFAULT_BUCKET_TRIGRAMS = 750_000
# With a small vocabulary, trigrams repeat within each block, so more fit in a bucket and a wave.
_REPEATS_PER_BUCKET, _REPEATS_PER_WAVE = 4, 3
_COUNTING_TASKS = 4
_SLICE_TOKENS = 400_000
_COST_BYTES = 5
_MESSAGES_PER_BATCH = 200

_MESSAGE_SCHEMA = "receiver long, kind long, sender long, content binary"
# Message kinds, in the order a receiver reads them.
_COUNTS, _SUMS, _TEXTS, _COSTS, _TALLY = range(5)


class _Message(NamedTuple):
    receiver: int
    kind: int
    sender: int
    content: bytes


class CodeCounts(NamedTuple):
    """Each short code's count as the middle token of a trigram, and the total weight of its words.

    ``unlisted_limit`` is an upper bound on the total word weight of any single unlisted token.
    """

    occurrences: np.ndarray
    weights: np.ndarray
    unlisted_limit: int


class HeldOutScorer:
    """Computes each document's perplexity under a trigram model of the same corpus.

    Up to ``max_broadcast`` common tokens get short codes, saving space without affecting results.
    """

    def __init__(
        self,
        encoder: NgramEncoder,
        weights: DuplicateWeights,
        common: CommonWords,
        max_broadcast: int,
    ) -> None:
        tokens, first_indices, inverse = np.unique(
            encoder.tokens(common.words), return_index=True, return_inverse=True
        )
        counts = np.bincount(inverse, common.counts)
        top_indices = np.argsort(-counts, kind="stable")[
            : min(max_broadcast, UNLISTED - END - 1)
        ]
        self._coder, self._weights = encoder, weights
        self.listed_words = common.words.take(first_indices[top_indices])
        self.short_codes = partial(_lookup_short_codes, pa.array(tokens[top_indices]))

    def first_look(
        self, name: str, tag_words: Callable[[pa.Array], np.ndarray] | None = None
    ) -> WordMeasure:
        """Build the first-pass measure for ``score``: two-byte codes, plus unlisted tokens in full.

        If ``tag_words`` is given, also store the byte it returns for each unlisted word.
        """
        encoder = self._coder
        lookup_codes = self.short_codes
        names = [
            f"{name}_{suffix}"
            for suffix in ("low", "high", "rare", *["marks"] * bool(tag_words))
        ]

        def encode(words: TokenizedTexts) -> Columns:
            tokens = encoder.tokens(words.distinct)
            vocab_codes = lookup_codes(tokens)
            codes = vocab_codes.take(words.codes)
            rare_positions = np.flatnonzero(codes == UNLISTED)
            rare_ids = words.codes.take(rare_positions)
            rare_offsets = np.searchsorted(rare_positions, words.offsets)
            columns = [
                to_binary(codes.view("u1")[byte::2], words.offsets) for byte in (0, 1)
            ]
            columns.append(to_binary(tokens.take(rare_ids), rare_offsets))
            if tag_words:
                tags = np.zeros(len(vocab_codes), "u1")
                unlisted = np.flatnonzero(vocab_codes == UNLISTED)
                tags[unlisted] = tag_words(words.distinct.take(unlisted))
                columns.append(to_binary(tags.take(rare_ids), rare_offsets))
            return dict(zip(names, columns))

        return WordMeasure(encode, ", ".join(f"{column} binary" for column in names))

    def count(self, encoded: DataFrame, name: str) -> CodeCounts:
        """Count the codes in the materialized ``first_look`` output for the whole corpus."""
        partial_counts = map_partitions(
            self._texts(encoded, name), _count_codes, _MESSAGE_SCHEMA
        )
        totals = _added_up(
            partial_counts, range(_COUNTING_TASKS), (3, 2**16 // _COUNTING_TASKS)
        )
        occurrences, weights, unlisted_weights = np.hstack(totals)
        return CodeCounts(occurrences, weights, int(unlisted_weights.max()))

    def score(
        self, encoded: DataFrame, name: str, counts: CodeCounts | None = None
    ) -> DataFrame:
        """Return the perplexity of each ``row``.

        ``encoded`` must be the materialized ``first_look`` output for the whole corpus, with
        ``n_words`` and, if the corpus has duplicates, ``weight``. Code counts are computed unless
        ``counts`` is given.
        """
        texts = self._texts(encoded, name)
        counts = counts or self.count(encoded, name)
        conf = encoded.sparkSession.conf
        block_size = int(
            conf.get(BUCKET_TRIGRAMS_SETTING, str(_DEFAULT_BUCKET_TRIGRAMS))
        )
        is_small_vocab = self._coder.size <= UNLISTED
        assignment = BucketAssignment.of(
            counts.occurrences,
            block_size * (_REPEATS_PER_BUCKET if is_small_vocab else 1),
        )
        # Process the compact trigrams of common tokens last, when stored sums use the most space.
        waves = assignment.waves(_REPEATS_PER_WAVE if is_small_vocab else 1)[::-1]

        def emit_trigrams(wave: range, with_texts: bool) -> DataFrame:
            send = partial(_send_trigrams, assignment, wave, block_size, with_texts)
            return map_partitions(texts, send, _MESSAGE_SCHEMA)

        with ExitStack() as scoring_stack:
            with ExitStack() as merge_stack:
                emit_sums, wave_dfs = partial(_emit_partial_sums, assignment), []
                for wave in waves:
                    partial_sums = _dispatch_messages(
                        emit_trigrams(wave, with_texts=False), wave, emit_sums
                    )
                    wave_dfs.append(
                        merge_stack.enter_context(stored_briefly(partial_sums))
                    )
                partial_sums, wave_dfs = reduce(DataFrame.union, wave_dfs), []
                for wave in _split_evenly(assignment.shards, -(-len(waves) // 2)):
                    merged = _dispatch_messages(
                        _filter_by_kind(partial_sums, _SUMS), wave, _merge_partial_sums
                    )
                    wave_dfs.append(scoring_stack.enter_context(stored_briefly(merged)))
                totals = reduce(DataFrame.union, wave_dfs)
                summaries = _filter_by_kind(partial_sums.union(totals), _TALLY)
                count_stats = np.vstack(_added_up(summaries, range(1, 4), (1, 6)))

            compute_costs, wave_dfs = (
                partial(
                    _compute_text_costs, assignment, count_stats, 1 / self._coder.size
                ),
                [],
            )
            for wave in waves:
                inputs = emit_trigrams(wave, with_texts=True).union(
                    _filter_by_kind(totals, _SUMS)
                )
                partial_costs = _dispatch_messages(
                    inputs, wave, compute_costs
                ).repartition(-(-len(wave) // 4), "receiver")
                wave_dfs.append(
                    materialize(
                        _process_messages(
                            partial_costs, _sum_costs, "row long, cost long"
                        )
                    )
                )

        costs = (
            reduce(DataFrame.union, wave_dfs)
            .groupBy("row")
            .agg(F.sum("cost").alias("cost"))
        )
        perplexity = F.exp(
            F.col("cost") / STEPS_PER_NAT / (F.col("n_words") + 1)
        ).alias(name)
        return (
            encoded.select("row", "n_words")
            .join(costs, "row")
            .select("row", perplexity)
        )

    def _texts(self, encoded: DataFrame, name: str) -> DataFrame:
        if "weight" not in encoded.columns:
            if not self._weights.copied.isEmpty():
                raise ValueError(
                    "a corpus with copies must be measured with its weights"
                )
            encoded = encoded.withColumn("weight", F.lit(WEIGHT_SCALE))
        code_cols = (
            F.col(f"{name}_{suffix}").alias(suffix)
            for suffix in ("low", "high", "rare")
        )
        return encoded.select("row", "weight", *code_cols)


def _lookup_short_codes(listed: pa.Array, tokens: np.ndarray) -> np.ndarray:
    indices = pc.index_in(pa.array(tokens), value_set=listed).fill_null(
        UNLISTED - END - 1
    )
    return (indices.to_numpy() + END + 1).astype("<u2")


def _split_evenly(length: int, num_splits: int) -> list[range]:
    return [
        range(*bounds)
        for bounds in pairwise(length * i // num_splits for i in range(num_splits + 1))
    ]


def _filter_by_kind(parcels: DataFrame, kind: int) -> DataFrame:
    return parcels.filter(F.col("kind") == kind)


_MessageHandler = Callable[[int, Iterator[_Message]], Iterable[Columns]]


def _dispatch_messages(
    parcels: DataFrame,
    receivers: range,
    handler: _MessageHandler,
    schema: str = _MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle each given receiver's messages to its own partition and apply ``handler`` to them."""
    messages = parcels.filter(
        F.col("receiver").between(receivers.start, receivers.stop - 1)
    )
    partition_id = (F.col("receiver") - receivers.start).cast("int")
    return _process_messages(
        messages.repartitionById(len(receivers), partition_id), handler, schema
    )


def _process_messages(
    parcels: DataFrame, handler: _MessageHandler, schema: str
) -> DataFrame:
    """Stream each receiver's messages to ``handler``, sorted by kind and sender."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        messages = (
            _Message(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        for receiver, group in groupby(messages, lambda message: message.receiver):
            yield from handler(receiver, group)

    return map_partitions(
        parcels.sortWithinPartitions("receiver", "kind", "sender"),
        process_partition,
        schema,
    )


def _messages_to_columns(parcels: Sequence[_Message]) -> Columns:
    return dict(zip(_Message._fields, zip(*parcels)))


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield ``(value, start, end)`` for each run of equal values."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return (
        (int(values[start]), start, end)
        for start, end in pairwise(bounds)
        if start < end
    )


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum occurrences and weights by code, and unlisted token weights by their low 16 bits."""
    counts = np.zeros((3, 2**16), np.int64)
    for texts in slices(batches, "low", _SLICE_TOKENS):
        (codes, code_offsets), (rare_tokens, rare_offsets) = encode_token_bytes(
            texts
        ), from_binary(texts["rare"], "<u8")
        counts[0] += np.bincount(codes, minlength=2**16)
        counts[0, BEGIN] += texts.num_rows
        for total, keys, offsets in zip(
            counts[1:], (codes, rare_tokens.astype("u2")), (code_offsets, rare_offsets)
        ):
            weights = texts["weight"].to_numpy().astype(float).repeat(np.diff(offsets))
            total += np.bincount(keys, weights, 2**16).astype(np.int64)
    chunks = enumerate(np.hsplit(counts, _COUNTING_TASKS))
    yield _messages_to_columns(
        [_Message(receiver, _TALLY, 0, pack(chunk)) for receiver, chunk in chunks]
    )


def _send_trigrams(
    dealing: BucketAssignment,
    wave: range,
    block: int,
    with_texts: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Emit trigram messages per block of consecutive rows, with its first row as the sender id."""
    pending, next_row = TrigramBlock(dealing, wave), 0
    for chunk in slices(batches, "low", _SLICE_TOKENS):
        rows = chunk["row"].to_numpy().astype(np.int64)
        bounds = find_run_boundaries(
            rows - np.arange(len(rows)), rows // pending.max_texts
        )
        for start, end in pairwise(bounds.tolist()):
            is_full = (
                pending.trigrams >= block
                or pending.texts + end - start > pending.max_texts
            )
            if is_full or rows[start] != next_row:
                yield from _build_block_messages(
                    pending, next_row - pending.texts, with_texts
                )
            pending.add(chunk.slice(start, end - start))
            next_row = int(rows[end - 1]) + 1
    yield from _build_block_messages(pending, next_row - pending.texts, with_texts)


def _build_block_messages(
    block: TrigramBlock, sender: int, with_texts: bool
) -> Iterator[Columns]:
    messages = []
    for receiver, entries, postings in block.drain():
        messages.append(_Message(receiver, _COUNTS, sender, entries.pack()))
        if with_texts:
            messages.append(
                _Message(
                    receiver, _TEXTS, sender, pack(postings[None].astype(np.int64))
                )
            )
    if messages:
        yield _messages_to_columns(messages)


def _opened(parcels: Iterable[_Message]) -> tuple[np.ndarray, dict[int, slice]]:
    """Return the unpacked payloads stacked horizontally, and each sender's column slice."""
    payloads = {message.sender: unpack(message.content) for message in parcels}
    sender_slices = _slices_by_sender(
        {sender: payload.shape[1] for sender, payload in payloads.items()}
    )
    return np.hstack(list(payloads.values())), sender_slices


def _slices_by_sender(sizes: dict[int, int]) -> dict[int, slice]:
    bounds = pairwise(lengths_to_offsets(list(sizes.values())))
    return {sender: slice(*span) for sender, span in zip(sizes, bounds)}


def _emit_partial_sums(
    dealing: BucketAssignment, number: int, parcels: Iterator[_Message]
) -> Iterator[Columns]:
    bucket = NgramBucket(
        [TrigramEntries.unpack(message.content) for message in parcels], dealing
    )
    partial_sums = np.vstack([bucket.shared_names.view(np.int64), bucket.shared_sums()])
    messages = [
        _Message(shard, _SUMS, number, pack(partial_sums[:, start:end]))
        for shard, start, end in _iter_runs(bucket.shards)
    ]
    yield _messages_to_columns(
        [
            *messages,
            _summarize_counts(2, bucket.bigram_counts),
            _summarize_counts(3, bucket.trigram_counts),
        ]
    )


def _merge_partial_sums(shard: int, parcels: Iterator[_Message]) -> Iterator[Columns]:
    """Merge partial sums by key and send each bucket its totals, in the order it sent the keys."""
    partial_sums, sender_slices = _opened(parcels)
    keys, inverse = distinct(
        distinct(partial_sums[0])[1] << 16 | partial_sums[1].view(np.int64)
    )
    totals = np.zeros((4, len(keys)), np.int64)
    for total, values in zip(totals, partial_sums[2:].view(np.int64)):
        np.add.at(total, inverse, values)
    is_unigram = np.zeros(len(keys), bool)
    is_unigram[inverse[partial_sums[1] == LAST_TOKEN]] = True
    bucket_totals = (
        (bucket, totals.take(inverse[span], axis=1))
        for bucket, span in sender_slices.items()
    )
    messages = [
        _Message(bucket, _SUMS, shard, pack(sums)) for bucket, sums in bucket_totals
    ]
    yield _messages_to_columns([*messages, _summarize_counts(1, totals[0, is_unigram])])


def _summarize_counts(order: int, counts: np.ndarray) -> _Message:
    """Summarize the counts of one n-gram order: their total and how many are 1, 2, 3, 4 and 5+."""
    summary = np.bincount(np.minimum(counts, 5), minlength=6)
    summary[0] = counts.sum()
    return _Message(order, _TALLY, 0, pack(summary[None]))


def _added_up(
    parcels: DataFrame, receivers: range, shape: tuple[int, int]
) -> list[np.ndarray]:
    """Sum each receiver's payload arrays of the given shape and collect the totals."""

    def sum_payloads(receiver: int, messages: Iterator[_Message]) -> Iterator[Columns]:
        yield {
            "receiver": [receiver],
            "total": [pack(sum(unpack(message.content) for message in messages))],
        }

    totals = dict(
        _dispatch_messages(
            parcels, receivers, sum_payloads, "receiver long, total binary"
        ).collect()
    )
    packed_zeros = pack(np.zeros(shape, np.int64))
    return [
        unpack(totals.get(receiver, packed_zeros)).view(np.int64)
        for receiver in receivers
    ]


def _compute_text_costs(
    dealing: BucketAssignment,
    tallies: np.ndarray,
    uniform: float,
    number: int,
    parcels: Iterator[_Message],
) -> Iterator[Columns]:
    """Emit a bucket's per-text costs. Only counts stay in memory; occurrences stream by block."""
    kind_groups = (group for _, group in groupby(parcels, lambda message: message.kind))
    entries = {
        message.sender: TrigramEntries.unpack(message.content)
        for message in next(kind_groups)
    }
    sender_slices = _slices_by_sender(
        {sender: len(block.weights) for sender, block in entries.items()}
    )
    bucket = NgramBucket(list(entries.values()), dealing)
    del entries
    unigram_sums = np.append(tallies[0, :3], tallies[0, 3:].sum())
    discounts = [estimate_discounts(summary[1:5]) for summary in tallies.tolist()]
    probs = bucket.held_out(
        _opened(next(kind_groups))[0], unigram_sums, discounts, uniform
    )
    costs = np.rint(-np.log(probs) * STEPS_PER_NAT).astype(np.int64)
    outgoing = []
    for message in next(kind_groups):
        (postings,) = unpack(message.content).view(np.int64)
        rows = postings >> 1
        block_costs = costs[sender_slices[message.sender]]
        unique_rows = np.flatnonzero(np.bincount(rows))
        row_costs = np.zeros(unique_rows[-1] + 1, np.int64)
        np.add.at(row_costs, rows, block_costs[np.cumsum(postings & 1) - 1])
        payload = pack(
            np.stack([np.diff(unique_rows, prepend=0), row_costs[unique_rows]]),
            _COST_BYTES,
        )
        if len(outgoing) == _MESSAGES_PER_BATCH:
            yield _messages_to_columns(outgoing)
            outgoing = []
        outgoing.append(_Message(message.sender, _COSTS, number, payload))
    yield _messages_to_columns(outgoing)


def _sum_costs(first_row: int, parcels: Iterator[_Message]) -> Iterator[Columns]:
    payloads = [
        unpack(message.content, _COST_BYTES).view(np.int64) for message in parcels
    ]
    rows = np.hstack([np.cumsum(row_deltas) for row_deltas, _ in payloads])
    row_costs = np.zeros(rows.max() + 1, np.int64)
    np.add.at(row_costs, rows, np.hstack([costs for _, costs in payloads]))
    yield {"row": first_row + np.arange(len(row_costs)), "cost": row_costs}
