"""Near-duplicate detection using bottom-k sketches and exact Jaccard similarity.

Each shingle is hashed to 64 bits, and a document's sketch is its ``sketch_size`` smallest hashes.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. An inverted index on sketch hashes finds candidate pairs. Similar sketches differ in few hashes,
   so each node is indexed only under its rarest ones, one more than its mismatch budget (prefix
   filtering). This keeps common phrases and boilerplate from producing long posting lists.
3. Nodes with enough overlap form a *candidate group*, and only their full shingle sets are loaded.
   Within a group, pairs are filtered by a similarity estimate from the sketch of their union, then
   verified exactly.

There are no false positives. A false negative requires a sketch to be off by five standard
deviations: about one in a million pairs right at the threshold, and far fewer above it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import (
    TokenizedTexts,
    find_sorted,
    from_binary,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    mix64,
    to_binary,
)
from stocktide.llm.corpus import (
    join_by_doc_key,
    doc_key,
    text_or_empty,
    exclude_documents,
)
from stocktide.llm.linking import link_similar
from stocktide.llm.tasks import Columns, map_texts
from stocktide.operators.components import connected_components
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_DEVIATIONS = 5
_SKETCH_SCHEMA = (
    "n_shingles long, digest binary, sketch array<long>, spare int, outline binary"
)
_NO_VALUE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have at least ``percent`` Jaccard similarity.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text
    is a single shingle, and a text with no words has none.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and the per-text offsets."""
        return self.sets_of_words(TokenizedTexts.of(pc.ascii_lower(texts)))

    def sets_of_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingle_sets``, for texts that are already lowercased and tokenized."""
        padding = self.shingle_words - 1
        starts = words.offsets[:-1] + padding * np.arange(len(words.counts))
        padded = np.zeros(len(words.codes) + padding * len(words.offsets), np.uint64)
        padded[concat_ranges(starts, words.counts)] = hash_strings(words.distinct)[
            :, 0
        ][words.codes]
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])

        counts = np.maximum(words.counts - padding, words.counts > 0)
        values = hashes.view(np.int64)[concat_ranges(starts, counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1], offsets[1:]):
            values[start:end].sort()
        is_first = values != np.roll(values, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return values[is_first], lengths_to_offsets(sum_segments(is_first, offsets))

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each text's sketch, mismatch budget (``spare``) and index payload (``outline``).

        The payload packs the shingle set size, the mismatch budget and a bitmap of the sketch.
        """
        hashes, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        sketch_sizes = np.minimum(sizes, self.sketch_size)
        sketch_hashes = hashes[concat_ranges(offsets[:-1], sketch_sizes)]
        # Hashes unique to a larger matching set can also evict shared hashes from its sketch.
        max_evicted = (
            sketch_sizes
            - self.sketch_size
            + self._unshared(sizes * 100 // self.percent)
        )
        budgets = np.maximum(self._unshared(sizes), max_evicted)

        bits = np.zeros((len(sizes), 64 * -(-self.sketch_size // 12)), bool)
        bits[
            np.repeat(np.arange(len(sizes)), sketch_sizes),
            sketch_hashes % bits.shape[1],
        ] = True
        payloads = np.column_stack(
            [sizes, budgets, np.packbits(bits, axis=1).view(np.int64)]
        )
        digests = hash_strings(to_binary(hashes, offsets))
        return {
            "n_shingles": sizes,
            "digest": [digest.tobytes() for digest in digests],
            "sketch": pa.ListArray.from_arrays(
                lengths_to_offsets(sketch_sizes), sketch_hashes
            ),
            "spare": budgets,
            "outline": [payload.tobytes() for payload in payloads],
        }

    def overlap_test(self, payloads: pa.Array) -> PairPredicate:
        """Build a predicate that prefilters candidate pairs by their ``outline`` payloads.

        The Hamming distance between bitmaps is a lower bound on the number of differing hashes.
        """
        decoded = from_binary(payloads, "<i8")[0].reshape(len(payloads), -1)
        sizes = decoded[:, 0]
        budgets = decoded[:, 1]
        bitmaps = decoded[:, 2:].astype(np.uint64)

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = self._sizes_allow(sizes[left], sizes[right])
            left, right = left[mask], right[mask]
            distances = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1, dtype=int
            )
            mask[mask] = distances <= budgets[left] + budgets[right]
            return mask

        return is_candidate

    def link_test(self, payloads: pa.Array) -> PairPredicate:
        """Build a predicate that checks full sets by size, then estimated and exact similarity."""
        hashes, offsets = from_binary(payloads, "<i8")
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        positions = np.arange(self.sketch_size)
        prefixes = hashes.take(starts[:, None] + positions, mode="clip")
        sketches = np.where(positions < sizes[:, None], prefixes, _NO_VALUE)

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = np.flatnonzero(self._sizes_allow(sizes[left], sizes[right]))
            mismatches = _count_sketch_mismatches(
                sketches[left[pairs]], sketches[right[pairs]]
            )
            total_sizes = sizes[left[pairs]] + sizes[right[pairs]]
            max_union = total_sizes * 100 // (100 + self.percent)
            pairs = pairs[mismatches <= self._unshared(max_union)]

            matched = np.zeros(len(left), bool)
            left_nodes, group_starts = np.unique(left[pairs], return_index=True)
            for node, node_pairs in zip(left_nodes, np.split(pairs, group_starts[1:])):
                right_nodes = right[node_pairs]
                right_hashes = hashes[
                    concat_ranges(starts[right_nodes], sizes[right_nodes])
                ]
                found = (
                    find_sorted(hashes[offsets[node] : offsets[node + 1]], right_hashes)
                    >= 0
                )
                intersection = sum_segments(
                    found, lengths_to_offsets(sizes[right_nodes])
                )
                union = sizes[node] + sizes[right_nodes] - intersection
                matched[node_pairs] = 100 * intersection >= self.percent * union
            return matched

        return is_match

    def _sizes_allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return 100 * np.minimum(left, right) >= self.percent * np.maximum(left, right)

    def _unshared(self, sizes: np.ndarray) -> np.ndarray:
        """Return a probabilistic upper bound on sketch mismatches at ``percent`` set overlap."""
        sample_sizes = np.minimum(sizes, self.sketch_size)
        rate = 1 - self.percent / 100
        variance = (
            sample_sizes * rate * (1 - rate) * (1 - sample_sizes / np.maximum(sizes, 1))
        )
        bound = np.ceil(sample_sizes * rate + _DEVIATIONS * np.sqrt(variance)).astype(
            np.int64
        )
        return np.minimum(bound, sizes * (100 - self.percent) // 100)


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Return one row per document with ``n_shingles``, ``component_id`` and a ``kept`` flag.

    ``component_id`` is the minimum id in the connected component, and the document with that id is
    kept. Texts that are null or have no words match nothing. Each row is evaluated on its own text,
    so duplicate rows get the same result. A row with a null id is kept only if every id in its
    component is null. Other columns are ignored, and empty input returns no rows. ``block_size``
    affects the execution plan, not the result.
    """
    texts = docs.select(doc_key(), text_or_empty())
    sketches = materialize(map_texts(texts, config.sketch, _SKETCH_SCHEMA))
    nodes = _deduplicate_shingle_sets(sketches)
    candidate_pairs = link_similar(
        _build_inverted_index(nodes), config.overlap_test, block_size
    )
    candidate_groups = _with_roots(
        connected_components(candidate_pairs, "node", "label")
    )
    candidates = _with_shingle_sets(docs, nodes.join(candidate_groups, "node"), config)
    edges = link_similar(candidates, config.link_test, block_size)

    components = connected_components(edges, "node", "label")
    clustered = nodes.select("node", "digest", "least_id").join(
        components, "node", "left"
    )
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = clustered.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    component_ids = join_dimension(clustered, min_ids, "component").select(
        "digest", "component_id"
    )
    doc_digests = sketches.select("doc_key", "n_shingles", "digest")
    return join_dimension(doc_digests, component_ids, "digest", "left").selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "n_shingles",
        "coalesce(component_id, doc_key.doc_id) as component_id",
        "coalesce(component_id, doc_key.doc_id) <=> doc_key.doc_id as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, preserving all columns."""
    duplicate_keys = (
        find_near_duplicates(docs, config).filter("not kept").select("doc_key")
    )
    return exclude_documents(docs, materialize(duplicate_keys))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with a representative document.

    The result is materialized to keep the generated node ids stable.
    """
    first_aggs = (
        F.first(name).alias(name) for name in ("doc_key", "sketch", "spare", "outline")
    )
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(F.min("doc_key.doc_id").alias("least_id"), *first_aggs)
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def _build_inverted_index(nodes: DataFrame) -> DataFrame:
    """Index each node under its rarest sketch hashes, skipping hashes unique to that node."""
    hashes = nodes.select("node", F.explode("sketch").alias("value"))
    shared_hashes = hashes.groupBy("value").count().filter("count > 1")
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
        "repeated"
    )
    ranked = (
        join_dimension(hashes, shared_hashes, "value")
        .repartition("node")
        .groupBy("node")
        .agg(by_rarity)
    )
    prefix_length = F.col("spare") + 1 - (F.col("retained") - F.size("repeated"))
    payloads = nodes.select(
        "node", "spare", "outline", F.size("sketch").alias("retained")
    )
    entries = ranked.join(payloads, "node").filter(prefix_length > 0)
    index_key = F.explode(F.slice("repeated", 1, prefix_length)).alias("group")
    return materialize(
        entries.select(index_key, "node", F.col("outline").alias("payload"))
    )


def _with_roots(components: DataFrame) -> DataFrame:
    roots = components.selectExpr("component as node", "component").distinct()
    return components.unionByName(roots).withColumnRenamed("component", "group")


def _with_shingle_sets(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute the full shingle sets of the candidate nodes from their texts."""

    def compute_payloads(texts: pa.Array) -> Columns:
        return {"payload": to_binary(*config.shingle_sets(texts))}

    keys = materialize(candidates.select("doc_key", "group", "node"))
    joined, match_col = join_by_doc_key(docs.select("doc_id", "text"), keys, "inner")
    texts = joined.select(f"{match_col}.group", f"{match_col}.node", text_or_empty())
    return materialize(map_texts(texts, compute_payloads, "payload binary"))


def _count_sketch_mismatches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of sketches, count the hashes in their union sketch found on only one side."""
    merged = np.sort(np.hstack([left, right]), axis=1)
    is_dup = np.zeros(merged.shape, bool)
    is_dup[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_union = (np.cumsum(~is_dup, axis=1, dtype=np.int32) <= left.shape[1]) & (
        merged < _NO_VALUE
    )
    return np.count_nonzero(in_union, axis=1) - 2 * np.count_nonzero(
        in_union & is_dup, axis=1
    )
