import zlib
from collections import Counter
from itertools import combinations

from stocktide.llm.jobs import balanced_shards
from stocktide.llm.sharding import (
    compute_admission_cutoffs,
    assign_shards,
    link_exact_duplicates,
)
from tests.build import make_df
from tests.compare import to_sorted_tuples
from tests.llm.corpora import sort_rows

EDGE_SCHEMA = "doc_id long, neighbour long"


def check_and_get_shard_sizes(sharded_df):
    """Assert that each shard's slots are contiguous and return the total size per shard."""
    shard_sizes, next_slot = Counter(), Counter()
    for shard, slot, size in to_sorted_tuples(sharded_df, "shard", "slot", "size"):
        assert slot == next_slot[shard]
        next_slot[shard] += 1
        shard_sizes[shard] += size or 0
    return shard_sizes


def test_every_row_is_assigned_to_exactly_one_shard(spark, rows, corpus_dir):
    sharded_df = balanced_shards(spark, corpus_dir)
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
    assert to_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert check_and_get_shard_sizes(sharded_df).keys() <= set(range(8))


def test_sample_shards_are_balanced_within_one_percent_and_colocate_duplicates(
    spark, sample_dir
):
    sharded_df = balanced_shards(spark, sample_dir)
    shard_sizes = check_and_get_shard_sizes(sharded_df).values()
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    checksum_shard_pairs = set(to_sorted_tuples(sharded_df, "text_crc32", "shard"))
    assert len(checksum_shard_pairs) == len(dict(checksum_shard_pairs))


def test_duplicates_are_colocated_unless_group_exceeds_shard_capacity(as_on_a_cluster):
    groups = [-1] * 400 + [n // 4 for n in range(200)] + list(range(1000, 1600))
    items_df = make_df(
        "doc_id long, size long, text int",
        [(n, 5 + n % 11, g) for n, g in enumerate(groups)],
    )
    sharded_df = assign_shards(
        items_df, link_exact_duplicates(items_df, "text"), shards=8
    )
    shard_sizes = check_and_get_shard_sizes(sharded_df)
    assert len(shard_sizes) == 8
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 45

    shards_per_group = Counter(
        group for group, _ in set(to_sorted_tuples(sharded_df, "text", "shard"))
    )
    assert shards_per_group.pop(-1) >= 3
    assert sum(num_shards > 1 for num_shards in shards_per_group.values()) <= 5


def test_label_propagation_cuts_few_edges_in_planted_communities():
    edges = [
        pair
        for start in range(0, 120, 6)
        for pair in combinations(range(start, start + 6), 2)
    ]
    items_df = make_df("doc_id long, size long", [(n, 1) for n in range(120)])
    sharded_df = assign_shards(
        items_df, make_df(EDGE_SCHEMA, edges), shards=4, max_steps=4, slack=0.2
    )
    shard_by_doc = dict(to_sorted_tuples(sharded_df, "doc_id", "shard"))
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.2 * len(edges)
    assert max(check_and_get_shard_sizes(sharded_df).values()) <= 36


def test_ignores_invalid_edges_and_preserves_extra_columns():
    items_df = make_df(
        "doc_id long, size long, shard string, item int",
        [(1, None, "x", 7), (2, 3, "x", 8)],
    )
    edges_df = make_df(EDGE_SCHEMA, [(1, 1), (1, None), (None, 2), (2, 99)])
    sharded_df = assign_shards(items_df, edges_df, shards=1)
    assert to_sorted_tuples(sharded_df) == [(1, None, 7, 0, 0), (2, 3, 8, 0, 1)]


def test_full_shards_can_swap_items_but_not_grow():
    assert compute_admission_cutoffs(
        [(0, 5, 1, 10), (1, 4, 0, 10)], [100, 100], 100
    ) == [0, 0]
    assert compute_admission_cutoffs(
        [(0, 5, 1, 10), (0, 3, 1, 10), (1, 4, 0, 10)], [100, 100], 100
    ) == [4, 0]
