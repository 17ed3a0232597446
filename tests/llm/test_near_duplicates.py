from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stocktide.llm.arrays import to_binary
from stocktide.llm.jobs import near_duplicate_groups
from stocktide.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tests.compare import to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, lower, generate_text, words

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_dedup(rows, shingle_size):
    tokenized = [words(lower(row[1])) for row in rows]
    shingle_sets = [
        {
            tuple(t[i : i + shingle_size])
            for i in range(max(len(t) - shingle_size + 1, bool(t)))
        }
        for t in tokenized
    ]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        smaller, larger = sorted((shingle_sets[a], shingle_sets[b]), key=len)
        if smaller and 5 * len(smaller) >= 4 * len(larger) and b not in components[a]:
            overlap = len(smaller & larger)
            if 5 * overlap >= 4 * (len(smaller) + len(larger) - overlap):
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        (r[0], len(s), c, r[0] == c)
        for r, s, c in zip(rows, shingle_sets, component_ids)
    )


def test_edge_cases_match_brute_force(spark, rows, corpus_dir):
    assert to_sorted_tuples(
        near_duplicate_groups(spark, corpus_dir)
    ) == brute_force_near_dedup(rows, 2)


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force_near_dedup(list(sample_texts.items()), 2)
    assert to_sorted_tuples(near_duplicate_groups(spark, sample_dir)) == expected


def test_splitting_duplicate_cluster_into_blocks_preserves_components(as_on_a_cluster):
    rng = Random(0)
    original = words(generate_text(0, 150))
    variants = [original]
    for variant_id in range(160):
        variant = list(rng.choice(variants))
        for pos in rng.sample(range(150), rng.randint(0, 5)):
            variant[pos] = f"edit{variant_id}"
        variants.append(variant)
    rng.shuffle(variants)
    rows = list(enumerate(map(" ".join, variants)))
    expected = brute_force_near_dedup(rows, 5)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    assert (
        to_sorted_tuples(
            find_near_duplicates(documents(rows), block_size=12), *RESULT_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize(
    ("own", "shared", "other"), [(0, 4, 1), (0, 56, 14), (50, 400, 50), (0, 400, 100)]
)
def test_pairs_pass_all_filters_at_jaccard_threshold_and_fail_just_below(
    own, shared, other
):
    def make_text(pair_id, start, count):
        return " ".join(f"{pair_id}-{n}" for n in range(start, start + count))

    spans = [(0, own + shared), (own, shared + other), (own, shared + other + 1)]
    texts = pa.array(
        [make_text(pair_id, *span) for pair_id in range(300) for span in spans]
    )
    config = SimilarityConfig(shingle_words=1)
    base_indices = np.arange(0, len(texts), 3)
    is_candidate = config.overlap_test(pa.array(config.sketch(texts)["outline"]))
    assert is_candidate(base_indices, base_indices + 1).all()
    is_near_duplicate = config.link_test(to_binary(*config.shingle_sets(texts)))
    assert is_near_duplicate(base_indices, base_indices + 1).all()
    assert not is_near_duplicate(base_indices, base_indices + 2).any()
