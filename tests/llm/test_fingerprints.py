from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from stocktide.llm.fingerprints import signature_similarity, order_minhash
from stocktide.llm.jobs import document_fingerprints
from tests.build import make_df
from tests.compare import to_sorted_tuples
from tests.llm.corpora import sort_rows, generate_text, words


def estimate_similarities(original, variants, **minhash_kwargs):
    pairs_df = make_df(
        "n int, one string, other string",
        [(n, original, text) for n, text in enumerate(variants)],
    )
    signatures = pairs_df.select(
        "n",
        *(order_minhash(F.col(c), **minhash_kwargs).alias(c) for c in ("one", "other"))
    )
    return [
        value
        for _, value in to_sorted_tuples(
            signatures.select(
                "n", signature_similarity(signatures.one, signatures.other)
            )
        )
    ]


def match_probability(left_words, right_words):
    """Return the probability that two sampled word occurrences are in both texts, in the same order."""

    def index_occurrences(tokens):
        counts = Counter()
        return {
            (word, counts.update([word]) or counts[word]): pos
            for pos, word in enumerate(tokens)
        }

    left_pos = index_occurrences(left_words)
    right_pos = index_occurrences(right_words)
    shared = left_pos.keys() & right_pos.keys()
    union_size = len(left_pos.keys() | right_pos.keys())
    concordant_pairs = sum(
        (left_pos[a] < left_pos[b]) == (right_pos[a] < right_pos[b])
        for a in shared
        for b in shared - {a}
    )
    return concordant_pairs / (union_size * (union_size - 1))


def test_similarity_approximates_exact_match_probability():
    tokens = words(generate_text(0, 600))
    variants = [
        tokens,
        tokens[:400],
        tokens[300:] + tokens[:300],
        tokens * 2,
        Random(0).sample(tokens, 600),
    ]
    actual = estimate_similarities(
        " ".join(tokens), map(" ".join, variants), k=1, length=256
    )
    assert actual == [
        pytest.approx(match_probability(tokens, variant), abs=0.1)
        for variant in variants
    ]


def test_similarity_decreases_with_more_edits():
    original = words(generate_text(0, 1000))
    replacement = words(generate_text(1, 1000))
    variants = [
        " ".join(original[:split] + replacement[split:])
        for split in (1000, 950, 600, 0)
    ]
    identical, minor_edit, major_edit, unrelated = estimate_similarities(
        " ".join(original), variants
    )
    assert 1 == identical > minor_edit > major_edit > unrelated == 0


def test_fingerprints_match_iff_word_sequences_match(spark, rows, docs, corpus_dir):
    signature_rows = docs.select("text", order_minhash(docs.text)).collect()
    pairs = {
        (tuple(words(text)), tuple(signature)) for text, signature in signature_rows
    }
    assert (
        len(pairs)
        == len({tokens for tokens, _ in pairs})
        == len({signature for _, signature in pairs})
    )
    lengths_df = document_fingerprints(spark, corpus_dir).select(
        "doc_id", F.length("fingerprint")
    )
    assert to_sorted_tuples(lengths_df) == sort_rows((row[0], 512) for row in rows)
