"""Order MinHash: signatures whose similarity reflects the edit distance between two texts.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). A k-mer is a
sequence of ``k`` words, tagged with its occurrence number, so repetition changes the signature.
Each hash function selects the tagged k-mers with the smallest hashes. These are sorted by position
in the text and hashed as a tuple, so moving a passage changes the signature too.

The hash functions are rotations of a single hash: all k-mers are placed on a hash ring, and each
function starts at a different point on it. This requires only one sorted ring per text.

Everything is a column expression of built-in functions, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.arrays import count_less_than, let, search_steps
from stocktide.llm.corpus import WORD_PATTERN

# Pack a hash and a word position into one long, which sorts much faster than a struct. The position
# bits are enough to index every word of the largest string Spark supports.
_POSITION_MASK = 2**30 - 1
_HASH_MASK = ~_POSITION_MASK


def order_minhash(text: Column, k: int = 3, picks: int = 2, length: int = 64) -> Column:
    """Compute a text's signature: ``length`` integers, each a hash of ``picks`` k-mers.

    A text of fewer than ``k`` words is one k-mer. Null, empty and blank texts share one signature.
    The signature depends only on the words, so duplicate rows and other columns do not affect it.
    Ties between k-mers with equal hashes are broken by position in the text.
    """
    if min(k, picks, length) < 1:
        raise ValueError("k, picks and length must be positive")
    origins = F.array(
        *(F.lit(i * 2**64 // length - 2**63).cast("long") for i in range(length))
    )

    def build_signature(words: Column, steps: Column) -> Column:
        def hash_kmer(position: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, position + i if i else position) for i in range(k))
            )

        def compute_component(ring: Column, start: Column) -> Column:
            selected = (
                ring[(start + i) % F.size(ring)].bitwiseAND(_POSITION_MASK)
                for i in range(picks)
            )
            return F.hash(F.transform(F.sort_array(F.array(*selected)), hash_kmer))

        def compute_components(ring: Column) -> Column:
            starts = F.transform(
                origins, lambda origin: count_less_than(ring, origin, steps)
            )
            return F.transform(starts, lambda start: compute_component(ring, start))

        positions = F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0)))
        sorted_kmers = F.sort_array(
            F.transform(positions, lambda pos: _with_position(hash_kmer(pos), pos))
        )
        return let(
            let(sorted_kmers, lambda kmers: _build_hash_ring(kmers, steps)),
            compute_components,
        )

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0),
        lambda words: let(
            search_steps(F.size(words)), lambda steps: build_signature(words, steps)
        ),
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching components in two signatures, from 0 to 1."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight lowercase hex digits per component."""
    hex_values = F.transform(
        signature, lambda value: F.hex(value.cast("long").bitwiseAND(2**32 - 1))
    )
    return F.lower(
        F.array_join(F.transform(hex_values, lambda value: F.lpad(value, 8, "0")), "")
    )


def _with_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _build_hash_ring(sorted_kmers: Column, steps: Column) -> Column:
    """Rehash k-mers with their occurrence numbers and sort. Equal input k-mers must be adjacent."""

    def hash_occurrence(entry: Column, index: Column) -> Column:
        kmer = entry.bitwiseAND(_HASH_MASK)
        is_repeat = F.get(sorted_kmers, index - 1) >= kmer
        occurrence = F.when(
            is_repeat, index - count_less_than(sorted_kmers, kmer, steps)
        ).otherwise(0)
        return _with_position(
            F.xxhash64(kmer, occurrence), entry.bitwiseAND(_POSITION_MASK)
        )

    return F.sort_array(F.transform(sorted_kmers, hash_occurrence))
