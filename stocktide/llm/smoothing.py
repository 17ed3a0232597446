"""Discount estimation and the fixed-point cost scale for modified Kneser-Ney smoothing."""

from __future__ import annotations

from collections.abc import Sequence

# Discounts for n-gram counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Costs are fixed-point negative log probabilities, because integer sums are order-independent.
STEPS_PER_NAT = 2**24


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams that occur 1, 2, 3 and 4 times."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    counts = (None, *counts_of_counts)
    ratio = counts[1] / (counts[1] + 2 * counts[2])
    discounts = tuple(
        k - (k + 1) * ratio * counts[k + 1] / counts[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS
