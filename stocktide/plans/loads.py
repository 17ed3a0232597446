"""Split a backlog into incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import TypeVar

Unit = TypeVar("Unit")


def split_into_loads(units: Sequence[Unit], num_loads: int) -> list[Sequence[Unit]]:
    """Split dates or batch numbers into up to ``num_loads`` non-empty chunks of similar size."""
    if num_loads < 1:
        raise ValueError(f"loads must be at least 1, not {num_loads}")
    boundaries = [len(units) * i // num_loads for i in range(num_loads + 1)]
    return [units[start:end] for start, end in pairwise(boundaries) if start < end]
