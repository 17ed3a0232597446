"""Helpers for building expressions on array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def search_steps(length: Column) -> Column:
    """Return the descending powers of two ``count_less_than`` needs for an array of this length."""
    highest_bit = F.length(F.bin(length)) - 1
    return F.transform(
        F.sequence(highest_bit, F.lit(0)), lambda bit: F.pow(2, bit).cast("int")
    )


def count_less_than(sorted_array: Column, value: Column, steps: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
