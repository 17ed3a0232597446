"""Count overlaps between time intervals without a pairwise self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize
from stocktide.operators.ordered import split_into_balanced_chunks

# Exceeds any timestamp in microseconds. Adding it to a timestamp gives a positive 62-bit number.
_FAR_FUTURE = 2**61


def count_overlaps(
    intervals: DataFrame, group: str, key: str, start: str, end: str
) -> DataFrame:
    """Return each ``key``'s number of ``overlaps`` within its group, and its earliest overlap.

    Two intervals overlap if each starts before the other ends; a null end means open-ended.
    ``first_overlap`` is the key of the earliest overlapping interval, with ties to the lowest key.

    A sweep line visits the endpoints in descending time order. An interval overlaps those that end
    after its start, minus those that start at or after its end; both are running counts.
    Zero-length intervals (instants) are counted separately because they never overlap each other.
    """
    normalized = intervals.select(
        F.col(group).alias("group"),
        F.col(key).alias("key"),
        F.unix_micros(start).alias("start"),
        F.coalesce(F.unix_micros(end), F.lit(_FAR_FUTURE)).alias("end"),
    )
    endpoints, sweep_window = split_into_balanced_chunks(
        normalized.selectExpr(
            "*", "stack(2, -start, false, -end, true) as (age, is_end)"
        ),
        ["group"],
        ["age", "is_end", "key"],
    )
    totals = sweep_window.with_totals_before(
        endpoints,
        sums={
            "ends": F.expr("int(start < end and is_end)"),
            "starts": F.expr("int(start < end and not is_end)"),
            "instant_ends": F.expr("int(start = end and is_end)"),
            "instant_starts": F.expr("int(start = end and not is_end)"),
        },
        minima={
            "oldest": F.expr("if(is_end, struct(start, key), null)"),
            "first_reversed": F.expr("if(is_end and start > end, start, null)"),
        },
    )
    has_inverted = not endpoints.filter("start > end").isEmpty()
    totals = materialize(totals) if has_inverted else totals
    interval_overlaps = "if(is_end, -starts, ends - int(start < end))"
    instant_overlaps = "if(start < end, if(is_end, -instant_starts, instant_ends), 0)"
    partials = (
        totals.filter("start <= end")
        .selectExpr("key", f"{interval_overlaps} + {instant_overlaps} as overlaps")
        .unionByName(_find_earliest_candidates(totals), allowMissingColumns=True)
    )
    if has_inverted:
        encloses = "first_reversed < end"
        is_enclosed = "start > end and oldest.start < end"
        nested = totals.filter("not is_end").filter(f"{encloses} or ({is_enclosed})")
        partials = partials.unionByName(
            _find_inverted_overlaps(nested), allowMissingColumns=True
        )
    return partials.groupBy(F.col("key").alias(key)).agg(
        F.zeroifnull(F.sum("overlaps")).alias("overlaps"),
        F.min("candidate")["key"].alias("first_overlap"),
    )


def _find_earliest_candidates(totals: DataFrame) -> DataFrame:
    """Return candidates for each interval's earliest overlap: the oldest not ended at its start.

    If that is the interval itself, it is also the oldest for every interval it overlaps, so
    emitting each match in both directions supplies its candidates.
    """
    return (
        totals.filter("not is_end")
        .withColumn("met", F.expr("oldest.key != key and oldest.start < end"))
        .selectExpr(
            """stack(2, key, if(met, oldest, null), if(met, oldest.key, null), struct(start, key))
            as (key, candidate)"""
        )
        .filter("key is not null")
    )


def _find_inverted_overlaps(intervals: DataFrame) -> DataFrame:
    """Count overlaps with inverted intervals (end before start), which clock skew can produce.

    An inverted (inner) interval overlaps only the regular (outer) intervals that strictly enclose
    it, and the input holds only intervals with such a match. Two lower bounds first differ at
    exactly one bit, so pairs are bucketed by that bit and the prefix above it. Within a bucket all
    outer intervals start first, so counting reduces to a sweep over the upper bounds.
    """
    keys = ["group", "bit", "prefix"]
    bucketed = (
        intervals.selectExpr(
            "group",
            "key",
            "start > end as is_inner",
            f"least(start, end) + {_FAR_FUTURE} as low",
            "greatest(start, end) as high",
            "explode(sequence(0, 61)) as bit",
        )
        .filter("getbit(low, bit) = int(is_inner)")
        .withColumn("prefix", F.expr("shiftright(low, bit + 1)"))
    )
    # Inner intervals are rare. Materialize their buckets so the true size allows a broadcast join.
    inner_buckets = (
        bucketed.filter("is_inner").groupBy(*keys).agg(F.count("*").alias("inners"))
    )
    chunks, upper_bound_window = split_into_balanced_chunks(
        join_dimension(bucketed, materialize(inner_buckets), keys),
        keys,
        ["high", "is_inner", "key"],
    )
    sums = {
        "inners_below": F.expr("int(is_inner)"),
        "outers_below": F.expr("int(not is_inner)"),
    }
    totals = upper_bound_window.with_totals_before(chunks, sums)
    outer_counts = chunks.groupBy(*keys).agg(F.expr("count_if(not is_inner) as outers"))
    return join_dimension(totals, outer_counts, keys, skewed_like=chunks).selectExpr(
        "key", "if(is_inner, outers - outers_below, inners_below) as overlaps"
    )
