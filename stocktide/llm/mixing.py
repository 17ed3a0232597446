"""Weighted source mixing by hash-threshold sampling, without sorting documents.

Each document gets a sampling key (``ticket``), a hash of its id and text. A source is repeated for
as many full epochs as fit in its target, plus a partial epoch up to the key at which the target is
met. That threshold is found from a histogram of sizes bucketed by the keys' leading bits; only the
bucket containing the target is refined, using the next bits. All budgets use the same keys, so a
smaller mix is always a subset of a larger one.

Only DataFrame functions are used, and only scalar aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.corpus import WORD_PATTERN, join_by_doc_key, doc_key, text_or_empty
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize
from stocktide.operators.ordered import split_into_balanced_chunks

_SAMPLING_KEY_BITS = 60
_BITS_PER_LEVEL = 12


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix for each ``budget``.

    A budget is a fraction of the corpus's total ``size`` (word count by default). ``weights`` is
    either a mapping from ``source`` to weight (0 if unlisted) or a sequence that is cycled over the
    sources sorted by name, nulls last. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed by weight. Each source meets its ``target`` to within half a document.

    Returns one row per input row and budget, including ``doc_key``, ``source``, ``size`` and
    ``source_size``. Null is treated as its own source, and a null text or size counts as 0.
    Zero-size documents appear only in full epochs. Rows with the same id (including null) and text
    share a sampling key and are sampled together. Other columns are ignored, and empty input gives
    an empty result.
    """
    if not budgets or min(budgets) < 0:
        raise ValueError("give at least one budget, and no negative one")
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) if size is None else size
    )
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    doc_sizes = materialize(
        docs.select(
            doc_key(), source_key, F.zeroifnull(size).cast("long").alias("size")
        )
    )
    sampling_key = F.shiftrightunsigned(
        F.xxhash64("doc_key", F.lit(seed)), 64 - _SAMPLING_KEY_BITS
    )
    keyed_docs = doc_sizes.withColumn("ticket", sampling_key)

    sources = keyed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted = materialize(_with_weights(sources, weights))
    allocations = [
        _allocate_budget(weighted, budget, max_epochs)
        for budget in sorted(set(budgets))
    ]
    targets = reduce(DataFrame.unionByName, allocations)
    thresholds = targets.join(
        _find_sampling_thresholds(keyed_docs, targets), ["origin", "budget"], "left"
    )

    in_partial_epoch = (F.col("ticket") < F.col("threshold")) & (F.col("size") > 0)
    copies = F.col("epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    return join_dimension(keyed_docs, materialize(thresholds), "origin").select(
        "doc_key",
        "origin.source",
        "size",
        "source_size",
        "budget",
        "target",
        copies.alias("copies"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, keeping all columns. ``mix`` must have one budget."""
    sampled = mix.filter("copies > 0").select("doc_key", "source", "copies").distinct()
    joined, match_col = join_by_doc_key(docs, materialize(sampled), "inner")
    same_source = joined.filter(
        F.col("source").cast("string").eqNullSafe(F.col(match_col)["source"])
    )
    copy_number = F.explode(F.sequence(F.lit(1), F.col(match_col)["copies"]))
    return same_source.withColumn(match_col, copy_number).drop(match_col)


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    name = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(name.eqNullSafe(source), weight)
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0)).cast("double"))
    with_null_flag = sources.withColumn("unnamed", name.isNull())
    chunks, window = split_into_balanced_chunks(
        with_null_flag, [], ["unnamed", "origin"]
    )
    weight = F.lit([float(weight) for weight in weights])[
        F.col("number") % len(weights)
    ]
    numbered = window.with_totals_before(chunks, {"number": F.lit(1)})
    return numbered.select("origin", "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate each source a ``target`` by weight, as full ``epochs`` and a remainder, ``rest``."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    remaining_budget = 0.0
    uncapped_weight = 1.0
    prev_n_capped = None
    while True:
        is_capped = weight * remaining_budget / uncapped_weight > capacity
        total_size, n_capped, capped_size, next_uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not next_uncapped_weight:
            break
        remaining_budget = budget * total_size - capped_size
        uncapped_weight = next_uncapped_weight
        prev_n_capped = n_capped
    target = F.least(
        weight * remaining_budget / uncapped_weight, capacity.cast("double")
    )
    allocation = sources.withColumns({"budget": F.lit(float(budget)), "target": target})
    target_size = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    return allocation.selectExpr(
        "*",
        f"{target_size} div {epoch_size} as epochs",
        f"{target_size} % {epoch_size} as rest",
    )


def _find_sampling_thresholds(keyed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and budget, find the key cutoff whose sampled size is closest to ``rest``."""
    unresolved = targets.select(
        "origin", "budget", "rest", F.lit(0).cast("long").alias("prefix")
    )
    window = Window.partitionBy("origin", "prefix").orderBy("bucket")
    resolved_by_level = []
    for bits in range(_SAMPLING_KEY_BITS, 0, -_BITS_PER_LEVEL):
        bucketed = keyed_docs.filter("size > 0").withColumns(
            {
                "prefix": F.shiftright("ticket", bits),
                "bucket": F.shiftright("ticket", bits - _BITS_PER_LEVEL),
            }
        )
        candidates = join_dimension(
            bucketed, unresolved, ["origin", "prefix"], "left_semi"
        )
        histogram = candidates.groupBy("origin", "prefix", "bucket").agg(
            F.sum("size").alias("size"),
            F.min("ticket").alias("low"),
            F.max("ticket").alias("high"),
        )
        cumulative = histogram.withColumn(
            "before", F.sum("size").over(window) - F.col("size")
        )
        boundary = materialize(
            cumulative.join(unresolved, ["origin", "prefix"])
            .filter("before <= rest and rest < before + size")
            .withColumns({"rest": F.expr("rest - before"), "prefix": F.col("bucket")})
        )
        resolved_by_level.append(boundary.filter("low = high"))
        unresolved = boundary.filter("low < high").select(*unresolved.columns)
        if unresolved.isEmpty():
            break
    resolved = reduce(DataFrame.unionByName, resolved_by_level)
    return resolved.selectExpr(
        "origin", "budget", "low + int(2 * rest >= size) as threshold"
    )
