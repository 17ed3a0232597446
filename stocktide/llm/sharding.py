"""Co-locate linked documents in evenly sized shards using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked documents are first spread evenly across shards by hash. In each iteration they request a
move to the shard with most of their neighbours, and quotas admit as many moves as capacity allows.
Unlinked documents do not affect the edge cut, so they are assigned last to balance the shards.

Only DataFrame functions are used. Data collected to the driver is bounded by the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.arrays import count_less_than, search_steps
from stocktide.llm.corpus import doc_id
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize
from stocktide.operators.ordered import split_into_balanced_chunks

# Moves are admitted by gain, with ties broken by hash bucket. Gains are capped at this value.
_MAX_GAIN = 8
# Total tie-break buckets across all shard pairs. Each pair always gets at least one.
_TIEBREAK_BUCKETS = 8192


def link_exact_duplicates(items_df: DataFrame, column: str) -> DataFrame:
    """Link each duplicate to the lowest ``doc_id`` with the same ``column`` value, one link each."""
    groups_df = items_df.groupBy(column).agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("n")
    )
    canonical_df = materialize(groups_df.filter("n > 1").drop("n"))
    linked_df = join_dimension(items_df.select("doc_id", column), canonical_df, column)
    return linked_df.filter("doc_id != neighbour").select("doc_id", "neighbour")


def assign_shards(
    items_df: DataFrame,
    links_df: DataFrame,
    shards: int,
    max_steps: int = 10,
    slack: float = 0.01,
) -> DataFrame:
    """Add a 0-based ``shard`` and consecutive per-shard ``slot`` to rows with ``doc_id`` and ``size``.

    ``links_df`` holds undirected edges between ``doc_id`` and ``neighbour``. No move takes a shard
    more than ``slack`` above the mean size, so a group that is too large for one shard is split.
    ``items_df`` is read several times; materialize it first if it is expensive to compute.

    A null size counts as 0. Rows with a null id have no links. Linked rows with the same id move
    together but get separate slots. Duplicate links add weight; self-loops and links to null or
    unknown ids are ignored. Ties favour the current shard, then the least loaded one. Existing
    ``shard`` and ``slot`` columns are replaced and others preserved. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    item_struct = F.struct("*").alias("item")
    size = F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")
    sized_df = items_df.drop("shard", "slot").select(doc_id(), size, item_struct)
    total_size, mean_size = sized_df.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.avg("size"))
    ).first()

    symmetrize_expr = (
        "stack(2, doc_id, neighbour, neighbour, doc_id) as (doc_id, neighbour)"
    )
    pairs_df = links_df.select(doc_id(), F.col("neighbour").cast("long")).filter(
        "doc_id != neighbour"
    )
    edges_df = materialize(pairs_df.selectExpr(symmetrize_expr))
    nodes_df = sized_df.join(
        edges_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    nodes_df = materialize(nodes_df.groupBy("doc_id").agg(F.sum("size").alias("size")))
    labels_df = materialize(
        _fill_shards_evenly(nodes_df, F.xxhash64("doc_id"), [0] * shards)
    )
    labels_df = _propagate_labels(
        labels_df, edges_df, shards, (1 + slack) * total_size / shards, max_steps
    )

    labelled_df = materialize(sized_df.join(labels_df.drop("size"), "doc_id", "left"))
    unassigned_df = labelled_df.filter("shard is null").drop("shard")
    assigned_df = labelled_df.filter("shard is not null")
    is_small = F.col("size") <= mean_size / 2
    # Assign large items first so that the small ones can correct the remaining imbalance.
    for batch_df in (unassigned_df.filter(~is_small), unassigned_df.filter(is_small)):
        balanced_df = _fill_shards_evenly(
            batch_df, -F.col("size"), _compute_shard_loads(assigned_df, shards)
        )
        assigned_df = assigned_df.unionByName(materialize(balanced_df))
    chunks_df, window = split_into_balanced_chunks(
        assigned_df, ["shard"], ["doc_id", "size"]
    )
    return window.with_totals_before(chunks_df, {"slot": F.lit(1)}).select(
        "item.*", "shard", "slot"
    )


def _propagate_labels(
    labels_df: DataFrame,
    edges_df: DataFrame,
    shards: int,
    capacity: float,
    max_steps: int,
) -> DataFrame:
    idle_steps = 0
    for step in range(max_steps):
        loads = _compute_shard_loads(labels_df, shards)
        proposals_df = materialize(_propose_moves(labels_df, edges_df, loads, step))
        flows = (
            proposals_df.groupBy("target", "priority", "shard")
            .agg(F.sum("size"))
            .collect()
        )
        if not flows:
            break
        cutoffs = compute_admission_cutoffs(flows, loads, capacity)
        is_idle = all(priority < cutoffs[target] for target, priority, *_ in flows)
        idle_steps = idle_steps + 1 if is_idle else 0
        if idle_steps == 2:
            break
        admitted_df = proposals_df.filter(
            F.col("priority") >= F.lit(cutoffs)[F.col("target")]
        )
        joined_df = labels_df.join(
            admitted_df.select("doc_id", "target"), "doc_id", "left"
        )
        labels_df = materialize(
            joined_df.selectExpr("doc_id", "size", "coalesce(target, shard) as shard")
        )
    return labels_df


def _propose_moves(
    labels_df: DataFrame, edges_df: DataFrame, loads: list[int], step: int
) -> DataFrame:
    """Return the nodes that would cut fewer edges in a ``target`` shard, each with a ``priority``."""
    neighbours_df = join_dimension(
        edges_df,
        labels_df.selectExpr("doc_id as neighbour", "shard as target"),
        "neighbour",
    )
    votes_df = (
        neighbours_df.groupBy("doc_id", "target").count().join(labels_df, "doc_id")
    )
    current_shard_votes = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    target_score = F.struct("count", -F.lit(loads)[F.col("target")], "target")
    best_targets_df = votes_df.groupBy("doc_id", "size", "shard").agg(
        F.max(target_score)["target"].alias("target"),
        (F.max("count") - current_shard_votes).alias("gain"),
    )
    candidates_df = materialize(best_targets_df.filter("gain > 0"))

    # Two neighbours moving to each other's shard would only swap, so one move is deferred.
    # Precedence alternates each step, since the other move may be rejected by a full shard.
    has_precedence = "doc_id < neighbour" if step % 2 else "doc_id > neighbour"
    preferred_moves_df = join_dimension(
        edges_df.filter(has_precedence), candidates_df, "doc_id"
    )
    deferred_df = preferred_moves_df.selectExpr(
        "neighbour as doc_id", "target as shard"
    ).distinct()
    num_buckets = max(1, _TIEBREAK_BUCKETS // len(loads) ** 2)
    tiebreak_bucket = F.pmod(F.hash("doc_id", F.lit(step)), num_buckets)
    move_score = F.least("gain", F.lit(_MAX_GAIN)) * num_buckets + tiebreak_bucket
    moves_df = candidates_df.join(deferred_df, ["doc_id", "shard"], "left_anti")
    return moves_df.withColumn("priority", move_score * len(loads) + F.col("shard"))


def compute_admission_cutoffs(
    flows: Iterable[tuple[int, int, int, int]], loads: Sequence[int], capacity: float
) -> list[int]:
    """Return the minimum priority each shard admits, given (target, priority, source, size) flows.

    All flows are tentatively accepted, so outbound moves free capacity for inbound ones. Overloaded
    shards then reject their lowest-priority inflows, which may overload the source shards in turn.
    """
    limits, loads = [max(capacity, load) for load in loads], list(loads)
    inflows: list[list[tuple[int, int, int]]] = [[] for _ in loads]
    for target, priority, source, size in sorted(flows, reverse=True):
        inflows[target].append((priority, source, size))
        loads[target] += size
        loads[source] -= size
    cutoffs = [0] * len(loads)
    pending_shards = set(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while loads[shard] > limits[shard] and inflows[shard]:
            priority, source, size = inflows[shard].pop()
            cutoffs[shard] = priority + 1
            loads[shard] -= size
            loads[source] += size
            pending_shards.add(source)
    return cutoffs


def _fill_shards_evenly(
    df: DataFrame, order: Column, loads: Sequence[int]
) -> DataFrame:
    """Assign rows a ``shard`` in the given order, balancing the shard loads by water-filling."""
    total_size = df.agg(F.zeroifnull(F.sum("size"))).first()[0]
    cumulative_loads = accumulate(sorted(loads))
    target_load = min(
        (total_size + load_sum) / count
        for count, load_sum in enumerate(cumulative_loads, 1)
    )
    upper_bounds = F.lit(
        list(accumulate(max(0.0, target_load - load) for load in loads))
    )
    chunks_df, window = split_into_balanced_chunks(
        df.withColumn("turn", order), [], ["turn", "doc_id"]
    )
    offsets_df = window.with_totals_before(chunks_df, {"before": F.col("size")})
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.least(
        count_less_than(upper_bounds, midpoint, search_steps(F.size(upper_bounds))),
        F.lit(len(loads) - 1),
    )
    return offsets_df.select(*df.columns, shard.alias("shard"))


def _compute_shard_loads(labels_df: DataFrame, shards: int) -> list[int]:
    size_by_shard = dict(labels_df.groupBy("shard").agg(F.sum("size")).collect())
    return [size_by_shard.get(shard, 0) for shard in range(shards)]
