"""Similarity linking within groups, without emitting or collecting all pairs.

Members are compared inside tasks, which skip already connected pairs and return one edge per
member. A group that is too large for one task is hash-partitioned into blocks. A few *pivots* are
replicated to every block, so a large cluster of near-duplicates is connected in one pass. Only
*unmatched* members, those still outside the group's largest component, are then compared with the
other blocks too. No connection is missed, and the cost is quadratic only in the unmatched members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import concat_ranges
from stocktide.llm.tasks import Columns, map_partitions
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize
from stocktide.session import get_shuffle_partitions

# Takes member payloads and returns a vectorized similarity predicate over pairs of their indices.
Comparison = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_BLOCK_BYTES = 16 * 2**20
# Ratio of a block's own members to the pivots replicated into it.
_MEMBERS_PER_PIVOT = 16
_LABEL_SCHEMA = "group long, node long, label long, blocks long, payload binary"


def link_similar(
    members: DataFrame, comparison: Comparison, block_size: int
) -> DataFrame:
    """Return ``node``-``label`` edges with the same components as each group's similarity graph.

    ``members`` must have a ``group``, a non-negative ``node`` and a binary ``payload``. It is
    scanned twice. A block has about ``block_size`` members, or fewer if their payloads are large.
    """
    large_groups = materialize(_count_blocks(members, block_size).filter("blocks > 1"))
    with_block_counts = join_dimension(members, large_groups, "group", "left").fillna(
        {"blocks": 1}
    )
    is_pivot = F.pmod(F.hash("node"), F.col("blocks") * _MEMBERS_PER_PIVOT) == 0
    cell_ids = F.when(is_pivot, _all_block_ids("blocks")).otherwise(
        F.array(_assigned_block_id("blocks"))
    )
    assignments = with_block_counts.withColumn("cell", F.explode(cell_ids)).withColumns(
        {"leads": is_pivot, "asks": F.lit(True), "label": F.col("node")}
    )
    labelled = materialize(_compare_in_cells(assignments, comparison))
    edges = labelled.select("node", "label")
    if not large_groups.isEmpty():
        cross_block_cells = _pair_unmatched_with_all_blocks(
            labelled.filter("blocks > 1"), block_size
        )
        edges = edges.unionByName(
            _compare_in_cells(cross_block_cells, comparison).select("node", "label")
        )
    return edges.filter("node != label")


def _count_blocks(members: DataFrame, block_size: int) -> DataFrame:
    n_blocks = F.greatest(
        F.count("*") / block_size, F.sum(F.length("payload")) / _BLOCK_BYTES
    )
    return members.groupBy("group").agg(F.ceil(n_blocks).alias("blocks"))


def _assigned_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _pair_unmatched_with_all_blocks(labelled: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of unmatched members with every block of its group, one cell per pair."""
    component_sizes = labelled.groupBy("group", "label").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "label"))["label"].alias("core")
    )
    unmatched = (
        join_dimension(labelled, materialize(largest_components), "group")
        .filter("label != core")
        .drop("core")
    )
    unmatched_block_counts = materialize(
        _count_blocks(unmatched, block_size).withColumnRenamed("blocks", "rows")
    )

    def assign_cells(members: DataFrame, cell_ids: Column, is_probe: bool) -> DataFrame:
        joined = join_dimension(
            members, unmatched_block_counts, "group", skewed_like=labelled
        )
        assignments = joined.withColumn("cell", F.explode(cell_ids))
        return assignments.withColumns(
            {"leads": F.lit(is_probe), "asks": F.lit(is_probe), "blocks": F.lit(1)}
        )

    probe_cells = F.transform(
        _all_block_ids("blocks"),
        lambda block: block * F.col("rows") + _assigned_block_id("rows"),
    )
    candidate_cells = F.transform(
        _all_block_ids("rows"),
        lambda row: _assigned_block_id("blocks") * F.col("rows") + row,
    )
    return assign_cells(unmatched, probe_cells, True).unionByName(
        assign_cells(labelled, candidate_cells, False)
    )


def _compare_in_cells(assignments: DataFrame, comparison: Comparison) -> DataFrame:
    """Label each member with the first node of its connected component within its cell.

    Rows flagged ``leads`` sort first, and each probe row (``asks``) is compared with all later
    rows. Multi-block groups return all members with payloads; other groups return only the edges.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, cell_ids in _rebatch_by_cell(batches):
            roots = _label_components(batch, cell_ids, comparison(batch["payload"]))
            is_split = batch["blocks"].to_numpy() > 1
            output_indices = np.flatnonzero(is_split | (roots != np.arange(len(roots))))
            yield {
                **{
                    name: batch[name].take(output_indices)
                    for name in ("group", "node", "blocks")
                },
                "label": batch["node"].take(roots[output_indices]),
                "payload": batch["payload"].take(
                    pa.array(output_indices, mask=~is_split[output_indices])
                ),
            }

    # Comparisons cost far more than I/O, so small partitions must not be coalesced.
    partitioned = assignments.repartition(
        get_shuffle_partitions(assignments.sparkSession), "group", "cell"
    )
    ordered = partitioned.sortWithinPartitions(
        "group", "cell", F.desc("leads"), "label", "node"
    )
    projected = ordered.select(
        "group", "cell", "node", "label", "asks", "blocks", "payload"
    )
    return map_partitions(projected, label_partition, _LABEL_SCHEMA)


def _rebatch_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to cell boundaries and yield each with a cell index per row."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        group = combined["group"].to_numpy()
        cell = combined["cell"].to_numpy()
        cell_ids = np.cumsum(
            np.append(False, (group[1:] != group[:-1]) | (cell[1:] != cell[:-1]))
        )
        last_cell_start = int(np.searchsorted(cell_ids, cell_ids[-1]))
        if last_cell_start:
            yield combined.slice(0, last_cell_start), cell_ids[:last_cell_start]
        pending = combined.slice(last_cell_start)
    if pending is not None:
        yield pending, np.zeros(pending.num_rows, np.int64)


def _label_components(
    batch: pa.RecordBatch,
    cell_ids: np.ndarray,
    is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Map each row to the first row of its component, using union-find vectorized across cells."""
    labels = batch["label"].to_numpy()
    is_probe = batch["asks"].to_numpy(zero_copy_only=False)
    is_cell_start = np.append(True, cell_ids[1:] != cell_ids[:-1])
    is_label_start = is_cell_start | np.append(True, labels[1:] != labels[:-1])
    parents = np.flatnonzero(is_label_start)[np.cumsum(is_label_start) - 1]
    cursors = np.flatnonzero(is_cell_start)
    ends = np.append(cursors[1:], len(cell_ids))
    while (active := (cursors + 1 < ends) & is_probe[cursors]).any():
        cursors, ends = cursors[active], ends[active]
        left = np.repeat(cursors, ends - cursors - 1)
        right = concat_ranges(cursors + 1, ends - cursors - 1)
        disconnected = _find_roots(parents, left) != _find_roots(parents, right)
        if disconnected.any():
            left = left[disconnected]
            right = right[disconnected]
            is_match = is_similar(left, right)
            _union_components(parents, left[is_match], right[is_match])
        cursors = cursors + 1
    return _find_roots(parents, np.arange(len(cell_ids)))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        roots = ancestors
    parents[nodes] = roots
    return roots


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
