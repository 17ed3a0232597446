"""File clustering and compaction, so that later reads and updates can skip most files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.storage.files import FileSystem
from stocktide.storage.table import Table

MAX_FOLDERS_PER_PARTITION = 16


def cluster_by_range(
    df: DataFrame, *columns: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition rows so that each output file covers a narrow range of ``columns``.

    Files are sorted by ``sort_by``, which defaults to ``columns``. The source partition ID breaks
    ties, so even heavily duplicated values are spread across many files.
    Range partitioning samples the input, which computes its last stage twice unless it is cached.
    """
    partitioned = df.repartitionByRange(*columns, F.spark_partition_id())
    return partitioned.sortWithinPartitions(*(sort_by or columns))


def rebalance_by_partition(
    df: DataFrame, partition_col: str, *sort_by: str
) -> DataFrame:
    """Rebalance each partition's rows into a few sorted files, without sampling.

    Adaptive query execution splits large partitions across tasks and coalesces small ones.
    """
    return df.hint("rebalance", partition_col).sortWithinPartitions(
        partition_col, *sort_by
    )


def compact_small_folders(
    table: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Compact the small folders of each partition where frequent appends have left too many.

    A folder is kept while it is larger than all later ones combined, so a row is rewritten only
    a logarithmic number of times.
    """
    partitions, to_compact = defaultdict(list), []
    for folder in table.current().folders:
        partitions[table.partition_of(folder)].append(folder)
    for folders in partitions.values():
        if len(folders) > MAX_FOLDERS_PER_PARTITION:
            sizes = list(map(FileSystem(table.spark, table.root).size, folders))
            small_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            to_compact += folders[next(small_indices, -2) :]
    if to_compact:
        table.swap(to_compact, table.write(transform(table.read_folders(to_compact))))
