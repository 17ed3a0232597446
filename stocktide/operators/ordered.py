"""Window functions for groups too large for one task.

A plain window sorts each whole group in one task. A ``ChunkedWindow`` sorts a group in *chunks*,
which are contiguous ranges of its sort order, and shares only a summary of each chunk between them.
``split_into_balanced_chunks`` and ``chunk_if_skewed`` assign chunks and return a window over them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.operators.lineage import materialize
from stocktide.operators.skew import measure_skew
from stocktide.session import (
    get_shuffle_partitions,
    build_shuffle_defaults,
    with_defaults,
)

# Session config key for the target number of rows sorted by each window task.
WINDOW_ROWS_SETTING = "spark.stocktide.windowRowsPerTask"
_DEFAULT_WINDOW_ROWS = 250_000

_CHUNK = "_chunk"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class ChunkedWindow:
    """A window partitioned by non-null ``keys`` and sorted ascending by ``order``.

    ``chunk`` names a column that is non-decreasing in that order. It is null for an unsplit group,
    which costs no more than in a plain window. ``tasks`` sets the number of partitions the chunks
    are distributed across; by default Spark chooses.
    """

    keys: Sequence[str]
    chunk: str
    order: Sequence[str]
    tasks: int | None = None

    @property
    def chunk_keys(self) -> list[str]:
        """The columns that identify a chunk."""
        return [*self.keys, self.chunk]

    def is_split(self) -> Column:
        """Return whether a row's group is split into chunks."""
        return F.isnotnull(self.chunk)

    def with_next(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Add ``column`` from the group's next row, like ``lead``. The order must have no ties."""
        return self._with_neighbour(df, name, column, toward=F.lead, away=F.lag)

    def with_previous(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Add ``column`` from the previous row, like ``lag``. The order must have no ties."""
        return self._with_neighbour(df, name, column, toward=F.lag, away=F.lead)

    def with_totals_before(
        self,
        df: DataFrame,
        sums: Mapping[str, Column],
        minima: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add sums (initially 0) and min/max (initially null) over a group's preceding rows."""
        totals = {name: (F.sum, value) for name, value in sums.items()}
        totals |= {name: (F.min, value) for name, value in (minima or {}).items()}
        totals |= {name: (F.max, value) for name, value in (maxima or {}).items()}
        prior_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy(self.chunk)
            .rowsBetween(*_PRECEDING_FRAME)
        )
        chunk_window = Window.partitionBy(*self.chunk_keys).orderBy(*self.order)

        chunk_aggs, prior_aggs, combined = [], {}, {}
        for name, (aggregate, value) in totals.items():
            chunk_aggs.append(aggregate(value).alias(name))
            prior_aggs[name] = aggregate(name).over(prior_chunks)
            local_agg = aggregate(value).over(
                chunk_window.rowsBetween(*_PRECEDING_FRAME)
            )
            if aggregate is F.sum:
                combined[name] = F.zeroifnull(name) + F.zeroifnull(local_agg)
            else:
                combined[name] = (F.least if aggregate is F.min else F.greatest)(
                    name, local_agg
                )
        chunks = df.filter(self.is_split()).groupBy(*self.chunk_keys).agg(*chunk_aggs)
        joined = self._dealt(df).join(
            chunks.withColumns(prior_aggs), self.chunk_keys, "left"
        )
        return joined.withColumns(combined)

    def with_rank(self, df: DataFrame, name: str) -> DataFrame:
        """Number each group's rows from 1, like ``row_number``."""
        return self.with_totals_before(df, {name: F.lit(1)}).withColumn(
            name, F.col(name) + 1
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks, *self.chunk_keys) if self.tasks else df

    def _with_neighbour(
        self,
        df: DataFrame,
        name: str,
        column: str,
        toward: Callable[..., Column],
        away: Callable[..., Column],
    ) -> DataFrame:
        """Compute lead or lag, with a group-wide window over only each chunk's two boundary rows.

        ``_asks`` flags the row that needs a value from another chunk; ``_answers`` supplies one.
        """
        chunk_window = Window.partitionBy(*self.chunk_keys).orderBy(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        flagged = self._dealt(df).withColumns(
            {
                name: toward(column).over(chunk_window),
                "_asks": self.is_split()
                & toward(F.lit(False), 1, True).over(chunk_window),
                "_answers": away(F.lit(False), 1, True).over(chunk_window),
            }
        )
        boundary_rows = flagged.filter(self.is_split()).filter("_asks or _answers")
        resolved = boundary_rows.withColumn(
            name, toward(column).over(group_window)
        ).filter("_asks")
        return (
            flagged.filter("not _asks").unionByName(resolved).drop("_asks", "_answers")
        )


def chunk_if_skewed(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    merge_ties: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, ChunkedWindow]:
    """Apply ``split_into_balanced_chunks`` only if some group would overload a task.

    Rows that tie in the sort order stay in one chunk. ``merge_ties`` can collapse them beforehand.

    The task count scales with the row count because adaptive query execution never adds partitions,
    and coalesces them by compressed size, which greatly underestimates the cost of sorting them.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(WINDOW_ROWS_SETTING, str(_DEFAULT_WINDOW_ROWS)))
    skew = measure_skew(df, keys, max_rows=rows_per_task)
    is_large = skew.total_rows > rows_per_task
    tasks = max(
        -(-skew.total_rows // rows_per_task), spark.sparkContext.defaultParallelism
    )
    if skew.parts_by_slot:
        merged = merge_ties(df) if merge_ties else df
        if not is_large:
            return split_into_balanced_chunks(merged, keys, order)
        with with_defaults(spark, build_shuffle_defaults(spark, tasks)):
            return split_into_balanced_chunks(
                merged, keys, order, max(tasks, get_shuffle_partitions(spark))
            )
    if is_large:
        df = df.repartition(tasks, *keys)
    return df.withColumn(_CHUNK, F.lit(None).cast("int")), ChunkedWindow(
        keys, _CHUNK, order
    )


def split_into_balanced_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], tasks: int | None = None
) -> tuple[DataFrame, ChunkedWindow]:
    """Split groups into chunks of similar size, regardless of their value distribution.

    Range partitioning picks boundaries by sampling, so the result is materialized to keep them
    stable downstream. ``tasks`` sets the number of ranges; by default Spark chooses.
    """
    partitioned = df.repartitionByRange(*([tasks] if tasks else []), *keys, *order)
    chunked = partitioned.withColumn(_CHUNK, F.spark_partition_id())
    return materialize(chunked), ChunkedWindow(keys, _CHUNK, order, tasks)
