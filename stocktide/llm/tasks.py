"""Run NumPy and Arrow code in Spark tasks, on batch slices of bounded size."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import stocktide
from stocktide.session import apply_default_settings
from stocktide.storage.files import FileSystem
from stocktide.storage.store import scratch_folder

Columns = Mapping[str, Any]
Kept = TypeVar("Kept")

_SLICE_BYTES = 2 * 2**20
# For work done once per distinct word in a slice, which amortizes better over larger slices.
LONG_SLICE_BYTES = 2 * _SLICE_BYTES
# Keep batches small: Spark holds several copies of each in unbounded off-heap memory.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * _SLICE_BYTES)
}
# Just below the upper limit of glibc's dynamic mmap threshold.
_ALLOCATOR_WARMUP_BYTES = 31 * 2**20

# Objects cached by this worker's current and previous tasks.
_current_task_cache: dict[str, Any] = {}
_previous_task_cache: dict[str, Any] = {}


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield arrays keyed by column name."""
    ship_library(df.sparkSession)
    apply_default_settings(df.sparkSession, _SMALL_BATCH_CONF)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema.toNullable())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _begin_task()
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema.toNullable())


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns ``func`` returns, one value per text."""
    passthrough_schema = df.drop("text").schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, "text", slice_bytes):
            yield {
                **{name: batch[name] for name in passthrough_schema.names},
                **func(batch["text"]),
            }

    return map_partitions(
        df,
        process_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``column`` exceeds ``slice_bytes`` by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def get_or_create_on_worker(key: str, factory: Callable[[], Kept]) -> Kept:
    """Get or create an object cached across a worker's tasks, evicted once they stop using it."""
    if key not in _current_task_cache:
        _current_task_cache[key] = (
            _previous_task_cache.pop(key) if key in _previous_task_cache else factory()
        )
    return _current_task_cache[key]


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship this library to executors. Skipped when run from an archive, which they already have."""
    package_dir = Path(stocktide.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = scratch_folder(spark)
    filesystem = FileSystem(spark, folder)
    path = f"{folder}/{Path(folder).name}.zip"
    filesystem.create_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.uri(path))


def _begin_task() -> None:
    """Rotate the task caches.

    Workers import module-level functions, so this updates worker state rather than a pickled copy.
    """
    _previous_task_cache.clear()
    _previous_task_cache.update(_current_task_cache)
    _current_task_cache.clear()
    _freeze_imports()
    _warm_up_allocator()


@cache
def _freeze_imports() -> None:
    """Exclude imported objects from the garbage collection that a worker runs after each task."""
    gc.freeze()


@cache
def _warm_up_allocator() -> None:
    """Allocate and free one large block so that each slice can reuse the previous slice's memory.

    glibc retains free memory up to twice the largest block freed so far; see mallopt(3). The rest
    is returned to the kernel, which must zero each page again. Other allocators are unaffected.
    """
    np.empty(_ALLOCATOR_WARMUP_BYTES, np.uint8)
