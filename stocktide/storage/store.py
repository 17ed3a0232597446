"""The storage root for job tables and streaming checkpoints."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from stocktide.storage.files import FileSystem
from stocktide.storage.table import Table


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder that all executors can access and that is deleted on application exit."""
    shared_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_root = tempfile.gettempdir()
    folder = f"{shared_root.rstrip('/')}/stocktide-{uuid4().hex}"
    FileSystem(spark, folder).create_scratch_folder(folder)
    return folder


class Store:
    """Storage for tables and checkpoints. Jobs that reuse a ``root`` resume from its saved state.

    Without a root, the store uses a scratch folder and jobs start with no state.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of a file or folder in the store."""
        return f"{self.root}/{name}"

    def section(self, name: str) -> Store:
        """Return a store rooted at the named subfolder."""
        return Store(self.spark, self.path(name))

    def table(self, name: str, schema: str, partition_by: Sequence[str] = ()) -> Table:
        """Return the named table, which is empty until its first write."""
        return Table(self.spark, self.path(name), schema, partition_by)
