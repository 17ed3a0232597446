"""Read source system files from the landing zone as raw string records.

Files are stored either in a directory (``LandingFolder``) or one per row in a table
(``LandingTable``), which is cheaper for large numbers of small files.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.text import csv_cells, has_content, split_lines
from stocktide.operators.joins import join_dimension
from stocktide.operators.json_objects import with_json_object, with_json_strings
from stocktide.operators.lineage import materialize
from stocktide.schemas import BUSINESS_COLUMNS
from stocktide.session import with_defaults
from stocktide.storage.files import FileSystem


@dataclass(frozen=True)
class SourceSystem:
    """The file format and delivery cadence of a source system."""

    file_format: str
    cadence: timedelta


SOURCE_SYSTEMS = {
    "wms": SourceSystem("json", timedelta(minutes=15)),
    "ecommerce": SourceSystem("csv", timedelta(hours=1)),
    "erp": SourceSystem("parquet", timedelta(days=1)),
}

_FILE_COLUMNS = ("file_name", "arrived_at")


def file_format(source_system: str) -> str:
    """Return a source system's file format, or raise ``ValueError`` if the system is unknown."""
    if source_system not in SOURCE_SYSTEMS:
        known_systems = ", ".join(SOURCE_SYSTEMS)
        raise ValueError(
            f"unknown source system {source_system!r}; expected one of {known_systems}"
        )
    return SOURCE_SYSTEMS[source_system].file_format


class LandingZone(ABC):
    """Base class for landing zone readers. Rows include ``file_name`` and ``arrived_at``."""

    def records(self, source_system: str) -> DataFrame:
        """Return one row per record: the business columns as strings, plus ``corrupt_record``."""
        readers = {
            "json": self._from_json,
            "csv": self._from_csv,
            "parquet": self._from_parquet,
        }
        return readers[file_format(source_system)](source_system)

    def field_names(self, source_system: str) -> DataFrame:
        """Return the field ``names`` of each CSV header or JSON line (null for corrupt lines)."""
        match file_format(source_system):
            case "csv":
                return self.headers(source_system).withColumnRenamed("header", "names")
            case "json":
                parsed_df = with_json_object(
                    self.lines(source_system), "object", "line", []
                )
                names = F.when(F.isnotnull("object"), F.json_object_keys("line"))
                return parsed_df.select("file_name", names.alias("names"))
            case other_format:
                raise ValueError(f"{other_format} files declare their own schema")

    def read_defaults(self) -> dict[str, str]:
        """Return recommended Spark read settings, used unless the session overrides them."""
        return {}

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Stream one row per file, with at least ``file_name`` and ``source_system``."""

    @abstractmethod
    def only(self, arrivals_df: DataFrame) -> LandingZone:
        """Return a landing zone restricted to the given batch of files."""

    @abstractmethod
    def lines(self, source_system: str) -> DataFrame:
        """Return each non-blank ``line`` of the source system's text files."""

    @abstractmethod
    def headers(self, source_system: str) -> DataFrame:
        """Return each CSV file's ``file_name`` and ``header``, an array of column names."""

    @abstractmethod
    def _csv_rows(self, source_system: str) -> DataFrame:
        """Return the ``cells`` of each CSV data row with the file's column ``positions``."""

    @abstractmethod
    def _typed_rows(self, source_system: str) -> DataFrame:
        """Return the source system's Parquet rows with their original data types."""

    def _from_json(self, source_system: str) -> DataFrame:
        parsed_df = with_json_strings(
            self.lines(source_system), "record", "line", BUSINESS_COLUMNS
        )
        corrupt_record = F.when(F.col("record").isNull(), F.col("line"))
        return parsed_df.select(
            *_FILE_COLUMNS, "record.*", corrupt_record.alias("corrupt_record")
        )

    def _from_csv(self, source_system: str) -> DataFrame:
        cells = [
            F.expr(f"nullif(get(cells, positions.{name}), '')")
            for name in BUSINESS_COLUMNS
        ]
        return _as_records(self._csv_rows(source_system), cells)

    def _from_parquet(self, source_system: str) -> DataFrame:
        df = self._typed_rows(source_system)
        values = [
            F.col(name) if name in df.columns else F.lit(None)
            for name in BUSINESS_COLUMNS
        ]
        return _as_records(df, values)


class LandingTable(LandingZone):
    """Landing zone backed by ``schemas.LANDING_FILES`` rows. Pass a stream to pick up new files.

    A scan cannot split a row, however large the file it holds. Lines are therefore repartitioned
    in blocks before parsing; the shuffle costs far less than the parsing.
    """

    LINES_PER_BLOCK = 1000

    def __init__(self, files_df: DataFrame) -> None:
        self._files = files_df

    def arrivals(self) -> DataFrame:
        return self._files

    def only(self, arrivals_df: DataFrame) -> LandingZone:
        return LandingTable(arrivals_df)

    def lines(self, source_system: str) -> DataFrame:
        files_df = self._of(source_system).withColumn("lines", split_lines("file_text"))
        return self._dealt_out(files_df).filter(has_content(F.col("line")))

    def headers(self, source_system: str) -> DataFrame:
        files_df = self._with_header(source_system).filter(
            has_content(F.col("file_text"))
        )
        return files_df.select("file_name", "header")

    def _csv_rows(self, source_system: str) -> DataFrame:
        files_df = self._with_header(source_system).withColumn(
            "positions", _get_header_positions()
        )
        data_lines_df = self._dealt_out(files_df, "positions").filter("number > 0")
        return data_lines_df.withColumn("cells", csv_cells(F.col("line")))

    def _typed_rows(self, source_system: str) -> DataFrame:
        df = self._of(source_system).select(
            *_FILE_COLUMNS, F.explode("file_rows").alias("row")
        )
        return df.select(*_FILE_COLUMNS, "row.*")

    def _of(self, source_system: str) -> DataFrame:
        return self._files.filter(F.col("source_system") == source_system)

    def _with_header(self, source_system: str) -> DataFrame:
        return (
            self._of(source_system)
            .withColumn("lines", F.filter(split_lines("file_text"), has_content))
            .withColumn("header", csv_cells(F.get("lines", 0)))
        )

    def _dealt_out(self, files_df: DataFrame, *extra_columns: str) -> DataFrame:
        # With a non-outer explode, Spark would infer a filter that splits each file's text again.
        numbered_lines = F.posexplode_outer("lines").alias("number", "line")
        block_id = F.expr(f"number div {self.LINES_PER_BLOCK}")
        return files_df.select(
            *_FILE_COLUMNS, *extra_columns, numbered_lines
        ).repartition("file_name", block_id)


class LandingFolder(LandingZone):
    """Landing zone backed by ``<root>/<source system>/``. Large files are split across tasks.

    ``file_name`` is the file's URI. Arrival time defaults to the modification time. Pass
    ``arrived_at`` to derive it from ``_metadata.file_name`` instead, e.g. for copied files.
    """

    FILES_PER_BATCH = 50_000

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        paths: Mapping[str, Sequence[str]] | None = None,
        arrived_at: Column | None = None,
    ) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._paths = paths
        modified_at = F.col("_metadata.file_modification_time")
        self._arrived_at = modified_at if arrived_at is None else arrived_at

    def read_defaults(self) -> dict[str, str]:
        # By default, Spark runs one listing task per file and reads at most 32 files per task.
        # Each task returns a few kilobytes of metrics, roughly the size of a small file.
        conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
        defaults = {
            f"{conf_prefix}.parallelism": str(
                2 * self._spark.sparkContext.defaultParallelism
            ),
            "spark.sql.files.openCostInBytes": "128k",
        }
        if (
            FileSystem(self._spark, self._root)
            .qualified(self._root)
            .startswith("file:")
        ):
            # On a mounted file system, listing on the driver is faster than launching tasks.
            defaults[f"{conf_prefix}.threshold"] = str(self.FILES_PER_BATCH)
        return defaults

    def arrivals(self) -> DataFrame:
        if not FileSystem(self._spark, self._root).exists(self._root):
            raise FileNotFoundError(f"there is no landing folder {self._root}")
        files_df = (
            self._spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(maxFilesPerTrigger=self.FILES_PER_BATCH, maxFileAge="36500d")
            .load(f"{self._root}/{{{','.join(SOURCE_SYSTEMS)}}}")
        )
        file_path = F.col("_metadata.file_path")
        parent_dir = F.element_at(F.split(file_path, "/"), -2)
        return files_df.select(
            file_path.alias("file_name"), parent_dir.alias("source_system")
        )

    def only(self, arrivals_df: DataFrame) -> LandingZone:
        paths: dict[str, list[str]] = {}
        for (
            row
        ) in arrivals_df.collect():  # Collects at most FILES_PER_BATCH file names.
            paths.setdefault(row.source_system, []).append(
                _escape_glob_path(row.file_name)
            )
        return LandingFolder(self._spark, self._root, paths, self._arrived_at)

    def lines(self, source_system: str) -> DataFrame:
        lines_df = self._load(
            self._spark.read.format("text").schema("line string"), source_system
        )
        return lines_df.filter(has_content(F.col("line")))

    def headers(self, source_system: str) -> DataFrame:
        lines_df = self.lines(source_system).withColumn(
            "number", F.monotonically_increasing_id()
        )
        first_line = F.min_by("line", F.struct("split_start", "number"))
        first_lines_df = lines_df.groupBy("file_name").agg(first_line.alias("line"))
        return first_lines_df.select(
            "file_name", csv_cells(F.col("line")).alias("header")
        )

    def _csv_rows(self, source_system: str) -> DataFrame:
        # Spark would apply one file's header to every file, so read cells by position instead.
        headers_df = materialize(self.headers(source_system))
        max_columns = headers_df.agg(F.max(F.size("header"))).first()[0] or 1
        cell_columns = [f"cell_{position}" for position in range(max_columns)]
        reader = (
            self._spark.read.format("csv")
            .schema(", ".join(f"{name} string" for name in cell_columns))
            .options(header=True, escape='"')
        )
        df = self._load(reader, source_system).select(
            *_FILE_COLUMNS, F.array(*cell_columns).alias("cells")
        )
        positions_df = headers_df.select("file_name", _get_header_positions())
        return join_dimension(df, positions_df, "file_name")

    def _typed_rows(self, source_system: str) -> DataFrame:
        reader = self._spark.read.format("parquet").option("mergeSchema", True)
        return self._load(reader, source_system)

    def _load(self, reader: DataFrameReader, source_system: str) -> DataFrame:
        default_paths = [f"{self._root}/{source_system}"]
        paths = (
            default_paths if self._paths is None else list(self._paths[source_system])
        )
        with with_defaults(self._spark, self.read_defaults()):
            df = reader.load(paths)
        return df.withColumns(
            {
                "file_name": F.col("_metadata.file_path"),
                "arrived_at": self._arrived_at,
                "split_start": F.col("_metadata.file_block_start"),
            }
        )


def _escape_glob_path(uri: str) -> str:
    """Decode a URI and escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _get_header_positions() -> Column:
    """Return a struct of each business column's zero-based index in ``header`` (-1 if missing)."""
    index_exprs = (
        f"int(array_position(header, '{name}')) - 1 as {name}"
        for name in BUSINESS_COLUMNS
    )
    return F.struct(*map(F.expr, index_exprs)).alias("positions")


def _as_records(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    string_columns = [
        value.cast("string").alias(name)
        for name, value in zip(BUSINESS_COLUMNS, values)
    ]
    return df.select(
        *_FILE_COLUMNS,
        *string_columns,
        F.lit(None).cast("string").alias("corrupt_record"),
    )
