"""Incremental, reversible deduplication of lines that appear in many documents.

A line's key is a 128-bit hash of the line after trimming whitespace and lowercasing ASCII letters.
Exact tables store the documents that contain each key and its document frequency. Keys that reach
a frequency threshold are *common*, and are also stored in cuckoo filters, one per key shard. Lines
are prefiltered with these, so only the few candidates that pass are joined to the exact table.

Documents can be inserted and deleted. The original texts are never modified, so after a deletion
the output is the same as if the deleted documents had never been indexed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.arrays import let
from stocktide.llm.arrays import (
    from_binary,
    hash_strings,
    lengths_to_offsets,
    to_binary,
)
from stocktide.llm.corpus import DOC_KEY_FIELD, join_by_doc_key, doc_key, text_or_empty
from stocktide.llm.cuckoo import CuckooFilter, FilterFullError
from stocktide.llm.tasks import Columns, map_partitions, ship_library, slices
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize
from stocktide.storage.files import FileSystem

_TABLE_SCHEMAS = {
    "holders": "line binary, holder long",
    "counts": "line binary, documents long, keeper long",
    "filters": "shard int, tags binary",
}
# A shard with more lines to probe than this is salted, and its filter is replicated for each salt.
_MAX_LINES_PER_GROUP = 500_000


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds and shard count for line deduplication.

    A line is common if it has at least ``min_chars`` code points and appears in at least
    ``min_documents`` documents. A filter uses up to 8 bytes per common line, so 1,024 shards
    support ten billion of them.
    """

    min_chars: int = 40
    min_documents: int = 5
    shards: int = 1024


def deduplicate_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    report: str | None = None,
) -> DataFrame:
    """Index a whole corpus and remove its common lines. See ``LineIndex.deduplicate``."""
    lines = _extract_long_lines(docs, config)
    index = LineIndex.empty(docs.sparkSession, config)._with_lines(lines)
    return _remove_lines(docs, index._surplus(lines), report)


@dataclass(frozen=True)
class LineIndex:
    """An immutable inverted index from lines to documents. Updates return a new index.

    An update writes only the changed counts, as a delta over earlier ones; ``save`` merges them.
    Rows with the same id count as one document. So do all rows with a null id, which sorts lowest.
    """

    rules: LineDedupConfig
    holders: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, config: LineDedupConfig = LineDedupConfig()
    ) -> LineIndex:
        """Create an empty index."""
        return cls(
            config,
            *(
                spark.createDataFrame([], schema).limit(0)
                for schema in _TABLE_SCHEMAS.values()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by a completed ``save``."""
        config = json.loads(FileSystem(spark, path).read_text(f"{path}/rules.json"))
        tables = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(LineDedupConfig(**config), *tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory so that it outlives the Spark application."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        fs = FileSystem(self.counts.sparkSession, path)
        fs.create_text(f"{path}/rules.json", json.dumps(asdict(self.rules)))

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents to the index. Inserts are idempotent."""
        return self._with_lines(_extract_long_lines(docs, self.rules))

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        deleted_ids = materialize(
            docs.select(_non_null_doc_id(F.col("doc_id"))).distinct()
        )
        affected_lines = materialize(
            self.holders.join(deleted_ids, "holder").select("line").distinct()
        )
        postings = self.holders.join(deleted_ids, "holder", "anti").select(
            "line", "holder"
        )
        remaining = _count_documents_per_line(
            join_dimension(postings, affected_lines, "line", "left_semi")
        )
        new_counts = affected_lines.join(remaining, "line", "left").fillna(
            {"documents": 0}
        )
        return self._revised(postings, self._beside_old_counts(new_counts))

    def deduplicate(self, docs: DataFrame, report: str | None = None) -> DataFrame:
        """Remove each common line from ``text``, except in the highest-id document containing it.

        Lines are split and rejoined on line feeds. All rows and columns are preserved, and a text
        with no lines to remove, such as a null or empty one, is unchanged. If ``report`` is set, a
        column of that name lists the zero-based numbers of the removed lines.
        """
        return _remove_lines(
            docs, self._surplus(_extract_long_lines(docs, self.rules)), report
        )

    def _with_lines(self, lines: DataFrame) -> LineIndex:
        postings = lines.select(
            "line", _non_null_doc_id(F.col("doc_key.doc_id"))
        ).distinct()
        new_postings = materialize(
            postings.join(self.holders, ["line", "holder"], "anti")
        )
        new_counts = self._beside_old_counts(
            _count_documents_per_line(new_postings)
        ).withColumns(
            {
                "documents": F.expr("documents + before"),
                "keeper": F.greatest("keeper", "old_keeper"),
            }
        )
        return self._revised(self.holders.unionByName(new_postings), new_counts)

    def _beside_old_counts(self, new_counts: DataFrame) -> DataFrame:
        old_counts = self.counts.selectExpr(
            "line", "documents as before", "keeper as old_keeper"
        )
        return new_counts.join(old_counts, "line", "left").fillna({"before": 0})

    def _revised(self, postings: DataFrame, new_counts: DataFrame) -> LineIndex:
        """Upsert counts and update the filters for keys that crossed the frequency threshold."""
        was_common = (F.col("before") >= self.rules.min_documents).alias("was_common")
        updates = materialize(new_counts.select(*self.counts.columns, was_common))
        upserts = updates.filter("documents > 0").drop("was_common")
        counts = self.counts.join(updates, "line", "anti").unionByName(upserts)
        transitions = updates.filter(self._is_common() != F.col("was_common"))
        return LineIndex(
            self.rules, postings, counts, self._revised_filters(transitions, counts)
        )

    def _revised_filters(self, transitions: DataFrame, counts: DataFrame) -> DataFrame:
        ship_library(counts.sparkSession)
        shard = self._shard().alias("shard")
        changes = transitions.select(
            shard, "line", self._is_common().alias("is_common")
        )
        by_shard = changes.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        updated = materialize(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        # Safe to broadcast: there is at most one row per shard.
        shards_to_rebuild = F.broadcast(updated.filter("tags is null").select("shard"))
        common = (
            counts.filter(self._is_common())
            .select(shard, "line")
            .join(shards_to_rebuild, "shard")
        )
        rebuilt = common.groupBy("shard").applyInArrow(
            _build_filter, _TABLE_SCHEMAS["filters"]
        )
        return materialize(updated.filter("tags is not null").unionByName(rebuilt))

    def _surplus(self, lines: DataFrame) -> DataFrame:
        """Return the line ``numbers`` to remove for each document that has duplicate lines."""
        common = self.counts.filter(self._is_common())
        matches = join_dimension(self._probe(lines), common, "line", skewed_like=lines)
        duplicates = matches.filter(
            _non_null_doc_id(F.col("doc_key.doc_id")) != F.col("keeper")
        )
        line_numbers = F.sort_array(F.collect_set("number")).alias("numbers")
        return materialize(duplicates.groupBy("doc_key").agg(line_numbers))

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return candidate lines that pass their shard's filter, salting skewed shards."""
        sharded = lines.withColumn("shard", self._shard())
        group_size = min(
            2 * lines.count() // self.rules.shards + 1, _MAX_LINES_PER_GROUP
        )
        n_salts = F.ceil(F.count("*") / group_size).cast("int").alias("parts")
        salt_counts = F.broadcast(materialize(sharded.groupBy("shard").agg(n_salts)))
        salt = F.pmod(F.hash("doc_key", "number"), F.col("parts"))
        salted = sharded.join(salt_counts, "shard").withColumn("salt", salt)
        replicated_filters = self.filters.join(salt_counts, "shard").selectExpr(
            "shard", "tags", "explode(sequence(0, parts - 1)) as salt"
        )
        groups = salted.groupBy("shard", "salt").cogroup(
            replicated_filters.groupBy("shard", "salt")
        )
        return groups.applyInArrow(_apply_filter, lines.schema)

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("line"), self.rules.shards).cast("int")

    def _is_common(self) -> Column:
        return F.col("documents") >= self.rules.min_documents


def _extract_long_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Materialize the ``number`` and hash key of each line that meets the minimum length."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in slices(batches, "text"):
            lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
            trimmed = pc.ascii_trim_whitespace(lines.flatten())
            line_indices = np.flatnonzero(
                pc.utf8_length(trimmed).to_numpy() >= config.min_chars
            )
            doc_offsets = lengths_to_offsets(pc.list_value_length(lines).to_numpy())
            doc_indices = np.searchsorted(doc_offsets, line_indices, "right") - 1
            keys = hash_strings(trimmed.take(line_indices)).ravel()
            yield {
                "doc_key": chunk["doc_key"].take(doc_indices),
                "number": line_indices - doc_offsets[doc_indices],
                "line": to_binary(keys, np.arange(0, len(keys) + 1, 2)),
            }

    schema = f"{DOC_KEY_FIELD}, number int, line binary"
    return materialize(
        map_partitions(docs.select(doc_key(), text_or_empty()), hash_lines, schema)
    )


def _remove_lines(
    docs: DataFrame, duplicates: DataFrame, report: str | None
) -> DataFrame:
    joined, match_col = join_by_doc_key(docs, duplicates)
    line_numbers = F.col(match_col)["numbers"]

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    deduplicated_text = F.when(
        line_numbers.isNotNull(), let(F.split("text", "\n"), join_remaining_lines)
    )
    columns = {"text": F.coalesce(deduplicated_text, "text")}
    if report:
        columns[report] = F.coalesce(line_numbers, F.array())
    return joined.withColumns(columns).drop(match_col)


def _non_null_doc_id(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(-(2**63))).alias("holder")


def _count_documents_per_line(postings: DataFrame) -> DataFrame:
    aggs = F.count("*").alias("documents"), F.max("holder").alias("keeper")
    return postings.groupBy("line").agg(*aggs)


def _keys(table: pa.Table) -> np.ndarray:
    return from_binary(table["line"].combine_chunks(), "<u8")[0].reshape(-1, 2)


def _filter_row(shard: tuple[pa.Scalar], filter_bytes: bytes | None) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array(shard, pa.int32()),
            "tags": pa.array([filter_bytes], pa.binary()),
        }
    )


def _update_filter(
    shard: tuple[pa.Scalar], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply changes to a shard's filter. Return null ``tags`` if it is missing or overflows."""
    if not stored.num_rows:
        return _filter_row(shard, None)
    cuckoo = CuckooFilter(stored["tags"][0].as_py())
    cuckoo.delete(_keys(changes.filter(~pc.field("is_common"))))
    try:
        cuckoo.insert(_keys(changes.filter(pc.field("is_common"))))
    except FilterFullError:
        return _filter_row(shard, None)
    return _filter_row(shard, cuckoo.to_bytes())


def _build_filter(shard: tuple[pa.Scalar], common: pa.Table) -> pa.Table:
    return _filter_row(shard, CuckooFilter.of(_keys(common)).to_bytes())


def _apply_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    lines = lines.select(["doc_key", "number", "line"])
    if not stored.num_rows:
        return lines.slice(0, 0)
    return lines.filter(CuckooFilter(stored["tags"][0].as_py()).contains(_keys(lines)))
