"""Store token ids in length-delimited record files, with an offset index for shuffled reads.

All numbers are little-endian. A record is framed as::

    uint64 length | uint32 masked length checksum | payload | uint32 masked payload checksum

and its payload is one document::

    int64 doc_id | uint8 has_id flag | uint8 bytes per token id, 2 or 4 | token ids

The checksum is CRC-32, rotated right by 15 bits and offset by a constant, so that it remains
effective on data that contains embedded checksums.

Executors write directly to the target folder, using a unique file name per task attempt. Spark
then commits the index, and only the files it references belong to the dataset. A failed or retried
task can leave an orphaned file, but never a missing or duplicate record.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktide.llm.corpus import doc_id, text_or_empty
from stocktide.llm.subwords import ID_BYTES, ID_TYPE, BroadcastEncoder
from stocktide.llm.tasks import Columns, map_partitions, slices
from stocktide.storage.files import FileSystem

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_HEADER = struct.Struct("<q?B")
_MASK_OFFSET = 0xA282EAD8

_INDEX_SCHEMA = "doc_id long, part int, file string, position long, n_tokens long"
_BUFFER_BYTES = 4 * 2**20


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return the 4-byte masked CRC-32 of a length field or payload."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) % 2**32)


def encode_record(document_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a document as a framed record, using two bytes per token id if they all fit."""
    id_width = 2 if token_ids.max(initial=0) < 2**16 else 4
    header = _DOCUMENT_HEADER.pack(document_id or 0, document_id is not None, id_width)
    payload = header + token_ids.astype(f"<u{id_width}").tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(stream: BinaryIO) -> tuple[int | None, bytes]:
    """Read and verify the next record, and return its document id and 32-bit token ids."""
    (length,) = _LENGTH.unpack(_read_and_verify(stream, _LENGTH.size))
    payload = _read_and_verify(stream, length)
    document_id, has_id, id_width = _DOCUMENT_HEADER.unpack_from(payload)
    token_ids = np.frombuffer(payload, f"<u{id_width}", offset=_DOCUMENT_HEADER.size)
    return document_id if has_id else None, token_ids.astype(ID_TYPE).tobytes()


class RecordFiles:
    """A folder of record files and their index. The file system must also be supported by Arrow."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._index_path = f"{folder}/index"
        self._records_uri = FileSystem(spark, folder).uri(f"{folder}/records")

    def write(self, docs_df: DataFrame, tokenizer_file: str, eos_id: int) -> None:
        """Write each text's token ids and ``eos_id`` in ``doc_id`` order. The folder must be new.

        A null or empty text encodes to just the EOS id. Every row produces a record: null ids sort
        first, and rows with the same id are ordered by text. Other columns are ignored, and empty
        input produces an empty index.
        """
        encoder = BroadcastEncoder(docs_df, tokenizer_file, eos_id)
        uri = self._records_uri
        partitioned_df = docs_df.select(doc_id(), text_or_empty()).repartitionByRange(
            "doc_id"
        )
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
        index_df = map_partitions(
            sorted_df, lambda batches: _write_file(batches, uri, encoder), _INDEX_SCHEMA
        )
        index_df.write.parquet(self._index_path)

    def index(self) -> DataFrame:
        """Return each record's ``file`` and byte ``position``. ``part`` defines the file order."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index_path)

    def scan(self) -> DataFrame:
        """Read all files sequentially into ``doc_id``, ``ids`` and global token offset ``start``."""
        by_file = self.index().groupBy("part", "file")
        file_stats_df = by_file.agg(
            F.count("*").alias("records"), F.sum("n_tokens").alias("tokens")
        )
        token_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
        tasks_df = file_stats_df.withColumn("start", token_offset).repartition(
            max(file_stats_df.count(), 1)
        )
        uri = self._records_uri
        schema = "doc_id long, start long, ids binary"
        return map_partitions(
            tasks_df,
            lambda batches: _batch_records(_scan_records(batches, uri)),
            schema,
        )

    def fetch(self, entries_df: DataFrame) -> DataFrame:
        """Read ``doc_id`` and ``ids`` for the given index entries, preserving their order."""
        uri = self._records_uri
        locations_df = entries_df.select("file", "position")
        schema = "doc_id long, ids binary"
        return map_partitions(
            locations_df,
            lambda batches: _batch_records(_fetch_records(batches, uri)),
            schema,
        )

    def shuffled(self, seed: int) -> DataFrame:
        """Return all records in a seeded random order. Only the index is shuffled."""
        sort_key = F.xxhash64(F.lit(seed), "doc_id")
        return self.fetch(self.index().orderBy(sort_key, "part", "position"))


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size or stream.read(_CHECKSUM.size) != masked_checksum(data):
        raise CorruptRecordError("a record is cut short or does not match its checksum")
    return data


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: BroadcastEncoder
) -> Iterator[Columns]:
    """Write one partition as one file, and yield its index entries."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid4().hex}.records"
    position = 0
    filesystem, folder = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(f"{folder}/{file_name}") as stream:
        for batch in slices(chain([first_batch], batches), "text"):
            token_ids, offsets = encoder.encode(batch["text"])
            documents = zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )
            records = [encode_record(*document) for document in documents]
            record_sizes = np.array([len(record) for record in records])
            stream.write(b"".join(records))
            yield {
                "doc_id": batch["doc_id"],
                "part": [partition_id] * len(records),
                "file": [file_name] * len(records),
                "position": position + np.cumsum(record_sizes) - record_sizes,
                "n_tokens": np.diff(offsets),
            }
            position += int(record_sizes.sum())


def _scan_records(batches: Iterable[pa.RecordBatch], uri: str) -> Iterator[dict]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        token_offset = entry["start"]
        path = f"{folder}/{entry['file']}"
        with filesystem.open_input_stream(path, buffer_size=_BUFFER_BYTES) as stream:
            for _ in range(entry["records"]):
                document_id, token_ids = read_record(stream)
                yield {"doc_id": document_id, "start": token_offset, "ids": token_ids}
                token_offset += len(token_ids) // ID_BYTES


def _fetch_records(batches: Iterable[pa.RecordBatch], uri: str) -> Iterator[dict]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with filesystem.open_input_file(f"{folder}/{file_name}") as stream:
            for entry in file_entries:
                stream.seek(entry["position"])
                document_id, token_ids = read_record(stream)
                yield {"doc_id": document_id, "ids": token_ids}


def _batch_records(records: Iterable[dict]) -> Iterator[Columns]:
    """Buffer records into columnar batches of a few megabytes."""
    columns, buffered_bytes = {}, 0
    for record in records:
        for name, value in record.items():
            columns.setdefault(name, []).append(value)
        buffered_bytes += len(record["ids"])
        if buffered_bytes >= _BUFFER_BYTES:
            yield columns
            columns, buffered_bytes = {}, 0
    if columns:
        yield columns
