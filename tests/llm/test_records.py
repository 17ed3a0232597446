import io
import zlib
from itertools import accumulate

import numpy as np
import pytest

from stocktide.llm.jobs import BYTE_VOCABULARY, token_records
from stocktide.llm.records import (
    CorruptRecordError,
    RecordFiles,
    encode_record,
    read_record,
)
from stocktide.llm.subwords import get_vocabulary_path
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    as_bytes,
    documents,
    sort_rows,
    generate_text,
    encode_texts,
)


def test_record_files_preserve_all_tokens_in_document_order(
    spark, rows, corpus_dir, as_on_a_cluster
):
    sorted_rows = sort_rows((row[0], row[1] or "") for row in rows)
    encoded_texts = encode_texts(BYTE_VOCABULARY, [text for _, text in sorted_rows], 2)
    offsets = accumulate(map(len, encoded_texts), initial=0)
    expected = [
        (offset, row[0], len(ids), zlib.crc32(as_bytes(ids)))
        for offset, row, ids in zip(offsets, sorted_rows, encoded_texts)
    ]
    records_df = token_records(spark, corpus_dir)
    assert (
        to_sorted_tuples(records_df, "start", "doc_id", "n_tokens", "ids_crc32")
        == expected
    )


def test_shuffled_reads_are_deterministic_per_seed_and_ignore_orphan_files(
    spark, tmp_path, as_on_a_cluster
):
    files = RecordFiles(spark, str(tmp_path / "the records"))
    files.write(
        documents([(n, generate_text(n, n)) for n in range(60)]),
        get_vocabulary_path(BYTE_VOCABULARY),
        2,
    )
    (
        tmp_path / "the records" / "records" / "tokens-000000-lost-task.records"
    ).write_bytes(b"half")
    first_read, same_seed_read, other_seed_read = (
        [tuple(row) for row in files.shuffled(seed).collect()] for seed in (1, 1, 2)
    )
    assert sorted(first_read) != first_read == same_seed_read != other_seed_read
    assert (
        sorted(first_read)
        == sorted(other_seed_read)
        == to_sorted_tuples(files.scan(), "doc_id", "ids")
    )
    assert files.index().select("file").distinct().count() == 4


@pytest.mark.parametrize(
    ("document", "ids"), [(None, []), (0, [65_535]), (-5, [1, 65_536])]
)
def test_record_round_trips_and_corruption_is_detected(document, ids):
    record = encode_record(document, np.array(ids, np.uint32))
    assert read_record(io.BytesIO(record)) == (document, as_bytes(ids))
    for offset in range(len(record)):
        # Simulate corruption with a bit flip or truncation at this offset.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))
