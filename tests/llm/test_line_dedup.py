import numpy as np
import pytest

from stocktide.llm.cuckoo import CuckooFilter, FilterFullError
from stocktide.llm.jobs import deduplicated_lines
from stocktide.llm.line_dedup import LineIndex, LineDedupConfig, deduplicate_lines
from stocktide.llm.sql import DEDUPLICATED_LINES
from tests.compare import assert_matches_sql, to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, lower

RULES = LineDedupConfig(min_chars=3, min_documents=2, shards=2)


def reference_line_dedup(rows):
    def normalize(line):
        return lower(line).strip(" \t\n\v\f\r")

    docs_by_line = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            docs_by_line.setdefault(normalize(line), set()).add(
                (doc_id is not None, doc_id)
            )

    def should_keep(doc_id, line):
        doc_keys = docs_by_line[normalize(line)]
        return (
            len(normalize(line)) < 3 or len(doc_keys) < 2 or max(doc_keys)[1] == doc_id
        )

    return sort_rows(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text, *_ in rows
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        deduplicated_lines(spark, sample_dir), DEDUPLICATED_LINES, sample_dir
    )


def test_deduplicates_edge_cases_and_preserves_columns(rows, docs):
    deduplicated_df = deduplicate_lines(docs, RULES)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == reference_line_dedup(
        rows
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(
    spark, tmp_path, as_on_a_cluster
):
    shared_lines = "\n".join(f"line {n}" for n in range(200))
    first_batch = [
        (1, "Menu\nown\nÉté\nok"),
        (2, " MENU\r\nété\nok\nmenu"),
        (3, f"twice\ntwice\n{shared_lines}"),
    ]
    second_batch = [(4, f"menu\n{shared_lines}"), (5, "twice")]

    def assert_matches_reference(index, rows):
        assert to_sorted_tuples(
            index.deduplicate(documents(rows)), "doc_id", "text"
        ) == reference_line_dedup(rows)

    # The second insert repeats a document and overflows the filters built by the first.
    index = (
        LineIndex.empty(spark, RULES)
        .insert(documents(first_batch))
        .insert(documents(second_batch + first_batch[:1]))
    )
    assert_matches_reference(index, first_batch + second_batch)
    index.save(str(tmp_path / "index"))
    index = LineIndex.load(spark, str(tmp_path / "index")).delete(
        documents([*second_batch, (99, "")])
    )
    assert_matches_reference(index, first_batch)
    tag_counts = [
        np.count_nonzero(np.frombuffer(row.tags, "<u2"))
        for row in index.filters.collect()
    ]
    assert sum(tag_counts) == 1


def test_cuckoo_filter_supports_deletes_with_no_false_negatives_and_few_false_positives():
    present, absent = np.random.default_rng(0).integers(
        2**64, size=(2, 15_000, 2), dtype=np.uint64
    )
    cuckoo = CuckooFilter.of(present[:8000])
    cuckoo.insert(present[8000:])
    assert cuckoo.contains(absent).mean() < 0.001
    cuckoo.delete(present[::2])
    restored = CuckooFilter(cuckoo.to_bytes())
    assert restored.contains(present[1::2]).all()
    assert restored.contains(present[::2]).mean() < 0.001
    with pytest.raises(FilterFullError):
        restored.insert(absent)
