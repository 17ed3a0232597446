from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.build import make_arrow_table, make_df
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session", params=["odd", "empty"])
def rows(request) -> list[tuple]:
    """Return document rows for an edge-case corpus or an empty corpus."""
    return EDGE_CASE_ROWS if request.param == "odd" else []


@pytest.fixture(scope="session")
def corpus_dir(rows, tmp_path_factory) -> str:
    """Write the documents (with extra columns) and edge-case labels to a temporary directory."""
    directory = tmp_path_factory.mktemp("corpus")
    docs = with_conflicting_columns(make_df(DOCUMENT_SCHEMA, rows))
    pq.write_table(docs.toArrow(), directory / "documents.parquet")
    labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (2, 0),
        (6, 1),
        (6, 0),
        (7, 1),
        (8, 5),
        (99, 1),
    ]
    pq.write_table(
        make_arrow_table("doc_id long, quality int", labels),
        directory / "labels.parquet",
    )
    return str(directory)


@pytest.fixture
def docs(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_quality(sample_dir) -> dict[int, int]:
    table = pq.read_table(f"{sample_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))
