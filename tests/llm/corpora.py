"""Small test corpora and reference text-processing helpers. All text and noise is synthetic."""

from __future__ import annotations

import re
import zlib
from itertools import product
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocktide.llm.corpus import WORD_PATTERN
from stocktide.llm.subwords import get_vocabulary_path
from tests.build import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc_key ids size shard line count kept copies number node features _chunk a.b".split()

_SYLLABLES = "ka lo mi tu ven sor pa é".split()
_VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text with Zipf-like word frequencies and twenty words per line."""
    weights = [1 / rank for rank in range(5, len(_VOCABULARY) + 5)]
    sampled_words = Random(seed).choices(_VOCABULARY, weights, k=n_words)
    return "\n".join(
        " ".join(sampled_words[start : start + 20]) for start in range(0, n_words, 20)
    )


def make_document_rows(partial_rows: list[tuple]) -> list[tuple]:
    """Build full document rows from ``(doc_id, text[, lang[, source]])`` tuples."""
    with_defaults = (row + ("en", "web")[len(row) - 2 :] for row in partial_rows)
    return [(*row, None if row[1] is None else len(row[1])) for row in with_defaults]


EDGE_CASE_ROWS = make_document_rows(
    [
        (1, None, None, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "One"),
        (5, "one\n", "", ""),
        (None, generate_text(1, 90), None, "books"),
        (None, generate_text(2, 70), None, None),
        (6, generate_text(3, 80)),
        (6, generate_text(3, 80)),
        (6, generate_text(4, 80)),
        (7, generate_text(3, 80), "en", "books"),
        (-(2**63) + 1, "É  x  \x1c<|endoftext|> 😀 日本語  it's\x00 é | #", "ja", "é"),
        (2**63 - 1, generate_text(5, 60_000)),
        (8, "x" * 3000),
        (9, "again and " * 5000),
    ]
)


def documents(partial_rows: list[tuple]) -> DataFrame:
    return make_df(DOCUMENT_SCHEMA, make_document_rows(partial_rows)).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def encode_texts(
    vocabulary: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assign_fold(doc_id: int | None, n_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
