from collections import Counter

import pytest
from pyspark.sql import functions as F

from stocktide.llm.jobs import source_mix
from stocktide.llm.mixing import mix_sources, repeat_documents
from tests.compare import to_sorted_tuples
from tests.llm.corpora import documents, sort_rows, words


def test_redistributes_excess_budget_until_no_source_exceeds_cap():
    sizes = {"B": 10, "a": 100, "é": 890, None: 1000}
    docs = documents(
        [
            (n, "w " * size, "en", source)
            for n, (source, size) in enumerate(sizes.items())
        ]
    )
    targets = dict(to_sorted_tuples(mix_sources(docs, [5, 2, 1]), "source", "target"))
    assert targets == pytest.approx(
        {"B": 30, "a": 300, "é": 1670 / 6, None: 1670 * 5 / 6}
    )


def test_oversized_budget_samples_every_weighted_source_up_to_cap():
    docs = documents(
        [(1, "a b", "en", "x"), (2, "c", "en", None), (3, "d", "en", "unlisted")]
    )
    mix = mix_sources(docs, {"x": 1, None: 9}, budgets=[10])
    assert to_sorted_tuples(mix, "doc_key.doc_id", "copies") == [(1, 3), (2, 3), (3, 0)]


def test_thresholds_match_sort_by_hash_and_samples_nest_across_budgets(
    spark, as_on_a_cluster
):
    docs = spark.range(30_000).selectExpr(
        "id as doc_id",
        "'' as text",
        "if(id % 10 < 9, 'hot', 'rare') as source",
        "id % 17 as tokens",
    )
    mix = mix_sources(
        docs, {"hot": 3, "rare": 1}, budgets=[0.1, 0.5, 1], size=docs.tokens
    )
    sampling_hash = F.shiftrightunsigned(F.xxhash64("doc_key", F.lit(0)), 4).alias(
        "ticket"
    )
    mix_pdf = (
        mix.select("doc_key.doc_id", sampling_hash, *mix.columns[1:])
        .toArrow()
        .to_pandas()
    )
    for _, group in (
        mix_pdf[mix_pdf["size"] > 0].sort_values("ticket").groupby(["budget", "source"])
    ):
        epochs, remainder = divmod(round(group["target"].iloc[0]), group["size"].sum())
        expected = epochs + (group["size"].cumsum() - group["size"] / 2 <= remainder)
        assert group["copies"].tolist() == expected.tolist()
    by_budget = mix_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert (by_budget[0.1] <= by_budget[0.5]).all() and (
        by_budget[0.5] <= by_budget[1]
    ).all()


def test_edge_cases_have_correct_sizes_and_copies_and_preserve_columns(
    spark, rows, docs, corpus_dir
):
    report = to_sorted_tuples(
        source_mix(spark, corpus_dir), "doc_id", "size", "taken", "copies"
    )
    assert [row[:2] for row in report] == sort_rows(
        (row[0], len(words(row[1]))) for row in rows
    )
    assert all(
        sampled_size == copies * size <= 3 * size
        for _, size, sampled_size, copies in report
    )
    repeated_df = repeat_documents(docs, mix_sources(docs, [5, 2, 1]))
    assert repeated_df.columns == docs.columns
    expected = Counter(doc_id for doc_id, *_, copies in report for _ in range(copies))
    assert (
        Counter(doc_id for (doc_id,) in to_sorted_tuples(repeated_df, "doc_id"))
        == expected
    )
