from collections import Counter
from tempfile import mkdtemp

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stocktide.cli import main
from stocktide.llm import jobs
from stocktide.operators.lineage import materialize
from tests.compare import to_sorted_tuples
from tests.llm.corpora import as_bytes, documents, generate_text, encode_texts


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, rows, docs, corpus_dir, name, stage):
    result = materialize(stage(spark, docs, corpus_dir))
    assert name == "packing" or result.dtypes == docs.dtypes
    assert {doc_id for (doc_id,) in to_sorted_tuples(result, "doc_id")} <= {
        row[0] for row in rows
    }
    assert result.isEmpty() == (not rows)


def test_quality_stage_scratch_data_is_under_half_of_input_size(
    spark, tmp_path, monkeypatch
):
    texts = [generate_text(n, 2000) for n in range(100)]
    docs = documents(list(enumerate([*texts, "too short"])))
    with monkeypatch.context() as patch:
        patch.setattr(
            "stocktide.operators.lineage.scratch_folder",
            lambda _: mkdtemp(dir=tmp_path),
        )
        filtered_df = corpus_pipeline.filter_by_quality(spark, docs, str(tmp_path))
    scratch_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < scratch_bytes < sum(map(len, texts)) / 2
    assert to_sorted_tuples(filtered_df, "doc_id") == [(n,) for n in range(100)]


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    banner = "A banner that is long enough to be counted as a common line"
    clean_texts = {n: generate_text(n, 200) for n in range(40)}
    texts = {
        n: f"{text}\n{banner}" if n < 6 else text for n, text in clean_texts.items()
    }
    texts |= {50: "too short", 51: clean_texts[10], 52: clean_texts[11] + " ka"}
    rows = [(n, text, "en", "ab"[n >= 20]) for n, text in texts.items()]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")

    chunks = to_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    )
    expected_texts = clean_texts | {5: texts[5]}
    expected = dict(
        zip(
            expected_texts,
            map(
                as_bytes,
                encode_texts(jobs.WORD_VOCABULARY, list(expected_texts.values()), 1),
            ),
        )
    )
    assert all(ids == expected[doc_id] for doc_id, ids in chunks)
    assert {doc_id for doc_id, _ in chunks} >= set(range(20))
    source_counts = Counter("ab"[doc_id >= 20] for doc_id, _ in chunks)
    assert source_counts == pytest.approx({"a": 40 * 5 / 7, "b": 40 * 2 / 7}, abs=1)


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    argv = ["source_mix", sample_dir, "--budget", "0.5", "--output", f"{tmp_path}/mix"]
    assert main(argv, packages=["llm"]) == 0
    sampled_fraction = (
        spark.read.parquet(f"{tmp_path}/mix")
        .agg(F.sum("taken") / F.sum("size"))
        .first()[0]
    )
    assert sampled_fraction == pytest.approx(0.5, abs=0.02)
