from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stocktide.functions.times import timestamp_literal
from stocktide.layers.star import FACT_TABLE_NAME, get_or_create_fact_table
from stocktide.maintenance import jobs, layout, sql
from stocktide.maintenance.statistics import compute_column_statistics
from stocktide.maintenance.tiering import TieredFact
from stocktide.operators.layout import compact_small_folders
from stocktide.storage.journal import WriteConflict
from tests.build import make_df, utc
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.crashes import InjectedCrash, run_with_injected_crashes


def open_parquet_files(folder):
    return [
        pq.ParquetFile(path)
        for path in sorted(Path(folder[len("file:") :]).glob("*.parquet"))
    ]


@pytest.fixture
def fact(store, awkward):
    return get_or_create_fact_table(store, awkward.paths(FACT_TABLE_NAME))


@pytest.fixture
def previous(store, fact):
    return store.table("previous", fact.ddl)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_statistics_are_exact_except_for_distinct_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_stats = map(
        dict.values, run_sql(sql.EXACT_COLUMN_STATISTICS, data_dir).to_pylist()
    )
    assert to_sorted_tuples(jobs.fact_column_statistics(spark, data_dir)) == sorted(
        (
            name,
            row_count,
            null_count,
            pytest.approx(distinct_count, rel=0.03),
            *other_stats,
        )
        for name, row_count, null_count, distinct_count, *other_stats in exact_stats
    )


def test_statistics_count_nulls_separately_from_values():
    df = make_df(
        "blank int, name string", [(None, None), (None, ""), (None, "üü"), (None, "üü")]
    )
    assert to_sorted_tuples(compute_column_statistics(df)) == [
        ("blank", 4, 4, 0, None, None, None),
        ("name", 4, 1, 2, "", "üü", 2),
    ]


def test_rewrite_clusters_by_warehouse_and_sorts_by_timestamp(
    fact, previous, awkward, as_on_a_cluster
):
    layout.rewrite_table(fact, previous)
    assert_same_rows(fact.read(), awkward.fact)
    assert previous.read().inputFiles() == awkward.fact.inputFiles()

    for year_partition in fact.current().folders:
        warehouse_ids = []
        for file in open_parquet_files(year_partition):
            columns = file.read().to_pydict()
            assert columns["transaction_timestamp"] == sorted(
                columns["transaction_timestamp"]
            )
            assert {f"{ts.year}" for ts in columns["transaction_timestamp"]} == {
                year_partition[-4:]
            }
            warehouse_ids += sorted(set(columns["warehouse_id"]))
        assert warehouse_ids == sorted(warehouse_ids)


def test_largest_warehouse_is_split_across_files(fact, awkward, as_on_a_cluster):
    single_year_df = awkward.fact.filter(
        "transaction_timestamp between '2023-01-02' and '2023-12-30'"
    )
    (folder,) = layout.write_clustered(fact, single_year_df)
    assert (
        sum(
            1 in file.read()["warehouse_id"].to_pylist()
            for file in open_parquet_files(folder)
        )
        > 1
    )


def test_timestamp_filter_can_skip_row_groups_of_earlier_years(
    spark, store, sample_dir
):
    jobs.fact_layout_rewrite(spark, sample_dir, store=store.root)
    fact = get_or_create_fact_table(store)
    cutoff = utc("2023-01-01")
    footers = [
        file.metadata
        for folder in fact.current().folders
        for file in open_parquet_files(folder)
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    scanned_groups = [
        group for group in row_groups if group.column(1).statistics.max >= cutoff
    ]
    recent_df = fact.read().filter(
        F.col("transaction_timestamp") >= timestamp_literal(cutoff)
    )
    assert sum(group.num_rows for group in scanned_groups) == recent_df.count()
    assert sum(g.total_byte_size for g in scanned_groups) < 0.8 * sum(
        g.total_byte_size for g in row_groups
    )


def test_crash_before_rewrite_commit_leaves_table_unchanged(fact, previous):
    initial_version = fact.current()
    with patch.object(fact, "publish", side_effect=InjectedCrash), pytest.raises(
        InjectedCrash
    ):
        layout.rewrite_table(fact, previous)
    assert fact.current() == initial_version


def test_rewrite_preserves_concurrent_append_and_fails_on_concurrent_overwrite(
    fact, previous, awkward
):
    extra_df = awkward.fact.limit(3)
    with patch.object(previous, "point_to", lambda _: fact.append(extra_df)):
        layout.rewrite_table(fact, previous)
    assert fact.read().count() == awkward.fact.count() + 3
    with patch.object(previous, "point_to", lambda _: fact.overwrite(extra_df)):
        with pytest.raises(WriteConflict):
            layout.rewrite_table(fact, previous)
    assert fact.read().count() == 3


def test_compaction_merges_only_small_folders_and_preserves_stream_progress(
    spark, store
):
    table = store.table("log", "id bigint, day bigint", ["day"])
    df = spark.range(9000).selectExpr("id", "bigint(id = 3) as day")
    table.append(df.filter("id > 3"))
    (large_folder,) = table.current().folders
    for batch_id in range(4):
        table.append(df.filter(df.id == batch_id), {"stream": batch_id})
    with patch("stocktide.operators.layout.MAX_FOLDERS_PER_PARTITION", 3):
        compact_small_folders(table, lambda small_df: small_df)
    assert (len(table.current().folders), table.current().folders[0]) == (
        3,
        large_folder,
    )
    assert table.current().covers({"stream": 3})
    assert_same_rows(table.read(), df)


def test_archiving_keeps_each_row_in_exactly_one_tier_across_crashes(
    store, fact, awkward
):
    tiers = TieredFact(fact, store)

    def verify_and_archive(cutoff):
        assert_same_rows(tiers.read().drop("tier"), awkward.fact)
        tiers.archive_before(cutoff)

    for cutoff in (date(2022, 7, 1), date(2023, 7, 1)):
        assert run_with_injected_crashes(partial(verify_and_archive, cutoff)) == 2
        recent_df = awkward.fact.filter(
            F.col("transaction_timestamp") >= timestamp_literal(cutoff)
        )
        assert_same_rows(fact.read(), recent_df)
    versions_before_rerun = fact.current(), tiers.cold.current()
    verify_and_archive(cutoff)
    assert (fact.current(), tiers.cold.current()) == versions_before_rerun
