from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stocktide.operators.components import connected_components
from stocktide.operators.folds import latest_per_key
from stocktide.operators.intervals import count_overlaps
from stocktide.operators.joins import fits_broadcast, join_dimension
from stocktide.operators.keyed import AggregateTable, UpsertTable
from stocktide.operators.layout import cluster_by_range
from stocktide.operators.merge import insert_if_absent, replace_where
from stocktide.operators.ordered import (
    ChunkedWindow,
    split_into_balanced_chunks,
    chunk_if_skewed,
)
from stocktide.operators.skew import measure_skew
from tests.build import make_df
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.settings import changed_settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows have key 0 and all rows share one timestamp."""
    return spark.range(0, 600, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 41) as key",
        "id",
        "timestamp_seconds(0) as time",
        "id div 50 as chunk",
        "nullif(id % 7, 3) as value",
    )


def test_latest_per_key_returns_whole_row_and_breaks_ties_deterministically():
    rows = [
        (None, 1, "z"),
        (None, 2, None),
        (1, 5, None),
        (1, 5, "a"),
        (1, 5, "é"),
        (1, None, "😀"),
    ]
    for input_rows in (rows, rows[::-1]):
        latest_df = latest_per_key(
            make_df("key int, time int, text string", input_rows), ["key"], ["time"]
        )
        assert to_sorted_tuples(latest_df) == [(None, 2, None), (1, 5, "é")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    dimension_df = spark.range(20).selectExpr("id as key", "-id as label")
    assert not fits_broadcast(dimension_df)
    salted_df = join_dimension(skewed, dimension_df, "key", how)
    assert_same_rows(salted_df, skewed.join(dimension_df, "key", how))


def test_salted_join_distributes_hot_key_across_all_partitions(spark, skewed):
    joined_df = join_dimension(skewed, spark.range(1).toDF("key"), "key")
    assert joined_df.select(F.spark_partition_id()).distinct().count() == 4


def test_salted_join_distributes_duplicate_rows_with_mismatched_key_types(spark):
    duplicates_df = spark.range(0, 6000, numPartitions=60).select(F.lit(7).alias("key"))
    joined_df = join_dimension(duplicates_df, spark.range(10).toDF("key"), "key")
    partition_sizes = [
        count
        for _, count in to_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 2500


def test_only_keys_that_would_overload_a_task_are_hot(skewed):
    hot_df = skewed.filter(measure_skew(skewed, ["key"]).is_hot())
    assert set(to_sorted_tuples(hot_df, "key")) == {(0,)}
    assert skewed.filter(measure_skew(skewed, ["id"]).is_hot()).isEmpty()


def test_range_clustering_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 6000, numPartitions=60).selectExpr(
        "if(id % 10 = 0, id, 7) as key"
    )
    partition_sizes_df = (
        cluster_by_range(df, "key").groupBy(F.spark_partition_id()).count()
    )
    assert max(count for _, count in to_sorted_tuples(partition_sizes_df)) < 2500


CHUNKING_STRATEGIES = {
    "given": lambda df: (df, ChunkedWindow(["key"], "chunk", ["id"])),
    "balanced": lambda df: split_into_balanced_chunks(df, ["key"], ["id"]),
    "if hot": lambda df: chunk_if_skewed(df, ["key"], ["time", "id"]),
}


@pytest.mark.parametrize("chunking", CHUNKING_STRATEGIES)
def test_chunked_window_matches_plain_window(skewed, chunking):
    df, chunked_window = CHUNKING_STRATEGIES[chunking](skewed)
    assert df.filter("key = 0").select(chunked_window.chunk).distinct().count() > 1
    plain_window = Window.partitionBy("key").orderBy("id")
    preceding_window = plain_window.rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("value")
    totals_df = chunked_window.with_totals_before(
        df, {"sum": value}, {"min": value}, {"max": value}
    )
    for result, name, expected in [
        (
            chunked_window.with_next(df, "next", "value"),
            "next",
            F.lead(value).over(plain_window),
        ),
        (
            chunked_window.with_previous(df, "last", "value"),
            "last",
            F.lag(value).over(plain_window),
        ),
        (
            chunked_window.with_rank(df, "rank"),
            "rank",
            F.row_number().over(plain_window),
        ),
        (totals_df, "sum", F.zeroifnull(F.sum(value).over(preceding_window))),
        (totals_df, "min", F.min(value).over(preceding_window)),
        (totals_df, "max", F.max(value).over(preceding_window)),
    ]:
        assert to_sorted_tuples(result, "id", name) == to_sorted_tuples(
            df.select("id", expected)
        ), name


@pytest.mark.parametrize("shortest", [1, 0, -6])
def test_count_overlaps_matches_brute_force(shortest):
    rng = Random(shortest)
    intervals = []
    for key in range(300):
        start = rng.randint(-25, 25)
        end = None if rng.random() < 0.03 else start + rng.randint(shortest, 8)
        intervals.append((rng.choice([0, key % 40]), key, start, end))

    def starts_before_end(left, right):
        return right[3] is None or left[2] < right[3]

    expected = []
    for interval in intervals:
        overlaps = sorted(
            (other[2], other[1])
            for other in intervals
            if other is not interval and other[0] == interval[0]
            if starts_before_end(interval, other) and starts_before_end(other, interval)
        )
        expected.append(
            (interval[1], len(overlaps), overlaps[0][1] if overlaps else None)
        )
    df = make_df("g int, k int, s int, e int", intervals).selectExpr(
        "g", "k", "timestamp_micros(s) as s", "timestamp_micros(e) as e"
    )
    assert to_sorted_tuples(count_overlaps(df, "g", "k", "s", "e")) == expected


def test_connected_components_handles_long_paths_and_star_graph():
    shuffled_nodes = Random(1).sample(range(300), 300)
    edges = [*pairwise(shuffled_nodes), *pairwise(range(1000, 1200)), (7000, 7000)]
    edges += [(2500, leaf) for leaf in range(2000, 2400)]
    components = [range(300), range(1000, 1200), [*range(2000, 2400), 2500]]
    result = connected_components(make_df("a int, b int", edges), "a", "b")
    assert to_sorted_tuples(result) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_merge_writes_one_row_per_changed_key(spark, store, broadcast_limit):
    log = store.table("sums", "id bigint, n bigint")
    table = AggregateTable.of_sums(log, ["id"])
    table.merge(spark.range(400).withColumn("n", F.lit(1)))
    initial_version = log.current()
    table.merge(make_df(log.ddl, [(399, 5), (399, 1), (-1, 2), (None, 3)]))
    assert log.current().folders[:-1] == initial_version.folders
    assert log.read_folders(log.current().folders[-1:]).count() == 3

    table.merge(make_df(log.ddl, [(None, 1), (0, 0)]))
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert to_sorted_tuples(table.read().filter("n > 1")) == [
            (None, 4),
            (-1, 2),
            (399, 7),
        ]
        assert table.read().count() == 402
    changed_df = table.changed_rows(initial_version, log.current())
    assert to_sorted_tuples(changed_df) == [(None, 4), (-1, 2), (399, 1), (399, 7)]


def test_insert_if_absent_matches_extreme_and_null_timestamp_keys(spark, store):
    table = store.table("times", "ts timestamp, day date", ["day"])
    timestamps = "timestamp'0001-01-01T00:00:00Z', timestamp'1582-10-10', timestamp'9999-12-31', null"
    df = spark.sql(f"select explode(array({timestamps})) as ts").selectExpr(
        "ts", "date(ts) as day"
    )
    for _ in range(2):
        insert_if_absent(table, df, ["ts"])
    assert table.read().count() == 4


def test_existing_key_lookup_prunes_partitions(store):
    table = store.table("log", "id int, name string", ["name"])
    rows = [(1, "a/b=c%20"), (2, None), (3, "other")]
    insert_if_absent(table, make_df(table.ddl, rows), ["id"])
    with patch.object(
        table, "read_folders", wraps=table.read_folders
    ) as read_folders_spy:
        insert_if_absent(table, make_df(table.ddl, rows[:2]), ["id"])
    assert len(read_folders_spy.call_args.args[0]) == 2
    assert to_sorted_tuples(table.read()) == rows


def test_small_appends_are_compacted_automatically(spark, store):
    table = store.table("log", "id bigint")
    with patch("stocktide.operators.layout.MAX_FOLDERS_PER_PARTITION", 2):
        for batch_id in range(3):
            insert_if_absent(
                table, spark.range(batch_id + 1), ["id"], {"stream": batch_id}
            )
    assert set(table.current().folders).isdisjoint(table.version(3).folders)
    assert table.current().covers({"stream": 2})
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("max_folders", [1, 16])
def test_upsert_table_applies_deletes_updates_and_inserts(store, max_folders):
    schema = "id int, text string"
    table = UpsertTable(store, "rows", schema, ["id"])
    with patch("stocktide.operators.layout.MAX_FOLDERS_PER_PARTITION", max_folders):
        table.replace(make_df(schema, [(1, "old"), (2, "old"), (3, "old")]))
        table.replace(
            make_df(schema, [(2, "new"), (4, "new")]),
            stale=make_df("id int", [(1,), (2,)]),
        )
    assert to_sorted_tuples(table.read()) == [(2, "new"), (3, "old"), (4, "new")]


def test_delete_keeps_rows_where_predicate_is_null(store):
    table = store.table("rows", "id int")
    table.append(make_df(table.ddl, [(None,), (1,), (2,)]).coalesce(1))
    replace_where(table, F.col("id") == 1)
    assert to_sorted_tuples(table.read()) == [(None,), (2,)]
