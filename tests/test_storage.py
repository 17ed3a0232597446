import logging
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from stocktide.storage.journal import Journal, WriteConflict
from stocktide.storage.locking import WritePolicy, write_with_lock, write_lock
from stocktide.storage.store import scratch_folder
from tests.build import make_df
from tests.compare import to_sorted_tuples

SHORT_TIMEOUT_POLICY = WritePolicy(lock_wait_seconds=0.05, poll_seconds=0.01)


@pytest.fixture
def table(store):
    return store.table("numbers", "id bigint not null")


def test_unwritten_table_reads_as_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().isEmpty()


def test_reads_have_snapshot_isolation(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.overwrite(spark.range(5, 6))
    assert to_sorted_tuples(snapshot_df) == [(0,), (1,)]
    assert to_sorted_tuples(table.read()) == [(5,)]


def test_append_with_progress_marker_is_idempotent(spark, table):
    for progress in ({"a": 0}, {"a": 0}, {"a": 1}, {"a": 0}, {"b": 0}):
        table.append(spark.range(1), progress)
    assert table.read().count() == 3


def test_write_with_schema_violation_is_not_committed(spark, table):
    with pytest.raises(Exception, match="id must not be null"):
        table.append(spark.range(100).select(F.nullif("id", F.lit(99)).alias("id")))
    assert not table.exists()


def test_commit_on_stale_version_raises_write_conflict(spark, table):
    base_version = table.current()
    table.append(spark.range(1))
    with pytest.raises(WriteConflict):
        table.publish(base_version, table.write(spark.range(5)))
    assert to_sorted_tuples(table.read()) == [(0,)]


def test_any_version_loads_without_full_journal_replay(store, table):
    with patch("stocktide.storage.table._FULL_ENTRY_INTERVAL", 4):
        versions = [table.current()]
        for n in range(10):
            versions.append(
                table.publish(versions[-1], [f"{n}"], [f"{n // 3}"], {f"input {n}": n})
            )
        reader = store.table("numbers", table.ddl)
        with patch.object(
            Journal, "entry", autospec=True, side_effect=Journal.entry
        ) as entry_spy:
            assert reader.current() == reader.current() == versions[10]
        assert entry_spy.call_count == 3
        assert [reader.version(number) for number in range(11)] == versions


def test_append_commits_one_folder_regardless_of_file_count(spark, table):
    table.append(spark.range(0, 30, numPartitions=30))
    assert (len(table.current().folders), len(table.read().inputFiles())) == (1, 30)


def test_partition_values_round_trip_through_folder_names(store):
    table = store.table("named", "name string, n int", ["name"])
    rows = [(None, 0), ("007", 1), ("a b/c=d%20*[x]{y}", 2)]
    table.append(make_df(table.ddl, rows))
    assert to_sorted_tuples(table.read()) == rows


def test_exactly_one_concurrent_writer_commits_each_journal_entry(spark, tmp_path):
    def try_add_entries(writer_id):
        journal = Journal(spark, str(tmp_path))
        return [
            number
            for number in range(1, 12)
            if journal.try_add(number, {"by": writer_id})
        ]

    with ThreadPoolExecutor(6) as pool:
        commits_by_writer = list(pool.map(try_add_entries, range(6)))
    journal = Journal(spark, str(tmp_path))
    assert sorted(sum(commits_by_writer, [])) == list(range(1, 12))
    assert journal.last_number() == 11
    assert all(
        journal.entry(n) == {"by": writer_id}
        for writer_id, commits in enumerate(commits_by_writer)
        for n in commits
    )


def test_second_writer_times_out_while_lock_is_held(table):
    with write_lock(table), pytest.raises(TimeoutError):
        write_with_lock(table, Mock(), SHORT_TIMEOUT_POLICY)
    assert write_with_lock(table, lambda: "done", SHORT_TIMEOUT_POLICY) == "done"


def test_lock_can_be_acquired_after_lease_expires(table):
    with write_lock(table, WritePolicy(lease_seconds=0)):
        assert write_with_lock(table, lambda: "done", SHORT_TIMEOUT_POLICY) == "done"


def test_conflicting_write_is_attempted_five_times_with_exponential_backoff(
    table, caplog
):
    mock_write = Mock(side_effect=WriteConflict)
    with patch("stocktide.storage.locking.sleep") as mock_sleep, pytest.raises(
        WriteConflict
    ):
        write_with_lock(table, mock_write)
    assert [call.args[0] for call in mock_sleep.call_args_list] == [2, 4, 8, 16]
    assert (
        mock_write.call_count
        == sum(r.levelno == logging.WARNING for r in caplog.records)
        == 5
    )


def test_non_conflict_error_is_not_retried_and_releases_lock(table):
    mock_write = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        write_with_lock(table, mock_write)
    assert mock_write.call_count == 1
    assert write_with_lock(table, lambda: "done", SHORT_TIMEOUT_POLICY) == "done"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    with patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        folders = {Path(scratch_folder(spark)) for _ in range(2)}
    assert folders == set(tmp_path.iterdir())
    assert len(folders) == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session)
