import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from stocktide.functions.times import HOUR, MINUTE
from stocktide.layers.jobs import fact_staging_append
from stocktide.maintenance import jobs
from stocktide.maintenance.recovery import ProtectedTable, StandbyRegion
from stocktide.quality.verdict import QualityError
from stocktide.sources.inputs import REPORT_TIME
from stocktide.storage.journal import Journal
from stocktide.warehouse import STANDBY_CONFIG_KEY, Warehouse
from tests.build import make_arrow_table, make_df, utc
from tests.compare import to_sorted_tuples
from tests.crashes import InjectedCrash
from tests.settings import changed_settings

LOG_SCHEMA = "id bigint, at timestamp"
ROWS = [
    (0, "2025-05-01"),
    (1, "2025-06-01"),
    (2, "2025-06-30 07:59"),
    (3, "2025-06-30 08:00"),
]
MIDNIGHT, MORNING, AFTERNOON = (
    utc(f"2025-06-30 {hour}:00") for hour in ("00", "08", "16")
)


def primary(rows):
    return {"log": ProtectedTable(make_df(LOG_SCHEMA, rows), "at")}


def ids(standby):
    return [
        [n for (n,) in to_sorted_tuples(standby.read(s, "log"), "id")]
        for s in standby.snapshots()
    ]


@pytest.fixture
def standby(store):
    region = StandbyRegion(store)
    region.replicate(primary(ROWS), [MIDNIGHT])
    return region


def test_replication_is_incremental_and_idempotent(store, standby):
    for _ in range(2):
        standby.replicate(primary(ROWS), [MIDNIGHT, MORNING, AFTERNOON])
    assert ids(standby) == [[0, 1], [0, 1, 2], [0, 1, 2, 3]]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.root).rglob("*.parquet")
        )
        == 4
    )


def test_late_rows_and_deletes_affect_only_the_next_snapshot(standby):
    standby.replicate(primary([ROWS[0], (7, "2025-05-02"), (8, None)]), [MORNING])
    assert ids(standby) == [[0, 1], [0, 7, 8]]


def test_snapshot_is_visible_only_after_commit(standby):
    with patch.object(Journal, "add", side_effect=InjectedCrash), pytest.raises(
        InjectedCrash
    ):
        standby.replicate(primary(ROWS), [MORNING])
    assert ids(standby) == [[0, 1]]
    standby.replicate(primary(ROWS), [MORNING])
    assert ids(standby) == [[0, 1], [0, 1, 2]]


def test_cutover_pins_latest_pre_outage_snapshot_until_failback(standby):
    standby.replicate(primary(ROWS), [MORNING, AFTERNOON])
    with pytest.raises(RuntimeError, match="no snapshot"):
        standby.cut_over(MIDNIGHT - MINUTE)
    cutover = standby.cut_over(AFTERNOON - MINUTE)
    assert (cutover.snapshot.taken_at, cutover.within_time_objective) == (MORNING, True)
    assert standby.cut_over(AFTERNOON).snapshot == cutover.snapshot
    standby.fail_back()
    assert standby.live() is None


def test_cutover_rejects_corrupt_or_missing_replica(store, standby):
    replica_file = next(Path(store.root).rglob("*.parquet"))
    # Simulate corruption that changes the contents but preserves the row count.
    replica_file.with_name(f".{replica_file.name}.crc").unlink()
    pq.write_table(make_arrow_table(LOG_SCHEMA, [(9, "2025-05-01")]), replica_file)
    with pytest.raises(QualityError):
        standby.cut_over(MORNING)
    replica_file.unlink()
    with pytest.raises(QualityError):
        standby.cut_over(MORNING)
    assert standby.live() is None


def test_reads_and_loads_continue_after_failover(spark, store, awkward_dir, tmp_path):
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "primary"))
    jobs.dr_snapshot_replication(
        spark, data_dir, standby=store.root, since=REPORT_TIME, runs=1
    )
    cutover_options = {"standby": store.root, "outage_at": REPORT_TIME + HOUR}
    with pytest.raises(RuntimeError, match="primary is available"):
        jobs.dr_cutover(spark, data_dir, **cutover_options)

    shutil.rmtree(data_dir)
    report_df = jobs.dr_cutover(spark, data_dir, **cutover_options)
    assert set(
        to_sorted_tuples(report_df, "lost_rows", "data_loss_minutes", "rpo_met")
    ) == {(None, 60, False)}
    restored_count = dict(to_sorted_tuples(report_df, "table_name", "restored_rows"))[
        "fact_inventory_transactions"
    ]
    with changed_settings(spark, {STANDBY_CONFIG_KEY: store.root}):
        assert Warehouse(spark, data_dir).fact.count() == restored_count
        loaded_count = fact_staging_append(spark, data_dir, runs=1).count()
        assert Warehouse(spark, data_dir).fact.count() == loaded_count > restored_count


@pytest.mark.parametrize(("minutes", "is_met"), [(15, True), (16, False)])
def test_failover_drill_verifies_every_table_and_checks_rpo(
    spark, awkward, awkward_dir, minutes, is_met
):
    report_df = jobs.dr_failover_restore(
        spark, awkward_dir, outage_at=REPORT_TIME + minutes * MINUTE
    )
    row_counts = sorted(
        df.count() for df in (awkward.fact, awkward.warehouses, awkward.products)
    )
    actual = to_sorted_tuples(
        report_df, "restored_rows", "verified", "served_from", "within_objective"
    )
    assert actual == [(count, True, "standby", is_met) for count in row_counts]
