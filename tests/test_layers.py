import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from stocktide import schemas
from stocktide.functions.times import DateFilter, timestamp_literal
from stocktide.layers import gold, jobs, silver, sql, star
from stocktide.layers.dates import build_date_dimension
from stocktide.maintenance.tiering import TieredFact
from stocktide.plans.medallion import MedallionPipeline
from stocktide.plans.sql import SNAPSHOT_FROM_LANDED_FILES
from stocktide.sources.landing import LandingFolder, LandingTable
from stocktide.storage.locking import WritePolicy
from stocktide.storage.table import Table
from tests.build import make_df, utc
from tests.compare import assert_matches_sql, to_sorted_tuples
from tests.crashes import run_with_injected_crashes
from tests.replay import Replay

DAY = date(2025, 6, 28)


def get_other_day_partitions(table):
    return {
        folder for folder in table.current().folders if not folder.endswith(f"={DAY}")
    }


@pytest.fixture
def staging(store, awkward):
    tables = star.Staging(store)
    tables.fill(
        silver.clean_across_days(awkward.raw, awkward.warehouses), awkward.products
    )
    return tables


def test_reprocessing_a_day_overwrites_only_its_partition(store, awkward, awkward_dir):
    layer = silver.SilverLayer(store)
    incomplete_df = awkward.raw.filter(
        f"ingestion_date != '{DAY}' or source_system = 'wms'"
    )
    layer.clean_days(incomplete_df, awkward.warehouses, DateFilter())
    other_partitions = get_other_day_partitions(layer.daily)
    layer.clean_days(awkward.raw, awkward.warehouses, DateFilter.only(DAY))
    assert get_other_day_partitions(layer.daily) == other_partitions
    assert_matches_sql(layer.daily.read(), sql.CLEANED_PER_DAY, awkward_dir)


def test_merge_is_order_independent_and_idempotent(store, awkward, awkward_dir):
    layer = silver.SilverLayer(store)
    cleaned_df = layer.clean_days(awkward.raw, awkward.warehouses, DateFilter())
    days = silver.ingestion_days(cleaned_df)
    for day in [days[2], days[0], days[3], days[1], days[2]]:
        layer.merge_load(cleaned_df.filter(cleaned_df.ingestion_date == day))
    assert_matches_sql(layer.merged.read(), sql.CLEANED_AND_MERGED, awkward_dir)


def test_every_transaction_is_staged_or_rejected_with_a_reason(staging, awkward):
    ids = [
        to_sorted_tuples(table.read(), "transaction_id")
        for table in (staging.accepted, staging.rejected)
    ]
    merged_ids = to_sorted_tuples(
        silver.clean_across_days(awkward.raw, awkward.warehouses), "transaction_id"
    )
    assert sorted(ids[0] + ids[1], key=merged_ids.index) == merged_ids
    reasons = {
        reason
        for (reason,) in to_sorted_tuples(staging.rejected.read(), "reject_reason")
    }
    assert reasons >= {
        "null_in_critical_column",
        "no_price",
        "supplier_id_breaks_not_null",
    }
    assert any(reason.endswith("max_length") for reason in reasons)


def test_staging_reuses_stored_merged_table(spark, store, awkward, awkward_dir):
    silver.SilverLayer(store).clean_and_merge(awkward.raw, awkward.warehouses)
    with patch.object(
        silver, "clean_across_days", side_effect=AssertionError("cleaned again")
    ):
        staged_df = jobs.star_fact_conform(spark, awkward_dir, store=store.root)
    assert_matches_sql(staged_df, sql.STAGED_FACT_ROWS, awkward_dir)


def test_concurrent_loaders_append_each_transaction_once(
    store, staging, awkward, awkward_dir
):
    fact = star.get_or_create_fact_table(store, awkward.paths(star.FACT_TABLE_NAME))

    def load(_):
        policy = WritePolicy(poll_seconds=0.05)
        worker_fact = TieredFact(star.get_or_create_fact_table(store), store)
        return star.append_staged(worker_fact, staging.accepted.read(), policy)

    with ThreadPoolExecutor(3) as pool:
        appended_counts = list(pool.map(load, range(3)))
    assert appended_counts.count(0) == 2
    assert_matches_sql(fact.read(), sql.FACT_AFTER_APPEND, awkward_dir)


def test_append_rechecks_duplicates_after_conflict_with_non_locking_writer(
    store, staging
):
    fact = star.get_or_create_fact_table(store)
    staged_df = staging.accepted.read()
    original_write = fact.write

    def write_with_conflict(df):
        if not fact.exists():
            star.get_or_create_fact_table(store).append(
                staged_df.limit(5).withColumn("batch_id", F.lit(40))
            )
        return original_write(df)

    with patch.object(fact, "write", write_with_conflict):
        star.append_staged(
            TieredFact(fact, store), staged_df, WritePolicy(first_backoff_seconds=0)
        )
    assert to_sorted_tuples(fact.read().groupBy("batch_id").count()) == [
        (40, 5),
        (41, staged_df.count() - 5),
    ]


def test_first_load_into_empty_fact_table_gets_batch_id_one(store, staging):
    fact = star.get_or_create_fact_table(store)
    star.append_staged(TieredFact(fact, store), staging.accepted.read())
    assert set(to_sorted_tuples(fact.read(), "batch_id")) == {(1,)}


def test_days_of_supply_thresholds_are_exact():
    cases = [
        ("0.29", ["0.1"], True, "HIGH"),
        ("0.30", ["0.1"], True, "MEDIUM"),
        ("0.70", ["0.1"], False, "LOW"),
        (2, [1, 1, 0], True, "MEDIUM"),
        (-1, [1], True, "HIGH"),
        (None, [1], False, "LOW"),
        (1, [0], False, "UNKNOWN"),
        (-9, [-1], False, "UNKNOWN"),
        (1, [None], False, "UNKNOWN"),
    ]
    rows = [
        (DAY, 1, product_id, "zone", None if zone else stock, 1, rate)
        for product_id, (stock, rates, *_) in enumerate(cases)
        for zone, rate in enumerate(rates)
    ]
    snapshot_df = gold.build_snapshot_from_positions(
        make_df(schemas.STOCK_POSITIONS, rows)
    )
    expected = [(product_id, *case[2:]) for product_id, case in enumerate(cases)]
    assert (
        to_sorted_tuples(snapshot_df, "product_id", "reorder_flag", "stockout_risk")
        == expected
    )


def test_rebuilding_a_date_without_rows_drops_only_its_partition(store, awkward):
    layer = gold.GoldLayer(store)
    layer.rebuild_reported(awkward.positions, DateFilter())
    other_partitions = get_other_day_partitions(layer.reported)
    assert other_partitions < set(layer.reported.current().folders)
    layer.rebuild_reported(
        awkward.positions.filter(F.col("snapshot_date") != DAY), DateFilter.only(DAY)
    )
    assert set(layer.reported.current().folders) == other_partitions


@pytest.mark.parametrize("from_balance", [False, True])
def test_incremental_snapshot_rebuild_matches_full_rebuild_and_preserves_older_partitions(
    store, awkward, awkward_dir, from_balance
):
    layer = gold.GoldLayer(store)
    first_day = date(2023, 1, 7)
    is_before_first_day = F.col("transaction_timestamp") < timestamp_literal(first_day)
    layer.rebuild_derived(
        awkward.fact.filter(is_before_first_day | (F.col("quantity") > 1)), None
    )
    older_partitions = {
        folder
        for folder in layer.derived.current().folders
        if folder[-10:] < "2023-01-01"
    }
    recent_df = awkward.fact.filter(
        F.col("transaction_timestamp") >= timestamp_literal(date(2023, 1, 1))
    )
    input_df = recent_df if from_balance else awkward.fact
    layer.rebuild_derived(input_df, first_day, earlier_days_hold=from_balance)
    assert_matches_sql(layer.read_derived(), sql.SNAPSHOT_FROM_MOVEMENTS, awkward_dir)
    assert set() < older_partitions < set(layer.derived.current().folders)


def test_date_dimension_supports_april_fiscal_year_and_holidays():
    fact_df = make_df("transaction_timestamp timestamp", [("2024-12-31 23:59:59",)])
    dates_df = build_date_dimension(
        fact_df, fiscal_start_month=4, holidays=[date(2024, 4, 1)]
    )
    year_boundary_df = dates_df.filter(
        "date_value between '2024-03-31' and '2024-04-01'"
    )
    columns = (
        "fiscal_year",
        "fiscal_quarter",
        "fiscal_period",
        "fiscal_week",
        "is_holiday",
    )
    assert to_sorted_tuples(year_boundary_df, *columns) == [
        (2024, 4, 12, 53, False),
        (2025, 1, 1, 1, True),
    ]
    assert dates_df.count() == 366
    assert build_date_dimension(fact_df.limit(0)).isEmpty()


def test_pipeline_resumes_after_crash_at_any_step_and_rerun_is_noop(
    store, awkward, awkward_dir
):
    replay = Replay(awkward.table("landing_files"), store.path("inbox"))
    pipeline = MedallionPipeline(store, awkward.warehouses, history=awkward.raw)

    def run_pipeline():
        return pipeline.run(LandingTable(replay.stream()))

    batches = replay.deliver(2)
    next(batches)
    run_pipeline()
    next(batches)
    assert run_with_injected_crashes(run_pipeline) == 8
    with patch.object(Table, "publish", side_effect=AssertionError("nothing is new")):
        assert_matches_sql(run_pipeline(), SNAPSHOT_FROM_LANDED_FILES, awkward_dir)

    assert not pipeline.verdict().passed
    column_tests_df = pipeline.test_results.read().filter("column_name is not null")
    assert (
        to_sorted_tuples(column_tests_df.groupBy("ingestion_date").count(), "count")
        == [(7,)] * 5
    )


def test_redated_transaction_triggers_rebuild_from_original_date(
    spark, store, awkward, tmp_path
):
    pipeline = MedallionPipeline(store, awkward.warehouses)
    (tmp_path / "wms").mkdir()

    def land_file_and_run(arrival_date, days_by_id):
        receipt = {"warehouse_id": 1, "product_id": 1, "quantity": 1}
        receipts = [
            receipt
            | {
                "transaction_id": transaction_id,
                "timestamp_string": f"2025-06-{day} 08:00:00",
            }
            for transaction_id, day in days_by_id.items()
        ]
        file = tmp_path / "wms" / f"{arrival_date}.json"
        file.write_text("\n".join(map(json.dumps, receipts)))
        os.utime(file, (0, utc(arrival_date).timestamp()))
        return pipeline.run(LandingFolder(spark, str(tmp_path)))

    land_file_and_run("2025-07-01", {1: 10, 2: 12, 3: 14})
    with patch.object(
        gold, "snapshot_from_movements", wraps=gold.snapshot_from_movements
    ) as build_spy:
        snapshot_df = land_file_and_run("2025-07-02", {2: 20})
    assert build_spy.call_args.args[1] == date(2025, 6, 12)
    stock = to_sorted_tuples(snapshot_df, "snapshot_date", "total_quantity")
    assert [(day.day, units) for day, units in stock] == [(10, 1), (14, 2), (20, 3)]
