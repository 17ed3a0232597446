from datetime import date, datetime, timezone
from pathlib import Path
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stocktide.functions.times import timestamp_literal
from stocktide.layers import jobs, sql
from stocktide.layers.bronze import BronzeLayer
from stocktide.quality.raw import detect_schema_drift
from stocktide.schemas import BUSINESS_COLUMNS, LANDING_FILES
from stocktide.sources.landing import SOURCE_SYSTEMS, LandingFolder, LandingTable
from tests.build import make_df
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_tuples
from tests.crashes import run_with_injected_crashes
from tests.replay import Replay
from tests.settings import changed_settings

INGESTION_METADATA_COLUMNS = ("batch_id", "ingestion_timestamp", "ingestion_date")


@pytest.fixture
def landing(awkward):
    return LandingTable(awkward.table("landing_files"))


@pytest.fixture
def landing_dir(awkward_dir, tmp_path):
    """Write each file in the edge-case landing table to disk and return the root directory."""
    root = tmp_path / "landing"
    files = pq.read_table(Path(awkward_dir) / "landing_files.parquet")
    erp_schema = pa.schema(files.schema.field("file_rows").type.value_type)
    for file in files.to_pylist():
        path = root / file["source_system"] / quote(file["file_name"], safe=" ")
        path.parent.mkdir(parents=True, exist_ok=True)
        if file["source_system"] == "erp":
            rows = [row or {} for row in file["file_rows"] or []]
            pq.write_table(pa.Table.from_pylist(rows, erp_schema), path)
        else:
            path.write_bytes((file["file_text"] or "").encode())
    return root


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("system", SOURCE_SYSTEMS)
def test_records_are_stored_unchanged_with_shared_ingestion_metadata(
    spark, request, data, system
):
    data_dir = request.getfixturevalue(data)
    start_time = datetime.now(timezone.utc)
    bronze_df = getattr(jobs, f"bronze_ingest_{system}")(spark, data_dir)
    records_df = bronze_df.drop(*INGESTION_METADATA_COLUMNS)
    source_sql = f"FROM ({sql.LANDED_RECORDS}) WHERE source_system = '{system}'"
    assert_matches_sql(
        records_df, f"SELECT {', '.join(records_df.columns)} {source_sql}", data_dir
    )

    (metadata,) = (
        bronze_df.select(*INGESTION_METADATA_COLUMNS).distinct().toArrow().to_pylist()
    )
    assert UUID(metadata["batch_id"])
    assert start_time <= metadata["ingestion_timestamp"] <= datetime.now(timezone.utc)
    assert (
        metadata["ingestion_date"]
        == metadata["ingestion_timestamp"].astimezone(timezone.utc).date()
    )


@pytest.mark.parametrize("system", SOURCE_SYSTEMS)
def test_landing_folder_and_table_return_the_same_records(
    spark, landing, landing_dir, system
):
    folder = LandingFolder(spark, str(landing_dir))
    columns = [*BUSINESS_COLUMNS, "corrupt_record"]
    assert_same_rows(
        *(source.records(system).select(columns) for source in (folder, landing))
    )
    if system != "erp":
        drift_dfs = [
            detect_schema_drift(source, system).drop("file_name")
            for source in (folder, landing)
        ]
        assert_same_rows(*drift_dfs)


def test_large_csv_file_is_split_and_keeps_its_header(spark, tmp_path):
    (tmp_path / "ecommerce").mkdir()
    lines = ["", "sku,transaction_id", *(f"s{n},{n}" for n in range(2000))]
    (tmp_path / "ecommerce" / "large.csv").write_text("\n".join(lines))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = LandingFolder(spark, str(tmp_path)).records("ecommerce")
        assert df.rdd.getNumPartitions() > 1
        assert df.count() == df.filter("sku = 's' || transaction_id").count() == 2000


@pytest.mark.parametrize(
    ("system", "line"), [("wms", '{"sku": "sku"}'), ("ecommerce", "sku")]
)
def test_large_file_in_landing_table_is_parsed_by_multiple_tasks(
    as_on_a_cluster, system, line
):
    file = ("large", system, "2025-07-01", f"{line}\n" * 20_000, None)
    df = LandingTable(make_df(LANDING_FILES, [file])).records(system)
    partition_skus = to_sorted_tuples(
        df.groupBy(F.spark_partition_id(), "sku").count(), "sku"
    )
    assert partition_skus == [("sku",)] * 4


def test_later_load_adds_date_partition_and_preserves_existing_one(
    store, awkward, landing
):
    bronze = BronzeLayer(store)
    bronze.ingest(landing, "erp", timestamp_literal(date(2025, 7, 1)))
    old_paths = set(bronze.tables["erp"].current().folders)
    renamed_df = awkward.table("landing_files").withColumn(
        "file_name", F.upper("file_name")
    )
    bronze.ingest(LandingTable(renamed_df), "erp", timestamp_literal(date(2025, 8, 2)))
    all_paths = set(bronze.tables["erp"].current().folders)
    assert old_paths < all_paths
    assert all(
        "/erp/" in path and path.endswith("/year=2025/month=8/day=2")
        for path in all_paths - old_paths
    )
    assert (
        to_sorted_tuples(
            bronze.read().groupBy("ingestion_date", "batch_id").count(), "count"
        )
        == [(40,)] * 2
    )


def test_ingestion_errors_propagate_and_nothing_is_written(
    spark, store, landing, tmp_path
):
    bronze = BronzeLayer(store)
    with pytest.raises(ValueError, match="unknown source system 'WMS'"):
        bronze.ingest(landing, "WMS")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        bronze.ingest(LandingFolder(spark, str(tmp_path / "nowhere")), "wms")
    assert bronze.read().isEmpty()


def test_each_file_in_a_folder_is_ingested_exactly_once(
    spark, store, landing, landing_dir
):
    def run_ingestion():
        BronzeLayer(store).ingest_new(LandingFolder(spark, str(landing_dir)))

    assert run_with_injected_crashes(run_ingestion) == 4
    (landing_dir / "wms" / "late [1]{a}*.json").write_text('{"sku": "late"}\n')
    run_ingestion()
    run_ingestion()
    expected_count = (
        sum(landing.records(system).count() for system in SOURCE_SYSTEMS) + 1
    )
    audit = to_sorted_tuples(
        BronzeLayer(store).file_audit(), "stored_records", "batches"
    )
    assert (
        BronzeLayer(store).read().count()
        == sum(num_records for num_records, _ in audit)
        == expected_count
    )
    assert all(num_batches == min(num_records, 1) for num_records, num_batches in audit)


def test_small_files_are_combined_into_few_tasks(spark, store, tmp_path):
    num_files = 100 * spark.sparkContext.defaultParallelism
    (tmp_path / "wms").mkdir()
    for i in range(num_files):
        (tmp_path / "wms" / f"{i}.json").write_text(f'{{"transaction_id": {i}}}')

    def count_launched_tasks():
        probe_rdd = spark.sparkContext.parallelize([0], 1)
        return probe_rdd.map(lambda _: TaskContext.get().taskAttemptId()).first()

    bronze = BronzeLayer(store)
    tasks_before = count_launched_tasks()
    bronze.ingest_new(LandingFolder(spark, str(tmp_path)))
    assert count_launched_tasks() - tasks_before < num_files / 4
    assert bronze.read().count() == num_files


def test_redelivered_file_is_not_reingested(store, awkward, awkward_dir):
    replay = Replay(awkward.table("landing_files"), store.path("inbox"))
    bronze = BronzeLayer(store)
    for num_batches in (1, 2):
        for _ in replay.deliver(num_batches):
            bronze.ingest_new(LandingTable(replay.stream()))
    assert_matches_sql(bronze.file_audit(), sql.RECORDS_PER_FILE, awkward_dir)


def test_file_delivered_twice_in_one_run_is_ingested_once(store, awkward, awkward_dir):
    replay = Replay(awkward.table("landing_files"), store.path("inbox"))
    for _ in range(2):
        list(replay.deliver(1))
    bronze = BronzeLayer(store)
    bronze.ingest_new(LandingTable(replay.stream()))
    assert_matches_sql(bronze.file_audit(), sql.RECORDS_PER_FILE, awkward_dir)


def test_jobs_skip_files_ingested_by_other_jobs(spark, store, awkward_dir):
    for job in (
        jobs.bronze_ingest_wms,
        jobs.bronze_ingest_resume,
        jobs.bronze_ingest_erp,
    ):
        job(spark, awkward_dir, store=store.root)
    assert_matches_sql(
        BronzeLayer(store).file_audit(), sql.RECORDS_PER_FILE, awkward_dir
    )
    assert [folder.name for folder in Path(store.root).iterdir()] == ["bronze"]
