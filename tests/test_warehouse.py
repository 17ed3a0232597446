"""Test that jobs sharing a store read each other's output and register their tables for SQL."""

import json
from datetime import date
from unittest.mock import patch

import pytest

from stocktide.layers import jobs as layers
from stocktide.layers.star import Staging
from stocktide.maintenance.jobs import hot_cold_archive
from stocktide.plans import jobs as plans
from stocktide.quality.verdict import QualityError
from stocktide.reports import jobs as reports
from stocktide.storage.table import Table
from stocktide.warehouse import Warehouse
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.crashes import run_with_injected_crashes

FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a landing file of (id, day, quantity) receipts priced at 2."""
    (tmp_path / "landing" / "wms").mkdir(parents=True)
    common_fields = {
        "warehouse_id": 1,
        "product_id": 1,
        "sku": "a",
        "transaction_type": "receipt",
    }

    def write_landing_file(file_name, *receipts):
        records = [
            {
                "transaction_id": transaction_id,
                "timestamp_string": f"{day} 08:00:00",
                "quantity": quantity,
            }
            for transaction_id, day, quantity in receipts
        ]
        lines = (
            json.dumps(record | common_fields | {"unit_price": 2}) for record in records
        )
        (tmp_path / "landing" / "wms" / file_name).write_text("\n".join(lines))
        return str(tmp_path / "landing")

    return write_landing_file


def test_ingested_row_propagates_to_trend_and_survives_archival(
    spark, store, awkward_dir, land
):
    def run_job(job, **options):
        return job(spark, awkward_dir, store=store.root, **options)

    assert run_job(reports.yoy_trend).filter(f"month = '{FEBRUARY}'").isEmpty()
    run_job(
        layers.bronze_ingest_wms, landing_dir=land("a.json", (9001, "2025-02-05", 7))
    )
    run_job(layers.silver_merge, loads=1)
    run_job(layers.fact_staging_append, runs=1)
    run_job(reports.summary_incremental_refresh, refreshes=1)
    trend_df = run_job(reports.yoy_trend)
    february_df = trend_df.filter(trend_df.month == FEBRUARY)
    assert to_sorted_tuples(february_df, "total_quantity", "total_value") == [(7, 14)]

    run_job(hot_cold_archive)
    run_job(reports.monthly_category_summary)
    assert_same_rows(run_job(reports.yoy_trend), trend_df)
    new_session = spark.newSession()
    Warehouse(new_session, awkward_dir, store.root).name_tables()
    for name in (
        "bronze_transactions",
        "silver_transactions",
        "star_staging",
        "star_fact",
    ):
        matched_df = new_session.sql(
            f"SELECT * FROM {name} WHERE string(transaction_id) = '9001'"
        )
        assert matched_df.count() == 1


def test_pipeline_resumes_without_loading_duplicate_ids(
    spark, store, awkward_dir, land
):
    def run_pipeline():
        return plans.finance_close(
            spark, awkward_dir, store=store.root, landing_dir=landing_dir
        )

    landing_dir = land("a.json", (9001, "2025-02-05", 7), (9002, "2020-01-01", 1))
    run_pipeline()
    # Both IDs are redelivered with different values; 9002 has already been archived.
    land(
        "b.json",
        (9001, "2025-02-05", 70),
        (9002, "2025-02-05", 10),
        (9003, "2025-02-06", 1),
    )
    assert run_with_injected_crashes(run_pipeline) == 9
    with patch.object(Table, "publish", side_effect=AssertionError("nothing is new")):
        report_df = run_pipeline()
    february_df = report_df.filter(report_df.month == FEBRUARY)
    assert to_sorted_tuples(february_df, "transaction_count", "total_quantity") == [
        (2, 8)
    ]


def test_registered_table_reflects_overwrite_and_audit_detects_missing_rows(
    spark, store, awkward_dir
):
    plans.layer_load_audit(spark, awkward_dir, store=store.root, runs=1, gate=True)
    rejects_table = Staging(store).rejected
    initial_count = spark.table("star_rejects").count()
    rejects_table.overwrite(rejects_table.read().limit(initial_count - 1))
    assert spark.table("star_rejects").count() == initial_count - 1
    with pytest.raises(QualityError, match="load audit"):
        plans.layer_load_audit(spark, awkward_dir, store=store.root, runs=0, gate=True)
