"""Batch medallion pipeline from landing files to the daily snapshot."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import DateFilter, utc_date
from stocktide.layers.bronze import BronzeLayer
from stocktide.layers.gold import GoldLayer
from stocktide.layers.silver import (
    SilverLayer,
    filter_valid_transactions,
    ingestion_days,
)
from stocktide.operators.merge import replace_where
from stocktide.quality.cleaned import check_columns, check_thresholds
from stocktide.quality.verdict import CheckResult
from stocktide.sources.landing import LandingZone
from stocktide.storage.store import Store
from stocktide.storage.table import Version

log = logging.getLogger(__name__)

_TEST_RESULTS_SCHEMA = """
    ingestion_date date, test_name string, column_name string, failures bigint,
    metric_value double, passed boolean not null
"""
_MERGED_VERSION_KEY = "merged version"


class MedallionPipeline:
    """Runs ingestion, cleaning, quality tests, merge and snapshot refresh in order.

    The merged table checkpoints its position in bronze, and the snapshot checkpoints the merged
    table version. Each run processes the data past those checkpoints. Every step is idempotent, so
    an interrupted run is completed by the next one, and a run with no new data writes nothing.

    ``history`` is raw data that predates this store. It is read in place.
    """

    def __init__(
        self, store: Store, warehouses_df: DataFrame, history: DataFrame | None = None
    ):
        self.raw = BronzeLayer(store)
        self.cleaned = SilverLayer(store)
        self.test_results = store.table("silver/test_results", _TEST_RESULTS_SCHEMA)
        # Stored separately from the snapshot derived from the fact table.
        self.business = GoldLayer(store.section("from_cleaned"))
        self._warehouses = warehouses_df
        self._history = history

    def run(self, landing: LandingZone) -> DataFrame:
        """Process new landing files through all layers and return the snapshot."""
        self.ingest_and_clean(landing)
        self._refresh_snapshot()
        return self.business.read_derived()

    def ingest_and_clean(self, landing: LandingZone) -> None:
        """Update bronze and silver, and run quality tests on the affected ingestion dates."""
        self.raw.ingest_new(landing, ingested_at=F.col("arrived_at"))
        position = self.raw.position()
        merged_version = self.cleaned.merged.log.current()
        if merged_version.covers(position):
            return
        new_df = self.raw.added_between(merged_version.progress, position)
        has_checkpoint = position.keys() <= merged_version.progress.keys()
        date_filter = DateFilter.only(
            *ingestion_days(new_df if has_checkpoint else self._with_history(new_df))
        )
        cleaned_df = self.cleaned.clean_days(
            self._with_history(self.raw.read()), self._warehouses, date_filter
        )
        self._record_tests(cleaned_df, date_filter)
        self.cleaned.merge_load(cleaned_df, position)

    def verdict(self) -> CheckResult:
        """Return all stored quality test results."""
        return CheckResult("cleaned layer tests", self.test_results.read(), "passed")

    def _with_history(self, raw_df: DataFrame) -> DataFrame:
        if self._history is None:
            return raw_df
        return self._history.unionByName(raw_df.select(*self._history.columns))

    def _record_tests(self, cleaned_df: DataFrame, date_filter: DateFilter) -> None:
        """Run the quality tests and store their results.

        Failures don't stop the run: invalid rows are flagged and excluded from the snapshot.
        """
        breaches_df = check_thresholds(cleaned_df).report.withColumn(
            "passed", F.lit(False)
        )
        column_results_df = check_columns(cleaned_df, self._warehouses).report
        date_predicate = date_filter.include("ingestion_date")
        results_df = column_results_df.unionByName(
            breaches_df, allowMissingColumns=True
        )
        replace_where(self.test_results, date_predicate, results_df)
        if failure_count := self.verdict().failures.filter(date_predicate).count():
            log.warning(
                "%d quality tests failed; see %s", failure_count, self.test_results.root
            )

    def _refresh_snapshot(self) -> None:
        merged_version = self.cleaned.merged.log.current()
        last_processed_version = self.business.derived.current().progress.get(
            _MERGED_VERSION_KEY
        )
        if last_processed_version == merged_version.number:
            return
        transactions_df = filter_valid_transactions(
            self.cleaned.merged.read(merged_version)
        )
        self.business.rebuild_derived(
            transactions_df.withColumnRenamed("unit_price", "unit_cost"),
            (
                None
                if last_processed_version is None
                else self._first_changed_day(last_processed_version, merged_version)
            ),
            {_MERGED_VERSION_KEY: merged_version.number},
            earlier_days_hold=True,
        )

    def _first_changed_day(
        self, last_processed_version: int, merged_version: Version
    ) -> date:
        """Return the earliest date with valid transactions added or removed since the last snapshot."""
        table = self.cleaned.merged
        changed_df = filter_valid_transactions(
            table.changed_rows(
                table.log.version(last_processed_version), merged_version
            )
        )
        return (
            changed_df.agg(utc_date(F.min("transaction_timestamp"))).first()[0]
            or date.max
        )
