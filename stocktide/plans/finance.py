"""The pipeline from landing zone files to the finance reporting tables."""

from __future__ import annotations

from datetime import date

from stocktide.layers.star import Staging, append_staged
from stocktide.operators.joins import anti_join
from stocktide.plans.medallion import MedallionPipeline
from stocktide.reports.refresh import IncrementalSummary, plan_refresh_batches
from stocktide.sources.landing import LandingZone
from stocktide.warehouse import Warehouse

_MERGED_VERSION_KEY = "merged version"


class FinancePipeline:
    """Runs ingestion, cleaning, the fact load, the summary refresh and archiving in order.

    Each stage reads the previous stage's stored output and records its own progress, so runs are
    incremental and an interrupted run is resumed by the next one.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        store = warehouse.store
        sites = warehouse.warehouses
        self._products = warehouse.products
        self.layers = MedallionPipeline(
            store, sites, history=warehouse.table("inventory_raw")
        )
        self.staging = Staging(store)
        self.fact = warehouse.stored_fact()
        self.summary = IncrementalSummary(store, sites, self._products)

    def run(self, landing: LandingZone, archive_before: date) -> None:
        """Bring all tables up to date with the files in the landing zone."""
        self.layers.ingest_and_clean(landing)
        self._load_fact()
        transactions = self.fact.read()
        for last_batch in plan_refresh_batches(self.summary.table, transactions):
            self.summary.refresh(transactions, last_batch)
        self.fact.archive_before(archive_before)

    def _load_fact(self) -> None:
        """Stage and load changed transactions, and retry previously rejected ones."""
        merged = self.layers.cleaned.merged
        rejected = self.staging.rejected
        current = merged.log.current()
        last_loaded = rejected.current().progress.get(_MERGED_VERSION_KEY, 0)
        if current.number == last_loaded:
            return
        pending = merged.read(current)
        if last_loaded:
            changed_keys = merged.merged_between(
                merged.log.version(last_loaded), current
            )
            retries = anti_join(rejected.read(), changed_keys, merged.keys).drop(
                "reject_reason"
            )
            pending = merged.matching(changed_keys, version=current).unionByName(
                retries
            )
        self.staging.fill(
            pending,
            self._products,
            {_MERGED_VERSION_KEY: current.number},
            lambda df: append_staged(self.fact, df),
        )
