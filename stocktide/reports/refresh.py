"""Monthly summaries refreshed incrementally, without rescanning the fact table's history.

The fact table's ``batch_id`` increases with load time. Each summary commits its last applied batch
ID (the high-water mark) atomically with the new totals, so a refresh is applied exactly once even
if it is interrupted or retried.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.inventory import WAREHOUSE_PRODUCT_KEY
from stocktide.operators.folds import sum_per_key
from stocktide.operators.joins import join_dimension
from stocktide.operators.merge import merge_partitions, build_range_filter
from stocktide.reports.monthly import (
    MEASURES,
    SUMMARY_SCHEMA,
    SUMMARY_KEYS,
    add_up,
    compute_category_totals,
    compute_contributions,
)
from stocktide.storage.store import Store
from stocktide.storage.table import Table

_FACT_BATCH_KEY = "fact batch"

# Among rows with the same transaction ID, the latest version sorts last by these columns.
_VERSION_ORDER = (
    "batch_id",
    "transaction_timestamp",
    "quantity",
    "unit_cost",
    *WAREHOUSE_PRODUCT_KEY,
)


def get_summary_tables(store: Store) -> tuple[Table, Table]:
    """Return the full-rebuild summary table and the month-partitioned incremental one."""
    schema = f"{SUMMARY_SCHEMA}, last_batch_id bigint"
    full_table = store.table("gold/monthly_category_summary", schema)
    return full_table, store.table("gold/incremental_summary", schema, ["month"])


def read_latest_summary(store: Store) -> DataFrame:
    """Read whichever of the two summary tables includes the later fact batch."""
    full_table, incremental_table = get_summary_tables(store)
    last_applied_batch = incremental_table.current().progress.get(_FACT_BATCH_KEY)
    totals = full_table.read()
    if (
        last_applied_batch is not None
        and totals.filter(totals.last_batch_id >= last_applied_batch).isEmpty()
    ):
        totals = incremental_table.read()
    return totals.drop("last_batch_id")


class IncrementalSummary:
    """Totals per month, warehouse and category, without deduplicating fact rows."""

    def __init__(
        self, store: Store, warehouses: DataFrame, products: DataFrame
    ) -> None:
        _, self.table = get_summary_tables(store)
        self._dimensions = (warehouses, products)

    def refresh(self, fact: DataFrame, through_batch: int) -> None:
        """Merge pending batches up to ``through_batch``, rewriting only the affected months."""
        pending_df = fact.filter(_is_pending(self.table, through_batch))
        totals = compute_category_totals(pending_df, *self._dimensions)
        merge_totals = partial(add_up, keys=SUMMARY_KEYS)
        merge_partitions(
            self.table, totals, merge_totals, {_FACT_BATCH_KEY: through_batch}
        )


class RestatedSummary:
    """Totals per month, warehouse and category, using only each transaction's latest version.

    ``postings`` stores each version with the category it was booked under, or null if it was
    excluded from the totals. A correction reverses exactly that posting, even if the dimensions
    have since changed.
    """

    def __init__(
        self, store: Store, warehouses: DataFrame, products: DataFrame
    ) -> None:
        self.table = store.table("gold/restated_summary", SUMMARY_SCHEMA, ["month"])
        self.postings = store.table(
            "gold/restated_summary_postings",
            """transaction_id bigint, batch_id bigint, transaction_timestamp timestamp,
            quantity decimal(18,2), unit_cost decimal(18,4), warehouse_id bigint,
            product_id bigint, product_category string""",
        )
        self._sites = warehouses.select("warehouse_id", F.lit(True).alias("_placed"))
        self._categories = products.select("product_id", "product_category")

    def refresh(self, fact: DataFrame, through_batch: int) -> None:
        """Apply pending batches up to ``through_batch``, rewriting only the affected months."""
        progress = {_FACT_BATCH_KEY: through_batch}
        unposted_df = fact.filter(_is_pending(self.postings, through_batch))
        self.postings.append(self._categorized(unposted_df), progress)

        postings = self.postings.read()
        is_applied = ~_is_after_applied(self.table)
        versions = postings.filter(_is_pending(self.table, through_batch))
        if self.table.exists():
            prior_versions = postings.filter(
                is_applied & build_range_filter(versions, "transaction_id")
            )
            pending_ids = versions.select("transaction_id").distinct()
            versions = versions.unionByName(
                join_dimension(
                    prior_versions, pending_ids, "transaction_id", "left_semi"
                )
            )
        deltas = _drop_zero_totals(_compute_deltas(versions, is_applied))
        merge_partitions(self.table, deltas, _drop_zero_totals, progress)

    def _categorized(self, fact: DataFrame) -> DataFrame:
        enriched_df = join_dimension(fact, self._categories, "product_id", "left")
        enriched_df = join_dimension(
            enriched_df, self._sites, "warehouse_id", "left", skewed_like=fact
        )
        return enriched_df.withColumn(
            "product_category", F.expr("if(_placed, product_category, null)")
        )


def plan_refresh_batches(
    summary: Table, fact: DataFrame, num_refreshes: int = 1
) -> list[int]:
    """Return cutoff batch IDs that split the backlog into roughly equal numbers of batches."""
    pending_batches = (
        fact.filter(_is_after_applied(summary)).select("batch_id").distinct()
    )
    quantiles = [step / num_refreshes for step in range(1, num_refreshes + 1)]
    cutoffs, last_batch = pending_batches.agg(
        F.percentile_approx("batch_id", quantiles), F.max("batch_id")
    ).first()
    return (
        []
        if last_batch is None
        else sorted({min(cutoff, last_batch) for cutoff in cutoffs} | {last_batch})
    )


def _is_after_applied(table: Table) -> Column:
    last_applied_batch = table.current().progress.get(_FACT_BATCH_KEY)
    return (
        F.lit(True)
        if last_applied_batch is None
        else F.col("batch_id") > last_applied_batch
    )


def _is_pending(table: Table, through_batch: int) -> Column:
    return _is_after_applied(table) & (F.col("batch_id") <= through_batch)


def _compute_deltas(versions: DataFrame, is_applied: Column) -> DataFrame:
    """Return deltas that add each transaction's latest version and reverse its last applied one."""
    version = F.struct(*_VERSION_ORDER, "product_category")
    signed_versions = (
        versions.groupBy("transaction_id")
        .agg(
            F.max(version).alias("valid"),
            F.max(F.when(is_applied, version)).alias("replaced"),
        )
        .selectExpr("stack(2, 1, valid, -1, replaced) as (sign, version)")
        .select("sign", "version.*")
        .filter("product_category is not null")
    )
    signed_measures = (f"if(sign = 1, {name}, -{name}) as {name}" for name in MEASURES)
    return compute_contributions(
        signed_versions, "sign", "product_category"
    ).selectExpr(*SUMMARY_KEYS, *signed_measures)


def _drop_zero_totals(totals: DataFrame) -> DataFrame:
    """Sum by summary key and drop all-zero groups (no-op changes or fully reversed totals)."""
    return sum_per_key(totals, SUMMARY_KEYS).filter(
        " or ".join(f"{m} != 0" for m in MEASURES)
    )
