"""Silver layer: typed and standardized transactions. Invalid rows are flagged, never dropped.

Only duplicates are removed, keeping the latest ingested row for each transaction id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.text import (
    parse_amount,
    parse_business_time,
    parse_id,
    standard_text,
)
from stocktide.functions.times import DateFilter
from stocktide.operators.folds import latest_per_key
from stocktide.operators.joins import join_dimension
from stocktide.operators.keyed import AggregateTable
from stocktide.operators.merge import replace_days
from stocktide.storage.store import Store
from stocktide.storage.table import Progress

DEFAULT_CURRENCY = "USD"

# A transaction is unusable if any of these columns is null.
CRITICAL_COLUMNS = (
    "transaction_id",
    "transaction_timestamp",
    "warehouse_id",
    "product_id",
    "quantity",
)

QUALITY_FLAGS = (
    "is_negative_qty",
    "is_missing_warehouse_id",
    "is_missing_product_id",
    "is_missing_sku",
    "has_null_in_critical_cols",
    "is_invalid_warehouse_id",
)

SILVER_SCHEMA = f"""
    transaction_id bigint, transaction_timestamp timestamp, warehouse_id bigint, product_id bigint,
    sku string, transaction_type string, quantity decimal(18,2), unit_price decimal(18,2),
    currency string, ingestion_timestamp timestamp, ingestion_date date, source_system string,
    source_file string, batch_id string, {", ".join(f"{flag} boolean not null" for flag in QUALITY_FLAGS)}
"""

_TRANSACTION_KEY = ("transaction_id",)


def clean_daily_transactions(raw_df: DataFrame, warehouses_df: DataFrame) -> DataFrame:
    """Cleaned transactions, one per ingestion day and transaction id."""
    return _clean(raw_df, warehouses_df, (*_TRANSACTION_KEY, "ingestion_date"))


def clean_across_days(raw_df: DataFrame, warehouses_df: DataFrame) -> DataFrame:
    """Cleaned transactions, one per id: what merging every day's load would leave."""
    return _clean(raw_df, warehouses_df, _TRANSACTION_KEY)


def filter_valid_transactions(cleaned_df: DataFrame) -> DataFrame:
    """Return the transactions with a known warehouse and no nulls in critical columns."""
    return cleaned_df.filter(
        "not (has_null_in_critical_cols or is_invalid_warehouse_id)"
    )


def ingestion_days(rows: DataFrame) -> list[date]:
    """Return the distinct ingestion dates in ascending order."""
    return sorted(day for (day,) in rows.select("ingestion_date").distinct().collect())


class SilverLayer:
    """Silver tables: ``daily`` is partitioned by ingestion date; ``merged`` has one row per id."""

    def __init__(self, store: Store) -> None:
        self.daily = store.table(
            "silver/daily_transactions", SILVER_SCHEMA, ["ingestion_date"]
        )
        self.merged = AggregateTable(
            store.table("silver/transactions", SILVER_SCHEMA),
            _TRANSACTION_KEY,
            _get_latest_ingested,
        )

    def clean_days(
        self, raw_df: DataFrame, warehouses_df: DataFrame, days: DateFilter
    ) -> DataFrame:
        """Read, clean and overwrite only the partitions for ``days``, and return their rows."""
        in_date_range = days.include("ingestion_date")
        replace_days(
            self.daily,
            days,
            clean_daily_transactions(raw_df.filter(in_date_range), warehouses_df),
            *_TRANSACTION_KEY,
        )
        return self.daily.read().filter(in_date_range)

    def merge_load(
        self, cleaned_df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Upsert a load by transaction id. Loads are idempotent and order-independent."""
        self.merged.merge(cleaned_df, progress)

    def clean_and_merge(self, raw_df: DataFrame, warehouses_df: DataFrame) -> None:
        """Clean raw rows and upsert them like ``merge_load``, bypassing the daily table."""
        self.merged.merge_folded(clean_across_days(raw_df, warehouses_df))


def _clean(
    raw_df: DataFrame, warehouses_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    typed_df = _cast_and_flag(raw_df)
    # Deduplicate first so that the warehouse join sees fewer rows and no skewed transaction id.
    deduped_df = _get_latest_ingested(typed_df, keys)
    lookup_df = warehouses_df.select(
        "warehouse_id", F.lit(True).alias("_known")
    ).distinct()
    joined_df = join_dimension(
        deduped_df, lookup_df, "warehouse_id", "left", skewed_like=typed_df
    )
    is_invalid_warehouse = F.col("_known").isNull().alias("is_invalid_warehouse_id")
    return joined_df.select(*deduped_df.columns, is_invalid_warehouse)


def _get_latest_ingested(
    rows: DataFrame, keys: Sequence[str] = _TRANSACTION_KEY
) -> DataFrame:
    return latest_per_key(rows, keys, ["ingestion_timestamp"])


def _cast_and_flag(raw_df: DataFrame) -> DataFrame:
    """Cast the raw columns and add data quality flags.

    The ``is_missing_*`` flags mark values absent from the source. Malformed values become null
    without being flagged as missing.
    """
    typed_cols = {
        "transaction_id": parse_id(raw_df.transaction_id),
        "transaction_timestamp": parse_business_time(raw_df.timestamp_string),
        "warehouse_id": parse_id(raw_df.warehouse_id),
        "product_id": parse_id(raw_df.product_id),
        "sku": standard_text(raw_df.sku),
        "transaction_type": standard_text(raw_df.transaction_type),
        "quantity": parse_amount(raw_df.quantity),
        "unit_price": parse_amount(raw_df.unit_price),
        "currency": F.coalesce(raw_df.currency, F.lit(DEFAULT_CURRENCY)),
    }
    missing_flags = {
        "is_missing_warehouse_id": raw_df.warehouse_id.isNull(),
        "is_missing_product_id": raw_df.product_id.isNull(),
        "is_missing_sku": F.coalesce(raw_df.sku, F.lit("")) == "",
    }
    invalid_flags = {
        "is_negative_qty": (F.col("quantity") < 0).eqNullSafe(True),
        "has_null_in_critical_cols": F.greatest(*map(F.isnull, CRITICAL_COLUMNS)),
    }
    lineage_cols = (
        "ingestion_timestamp",
        "ingestion_date",
        "source_system",
        "source_file",
        "batch_id",
    )
    flag_cols = [
        flag for flag in QUALITY_FLAGS if flag in missing_flags or flag in invalid_flags
    ]
    return (
        raw_df.withColumns(typed_cols | missing_flags)
        .withColumns(invalid_flags)
        .select(*typed_cols, *lineage_cols, *flag_cols)
    )
