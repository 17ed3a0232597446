"""Monthly fact table aggregates. Reports read these small tables instead of the transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import quote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.inventory import WAREHOUSE_PRODUCT_KEY, value_at_cost
from stocktide.functions.times import timestamp_literal, utc_month
from stocktide.operators.joins import fits_broadcast, join_dimension
from stocktide.storage.store import Store
from stocktide.storage.table import Table

# Default scope of the monthly report.
REPORT_REGION = "North America"
REPORT_SINCE = date(2023, 1, 1)

SUMMARY_KEYS = ("month", "warehouse_id", "product_category")
MEASURES = ("transaction_count", "total_quantity", "total_value")

SUMMARY_SCHEMA = """
    month date, warehouse_id bigint, product_category string, transaction_count bigint,
    total_quantity decimal(28,2), total_value decimal(38,6)
"""
_PRODUCT_TOTALS_SCHEMA = """
    warehouse_id bigint, warehouse_name string, product_id bigint, product_category string,
    month date, total_quantity decimal(28,2), total_value decimal(38,6)
"""
_REPORT_KEYS = ("warehouse_name", "product_category", "month")


def compute_contributions(fact: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each transaction's contribution to its monthly totals.

    Value is recomputed at cost rather than read from the booked value.
    """
    return fact.select(
        *extra_columns,
        utc_month("transaction_timestamp").alias("month"),
        *WAREHOUSE_PRODUCT_KEY,
        F.lit(1).cast("bigint").alias("transaction_count"),
        F.col("quantity").alias("total_quantity"),
        value_at_cost().alias("total_value"),
        F.col("batch_id").alias("last_batch_id"),
    )


def add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate contributions or partial totals by ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_quantity").cast("decimal(28,2)").alias("total_quantity"),
        F.sum("total_value").alias("total_value"),
        F.max("last_batch_id").alias("last_batch_id"),
    )


def with_dimensions(
    df: DataFrame, warehouses: DataFrame, products: DataFrame, *warehouse_columns: str
) -> DataFrame:
    """Inner join warehouses and products to add the category and ``warehouse_columns``.

    Unless the products can be broadcast, pre-aggregate ``df`` by month, warehouse and product
    so that high-volume products do not skew the join.
    """
    warehouse_lookup = warehouses.select("warehouse_id", *warehouse_columns)
    joined_df = join_dimension(df, warehouse_lookup, "warehouse_id")
    return joined_df.join(
        products.select("product_id", "product_category"), "product_id"
    )


def compute_category_totals(
    fact: DataFrame, warehouses: DataFrame, products: DataFrame, *warehouse_columns: str
) -> DataFrame:
    """Compute totals per month, warehouse and product category.

    If the dimensions can be broadcast, only the category totals are shuffled. Otherwise the fact
    table is pre-aggregated by month, warehouse and product to avoid skewed join keys.
    """
    contributions = compute_contributions(fact)
    categories = products.select("product_id", "product_category")
    if not (fits_broadcast(warehouses) and fits_broadcast(categories)):
        contributions = add_up(contributions, ["month", *WAREHOUSE_PRODUCT_KEY])
    enriched_df = with_dimensions(
        contributions, warehouses, categories, *warehouse_columns
    )
    return add_up(enriched_df, [*SUMMARY_KEYS, *warehouse_columns])


def compute_product_totals(
    fact: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    region: str,
    since: date,
) -> DataFrame:
    """Compute a region's totals per month, warehouse and product, from ``since`` inclusive."""
    region_warehouses = warehouses.filter(F.col("region") == region)
    filtered_df = between(fact, since)
    if fits_broadcast(region_warehouses):
        filtered_df = filtered_df.join(
            F.broadcast(region_warehouses), "warehouse_id", "left_semi"
        )
    # Join the names after aggregating to keep string columns out of the shuffle.
    totals = add_up(
        compute_contributions(filtered_df), ["month", *WAREHOUSE_PRODUCT_KEY]
    )
    return with_dimensions(totals, region_warehouses, products, "warehouse_name")


def between(fact: DataFrame, start: date, end: date | None = None) -> DataFrame:
    """Filter transactions to dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    timestamp = F.col("transaction_timestamp")
    filtered_df = fact.filter(timestamp >= timestamp_literal(start))
    return (
        filtered_df
        if end is None
        else filtered_df.filter(timestamp < timestamp_literal(end))
    )


def materialize_product_totals(
    store: Store,
    fact: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    region: str,
    since: date,
    rebuild: bool,
) -> Table:
    """Return the ``compute_product_totals`` table, building it if missing or ``rebuild`` is set."""
    table = store.table(
        f"gold/monthly_inventory/{quote_plus(region)}/{since}", _PRODUCT_TOTALS_SCHEMA
    )
    if rebuild or not table.exists():
        table.overwrite(
            compute_product_totals(fact, warehouses, products, region, since)
        )
    return table


def build_category_report(
    fact: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    region: str,
    since: date,
) -> DataFrame:
    """Build the report directly from the fact table, combining warehouses that share a name."""
    region_warehouses = warehouses.filter(F.col("region") == region)
    totals = compute_category_totals(
        between(fact, since), region_warehouses, products, "warehouse_name"
    )
    return format_report(add_up(totals, _REPORT_KEYS))


def format_report(totals: DataFrame) -> DataFrame:
    """Select the report columns and sort by month and then by value, both descending."""
    report = totals.select(*_REPORT_KEYS, "total_quantity", "total_value")
    return report.orderBy(F.desc("month"), F.desc("total_value"))
