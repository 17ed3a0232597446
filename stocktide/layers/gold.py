"""Gold layer: daily stock snapshots and days of supply per warehouse and product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.inventory import (
    WAREHOUSE_PRODUCT_KEY,
    REORDER_DAYS,
    SALES_RATE_DAYS,
    DaysOfSupply,
    is_sale,
    mean,
    signed_quantity,
    sales_rate_aggregates,
    value_at_cost,
)
from stocktide.functions.times import DAY, DateFilter, utc_date
from stocktide.operators.layout import rebalance_by_partition
from stocktide.operators.merge import replace_days, replace_where
from stocktide.storage.store import Store
from stocktide.storage.table import Progress

_SNAPSHOT_SCHEMA = """
    snapshot_date date, warehouse_id bigint, product_id bigint, total_quantity decimal(28,2),
    avg_unit_cost double, total_value {value_type}, avg_daily_sales_7d double,
    days_of_supply double, reorder_flag boolean not null, stockout_risk string not null
"""


def aggregate_reported_stock(positions: DataFrame) -> DataFrame:
    """Aggregate zones by date, warehouse and product, with the sales rate for ``DaysOfSupply``."""
    return positions.groupBy("snapshot_date", *WAREHOUSE_PRODUCT_KEY).agg(
        F.sum("quantity_on_hand").alias("total_quantity"),
        mean("unit_cost").alias("avg_unit_cost"),
        F.sum(value_at_cost("quantity_on_hand")).alias("total_value"),
        *sales_rate_aggregates(),
    )


def get_latest_snapshot_date(positions: DataFrame) -> date | None:
    """Collect the latest snapshot date, so later scans can use it as a literal to skip other dates."""
    return positions.agg(F.max("snapshot_date")).first()[0]


def get_stock_on_date(positions: DataFrame, day: date | None) -> DataFrame:
    """Return aggregated reported stock for ``day``, excluding null warehouse or product ids."""
    return aggregate_reported_stock(
        positions.filter(F.col("snapshot_date") == F.lit(day)).dropna(
            subset=WAREHOUSE_PRODUCT_KEY
        )
    )


def get_latest_stock(positions: DataFrame) -> DataFrame:
    """Return ``get_stock_on_date`` for the latest snapshot date."""
    return get_stock_on_date(positions, get_latest_snapshot_date(positions))


def build_snapshot_from_positions(positions: DataFrame) -> DataFrame:
    """Build the daily snapshot from site-reported stock and sales rates."""
    return _with_supply_metrics(aggregate_reported_stock(positions))


def snapshot_from_movements(
    transactions: DataFrame,
    first_day: date | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Build the daily snapshot from transactions, for days on which a product had movements.

    Transactions are pre-aggregated by day, so each window partition has one row per day regardless
    of transaction volume. History up to a week before ``first_day`` is collapsed into one opening
    balance row. If an ``earlier`` snapshot is provided, the opening balance comes from it and the
    older transactions are not read.
    """
    snapshot_date = utc_date("transaction_timestamp")
    if first_day:
        opening_date = F.date_sub(F.lit(first_day), SALES_RATE_DAYS)
        snapshot_date = F.greatest(snapshot_date, opening_date)
        if earlier is not None:
            transactions = _with_opening_stock(transactions, earlier, opening_date)
    daily_movements = transactions.groupBy(
        snapshot_date.alias("snapshot_date"), *WAREHOUSE_PRODUCT_KEY
    ).agg(
        F.sum(signed_quantity()).alias("moved"),
        F.sum(F.when(is_sale(), F.col("quantity")).otherwise(0)).alias("sold"),
        mean("unit_cost").alias("avg_unit_cost"),
    )
    product_window = Window.partitionBy(*WAREHOUSE_PRODUCT_KEY).orderBy(
        F.unix_date("snapshot_date")
    )
    stock = daily_movements.withColumns(
        {
            "total_quantity": F.sum("moved").over(product_window),
            "sold_units": F.sum("sold").over(
                product_window.rangeBetween(1 - SALES_RATE_DAYS, 0)
            ),
            "sold_days": F.lit(SALES_RATE_DAYS),
        }
    )
    stock_in_range = stock.filter(DateFilter(first_day).include("snapshot_date"))
    total_value = F.col("total_quantity") * F.col("avg_unit_cost")
    return _with_supply_metrics(stock_in_range.withColumn("total_value", total_value))


class GoldLayer:
    """Manages the snapshots built from site reports (``reported``) and transactions (``derived``)."""

    def __init__(self, store: Store) -> None:
        reported_schema = _SNAPSHOT_SCHEMA.format(value_type="decimal(38,6)")
        self.reported = store.table(
            "gold/daily_snapshot", reported_schema, ["snapshot_date"]
        )
        derived_schema = f"{_SNAPSHOT_SCHEMA.format(value_type='double')}, month date"
        self.derived = store.table("gold/movement_snapshot", derived_schema, ["month"])

    def read_derived(self) -> DataFrame:
        """Read the snapshot derived from transactions."""
        return self.derived.read().drop("month")

    def rebuild_reported(self, positions: DataFrame, days: DateFilter) -> None:
        """Rebuild the reported snapshot for ``days``, leaving other dates unchanged."""
        snapshot = build_snapshot_from_positions(
            positions.filter(days.include("snapshot_date"))
        )
        replace_days(self.reported, days, snapshot, *WAREHOUSE_PRODUCT_KEY)

    def rebuild_derived(
        self,
        transactions: DataFrame,
        first_day: date | None,
        progress: Progress | None = None,
        earlier_days_hold: bool = False,
    ) -> None:
        """Rebuild all dates from ``first_day`` onward, since a change affects every later balance.

        Earlier month partitions are not rewritten. Set ``earlier_days_hold`` if nothing before
        ``first_day`` has changed, to take opening balances from the stored snapshot.
        """
        previous_snapshot = self.read_derived() if earlier_days_hold else None
        snapshot = snapshot_from_movements(transactions, first_day, previous_snapshot)
        snapshot_with_month = snapshot.withColumn(
            "month", F.trunc("snapshot_date", "month")
        )
        replace_condition = DateFilter(first_day).include("snapshot_date")
        replace_condition &= DateFilter(first_day and first_day.replace(day=1)).include(
            "month"
        )
        replace_where(
            self.derived,
            replace_condition,
            rebalance_by_partition(snapshot_with_month, "month", "snapshot_date"),
            progress,
        )


def _with_opening_stock(
    transactions: DataFrame, snapshot: DataFrame, day: Column
) -> DataFrame:
    """Union transactions after ``day`` with each warehouse and product's balance as of that day."""
    day_start_seconds = F.unix_date(day).cast("long") * int(DAY.total_seconds())
    balances = snapshot.filter(F.col("snapshot_date") <= day).groupBy(
        *WAREHOUSE_PRODUCT_KEY
    )
    opening_balances = balances.agg(
        F.max_by("total_quantity", "snapshot_date").alias("quantity"),
        F.timestamp_seconds(day_start_seconds).alias("transaction_timestamp"),
    )
    next_day_start = F.timestamp_seconds(day_start_seconds + int(DAY.total_seconds()))
    later_transactions = transactions.filter(
        F.col("transaction_timestamp") >= next_day_start
    )
    return later_transactions.unionByName(opening_balances, allowMissingColumns=True)


def _with_supply_metrics(stock: DataFrame) -> DataFrame:
    supply = DaysOfSupply("total_quantity")
    return stock.select(
        "snapshot_date",
        *WAREHOUSE_PRODUCT_KEY,
        "total_quantity",
        "avg_unit_cost",
        "total_value",
        supply.daily_sales().alias("avg_daily_sales_7d"),
        supply.days().alias("days_of_supply"),
        supply.lasts_less_than(REORDER_DAYS).alias("reorder_flag"),
        supply.risk().alias("stockout_risk"),
    )
