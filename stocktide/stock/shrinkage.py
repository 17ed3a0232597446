"""Reconcile physical counts with book inventory to measure shrinkage and its cost."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.inventory import (
    WAREHOUSE_PRODUCT_KEY,
    is_sale,
    signed_quantity,
    value_at_cost,
)
from stocktide.functions.times import utc_date, utc_month
from stocktide.maintenance.layout import save_bucketed
from stocktide.operators.folds import latest_per_key
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize
from stocktide.storage.store import Store

# Bucket by month as well as warehouse to spread a large warehouse across many buckets.
_WAREHOUSE_MONTH_KEYS = ("warehouse_id", "month")


def compute_count_variances(counts: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare each product's last count of the day with its book quantity at that time.

    Counts never adjust book inventory, so a loss also appears in all later counts; ``new_variance``
    is the change since the previous count. Movements are pre-aggregated into totals before and
    after each day's count, so they add at most two rows per day to a window regardless of volume.
    """
    daily_keys = [*WAREHOUSE_PRODUCT_KEY, "day"]
    valid_counts = counts.dropna(subset=[*WAREHOUSE_PRODUCT_KEY, "counted_quantity"])
    dated_counts = valid_counts.withColumn("day", utc_date("counted_at"))
    latest_counts = materialize(
        latest_per_key(dated_counts, daily_keys, ["counted_at", "count_id"])
    )

    movements = fact.withColumn("day", utc_date("transaction_timestamp"))
    transaction = F.struct("transaction_timestamp", "transaction_id", "unit_cost")
    movement_totals = (
        join_dimension(
            movements,
            latest_counts.select(*daily_keys, "counted_at"),
            daily_keys,
            "left",
        )
        .groupBy(
            *daily_keys,
            F.expr("(transaction_timestamp > counted_at) is true as is_after"),
        )
        .agg(
            F.sum(signed_quantity()).alias("moved"), F.max(transaction).alias("booking")
        )
    )
    timeline = latest_counts.withColumn("is_after", F.lit(False)).unionByName(
        movement_totals, True
    )

    product_window = Window.partitionBy(*WAREHOUSE_PRODUCT_KEY).orderBy(
        "day", "is_after"
    )
    book_quantity = F.zeroifnull(F.sum("moved").over(product_window)).cast(
        "decimal(28,2)"
    )
    variance = F.col("counted_quantity") - F.col("book_quantity")
    return (
        timeline.withColumns(
            {
                "book_quantity": book_quantity,
                "last": F.max("booking").over(product_window),
            }
        )
        .filter("counted_at is not null")
        .withColumn(
            "new_variance", variance - F.lag(variance, 1, 0).over(product_window)
        )
        .select(
            *WAREHOUSE_PRODUCT_KEY,
            "counted_at",
            "counted_quantity",
            "book_quantity",
            variance.cast("decimal(28,2)").alias("variance_quantity"),
            F.col("new_variance").cast("decimal(28,2)"),
            (F.col("new_variance") * F.col("last.unit_cost")).alias(
                "new_variance_value"
            ),
        )
    )


@dataclass(frozen=True)
class ColocatedFacts:
    """Movements and count variances, bucketed identically so they join without a shuffle."""

    movements: DataFrame
    variances: DataFrame

    @classmethod
    def build(
        cls, store: Store, fact: DataFrame, counts: DataFrame, num_buckets: int
    ) -> ColocatedFacts:
        """Save movements and count variances as new bucketed catalog tables."""
        load_id = uuid4().hex

        def save_table(name: str, df: DataFrame, timestamp_col: str) -> DataFrame:
            with_month = df.withColumn("month", utc_month(timestamp_col))
            path = store.path(f"{name}/{load_id}")
            return save_bucketed(
                with_month,
                f"{name}_{load_id}",
                path,
                num_buckets,
                _WAREHOUSE_MONTH_KEYS,
            )

        variances = compute_count_variances(counts, fact)
        return cls(
            save_table("fact_movements", fact, "transaction_timestamp"),
            save_table("fact_count_variances", variances, "counted_at"),
        )

    def monthly_shrinkage(self, warehouses: DataFrame) -> DataFrame:
        """Compare net shrinkage (losses minus gains) with cost of sales per warehouse and month."""
        variance_totals = self.variances.groupBy(*_WAREHOUSE_MONTH_KEYS).agg(
            F.count("*").alias("counts_taken"),
            F.count_if(F.col("new_variance") != 0).alias("counts_off"),
            F.zeroifnull(-F.sum("new_variance_value")).alias("shrinkage_value"),
        )
        grouped_sales = self.movements.filter(is_sale()).groupBy(*_WAREHOUSE_MONTH_KEYS)
        sales_totals = grouped_sales.agg(F.sum(value_at_cost()).alias("cost_of_sales"))
        joined = variance_totals.join(sales_totals, list(_WAREHOUSE_MONTH_KEYS), "full")
        metric_cols = ("counts_taken", "counts_off", "shrinkage_value", "cost_of_sales")
        shrinkage_pct_sql = (
            "if(cost_of_sales > 0, 100 * double(shrinkage_value) / cost_of_sales, null)"
        )
        return join_dimension(
            joined, warehouses.select("warehouse_id", "region"), "warehouse_id"
        ).select(
            "month",
            "warehouse_id",
            "region",
            *(F.zeroifnull(name).alias(name) for name in metric_cols),
            F.expr(shrinkage_pct_sql).alias("shrinkage_pct"),
        )
