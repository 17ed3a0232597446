"""Business rules for stock movements and days of supply."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock is tracked per warehouse and product.
WAREHOUSE_PRODUCT_KEY = ("warehouse_id", "product_id")

# Days-of-supply thresholds below which a product is flagged for reorder or as high risk.
REORDER_DAYS = 7
HIGH_RISK_DAYS = 3

# Calendar days over which the sales rate is averaged.
SALES_RATE_DAYS = 7

_EXACT_DECIMAL_TYPE = "decimal(37,4)"


def is_sale() -> Column:
    """Return whether a transaction is a sale."""
    return F.col("transaction_type").eqNullSafe("pick")


def is_receipt() -> Column:
    """Return whether a transaction is a goods receipt, which has its own cost, unlike a return."""
    return (F.col("transaction_type") == "receipt") & (F.col("quantity") > 0)


def signed_quantity() -> Column:
    """Return a transaction's net stock change: its quantity, negated for sales."""
    return F.when(is_sale(), -F.col("quantity")).otherwise(F.col("quantity"))


def value_at_cost(quantity_col: str = "quantity") -> Column:
    """Multiply quantity by unit cost without losing precision."""
    return F.col(quantity_col) * F.col("unit_cost")


def mean(column: str) -> Column:
    """Return the mean of a decimal column as a double; ``avg`` would limit it to a fixed scale."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def sales_rate_aggregates() -> list[Column]:
    """Return aggregates expressing the mean reported sales rate as ``sold_units / sold_days``."""
    return [
        F.sum("avg_daily_sales_7d").alias("sold_units"),
        F.count("avg_daily_sales_7d").alias("sold_days"),
    ]


@dataclass(frozen=True)
class DaysOfSupply:
    """Days-of-supply metrics for column ``quantity`` at a sales rate of ``sold_units / sold_days``.

    The rate is kept as an exact fraction, so comparisons at the three- and seven-day thresholds
    are correct even when the rate is a repeating decimal.
    """

    quantity: str

    def daily_sales(self) -> Column:
        """Return the average units sold per day."""
        return F.try_divide(F.col("sold_units").cast("double"), "sold_days")

    def days(self) -> Column:
        """Return days of supply, or null for a product with no sales."""
        ratio = self._scaled_stock().cast("double") / F.col("sold_units").cast("double")
        return F.when(self._sells(), ratio)

    def lasts_less_than(self, days: int) -> Column:
        """Return whether supply is below ``days``. No sales or unknown stock gives false, not null."""
        return (self._sells() & (self._scaled_shortfall(days) > 0)).eqNullSafe(True)

    def risk(self) -> Column:
        """Classify stockout risk as HIGH, MEDIUM or LOW, or UNKNOWN for a product with no sales."""
        return (
            F.when(self.lasts_less_than(HIGH_RISK_DAYS), "HIGH")
            .when(self.lasts_less_than(REORDER_DAYS), "MEDIUM")
            .when(self._sells(), "LOW")
            .otherwise("UNKNOWN")
        )

    def units_short_of(self, days: int) -> Column:
        """Return the minimum whole units an understocked product needs to reach ``days`` of supply."""
        shortfall = F.ceil(self._scaled_shortfall(days))
        return F.call_function(
            "div", shortfall + F.col("sold_days") - 1, F.col("sold_days")
        )

    def units_beyond(self, days: int) -> Column:
        """Return the whole units in excess of ``days`` of supply, or null if there are none."""
        surplus = F.floor(-self._scaled_shortfall(days))
        has_surplus = (F.col("sold_units") >= 0) & (surplus >= F.col("sold_days"))
        return F.when(has_surplus, F.call_function("div", surplus, F.col("sold_days")))

    def days_to_six_places(self) -> Column:
        """Return days of supply as a six-place decimal, so that equal values tie when sorted."""
        return F.round(F.try_divide(self._scaled_stock(), "sold_units"), 6)

    def _sells(self) -> Column:
        return F.col("sold_units") > 0

    def _scaled_stock(self) -> Column:
        return (F.col(self.quantity).cast("decimal(28,2)") * F.col("sold_days")).cast(
            _EXACT_DECIMAL_TYPE
        )

    def _scaled_shortfall(self, days: int) -> Column:
        return (F.col("sold_units") * days).cast(
            _EXACT_DECIMAL_TYPE
        ) - self._scaled_stock()
