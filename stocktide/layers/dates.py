"""The date dimension."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.times import utc_date


def build_date_dimension(
    fact: DataFrame, fiscal_start_month: int = 1, holidays: Collection[date] = ()
) -> DataFrame:
    """Build a date dimension with one row per day for each calendar year the fact table spans.

    A fiscal year is named after the calendar year in which it ends. Fiscal weeks are seven-day
    periods counted from the first day of the fiscal year.
    """
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError(
            f"fiscal_start_month must be from 1 to 12, not {fiscal_start_month}"
        )
    date_bounds = fact.agg(
        F.make_date(
            F.year(utc_date(F.min("transaction_timestamp"))), F.lit(1), F.lit(1)
        ),
        F.make_date(
            F.year(utc_date(F.max("transaction_timestamp"))), F.lit(12), F.lit(31)
        ),
    ).toDF("first_day", "last_day")
    date_spine = date_bounds.select(
        F.explode(F.sequence("first_day", "last_day")).alias("date_value")
    )

    day = F.col("date_value")
    # Shifting dates by this many months aligns the start of the fiscal year with January.
    month_offset = (13 - fiscal_start_month) % 12
    fiscal_date = F.add_months(day, month_offset)
    fiscal_year_start = F.add_months(F.trunc(fiscal_date, "year"), -month_offset)
    return date_spine.withColumns(
        {
            "year": F.year(day),
            "quarter": F.quarter(day),
            "month": F.month(day),
            "month_name": F.date_format(day, "MMMM"),
            "day": F.dayofmonth(day),
            "day_of_week": F.dayofweek(day),
            "day_name": F.date_format(day, "EEEE"),
            "week_of_year": F.weekofyear(day),
            "fiscal_year": F.year(fiscal_date),
            "fiscal_quarter": F.quarter(fiscal_date),
            "fiscal_period": F.month(fiscal_date),
            "fiscal_week": (F.datediff(day, fiscal_year_start) / 7).cast("int") + 1,
            "is_weekend": F.weekday(day) >= 5,
            "is_holiday": day.isin(list(holidays)),
        }
    )
