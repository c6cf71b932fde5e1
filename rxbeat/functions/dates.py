"""Helpers for month IDs (YYYYMM), fiscal years and arrival dates, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _format_month_literals(months: Sequence[int]) -> str:
    return ", ".join(f"{month:d}L" for month in months)


def in_months(months: Sequence[int], column: str = "month_id") -> Column:
    return (
        F.expr(f"{column} IN ({_format_month_literals(months)})")
        if months
        else F.lit(False)
    )


def month_array(months: Sequence[int]) -> Column:
    return F.expr(f"array({_format_month_literals(months)})").cast("array<bigint>")


def month_number(months: Sequence[int]) -> Column:
    """Return the 1-based index of the row's ``month_id`` in ``months``."""
    return F.array_position(month_array(months), F.col("month_id")).cast("int")


def to_month_id(date: Column) -> Column:
    return F.year(date) * 100 + F.month(date)


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def fiscal_year(date: Column, start_month: int) -> Column:
    """Return the fiscal year label, such as FY2024-25, for fiscal years beginning in ``start_month``."""
    start_year = F.year(F.add_months(date, 1 - start_month))
    return F.format_string("FY%d-%02d", start_year, (start_year + 1) % 100)


def partition_period() -> Column:
    """Return a fact row's partition key: its ``month_id``, or 0 if null or not a valid month in 1900-2099.

    This caps a table at 2,401 partitions regardless of how many invalid month IDs it contains.
    """
    month = F.col("month_id")
    return (
        F.when(month.between(190001, 209912) & (month % 100).between(1, 12), month)
        .otherwise(0)
        .cast("int")
    )
