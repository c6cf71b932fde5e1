"""Gap filling for monthly time series. A series has at most one row per calendar month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxbeat.functions.dates import month_array, month_number


def cross_join_months(df: DataFrame, months: Sequence[int]) -> DataFrame:
    """Repeat every row once per month, adding a ``month_id`` column."""
    return df.withColumn("month_id", F.explode(month_array(months)))


def fill_missing_months(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], months: Sequence[int]
) -> DataFrame:
    """Fill gaps so that each series covers all ``months``. Added rows have ``observed`` false and measures of 0.

    ``df`` must have at most one row per series and month, all within ``months``. Each row is exploded
    to cover the gap after it, and the first row also covers any leading gap, so the dense result is
    produced after the only shuffle and needs no join.
    """
    series_window = Window.partitionBy(*keys).orderBy("_month")
    spans = df.withColumn("_month", month_number(months)).withColumns(
        {
            "_from": F.when(F.lag("_month").over(series_window).isNull(), 1).otherwise(
                F.col("_month")
            ),
            "_to": F.lead("_month", 1, len(months) + 1).over(series_window) - 1,
        }
    )
    is_observed = F.col("_filled") == F.col("_month")
    return spans.withColumn("_filled", F.explode(F.sequence("_from", "_to"))).select(
        *keys,
        F.element_at(month_array(months), F.col("_filled")).alias("month_id"),
        is_observed.alias("observed"),
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
