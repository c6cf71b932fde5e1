"""Roll the month dimension forward as new data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.dates import fiscal_year, to_month_id, utc_date
from rxbeat.settings import Settings
from rxbeat.sources.schema import PRESCRIPTIONS
from rxbeat.sources.star import Source, open_star


def build_calendar_from_anchor(anchor_df: DataFrame, settings: Settings) -> DataFrame:
    """Generate history months through ``period_end``, a date in the single-row ``anchor_df``, then forecast months."""
    offsets = F.explode(
        F.sequence(F.lit(1 - settings.history_months), F.lit(settings.forecast_months))
    )
    month = F.add_months(F.trunc("period_end", "month"), F.col("offset"))
    return anchor_df.withColumn("offset", offsets).select(
        to_month_id(month).cast("bigint").alias("month_id"),
        month.alias("month_date"),
        F.date_format(month, "yyyy-MM").alias("month_label"),
        F.year(month).cast("smallint").alias("cal_year"),
        F.quarter(month).cast("smallint").alias("cal_quarter"),
        F.month(month).cast("smallint").alias("month_num"),
        F.date_format(month, "MMMM").alias("month_name"),
        fiscal_year(month, settings.fiscal_start_month).alias("fiscal_year"),
        (F.col("offset") > 0).alias("is_forecast"),
    )


def build_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Build the month dimension from the latest prescription arrival date.

    Files arrive after their month has ended, so the last closed month is the one before the latest
    arrival. The result is empty if no data has been received.
    """
    star = open_star(spark, source)
    period_end = F.add_months(utc_date(F.max("received_at")), -1).alias("period_end")
    return build_calendar_from_anchor(
        star.raw(PRESCRIPTIONS).agg(period_end).dropna(), star.settings
    )
