"""Calculate incentive bonuses for sales reps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics.reps import aggregate_by_territory_rep
from rxbeat.functions.arithmetic import MONEY, exact, sum_columns
from rxbeat.sources.folders import Location
from rxbeat.sources.star import Source, open_star
from rxbeat.sources.store import publish_table

# Maps each revenue threshold, in rupees, to the bonus rate that applies when it is strictly exceeded.
BONUS_RATES = {500_000: 0.05, 200_000: 0.02}


def rep_incentives(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    rates: Mapping[int, float] = BONUS_RATES,
) -> DataFrame:
    """Publish ``rep_incentives_summary`` with each rep's all-time revenue and incentive bonus.

    The rate for the highest threshold exceeded applies to total revenue, not just the amount above it.
    """
    star = open_star(spark, source)
    doctor_revenue_df = (
        star.prescriptions().groupBy("doctor_id").agg(*sum_columns("revenue"))
    )
    rep_revenue_df = aggregate_by_territory_rep(
        star, doctor_revenue_df, "revenue"
    ).join(star.reps, "rep_id")
    revenue = F.col("revenue").cast(MONEY)
    tier_rates = [
        F.when(revenue > threshold, exact(rates[threshold]))
        for threshold in sorted(rates, reverse=True)
    ]
    bonus = (revenue * F.coalesce(*tier_rates, exact(0))).cast("decimal(28,4)")
    summary_df = rep_revenue_df.select(
        "rep_id", revenue.alias("total_revenue"), bonus.alias("incentive_bonus")
    )
    return publish_table(target, "rep_incentives_summary", summary_df)
