"""Forecasts of portfolio revenue, and of units per brand and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import (
    crore,
    coalesce_zero,
    percent,
    sum_if,
    sum_columns,
)
from rxbeat.models.seasonal_trend import SeasonalTrend
from rxbeat.operators.combine import explode_records, with_scalars
from rxbeat.operators.layout import repartition_by_size
from rxbeat.plans.opportunity import compute_revenue_levers
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import PRESCRIPTIONS
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import publish_table

BACKTEST_MONTHS = 6
# Fraction of the revenue opportunity that the scenario captures after twelve months.
SCENARIO_CAPTURE = 0.5


def brand_region_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast monthly units for every brand and region with sales, with a backtest to assess accuracy.

    The backtest holds out the last six closed months, trains on the earlier ones and includes the actual units.
    """
    star = open_star(spark, source)
    closed_months = star.calendar.closed
    keys = ["product_id", "region_id"]
    training = closed_months[:-BACKTEST_MONTHS]
    holdout = closed_months[-BACKTEST_MONTHS:]
    backtest = SeasonalTrend(training, len(holdout))
    forecast = SeasonalTrend(closed_months, star.settings.forecast_months)
    sales = activity.join_doctor_geography(
        star, repartition_by_size(star.prescriptions(closed_months), "doctor_id")
    )
    monthly_units = sales.groupBy(*keys, "month_id").agg(
        F.sum("units_prescribed").alias("units")
    )
    monthly_units = monthly_units.join(star.products.select("product_id"), "product_id")
    actual = F.array(
        *(
            coalesce_zero(sum_if(F.col("month_id") == month, "units"))
            for month in holdout
        )
    )
    series = monthly_units.groupBy(*keys).agg(
        backtest.summarise("units").alias("backtest"),
        forecast.summarise("units").alias("forecast"),
        actual.cast("array<bigint>").alias("actual"),
    )
    phases = [
        {"phase": "backtest", "actual": F.col("actual")},
        {"phase": "forecast", "actual": F.array_repeat(F.lit(None), forecast.horizon)},
    ]
    steps = explode_records(series, phases, [*keys, "backtest", "forecast"])
    steps = steps.select("*", F.posexplode("actual").alias("step", "actual_units"))
    horizon = F.col("step") + 1
    predicted = F.when(
        F.col("phase") == "backtest", backtest.predict(F.col("backtest"), horizon)
    )
    predicted = predicted.otherwise(forecast.predict(F.col("forecast"), horizon))
    return steps.select(
        *keys,
        "phase",
        horizon.alias("horizon"),
        "actual_units",
        predicted.alias("predicted_units"),
    )


def _build_scenarios(star: Star) -> DataFrame:
    closed_months = star.calendar.closed
    star = star.staged(PRESCRIPTIONS, months=closed_months)
    revenue = (
        star.prescriptions(closed_months)
        .groupBy("month_id")
        .agg(crore(F.sum("revenue")).alias("revenue_cr"))
    )
    model = SeasonalTrend(closed_months, star.settings.forecast_months)
    opportunity = compute_revenue_levers(star).select(
        (coalesce_zero("white_space_cr") + coalesce_zero("recapture_cr")).alias(
            "pool_cr"
        )
    )
    portfolio = with_scalars(
        revenue.agg(model.summarise("revenue_cr").alias("summary")), opportunity
    )
    horizon = F.col("horizon")
    uplift = F.col("pool_cr") / 12 * SCENARIO_CAPTURE * F.least(horizon, F.lit(12)) / 12
    steps = portfolio.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(model.horizon)))
    ).select(
        "horizon",
        model.predict(F.col("summary"), horizon).alias("baseline_cr"),
        uplift.alias("uplift_cr"),
    )
    return steps.withColumn("scenario_cr", F.col("baseline_cr") + F.col("uplift_cr"))


def revenue_forecast(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish ``revenue_forecast``: monthly portfolio revenue at baseline and with the plans implemented.

    The scenario ramps up linearly over a year to half of the white space and share recapture opportunity.
    """
    return publish_table(
        target, "revenue_forecast", _build_scenarios(open_star(spark, source))
    )


def forecast_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the forecast in one row: baseline and scenario totals, uplift and the annualised exit run rate."""
    return _build_scenarios(open_star(spark, source)).agg(
        *sum_columns("baseline_cr", "scenario_cr", "uplift_cr"),
        percent(F.sum("uplift_cr"), F.sum("baseline_cr")).alias("uplift_pct"),
        (F.max_by("scenario_cr", "horizon") * 12).alias("exit_run_rate_cr"),
    )
