"""Response curves of prescribing against sales calls in the same month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import clamp, ratio
from rxbeat.operators.combine import with_totals
from rxbeat.sources.star import Source, Star, open_star

RATE_BOUNDS = (0.05, 3.0)
# Log-spaced grid with steps of about 1%. The error is flat near its minimum, so the loss of fit is far smaller.
RATE_STEPS = 400


def _aggregate_response_by_calls(star: Star) -> DataFrame:
    """Count ``observations`` and average their ``response`` by zone and number of monthly ``calls``."""
    closed_months = star.calendar.closed
    sales = activity.join_doctor_geography(
        star, activity.get_brand_prescriptions(star, closed_months)
    )
    baseline = F.avg("units_prescribed").over(
        Window.partitionBy("doctor_id", "product_id")
    )
    observed = sales.select(
        "doctor_id",
        "month_id",
        "zone_name",
        ratio("units_prescribed", baseline).alias("response"),
    )
    calls = (
        star.calls(closed_months)
        .groupBy("doctor_id", "month_id")
        .agg(F.sum("calls_made").alias("calls"))
    )
    observed = with_totals(
        observed.dropna(subset="response"), ["doctor_id", "month_id"], calls
    )
    grouped = observed.groupBy("zone_name", "calls")
    return grouped.agg(
        F.count("*").alias("observations"), F.avg("response").alias("response")
    )


def call_response_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit ``base + lift * (1 - exp(-k * calls))`` per zone to units relative to the doctor's mean for the brand.

    For a fixed ``k`` this is a linear regression that needs only the row count and mean response at each
    number of calls. The facts are therefore read once, and ``k`` is grid-searched over those aggregates.
    The parameters are null for zones where the number of calls is constant.
    """
    min_rate, max_rate = RATE_BOUNDS
    rate = clamp(
        min_rate * F.pow(F.lit(max_rate / min_rate), F.col("step") / RATE_STEPS),
        min_rate,
        max_rate,
    )
    grid = (
        _aggregate_response_by_calls(open_star(spark, source))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(RATE_STEPS))))
        .withColumn("unmet", F.exp(-rate * F.col("calls")))
    )
    weight = F.col("observations")
    fit_window = Window.partitionBy("zone_name", "step")
    grid = grid.withColumns(
        {
            f"mean_{name}": F.sum(weight * F.col(name)).over(fit_window)
            / F.sum(weight).over(fit_window)
            for name in ("unmet", "response")
        }
    )
    dx = F.col("mean_unmet") - F.col("unmet")
    dy = F.col("response") - F.col("mean_response")
    lift = F.when(
        F.count("*") > 1, ratio(F.sum(weight * dx * dy), F.sum(weight * dx * dx))
    )
    base = F.max("mean_response") - lift * (1 - F.max("mean_unmet"))
    fits = grid.groupBy("zone_name", "step").agg(
        F.sum(weight).alias("observations"),
        F.struct(base.alias("base"), lift.alias("lift"), rate.alias("k")).alias(
            "curve"
        ),
        (lift * F.sum(weight * dx * dy)).alias("explained"),
    )
    best_fits = fits.groupBy("zone_name", "observations").agg(
        F.max_by("curve", "explained").alias("curve")
    )
    return best_fits.select("zone_name", "observations", "curve.*")
