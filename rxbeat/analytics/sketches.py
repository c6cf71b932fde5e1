"""Approximate metrics from fixed-size sketches, for when an exact sort or distinct count is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.operators.combine import explode_records, union_by_name, with_group_stats
from rxbeat.operators.series import cross_join_months
from rxbeat.sources.folders import Location
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import publish_table

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_BITS = 13
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
VALUE_PERCENTILES = (25, 50, 75, 97)


def build_prescriber_sketches(star: Star) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of doctors with positive units per known brand and closed month."""
    prescriptions = activity.get_brand_prescriptions(star, star.calendar.closed)
    by_brand_month = prescriptions.filter(
        "units_prescribed > 0 AND doctor_id IS NOT NULL"
    ).groupBy("product_id", "month_id")
    return by_brand_month.agg(
        F.hll_sketch_agg("doctor_id", SKETCH_BITS).alias("sketch")
    )


def approx_prescriber_reach(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    window_months: int = 12,
) -> DataFrame:
    """Estimate distinct prescribers over a rolling window, per brand and across all brands (null product).

    The monthly sketches are published as ``prescriber_sketches`` and can be merged for any other window
    or set of brands without rescanning the fact table.
    """
    star = open_star(spark, source)
    sketches = publish_table(
        target, "prescriber_sketches", build_prescriber_sketches(star)
    )
    brands = cross_join_months(star.products.select("product_id"), star.calendar.closed)
    brands = brands.join(sketches, ["product_id", "month_id"], "left")
    portfolio = union_by_name(
        [star.closed_months.select("month_id"), sketches]
    ).groupBy("month_id")
    portfolio = portfolio.agg(F.hll_union_agg("sketch").alias("sketch"))
    window = (
        Window.partitionBy("product_id")
        .orderBy("month_id")
        .rowsBetween(1 - window_months, 0)
    )
    # A month without sales yields an empty sketch with Spark's default lgConfigK, so mixed sizes must be allowed.
    reach = F.hll_sketch_estimate(
        F.hll_union_agg("sketch", allowDifferentLgConfigK=True).over(window)
    )
    return union_by_name([brands, portfolio]).select(
        "product_id", "month_id", reach.alias("prescribers_estimate")
    )


def approx_rx_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles and 97th percentile of monthly prescription revenue per brand, for use as thresholds."""
    star = open_star(spark, source)
    estimates = F.percentile_approx(
        "revenue", [pct / 100 for pct in VALUE_PERCENTILES], QUANTILE_ACCURACY
    )
    brands = star.prescriptions().groupBy("product_id")
    brands = brands.agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
    # Aggregate first, or the join would shuffle all of a brand's rows to one task unless products are broadcast.
    brands = brands.join(star.products.select("product_id"), "product_id")
    records = [
        {
            "pct": pct,
            "row_count": F.col("row_count"),
            "revenue_estimate": F.col("estimates")[i],
        }
        for i, pct in enumerate(VALUE_PERCENTILES)
    ]
    return explode_records(brands, records, ["product_id"])


def approx_value_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each doctor a national revenue decile using nine approximate cut points; ties share a decile."""
    doctors = pin(
        activity.get_doctor_ttm_activity(open_star(spark, source)).select(
            "doctor_id", "ttm_revenue"
        )
    )
    negated_revenue = -F.col("ttm_revenue").cast("double")
    cut_points = F.percentile_approx(
        negated_revenue, [i / 10 for i in range(1, 10)], QUANTILE_ACCURACY
    )
    decile = sum((negated_revenue > F.col("cuts")[i]).cast("int") for i in range(9)) + 1
    return with_group_stats(doctors, (), cuts=cut_points).select(
        "doctor_id", "ttm_revenue", decile.alias("decile")
    )
