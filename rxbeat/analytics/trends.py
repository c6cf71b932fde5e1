"""Monthly sales trends. Windows run over monthly time series, so the calendar bounds their partition size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import (
    CRORE,
    MONEY,
    crore,
    coalesce_zero,
    ratio,
    sum_if,
)
from rxbeat.functions.dates import to_month_id, calendar_months_between
from rxbeat.functions.measures import growth_pct
from rxbeat.operators.combine import with_totals
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.operators.series import fill_missing_months, cross_join_months
from rxbeat.sources.schema import LIFECYCLE_STAGES
from rxbeat.sources.star import Source, open_star


def _strict_three_month_mean() -> Column:
    """Return the three-month moving average of revenue in crore, or null unless all three months had prescriptions."""
    three_month_window = unpartitioned_window().orderBy("month_id").rowsBetween(-2, 0)
    return F.when(
        F.count("revenue").over(three_month_window) == 3,
        ratio(F.sum("revenue").over(three_month_window), 3 * CRORE),
    )


def revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return unrounded monthly revenue and its three-month moving average for charts; months without sales are null."""
    return activity.get_monthly_sales(open_star(spark, source)).select(
        "month_id",
        F.date_format("month_date", "yyyy-MM").alias("month_label"),
        crore("revenue").alias("revenue_cr"),
        _strict_three_month_mean().alias("revenue_cr_ma3"),
    )


def portfolio_momentum(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue with month-over-month growth and two three-month moving averages.

    ``rev_cr_ma3`` starts at the first month and treats months without sales as 0; ``rev_cr_ma3_strict``
    requires sales in all three months.
    """
    month_window = unpartitioned_window().orderBy("month_id")
    three_month_window = month_window.rowsBetween(-2, 0)
    revenue = coalesce_zero("revenue")
    return activity.get_monthly_sales(open_star(spark, source)).select(
        "month_id",
        crore(revenue, 2).alias("rev_cr"),
        growth_pct(revenue, F.lag(revenue).over(month_window), 1).alias(
            "mom_growth_pct"
        ),
        ratio(
            F.sum(revenue).over(three_month_window),
            F.count("*").over(three_month_window) * CRORE,
            2,
        ).alias("rev_cr_ma3"),
        _strict_three_month_mean().alias("rev_cr_ma3_strict"),
    )


def lifecycle_revenue_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot monthly revenue by lifecycle stage to show where older brands mask the growth of new ones.

    All stage columns are null for a month with no sales of a known product.
    """
    star = open_star(spark, source)
    prescriptions = star.prescriptions(star.calendar.closed).join(
        star.products, "product_id"
    )
    stage_exprs = [
        crore(
            coalesce_zero(sum_if(F.col("lifecycle_stage") == stage, "revenue"))
        ).alias(f"{stage.lower()}_cr")
        for stage in reversed(LIFECYCLE_STAGES)
    ]
    return star.closed_months.select("month_id").join(
        prescriptions.groupBy("month_id").agg(*stage_exprs), "month_id", "left"
    )


def rolling_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return rolling 12-month revenue, YoY growth and a three-month moving average per brand and closed month.

    The moving average skips months in which the brand has no prescriptions; other measures treat them as 0.
    """
    star = open_star(spark, source)
    closed_months = star.calendar.closed
    keys = ["product_id", "month_id"]
    sales = (
        star.prescriptions(closed_months)
        .groupBy(*keys)
        .agg(F.sum("revenue").alias("sold"))
    )
    grid = cross_join_months(star.products.select("product_id"), closed_months).join(
        sales, keys, "left"
    )
    product_window = Window.partitionBy("product_id").orderBy("month_id")
    three_month_window = product_window.rowsBetween(-2, 0)
    revenue = coalesce_zero("sold")
    prior_year_revenue = F.lag(revenue, 12).over(product_window)
    return grid.select(
        *keys,
        revenue.alias("revenue"),
        F.sum(revenue)
        .over(product_window.rowsBetween(-11, 0))
        .cast(MONEY)
        .alias("revenue_12m"),
        prior_year_revenue.alias("revenue_last_year"),
        growth_pct(revenue, prior_year_revenue).alias("yoy_pct"),
        ratio(
            F.sum("sold").over(three_month_window),
            F.count("sold").over(three_month_window),
        ).alias("avg_3m"),
    )


def launch_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return units and prescribers per brand by months since launch, to compare uptake across brands.

    Brands without a valid launch date and sales booked before the launch are excluded.
    """
    star = open_star(spark, source)
    closed_months = star.calendar.closed
    keys = ["product_id", "month_id"]
    launches = star.products.select("product_id", "launch_date")
    is_launched = F.col("month_id") >= to_month_id(F.col("launch_date"))
    prescriptions = (
        star.prescriptions(closed_months)
        .join(launches, "product_id")
        .filter(is_launched)
    )

    # Count each doctor only in their first month, so the cumulative distinct count becomes a running sum.
    is_prescriber = F.col("doctor_id").isNotNull() & (F.col("units_prescribed") > 0)
    first_month = F.min(F.when(is_prescriber, F.col("month_id"))).over(
        Window.partitionBy("product_id", "doctor_id")
    )
    prescriptions = prescriptions.withColumn("first_month", first_month)
    uptake = prescriptions.groupBy(*keys).agg(
        F.sum("units_prescribed").alias("units"),
        F.count_if(is_prescriber).alias("prescribers"),
        F.count_if(F.col("month_id") == F.col("first_month")).alias("adopters"),
    )
    grid = (
        cross_join_months(launches, closed_months)
        .filter(is_launched)
        .join(star.months, "month_id")
    )
    return with_totals(grid, keys, uptake).select(
        *keys,
        calendar_months_between("month_date", "launch_date").alias(
            "months_since_launch"
        ),
        "units",
        "prescribers",
        F.sum("adopters")
        .over(Window.partitionBy("product_id").orderBy("month_id"))
        .alias("cum_prescribers"),
    )


def dense_prescription_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Return a dense time series over all closed months for each known doctor and brand pair with a prescription."""
    star = open_star(spark, source)
    prescriptions = activity.filter_known_doctors(
        star, activity.get_brand_prescriptions(star, star.calendar.closed)
    )
    return fill_missing_months(
        prescriptions,
        ["doctor_id", "product_id"],
        ["units_prescribed", "revenue"],
        star.calendar.closed,
    )
