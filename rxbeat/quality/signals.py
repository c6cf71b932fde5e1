"""Commercial sanity checks that reconcile totals and verify the patterns that business plans assume.

A metric that cannot be computed is null, and any check that depends on it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.analytics.effort import (
    call_band,
    compute_returns_by_quantile,
    with_neglect_flags,
)
from rxbeat.analytics.market import EROSION_WINDOW_MONTHS
from rxbeat.functions.arithmetic import (
    CRORE,
    exact,
    coalesce_zero,
    percent,
    ratio,
    sum_if,
    sum_or_zero,
    sum_columns,
)
from rxbeat.functions.dates import in_months
from rxbeat.functions.measures import (
    BREAK_EVEN_ROI,
    GOOD_ROI,
    correlation,
    growth_pct,
    is_under_competitive_pressure,
    roi,
    share_pct,
)
from rxbeat.operators.combine import explode_records, with_scalars
from rxbeat.operators.layout import repartition_by_size
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, open_star

# Pass/fail thresholds.
REVENUE_TOLERANCE = 0.05
MARKETING_SHARE_PCT = (6, 12)
MIN_VOLUME_CORRELATION = 0.55
MIN_CORRELATION_LEAD = 0.15
MIN_UNDERSERVED_TERRITORIES = 3
FLAT_PORTFOLIO_PCT = (-8, 4)
MAX_DECLINE_STAGE_PCT = -10
MIN_GROWTH_STAGE_PCT = 15
MIN_OVERFUNDED_SHARE_PCT = 25
MIN_EROSION_POINTS = 5
MAX_DRIFT_POINTS = 3


def _null_as_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _build_ratio_check(
    name: str, numerator: Column, denominator: Column, low: Column, high: Column
) -> dict[str, object]:
    """Build a check that a ratio is within inclusive bounds. Decimal arithmetic keeps boundary values exact."""
    return {
        "check_name": name,
        "value": ratio(numerator, denominator),
        "lower_bound": low.cast("double"),
        "upper_bound": high.cast("double"),
        "passed": (denominator > 0)
        & numerator.between(low * denominator, high * denominator),
    }


def plausibility_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check that mean annual revenue is near its target and marketing spend is a plausible share of revenue."""
    star = open_star(spark, source)
    totals = with_scalars(
        star.prescriptions().agg(sum_or_zero("revenue").alias("revenue")),
        star.spend().agg(sum_or_zero("spend").alias("spend")),
    )
    revenue, spend = F.col("revenue"), F.col("spend")
    target = exact(star.settings.annual_revenue_target_cr)
    tolerance = exact(REVENUE_TOLERANCE)
    crore_months = exact(CRORE * len(star.calendar.closed))
    checks = [
        _build_ratio_check(
            "revenue_reconciliation",
            revenue * 12,
            crore_months,
            target * (1 - tolerance),
            target * (1 + tolerance),
        ),
        _build_ratio_check(
            "marketing_share", spend * 100, revenue, *map(exact, MARKETING_SHARE_PCT)
        ),
    ]
    return explode_records(totals, checks)


def effort_signal_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check the full history for calls correlating with volume, diminishing returns and underserved territories."""
    star = open_star(spark, source)
    measures = ["patient_panel_size", "total_calls", "total_units", "call_reports"]
    doctors = pin(
        activity.get_doctor_history(star).select("doctor_id", "territory_id", *measures)
    )

    correlations = doctors.agg(
        correlation("total_calls", "total_units").alias("corr_units"),
        correlation("total_calls", "patient_panel_size").alias("corr_panel"),
    )
    yields = compute_returns_by_quantile(doctors, "total_calls", "total_units").agg(
        *(
            F.avg(F.when(call_band() == band, F.col("rx_per_call"))).alias(
                f"{band}_yield"
            )
            for band in ("low", "high")
        )
    )
    territories = doctors.groupBy("territory_id").agg(
        sum_or_zero("patient_panel_size").alias("panel"),
        F.when(
            F.sum("call_reports") > 0, ratio(F.sum("total_calls"), F.count("*"))
        ).alias("calls_per_doctor"),
    )
    mapped_territories = territories.join(
        star.placed_territories.select("territory_id"), "territory_id"
    )
    underserved = with_neglect_flags(
        mapped_territories, "panel", "calls_per_doctor"
    ).agg(F.count_if("neglected").alias("underserved"))

    volume_corr = F.col("corr_units")
    potential_corr = F.col("corr_panel")
    is_volume_driven = (volume_corr > MIN_VOLUME_CORRELATION) & (
        volume_corr > potential_corr + MIN_CORRELATION_LEAD
    )
    return with_scalars(correlations, yields, underserved).select(
        "corr_units",
        "corr_panel",
        _null_as_false(is_volume_driven).alias("chases_volume"),
        "low_yield",
        "high_yield",
        _null_as_false(F.col("low_yield") > F.col("high_yield")).alias("diminishing"),
        "underserved",
        _null_as_false(F.col("underserved") >= MIN_UNDERSERVED_TERRITORIES).alias(
            "has_underserved"
        ),
    )


def portfolio_signal_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check for diverging brands within a flat portfolio and for spend skewed towards a loss-making channel.

    Growth here compares the first twelve closed months with the last twelve, not PY with TTM.
    """
    star = open_star(spark, source)
    settings = star.settings
    first_year = star.calendar.closed[:12]
    last_year = star.calendar.ttm

    def revenue_growth(brand_filter: Column) -> Column:
        return growth_pct(
            coalesce_zero(sum_if(brand_filter, "last")),
            coalesce_zero(sum_if(brand_filter, "first")),
        )

    def channel_roi(name: str) -> Column:
        return roi(
            *(
                sum_if(F.col("channel") == name, measure)
                for measure in ("conversions", "spend")
            ),
            settings,
        )

    revenue_aggs = [
        sum_if(in_months(year), "revenue").alias(name)
        for name, year in (("first", first_year), ("last", last_year))
    ]
    sales = (
        star.prescriptions(first_year + last_year)
        .groupBy("product_id")
        .agg(*revenue_aggs)
        .join(star.products, "product_id")
    )
    stage_growth = sales.agg(
        revenue_growth(F.lit(True)).alias("portfolio_pct"),
        revenue_growth(F.col("lifecycle_stage") == "Decline").alias("decline_pct"),
        revenue_growth(F.col("lifecycle_stage") == "Growth").alias("growth_pct"),
    )
    overfunded_spend = coalesce_zero(
        sum_if(F.col("channel") == settings.overfunded_channel, "spend")
    )
    channels = activity.aggregate_by_channel(star).agg(
        channel_roi(settings.overfunded_channel).alias("print_roi"),
        channel_roi(settings.underfunded_channel).alias("digital_roi"),
        percent(overfunded_spend, F.sum("spend")).alias("print_share_pct"),
    )
    brands_diverge = (
        (F.col("portfolio_pct") > FLAT_PORTFOLIO_PCT[0])
        & (F.col("portfolio_pct") < FLAT_PORTFOLIO_PCT[1])
        & (F.col("decline_pct") < MAX_DECLINE_STAGE_PCT)
        & (F.col("growth_pct") > MIN_GROWTH_STAGE_PCT)
    )
    spend_skewed = (
        (F.col("print_roi") < BREAK_EVEN_ROI)
        & (F.col("digital_roi") > GOOD_ROI)
        & (F.col("print_share_pct") > MIN_OVERFUNDED_SHARE_PCT)
    )
    return with_scalars(
        stage_growth.withColumn("brands_diverge", _null_as_false(brands_diverge)),
        channels.withColumn("spend_skewed", _null_as_false(spend_skewed)),
    )


def share_erosion_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check that market share declines over the history in pressured zones and areas and is stable elsewhere.

    Shares are pooled over the doctor, area and month combinations in which we have sales; competitor
    volume outside those is excluded.
    """
    star = open_star(spark, source)
    closed_months = star.calendar.closed
    windows = {
        "first": closed_months[:EROSION_WINDOW_MONTHS],
        "last": closed_months[-EROSION_WINDOW_MONTHS:],
    }
    market_df = repartition_by_size(
        activity.get_market_rows(star, windows["first"] + windows["last"]), "doctor_id"
    )
    market_df = activity.join_doctor_geography(star, market_df)
    monthly_units = market_df.groupBy(
        "doctor_id", "zone_name", "ta_name", "month_id"
    ).agg(*sum_columns("our_units", "competitor_units"))

    def pooled_share(condition: Column) -> Column:
        return share_pct(
            sum_if(condition, "our_units"),
            coalesce_zero(sum_if(condition, "competitor_units")),
        )

    market_filters = {
        "pressured": is_under_competitive_pressure(star.settings),
        "rest": ~is_under_competitive_pressure(star.settings),
    }
    shares = [
        pooled_share(in_market & in_months(months)).alias(f"{market}_{window}")
        for market, in_market in market_filters.items()
        for window, months in windows.items()
    ]
    has_erosion = (
        F.col("pressured_first") - F.col("pressured_last") > MIN_EROSION_POINTS
    )
    rest_is_stable = F.abs(F.col("rest_last") - F.col("rest_first")) < MAX_DRIFT_POINTS
    return (
        monthly_units.dropna(subset="our_units")
        .agg(*shares)
        .withColumn("passed", _null_as_false(has_erosion & rest_is_stable))
    )
