"""Marketing spend and ROI analytics by channel, campaign and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.analytics.brands import with_portfolio_totals
from rxbeat.analytics.kpi import marketing_roi
from rxbeat.functions.arithmetic import (
    MONEY,
    crore,
    coalesce_zero,
    percent,
    percent_gap,
    ratio,
    sum_if,
    sum_or_zero,
    sum_columns,
)
from rxbeat.functions.dates import in_months
from rxbeat.functions.measures import lookup, roi, roi_status
from rxbeat.operators.combine import union_by_name
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.sources.star import Source, open_star

# Fraction of the reallocated budget given to the underfunded channel; the second-choice channel gets the rest.
TOP_CHOICE_SHARE = 0.6


def channel_roi(spark: SparkSession, source: Source) -> DataFrame:
    """Return unrounded all-time gross ROI, net ROI and budget share per channel."""
    star = open_star(spark, source)
    gross_roi = roi("conversions", "spend", star.settings)
    return activity.aggregate_by_channel(star).select(
        "channel",
        F.col("spend").cast(MONEY),
        "conversions",
        gross_roi.alias("roi"),
        (gross_roi - 1).alias("net_roi"),
        percent("spend", F.sum("spend").over(unpartitioned_window())).alias(
            "budget_share_pct"
        ),
        roi_status(gross_roi).alias("roi_status"),
    )


def roi_ladder(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's ROI and the cumulative budget share of channels with the same or lower ROI.

    The cumulative share sums the rounded shares as displayed, so it may not end at exactly 100.
    """
    roi_window = unpartitioned_window().orderBy(F.asc_nulls_last("roi"))
    running_share = F.sum(F.col("budget_share_pct").cast("decimal(4,1)")).over(
        roi_window
    )
    return marketing_roi(spark, source).select(
        "channel",
        crore("total_spend", 2).alias("spend_cr"),
        "roi",
        "budget_share_pct",
        running_share.cast("double").alias("cum_budget_share_pct"),
    )


def channel_reallocation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current and recommended TTM channel mix nationally (null scope) and per region.

    Part of the overfunded channel's spend moves to two better-performing channels, leaving the total
    budget unchanged. Scopes that do not use all three channels are not reallocated.
    """
    star = open_star(spark, source)
    settings = star.settings
    regions = star.regions.select(
        "region_id", F.array(F.lit(None), "region_id").alias("scopes")
    )
    spend = activity.aggregate_by_channel(star, star.calendar.ttm, "region_id").join(
        regions, "region_id", "left"
    )
    scoped_spend = spend.withColumn("scope_region_id", F.explode_outer("scopes"))
    channel_mix = scoped_spend.groupBy("scope_region_id", "channel").agg(
        *sum_columns("spend", "conversions")
    )

    channel_weights = {
        settings.overfunded_channel: -1.0,
        settings.underfunded_channel: TOP_CHOICE_SHARE,
        settings.second_choice_channel: 1 - TOP_CHOICE_SHARE,
    }
    scope_window = Window.partitionBy("scope_region_id")
    weight = lookup("channel", channel_weights)
    reallocated_spend = (
        sum_if(F.col("channel") == settings.overfunded_channel, "spend").over(
            scope_window
        )
        * settings.reallocated_fraction
    )
    spend_delta = coalesce_zero(
        F.when(
            F.count(weight).over(scope_window) == len(channel_weights),
            weight * reallocated_spend,
        )
    )
    return channel_mix.select(
        "scope_region_id",
        "channel",
        F.col("spend").cast(MONEY),
        roi("conversions", "spend", settings).alias("roi"),
        percent("spend", F.sum("spend").over(scope_window)).alias("current_share_pct"),
        percent(F.col("spend") + spend_delta, F.sum("spend").over(scope_window)).alias(
            "recommended_share_pct"
        ),
    )


def voice_vs_market_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each promoted brand's share of total spend and of total units; a positive gap means over-investment."""
    star = open_star(spark, source)
    spend = star.spend().groupBy("product_id").agg(*sum_columns("spend"))
    units = (
        star.prescriptions()
        .groupBy("product_id")
        .agg(F.sum("units_prescribed").alias("units"))
    )
    brands = with_portfolio_totals(
        star, union_by_name([spend, units]), "spend", "units"
    ).dropna(subset=["spend", "units"])
    spend_cols = ("spend", "all_spend")
    unit_cols = ("units", "all_units")
    return brands.select(
        "product_id",
        "brand_name",
        "lifecycle_stage",
        percent(*spend_cols, 1).alias("share_of_voice_pct"),
        percent(*unit_cols, 1).alias("share_of_market_pct"),
        percent_gap(spend_cols, unit_cols, 1).alias("voice_minus_market"),
    )


def regional_voice_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each brand's share of TTM spend with its share of TTM units within each region.

    Only known brands and regions are included. A brand with spend but no sales in a region, or vice versa,
    is kept with a share of 0, since those are the largest gaps.
    """
    star = open_star(spark, source)
    ttm = star.calendar.ttm
    keys = ["region_id", "product_id"]
    doctor_product_totals = (
        star.prescriptions(ttm)
        .groupBy("doctor_id", "product_id")
        .agg(*sum_columns("units_prescribed"))
    )
    sales = activity.join_doctor_geography(star, doctor_product_totals).select(
        *keys, "units_prescribed"
    )
    spend = star.spend(ttm).join(star.regions, "region_id").select(*keys, "spend")
    totals = union_by_name([sales, spend]).groupBy(*keys)
    totals = totals.agg(
        sum_or_zero("spend").alias("spend"),
        sum_or_zero("units_prescribed").alias("units"),
    )
    voice_share, market_share = (
        percent(name, F.sum(name).over(Window.partitionBy("region_id")))
        for name in ("spend", "units")
    )
    return totals.join(star.products, "product_id").select(
        *keys,
        "spend",
        "units",
        voice_share.alias("share_of_voice_pct"),
        market_share.alias("share_of_market_pct"),
        (voice_share - market_share).alias("voice_minus_market"),
    )


def campaign_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's funnel metrics, ROI and spend booked outside its flight dates."""
    star = open_star(spark, source)
    is_off_flight = (F.col("month_id") < F.col("start_month_id")) | (
        F.col("month_id") > F.col("end_month_id")
    )
    campaign_spend = star.spend().drop("product_id").join(star.campaigns, "campaign_id")
    # Union the campaigns instead of outer joining them to the spend, so Spark can split a skewed campaign's partition.
    combined = union_by_name([campaign_spend, star.campaigns])
    campaigns = combined.groupBy("campaign_id", "channel").agg(
        *(sum_or_zero(name).alias(name) for name in ("spend", "leads", "conversions")),
        coalesce_zero(sum_if(is_off_flight, "spend")).alias("off_flight_spend"),
    )
    return campaigns.select(
        "campaign_id",
        "channel",
        "spend",
        "leads",
        "conversions",
        percent("conversions", "leads").alias("lead_conversion_pct"),
        roi("conversions", "spend", star.settings).alias("roi"),
        ratio("spend", "conversions").alias("cost_per_conversion"),
        "off_flight_spend",
    )


def acquisition_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return TTM spend per unit, per new patient and per new prescriber for each brand and region.

    A prescriber is new if their first closed month with positive units of the brand falls in the TTM period.
    """
    star = open_star(spark, source)
    ttm = star.calendar.ttm
    keys = ["product_id", "region_id"]
    prescriptions = star.prescriptions(star.calendar.closed)
    doctor_product_totals = prescriptions.groupBy("doctor_id", "product_id").agg(
        sum_if(in_months(ttm), "units_prescribed").alias("units"),
        sum_if(in_months(ttm), "new_patient_count").alias("new_patients"),
        F.min(F.when(F.col("units_prescribed") > 0, F.col("month_id"))).alias(
            "first_month"
        ),
    )
    spend = star.spend(ttm).join(star.regions, "region_id").select(*keys, "spend")
    sales_and_spend = union_by_name(
        [
            activity.join_doctor_geography(
                star, doctor_product_totals.dropna(subset="units")
            ),
            spend,
        ]
    )
    totals = sales_and_spend.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in ("spend", "units", "new_patients")),
        F.count_if(in_months(ttm, "first_month")).alias("new_prescribers"),
    )
    return totals.join(star.products.select("product_id"), "product_id").withColumns(
        {
            "cost_per_rx": ratio("spend", "units"),
            "cost_per_new_patient": ratio("spend", "new_patients"),
            "cost_per_new_prescriber": ratio("spend", "new_prescribers"),
        }
    )
