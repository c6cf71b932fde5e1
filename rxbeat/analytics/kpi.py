"""Semantic layer: one lazy view per business entity, used by other reports and ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import MONEY, crore, percent, ratio, sum_columns
from rxbeat.functions.dates import in_months, month_number
from rxbeat.functions.measures import (
    gross_margin,
    growth_pct,
    roi,
    roi_status,
    share_pct,
)
from rxbeat.operators.combine import with_scalars, with_totals
from rxbeat.operators.layout import by_doctor
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.sources.periods import Calendar
from rxbeat.sources.schema import PRESCRIPTIONS
from rxbeat.sources.star import Source, open_star


def _period_columns(calendar: Calendar) -> list[Column]:
    band = F.when(in_months(calendar.ttm), "TTM").when(in_months(calendar.py), "PY")
    return [
        month_number(calendar.closed[::-1]).alias("recency_rank"),
        band.alias("period_band"),
    ]


def period_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each closed month's recency rank and TTM or PY band, as a lookup table for SQL joins."""
    star = open_star(spark, source)
    return star.closed_months.select("month_id", *_period_columns(star.calendar))


def rx_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich prescriptions with margin and product, doctor, geography and calendar attributes.

    This denormalized table is intended for ad-hoc analysis. Rows with an unknown product or month,
    or an unplaced doctor, lack dimension attributes and are excluded.
    """
    star = open_star(spark, source)
    prescriptions = star.table(PRESCRIPTIONS, layout=by_doctor).join(
        star.placed_doctors, "doctor_id"
    )
    prescriptions = prescriptions.join(star.products, "product_id")
    return prescriptions.join(star.months, "month_id").select(
        "rx_id",
        "doctor_id",
        "product_id",
        "month_id",
        "units_prescribed",
        "revenue",
        "new_patient_count",
        gross_margin("units_prescribed").alias("margin"),
        "brand_name",
        "ta_name",
        "lifecycle_stage",
        "specialty",
        "kol_flag",
        "territory_id",
        "region_id",
        "region_name",
        "zone_name",
        "cal_year",
        "cal_quarter",
        "month_num",
        "fiscal_year",
    )


def doctor_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Return TTM sales and call KPIs for each placed doctor.

    Totals default to 0. Units per call is null unless the doctor has both calls and prescriptions.
    """
    star = open_star(spark, source)
    measures = ["ttm_revenue", "ttm_units", "ttm_new_patients", "ttm_calls"]
    profile_cols = [
        "doctor_id",
        "specialty",
        "patient_panel_size",
        "region_id",
        "region_name",
        "zone_name",
    ]
    return (
        star.placed_doctors.join(
            activity.get_ttm_sales_by_doctor(star), "doctor_id", "left"
        )
        .join(activity.get_ttm_calls_by_doctor(star), "doctor_id", "left")
        .select(
            *profile_cols,
            *measures,
            ratio("ttm_units", "ttm_calls", 2).alias("rx_per_call"),
        )
        .fillna(0, measures)
    )


def doctor_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return panel size, TTM activity and geography for all doctors, including unplaced ones."""
    star = open_star(spark, source)
    geography = star.placed_territories.select("territory_id", "region_id", "zone_name")
    profile_cols = [
        "doctor_id",
        "specialty",
        "patient_panel_size",
        "territory_id",
        "region_id",
        "zone_name",
    ]
    doctors = activity.get_doctor_ttm_activity(star).join(
        geography, "territory_id", "left"
    )
    return doctors.select(*profile_cols, "ttm_units", "ttm_revenue", "ttm_calls")


def territory_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rep, panel size, all-time coverage and TTM revenue for each territory in a known region.

    A doctor is covered if any rep has ever called on them. Territories without a rep or without
    doctors are retained, with nulls for the missing attributes.
    """
    star = open_star(spark, source)
    calls = star.calls().groupBy("doctor_id").agg(F.sum("calls_made").alias("calls"))
    doctors = with_totals(
        star.doctors, "doctor_id", calls, activity.get_ttm_sales_by_doctor(star)
    )
    totals = doctors.groupBy("territory_id").agg(
        F.count("*").alias("n_doctors"),
        F.sum("patient_panel_size").alias("total_panel"),
        F.count_if(F.col("calls") > 0).alias("doctors_covered"),
        F.sum("calls").alias("total_calls"),
        F.sum("ttm_revenue").cast(MONEY).alias("ttm_revenue"),
    )
    territories = activity.with_rep(
        star, star.placed_territories, "rep_name", "employment_status"
    )
    territories = territories.join(totals, "territory_id", "left")
    return territories.fillna(
        0, ["doctors_covered", "total_calls", "ttm_revenue"]
    ).select(
        "territory_id",
        "region_id",
        "region_name",
        "zone_name",
        "city",
        "urbanicity_tier",
        "rep_id",
        "rep_name",
        "employment_status",
        "n_doctors",
        "total_panel",
        "doctors_covered",
        percent("doctors_covered", "n_doctors", 1).alias("coverage_pct"),
        "total_calls",
        "ttm_revenue",
    )


def product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each brand's TTM revenue, units, margin and growth, with nulls for a period without sales."""
    star = open_star(spark, source)
    return star.products.join(
        activity.get_year_over_year_sales(star, "product_id"), "product_id", "left"
    ).select(
        "product_id",
        "brand_name",
        "molecule",
        "ta_name",
        "lifecycle_stage",
        "ttm_revenue",
        "py_revenue",
        "ttm_units",
        gross_margin("ttm_units").alias("ttm_margin"),
        growth_pct("ttm_revenue", "py_revenue", 1).alias("yoy_growth_pct"),
    )


def region_market_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return TTM unit market share for each region and therapeutic area where we have sales."""
    star = open_star(spark, source)
    market = activity.aggregate_market_by_year(star, star.calendar.ttm)
    totals = market.groupBy("region_id", "ta_name").agg(
        *sum_columns("our_units", "competitor_units")
    )
    active_markets = totals.dropna(subset="our_units").fillna(0, "competitor_units")
    return active_markets.join(star.regions, "region_id").select(
        "region_id",
        "ta_name",
        "region_name",
        "zone_name",
        "our_units",
        "competitor_units",
        share_pct("our_units", "competitor_units", 1).alias("market_share_pct"),
    )


def marketing_roi(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's all-time spend, funnel metrics, ROI, budget share and ROI status."""
    star = open_star(spark, source)
    return activity.aggregate_by_channel(star).select(
        "channel",
        F.col("spend").alias("total_spend"),
        F.col("leads").alias("total_leads"),
        F.col("conversions").alias("total_conversions"),
        roi("conversions", "spend", star.settings, 2).alias("roi"),
        ratio("spend", "conversions", 0).alias("cost_per_conversion"),
        percent("spend", F.sum("spend").over(unpartitioned_window()), 1).alias(
            "budget_share_pct"
        ),
        roi_status(roi("conversions", "spend", star.settings)).alias("roi_status"),
    )


def monthly_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Return portfolio totals and the period band for every closed month, with 0 for months without sales."""
    star = open_star(spark, source)
    measures = ["revenue", "units", "new_patients"]
    monthly_sales = activity.get_monthly_sales(star).fillna(0, measures)
    return monthly_sales.select(
        "month_id",
        "month_date",
        "cal_year",
        "cal_quarter",
        "fiscal_year",
        *_period_columns(star.calendar),
        *measures,
    )


def data_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row of record counts and total revenue as a post-load sanity check."""
    star = open_star(spark, source)
    sales = star.prescriptions().agg(
        F.count("*").alias("prescription_rows"),
        crore(F.sum("revenue"), 0).cast("bigint").alias("total_revenue_cr"),
    )
    return with_scalars(star.doctors.agg(F.count("*").alias("doctors")), sales)
