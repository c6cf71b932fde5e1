"""Base aggregations shared by the reports.

Each fact table is aggregated before being joined to another, so join fan-out never inflates
the measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import MONEY, sum_if, sum_columns
from rxbeat.functions.dates import in_months
from rxbeat.operators.combine import union_by_name, with_totals
from rxbeat.operators.layout import repartition_by_size
from rxbeat.sources.periods import Months
from rxbeat.sources.star import Star


def get_ttm_sales_by_doctor(star: Star) -> DataFrame:
    prescriptions = star.prescriptions(star.calendar.ttm)
    return prescriptions.groupBy("doctor_id").agg(
        F.sum("revenue").alias("ttm_revenue"),
        F.sum("units_prescribed").alias("ttm_units"),
        F.sum("new_patient_count").alias("ttm_new_patients"),
    )


def get_ttm_calls_by_doctor(star: Star) -> DataFrame:
    return (
        star.calls(star.calendar.ttm)
        .groupBy("doctor_id")
        .agg(F.sum("calls_made").alias("ttm_calls"))
    )


def get_year_over_year_sales(
    star: Star, *keys: str, rows: DataFrame | None = None
) -> DataFrame:
    """Return TTM and PY revenue and units per key, with nulls for a period without prescriptions.

    ``rows`` holds the prescriptions to aggregate and defaults to all prescriptions in those two years.
    """
    in_ttm = in_months(star.calendar.ttm)
    in_py = in_months(star.calendar.py)
    if rows is None:
        rows = star.prescriptions(star.calendar.two_years)
    return rows.groupBy(*keys).agg(
        sum_if(in_ttm, "revenue").cast(MONEY).alias("ttm_revenue"),
        sum_if(in_py, "revenue").cast(MONEY).alias("py_revenue"),
        sum_if(in_ttm, "units_prescribed").alias("ttm_units"),
        sum_if(in_py, "units_prescribed").alias("py_units"),
    )


def get_monthly_sales(star: Star) -> DataFrame:
    """Return ``revenue``, ``units`` and ``new_patients`` per closed month, null if it has no prescriptions."""
    prescriptions = star.prescriptions(star.calendar.closed)
    totals = prescriptions.groupBy("month_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units_prescribed").alias("units"),
        F.sum("new_patient_count").alias("new_patients"),
    )
    return star.closed_months.join(totals, "month_id", "left")


def get_brand_prescriptions(star: Star, months: Months | None = None) -> DataFrame:
    """Return prescriptions for known products, with their ``ta_name``."""
    return star.prescriptions(months).join(
        star.products.select("product_id", "ta_name"), "product_id"
    )


def filter_known_doctors(star: Star, rows: DataFrame) -> DataFrame:
    return rows.join(star.doctors.select("doctor_id"), "doctor_id")


def get_doctor_ttm_activity(star: Star) -> DataFrame:
    """Return every doctor with TTM revenue, units, new patients and calls, defaulting to 0."""
    return with_totals(
        star.doctors,
        "doctor_id",
        get_ttm_sales_by_doctor(star),
        get_ttm_calls_by_doctor(star),
    )


def get_doctor_history(star: Star) -> DataFrame:
    """Return each doctor's territory, panel size, and all-time and TTM activity (0 if none), in one scan per fact."""
    in_ttm = in_months(star.calendar.ttm)
    prescriptions = star.prescriptions()
    calls = star.calls()
    sales = prescriptions.groupBy("doctor_id").agg(
        F.sum("units_prescribed").alias("total_units"),
        sum_if(in_ttm, "units_prescribed").alias("ttm_units"),
        sum_if(in_ttm, "revenue").cast(MONEY).alias("ttm_revenue"),
    )
    call_totals = calls.groupBy("doctor_id").agg(
        F.sum("calls_made").alias("total_calls"),
        sum_if(in_ttm, "calls_made").alias("ttm_calls"),
        F.count("*").alias("call_reports"),
    )
    doctors = star.doctors.select("doctor_id", "territory_id", "patient_panel_size")
    return with_totals(doctors, "doctor_id", sales, call_totals)


def get_competitor_rows(star: Star, months: Months) -> DataFrame:
    """Return competitor prescriptions in known therapeutic areas."""
    return star.competitor_rx(months).join(star.products, "ta_name", "left_semi")


def get_market_rows(star: Star, months: Months) -> DataFrame:
    """Union own and competitor prescriptions in known therapeutic areas so one aggregation can sum both.

    Own rows populate ``product_id``, ``our_units`` and ``revenue``; competitor rows populate ``competitor_units``.
    The other source's columns are null, so a null sum means that source has no rows.
    """
    own_rx = get_brand_prescriptions(star, months).withColumnRenamed(
        "units_prescribed", "our_units"
    )
    competitor_rx = get_competitor_rows(star, months)
    keys = ("doctor_id", "ta_name", "month_id")
    return union_by_name(
        [
            own_rx.select(*keys, "product_id", "our_units", "revenue"),
            competitor_rx.select(*keys, "competitor_units"),
        ]
    )


def join_doctor_geography(star: Star, rows: DataFrame) -> DataFrame:
    """Filter to placed doctors and add their ``territory_id``, ``region_id`` and ``zone_name``."""
    return rows.join(
        star.placed_doctors.select(
            "doctor_id", "territory_id", "region_id", "zone_name"
        ),
        "doctor_id",
    )


def aggregate_market_by_year(star: Star, months: Months, *keys: str) -> DataFrame:
    """Aggregate ``get_market_rows`` by placed doctor, therapeutic area, year and ``keys``, and add geography.

    ``months`` must be TTM, PY or both. Each total's ``month_id`` is the last month of its year.
    """
    market = repartition_by_size(
        get_market_rows(star, months).filter("doctor_id IS NOT NULL"), "doctor_id"
    )
    grouped = market.groupBy(
        "doctor_id", "ta_name", *keys, star.calendar.year_end().alias("month_id")
    )
    return join_doctor_geography(
        star, grouped.agg(*sum_columns("our_units", "revenue", "competitor_units"))
    )


def with_rep(star: Star, territories: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from each territory's assigned rep. ``rep_id`` becomes null if no rep matches."""
    reps = star.reps.select("rep_id", F.col("rep_id").alias("_known_rep"), *columns)
    return (
        territories.join(reps, "rep_id", "left")
        .drop("rep_id")
        .withColumnRenamed("_known_rep", "rep_id")
    )


def aggregate_by_channel(
    star: Star, months: Months | None = None, *keys: str
) -> DataFrame:
    """Sum spend, leads and conversions for known campaigns by channel and any additional ``keys``."""
    spend = star.spend(months).join(
        star.campaigns.select("campaign_id", "channel"), "campaign_id"
    )
    return spend.groupBy("channel", *keys).agg(
        *sum_columns("spend", "leads", "conversions")
    )
