"""Publish the executive dashboard's four small CSV extracts and its doctor drill-through table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import MONEY, crore, sum_or_zero, sum_columns
from rxbeat.functions.dates import in_months
from rxbeat.operators.combine import union_by_name
from rxbeat.plans import calls
from rxbeat.plans.segments import load_doctor_profiles, segment_doctors
from rxbeat.session import map_concurrently
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import PRESCRIPTIONS
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import publish, publish_table

# Maps each extract name to its (item, label, value) columns.
_EXTRACT_SUMMARY_COLUMNS = {
    "monthly_portfolio": ("month_id", None, "revenue_cr"),
    "product_summary": ("product_id", "brand_name", "revenue_cr"),
    "region_summary": ("region_id", "region_name", "revenue_cr"),
    "kpis": ("kpi", None, "value"),
}


def build_extract_tables(star: Star) -> dict[str, DataFrame]:
    """Build all four extracts from a single scan of the prescriptions."""
    keys = ["month_id", "product_id", "doctor_id"]
    totals_df = pin(
        star.prescriptions()
        .groupingSets([keys[:2], keys[2:]], *keys)
        .agg(*sum_columns("revenue"))
    )
    revenue_aggs = [
        F.sum("revenue").cast(MONEY).alias("revenue"),
        crore(F.sum("revenue")).alias("revenue_cr"),
    ]

    months_df = (
        totals_df.filter(in_months(star.calendar.closed))
        .groupBy("month_id")
        .agg(*revenue_aggs)
    )
    products_df = star.products.join(
        totals_df.groupBy("product_id").agg(*revenue_aggs), "product_id", "left"
    )
    regions_df = (
        activity.join_doctor_geography(star, totals_df)
        .groupBy("region_id")
        .agg(*revenue_aggs)
    )
    regions_df = star.regions.select("region_id", "region_name", "zone_name").join(
        regions_df, "region_id"
    )
    kpi_specs = {
        "annual_revenue_cr": (
            months_df.orderBy(F.desc("month_id")).limit(12),
            crore(sum_or_zero("revenue")),
        ),
        "total_products": (products_df, F.count("*")),
        "total_regions": (regions_df, F.count("*")),
    }
    kpis_df = union_by_name(
        df.agg(F.lit(name).alias("kpi"), agg_expr.cast("double").alias("value"))
        for name, (df, agg_expr) in kpi_specs.items()
    )
    return {
        "monthly_portfolio": months_df,
        "product_summary": products_df,
        "region_summary": regions_df,
        "kpis": kpis_df,
    }


def dashboard_extracts(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish revenue by month, brand and region plus three headline KPIs as CSV, and return a summary."""
    release = publish(
        spark, target, build_extract_tables(open_star(spark, source)), "csv"
    )
    return union_by_name(
        release.read(name).select(
            F.lit(name).alias("extract_name"),
            F.col(item_column).cast("string").alias("item"),
            (F.col(label_column) if label_column else F.lit(None).cast("string")).alias(
                "label"
            ),
            F.col(value_column).alias("value"),
        )
        for name, (
            item_column,
            label_column,
            value_column,
        ) in _EXTRACT_SUMMARY_COLUMNS.items()
    )


def _build_doctor_details(star: Star) -> DataFrame:
    profiles_df = load_doctor_profiles(star, with_calls=True)
    steps = (lambda df, settings: pin(segment_doctors(df, settings)), calls.prioritise)
    doctors_df, scored_df = map_concurrently(
        star.spark, lambda step: step(profiles_df, star.settings), steps
    )
    plans_df = calls.with_planned_calls(scored_df).select(
        "doctor_id", "opportunity_score", "priority_tier", "planned_calls"
    )
    # Each doctor's collected list is bounded by the number of brands in the catalogue.
    brands = activity.get_brand_prescriptions(star, star.calendar.ttm).groupBy(
        "doctor_id"
    )
    brands = brands.agg(
        F.collect_list(F.struct("product_id", F.col("revenue").cast(MONEY))).alias(
            "brands"
        )
    )
    doctors_df = doctors_df.join(
        star.doctors.select("doctor_id", "doctor_name"), "doctor_id"
    )
    doctors_df = doctors_df.join(plans_df, "doctor_id", "left").join(
        brands, "doctor_id", "left"
    )
    array_type = f"array<struct<product_id: bigint, revenue: {MONEY}>>"
    total = F.array(F.struct(F.lit(None), "ttm_revenue")).cast(array_type)
    return doctors_df.select(
        "*",
        F.inline(F.coalesce(F.concat(total, F.col("brands").cast(array_type)), total)),
    ).select(
        "doctor_id",
        "product_id",
        "doctor_name",
        "specialty",
        "territory_id",
        "region_id",
        "potential_tier",
        "value_tier",
        F.col("segment").alias("segment_name"),
        "action",
        "opportunity_score",
        "priority_tier",
        F.col("revenue").alias("ttm_revenue"),
        "ttm_calls",
        "planned_calls",
        "white_space_value",
    )


def doctor_drillthrough(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    region_id: int | None = None,
    segment_name: str | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Publish ``doctor_detail`` with each doctor's segment, action, score, tier, calls and white space.

    Each doctor has one total TTM revenue row with a null ``product_id``, plus one row per known brand
    prescribed. Region, score, tier and planned calls are null for doctors without a matching geography.
    The full table is always published; the region, segment and product filters apply only to the returned rows.
    """
    star = open_star(spark, source).summed_by_year(PRESCRIPTIONS)
    details_df = publish_table(target, "doctor_detail", _build_doctor_details(star))
    for column, value in {
        "region_id": region_id,
        "segment_name": segment_name,
        "product_id": product_id,
    }.items():
        if value is not None:
            details_df = details_df.filter(F.col(column) == value)
    return details_df
