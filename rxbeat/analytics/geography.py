"""Revenue and coverage by region, by zone and across the full sales hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import (
    MONEY,
    crore,
    percent,
    ratio,
    sum_if,
    sum_or_zero,
    sum_columns,
)
from rxbeat.functions.dates import in_months
from rxbeat.functions.measures import (
    coverage_rag,
    gross_margin,
    growth_pct,
    roi,
    share_pct,
)
from rxbeat.operators.combine import create_literal_df, union_by_name, with_totals
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.sources.star import Source, Star, open_star


def _roll_up_zones(
    df: DataFrame, lower_levels: list[str], *measures: Column
) -> DataFrame:
    """Roll up ``zone_name`` and the levels below it, marking the national row with ``is_total``.

    Spark emits no grand total for empty input, so a placeholder row is added and its null zone is filtered out.
    """
    placeholder = create_literal_df(
        df.sparkSession, [{"zone_name": None}], "zone_name string"
    )
    rollup = union_by_name([df, placeholder]).rollup("zone_name", *lower_levels)
    totals = rollup.agg((F.grouping("zone_name") == 1).alias("is_total"), *measures)
    return totals.filter(F.col("is_total") | F.col("zone_name").isNotNull())


def regional_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank regions with sales in any closed month by TTM revenue, with growth and share of national revenue."""
    star = open_star(spark, source)
    doctor_sales = activity.get_year_over_year_sales(
        star, "doctor_id", rows=star.prescriptions(star.calendar.closed)
    )
    regions = activity.join_doctor_geography(star, doctor_sales).groupBy("region_id")
    regions = regions.agg(
        F.sum("ttm_revenue").alias("ttm"), F.sum("py_revenue").alias("py")
    )
    return regions.join(star.regions, "region_id").select(
        "region_id",
        "region_name",
        "zone_name",
        crore("ttm", 1).alias("ttm_rev_cr"),
        growth_pct("ttm", "py", 1).alias("yoy_growth_pct"),
        F.rank()
        .over(unpartitioned_window().orderBy(F.desc_nulls_last("ttm")))
        .alias("revenue_rank"),
        percent("ttm", F.sum("ttm").over(unpartitioned_window()), 1).alias(
            "pct_of_national"
        ),
    )


def zone_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return TTM revenue and prescriber counts per zone, plus a national total labelled ALL ZONES."""
    star = open_star(spark, source)
    # Each doctor belongs to one zone, so counting per-doctor rows avoids a distinct count over prescriptions.
    doctor_sales = activity.join_doctor_geography(
        star, activity.get_ttm_sales_by_doctor(star)
    )
    zones = _roll_up_zones(
        doctor_sales,
        [],
        crore(F.sum("ttm_revenue"), 1).alias("ttm_rev_cr"),
        F.count("doctor_id").alias("active_doctors"),
    )
    return zones.fillna("ALL ZONES", "zone_name").select(
        "is_total", "zone_name", "ttm_rev_cr", "active_doctors"
    )


def geography_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Return TTM coverage and revenue per rep at the national, zone, region and territory levels.

    Ratios are computed from each level's own totals. A rep assigned to multiple territories is counted once.
    """
    star = open_star(spark, source)
    doctors = activity.get_doctor_ttm_activity(star)
    totals = doctors.groupBy("territory_id").agg(
        F.count("*").alias("doctors"),
        F.count_if(F.col("ttm_calls") > 0).alias("doctors_covered"),
        F.sum("ttm_revenue").alias("ttm_revenue"),
    )
    rollup = _roll_up_zones(
        activity.with_rep(star, star.placed_territories).join(
            totals, "territory_id", "left"
        ),
        ["region_id", "territory_id"],
        sum_or_zero("doctors").alias("doctors"),
        sum_or_zero("doctors_covered").alias("doctors_covered"),
        sum_or_zero("ttm_revenue").cast(MONEY).alias("ttm_revenue"),
        F.count_distinct("rep_id").alias("reps"),
    )
    geo_level = (
        F.when(F.col("is_total"), "nation")
        .when(F.col("region_id").isNull(), "zone")
        .when(F.col("territory_id").isNull(), "region")
        .otherwise("territory")
    )
    coverage = percent("doctors_covered", "doctors")
    return rollup.select(
        geo_level.alias("geo_level"),
        "zone_name",
        "region_id",
        "territory_id",
        "doctors",
        "doctors_covered",
        "ttm_revenue",
        "reps",
        coverage.alias("coverage_pct"),
        coverage_rag(coverage).alias("coverage_rag"),
        ratio("ttm_revenue", "reps").alias("revenue_per_rep"),
    )


def _aggregate_market_by_region(star: Star) -> DataFrame:
    in_ttm = in_months(star.calendar.ttm)
    in_py = in_months(star.calendar.py)
    market = activity.aggregate_market_by_year(
        star, star.calendar.two_years, "product_id"
    )
    brand_totals = market.groupBy("region_id", "product_id").agg(
        sum_if(in_ttm, "revenue").alias("ttm_revenue"),
        sum_if(in_py, "revenue").alias("py_revenue"),
        sum_if(in_ttm, "our_units").alias("units"),
        sum_if(in_ttm, "competitor_units").alias("competitor_units"),
    )
    with_prices = brand_totals.join(star.products, "product_id", "left")
    return with_prices.select(
        *brand_totals.columns, gross_margin("units").alias("margin")
    )


def _aggregate_effort_by_region(star: Star) -> DataFrame:
    calls = (
        star.calls(star.calendar.ttm)
        .groupBy("doctor_id")
        .agg(*sum_columns("calls_planned", "calls_made"))
    )
    doctors = with_totals(star.placed_doctors, "doctor_id", calls)
    return doctors.groupBy("region_id").agg(
        F.count("*").alias("doctors"),
        F.count_if(F.col("calls_made") > 0).alias("doctors_covered"),
        *sum_columns("calls_planned", "calls_made"),
    )


def commercial_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return TTM sales, market, field force and marketing KPIs at the region, zone and national levels.

    Sales include only known brands and placed doctors, so margin and share use the same base
    as revenue. Market size is valued at our own average price. Subtotal rows have a null region,
    and the national total also has a null zone.
    """
    star = open_star(spark, source)
    spend = (
        star.spend(star.calendar.ttm)
        .groupBy("region_id")
        .agg(*sum_columns("spend", "conversions"))
    )
    region_measures = union_by_name(
        [_aggregate_market_by_region(star), _aggregate_effort_by_region(star), spend]
    ).join(star.regions, "region_id")
    revenue, units, competitor_units = map(
        sum_or_zero, ("ttm_revenue", "units", "competitor_units")
    )
    return _roll_up_zones(
        region_measures,
        ["region_id"],
        revenue.cast(MONEY).alias("ttm_revenue"),
        growth_pct(revenue, F.sum("py_revenue")).alias("yoy_growth_pct"),
        sum_or_zero("margin").cast(MONEY).alias("ttm_margin"),
        percent(F.sum("margin"), revenue).alias("margin_pct"),
        share_pct(units, competitor_units).alias("share_pct"),
        crore((units + competitor_units) * ratio(revenue, units)).alias(
            "market_size_cr"
        ),
        percent(F.sum("doctors_covered"), F.sum("doctors")).alias("coverage_pct"),
        percent(F.sum("calls_made"), F.sum("calls_planned")).alias("adherence_pct"),
        ratio(units, F.sum("calls_made")).alias("rx_per_call"),
        percent(sum_or_zero("spend"), revenue).alias("marketing_pct"),
        roi(F.sum("conversions"), F.sum("spend"), star.settings).alias("roi"),
    ).drop("is_total")
