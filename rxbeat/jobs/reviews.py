"""Management reports: the diagnostic of flat growth, and the register that sizes the growth opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import (
    activity,
    brands,
    coverage,
    effort,
    market,
    marketing,
    targeting,
    trends,
)
from rxbeat.functions.arithmetic import (
    crore,
    coalesce_zero,
    integer_divide,
    sum_columns,
)
from rxbeat.functions.measures import growth_pct, roi
from rxbeat.operators.combine import union_by_name, with_scalars, with_totals
from rxbeat.plans import opportunity
from rxbeat.plans.segments import load_doctor_profiles, build_doctor_segments
from rxbeat.session import map_concurrently
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import COMPETITOR_RX, PRESCRIPTIONS, SPEND
from rxbeat.sources.scratch import pin, stage
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import Draft, Release


def _build_headline(star: Star, figures: Release) -> DataFrame:
    """Build the headline KPI row. Metrics already in a figure's table are read from it to keep the two consistent."""
    revenue = activity.get_year_over_year_sales(star).select(
        crore(coalesce_zero("ttm_revenue")).alias("annual_revenue_cr"),
        growth_pct(coalesce_zero("ttm_revenue"), "py_revenue").alias("yoy_pct"),
    )
    curve = figures.read("revenue_concentration")
    top_quintile_cutoff = curve.filter(
        F.col("doctor_rank") == curve.agg(integer_divide(F.count("*"), 5) + 1).scalar()
    )
    underserved = figures.read("territory_coverage").filter("underserved")
    return with_scalars(
        revenue,
        top_quintile_cutoff.select(F.col("cum_revenue_pct").alias("top20_revenue_pct")),
        star.spend().agg(
            roi(F.sum("conversions"), F.sum("spend"), star.settings).alias(
                "blended_roi"
            )
        ),
        underserved.agg(
            F.count("*").alias("underserved_territories"),
            F.avg("coverage_pct").alias("underserved_avg_coverage_pct"),
        ),
        figures.read("effort_gap").agg(
            F.count_if("white_space").alias("white_space_doctors")
        ),
    )


def _summarize_sales(star: Star) -> DataFrame:
    """Aggregate prescriptions in one pass by doctor and year (flagged ``per_doctor``) and by brand, month and zone."""
    df = star.prescriptions().join(
        star.placed_doctors.select("doctor_id", "zone_name"), "doctor_id", "left"
    )
    doctor_keys = ["doctor_id", "year_end"]
    brand_keys = ["product_id", "month_id", "zone_name"]
    df = df.withColumn("year_end", star.calendar.year_end())
    grouped = df.groupingSets([doctor_keys, brand_keys], *doctor_keys, *brand_keys)
    return grouped.agg(
        (F.grouping("doctor_id") == 0).alias("per_doctor"),
        *sum_columns(*PRESCRIPTIONS.measures),
    )


def _summarize_competitor_units(star: Star) -> DataFrame:
    df = activity.join_doctor_geography(
        star, activity.get_competitor_rows(star, star.calendar.closed)
    )
    return df.groupBy("zone_name", "ta_name", "month_id").agg(
        *sum_columns("competitor_units")
    )


def diagnostic_report(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish the tables behind the ten figures of the commercial diagnostic, and return its ``headline`` row.

    Each fact table is read once, and only its aggregate is materialized for reuse across the figures.
    """
    star = open_star(spark, source)
    campaigns = star.spend().groupBy("campaign_id").agg(*sum_columns(*SPEND.measures))
    sales, competitor_units, spend = map_concurrently(
        spark,
        stage,
        [_summarize_sales(star), _summarize_competitor_units(star), campaigns],
    )
    doctor_sales = sales.filter("per_doctor").withColumn("month_id", F.col("year_end"))
    doctors = pin(
        activity.get_doctor_history(star.replacing({PRESCRIPTIONS: doctor_sales}))
    )
    portfolio = star.replacing(
        {PRESCRIPTIONS: sales.filter("NOT per_doctor"), SPEND: spend}
    )
    brand_sales = activity.get_brand_prescriptions(portfolio).withColumnRenamed(
        "units_prescribed", "our_units"
    )
    builders = {
        "revenue_trend": lambda: trends.revenue_trend(spark, portfolio),
        "brand_growth": lambda: brands.brand_growth(spark, portfolio),
        "lifecycle_revenue": lambda: trends.lifecycle_revenue_matrix(spark, portfolio),
        "revenue_concentration": lambda: targeting.compute_concentration_curve(doctors),
        "effort_gap": lambda: effort.compute_effort_gap(doctors),
        "effort_correlation": lambda: effort.compute_call_correlations(doctors),
        "diminishing_returns": lambda: effort.compute_returns_by_quantile(
            doctors, "ttm_calls", "ttm_units"
        ),
        "territory_coverage": lambda: coverage.compute_territory_coverage(doctors),
        "channel_roi": lambda: marketing.channel_roi(spark, portfolio),
        "share_trend": lambda: market.compute_share_trend(
            star,
            union_by_name([brand_sales.dropna(subset="zone_name"), competitor_units]),
        ),
    }
    draft = Draft(spark, target)
    draft.replace_each(builders)
    draft.replace("headline", _build_headline(portfolio, draft))
    draft.commit()
    return draft.read("headline")


def opportunity_register(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    segments: Location | None = None,
) -> DataFrame:
    """Publish the value of the three growth levers as CSV, with the market, region, brand and channel tables.

    White-space values are read from the ``doctor_segments`` table published at ``segments``, so the
    register and region tables match the segments sent to the field team. If ``segments`` is omitted,
    they are built first and published with the register.
    """
    star = open_star(spark, source).summed_by_year(
        PRESCRIPTIONS, ttm_only=[COMPETITOR_RX, SPEND]
    )
    doctors, draft = load_doctor_profiles(star), Draft(spark, target)
    if segments is None:
        draft.replace("doctor_segments", build_doctor_segments(doctors, star.settings))
    segments_df = (draft if segments is None else Release(spark, segments)).read(
        "doctor_segments"
    )
    doctors = with_totals(
        doctors, "doctor_id", segments_df.select("doctor_id", "white_space_value")
    )
    builders = {
        "opportunity_register": lambda: opportunity.build_opportunity_register(
            opportunity.compute_lever_values(star, segments_df)
        ),
        "market_by_area": lambda: market.market_by_area(spark, star),
        "region_quadrant": lambda: opportunity.build_region_quadrant(star, doctors),
        "product_matrix": lambda: brands.product_matrix(spark, star),
        "channel_reallocation": lambda: marketing.channel_reallocation(spark, star),
    }
    draft.replace_each(builders, "csv")
    draft.commit()
    return draft.read("opportunity_register")
