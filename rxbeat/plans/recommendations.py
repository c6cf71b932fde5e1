"""Recommend one action per territory, brand and channel, ranked together by value.

The three levers of the opportunity register are allocated without double counting: the white space
of assigned doctors to territories, share recapture to brands, and the reallocation gain to the
channel that receives budget. All other actions are valued at 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.analytics.kpi import product_performance
from rxbeat.functions.arithmetic import crore, ratio
from rxbeat.functions.measures import (
    BREAK_EVEN_ROI,
    is_under_competitive_pressure,
    lookup,
    roi,
)
from rxbeat.operators.combine import union_by_name, with_scalars, with_totals
from rxbeat.operators.ranking import rank_rows, unpartitioned_window
from rxbeat.plans.calls import build_territory_plan, prioritise_doctors
from rxbeat.plans.opportunity import compute_reallocation_gain, share_recapture
from rxbeat.session import map_concurrently
from rxbeat.sources.schema import COMPETITOR_RX, PRESCRIPTIONS, SPEND
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star

TERRITORY_ACTIONS = {
    "deploy": "fill the vacancy",
    "reinforce": "add calls to priority doctors",
    "maintain": "re-split calls by priority",
    "trim": "re-split calls and release the surplus",
}
# Year-over-year growth or decline beyond this percentage triggers a brand action.
NOTABLE_GROWTH_PCT = 10


def _build_recommendations(
    df: DataFrame,
    scope: str,
    subject_columns: tuple[str, str],
    lever: str,
    action: Column,
    value: Column,
    evidence: Column,
) -> DataFrame:
    id_column, name_column = subject_columns
    return df.select(
        F.lit(scope).alias("scope"),
        F.col(id_column).cast("string").alias("subject_id"),
        F.col(name_column).alias("subject_name"),
        action.alias("action"),
        F.lit(lever).alias("lever"),
        F.greatest(value, F.lit(0.0)).alias("value_cr"),
        evidence.alias("evidence"),
    )


def _format_evidence(template: str, value: Column | str) -> Column:
    """Format ``value`` with ``template``. Return null for a null value so that ``concat_ws`` skips it."""
    return F.when(F.isnotnull(value), F.format_string(template, value))


def _recommend_for_territories(star: Star, territory_plan: DataFrame) -> DataFrame:
    plans = territory_plan.join(star.territories, "territory_id")
    evidence = F.format_string(
        "%d of %d doctors are top priority; %d calls made, %d required",
        "p1_doctors",
        "doctors",
        "current_calls",
        "required_calls",
    )
    action = lookup("action", TERRITORY_ACTIONS)
    value = F.col("white_space_cr")
    return _build_recommendations(
        plans,
        "territory",
        ("territory_id", "territory_name"),
        "white_space",
        action,
        value,
        evidence,
    )


def _recommend_for_brands(star: Star) -> DataFrame:
    sales = activity.join_doctor_geography(
        star, star.prescriptions(star.calendar.ttm).join(star.products, "product_id")
    )
    exposure = (
        sales.filter(is_under_competitive_pressure(star.settings))
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("exposed"))
    )
    brands = with_totals(product_performance(star.spark, star), "product_id", exposure)
    # Materialise first: a subquery would reuse the doctor shuffle above and stop Spark splitting a skewed territory.
    brands = with_scalars(
        brands, pin(share_recapture(star.spark, star).select("recapture_cr"))
    )
    value = F.col("recapture_cr") * ratio(
        "exposed", F.sum("exposed").over(unpartitioned_window())
    )
    growth = F.col("yoy_growth_pct")
    action = (
        F.when(value > 0, "defend share in the pressured market")
        .when(F.col("ttm_revenue").isNull(), "review the listing")
        .when(growth > NOTABLE_GROWTH_PCT, "back the growth")
        .when(growth < -NOTABLE_GROWTH_PCT, "manage the decline")
        .otherwise("hold")
    )
    evidence = F.concat_ws(
        "; ",
        _format_evidence("TTM revenue %.2f crore", crore("ttm_revenue")),
        _format_evidence("growth %+.1f%%", growth),
        _format_evidence("%.2f crore under pressure", crore("exposed")),
    )
    return _build_recommendations(
        brands,
        "brand",
        ("product_id", "brand_name"),
        "share_recapture",
        action,
        value,
        evidence,
    )


def _recommend_for_channels(star: Star) -> DataFrame:
    settings = star.settings
    channels = with_scalars(
        activity.aggregate_by_channel(star, star.calendar.ttm),
        compute_reallocation_gain(star),
    )
    has_gain = F.col("reallocation_cr") > 0
    channel_roi = roi("conversions", "spend", settings)
    receives_budget = has_gain & (F.col("channel") == settings.underfunded_channel)
    action = (
        F.when(receives_budget, f"take over budget from {settings.overfunded_channel}")
        .when(
            has_gain & (F.col("channel") == settings.overfunded_channel),
            f"cut by {settings.reallocated_fraction:.0%}",
        )
        .when(channel_roi < BREAK_EVEN_ROI, "review the spend")
        .otherwise("hold")
    )
    evidence = F.concat_ws(
        "; ",
        _format_evidence("TTM spend %.2f crore", crore("spend")),
        _format_evidence("return %.2f", channel_roi),
    )
    value = F.when(receives_budget, F.col("reallocation_cr"))
    return _build_recommendations(
        channels,
        "channel",
        ("channel", "channel"),
        "marketing_reallocation",
        action,
        value,
        evidence,
    )


def rank_recommendations(
    star: Star, get_territory_plan: Callable[[], DataFrame]
) -> DataFrame:
    """Build ``field_recommendations``, computing the territory, brand and channel actions concurrently."""
    recommenders = (
        lambda star: _recommend_for_territories(star, get_territory_plan()),
        _recommend_for_brands,
        _recommend_for_channels,
    )
    actions = union_by_name(
        map_concurrently(
            star.spark, lambda recommend: pin(recommend(star)), recommenders
        )
    )
    ranked = rank_rows(
        actions, "value_cr", descending=True, ties=["scope", "subject_id"]
    )
    return ranked.select(F.col("position").alias("priority"), *actions.columns)


def field_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend an action for each territory, brand and channel, with its value in crore and supporting metrics.

    ``priority`` ranks all actions by descending value.
    """
    star = open_star(spark, source).summed_by_year(
        PRESCRIPTIONS, ttm_only=[COMPETITOR_RX, SPEND]
    )
    return rank_recommendations(
        star, lambda: build_territory_plan(star, prioritise_doctors(star))
    )
