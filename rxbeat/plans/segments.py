"""Nine-box doctor segmentation by potential and value, white space estimation, and hospital tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.analytics.targeting import aggregate_hospital_revenue
from rxbeat.functions.arithmetic import (
    MONEY,
    crore,
    coalesce_zero,
    percent,
    ratio,
    sum_columns,
)
from rxbeat.functions.buckets import ntile_bucket
from rxbeat.functions.measures import lookup, clean_panel_size
from rxbeat.operators.combine import join_null_safe, with_scalars, with_totals
from rxbeat.operators.quantiles import compute_quantiles, compute_tier_upper_bounds
from rxbeat.operators.ranking import rank_rows, unpartitioned_window
from rxbeat.operators.scaling import with_min_max
from rxbeat.settings import Settings
from rxbeat.sources.folders import Location
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import publish_table

TIERS = ("Low", "Mid", "High")
HOSPITAL_TIERS = ("Platinum", "Gold", "Silver", "Bronze")

# Maps (potential tier, value tier) to (segment, action). Call effort increases where value lags potential.
NINE_BOX = {
    ("High", "Low"): ("Hidden Gems", "Increase"),
    ("High", "Mid"): ("Rising Stars", "Increase"),
    ("High", "High"): ("Champions", "Maintain"),
    ("Mid", "Low"): ("Developers", "Increase"),
    ("Mid", "Mid"): ("Core", "Maintain"),
    ("Mid", "High"): ("Loyalists", "Maintain"),
    ("Low", "Low"): ("Long Tail", "Reduce"),
    ("Low", "Mid"): ("Saturated", "Reduce"),
    ("Low", "High"): ("Overachievers", "Maintain"),
}

PEER_QUANTILE = 0.75
# Tolerance for floating-point error in the revenue gap of the doctor who sets the peer benchmark.
MIN_GAP = 0.001


def load_doctor_values(star: Star, *extra_columns: str) -> DataFrame:
    """Load every doctor's specialty, cleaned ``panel`` size and TTM revenue, materialised for reuse.

    ``extra_columns`` lists additional columns to select from ``activity.get_doctor_ttm_activity``.
    """
    doctors = activity.get_doctor_ttm_activity(star).withColumn(
        "panel", clean_panel_size()
    )
    return pin(
        doctors.select("doctor_id", "specialty", "panel", "ttm_revenue", *extra_columns)
    )


def load_doctor_profiles(star: Star, *, with_calls: bool = False) -> DataFrame:
    """Like ``load_doctor_values``, plus geography, prior-year revenue, competitor units and optionally ``ttm_calls``.

    Sales totals are null for doctors with no matching rows.
    """
    competitor_rx_by_doctor = star.competitor_rx(star.calendar.ttm).groupBy("doctor_id")
    geography = star.placed_territories.select(
        "territory_id", "region_id", "urbanicity_tier"
    )
    doctors = (
        star.doctors.select(
            "doctor_id", "territory_id", "specialty", clean_panel_size().alias("panel")
        )
        .join(geography, "territory_id", "left")
        .join(
            activity.get_year_over_year_sales(star, "doctor_id").drop("py_units"),
            "doctor_id",
            "left",
        )
        .join(
            competitor_rx_by_doctor.agg(
                F.sum("competitor_units").alias("competitor_units")
            ),
            "doctor_id",
            "left",
        )
    )
    return pin(
        with_totals(doctors, "doctor_id", activity.get_ttm_calls_by_doctor(star))
        if with_calls
        else doctors
    )


def with_white_space(doctors: DataFrame, settings: Settings) -> DataFrame:
    """Add ``potential_revenue`` and ``white_space_value``, the capturable part of the gap to that potential.

    Potential is panel size times the 75th percentile of revenue per patient in the doctor's specialty.
    ``doctors`` must contain all doctors, since the peer benchmarks are computed from it.
    """
    revenue = coalesce_zero("ttm_revenue")
    revenue_per_patient = doctors.select(
        "specialty", ratio(revenue, "panel").alias("per_patient")
    )
    benchmarks = compute_quantiles(
        revenue_per_patient, ["specialty"], benchmark=("per_patient", PEER_QUANTILE)
    )
    potential = coalesce_zero(F.col("panel") * F.col("benchmark"))
    gap = potential - revenue
    white_space = F.when(gap > MIN_GAP, gap * settings.white_space_capture).otherwise(
        0.0
    )
    return join_null_safe(doctors, benchmarks, ["specialty"], "left").select(
        *doctors.columns,
        potential.alias("potential_revenue"),
        white_space.alias("white_space_value"),
    )


def _assign_tier(column: str) -> Column:
    value = F.col(column).cast("double")
    upper_bounds = F.col(f"{column}_ceilings")
    low, mid, high = TIERS
    return (
        F.when(value <= upper_bounds[0], low)
        .when(value <= upper_bounds[1], mid)
        .otherwise(high)
    )


def _lookup_nine_box(field_index: int) -> Column:
    mapping = {"/".join(tiers): entry[field_index] for tiers, entry in NINE_BOX.items()}
    return lookup(F.concat_ws("/", "potential_tier", "value_tier"), mapping)


def with_nine_box(doctors: DataFrame, all_doctors: DataFrame) -> DataFrame:
    """Tier panel size and revenue by the tertiles of ``all_doctors``; add the nine-box ``segment`` and ``action``."""
    upper_bounds = compute_tier_upper_bounds(
        all_doctors.fillna(0, "ttm_revenue"), ["panel", "ttm_revenue"], len(TIERS)
    )
    tiered = with_scalars(doctors, upper_bounds).select(
        *doctors.columns,
        _assign_tier("panel").alias("potential_tier"),
        _assign_tier("ttm_revenue").alias("value_tier"),
    )
    return tiered.withColumns(
        {"segment": _lookup_nine_box(0), "action": _lookup_nine_box(1)}
    )


def segment_doctors(doctors: DataFrame, settings: Settings) -> DataFrame:
    """Return all doctors with their white space and nine-box segment."""
    doctors = doctors.fillna(0, "ttm_revenue")
    return with_nine_box(with_white_space(doctors, settings), doctors)


def build_doctor_segments(doctors: DataFrame, settings: Settings) -> DataFrame:
    """Build ``doctor_segments`` from the output of ``load_doctor_values`` or ``load_doctor_profiles``."""
    return segment_doctors(doctors, settings).select(
        "doctor_id",
        "panel",
        "ttm_revenue",
        "potential_tier",
        "value_tier",
        "potential_revenue",
        "white_space_value",
        percent("ttm_revenue", "potential_revenue").alias("realisation_pct"),
        "action",
    )


def doctor_segments(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish every doctor's nine-box tiers, white space and recommended call action as ``doctor_segments``."""
    star = open_star(spark, source)
    return publish_table(
        target,
        "doctor_segments",
        build_doctor_segments(load_doctor_values(star), star.settings),
    )


def _summarise_segments(star: Star, *group_keys: str) -> DataFrame:
    doctors = segment_doctors(load_doctor_values(star, "ttm_calls"), star.settings)
    revenue = F.sum("ttm_revenue")
    return doctors.groupBy(*group_keys).agg(
        F.count("*").alias("doctors"),
        percent(revenue, F.sum(revenue).over(unpartitioned_window())).alias(
            "revenue_pct"
        ),
        crore(F.sum("white_space_value")).alias("white_space_cr"),
        percent(revenue, F.sum("potential_revenue")).alias("realisation_pct"),
        F.avg("ttm_calls").alias("avg_calls"),
    )


def segment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return doctor count, revenue share, white space, realised potential and mean TTM calls per nine-box segment."""
    return _summarise_segments(open_star(spark, source), "potential_tier", "value_tier")


def white_space_by_action(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``segment_summary`` metrics grouped by call action: increase, maintain or reduce."""
    return _summarise_segments(open_star(spark, source), "action")


def build_hospital_segments(star: Star) -> DataFrame:
    """Build the ``hospital_segments`` DataFrame."""
    hospitals = aggregate_hospital_revenue(star).select(
        "hospital_id", "hospital_type", "affiliated_doctors", "ttm_revenue"
    )
    ranked = rank_rows(hospitals, "ttm_revenue", descending=True, ties=["hospital_id"])
    tier = F.element_at(F.lit(list(HOSPITAL_TIERS)), ntile_bucket(len(HOSPITAL_TIERS)))
    return ranked.select(*hospitals.columns, tier.alias("tier"))


def hospital_segments(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish ``hospital_segments``: hospitals with known geography, in quartiles by their doctors' TTM revenue."""
    return publish_table(
        target, "hospital_segments", build_hospital_segments(open_star(spark, source))
    )


def hospital_tier_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return hospital count, affiliated doctor count and TTM revenue per tier and hospital type."""
    hospitals = build_hospital_segments(open_star(spark, source))
    return hospitals.groupBy("tier", "hospital_type").agg(
        F.count("*").alias("hospitals"),
        F.sum("affiliated_doctors").alias("affiliated_doctors"),
        F.sum("ttm_revenue").cast(MONEY).alias("ttm_revenue"),
    )


def hospital_opportunity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare potential and actual revenue from each hospital's doctors to identify key accounts to develop.

    Includes all affiliated doctors, with or without a territory. The score is potential min-max scaled to 0-100.
    """
    star = open_star(spark, source)
    doctors = with_white_space(load_doctor_values(star, "hospital_id"), star.settings)
    totals = doctors.groupBy("hospital_id").agg(
        F.count("*").alias("affiliated_doctors"),
        F.sum("ttm_revenue").cast(MONEY).alias("ttm_revenue"),
        *sum_columns("potential_revenue", "white_space_value"),
    )
    hospitals = pin(
        with_totals(
            star.hospitals.select("hospital_id", "hospital_type"), "hospital_id", totals
        )
    )
    return with_min_max(hospitals, "scaled", "potential_revenue").select(
        *hospitals.columns,
        percent("ttm_revenue", "potential_revenue").alias("realisation_pct"),
        (100 * F.col("scaled")).alias("potential_score"),
    )
