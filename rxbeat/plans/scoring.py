"""Opportunity and influence scores for prioritising doctors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import coalesce_zero, percent, ratio
from rxbeat.functions.measures import lookup, clean_panel_size
from rxbeat.operators.ranking import count_smaller_values, rank_rows
from rxbeat.operators.scaling import with_min_max, with_z_scores
from rxbeat.plans.segments import load_doctor_profiles, with_white_space
from rxbeat.settings import Settings
from rxbeat.sources.folders import Location
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, open_star
from rxbeat.sources.store import publish_table

# Weights of the opportunity score components, in percent.
SCORE_WEIGHTS = {
    "potential": 30,
    "headroom": 30,
    "momentum": 15,
    "accessibility": 15,
    "competitive": 10,
}
SCORE_COLUMNS = ("doctor_id", *SCORE_WEIGHTS, "opportunity_score", "priority_tier")
ACCESSIBILITY = {"Metro": 4, "Tier-1": 3, "Tier-2": 2, "Tier-3": 1}
OPINION_LEADER_WEIGHT = 0.6


def _score_inputs() -> dict[str, Column]:
    competitor_units = coalesce_zero("competitor_units")
    return {
        "potential": F.col("panel"),
        "headroom": F.col("white_space_value"),
        "momentum": coalesce_zero("ttm_revenue") - coalesce_zero("py_revenue"),
        "accessibility": coalesce_zero(lookup("urbanicity_tier", ACCESSIBILITY)),
        "competitive": coalesce_zero(
            ratio(competitor_units, competitor_units + coalesce_zero("ttm_units"))
        ),
    }


def score_doctors(
    profiles: DataFrame, settings: Settings, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the components, score, ``score_position`` and priority tier for doctor profiles that have a region.

    Doctors are ranked by integer ``points``, so equal scores tie exactly; ties are broken by ascending ``doctor_id``.
    ``extra_columns`` lists the columns of ``with_white_space`` to pass through to the output.
    """
    assigned_doctors = with_white_space(profiles, settings).dropna(subset="region_id")
    counts = count_smaller_values(
        assigned_doctors, _score_inputs(), "doctor_id", extra_columns
    )
    points = sum(F.col(name) * weight for name, weight in SCORE_WEIGHTS.items())
    ranked = rank_rows(
        counts.withColumn("points", points),
        "points",
        descending=True,
        ties=["doctor_id"],
    )

    position = F.col("position")
    doctor_count = F.col("population")
    peer_count = F.greatest(doctor_count - 1, F.lit(1))
    tier = (
        F.when(position * 5 <= doctor_count, "P1")
        .when(position * 2 <= doctor_count, "P2")
        .otherwise("P3")
    )
    return ranked.select(
        "doctor_id",
        *extra_columns,
        *(percent(name, peer_count).alias(name) for name in SCORE_WEIGHTS),
        ratio("points", peer_count).alias("opportunity_score"),
        "points",
        position.alias("score_position"),
        tier.alias("priority_tier"),
    )


def opportunity_score(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish ``doctor_opportunity_score``: the score (0 to 100) and call priority of each doctor with a region.

    Panel size, white space, revenue momentum, city tier and competitor share are converted to percentile
    ranks, so that outliers do not dominate, and then weighted. The top 20% are P1, the next 30% are P2,
    and the rest are P3.
    """
    star = open_star(spark, source)
    scores = score_doctors(load_doctor_profiles(star), star.settings)
    return publish_table(
        target, "doctor_opportunity_score", scores.select(*SCORE_COLUMNS)
    )


def influence_score(spark: SparkSession, source: Source) -> DataFrame:
    """Score each doctor's influence from 0 to 100 by weighting key opinion leader (KOL) status and panel size."""
    doctors = open_star(spark, source).doctors.withColumn("panel", clean_panel_size())
    kol_flag = F.col("kol_flag").cast("double")
    panel_scaled = F.col("panel_scaled")
    score = 100 * (
        OPINION_LEADER_WEIGHT * kol_flag + (1 - OPINION_LEADER_WEIGHT) * panel_scaled
    )
    return with_min_max(doctors, "panel_scaled", "panel").select(
        "doctor_id",
        F.col("kol_flag").alias("is_kol"),
        "panel_scaled",
        score.alias("influence_score"),
    )


def doctor_feature_scaling(spark: SparkSession, source: Source) -> DataFrame:
    """Return model features per doctor: panel size scaled globally, and TTM units standardised per territory."""
    doctors = activity.get_doctor_ttm_activity(open_star(spark, source))
    doctors = pin(
        doctors.select("doctor_id", "territory_id", "patient_panel_size", "ttm_units")
    )
    scaled = (
        doctors.transform(with_min_max, "panel_minmax", "patient_panel_size")
        .transform(with_z_scores, {"panel_z": "patient_panel_size"})
        .transform(
            with_z_scores,
            {"units_z_in_territory": "ttm_units"},
            ["territory_id"],
            sample=True,
        )
    )
    return scaled.select(
        "doctor_id",
        "territory_id",
        "panel_minmax",
        "panel_z",
        "ttm_units",
        "units_z_in_territory",
    )
