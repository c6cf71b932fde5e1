"""Build the field plan from doctor priorities: target doctors, call frequency and territory actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import (
    crore,
    lakh,
    coalesce_zero,
    percent,
    ratio,
    sum_if,
)
from rxbeat.functions.measures import lookup
from rxbeat.operators.combine import with_group_stats
from rxbeat.operators.quantiles import compute_quantiles
from rxbeat.operators.ranking import rank_rows
from rxbeat.plans.scoring import SCORE_WEIGHTS, score_doctors
from rxbeat.plans.segments import load_doctor_profiles, with_nine_box
from rxbeat.settings import Settings
from rxbeat.sources.folders import Location
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import publish_table

IDEAL_CALLS_PER_YEAR = {"P1": 18, "P2": 9, "P3": 3}
CALL_PLAN_COLUMNS = (
    "doctor_id",
    "territory_id",
    "priority_tier",
    "current_calls",
    "ideal_calls",
    "planned_calls",
)

# Thresholds on the ratio of current to required calls for the "reinforce" and "trim" territory actions.
REINFORCE_BELOW = 0.8
TRIM_ABOVE = 1.25


def prioritise(positions: DataFrame, settings: Settings) -> DataFrame:
    """Score doctor profiles that include ``ttm_calls``, add each tier's ``ideal_calls``, and materialise the result."""
    scores = score_doctors(
        positions,
        settings,
        ["territory_id", "region_id", "white_space_value", "ttm_calls"],
    )
    return pin(
        scores.withColumn("ideal_calls", lookup("priority_tier", IDEAL_CALLS_PER_YEAR))
    )


def prioritise_doctors(star: Star) -> DataFrame:
    """Return scored doctors with their actual and ideal call counts, the input to every field plan."""
    return prioritise(load_doctor_profiles(star, with_calls=True), star.settings)


def with_planned_calls(doctors: DataFrame) -> DataFrame:
    """Add ``current_calls`` and ``planned_calls``, each prioritised doctor's share of the territory's calls."""
    with_stats = with_group_stats(
        doctors, ["territory_id"], budget=F.sum("ttm_calls"), need=F.sum("ideal_calls")
    )
    planned = ratio(F.col("budget") * F.col("ideal_calls"), "need")
    return with_stats.select(
        *doctors.columns,
        F.col("ttm_calls").alias("current_calls"),
        planned.alias("planned_calls"),
    )


def compute_territory_capacities(star: Star) -> DataFrame:
    """Return each territory's ``vacant`` flag and its rep's annual call ``capacity`` (0 if vacant)."""
    territories = activity.with_rep(
        star, star.territories, "employment_status", "monthly_call_target"
    )
    is_vacant = F.col("rep_id").isNull() | (F.col("employment_status") == "Vacant")
    capacity = F.when(is_vacant, 0).otherwise(
        12 * F.greatest("monthly_call_target", F.lit(0))
    )
    return territories.select(
        "territory_id",
        "region_id",
        is_vacant.alias("vacant"),
        capacity.alias("capacity"),
    )


def summarise_priority_tiers(doctors: DataFrame) -> DataFrame:
    """Build ``priority_tier_summary`` from a DataFrame of prioritised doctors."""
    by_tier = with_planned_calls(doctors).groupBy("priority_tier")
    return by_tier.agg(
        F.count("*").alias("doctors"),
        *(
            F.avg(name).alias(f"avg_{name}")
            for name in (*SCORE_WEIGHTS, "opportunity_score")
        ),
        F.avg("ttm_calls").alias("avg_calls"),
        F.avg("planned_calls").alias("avg_planned_calls"),
        crore(F.sum("white_space_value")).alias("white_space_cr"),
    )


def priority_tier_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compare effort with opportunity per tier: mean score components, current and planned calls, and white space."""
    return summarise_priority_tiers(prioritise_doctors(open_star(spark, source)))


def score_territories(doctors: DataFrame) -> DataFrame:
    """Build ``territory_opportunity`` from a DataFrame of prioritised doctors."""
    territories = doctors.groupBy("territory_id", "region_id").agg(
        F.count("*").alias("doctors"),
        F.count_if(F.col("priority_tier") == "P1").alias("p1_doctors"),
        F.avg("opportunity_score").alias("avg_opportunity_score"),
        crore(F.sum("white_space_value")).alias("white_space_cr"),
        F.sum(F.col("points").cast("decimal(28,0)")).alias("points"),
    )
    ranked = rank_rows(
        territories,
        "points",
        descending=True,
        ties=["territory_id"],
        within=["region_id"],
        running=["points"],
    )
    return ranked.select(
        *territories.drop("points").columns,
        percent("points", "total_points").alias("region_opportunity_pct"),
        F.col("position").alias("rank_in_region"),
    )


def territory_opportunity(spark: SparkSession, source: Source) -> DataFrame:
    """Rank territories within each region by their doctors' total opportunity score, for regional managers."""
    return score_territories(prioritise_doctors(open_star(spark, source)))


def top_priority_doctors(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return the top doctors by opportunity score, with their region, segment, revenue, calls and white space."""
    star = open_star(spark, source)
    profiles = load_doctor_profiles(star, with_calls=True).fillna(0, "ttm_revenue")
    top_doctors = score_doctors(profiles, star.settings, ["white_space_value"]).filter(
        F.col("score_position") <= limit
    )
    segmented = with_nine_box(top_doctors.join(profiles, "doctor_id"), profiles)
    return segmented.join(star.regions, "region_id").select(
        "score_position",
        "doctor_id",
        "opportunity_score",
        "region_name",
        "segment",
        lakh("ttm_revenue", 1).alias("ttm_rev_lakh"),
        "ttm_calls",
        lakh("white_space_value").alias("white_space_lakh"),
    )


def find_overdue_doctors(doctors: DataFrame) -> DataFrame:
    """Build ``act_now_list`` from a DataFrame of prioritised doctors."""
    output_columns = [
        "doctor_id",
        "territory_id",
        "opportunity_score",
        "white_space_value",
        "ttm_calls",
    ]
    median_calls = compute_quantiles(doctors, median=("ttm_calls", 0.5)).scalar()
    overdue = doctors.filter(
        (F.col("priority_tier") == "P1") & (F.col("ttm_calls") < median_calls)
    )
    ranked = rank_rows(
        overdue.select(*output_columns, "score_position"),
        "score_position",
        within=["territory_id"],
    )
    return ranked.select(
        *output_columns, F.col("position").cast("int").alias("visit_order")
    )


def act_now_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return P1 doctors with fewer calls than the median, ranked by score within their territory."""
    return find_overdue_doctors(prioritise_doctors(open_star(spark, source)))


def call_plan(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish ``doctor_call_plan``: each territory's TTM calls, reallocated in proportion to ideal call frequency.

    Each territory's total calls are unchanged, so the plan is cost-neutral.
    """
    plan = with_planned_calls(prioritise_doctors(open_star(spark, source)))
    return publish_table(target, "doctor_call_plan", plan.select(*CALL_PLAN_COLUMNS))


def _territory_action(service_level: Column) -> Column:
    return (
        F.when(F.col("vacant"), "deploy")
        .when(service_level < REINFORCE_BELOW, "reinforce")
        .when(service_level > TRIM_ABOVE, "trim")
        .otherwise("maintain")
    )


def build_territory_plan(star: Star, doctors: DataFrame) -> DataFrame:
    """Build ``territory_plan`` from prioritised doctors, including each territory's total ``current_calls``."""
    by_territory = with_planned_calls(doctors).groupBy("territory_id")
    workloads = by_territory.agg(
        F.count("*").alias("doctors"),
        F.count_if(F.col("priority_tier") == "P1").alias("p1_doctors"),
        F.sum("current_calls").alias("current_calls"),
        F.avg("current_calls").alias("calls_per_doctor"),
        F.sum("ideal_calls").alias("required_calls"),
        F.sum(
            F.greatest(F.col("planned_calls") - F.col("current_calls"), F.lit(0.0))
        ).alias("moved_calls"),
        crore(F.sum("white_space_value")).alias("white_space_cr"),
    )
    return workloads.join(compute_territory_capacities(star), "territory_id").select(
        *workloads.columns,
        "vacant",
        ratio("required_calls", "capacity").alias("workload_index"),
        _territory_action(ratio("current_calls", "required_calls")).alias("action"),
    )


def territory_plan(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish ``territory_plan``: required calls versus rep capacity, and the recommended action per territory.

    Vacant territories get ``deploy``. The others get ``reinforce``, ``maintain`` or ``trim`` depending on
    whether their current calls are below, near or above the required calls.
    """
    star = open_star(spark, source)
    plans = build_territory_plan(star, prioritise_doctors(star))
    return publish_table(target, "territory_plan", plans.drop("current_calls"))


def summarise_field_plan(territories: DataFrame) -> DataFrame:
    """Build ``field_plan_summary`` from the output of ``build_territory_plan``."""
    action = F.col("action")
    return territories.agg(
        coalesce_zero(F.sum("moved_calls")).alias("moved_calls"),
        percent(F.sum("moved_calls"), F.sum("current_calls")).alias("moved_pct"),
        *(
            F.count_if(action == name).alias(f"territories_to_{name}")
            for name in ("deploy", "reinforce", "trim")
        ),
        coalesce_zero(
            sum_if(action.isin("deploy", "reinforce"), "white_space_cr")
        ).alias("unlocked_white_space_cr"),
    )


def field_plan_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the field plan in one row: reallocated calls, territories per action and unlocked white space."""
    star = open_star(spark, source)
    return summarise_field_plan(build_territory_plan(star, prioritise_doctors(star)))
