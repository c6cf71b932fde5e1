"""Allocate a fixed total of calls, budget or target revenue across entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import CRORE, clamp, coalesce_zero, ratio, sum_or_zero
from rxbeat.functions.measures import lookup
from rxbeat.operators.combine import broadcast_if_small, with_group_stats, with_totals
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.operators.scaling import with_softmax, with_z_scores
from rxbeat.sources.scratch import pin, stage
from rxbeat.sources.star import Source, open_star

# Doctor scoring weights, rep availability, the per-doctor call cap and the saturation rate of the response curve.
VOLUME_WEIGHT = 0.72
POTENTIAL_WEIGHT = 0.28
AVAILABILITY = {"Vacant": 0.0, "On-Leave": 0.5}
MAX_MONTHLY_CALLS = 6
RESPONSE_RATE = 0.35


def call_capacity_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each rep's monthly call target across the territory's doctors by volume and potential.

    Calls above a doctor's monthly cap are not redistributed. The expected response ranges from 0 to 1.
    """
    star = open_star(spark, source)
    keys = ["territory_id"]
    doctors = activity.get_doctor_ttm_activity(star).fillna(0, "patient_panel_size")
    doctors = pin(
        doctors.select("doctor_id", "territory_id", "ttm_units", "patient_panel_size")
    )
    z_scores = with_z_scores(
        doctors,
        {"volume": "ttm_units", "potential": "patient_panel_size"},
        keys,
        sample=True,
    )
    weighted_score = VOLUME_WEIGHT * F.col("volume") + POTENTIAL_WEIGHT * F.col(
        "potential"
    )
    scored_doctors = pin(
        z_scores.select("doctor_id", "territory_id", weighted_score.alias("appeal"))
    )

    territory_reps = star.territories.select("territory_id", "rep_id").join(
        star.reps.drop("territory_id"), "rep_id"
    )
    capacity = coalesce_zero("monthly_call_target") * F.coalesce(
        lookup("employment_status", AVAILABILITY), F.lit(1.0)
    )
    calls = clamp(F.col("call_share") * capacity, 0, MAX_MONTHLY_CALLS)
    shares = with_softmax(scored_doctors, "call_share", "appeal", keys).join(
        territory_reps, "territory_id"
    )
    return shares.select(
        "doctor_id",
        "territory_id",
        "call_share",
        calls.alias("monthly_calls"),
        (1 - F.exp(-RESPONSE_RATE * calls)).alias("expected_response"),
    )


def budget_split(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual spend per campaign and region with a baseline plan, to show over- and under-allocation.

    The baseline splits a channel's all-time spend evenly across its campaigns, and across regions in
    proportion to their number of doctors with an assigned territory.
    """
    star = open_star(spark, source)
    actuals = pin(
        star.spend()
        .groupBy("campaign_id", "region_id")
        .agg(F.sum("spend").alias("actual_spend"))
    )
    campaigns = star.campaigns.select("campaign_id", "channel")
    campaign_spend = actuals.groupBy("campaign_id").agg(
        F.sum("actual_spend").alias("spend")
    )
    budgets = campaigns.join(campaign_spend, "campaign_id", "left").groupBy("channel")
    budgets = budgets.agg(
        ratio(sum_or_zero("spend"), F.count("*")).alias("campaign_budget")
    )

    # Regions are a fixed set, so their weights fit in one array that is exploded for each campaign.
    regions = star.placed_doctors.groupBy("region_id").count()
    regions = regions.withColumn(
        "weight", ratio("count", F.sum("count").over(unpartitioned_window()))
    )
    weights = regions.agg(F.collect_list(F.struct("region_id", "weight"))).scalar()
    campaign_budgets = campaigns.join(broadcast_if_small(pin(budgets)), "channel")
    campaign_regions = campaign_budgets.withColumn("weights", weights).select(
        "*", F.inline("weights")
    )
    planned_spend = (F.col("campaign_budget") * F.col("weight")).alias("planned_spend")
    plan = campaign_regions.select("campaign_id", "region_id", "channel", planned_spend)
    return with_totals(plan, ["campaign_id", "region_id"], actuals)


def calibrate_to_target(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quotas per doctor and brand by scaling TTM units uniformly to the annual revenue target at list price."""
    star = open_star(spark, source)
    volumes = activity.get_brand_prescriptions(star, star.calendar.ttm).groupBy(
        "doctor_id", "product_id"
    )
    volumes = stage(
        activity.filter_known_doctors(
            star, volumes.agg(F.sum("units_prescribed").alias("ttm_units"))
        )
    )
    priced_volumes = volumes.join(
        star.products.select("product_id", "unit_price"), "product_id"
    )
    factor = ratio(
        star.settings.annual_revenue_target_cr * CRORE,
        F.sum(F.col("ttm_units") * F.col("unit_price")),
    )
    target_units = F.col("ttm_units") * F.col("scale_factor")
    return with_group_stats(priced_volumes, (), scale_factor=factor).select(
        *volumes.columns,
        "scale_factor",
        target_units.alias("target_units"),
        (target_units * F.col("unit_price")).alias("target_revenue"),
    )
