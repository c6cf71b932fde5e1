"""Centrality of doctors in the referral network.

Referrals are not recorded, so the network is inferred from where doctors work. Patients start with
doctors in proportion to panel size. A doctor's referrals are split equally between their own hospital and
the hospitals in their territory, weighted by size; a doctor with only one of these routes uses that one. A
hospital distributes patients to its doctors by seniority. Centrality is PageRank on this random walk.

Doctor-to-doctor edges are never materialised. A doctor's caseload is linear in the referral pool of their
hospital's territory, so the iteration only updates these pools, over at most one edge per doctor.
Aggregates are pinned before being joined back; otherwise Spark could not split skewed hospital or territory keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import coalesce_zero, sum_columns
from rxbeat.functions.measures import clean_panel_size
from rxbeat.operators.combine import union_by_name
from rxbeat.operators.ranking import rank_rows
from rxbeat.operators.scaling import with_min_max
from rxbeat.plans.scoring import influence_score
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star

CENTRALITY_WEIGHT = 0.25


def _compute_referral_shares(star: Star) -> tuple[DataFrame, DataFrame]:
    """Return each doctor's referral share per route, and the bed share of each hospital that has doctors."""
    seniority = (F.greatest("years_in_practice", F.lit(0)) + 1).alias("seniority")
    patients = (clean_panel_size() + 1.0).alias("patients")
    doctors = star.doctors.select(
        "doctor_id", "hospital_id", "territory_id", patients, seniority
    )
    staff = doctors.groupBy("hospital_id").agg(
        F.sum("seniority").alias("staff_seniority")
    )
    hospitals = star.hospitals.join(staff, "hospital_id").select(
        "hospital_id",
        F.col("territory_id").alias("site"),
        F.greatest("bed_count", F.lit(1)).alias("beds"),
        "staff_seniority",
    )
    hospitals = pin(hospitals)
    sites = pin(hospitals.groupBy("site").agg(F.sum("beds").alias("site_beds")))

    has_own, has_local = (
        F.isnotnull(name).cast("int") for name in ("staff_seniority", "site_beds")
    )
    route_count = F.greatest(has_own + has_local, F.lit(1))
    doctor_shares = (
        doctors.join(
            hospitals.select("hospital_id", "staff_seniority"), "hospital_id", "left"
        )
        .join(sites.withColumnRenamed("site", "territory_id"), "territory_id", "left")
        .select(
            "doctor_id",
            "hospital_id",
            "territory_id",
            "patients",
            coalesce_zero(F.col("seniority") / F.col("staff_seniority")).alias(
                "staff_share"
            ),
            (has_own / route_count).alias("to_own"),
            (has_local / route_count).alias("to_local"),
        )
    )
    bed_share = (F.col("beds") / F.col("site_beds")).alias("bed_share")
    return pin(doctor_shares), hospitals.join(sites, "site").select(
        "hospital_id", "site", bed_share
    )


def _compute_caseloads(star: Star, damping: float) -> DataFrame:
    """Express each doctor's caseload as ``fixed + per_pool * pool``, using the pool of their hospital's ``site``."""
    doctors, hospitals = _compute_referral_shares(star)
    # Repeated referrals within a hospital form a geometric series that sums to ``gain``.
    internal_flows = doctors.groupBy("hospital_id").agg(
        F.sum(F.col("patients") * F.col("to_own")).alias("own_patients"),
        (1 / (1 - damping * F.sum(F.col("staff_share") * F.col("to_own")))).alias(
            "gain"
        ),
    )
    inflow_weight = damping * F.col("staff_share") * F.col("gain")
    return doctors.join(
        pin(hospitals.join(internal_flows, "hospital_id")), "hospital_id", "left"
    ).select(
        "doctor_id",
        "hospital_id",
        "territory_id",
        "site",
        "to_local",
        (
            F.col("patients") + coalesce_zero(inflow_weight * F.col("own_patients"))
        ).alias("fixed"),
        coalesce_zero(inflow_weight * F.col("bed_share")).alias("per_pool"),
    )


def _compute_referral_pools(caseloads: DataFrame, iterations: int) -> DataFrame:
    """Sum the referrals sent to each ``site``'s hospitals, propagating up to ``iterations`` hops between sites."""
    referrers = caseloads.filter("to_local > 0")
    seeds = pin(
        referrers.groupBy("territory_id").agg(
            F.sum(F.col("fixed") * F.col("to_local")).alias("pool")
        )
    )
    edges = referrers.filter("per_pool > 0").groupBy("site", "territory_id")
    edges = pin(edges.agg(F.sum(F.col("per_pool") * F.col("to_local")).alias("weight")))
    pools = seeds
    for _ in range(iterations):
        contributions = edges.join(
            pools.withColumnRenamed("territory_id", "site"), "site"
        )
        contributions = contributions.select(
            "territory_id", (F.col("weight") * F.col("pool")).alias("pool")
        )
        pools = pin(
            union_by_name([seeds, contributions])
            .groupBy("territory_id")
            .agg(*sum_columns("pool"))
        )
    return pools.withColumnRenamed("territory_id", "site")


def referral_centrality(
    spark: SparkSession, source: Source, damping: float = 0.5, tolerance: float = 1e-4
) -> DataFrame:
    """Rank all doctors by modelled caseload, with centrality normalised so that the mean is 1.

    ``damping`` is the probability that a patient is referred onward, and ``tolerance`` is the maximum
    fraction of referrals left unpropagated when the iteration stops.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    caseloads = pin(_compute_caseloads(open_star(spark, source), damping))
    # At least half of a hospital's referrals are internal, so at most this fraction carries over per iteration.
    decay_factor = damping / (2 - damping)
    pools = _compute_referral_pools(
        caseloads, math.ceil(math.log(tolerance) / math.log(decay_factor))
    )
    caseload = F.col("fixed") + F.col("per_pool") * coalesce_zero("pool")
    id_cols = ["doctor_id", "hospital_id", "territory_id"]
    doctors = caseloads.join(pools, "site", "left").select(
        *id_cols, caseload.alias("caseload")
    )
    return rank_rows(
        doctors, "caseload", descending=True, ties=["doctor_id"], running=["caseload"]
    ).select(
        *id_cols,
        (F.col("caseload") * F.col("group_size") / F.col("total_caseload")).alias(
            "centrality"
        ),
        F.col("position").alias("centrality_rank"),
    )


def network_influence_score(spark: SparkSession, source: Source) -> DataFrame:
    """Blend referral centrality into the influence score as a third input, keeping the 0-100 scale.

    Centrality is long-tailed, so it is log-transformed before min-max scaling.
    """
    star = open_star(spark, source)
    centrality = pin(
        referral_centrality(spark, star).select(
            "doctor_id", F.log("centrality").alias("log_centrality")
        )
    )
    scaled = with_min_max(centrality, "centrality_scaled", "log_centrality")
    doctors = influence_score(spark, star).join(scaled, "doctor_id")
    score = (1 - CENTRALITY_WEIGHT) * F.col(
        "influence_score"
    ) + CENTRALITY_WEIGHT * 100 * F.col("centrality_scaled")
    return doctors.select(
        "doctor_id",
        "is_kol",
        "panel_scaled",
        "centrality_scaled",
        score.alias("influence_score"),
    )
