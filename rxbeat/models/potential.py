"""Estimate each doctor's prescribing potential from similar doctors.

The model is a linear regression on panel size plus an effect for each attribute value: the mean residual
of the doctors with that value, shrunk towards 0 for small groups. Doctors are hashed into folds and all
statistics are computed out of fold, so a doctor's own sales never leak into their prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import coalesce_zero, ratio
from rxbeat.functions.measures import clean_panel_size
from rxbeat.operators.combine import broadcast_if_small
from rxbeat.operators.scaling import with_min_max
from rxbeat.session import map_concurrently
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star

FOLDS = 5
# Group size at which an attribute value's effect is shrunk by half.
SHRINKAGE_DOCTORS = 30

_TEXT_ATTRIBUTES = ("specialty", "hospital_type", "urbanicity_tier")


def _build_training_examples(star: Star) -> DataFrame:
    doctors = (
        activity.get_doctor_ttm_activity(star)
        .join(
            star.hospitals.select("hospital_id", "hospital_type"), "hospital_id", "left"
        )
        .join(
            star.territories.select("territory_id", "urbanicity_tier"),
            "territory_id",
            "left",
        )
    )
    return doctors.select(
        "doctor_id",
        "ttm_units",
        F.pmod(F.xxhash64("doctor_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        clean_panel_size().alias("panel"),
        (clean_panel_size() > 0).alias("has_panel"),
        # Normalise case and whitespace variants, which are data entry errors. Missing values form their own category.
        *(
            F.lower(F.trim(F.coalesce(name, F.lit("")))).alias(name)
            for name in _TEXT_ATTRIBUTES
        ),
    )


def _sum_out_of_fold(
    examples: DataFrame, keys: list[str], name: str, **terms: Column
) -> DataFrame:
    """Return a struct per group and fold with the sums of the integer ``terms`` over the group's other folds."""
    fold_sums = examples.groupBy(*keys, "fold").agg(
        *(F.sum(term).alias(field) for field, term in terms.items())
    )
    group_window = Window.partitionBy(*keys)
    oof_sums = [
        (F.sum(field).over(group_window) - F.col(field)).cast("double").alias(field)
        for field in terms
    ]
    return fold_sums.select(*keys, "fold", F.struct(*oof_sums).alias(name))


def doctor_potential_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each doctor's TTM units from panel size, specialty, hospital type and city tier, with a 0-100 score."""
    examples = pin(_build_training_examples(open_star(spark, source)))
    panel, units = F.col("panel"), F.col("ttm_units")
    terms = {"doctors": F.lit(1), "panel": panel, "units": units}
    panel_decimal = panel.cast("decimal(10,0)")
    # Safe to broadcast: one row per fold, regardless of the number of doctors.
    moments = _sum_out_of_fold(
        examples,
        [],
        "all_peers",
        **terms,
        square=panel_decimal * panel,
        cross=panel_decimal * units,
    )
    doctors = examples.join(F.broadcast(moments), "fold")
    peers = F.col("all_peers")
    mean_panel = coalesce_zero(ratio(peers.panel, peers.doctors))
    mean_units = coalesce_zero(ratio(peers.units, peers.doctors))
    # Adding 1 to the denominator is negligible on real data and gives a slope of 0 when panel size is constant.
    slope = (peers.cross - mean_panel * peers.units) / (
        peers.square - mean_panel * peers.panel + 1
    )
    doctors = doctors.withColumns(
        {"slope": slope, "intercept": mean_units - slope * mean_panel}
    )

    expected = F.col("intercept") + F.col("slope") * panel
    attributes = (*_TEXT_ATTRIBUTES, "has_panel")

    def compute_peer_sums(attribute: str) -> DataFrame:
        return broadcast_if_small(
            pin(_sum_out_of_fold(examples, [attribute], f"{attribute}_peers", **terms))
        )

    for attribute, peer_sums in zip(
        attributes, map_concurrently(spark, compute_peer_sums, attributes), strict=True
    ):
        doctors = doctors.join(peer_sums, [attribute, "fold"])
        peers = F.col(f"{attribute}_peers")
        residual = (
            peers.units
            - F.col("intercept") * peers.doctors
            - F.col("slope") * peers.panel
        )
        expected += residual / (peers.doctors + SHRINKAGE_DOCTORS)

    predicted = pin(
        doctors.select(
            "doctor_id",
            "ttm_units",
            F.greatest(expected, F.lit(0.0)).alias("expected_units"),
        )
    )
    scaled = with_min_max(predicted, "scaled", "expected_units")
    return scaled.select(
        *predicted.columns, (100 * F.col("scaled")).alias("potential_score")
    )
