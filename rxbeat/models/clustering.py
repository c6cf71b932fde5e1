"""Validate the rule-based nine-box segmentation against k-means clusters on the same two features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Mapping
from math import comb

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.operators.scaling import with_z_scores
from rxbeat.plans.segments import NINE_BOX, load_doctor_values, with_nine_box
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, open_star

MAX_ITERATIONS = 50
# K-means has converged when no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.01


def adjusted_rand_index(contingency: Mapping[tuple[Hashable, Hashable], int]) -> float:
    """Compute the agreement of two labellings from their contingency table: 1 if they match, about 0 by chance."""
    row_totals, col_totals = Counter(), Counter()
    for (row_label, col_label), count in contingency.items():
        row_totals[row_label] += count
        col_totals[col_label] += count
    cell_pairs, row_pairs, col_pairs = (
        sum(comb(n, 2) for n in counts.values())
        for counts in (contingency, row_totals, col_totals)
    )
    total_pairs = comb(row_totals.total(), 2)
    denominator = total_pairs * (row_pairs + col_pairs) - 2 * row_pairs * col_pairs
    return (
        2 * (total_pairs * cell_pairs - row_pairs * col_pairs) / denominator
        if denominator
        else 1.0
    )


def segment_validation(
    spark: SparkSession, source: Source, seed: int = 42
) -> DataFrame:
    """Return each doctor's nine-box tiers and k-means cluster, fitted on standardised panel size and TTM revenue.

    Two metrics are repeated on every row: the adjusted Rand index measures agreement between segments and clusters,
    and the mean silhouette (squared Euclidean distance; null for a single cluster) measures cluster separation.
    """
    doctors = load_doctor_values(open_star(spark, source))
    label_cols = ["doctor_id", "potential_tier", "value_tier"]
    standardised = with_nine_box(
        with_z_scores(doctors, {"panel_z": "panel", "revenue_z": "ttm_revenue"}),
        doctors,
    )
    points = pin(standardised.select(*label_cols, "segment", "panel_z", "revenue_z"))
    points = points.withColumn(
        "features", array_to_vector(F.array("panel_z", "revenue_z"))
    )

    # K-means needs at least two distinct points; if all doctors have the same features, every z-score is 0.
    if points.filter("panel_z <> 0 OR revenue_z <> 0").isEmpty():
        clustered = points.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=len(NINE_BOX),
            maxIter=MAX_ITERATIONS,
            tol=CENTRE_TOLERANCE,
            seed=seed,
            predictionCol="cluster_id",
        )
        clustered = kmeans.fit(points).transform(points)
    # Safe to collect: at most 81 rows (nine clusters by nine segments).
    contingency = clustered.groupBy("cluster_id", "segment").count().collect()
    ari = adjusted_rand_index(
        {(cluster, segment): count for cluster, segment, count in contingency}
    )
    silhouette = None
    if len({row.cluster_id for row in contingency}) > 1:
        silhouette = ClusteringEvaluator(predictionCol="cluster_id").evaluate(clustered)
    metrics = {
        "adjusted_rand": F.lit(ari),
        "silhouette": F.lit(silhouette).cast("double"),
    }
    return clustered.select(*label_cols, "cluster_id").withColumns(metrics)
