"""Reports on high-potential territories with low doctor coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.analytics.effort import with_neglect_flags
from rxbeat.analytics.kpi import territory_kpi
from rxbeat.functions.arithmetic import percent, ratio, sum_or_zero
from rxbeat.functions.buckets import ntile_bucket
from rxbeat.operators.quantiles import compute_quantiles
from rxbeat.operators.ranking import get_top_k
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, open_star

_LABEL_COLUMNS = ("territory_id", "region_name", "zone_name", "rep_name")


def compute_territory_coverage(doctor_history: DataFrame) -> DataFrame:
    """Compute ``territory_coverage`` from a DataFrame with the ``activity.get_doctor_history`` schema."""
    territories = doctor_history.groupBy("territory_id").agg(
        F.count("*").alias("n_doctors"),
        sum_or_zero("patient_panel_size").alias("total_panel"),
        F.sum("ttm_calls").alias("ttm_calls"),
        F.count_if(F.col("total_calls") > 0).alias("doctors_covered"),
    )
    territories = pin(
        territories.withColumn("coverage_pct", percent("doctors_covered", "n_doctors"))
    )
    flagged = with_neglect_flags(territories, "total_panel", "coverage_pct")
    return flagged.select(*territories.columns, F.col("neglected").alias("underserved"))


def territory_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare potential with coverage for every territory referenced by a doctor, including unknown territories.

    A territory is underserved if its panel size is above the median and its coverage is below the lower quartile.
    """
    return compute_territory_coverage(
        activity.get_doctor_history(open_star(spark, source))
    )


def underserved_territories(
    spark: SparkSession, source: Source, limit: int = 20
) -> DataFrame:
    """Return the least covered territories with an above-median panel size, breaking ties by largest panel."""
    measures = ["n_doctors", "coverage_pct", "total_panel", "ttm_revenue"]
    territories = pin(territory_kpi(spark, source).select(*_LABEL_COLUMNS, *measures))
    median_panel = compute_quantiles(territories, median=("total_panel", 0.5)).scalar()
    large_territories = territories.filter(F.col("total_panel") > median_panel)
    return large_territories.orderBy(
        "coverage_pct", F.desc("total_panel"), "territory_id"
    ).limit(limit)


def coverage_gap(spark: SparkSession, source: Source, limit: int = 20) -> DataFrame:
    """Return realignment candidates: the largest territories with above-median panels and bottom-quartile coverage.

    ``potential_quartile`` is computed by panel size over all qualifying territories, before ``limit`` is applied.
    """
    output_cols = [*_LABEL_COLUMNS, "employment_status", "n_doctors", "coverage_pct"]
    territories = pin(territory_kpi(spark, source).select(*output_cols, "total_panel"))
    underserved = with_neglect_flags(territories, "total_panel", "coverage_pct").filter(
        "neglected"
    )
    return get_top_k(underserved, "total_panel", "territory_id", limit).select(
        *output_cols,
        ratio("total_panel", 1000, 1).alias("panel_thousands"),
        ntile_bucket(4).alias("potential_quartile"),
    )
