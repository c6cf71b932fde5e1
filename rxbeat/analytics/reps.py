"""Sales rep performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.analytics.kpi import territory_kpi
from rxbeat.functions.arithmetic import (
    MONEY,
    lakh,
    coalesce_zero,
    percent,
    ratio,
    sum_columns,
)
from rxbeat.functions.buckets import ntile_bucket
from rxbeat.functions.measures import coverage_rag
from rxbeat.operators.combine import join_null_safe, union_by_name, with_totals
from rxbeat.operators.ranking import get_top_k, rank_rows
from rxbeat.sources.schema import CALLS
from rxbeat.sources.star import Source, Star, open_star


def aggregate_by_territory_rep(
    star: Star, doctor_totals: DataFrame, *measures: str
) -> DataFrame:
    """Sum doctor-level measures by the territory's assigned rep, regardless of who made the calls."""
    doctors = doctor_totals.join(
        star.doctors.select("doctor_id", "territory_id"), "doctor_id"
    )
    territory_totals = doctors.groupBy("territory_id").agg(*sum_columns(*measures))
    return (
        territory_totals.join(star.territories, "territory_id")
        .groupBy("rep_id")
        .agg(*sum_columns(*measures))
    )


def _aggregate_calls(calls: DataFrame, *keys: str) -> DataFrame:
    called_doctor_id = F.when(F.col("calls_made") > 0, F.col("doctor_id"))
    return calls.groupBy(*keys).agg(
        *sum_columns(*CALLS.measures),
        F.count_distinct(called_doctor_id).alias("doctors_covered"),
    )


def _with_call_ratios(totals: DataFrame) -> DataFrame:
    adherence = percent("calls_made", "calls_planned")
    frequency = ratio("calls_made", "doctors_covered")
    return totals.withColumns({"adherence_pct": adherence, "call_frequency": frequency})


def rep_scorecard(spark: SparkSession, source: Source, limit: int = 30) -> DataFrame:
    """Return active reps' top territories by TTM revenue, with quartile and percentile among all such territories."""
    star = open_star(spark, source)
    dimensions = ["territory_id", "rep_id", "rep_name", "region_name"]
    measures = ["experience_years", "n_doctors", "coverage_pct", "total_calls"]
    active_territories = territory_kpi(spark, star).filter(
        F.col("employment_status") == "Active"
    )
    active_territories = active_territories.join(
        star.reps.select("rep_id", "experience_years"), "rep_id"
    )
    lower_revenue_count = F.col("group_size") - F.col("rows_at_least")
    return get_top_k(
        active_territories.select(*dimensions, *measures, "ttm_revenue"),
        "ttm_revenue",
        "territory_id",
        limit,
    ).select(
        *dimensions,
        *measures,
        lakh("ttm_revenue", 1).alias("ttm_rev_lakh"),
        ntile_bucket(4).alias("performance_quartile"),
        coalesce_zero(percent(lower_revenue_count, F.col("group_size") - 1, 0))
        .cast("int")
        .alias("revenue_percentile"),
    )


def rep_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rep's TTM plan adherence, calls per covered doctor and units per call.

    Calls are attributed to the reporting rep; sales are attributed to the territory's assigned rep.
    """
    star = open_star(spark, source)
    calls = _aggregate_calls(star.calls(star.calendar.ttm), "rep_id")
    sales = aggregate_by_territory_rep(
        star, activity.get_ttm_sales_by_doctor(star), "ttm_revenue", "ttm_units"
    )
    reps = _with_call_ratios(
        with_totals(star.reps.select("rep_id"), "rep_id", calls, sales)
    )
    return reps.withColumns(
        {
            "ttm_revenue": F.col("ttm_revenue").cast(MONEY),
            "rx_per_call": ratio("ttm_units", "calls_made"),
        }
    )


def rep_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rep's TTM revenue, calls, units per call, target doctor coverage and performance quartile.

    Target doctors are those in the rep's assigned territories. Calls by other reps do not count toward coverage.
    """
    star = open_star(spark, source)
    targets = star.doctors.join(star.territories, "territory_id")
    targets = targets.join(activity.get_ttm_sales_by_doctor(star), "doctor_id", "left")
    targets = targets.select(
        "rep_id",
        "doctor_id",
        "ttm_revenue",
        "ttm_units",
        F.lit(1).alias("target_doctors"),
    )
    calls = star.calls(star.calendar.ttm).select(
        "rep_id", "doctor_id", F.col("calls_made").alias("ttm_calls")
    )
    sum_exprs = sum_columns("target_doctors", "ttm_calls", "ttm_revenue", "ttm_units")
    rep_doctor_totals = (
        union_by_name([targets, calls]).groupBy("rep_id", "doctor_id").agg(*sum_exprs)
    )
    covered_count = F.count_if(
        (F.col("target_doctors") > 0) & (F.col("ttm_calls") > 0)
    ).alias("targets_covered")
    dimensions = ["rep_id", "rep_name", "region_id", "employment_status"]
    reps = with_totals(
        star.reps.select(*dimensions),
        "rep_id",
        rep_doctor_totals.groupBy("rep_id").agg(*sum_exprs, covered_count),
    )
    coverage = percent("targets_covered", "target_doctors")
    return rank_rows(reps, "ttm_revenue", descending=True, ties=["rep_id"]).select(
        *dimensions,
        "target_doctors",
        "targets_covered",
        coverage.alias("coverage_pct"),
        coverage_rag(coverage).alias("coverage_rag"),
        "ttm_calls",
        F.col("ttm_revenue").cast(MONEY),
        ratio("ttm_units", "ttm_calls").alias("rx_per_call"),
        ntile_bucket(4).alias("performance_quartile"),
    )


def rep_monthly_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return plan adherence and call frequency for each known rep and closed month with a call report."""
    star = open_star(spark, source)
    monthly_calls = _aggregate_calls(
        star.calls(star.calendar.closed), "rep_id", "month_id"
    )
    return _with_call_ratios(monthly_calls.join(star.reps.select("rep_id"), "rep_id"))


def call_to_rx_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rep's TTM conversion rate: the share of called doctors who prescribed in or after the call month."""
    star = open_star(spark, source)
    ttm = star.calendar.ttm
    calls = star.calls(ttm).filter("calls_made > 0 AND doctor_id IS NOT NULL")
    first_calls = calls.groupBy("rep_id", "doctor_id").agg(
        F.min("month_id").alias("first_visit")
    )
    # Checking the latest prescription is enough to tell whether any follows a call, which avoids a range join.
    sales = star.prescriptions(ttm).filter("units_prescribed > 0")
    last_sales = sales.groupBy("doctor_id").agg(F.max("month_id").alias("last_sale"))
    # Unlike a plain join, a null-safe join does not reuse the aggregate's partitioning, so Spark can split skewed keys.
    outcomes = join_null_safe(first_calls, last_sales, ["doctor_id"], "left")
    reps = outcomes.groupBy("rep_id").agg(
        F.count("*").alias("doctors_called"),
        F.count_if(F.col("last_sale") >= F.col("first_visit")).alias(
            "doctors_converted"
        ),
    )
    known_reps = reps.join(star.reps.select("rep_id"), "rep_id")
    return known_reps.withColumn(
        "conversion_pct", percent("doctors_converted", "doctors_called")
    )
