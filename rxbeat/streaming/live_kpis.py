"""Monthly sales, market share and call coverage, updated incrementally from the fact feeds.

Rows are never dropped for arriving late, or before their doctor, product or month dimension record.
Results do not depend on arrival order, micro-batch boundaries or restarts. Forecast months are
included because they are the months still receiving data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import percent, sum_or_zero, sum_columns
from rxbeat.functions.measures import share_pct
from rxbeat.operators.cleaning import has_valid_measures
from rxbeat.operators.combine import union_by_name
from rxbeat.operators.layout import by_doctor
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import CALLS, COMPETITOR_RX, PRESCRIPTIONS, Table
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.streaming.feeds import read_feed
from rxbeat.streaming.running_totals import RunningTotals


def _read_valid_feed(star: Star, fact: Table, files_per_batch: int | None) -> DataFrame:
    raw_df = read_feed(star, fact, files_per_batch)
    valid_df = raw_df.filter(has_valid_measures(fact) & F.col("month_id").isNotNull())
    return valid_df.select(F.col(fact.key).alias("row_id"), *fact.grain, *fact.measures)


def _with_doctor_location(star: Star, df: DataFrame, column: str) -> DataFrame:
    """Add the doctor's location ``column``, or null if unknown.

    Rows with a null ``doctor_id`` are dropped because they can never match.
    """
    return df.dropna(subset="doctor_id").join(
        star.placed_doctors.select("doctor_id", column), "doctor_id", "left"
    )


def stream_monthly_portfolio(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``monthly_portfolio``: prescriptions, revenue, units and new patients per month."""
    star = open_star(spark, source)
    totals = RunningTotals(
        name="monthly_portfolio",
        grain=PRESCRIPTIONS.grain,
        keys=("month_id",),
        measures=(
            F.count("*").alias("prescription_rows"),
            F.sum("revenue").alias("revenue"),
            F.sum("units_prescribed").alias("units"),
            F.sum("new_patient_count").alias("new_patients"),
        ),
        months=star.calendar.months,
    )
    return totals.update(_read_valid_feed(star, PRESCRIPTIONS, files_per_batch), target)


def stream_market_share(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``market_share``: own and competitor units per region, therapeutic area and month.

    The two streams are unioned rather than joined, so neither has to wait for the other.
    """
    star = open_star(spark, source)
    own_areas_df = star.products.select(
        "product_id", F.col("ta_name").alias("own_area")
    )
    known_areas_df = star.products.select(
        F.col("ta_name").alias("rival_area"), "ta_name"
    ).distinct()

    def with_area_and_region(df: DataFrame) -> DataFrame:
        with_region_df = _with_doctor_location(star, df, "region_id")
        enriched_df = with_region_df.join(own_areas_df, "product_id", "left").join(
            known_areas_df, "rival_area", "left"
        )
        return enriched_df.select(
            *with_region_df.columns, F.coalesce("own_area", "ta_name").alias("ta_name")
        )

    totals = RunningTotals(
        name="market_share",
        # Own rows are keyed by product and competitor rows by therapeutic area, so one grain covers both feeds.
        grain=("doctor_id", "product_id", "rival_area", "month_id"),
        keys=("region_id", "ta_name", "month_id"),
        measures=(
            sum_or_zero("units_prescribed").alias("our_units"),
            sum_or_zero("competitor_units").alias("competitor_units"),
        ),
        months=star.calendar.months,
        enrich=with_area_and_region,
        finish=lambda agg_df: agg_df.withColumn(
            "share_pct", share_pct("our_units", "competitor_units")
        ),
        layout=by_doctor,
    )
    own_df = _read_valid_feed(star, PRESCRIPTIONS, files_per_batch)
    competitor_df = _read_valid_feed(
        star, COMPETITOR_RX, files_per_batch
    ).withColumnRenamed("ta_name", "rival_area")
    return totals.update(union_by_name([own_df, competitor_df]), target)


def stream_call_coverage(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``call_coverage``: calls and exact distinct doctors visited per territory and month."""
    star = open_star(spark, source)
    doctor_counts_df = star.doctors.groupBy("territory_id").agg(
        F.count("*").alias("doctors")
    )

    def with_coverage(agg_df: DataFrame) -> DataFrame:
        coverage = percent("doctors_covered", "doctors").alias("coverage_pct")
        return agg_df.join(doctor_counts_df, "territory_id", "left").select(
            *agg_df.columns, coverage
        )

    visited_id = F.when(F.col("calls_made") > 0, F.col("doctor_id"))
    totals = RunningTotals(
        name="call_coverage",
        grain=CALLS.grain,
        keys=("territory_id", "month_id"),
        measures=(
            *sum_columns("calls_planned", "calls_made"),
            F.count_distinct(visited_id).alias("doctors_covered"),
        ),
        months=star.calendar.months,
        enrich=lambda df: _with_doctor_location(star, df, "territory_id"),
        finish=with_coverage,
    )
    return totals.update(
        _read_valid_feed(star, CALLS, files_per_batch).drop("samples_dropped"), target
    )
