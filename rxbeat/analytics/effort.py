"""Doctor-level sales call allocation and effectiveness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import percent, ratio, sum_columns
from rxbeat.functions.buckets import ntile_bucket, quantile_bucket
from rxbeat.functions.measures import correlation
from rxbeat.operators.combine import explode_records, with_group_stats, with_scalars
from rxbeat.operators.quantiles import compute_quantiles
from rxbeat.operators.ranking import rank_rows
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, open_star


def with_neglect_flags(df: DataFrame, potential_col: str, effort_col: str) -> DataFrame:
    """Flag rows with above-median potential as ``high_potential``, and also as ``neglected`` if effort is below
    the lower quartile. Null comparisons count as false. ``df`` is read twice, so ``pin`` it if it is expensive.
    """
    thresholds = compute_quantiles(
        df, _median=(potential_col, 0.5), _quartile=(effort_col, 0.25)
    )
    is_high_potential = F.coalesce(
        F.col(potential_col) > F.col("_median"), F.lit(False)
    )
    is_low_effort = F.coalesce(F.col(effort_col) < F.col("_quartile"), F.lit(False))
    flags = [
        is_high_potential.alias("high_potential"),
        (is_high_potential & is_low_effort).alias("neglected"),
    ]
    return with_scalars(df, thresholds).select(*df.columns, *flags)


def compute_effort_gap(doctors: DataFrame) -> DataFrame:
    """Compute ``effort_gap`` from a pinned DataFrame of doctors with panel size and TTM activity."""
    flagged = with_neglect_flags(doctors, "patient_panel_size", "ttm_calls").filter(
        "high_potential"
    )
    flagged = flagged.withColumnRenamed("neglected", "white_space").select(
        "doctor_id",
        "territory_id",
        "patient_panel_size",
        "ttm_calls",
        "ttm_units",
        "white_space",
    )
    return with_group_stats(
        flagged,
        (),
        white_space_share_pct=percent(F.count_if("white_space"), F.count("*")),
    )


def effort_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return doctors with an above-median panel size, flagging bottom-quartile TTM calls as white space."""
    doctors = activity.get_doctor_ttm_activity(open_star(spark, source))
    return compute_effort_gap(
        pin(
            doctors.select(
                "doctor_id",
                "territory_id",
                "patient_panel_size",
                "ttm_calls",
                "ttm_units",
            )
        )
    )


def _aggregate_by_call_decile(
    doctors: DataFrame, calls_col: str, units_col: str, decile_expr: Column
) -> DataFrame:
    doctor_activity = doctors.select(
        "doctor_id", F.col(calls_col).alias("calls"), F.col(units_col).alias("units")
    )
    by_decile = rank_rows(doctor_activity, "calls", ties=["doctor_id"]).groupBy(
        decile_expr.alias("call_decile")
    )
    return by_decile.agg(F.count("*").alias("doctors"), *sum_columns("calls", "units"))


def call_decile_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time units per call for equal-sized doctor deciles, numbered by ascending call count."""
    doctors = activity.get_doctor_history(open_star(spark, source))
    return _aggregate_by_call_decile(
        doctors, "total_calls", "total_units", ntile_bucket(10)
    ).select(
        "call_decile",
        "doctors",
        ratio("calls", "doctors", 1).alias("avg_calls"),
        ratio("units", "calls", 1).alias("rx_per_call"),
    )


def call_band() -> Column:
    """Label the bottom three call deciles ``low`` and the top three ``high``."""
    return F.when(F.col("call_decile") <= 3, "low").when(
        F.col("call_decile") >= 8, "high"
    )


def compute_returns_by_quantile(
    doctors: DataFrame, calls_col: str, units_col: str
) -> DataFrame:
    """Compute ``diminishing_returns`` from the given per-doctor call and unit columns."""
    deciles = _aggregate_by_call_decile(
        doctors, calls_col, units_col, quantile_bucket(10)
    ).withColumns(
        {
            "avg_calls": ratio("calls", "doctors"),
            "rx_per_call": ratio("units", F.greatest("calls", F.lit(1))),
        }
    )
    band_mean = F.avg("rx_per_call").over(Window.partitionBy(call_band()))
    return deciles.withColumn(
        "band_rx_per_call", F.when(call_band().isNotNull(), band_mean)
    )


def diminishing_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Return TTM units per call by quantile-based call decile, with the means of the low and high bands.

    A decile with no calls uses a denominator of 1 to avoid division by zero.
    """
    return compute_returns_by_quantile(
        activity.get_doctor_ttm_activity(open_star(spark, source)),
        "ttm_calls",
        "ttm_units",
    )


def compute_call_correlations(doctor_history: DataFrame) -> DataFrame:
    """Compute ``effort_correlation`` from a DataFrame with the ``activity.get_doctor_history`` schema."""
    prefix_by_basis = {"all_time": "total", "ttm": "ttm"}
    correlations = doctor_history.agg(
        *(
            correlation(f"{prefix}_calls", f"{prefix}_units").alias(
                f"{prefix}_with_units"
            )
            for prefix in prefix_by_basis.values()
        ),
        *(
            correlation(f"{prefix}_calls", "patient_panel_size").alias(
                f"{prefix}_with_panel"
            )
            for prefix in prefix_by_basis.values()
        ),
    )
    records = [
        {
            "basis": basis,
            "corr_calls_units": F.round(f"{prefix}_with_units", 2),
            "corr_calls_panel": F.round(f"{prefix}_with_panel", 2),
        }
        for basis, prefix in prefix_by_basis.items()
    ]
    return explode_records(correlations, records)


def effort_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time and TTM correlations of calls with prescribed units and with panel size (potential)."""
    return compute_call_correlations(
        activity.get_doctor_history(open_star(spark, source))
    )
