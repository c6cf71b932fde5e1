"""The three growth levers in crore: white space, share recapture and marketing reallocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import (
    crore,
    coalesce_zero,
    percent,
    ratio,
    sum_if,
    sum_or_zero,
    sum_columns,
)
from rxbeat.functions.measures import (
    growth_pct,
    is_under_competitive_pressure,
    roi,
    share_pct,
)
from rxbeat.operators.combine import explode_records, with_scalars
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.plans.segments import (
    load_doctor_profiles,
    load_doctor_values,
    with_white_space,
)
from rxbeat.sources.schema import PRESCRIPTIONS
from rxbeat.sources.star import Source, Star, open_star


def sum_white_space(doctors: DataFrame) -> DataFrame:
    """Return one row with the total ``white_space_cr`` of the given doctors."""
    return doctors.agg(crore(F.sum("white_space_value")).alias("white_space_cr"))


def share_recapture(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the TTM revenue from closing part of the share gap between the pressured market and the rest.

    Incremental units are valued at our average price in the pressured market. The value is negative if it leads.
    """
    star = open_star(spark, source)
    is_pressured = is_under_competitive_pressure(star.settings)
    market = activity.aggregate_market_by_year(star, star.calendar.ttm)
    totals = market.agg(
        coalesce_zero(sum_if(is_pressured, "our_units")).alias("own"),
        coalesce_zero(sum_if(is_pressured, "competitor_units")).alias("rival"),
        coalesce_zero(sum_if(is_pressured, "revenue")).alias("revenue"),
        coalesce_zero(sum_if(~is_pressured, "our_units")).alias("own_elsewhere"),
        coalesce_zero(sum_if(~is_pressured, "competitor_units")).alias(
            "rival_elsewhere"
        ),
    )
    share = share_pct("own", "rival")
    benchmark = share_pct("own_elsewhere", "rival_elsewhere")
    share_gain = (benchmark - share) * star.settings.recaptured_fraction
    incremental_units = share_gain / 100 * (F.col("own") + F.col("rival"))
    avg_price = ratio("revenue", "own")
    return totals.select(
        share.alias("pressured_share_pct"),
        benchmark.alias("rest_share_pct"),
        (share + share_gain).alias("target_share_pct"),
        incremental_units.alias("incremental_units"),
        avg_price.alias("avg_price"),
        crore(incremental_units * avg_price).alias("recapture_cr"),
    )


def compute_reallocation_gain(star: Star) -> DataFrame:
    """Return one row with ``reallocation_cr``, the TTM margin gained by moving budget from the overfunded channel."""
    settings = star.settings

    def sum_for_channel(channel: str, measure: str) -> Column:
        return sum_if(F.col("channel") == channel, measure)

    from_channel = settings.overfunded_channel
    to_channel = settings.underfunded_channel
    from_roi, to_roi = (
        roi(
            sum_for_channel(channel, "conversions"),
            sum_for_channel(channel, "spend"),
            settings,
        )
        for channel in (from_channel, to_channel)
    )
    gain = crore(
        sum_for_channel(from_channel, "spend")
        * settings.reallocated_fraction
        * (to_roi - from_roi)
    )
    return activity.aggregate_by_channel(star, star.calendar.ttm).agg(
        gain.alias("reallocation_cr")
    )


def compute_lever_values(star: Star, doctors: DataFrame) -> DataFrame:
    """Return one row with the unrounded values of all three levers. White space is summed over ``doctors``."""
    recapture = share_recapture(star.spark, star).select("recapture_cr")
    return with_scalars(
        sum_white_space(doctors), recapture, compute_reallocation_gain(star)
    )


def build_opportunity_register(lever_values: DataFrame) -> DataFrame:
    """Unpivot the output of ``compute_lever_values`` into ``opportunity_register`` rows."""
    levers = (
        ("white_space", "Revenue", "white_space_cr"),
        ("share_recapture", "Revenue", "recapture_cr"),
        ("marketing_reallocation", "Margin", "reallocation_cr"),
    )
    records = [
        {"lever": lever, "lever_type": lever_type, "value_cr": F.round(column, 1)}
        for lever, lever_type, column in levers
    ]
    return explode_records(lever_values, records)


def compute_revenue_levers(star: Star) -> DataFrame:
    """Return one row with ``white_space_cr`` and ``recapture_cr``."""
    doctors = with_white_space(load_doctor_values(star), star.settings)
    return with_scalars(
        share_recapture(star.spark, star).select("recapture_cr"),
        sum_white_space(doctors),
    )


def opportunity_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Return the four waterfall chart steps: TTM revenue, white space, share recapture and addressable revenue."""
    star = open_star(spark, source)
    ttm = star.calendar.ttm
    star = star.summed_by_year(ttm_only=[PRESCRIPTIONS])
    ttm_revenue = star.prescriptions(ttm).agg(
        crore(sum_or_zero("revenue")).alias("current_cr")
    )
    current = F.col("current_cr")
    white_space = F.col("white_space_cr")
    recapture = F.col("recapture_cr")
    steps = {
        "current": (0.0, current),
        "white_space": (current, white_space),
        "share_recapture": (current + white_space, recapture),
        "addressable": (0.0, current + white_space + recapture),
    }
    upside = percent(white_space + recapture, current)
    records = [
        {
            "step_no": step_no,
            "step_name": name,
            "base_cr": base,
            "value_cr": value,
            "upside_pct": upside,
        }
        for step_no, (name, (base, value)) in enumerate(steps.items(), start=1)
    ]
    return explode_records(
        with_scalars(compute_revenue_levers(star), ttm_revenue), records
    )


def build_region_quadrant(star: Star, doctors: DataFrame) -> DataFrame:
    """Build ``region_quadrant`` from the output of ``load_doctor_profiles`` with white space added."""
    totals = sum_columns(
        "ttm_revenue",
        "py_revenue",
        "ttm_units",
        "competitor_units",
        "white_space_value",
    )
    regions = (
        doctors.groupBy("region_id")
        .agg(*totals)
        .dropna()
        .join(star.regions, "region_id")
    )
    regions = regions.select(
        "region_id",
        "region_name",
        "zone_name",
        crore("ttm_revenue").alias("ttm_rev_cr"),
        growth_pct("ttm_revenue", "py_revenue").alias("growth_pct"),
        share_pct("ttm_units", "competitor_units").alias("share_pct"),
        crore("white_space_value").alias("white_space_cr"),
    )
    is_low_growth, is_low_share = (
        F.col(name) < F.median(name).over(unpartitioned_window())
        for name in ("growth_pct", "share_pct")
    )
    rank = F.row_number().over(
        unpartitioned_window().orderBy(F.desc("white_space_cr"), "region_id")
    )
    return regions.withColumns(
        {
            "laggard": F.coalesce(is_low_growth & is_low_share, F.lit(False)),
            "white_space_rank": rank,
        }
    )


def region_quadrant(spark: SparkSession, source: Source) -> DataFrame:
    """Return share and growth per region, ranked by white space; a laggard is below the median on both.

    Regions are included only if they have sales in both years and TTM competitor rows.
    """
    star = open_star(spark, source)
    return build_region_quadrant(
        star, with_white_space(load_doctor_profiles(star), star.settings)
    )


def region_opportunity_top(
    spark: SparkSession, source: Source, limit: int = 8
) -> DataFrame:
    """Return the top regions of ``region_quadrant`` by white space, in descending order."""
    return region_quadrant(spark, source).orderBy("white_space_rank").limit(limit)
