"""Market share analytics: low-share segments, share trends and market size, based on unit volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.analytics.kpi import region_market_share
from rxbeat.functions.arithmetic import (
    MONEY,
    crore,
    coalesce_zero,
    ratio,
    sum_if,
    sum_columns,
)
from rxbeat.functions.dates import in_months
from rxbeat.functions.measures import is_under_competitive_pressure, share_pct
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.sources.star import Source, Star, open_star

# Number of months compared at the start and end of the history to measure share erosion.
EROSION_WINDOW_MONTHS = 6

_YEARLY_UNIT_COLUMNS = (
    "ttm_units",
    "ttm_competitor_units",
    "py_units",
    "py_competitor_units",
)


def market_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Return TTM market size at our average price for each therapeutic area with both own and competitor sales."""
    star = open_star(spark, source)
    market_rows = activity.get_market_rows(star, star.calendar.ttm).withColumnRenamed(
        "revenue", "our_revenue"
    )
    area_totals = (
        market_rows.groupBy("ta_name")
        .agg(*sum_columns("our_units", "our_revenue", "competitor_units"))
        .dropna()
    )
    share = share_pct("our_units", "competitor_units")
    avg_price = ratio("our_revenue", "our_units")
    return area_totals.withColumns(
        {
            "our_revenue": F.col("our_revenue").cast(MONEY),
            "share_pct": share,
            "headroom_pct": 100 - share,
            "avg_price": avg_price,
            "market_size_cr": crore(
                (F.col("our_units") + F.col("competitor_units")) * avg_price
            ),
        }
    )


def weakest_share(
    spark: SparkSession, source: Source, below_pct: float = 45, limit: int = 15
) -> DataFrame:
    """Return the region and area pairs with the lowest TTM share, where the rounded share is under ``below_pct``."""
    below_threshold = region_market_share(spark, source).filter(
        F.col("market_share_pct") < below_pct
    )
    lowest_shares = below_threshold.orderBy(
        "market_share_pct", "region_id", "ta_name"
    ).limit(limit)
    rank = F.rank().over(unpartitioned_window().orderBy("market_share_pct"))
    return lowest_shares.drop("our_units", "competitor_units").withColumn(
        "weakest_rank", rank
    )


def compute_share_trend(star: Star, market_rows: DataFrame) -> DataFrame:
    """Compute ``share_trend`` from own and competitor units by zone, therapeutic area and month."""
    totals = market_rows.groupBy(
        "month_id", is_under_competitive_pressure(star.settings).alias("pressured")
    )
    totals = totals.agg(*sum_columns("our_units", "competitor_units"))
    grid = star.closed_months.select(
        "month_id", F.explode(F.lit([True, False])).alias("pressured")
    )
    trend = grid.join(totals, ["month_id", "pressured"], "left")
    return trend.withColumn("share_pct", share_pct("our_units", "competitor_units"))


def share_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return market share per closed month for zones and areas under competitive pressure versus the rest.

    If a month has no own or no competitor rows, those units are null and the share is null rather than 0 or 100.
    """
    star = open_star(spark, source)
    return compute_share_trend(
        star,
        activity.join_doctor_geography(
            star, activity.get_market_rows(star, star.calendar.closed)
        ),
    )


def share_trend_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the unweighted mean share of the first and last six months of each ``share_trend`` series."""
    star = open_star(spark, source)
    closed_months = star.calendar.closed
    start_share = F.avg(
        F.when(in_months(closed_months[:EROSION_WINDOW_MONTHS]), F.col("share_pct"))
    )
    end_share = F.avg(
        F.when(in_months(closed_months[-EROSION_WINDOW_MONTHS:]), F.col("share_pct"))
    )
    by_segment = share_trend(spark, star).groupBy("pressured")
    return by_segment.agg(
        start_share.alias("first_share_pct"),
        end_share.alias("last_share_pct"),
        (end_share - start_share).alias("change_pts"),
    )


def _yearly_unit_aggregates(star: Star) -> list[Column]:
    """Build TTM and prior-year sums of own and competitor units in ``activity.get_market_rows``, defaulting to 0."""
    period_filters = {
        "ttm": in_months(star.calendar.ttm),
        "py": in_months(star.calendar.py),
    }
    return [
        coalesce_zero(sum_if(in_period, measure)).alias(f"{period}_{suffix}")
        for period, in_period in period_filters.items()
        for suffix, measure in (
            ("units", "our_units"),
            ("competitor_units", "competitor_units"),
        )
    ]


def _share_change_columns() -> list[Column]:
    ttm_share = share_pct("ttm_units", "ttm_competitor_units")
    py_share = share_pct("py_units", "py_competitor_units")
    return [
        ttm_share.alias("ttm_share_pct"),
        py_share.alias("py_share_pct"),
        ((ttm_share - py_share) * 100).alias("share_change_bps"),
        ratio(
            "ttm_competitor_units", F.col("ttm_units") + F.col("ttm_competitor_units")
        ).alias("pressure_index"),
    ]


def share_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Return year-over-year share change and competitor share per territory and therapeutic area.

    Rows with a null territory are region subtotals. Groups with only competitor sales are included.
    """
    star = open_star(spark, source)
    keys = ["region_id", "territory_id", "ta_name"]
    market_rows = activity.aggregate_market_by_year(star, star.calendar.two_years)
    territory_totals = market_rows.groupBy(*keys).agg(*_yearly_unit_aggregates(star))
    grouped = territory_totals.groupingSets([keys, ["region_id", "ta_name"]], *keys)
    return grouped.agg(*sum_columns(*_YEARLY_UNIT_COLUMNS)).select(
        *keys, *_share_change_columns()
    )


def doctor_market_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return our share and its change per known doctor and therapeutic area, to detect switching to competitors.

    A doctor who prescribes only competitors' brands in an area is listed with a share of 0.
    """
    star = open_star(spark, source)
    market_rows = activity.get_market_rows(star, star.calendar.two_years)
    doctor_totals = activity.filter_known_doctors(
        star,
        market_rows.groupBy("doctor_id", "ta_name").agg(*_yearly_unit_aggregates(star)),
    )
    return doctor_totals.select(
        "doctor_id",
        "ta_name",
        "ttm_units",
        "ttm_competitor_units",
        *_share_change_columns(),
    )
