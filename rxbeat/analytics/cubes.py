"""Precomputed aggregates for every dashboard slicer and drill-down path.

Facts are first aggregated to the finest grain, whose row count is bounded by the dimension tables,
and only then expanded into grouping sets. Rolled-up columns are null in subtotal rows.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import MONEY, percent, sum_or_zero, sum_columns
from rxbeat.functions.measures import gross_margin, roi, share_pct
from rxbeat.operators.combine import union_by_name
from rxbeat.sources.star import Source, Star, open_star

PRODUCT_HIERARCHY = ("ta_name", "product_id")
CALENDAR_HIERARCHY = ("cal_year", "cal_quarter", "month_id")
# All (product depth, calendar depth) pairs, from 0 (grand total) to the leaf level of each hierarchy.
GROUPING_DEPTHS = tuple(
    product(range(len(PRODUCT_HIERARCHY) + 1), range(len(CALENDAR_HIERARCHY) + 1))
)


def slicer_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of revenue, share and marketing measures by zone, therapeutic area and fiscal year."""
    star = open_star(spark, source)
    closed_months = star.calendar.closed
    grain = ["zone_name", "ta_name", "month_id"]
    measure_types = {
        "revenue": MONEY,
        "units": "bigint",
        "competitor_units": "bigint",
        "spend": MONEY,
        "conversions": "bigint",
    }
    market = activity.join_doctor_geography(
        star, activity.get_market_rows(star, closed_months)
    ).withColumnRenamed("our_units", "units")
    spend = (
        star.spend(closed_months)
        .join(star.regions, "region_id")
        .join(star.products, "product_id")
    )
    base_totals = (
        union_by_name([market, spend.select(*grain, "spend", "conversions")])
        .groupBy(*grain)
        .agg(*sum_columns(*measure_types))
    )
    cube = base_totals.join(star.months, "month_id").cube(
        "zone_name", "ta_name", "fiscal_year"
    )
    return cube.agg(
        *(
            sum_or_zero(name).cast(dtype).alias(name)
            for name, dtype in measure_types.items()
        )
    ).withColumns(
        {
            "share_pct": share_pct("units", "competitor_units"),
            "roi": roi("conversions", "spend", star.settings),
            "marketing_pct": percent("spend", "revenue"),
        }
    )


def _aggregate_monthly_brand_sales(star: Star) -> DataFrame:
    """Aggregate sales by brand and month. Each ``first_<product depth>_<calendar depth>`` column counts
    the doctors whose first prescription in that drill-down group falls in this brand and month.

    Cleaned data has at most one row per doctor, brand and month, so the window partitions are bounded.
    """
    prescriptions = activity.get_brand_prescriptions(star, star.calendar.closed)
    for product_depth in range(len(PRODUCT_HIERARCHY) + 1):
        doctor_window = Window.partitionBy(
            "doctor_id", *PRODUCT_HIERARCHY[:product_depth]
        ).orderBy("month_id")
        prescriptions = prescriptions.withColumn(
            f"previous_{product_depth}", F.lag("month_id").over(doctor_window)
        )
    period_starts = [
        F.min("month_id")
        .over(Window.partitionBy(*CALENDAR_HIERARCHY[:calendar_depth]))
        .alias(f"start_{calendar_depth}")
        for calendar_depth in range(len(CALENDAR_HIERARCHY) + 1)
    ]
    first_seen_counts = [
        F.expr(
            f"count(doctor_id) FILTER (WHERE (previous_{product_depth} >= start_{calendar_depth}) IS NOT TRUE) first_{product_depth}_{calendar_depth}"
        )
        for product_depth, calendar_depth in GROUPING_DEPTHS
    ]
    grouped = prescriptions.join(
        star.closed_months.select("month_id", *period_starts), "month_id"
    ).groupBy("product_id", "month_id")
    return grouped.agg(
        *sum_columns("revenue"),
        F.sum("units_prescribed").alias("units"),
        *first_seen_counts,
    )


def product_calendar_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, realised margin and exact prescriber counts at every product and calendar level.

    Each doctor is counted only on their first row in a group. This makes distinct counts additive, so
    twelve grouping sets need one shuffle by doctor instead of a 12x expansion of the fact table.
    """
    star = open_star(spark, source)
    monthly_sales = (
        _aggregate_monthly_brand_sales(star)
        .join(star.products, "product_id")
        .join(star.months, "month_id")
    )
    product_depth_expr = sum(1 - F.grouping(level) for level in PRODUCT_HIERARCHY)
    calendar_depth_expr = sum(1 - F.grouping(level) for level in CALENDAR_HIERARCHY)
    prescriber_counts = [
        F.when(
            (product_depth_expr == product_depth)
            & (calendar_depth_expr == calendar_depth),
            F.sum(f"first_{product_depth}_{calendar_depth}"),
        )
        for product_depth, calendar_depth in GROUPING_DEPTHS
    ]
    grouping_sets = [
        [*PRODUCT_HIERARCHY[:product_depth], *CALENDAR_HIERARCHY[:calendar_depth]]
        for product_depth, calendar_depth in GROUPING_DEPTHS
    ]
    return monthly_sales.groupingSets(
        grouping_sets, *PRODUCT_HIERARCHY, *CALENDAR_HIERARCHY
    ).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").alias("units"),
        F.sum(gross_margin("units")).cast(MONEY).alias("margin"),
        percent(F.sum(gross_margin("units")), F.sum("revenue")).alias("margin_pct"),
        F.coalesce(*prescriber_counts).alias("prescribers"),
    )
