"""Monthly and TTM dashboard measures by region and brand for every closed month.

Facts are pre-aggregated to a grain bounded by the dimension tables, and all rolling sums run over those
aggregates. The exact distinct prescriber count is also additive: each prescription contributes +1 once the
doctor's earlier prescriptions have left the TTM window, and -1 twelve months after its own month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import MONEY, sum_or_zero, sum_columns
from rxbeat.functions.dates import month_number
from rxbeat.functions.measures import gross_margin, growth_pct, roi, share_pct
from rxbeat.operators.combine import explode_records, join_null_safe, union_by_name
from rxbeat.sources.folders import Location
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import publish_table

MONTHS_PER_YEAR = 12
MONTHLY_MEASURE_TYPES = {
    "revenue": MONEY,
    "units": "bigint",
    "margin": MONEY,
    "spend": MONEY,
    "conversions": "bigint",
}


def _optional_isin(column: str, values: Sequence | None) -> Column:
    return F.lit(True) if values is None else F.col(column).isin(list(values))


def _aggregate_market_cells(
    star: Star, regions: DataFrame, brands: DataFrame
) -> DataFrame:
    """Aggregate own and competitor volume by selected region, brand or therapeutic area, and month.

    ``doctors`` counts prescribers of a selected brand, grouped by the month in which their row starts counting
    toward the prescribers of that brand (``enters_brand``) and of any selected brand (``enters_any``).
    """
    closed_months = star.calendar.closed
    market_rows = activity.join_doctor_geography(
        star, activity.get_market_rows(star, closed_months)
    ).join(regions, "region_id", "left_semi")
    market_rows = market_rows.join(
        brands.select("product_id", F.lit(True).alias("selected")), "product_id", "left"
    )
    market_rows = market_rows.withColumns(
        {
            "month_no": month_number(closed_months),
            "counts": F.col("selected") & (F.col("our_units") > 0),
        }
    )

    def get_entry_month(*keys: str) -> Column:
        # Cleaned data has one row per doctor, brand or area, and month, so window partitions are bounded in size.
        previous_month = F.lag("month_no").over(
            Window.partitionBy("doctor_id", "counts", *keys).orderBy("month_no")
        )
        return F.when(
            F.col("counts"), F.greatest("month_no", previous_month + MONTHS_PER_YEAR)
        )

    market_rows = market_rows.withColumns(
        {"enters_any": get_entry_month(), "enters_brand": get_entry_month("product_id")}
    )
    grouped = market_rows.groupBy(
        "region_id", "ta_name", "product_id", "month_no", "enters_any", "enters_brand"
    )
    return pin(
        grouped.agg(
            *sum_columns("revenue", "our_units", "competitor_units"),
            F.count_if("counts").alias("doctors"),
        )
    )


def _aggregate_own_totals(
    star: Star, market_cells: DataFrame, regions: DataFrame, brands: DataFrame
) -> DataFrame:
    """Aggregate monthly measures and prescriber count deltas by region and brand, with subtotals and grand totals."""
    keys = ["region_id", "product_id"]
    own_sales = market_cells.join(brands, "product_id").withColumnRenamed(
        "our_units", "units"
    )
    doctor_count = F.col("doctors")
    delta_records = [
        {"month_no": F.col("enters_brand"), "of_brand": doctor_count, "of_any": 0},
        {"month_no": F.col("enters_any"), "of_brand": 0, "of_any": doctor_count},
        {
            "month_no": F.col("month_no") + MONTHS_PER_YEAR,
            "of_brand": -doctor_count,
            "of_any": -doctor_count,
        },
    ]
    spend = (
        star.spend(star.calendar.closed)
        .join(regions, "region_id")
        .join(brands, "product_id")
    )
    measure_dfs = [
        own_sales.select(
            *keys, "month_no", "revenue", "units", gross_margin("units").alias("margin")
        ),
        explode_records(own_sales.filter(doctor_count > 0), delta_records, keys),
        spend.groupBy(*keys, month_number(star.calendar.closed).alias("month_no")).agg(
            *sum_columns("spend", "conversions")
        ),
    ]
    grouping_sets = [["month_no", *level] for level in (keys, keys[:1], keys[1:], [])]
    prescriber_delta = F.when(
        F.grouping("product_id") == 1, sum_or_zero("of_any")
    ).otherwise(sum_or_zero("of_brand"))
    return (
        union_by_name(measure_dfs)
        .groupingSets(grouping_sets, "month_no", *keys)
        .agg(
            *sum_columns(*MONTHLY_MEASURE_TYPES),
            prescriber_delta.alias("new_prescribers"),
        )
    )


def _aggregate_market_totals(market_cells: DataFrame, brands: DataFrame) -> DataFrame:
    keys = ["region_id", "ta_name"]
    grouping_sets = [["month_no", *level] for level in (keys, keys[:1], keys[1:], [])]
    markets = market_cells.join(brands, "ta_name", "left_semi").groupingSets(
        grouping_sets, "month_no", *keys
    )
    return markets.agg(
        (sum_or_zero("our_units") + sum_or_zero("competitor_units")).alias(
            "market_units"
        )
    )


def _build_dimension_grid(
    star: Star, regions: DataFrame, brands: DataFrame
) -> DataFrame:
    """Build all closed month, region and brand combinations, with nulls for totals. Both dimensions are fixed-size."""
    grid = star.closed_months.select(
        "month_id", month_number(star.calendar.closed).alias("month_no")
    )
    for dimension in (
        regions.select("region_id"),
        brands.select("product_id", "ta_name"),
    ):
        entries = dimension.agg(F.collect_list(F.struct(*dimension.columns))).scalar()
        grid = grid.withColumn("entries", entries).select(
            *grid.columns, F.inline(F.expr("entries || array(NULL)"))
        )
    return grid


def region_product_slicer(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    first_month: int | None = None,
    last_month: int | None = None,
    zones: Sequence[str] | None = None,
    region_ids: Sequence[int] | None = None,
    areas: Sequence[str] | None = None,
    product_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Publish ``slices``: monthly sales and marketing measures per region and brand, with TTM KPIs as of each month.

    A null region or brand marks a total over the selection, with ratios computed from the summed measures. Share
    is relative to all own and competitor units in the therapeutic areas of the row's brands. The month range only
    filters the output, so TTM windows still include months before ``first_month``.
    """
    star = open_star(spark, source)
    regions = star.regions.filter(
        _optional_isin("zone_name", zones) & _optional_isin("region_id", region_ids)
    )
    brands = star.products.filter(
        _optional_isin("ta_name", areas) & _optional_isin("product_id", product_ids)
    )
    market_cells = _aggregate_market_cells(star, regions, brands)
    own_totals = _aggregate_own_totals(star, market_cells, regions, brands)
    monthly_totals = join_null_safe(
        _build_dimension_grid(star, regions, brands),
        own_totals,
        ["region_id", "product_id", "month_no"],
        "left",
    )
    monthly_totals = join_null_safe(
        monthly_totals,
        _aggregate_market_totals(market_cells, brands),
        ["region_id", "ta_name", "month_no"],
        "left",
    )
    monthly_totals = monthly_totals.fillna(
        0, [*MONTHLY_MEASURE_TYPES, "new_prescribers", "market_units"]
    )

    slice_window = Window.partitionBy("region_id", "product_id").orderBy("month_no")

    def sum_ttm(column: str, years_back: int = 0) -> Column:
        return F.sum(column).over(
            slice_window.rowsBetween(
                1 - MONTHS_PER_YEAR * (years_back + 1), -MONTHS_PER_YEAR * years_back
            )
        )

    yoy_growth = F.when(
        F.col("month_no") >= 2 * MONTHS_PER_YEAR,
        growth_pct(sum_ttm("revenue"), sum_ttm("revenue", 1)),
    )
    slices = monthly_totals.select(
        "region_id",
        "product_id",
        "month_id",
        *(
            F.col(name).cast(data_type)
            for name, data_type in MONTHLY_MEASURE_TYPES.items()
        ),
        sum_ttm("revenue").cast(MONEY).alias("ttm_revenue"),
        F.sum("new_prescribers").over(slice_window).alias("ttm_prescribers"),
        roi(sum_ttm("conversions"), sum_ttm("spend"), star.settings).alias("ttm_roi"),
        share_pct(sum_ttm("units"), sum_ttm("market_units") - sum_ttm("units")).alias(
            "ttm_share_pct"
        ),
        yoy_growth.alias("ttm_yoy_pct"),
    )
    month = F.col("month_id")
    return publish_table(
        target,
        "slices",
        slices.filter(month.between(first_month or month, last_month or month)),
    )
