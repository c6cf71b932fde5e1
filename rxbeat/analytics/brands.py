"""Brand performance and growth drivers over the trailing twelve months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.analytics.kpi import product_performance
from rxbeat.functions.arithmetic import crore, percent, percent_gap, ratio, sum_columns
from rxbeat.functions.measures import growth_pct
from rxbeat.operators.combine import with_totals
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.sources.star import Source, Star, open_star


def with_portfolio_totals(
    star: Star, by_product: DataFrame, *measures: str
) -> DataFrame:
    """Sum measures per known brand and add ``all_<measure>`` grand totals that include unknown products.

    Unknown products are aggregated into one row first, so the window is bounded by the product dimension's size.
    """
    label_cols = ["brand_name", "lifecycle_stage"]
    brands = star.products.select(
        "product_id", F.col("product_id").alias("known_id"), *label_cols
    )
    brand_totals = (
        by_product.join(brands, "product_id", "left")
        .groupBy("known_id", *label_cols)
        .agg(*sum_columns(*measures))
    )
    with_grand_totals = brand_totals.withColumns(
        {f"all_{name}": F.sum(name).over(unpartitioned_window()) for name in measures}
    )
    return with_grand_totals.dropna(subset="known_id").withColumnRenamed(
        "known_id", "product_id"
    )


def _flag_growth_extremes(growth_col: str) -> dict[str, Column]:
    """Build flags for the highest- and lowest-growth brands, breaking ties by lowest ``product_id``."""
    sort_orders = {
        "is_best": F.desc_nulls_last(growth_col),
        "is_worst": F.asc_nulls_last(growth_col),
    }
    return {
        name: F.col(growth_col).isNotNull()
        & (
            F.row_number().over(unpartitioned_window().orderBy(order, "product_id"))
            == 1
        )
        for name, order in sort_orders.items()
    }


def product_rank_in_area(spark: SparkSession, source: Source) -> DataFrame:
    """Rank brands by TTM revenue within each therapeutic area, with growth and margin. Unsold brands tie for last."""
    area_window = Window.partitionBy("ta_name").orderBy(
        F.desc_nulls_last("ttm_revenue")
    )
    return product_performance(spark, source).select(
        "product_id",
        "ta_name",
        "brand_name",
        "lifecycle_stage",
        crore("ttm_revenue", 1).alias("ttm_rev_cr"),
        "yoy_growth_pct",
        crore("ttm_margin", 1).alias("ttm_margin_cr"),
        F.rank().over(area_window).alias("rank_in_area"),
    )


def brand_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue growth for each brand sold in the last two years, flagging the best and worst.

    Growth is null for brands with sales in only one of the two years.
    """
    star = open_star(spark, source)
    brands = activity.get_year_over_year_sales(star, "product_id").join(
        star.products, "product_id"
    )
    growth = growth_pct("ttm_revenue", "py_revenue").alias("yoy_pct")
    brands = brands.select(
        "product_id",
        "brand_name",
        "lifecycle_stage",
        "ttm_revenue",
        "py_revenue",
        growth,
    )
    return brands.withColumns(_flag_growth_extremes("yoy_pct"))


def mix_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Return each brand's TTM and PY share of total revenue and the change in percentage points."""
    star = open_star(spark, source)
    sales = activity.get_year_over_year_sales(
        star, "product_id", rows=star.prescriptions(star.calendar.closed)
    )
    ttm_cols = ("ttm_revenue", "all_ttm_revenue")
    py_cols = ("py_revenue", "all_py_revenue")
    return with_portfolio_totals(star, sales, "ttm_revenue", "py_revenue").select(
        "product_id",
        "brand_name",
        "lifecycle_stage",
        percent(*ttm_cols, 1).alias("ttm_share_pct"),
        percent(*py_cols, 1).alias("py_share_pct"),
        percent_gap(ttm_cols, py_cols, 1).alias("share_shift_pts"),
    )


def product_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return growth, list margin and TTM marketing spend for brands sold in both years, to guide investment."""
    star = open_star(spark, source)
    sales = activity.get_year_over_year_sales(star, "product_id").dropna(
        subset=["ttm_revenue", "py_revenue"]
    )
    spend = (
        star.spend(star.calendar.ttm).groupBy("product_id").agg(*sum_columns("spend"))
    )
    brands = with_totals(
        star.products.join(sales, "product_id"), "product_id", spend
    ).select(
        "product_id",
        "brand_name",
        "ta_name",
        "lifecycle_stage",
        "ttm_revenue",
        "ttm_units",
        "py_revenue",
        growth_pct("ttm_revenue", "py_revenue").alias("growth_pct"),
        percent(F.col("unit_price") - F.col("cost_per_unit"), "unit_price").alias(
            "margin_pct"
        ),
        crore("spend").alias("spend_cr"),
    )
    return brands.withColumns(_flag_growth_extremes("growth_pct"))


def rx_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return unit growth per known doctor and brand: -100 for lapsed pairs and null for new ones."""
    star = open_star(spark, source)
    prescriptions = activity.get_brand_prescriptions(star, star.calendar.two_years)
    sales = activity.filter_known_doctors(
        star,
        activity.get_year_over_year_sales(
            star, "doctor_id", "product_id", rows=prescriptions
        ),
    )
    sales = sales.select("doctor_id", "product_id", "ttm_units", "py_units").fillna(
        0, ["ttm_units", "py_units"]
    )
    return sales.withColumn("growth_pct", growth_pct("ttm_units", "py_units"))


def growth_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose revenue growth into reach (prescribers), depth (units per prescriber) and price (revenue per unit).

    The three TTM-over-PY ratios multiply to the revenue ratio. A null ``product_id`` marks the portfolio total.
    """
    star = open_star(spark, source)
    prescriptions = activity.get_brand_prescriptions(
        star, star.calendar.two_years
    ).filter("units_prescribed > 0")
    sales = activity.filter_known_doctors(
        star,
        activity.get_year_over_year_sales(
            star, "doctor_id", "product_id", rows=prescriptions
        ),
    )
    sum_exprs = sum_columns("ttm_units", "py_units", "ttm_revenue", "py_revenue")
    by_prescriber = sales.groupingSets(
        [["doctor_id", "product_id"], ["doctor_id"]], "doctor_id", "product_id"
    )
    brands = (
        by_prescriber.agg(*sum_exprs)
        .groupBy("product_id")
        .agg(
            F.count("ttm_units").alias("ttm_prescribers"),
            F.count("py_units").alias("py_prescribers"),
            *sum_exprs,
        )
    )

    def yoy_ratio(numerator: str, denominator: str) -> Column:
        return ratio(
            ratio(f"ttm_{numerator}", f"ttm_{denominator}"),
            ratio(f"py_{numerator}", f"py_{denominator}"),
        )

    return brands.select(
        "product_id",
        "ttm_prescribers",
        "py_prescribers",
        F.when(
            F.col("ttm_prescribers") > 0, ratio("ttm_prescribers", "py_prescribers")
        ).alias("reach_ratio"),
        yoy_ratio("units", "prescribers").alias("depth_ratio"),
        yoy_ratio("revenue", "units").alias("price_ratio"),
        ratio("ttm_revenue", "py_revenue").alias("revenue_ratio"),
    )
