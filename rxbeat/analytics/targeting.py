"""Doctor and hospital targeting lists, ranked by TTM revenue.

Revenue ties are broken by ascending ID, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.analytics import activity
from rxbeat.functions.arithmetic import MONEY, lakh, percent, ratio, sum_if
from rxbeat.functions.buckets import ntile_bucket
from rxbeat.operators.combine import join_null_safe, with_totals
from rxbeat.operators.ranking import get_top_k, rank_rows, unpartitioned_window
from rxbeat.sources.star import Source, Star, open_star


def _get_placed_doctor_sales(star: Star) -> DataFrame:
    return with_totals(
        star.placed_doctors, "doctor_id", activity.get_ttm_sales_by_doctor(star)
    )


def _rank_top_doctors(
    star: Star, doctors: DataFrame, scope: Column, limit: int
) -> DataFrame:
    """Rank region-mapped ``doctors`` by TTM revenue within each ``scope``, keeping ranks up to ``limit``.

    Spark applies the window group limit in each task before the shuffle, so only the top rows of a scope are
    shuffled. Deciles need only the scope's row count, and names are joined after the limit is applied.
    """
    scope_sizes = (
        doctors.select(scope.alias("scope_region_id"))
        .groupBy("scope_region_id")
        .count()
    )
    doctor_sales = with_totals(
        doctors.select("doctor_id", "region_id"),
        "doctor_id",
        activity.get_ttm_sales_by_doctor(star),
    )
    scope_window = Window.partitionBy("scope_region_id")
    rank = F.rank().over(scope_window.orderBy(F.desc("ttm_revenue")))
    top_ranked = (
        doctor_sales.withColumn("scope_region_id", scope)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
    )
    top_ranked = top_ranked.withColumn(
        "position", F.row_number().over(scope_window.orderBy("rank", "doctor_id"))
    )
    top_ranked = join_null_safe(
        top_ranked,
        scope_sizes.withColumnRenamed("count", "group_size"),
        ["scope_region_id"],
        "inner",
    )
    return (
        top_ranked.join(star.doctors, "doctor_id")
        .join(star.regions, "region_id")
        .select(
            "scope_region_id",
            "doctor_id",
            F.col("rank").cast("bigint").alias("rank_in_scope"),
            "doctor_name",
            "specialty",
            "region_name",
            "ttm_revenue",
            "ttm_units",
            ntile_bucket(10).alias("decile"),
        )
    )


def top_doctors_in(
    spark: SparkSession, source: Source, region_id: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the top doctors by TTM revenue in one region, or nationally if no region is given.

    Rank and decile are computed within that scope. All doctors tied at the limit are included.
    """
    star = open_star(spark, source)
    doctors = star.placed_doctors
    if region_id is not None:
        doctors = doctors.filter(F.col("region_id") == region_id)
    return _rank_top_doctors(star, doctors, F.lit(region_id).cast("bigint"), limit)


def top_doctors(
    spark: SparkSession, source: Source, region_id: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the top doctors nationally (null scope) and per region, or only for ``region_id`` if given."""
    if region_id is not None:
        return top_doctors_in(spark, source, region_id, limit)
    star = open_star(spark, source)
    return _rank_top_doctors(
        star, star.placed_doctors, F.explode(F.array(F.lit(None), "region_id")), limit
    )


def top_prescribers(spark: SparkSession, source: Source, limit: int = 25) -> DataFrame:
    """Return the top region-mapped doctors nationally, with their individual and cumulative share of TTM revenue.

    The cumulative share includes all doctors tied on revenue, even those beyond the limit.
    """
    doctors = _get_placed_doctor_sales(open_star(spark, source)).select(
        "doctor_id", "specialty", "region_name", "ttm_revenue"
    )
    return get_top_k(doctors, "ttm_revenue", "doctor_id", limit).select(
        "doctor_id",
        F.col("rank").alias("revenue_rank"),
        ntile_bucket(10).alias("decile"),
        "specialty",
        "region_name",
        lakh("ttm_revenue", 1).alias("ttm_rev_lakh"),
        percent("ttm_revenue", "sum_of_all", 3).alias("pct_of_total"),
        percent("sum_at_least", "sum_of_all", 1).alias("cumulative_pct"),
    )


def region_leader(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's top doctor by TTM revenue, using an aggregate to avoid sorting large regions."""
    doctors = _get_placed_doctor_sales(open_star(spark, source))
    top_doctor = F.min_by(
        F.struct("doctor_id", "specialty", "ttm_revenue"),
        F.struct(-F.col("ttm_revenue"), "doctor_id"),
    )
    regions = doctors.groupBy("region_id", "region_name").agg(top_doctor.alias("best"))
    revenue = lakh("best.ttm_revenue", 1).alias("ttm_rev_lakh")
    return regions.select(
        "region_id", "region_name", "best.doctor_id", "best.specialty", revenue
    )


def doctor_decile_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prescriber's national TTM and prior-year revenue deciles; a positive change is an improvement.

    Includes all doctors with a prescription in any closed month, even those missing from the doctor dimension.
    """
    star = open_star(spark, source)
    prescriptions = star.prescriptions(star.calendar.closed).filter(
        F.col("doctor_id").isNotNull()
    )
    doctors = activity.get_year_over_year_sales(
        star, "doctor_id", rows=prescriptions
    ).select("doctor_id", "ttm_revenue", "py_revenue")
    doctors = doctors.fillna(0)
    for period in ("ttm", "py"):
        ranked = rank_rows(
            doctors, f"{period}_revenue", descending=True, ties=["doctor_id"]
        )
        doctors = ranked.select(
            *doctors.columns, ntile_bucket(10).alias(f"{period}_decile")
        )
    return doctors.withColumn(
        "deciles_improved", F.col("py_decile") - F.col("ttm_decile")
    )


def decile_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Count prescribers by their year-over-year change in revenue decile."""
    return (
        doctor_decile_moves(spark, source)
        .groupBy("deciles_improved")
        .agg(F.count("*").alias("doctors"))
    )


def decile_by_group(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prescriber's revenue decile within their region and therapeutic area; 1 is the highest."""
    star = open_star(spark, source)
    prescriptions = activity.get_brand_prescriptions(star, star.calendar.ttm)
    sales = prescriptions.groupBy("doctor_id", "ta_name").agg(
        F.sum("revenue").alias("ttm_revenue")
    )
    doctor_revenue = activity.join_doctor_geography(star, sales).select(
        "doctor_id", "ta_name", "region_id", "ttm_revenue"
    )
    ranked = rank_rows(
        doctor_revenue,
        "ttm_revenue",
        descending=True,
        ties=["doctor_id"],
        within=["region_id", "ta_name"],
    )
    return ranked.select(*doctor_revenue.columns, ntile_bucket(10).alias("decile"))


def compute_concentration_curve(doctors: DataFrame) -> DataFrame:
    """Compute the ``revenue_concentration`` curve from a DataFrame with ``doctor_id`` and ``ttm_revenue``."""
    doctor_revenue = doctors.select("doctor_id", "ttm_revenue")
    return rank_rows(
        doctor_revenue,
        "ttm_revenue",
        descending=True,
        ties=["doctor_id"],
        running=["ttm_revenue"],
    ).select(
        "doctor_id",
        "ttm_revenue",
        F.col("position").alias("doctor_rank"),
        percent("position", "group_size").alias("cum_doctors_pct"),
        percent("running_ttm_revenue", "total_ttm_revenue").alias("cum_revenue_pct"),
    )


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative shares of revenue and of doctors, one row per doctor, ranked by descending revenue."""
    return compute_concentration_curve(
        activity.get_doctor_ttm_activity(open_star(spark, source))
    )


def aggregate_hospital_revenue(star: Star) -> DataFrame:
    """Return doctor counts and TTM revenue per region-mapped hospital; revenue covers only ``placed_doctors``."""
    territory_regions = star.placed_territories.select("territory_id", "region_name")
    doctors = star.doctors.filter(F.col("hospital_id").isNotNull()).join(
        territory_regions, "territory_id", "left"
    )
    doctors = doctors.join(activity.get_ttm_sales_by_doctor(star), "doctor_id", "left")
    has_region = F.col("region_name").isNotNull()
    totals = doctors.groupBy("hospital_id").agg(
        F.count("*").alias("affiliated_doctors"),
        F.count_if(has_region).alias("placed_doctors"),
        sum_if(has_region, "ttm_revenue").cast(MONEY).alias("ttm_revenue"),
    )
    return with_totals(
        star.hospitals.join(territory_regions, "territory_id"), "hospital_id", totals
    )


def _rank_top_hospitals(hospitals: DataFrame, limit: int) -> DataFrame:
    # The limit keeps every higher-revenue hospital, so ranking after it matches the global rank.
    value_rank = (
        F.dense_rank()
        .over(unpartitioned_window().orderBy(F.desc("ttm_revenue")))
        .cast("bigint")
    )
    return (
        hospitals.orderBy(F.desc("ttm_revenue"), "hospital_id")
        .limit(limit)
        .withColumn("value_rank", value_rank)
    )


def top_hospitals(spark: SparkSession, source: Source, limit: int = 20) -> DataFrame:
    """Return the top hospitals by affiliated doctors' TTM revenue; hospitals without doctors have 0 revenue."""
    valid_bed_count = F.when(F.col("bed_count") > 0, F.col("bed_count"))
    return _rank_top_hospitals(
        aggregate_hospital_revenue(open_star(spark, source)), limit
    ).select(
        "hospital_id",
        "hospital_name",
        "hospital_type",
        "region_name",
        "bed_count",
        "affiliated_doctors",
        "ttm_revenue",
        "value_rank",
        ratio("affiliated_doctors", valid_bed_count).alias("doctors_per_bed"),
    )


def top_hospitals_ranked(
    spark: SparkSession, source: Source, limit: int = 15
) -> DataFrame:
    """Return key accounts with revenue in lakh, counting only region-mapped doctors and hospitals that have them."""
    hospitals_with_doctors = aggregate_hospital_revenue(
        open_star(spark, source)
    ).filter("placed_doctors > 0")
    return _rank_top_hospitals(hospitals_with_doctors, limit).select(
        "hospital_id",
        "hospital_name",
        "hospital_type",
        "region_name",
        "bed_count",
        F.col("placed_doctors").alias("affiliated_doctors"),
        lakh("ttm_revenue", 1).alias("ttm_rev_lakh"),
        "value_rank",
    )
