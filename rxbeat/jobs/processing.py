"""Clean the raw extracts once so downstream jobs can read them directly, and validate the output."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import sum_columns
from rxbeat.operators.cleaning import has_valid_measures
from rxbeat.operators.combine import union_by_name
from rxbeat.operators.layout import Layout, by_month
from rxbeat.operators.profiling import count_rows
from rxbeat.quality.suite import quality_checks, summarise_checks
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import TABLES, Table
from rxbeat.sources.scratch import new_folder
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import Draft, publish

logger = logging.getLogger(__name__)


def _prepare_processed_table(star: Star, table: Table, layout: Layout) -> DataFrame:
    """Return a cleaned table. Facts are sorted by month within partitions to allow data skipping without a shuffle."""
    df = star.table(table, layout=layout)
    return df.sortWithinPartitions("month_id", table.owner) if table.is_fact else df


def publish_processed(
    star: Star, target: Location | None = None, layout: Layout = by_month
) -> Star:
    """Publish the twelve cleaned tables as one release and open it. ``layout`` sets how facts are split into files."""
    draft = Draft(star.spark, target)
    draft.replace_each(
        {
            table.name: partial(_prepare_processed_table, star, table, layout)
            for table in TABLES
        }
    )
    draft.commit(cleaned=True, in_month_ranges=layout is by_month)
    return Star.from_release(draft, star.settings)


def row_counts(star: Star, count_column: str = "row_count") -> DataFrame:
    """Return the stored row count of every table."""
    return count_rows({table.name: star.raw(table) for table in TABLES}, count_column)


def clean_prescriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the prescription fact, deduplicated to the first valid row delivered per doctor, product and month."""
    return open_star(spark, source).prescriptions()


def clean_all_tables(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish the processed tables and return their input, invalid, duplicate and output row counts.

    The counts come from the input and output files. Unlike task metrics, they stay accurate when
    Spark reruns tasks after losing an executor.
    """
    star = open_star(spark, source, strict=True)
    output_counts = row_counts(publish_processed(star, target), "rows_out")
    input_counts = [
        star.raw(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("rows_in"),
            F.count_if(
                ~has_valid_measures(table) if table.is_fact else F.lit(False)
            ).alias("dropped_invalid"),
        )
        for table in TABLES
    ]
    counts = (
        union_by_name([*input_counts, output_counts])
        .groupBy("table_name")
        .agg(*sum_columns("rows_in", "dropped_invalid", "rows_out"))
    )
    duplicates = F.col("rows_in") - F.col("dropped_invalid") - F.col("rows_out")
    return counts.select(
        "table_name",
        "rows_in",
        "dropped_invalid",
        duplicates.alias("dropped_duplicate"),
        "rows_out",
    )


def validate(
    processed: Star, target: Location | None = None
) -> tuple[DataFrame, list[str]]:
    """Publish ``quality_checks`` and ``row_counts``, and return the check results and the names of failed checks."""
    tables = {
        "quality_checks": quality_checks(processed.spark, processed),
        "row_counts": row_counts(processed),
    }
    checks = publish(processed.spark, target, tables).read("quality_checks")
    failed = sorted(
        row.name for row in checks.filter("NOT passed").select("name").collect()
    )
    if failed:
        logger.warning("%d quality checks failed: %s", len(failed), ", ".join(failed))
    return checks, failed


def data_quality_report(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Write cleaned tables to ``<target>/processed`` and check results to ``<target>/quality``, and return a summary.

    Failed checks do not raise: they are logged, and ``exit_code`` is 1.
    """
    target = target or new_folder(spark, "validation")
    processed = publish_processed(
        open_star(spark, source, strict=True), f"{target}/processed"
    )
    checks, _ = validate(processed, f"{target}/quality")
    return summarise_checks(checks)
