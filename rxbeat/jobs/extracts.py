"""Export the star schema as CSV and profile it so the export can be reconciled with the source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import coalesce_zero, sum_if, sum_or_zero
from rxbeat.operators.combine import create_literal_df, union_by_name
from rxbeat.operators.profiling import count_distinct_by_bucket
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import TABLES, Table
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import Draft


def _select_declared_columns(star: Star, table: Table) -> DataFrame:
    return star.raw(table).select(*table.columns)


def export_csv(star: Star, target: Location | None = None) -> Star:
    """Publish each raw table as a folder of CSV files with headers, then reopen them with their declared schemas."""
    draft = Draft(star.spark, target)
    draft.replace_each(
        {
            table.name: partial(_select_declared_columns, star, table)
            for table in TABLES
        },
        "csv",
    )
    draft.commit(cleaned=False)
    return Star.from_release(draft, star.settings)


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column as stored: row, null and exact distinct counts, plus total characters for strings."""
    star = open_star(spark, source)

    def profile_table(table: Table) -> DataFrame:
        string_columns = [
            name for name, dtype in table.columns.items() if dtype == "string"
        ]
        return count_distinct_by_bucket(
            _select_declared_columns(star, table), string_columns
        ).withColumn("table_name", F.lit(table.name))

    counts_df = union_by_name(map(profile_table, TABLES))
    # Add a row with null counts for each declared column so that empty tables still appear in the profile.
    schema_rows = [
        {"table_name": table.name, "column_name": name, "is_text": dtype == "string"}
        for table in TABLES
        for name, dtype in table.columns.items()
    ]
    stats_df = union_by_name(
        [
            counts_df,
            create_literal_df(
                spark,
                schema_rows,
                "table_name string, column_name string, is_text boolean",
            ),
        ]
    )
    return stats_df.groupBy("table_name", "column_name").agg(
        sum_or_zero("rows").alias("row_count"),
        coalesce_zero(sum_if(F.col("distinct") == 0, "rows")).alias("null_count"),
        sum_or_zero("distinct").alias("distinct_count"),
        F.when(F.max("is_text"), sum_or_zero(F.length("text") * F.col("rows"))).alias(
            "total_chars"
        ),
    )


def raw_csv_ingest(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Export every table as CSV, read it back in strict mode and return the column profile.

    The profile should match that of the source, which lets consumers verify that no data was lost.
    """
    return column_profile(
        spark, export_csv(open_star(spark, source, strict=True), target)
    )
