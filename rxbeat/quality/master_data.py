"""Audit the type coercion of manually entered master data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.parsing import is_blank, parse_date, parse_boolean
from rxbeat.operators.cleaning import clean_table
from rxbeat.operators.combine import union_by_name
from rxbeat.sources.schema import DIMENSIONS, Table
from rxbeat.sources.star import Source, open_star


def _get_parse_status(
    table: Table, column: str, raw_value: Column
) -> tuple[str, Column]:
    """Return the output column name for a value and its parse status, which is null on success."""
    if column in table.flags:
        return "flag_value", F.when(is_blank(raw_value), "defaulted").when(
            parse_boolean(raw_value).isNull(), "invalid"
        )
    if column in table.dates:
        return "date_value", F.when(is_blank(raw_value), "missing").when(
            parse_date(raw_value).isNull(), "invalid"
        )
    return "text_value", F.when(raw_value.isNull(), "defaulted")


def _audit_column(df: DataFrame, table: Table, column: str) -> DataFrame:
    value_column, parse_status = _get_parse_status(table, column, F.col("delivered"))
    return clean_table(df.withColumn("delivered", F.col(column)), table).select(
        F.lit(table.name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(table.key).alias("row_id"),
        F.col(column).alias(value_column),
        parse_status.otherwise("ok").alias("outcome"),
    )


def coerce_master_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per flag, date and status in the dimensions, with its typed value and parse outcome.

    Cleaning silently replaces malformed values with a default or null. The outcome (ok, defaulted,
    missing or invalid) identifies those values so they can be corrected upstream.
    """
    star = open_star(spark, source)
    audits = union_by_name(
        _audit_column(star.raw(table), table, column)
        for table in DIMENSIONS
        for column in dict.fromkeys([*table.flags, *table.dates, *table.defaults])
        if table.columns[column] == "string"
    )
    return audits.select(
        "table_name",
        "column_name",
        "row_id",
        "flag_value",
        "date_value",
        "text_value",
        "outcome",
    )
