"""Validate incoming prescription rows and maintain daily data quality metrics for the feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import coalesce_zero, sum_if, sum_columns
from rxbeat.functions.dates import calendar_months_between, utc_date
from rxbeat.operators.cleaning import has_valid_measures
from rxbeat.operators.combine import union_by_name
from rxbeat.quality.links import is_orphan, join_parents
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import PRESCRIPTIONS, get_foreign_keys
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import Draft
from rxbeat.streaming.feeds import consume_feed, read_feed

FEED_QUALITY = "feed_quality"
QUARANTINE = "quarantine"

ROW_CLASSES = ("invalid", "null_key", "orphan", "accepted")
# Each month's file is due the following month; a row is late once its arrival lag reaches this many months.
LATE_THRESHOLD_MONTHS = 2


def classify_rows(star: Star, df: DataFrame) -> DataFrame:
    """Add a ``row_class`` column to raw prescriptions, using the first matching validation rule."""
    foreign_keys = get_foreign_keys(PRESCRIPTIONS)
    row_class = (
        F.when(~has_valid_measures(PRESCRIPTIONS), "invalid")
        .when(
            F.expr(" OR ".join(f"{fk.column} IS NULL" for fk in foreign_keys)),
            "null_key",
        )
        .when(F.expr(" OR ".join(map(is_orphan, foreign_keys))), "orphan")
        .otherwise("accepted")
    )
    return join_parents(df, foreign_keys, star.table).select(
        *df.columns, row_class.alias("row_class")
    )


def _compute_daily_counts(
    star: Star, batch: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count rows per arrival date and class, deriving accepted counts as batch rows minus quarantined rows.

    This avoids having to either cache the batch or join it to the doctor dimension a second time.
    """
    accepted = F.lit("accepted").alias("row_class")
    signed_counts_df = union_by_name(
        df.groupBy(
            utc_date("received_at").alias("received_date"), "month_id", row_class
        ).agg((F.count("*") * sign).alias("rows"))
        for df, row_class, sign in (
            (batch, accepted, 1),
            (quarantined, accepted, -1),
            (quarantined, "row_class", 1),
        )
    )
    is_late = (F.col("row_class") == "accepted") & (
        calendar_months_between("received_date", "month_date") >= LATE_THRESHOLD_MONTHS
    )
    grouped_by_date = signed_counts_df.join(star.months, "month_id", "left").groupBy(
        "received_date"
    )
    return grouped_by_date.agg(
        F.sum("rows").alias("rows_received"),
        *(
            coalesce_zero(sum_if(F.col("row_class") == name, "rows")).alias(
                f"{name}_rows"
            )
            for name in ROW_CLASSES
        ),
        coalesce_zero(sum_if(is_late, "rows")).alias("late_rows"),
    )


def _validate_batch(star: Star, draft: Draft, batch: DataFrame) -> None:
    quarantined = draft.append(
        QUARANTINE, classify_rows(star, batch).filter(F.col("row_class") != "accepted")
    )
    daily_df = _compute_daily_counts(star, batch, quarantined)
    if FEED_QUALITY in draft.tables:
        daily_df = (
            union_by_name([daily_df, draft.read(FEED_QUALITY)])
            .groupBy("received_date")
            .agg(*sum_columns(*daily_df.columns[1:]))
        )
    draft.replace(FEED_QUALITY, daily_df)


def stream_feed_monitor(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``feed_quality``: row counts per UTC arrival date and class, including duplicates.

    Rejected rows are appended to the ``quarantine`` table with their class.
    """
    star = open_star(spark, source)
    stream_df = read_feed(star, PRESCRIPTIONS, files_per_batch)
    return consume_feed(
        stream_df, target, f"the stream {FEED_QUALITY}", partial(_validate_batch, star)
    ).read(FEED_QUALITY)
