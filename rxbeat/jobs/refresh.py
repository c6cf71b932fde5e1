"""Daily dashboard refresh: export all dashboard tables as CSV to fixed paths from one input snapshot."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import MONEY, sum_or_zero
from rxbeat.jobs.dashboard import build_extract_tables
from rxbeat.jobs.processing import publish_processed
from rxbeat.operators.combine import union_by_name
from rxbeat.operators.layout import bounded_scans, by_doctor_range
from rxbeat.plans import calls
from rxbeat.plans.opportunity import compute_lever_values, build_opportunity_register
from rxbeat.plans.recommendations import rank_recommendations
from rxbeat.plans.scoring import SCORE_COLUMNS
from rxbeat.plans.segments import (
    load_doctor_profiles,
    build_doctor_segments,
    build_hospital_segments,
)
from rxbeat.session import map_concurrently
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import CALLS, COMPETITOR_RX, PRESCRIPTIONS, SPEND, TABLES
from rxbeat.sources.scratch import pin, stage
from rxbeat.sources.star import Source, Star, open_star
from rxbeat.sources.store import Draft

# Control total column for each table that has one. Its sum must match before and after the export.
CONTROL_COLUMNS = {
    PRESCRIPTIONS.name: "revenue",
    COMPETITOR_RX.name: "competitor_units",
    CALLS.name: "calls_made",
    SPEND.name: "spend",
    "doctor_segments": "ttm_revenue",
    "hospital_segments": "ttm_revenue",
    "doctor_call_plan": "current_calls",
    "territory_plan": "required_calls",
}


def _derived_tables(star: Star) -> dict[str, DataFrame]:
    """Materialize the standalone jobs' tables, sharing one yearly fact aggregation and one scoring pass."""
    yearly = star.summed_by_year(PRESCRIPTIONS, ttm_only=[COMPETITOR_RX, SPEND])
    profiles = load_doctor_profiles(yearly, with_calls=True)
    segments = stage(build_doctor_segments(profiles, star.settings))
    doctors = calls.prioritise(profiles, star.settings)
    territories = pin(calls.build_territory_plan(star, doctors))
    builders: dict[str, Callable[[], DataFrame]] = {
        "field_recommendations": lambda: rank_recommendations(
            yearly, lambda: territories
        ),
        "hospital_segments": lambda: build_hospital_segments(yearly),
        "doctor_opportunity_score": lambda: doctors.select(*SCORE_COLUMNS),
        "doctor_call_plan": lambda: calls.with_planned_calls(doctors).select(
            *calls.CALL_PLAN_COLUMNS
        ),
        "territory_plan": lambda: territories.drop("current_calls"),
        "opportunity_register": lambda: build_opportunity_register(
            compute_lever_values(yearly, segments)
        ),
        **{
            name: lambda extract=extract: extract
            for name, extract in build_extract_tables(star).items()
        },
    }
    staged = map_concurrently(
        star.spark, lambda build: stage(build()), builders.values()
    )
    return {"doctor_segments": segments, **dict(zip(builders, staged, strict=True))}


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and, if it has a control column, its ``control_total``."""

    def compute_table_totals(name: str) -> DataFrame:
        control_total = (
            sum_or_zero(CONTROL_COLUMNS[name])
            if name in CONTROL_COLUMNS
            else F.lit(None)
        )
        name_and_count = F.lit(name).alias("table_name"), F.count("*").alias(
            "row_count"
        )
        return tables[name].agg(
            *name_and_count, control_total.cast(MONEY).alias("control_total")
        )

    return union_by_name(map(compute_table_totals, tables))


def dashboard_refresh(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish the processed star, extracts, segments, scores, plans and recommendations as ``<target>/<table>`` CSV.

    The files are read back and reconciled before publishing. A row count or control total mismatch aborts
    the run and leaves the previous files in place. Returns the counts and totals as read from the
    published paths.
    """
    draft = Draft(spark, target)
    star = open_star(spark, source, strict=True)
    star = (
        star if star.is_processed else publish_processed(star, layout=by_doctor_range)
    )
    with bounded_scans(spark):
        tables = {table.name: star.table(table) for table in TABLES} | _derived_tables(
            star
        )
    map_concurrently(
        spark, lambda name: draft.replace(name, tables[name], "csv"), tables
    )

    def read_written_totals() -> DataFrame:
        return compute_control_totals({name: draft.read(name) for name in tables})

    computed, written = map_concurrently(
        spark,
        lambda df: set(df.collect()),
        [compute_control_totals(tables), read_written_totals()],
    )
    if computed != written:
        raise RuntimeError(
            f"nothing is published: wrote {written - computed}, but computed {computed - written}"
        )
    draft.commit(cleaned=True, in_month_ranges=False)
    return read_written_totals()
