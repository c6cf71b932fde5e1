"""Build all field planning tables from a single read of the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxbeat.operators.profiling import count_rows
from rxbeat.plans import calls
from rxbeat.plans.scoring import SCORE_COLUMNS
from rxbeat.plans.segments import load_doctor_profiles, build_doctor_segments
from rxbeat.sources.folders import Location
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, open_star
from rxbeat.sources.store import Draft


def field_planning(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish segments, scores, call and territory plans as one release, and return each table's row count.

    The tables match the jobs and reports of the same names. Run separately, each of those rescores
    all doctors; this job scores them once and guarantees that all tables come from the same run.
    """
    star = open_star(spark, source)
    profiles = load_doctor_profiles(star, with_calls=True)
    doctors = calls.prioritise(profiles, star.settings)
    territories = pin(calls.build_territory_plan(star, doctors))
    builders = {
        "doctor_segments": lambda: build_doctor_segments(profiles, star.settings),
        "doctor_opportunity_score": lambda: doctors.select(*SCORE_COLUMNS),
        "priority_tier_summary": lambda: calls.summarise_priority_tiers(doctors),
        "act_now_list": lambda: calls.find_overdue_doctors(doctors),
        "doctor_call_plan": lambda: calls.with_planned_calls(doctors).select(
            *calls.CALL_PLAN_COLUMNS
        ),
        "territory_opportunity": lambda: calls.score_territories(doctors),
        "territory_plan": lambda: territories.drop("current_calls"),
        "field_plan_summary": lambda: calls.summarise_field_plan(territories),
    }
    draft = Draft(spark, target)
    draft.replace_each(builders)
    draft.commit()
    return count_rows({name: draft.read(name) for name in builders})
