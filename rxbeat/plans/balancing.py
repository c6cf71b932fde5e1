"""Reassign doctors from vacant and overloaded territories to those with spare capacity in the same region.

A doctor's workload is the annual call count of their tier. There are three workloads, and one pass
per workload is sufficient. In each pass, an overloaded territory nominates just enough doctors with
that workload to clear its overload (``offers``), and every other territory lists its open slots
(``seats``). Running sums number both within a region, and the nth candidate gets the nth slot.

A pass exhausts either a region's candidates or its slots. A territory that releases doctors is left
with less spare capacity than that pass's workload, so it can receive doctors only in later passes with
smaller workloads, and never gets its own back. After the last pass, no further reassignment fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import clamp, integer_divide
from rxbeat.operators.combine import union_by_name, with_totals
from rxbeat.operators.ranking import rank_rows
from rxbeat.plans.calls import (
    IDEAL_CALLS_PER_YEAR,
    prioritise_doctors,
    compute_territory_capacities,
)
from rxbeat.sources.scratch import pin
from rxbeat.sources.star import Source, open_star


def _run_balancing_pass(
    territories: DataFrame, workload: int
) -> tuple[DataFrame, DataFrame]:
    """Run one pass. Return the territories with updated spare capacity (``room``) and their move counts and offsets."""
    headroom = F.col("room")
    supply_demand = territories.withColumns(
        {
            "offers": clamp(
                integer_divide(workload - 1 - headroom, workload),
                0,
                f"doctors_{workload}",
            ),
            "seats": F.greatest(integer_divide(headroom, workload), F.lit(0)),
        }
    )
    ranked = rank_rows(
        supply_demand,
        "room",
        ties=["territory_id"],
        within=["region_id"],
        running=["offers", "seats"],
    )
    candidate_offset = F.col("running_offers") - F.col("offers")
    slot_offset = F.col("running_seats") - F.col("seats")
    outgoing = clamp(F.col("total_seats") - candidate_offset, 0, "offers")
    incoming = clamp(F.col("total_offers") - slot_offset, 0, "seats")
    moves = ranked.select(
        "territory_id",
        "region_id",
        F.lit(workload).alias("ideal_calls"),
        candidate_offset.alias("offers_ahead"),
        outgoing.alias("leaving"),
        slot_offset.alias("seats_ahead"),
        incoming.alias("arriving"),
    )
    return (
        ranked.withColumn("room", headroom + workload * (outgoing - incoming)).select(
            *territories.columns
        ),
        moves,
    )


def balance_territories(
    doctors: DataFrame, capacities: DataFrame, workloads: Sequence[int]
) -> DataFrame:
    """Add ``new_territory_id`` to a pinned DataFrame of doctors.

    ``doctors`` needs a ``territory_id``, an ``ideal_calls`` value in ``workloads`` and a unique ``score_position``;
    ``capacities`` needs a ``region_id`` and ``capacity`` per territory. The most overloaded territories are
    rebalanced first, and their highest-ranked doctors move first, since missed calls to them cost the most.
    """
    loads = doctors.groupBy("territory_id").agg(
        F.sum("ideal_calls").alias("load"),
        *(
            F.count_if(F.col("ideal_calls") == workload).alias(f"doctors_{workload}")
            for workload in workloads
        ),
    )
    territories = with_totals(
        capacities.select("territory_id", "region_id", "capacity"),
        "territory_id",
        loads,
    )
    territories = territories.withColumn(
        "room", F.col("capacity") - F.col("load")
    ).drop("capacity", "load")
    moves_per_pass = []
    for workload in sorted(workloads, reverse=True):
        territories, moves = _run_balancing_pass(territories, workload)
        moves_per_pass.append(moves)
    moves = pin(union_by_name(moves_per_pass).filter("leaving > 0 OR arriving > 0"))

    # A territory's incoming doctors are limited by its rep's capacity, so this sequence is short.
    slot_number = F.explode(
        F.sequence(F.col("seats_ahead") + 1, F.col("seats_ahead") + F.col("arriving"))
    )
    slots = moves.filter("arriving > 0").select(
        "region_id",
        "ideal_calls",
        slot_number.alias("seat"),
        F.col("territory_id").alias("new_territory_id"),
    )
    group_keys = ["territory_id", "ideal_calls"]
    candidates = doctors.select("doctor_id", "score_position", *group_keys).join(
        moves.filter("leaving > 0"), group_keys
    )
    selected = rank_rows(candidates, "score_position", within=group_keys).filter(
        "position <= leaving"
    )
    selected = selected.withColumn("seat", F.col("offers_ahead") + F.col("position"))
    reassignments = selected.join(slots, ["region_id", "ideal_calls", "seat"]).select(
        "doctor_id", "new_territory_id"
    )
    assignments = doctors.join(reassignments, "doctor_id", "left")
    return assignments.withColumn(
        "new_territory_id", F.coalesce("new_territory_id", "territory_id")
    )


def territory_balancing(spark: SparkSession, source: Source) -> DataFrame:
    """Return each assigned doctor's new territory, reducing overload as far as the region's spare capacity allows."""
    star = open_star(spark, source)
    doctors = prioritise_doctors(star).select(
        "doctor_id", "territory_id", "ideal_calls", "score_position"
    )
    return balance_territories(
        doctors, compute_territory_capacities(star), list(IDEAL_CALLS_PER_YEAR.values())
    ).drop("score_position")
