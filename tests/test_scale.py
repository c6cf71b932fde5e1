"""Test the query plan properties that jobs need to scale to large and skewed data."""

from __future__ import annotations

import re
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark import SparkConf
from pyspark.sql import functions as F

from rxbeat import Star, size_shuffles
from rxbeat.analytics import brands, effort, kpi, market, reps, targeting
from rxbeat.jobs.reviews import diagnostic_report
from rxbeat.jobs.warehouse import warehouse_load
from rxbeat.operators import history
from rxbeat.quality import structure
from rxbeat.sources.schema import COMPETITOR_RX, PRESCRIPTIONS, SPEND
from rxbeat.sources.scratch import pin, stage
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    get_query_plan,
    collect_by_key,
)
from tests.conftest import AT_SCALE_CONFIG
from tests.factory import calendar, create_df
from tests.faults import simulate_executor_loss


def find_file_scans(plan: str, column: str) -> list[str]:
    """Return the plan details of each file scan that reads the given column."""
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"ReadSchema: .*\b{column}:", node)
    ]


def test_raw_fact_scans_push_down_month_filter_and_prune_columns(at_scale, awkward):
    plan = get_query_plan(kpi.product_performance(at_scale, awkward))
    assert find_file_scans(plan, "revenue")
    assert all(
        re.search(r"PushedFilters: .*In\(month_id", scan)
        for scan in find_file_scans(plan, "doctor_id")
    )
    assert not find_file_scans(plan, "received_at")


def test_cleaning_deduplicates_map_side_before_single_shuffle(spark, awkward):
    plan = get_query_plan(Star.open(spark, awkward).prescriptions())
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert nodes == [
        "Scan",
        "Filter",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "AdaptiveSparkPlan",
    ]


def make_uniform_rows() -> list[dict]:
    return [
        {"doctor_id": doctor, "product_id": product % 3}
        for doctor in range(1000)
        for product in range(4)
    ]


def test_cleaning_uses_one_scan_and_one_shuffle_with_many_partitions_and_null_doctors(
    session_with, extracts
):
    session = session_with({"spark.sql.shuffle.partitions": "200"})
    cleaned = Star.open(
        session,
        extracts(fact_prescriptions=make_uniform_rows() + [{"doctor_id": None}] * 40),
    )
    cleaned = cleaned.prescriptions()
    assert len(cleaned.collect()) == 3001
    final_plan = get_query_plan(cleaned).partition("== Initial Plan ==")[0]
    assert (final_plan.count("Exchange"), final_plan.count("Scan parquet")) == (1, 1)


@pytest.mark.parametrize("hot_doctor", [-1, None])
@pytest.mark.parametrize("products", [1, 500])
def test_cleaning_partitions_skewed_doctor_rows_by_grain(
    at_scale, extracts, hot_doctor, products
):
    skewed_rows = [
        {"doctor_id": hot_doctor, "product_id": n % products, "revenue": n}
        for n in range(2000)
    ]
    folder = extracts(fact_prescriptions=make_uniform_rows() + skewed_rows)
    cleaned_df = Star.open(at_scale, folder).prescriptions()
    assert_same_rows(cleaned_df, run_reference_query(folder, "clean_prescriptions"))
    partition_counts = (
        cleaned_df.select("doctor_id", F.spark_partition_id())
        .distinct()
        .groupBy("doctor_id")
        .count()
    )
    assert collect_by_key(partition_counts, "doctor_id", "count")[hot_doctor] == min(
        products, 4
    )


def test_conversion_uses_skew_join_for_doctor_visited_by_all_reps(
    session_with, extracts
):
    size_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    session = session_with(
        AT_SCALE_CONFIG | {f"spark.sql.adaptive.{key}": "1k" for key in size_keys}
    )
    visits = [
        {"rep_id": rep, "doctor_id": 1, "month_id": 202603} for rep in range(2000)
    ]
    folder = extracts(
        fact_sales_calls=visits,
        fact_prescriptions=[{"doctor_id": 1, "month_id": 202603}],
    )
    conversion = reps.call_to_rx_conversion(session, folder)
    assert conversion.collect() == [(1, 1, 1, 100.0)]
    assert "Join(skew=true) LeftOuter" in get_query_plan(conversion)


def test_top_doctors_applies_partial_rank_limit_before_shuffle(at_scale, awkward):
    assert re.search(
        r"rank\(.*\), 20, Partial",
        get_query_plan(targeting.top_doctors(at_scale, awkward)),
    )


def test_diagnostic_report_does_not_stage_full_prescriptions_table(
    session_with, extracts, tmp_path
):
    months = [month["month_id"] for month in calendar(forecast=0)]
    rows = [
        {"doctor_id": doctor, "month_id": month}
        for doctor in range(20)
        for month in months
    ]
    session = session_with({})
    with patch(
        "rxbeat.sources.scratch.new_folder",
        lambda _, label: f"{tmp_path}/{label}-{uuid4().hex}",
    ):
        diagnostic_report(
            session, extracts(fact_prescriptions=rows), tmp_path / "report"
        )
    staged_row_counts = [
        session.read.parquet(str(folder)).count()
        for folder in tmp_path.glob("staged-*")
    ]
    # Three periods per doctor, plus two rows per month: one for the only mapped doctor's zone and one for no zone.
    assert max(staged_row_counts) == 20 * 3 + 2 * len(months)


def test_warehouse_reads_prune_month_partitions_and_skip_cleaning(
    spark, extracts, tmp_path
):
    session = spark.newSession()
    warehouse_load(
        session, extracts(fact_prescriptions=[{}, {"month_id": 202307}]), tmp_path
    )
    (scan,) = find_file_scans(
        get_query_plan(kpi.product_performance(session, tmp_path)), "revenue"
    )
    assert re.search(r"PartitionFilters: \[month_id", scan)
    assert "rx_id" not in scan
    assert "doctor_id" not in scan


@pytest.mark.parametrize(
    "view", [kpi.rx_enriched, kpi.doctor_kpi, kpi.territory_kpi, kpi.marketing_roi]
)
def test_views_do_not_force_dimension_broadcast(session_with, awkward, view):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in get_query_plan(view(session, awkward))


@pytest.mark.parametrize(
    ("most_keys", "joins"),
    [(0, {"SortMerge"}), (3, {"SortMerge", "BroadcastHash"}), (7, {"BroadcastHash"})],
)
def test_history_matches_same_rows_above_and_below_broadcast_threshold(
    at_scale, monkeypatch, most_keys, joins
):
    monkeypatch.setattr(history, "MAX_BROADCAST_KEYS", most_keys)
    columns = {"doctor_id": "bigint", "month_id": "bigint"}
    history_df = stage(
        create_df(
            at_scale,
            columns,
            [(doctor, month) for doctor in (1, 2, None) for month in (1, 2, 3, 4)],
        )
    )
    incoming_df = create_df(
        at_scale,
        columns,
        [(None, 1), (1, 2), (1, 2), (2, 3), (2, 3), (None, 3), (9, 3)],
    )
    matched_df = history.find_matching_rows(
        history_df, incoming_df, list(columns), "month_id", {3: 4, 1: 1, 2: 2}
    )
    assert (
        set(re.findall(r"(SortMerge|BroadcastHash)Join", get_query_plan(matched_df)))
        == joins
    )
    assert_same_rows(
        matched_df, create_df(at_scale, columns, [(None, 1), (1, 2), (2, 3), (None, 3)])
    )


@pytest.mark.parametrize(
    "report", [kpi.product_performance, market.share_movement, brands.product_matrix]
)
def test_yearly_preaggregation_preserves_report_results(spark, awkward, report):
    yearly_star = Star.open(spark, awkward).summed_by_year(
        PRESCRIPTIONS, COMPETITOR_RX, SPEND
    )
    assert_same_rows(
        report(spark, yearly_star), run_reference_query(awkward, report.__name__)
    )


@pytest.mark.parametrize("keep", [pin, stage])
def test_materialized_results_survive_executor_loss_and_source_overwrite(
    spark, tmp_path, keep
):
    source_path = str(tmp_path / "numbers")
    spark.range(100).write.parquet(source_path)
    materialized_df = keep(spark.read.parquet(source_path))
    spark.range(1).write.parquet(source_path, mode="overwrite")
    simulate_executor_loss(spark)
    assert materialized_df.agg(F.sum("id")).first()[0] == 4950


@pytest.mark.parametrize(
    "report",
    [targeting.top_doctors, targeting.revenue_concentration, effort.effort_gap],
)
def test_rankings_are_deterministic_when_recomputed_after_executor_loss(
    at_scale, awkward, report
):
    result = report(at_scale, awkward)
    result.collect()
    simulate_executor_loss(at_scale)
    assert_same_rows(result, run_reference_query(awkward, report.__name__))


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    session_with, sample, monkeypatch
):
    def compute_shuffle_partitions() -> int:
        session = session_with({})
        size_shuffles(Star.open(session, sample).raw(PRESCRIPTIONS))
        return int(session.conf.get("spark.sql.shuffle.partitions"))

    monkeypatch.setattr("rxbeat.session.INPUT_BYTES_PER_PARTITION", 10_000)
    assert compute_shuffle_partitions() == 8
    with patch.object(SparkConf, "contains", return_value=False):
        assert (
            compute_shuffle_partitions()
            == (sample / f"{PRESCRIPTIONS.name}.parquet").stat().st_size // 10_000
        )
        monkeypatch.setattr("rxbeat.session.MAX_SHUFFLE_PARTITIONS", 33)
        assert compute_shuffle_partitions() == 33


def test_structural_checks_avoid_per_doctor_null_keys_in_parent_lookup(spark, extracts):
    folder = extracts(
        fact_prescriptions=[{"doctor_id": doctor} for doctor in (1, *range(50))]
    )
    with patch.object(
        structure, "without_parent", wraps=structure.without_parent
    ) as lookup_spy:
        structure.structural_checks(spark, folder)
    null_key_df = lookup_spy.call_args.args[0].filter("value IS NULL")
    assert null_key_df.select("check_name", "raw_violations").collect() == [
        ("grain:fact_prescriptions", 1)
    ]
