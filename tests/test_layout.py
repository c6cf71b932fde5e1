"""Tests that large fact tables are cleaned in size-bounded partitions and are not reshuffled downstream."""

from __future__ import annotations

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from rxbeat import Star
from rxbeat.catalog import CATALOG
from rxbeat.definitions import has_definition
from rxbeat.jobs import refresh
from rxbeat.jobs.processing import publish_processed
from rxbeat.operators import layout
from rxbeat.quality import suite
from rxbeat.sources.schema import PRESCRIPTIONS
from rxbeat.sources.store import Draft
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    get_query_plan,
    collect_by_key,
)

WHOLE_FACT_REPORTS = [
    "clean_prescriptions",
    "approx_rx_quantiles",
    "brand_region_forecast",
    "data_summary",
    "plausibility_checks",
]


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the task size limit so that a few hundred rows need multiple tasks."""
    monkeypatch.setattr(layout, "MAX_TASK_BYTES", 3000)


@pytest.fixture
def appended(monkeypatch):
    """Capture the DataFrames passed to `Draft.append_several`, keyed by the first target table's name."""
    captured_dfs = {}
    original_append = Draft.append_several

    def spy(draft, columns_by_table, df, *args):
        captured_dfs[next(iter(columns_by_table))] = df
        original_append(draft, columns_by_table, df, *args)

    monkeypatch.setattr(Draft, "append_several", spy)
    return captured_dfs


def find_shuffles(df, column: str) -> list[str]:
    """Return the query plan's Exchange nodes whose input includes the given column."""
    nodes = get_query_plan(df).split("\n\n")
    return [
        node for node in nodes if re.search(rf"\) Exchange\nInput .*\b{column}#", node)
    ]


@pytest.mark.parametrize("size", [0, 10**8, 10**9, 10**10, 10**12])
def test_task_count_keeps_task_size_below_limit(size):
    assert size / layout.task_count(size) < layout.MAX_TASK_BYTES


@pytest.mark.parametrize("name", WHOLE_FACT_REPORTS)
def test_large_fact_is_repartitioned_before_deduplication(
    at_scale, awkward, small_tasks, name
):
    result_df = CATALOG[name](at_scale, awkward)
    shuffles = find_shuffles(result_df, "rx_id")
    assert shuffles
    assert all("REPARTITION_BY_NUM" in shuffle for shuffle in shuffles)
    if has_definition(name):
        assert_same_rows(result_df, run_reference_query(awkward, name))


def test_market_share_stream_shuffles_by_doctor_once(
    at_scale, awkward, small_tasks, appended
):
    assert_same_rows(
        CATALOG["stream_market_share"](at_scale, awkward),
        run_reference_query(awkward, "stream_market_share"),
    )
    doctor_shuffles = [
        shuffle
        for shuffle in find_shuffles(appended["seen_rows"], "month_id")
        if "partitioning(doctor_id" in shuffle
    ]
    assert len(doctor_shuffles) == 1


def test_warehouse_load_shuffles_raw_fact_once_regardless_of_dimension_size(
    at_scale, extracts, tmp_path, appended
):
    CATALOG["warehouse_load"](
        at_scale, extracts(fact_prescriptions=[{}, {"doctor_id": -1}]), tmp_path
    )
    (shuffle,) = find_shuffles(appended["fact_prescriptions"], "doctor_id")
    assert "rangepartitioning(month_id" in shuffle


def assert_files_are_range_partitioned_by_month(df) -> None:
    by_file = (
        df.dropna(subset="month_id")
        .withColumn("file", F.input_file_name())
        .groupBy("file")
    )
    ranges = sorted(
        by_file.agg(F.min("month_id"), F.max("month_id")).drop("file").collect()
    )
    assert len(ranges) > 1
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def test_processed_facts_are_range_partitioned_by_month(
    at_scale, awkward, small_tasks, tmp_path
):
    prescriptions_df = publish_processed(
        Star.open(at_scale, awkward), tmp_path
    ).prescriptions()
    assert_files_are_range_partitioned_by_month(prescriptions_df)
    assert_same_rows(
        prescriptions_df, run_reference_query(awkward, "clean_prescriptions")
    )


def assert_market_rows_are_partitioned_by_size(session, source_dir, name: str) -> None:
    result_df = CATALOG[name](session, source_dir)
    assert any(
        "REPARTITION_BY_NUM" in shuffle
        for shuffle in find_shuffles(result_df, "our_units")
    )
    assert_same_rows(result_df, run_reference_query(source_dir, name))


def test_share_erosion_check_scales_partitions_with_input_size(
    at_scale, awkward, small_tasks
):
    assert_market_rows_are_partitioned_by_size(at_scale, awkward, "share_erosion_check")


def test_prescription_enrichment_shuffles_by_doctor_once(
    at_scale, awkward, small_tasks
):
    result_df = CATALOG["rx_enriched"](at_scale, awkward)
    assert (
        sum(
            "partitioning(doctor_id" in shuffle
            for shuffle in find_shuffles(result_df, "month_id")
        )
        == 1
    )
    assert_same_rows(result_df, run_reference_query(awkward, "rx_enriched"))


def test_share_recapture_scales_partitions_with_input_size(
    at_scale, awkward, small_tasks
):
    assert_market_rows_are_partitioned_by_size(at_scale, awkward, "share_recapture")


def test_staged_facts_are_range_partitioned_by_month(at_scale, awkward):
    assert_files_are_range_partitioned_by_month(
        Star.open(at_scale, awkward).staged(PRESCRIPTIONS).prescriptions()
    )


def record_split_sizes(monkeypatch, session, target, func_name: str) -> list[str]:
    """Patch a function so that each call appends the configured file split size to the returned list."""
    split_sizes = []
    original_func = getattr(target, func_name)

    def spy(*args, **kwargs):
        split_sizes.append(session.conf.get(layout.SPLIT_SIZE_CONFIG_KEY))
        return original_func(*args, **kwargs)

    monkeypatch.setattr(target, func_name, spy)
    return split_sizes


@pytest.mark.parametrize(
    ("given", "used"), [("1g", str(layout.MAX_TASK_BYTES)), ("1m", "1m")]
)
def test_bounded_scans_caps_and_restores_split_size(session_with, given, used):
    session = session_with({layout.SPLIT_SIZE_CONFIG_KEY: given})
    with pytest.raises(LookupError), layout.bounded_scans(session):
        assert session.conf.get(layout.SPLIT_SIZE_CONFIG_KEY) == used
        raise LookupError
    assert session.conf.get(layout.SPLIT_SIZE_CONFIG_KEY) == given


def test_refresh_aggregates_facts_range_partitioned_by_doctor(
    at_scale, awkward, small_tasks, tmp_path, monkeypatch
):
    split_sizes = record_split_sizes(monkeypatch, at_scale, refresh, "_derived_tables")
    refresh.dashboard_refresh(at_scale, awkward, tmp_path)
    prescriptions_df = Star.open(at_scale, tmp_path).prescriptions()
    by_file = (
        prescriptions_df.dropna(subset="doctor_id")
        .withColumn("file", F.input_file_name())
        .groupBy("file")
    )
    ranges = sorted(
        by_file.agg(F.min("doctor_id"), F.max("doctor_id")).drop("file").collect()
    )
    assert len(ranges) > 1
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert split_sizes == [str(layout.MAX_TASK_BYTES)]
    assert_same_rows(
        prescriptions_df, run_reference_query(awkward, "clean_prescriptions")
    )


def test_published_tables_are_compressed_with_zstandard(spark, tmp_path):
    Draft(spark, tmp_path).replace("numbers", spark.range(10))
    assert {file.suffixes[-2] for file in tmp_path.rglob("part-*.parquet")} == {".zstd"}


@pytest.mark.parametrize(
    ("stored", "shuffles"), [(layout.by_month, 0), (layout.by_doctor_range, 1)]
)
def test_warehouse_load_shuffles_processed_fact_only_if_not_partitioned_by_month(
    at_scale, extracts, tmp_path, appended, monkeypatch, stored, shuffles
):
    source_dir = extracts(
        fact_prescriptions=[{}, {"month_id": 202307}, {"doctor_id": -1}]
    )
    publish_processed(Star.open(at_scale, source_dir), tmp_path / "processed", stored)
    split_sizes = record_split_sizes(monkeypatch, at_scale, Draft, "append_several")
    counts_df = CATALOG["warehouse_load"](
        at_scale, tmp_path / "processed", tmp_path / "warehouse"
    )
    assert len(find_shuffles(appended["fact_prescriptions"], "doctor_id")) == shuffles
    assert set(split_sizes) == {str(layout.MAX_TASK_BYTES)}
    assert collect_by_key(counts_df, "table_name", "rows_loaded", "rows_rejected")[
        "fact_prescriptions"
    ] == (2, 1)


def test_grain_check_range_partitions_by_doctor_and_prunes_measures(
    at_scale, awkward, small_tasks
):
    result_df = CATALOG["structural_checks"](at_scale, awkward)
    shuffles = [
        shuffle
        for shuffle in find_shuffles(result_df, "product_id")
        if "REPARTITION_BY_NUM" in shuffle
    ]
    assert len(shuffles) == 1
    assert "rangepartitioning(doctor_id" in shuffles[0]
    assert not find_shuffles(result_df, "revenue")
    assert_same_rows(result_df, run_reference_query(awkward, "structural_checks"))


def test_quality_checks_scan_facts_with_bounded_split_size(
    at_scale, silent, monkeypatch
):
    split_sizes = record_split_sizes(monkeypatch, at_scale, suite, "pin")
    assert suite.quality_checks(at_scale, silent).count() == 28
    assert set(split_sizes) == {str(layout.MAX_TASK_BYTES)}


def test_approx_quantiles_do_not_shuffle_raw_rows_by_brand(
    at_scale, awkward, small_tasks
):
    shuffles = find_shuffles(
        CATALOG["approx_rx_quantiles"](at_scale, awkward), "revenue"
    )
    assert len(shuffles) == 1
    assert "partitioning(doctor_id" in shuffles[0]


def test_forecast_scales_partitions_with_input_size(at_scale, awkward, monkeypatch):
    baseline_df = CATALOG["brand_region_forecast"](at_scale, awkward)
    monkeypatch.setattr(layout, "MAX_TASK_BYTES", 3000)
    result_df = CATALOG["brand_region_forecast"](at_scale, awkward)
    shuffles = find_shuffles(result_df, "units_prescribed")
    assert shuffles
    assert all("REPARTITION_BY_NUM" in shuffle for shuffle in shuffles)
    assert_same_rows(result_df, baseline_df)
