"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from rxbeat import Release
from rxbeat.catalog import SECTIONS
from rxbeat.sources.schema import CALLS, DOCTOR, FACTS, MONTH, PRESCRIPTIONS, PRODUCT
from rxbeat.sources.store import Draft
from rxbeat.streaming import running_totals
from rxbeat.streaming.live_kpis import (
    stream_call_coverage,
    stream_market_share,
    stream_monthly_portfolio,
)
from rxbeat.streaming.monitor import stream_feed_monitor
from tests import factory
from tests.compare import assert_same_rows, run_reference_query, collect_by_key
from tests.faults import Outage, outage_at_commit


@pytest.mark.parametrize("stream", SECTIONS["Streams"])
def test_exactly_once_with_failures_before_and_after_commit(
    spark, extracts, tmp_path, stream
):
    tables = factory.make_edge_case_rows()
    source_dir = extracts(
        **tables | {fact.name: tables[fact.name][0::3] for fact in FACTS}
    )
    for fact in FACTS:
        factory.append_fact_file(source_dir, fact, tables[fact.name][1::3])
    fail_after_second_batch = outage_at_commit(2, after=True, noting="batch_id")
    with fail_after_second_batch, pytest.raises(
        StreamingQueryException, match="staged outage"
    ):
        stream(spark, source_dir, tmp_path, files_per_batch=1)

    for fact in FACTS:
        factory.append_fact_file(source_dir, fact, tables[fact.name][2::3])
    with outage_at_commit(1, noting="batch_id"), pytest.raises(
        StreamingQueryException, match="staged outage"
    ):
        stream(spark, source_dir, tmp_path, files_per_batch=1)
    assert_same_rows(
        stream(spark, source_dir, tmp_path),
        run_reference_query(source_dir, stream.__name__),
    )


def test_compacting_earlier_batches_preserves_totals(
    spark, extracts, tmp_path, monkeypatch
):
    monkeypatch.setattr(running_totals, "MERGED_FOLDERS", 2)
    tables = factory.make_edge_case_rows()
    source_dir = extracts(
        **tables | {PRESCRIPTIONS.name: tables[PRESCRIPTIONS.name][0::4]}
    )
    for offset in (1, 2, 3):
        factory.append_fact_file(
            source_dir, PRESCRIPTIONS, tables[PRESCRIPTIONS.name][offset::4]
        )
    market_share_df = stream_market_share(
        spark, source_dir, tmp_path, files_per_batch=1
    )
    assert_same_rows(
        market_share_df, run_reference_query(source_dir, "stream_market_share")
    )
    # The first two batches were compacted into one directory, which later batches did not rewrite.
    release = Release(spark, tmp_path)
    assert (
        release.notes["generations"],
        len(release.paths(running_totals.SEEN_ROWS)),
    ) == ([1, 0, 0], 3)


def test_calls_stay_pending_until_doctor_dimension_row_arrives(
    spark, extracts, tmp_path
):
    calls = [
        {"doctor_id": 1},
        {"doctor_id": 2, "calls_made": 3},
        {"doctor_id": 2, "calls_made": 9},
        {"doctor_id": 7},
    ]
    source_dir = extracts(fact_sales_calls=calls)
    assert stream_call_coverage(spark, source_dir, tmp_path).collect() == [
        (1, 202606, 1, 1, 1, 100)
    ]
    factory.write_rows(source_dir / "dim_doctor.parquet", DOCTOR, [{}] * 4)
    recomputed_rows = stream_call_coverage(spark, source_dir).collect()
    assert recomputed_rows == [(1, 202606, 2, 4, 2, 50)]
    for _ in range(2):
        assert (
            stream_call_coverage(spark, source_dir, tmp_path).collect()
            == recomputed_rows
        )
    assert collect_by_key(
        Release(spark, tmp_path).read(running_totals.PENDING_ROWS),
        "row_id",
        "doctor_id",
    ) == {4: 7}


def test_market_share_handles_late_arriving_dimensions(spark, extracts, tmp_path):
    rx = [
        {},
        {"doctor_id": 2, "units_prescribed": 2},
        {"product_id": 2, "units_prescribed": 5},
        {"month_id": 202609},
    ]
    competitor_rx = [
        {"doctor_id": 2, "competitor_units": 9},
        {"ta_name": "Oncology", "competitor_units": 5},
    ]
    source_dir = extracts(fact_prescriptions=rx, fact_competitor_rx=competitor_rx)
    assert stream_market_share(spark, source_dir, tmp_path).collect() == [
        (1, "Cardiology", 202606, 1, 0, 100)
    ]
    factory.write_rows(source_dir / "dim_doctor.parquet", DOCTOR, [{}, {}])
    factory.write_rows(
        source_dir / "dim_product.parquet", PRODUCT, [{}, {"ta_name": "Oncology"}]
    )
    factory.write_rows(
        source_dir / "dim_month.parquet", MONTH, factory.calendar(forecast=3)
    )
    with outage_at_commit(1), pytest.raises(Outage):
        stream_market_share(spark, source_dir, tmp_path)
    resumed_df = stream_market_share(spark, source_dir, tmp_path)
    assert sorted(resumed_df.collect()) == [
        (1, "Cardiology", 202606, 3, 9, 25),
        (1, "Cardiology", 202609, 1, 0, 100),
        (1, "Oncology", 202606, 5, 5, 50),
    ]
    assert_same_rows(resumed_df, stream_market_share(spark, source_dir))


def test_late_duplicate_with_lower_id_retracts_counted_row(spark, extracts, tmp_path):
    source_dir = extracts(
        dim_doctor=[{}] * 4,
        fact_sales_calls=[
            {"call_id": 10, "doctor_id": 1, "calls_made": 3},
            {"call_id": 11, "doctor_id": 2, "calls_made": 2},
            {"call_id": 12, "doctor_id": 2, "calls_made": 1, "rep_id": 2},
        ],
    )
    metrics = ["calls_made", "doctors_covered", "coverage_pct"]
    assert collect_by_key(
        stream_call_coverage(spark, source_dir, tmp_path), "month_id", *metrics
    ) == {202606: (6, 2, 50)}
    factory.append_fact_file(
        source_dir,
        CALLS,
        [
            {"call_id": doctor, "doctor_id": doctor, "calls_made": 0}
            for doctor in (1, 2)
        ],
    )
    # Backdate the late file's modification time to simulate a copy from an archive.
    os.utime(source_dir / f"{CALLS.name}.parquet" / "part-001.parquet", (10**9, 10**9))
    assert collect_by_key(
        stream_call_coverage(spark, source_dir, tmp_path), "month_id", *metrics
    ) == {202606: (1, 1, 25)}


def test_rejected_rows_are_quarantined_once(spark, extracts, tmp_path):
    rows = [
        {},
        {"month_id": 202605},
        {"revenue": None, "doctor_id": None},
        {"month_id": None},
        {"product_id": 99},
    ]
    source_dir = extracts(fact_prescriptions=rows)
    stream_feed_monitor(spark, source_dir, tmp_path)
    (daily_counts,) = stream_feed_monitor(spark, source_dir, tmp_path).collect()
    assert daily_counts[1:] == (5, 1, 1, 1, 2, 1)
    quarantine_df = Release(spark, tmp_path).read("quarantine")
    assert collect_by_key(quarantine_df, "rx_id", "row_class") == {
        3: "invalid",
        4: "null_key",
        5: "orphan",
    }


def test_stream_starts_with_empty_feed_directory(spark, tmp_path):
    source_dir = tmp_path / "source"
    target_dir = tmp_path / "target"
    factory.write_rows(source_dir / "dim_month.parquet", MONTH, factory.calendar())
    (source_dir / f"{PRESCRIPTIONS.name}.parquet").mkdir()
    assert stream_monthly_portfolio(spark, source_dir, target_dir).isEmpty()
    factory.append_fact_file(source_dir, PRESCRIPTIONS, [{"revenue": 8}])
    assert stream_monthly_portfolio(spark, source_dir, target_dir).collect() == [
        (202606, 1, 8, 1, 1)
    ]


def test_stream_reads_csv_feed(spark, tmp_path):
    source_dir = tmp_path / "source"
    target_dir = tmp_path / "target"
    factory.write_rows(source_dir / "dim_month.parquet", MONTH, factory.calendar())
    feed_dir = source_dir / f"{PRESCRIPTIONS.name}.csv"
    feed_dir.mkdir()
    for rx_id, revenue in ((7, 80), (3, 50)):
        row = f"{rx_id},,1,202606,2,{revenue}.00,0,2026-07-03T10:00:00Z"
        (feed_dir / f"{rx_id}.csv").write_text(
            f"{','.join(PRESCRIPTIONS.columns)}\n{row}\n"
        )
        assert stream_monthly_portfolio(spark, source_dir, target_dir).collect() == [
            (202606, 1, revenue, 2, 0)
        ]


def test_stream_rejects_existing_target_without_checkpoint(spark, silent, tmp_path):
    Draft(spark, tmp_path, "the stream monthly_portfolio").commit(batch_id=4)
    with pytest.raises(FileNotFoundError, match="lost its stream checkpoint"):
        stream_monthly_portfolio(spark, silent, tmp_path)
