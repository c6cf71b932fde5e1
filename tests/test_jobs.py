"""Tests for batch job outputs, idempotency and failure recovery."""

from __future__ import annotations

import csv
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest

from rxbeat import Release, Settings, Star
from rxbeat.analytics.kpi import doctor_kpi
from rxbeat.briefs import render_brief
from rxbeat.jobs import rebuild as rebuild_job
from rxbeat.jobs.dashboard import dashboard_extracts
from rxbeat.jobs.extracts import export_csv
from rxbeat.jobs.incremental import incremental_fact_load
from rxbeat.jobs.planning import field_planning
from rxbeat.jobs.processing import clean_all_tables, data_quality_report
from rxbeat.jobs.refresh import dashboard_refresh
from rxbeat.jobs.restatements import merge_prescriptions, restatement_upsert
from rxbeat.jobs.reviews import diagnostic_report, opportunity_register
from rxbeat.jobs.warehouse import KPI_VIEWS, warehouse_load
from rxbeat.quality.links import orphan_keys
from rxbeat.sources.csv_format import write_csv
from rxbeat.sources.schema import DOCTOR, PRESCRIPTIONS, TABLES
from rxbeat.sources.store import publish
from tests.compare import assert_same_rows, run_reference_query, collect_by_key
from tests.factory import (
    HEALTHY_SETTINGS,
    make_edge_case_rows,
    append_fact_file,
    write_rows,
)
from tests.faults import Outage, outage_at_commit


def received_in_month(month: int) -> dict:
    return {"received_at": datetime(2026, month, 5, tzinfo=UTC)}


def test_csv_export_round_trip_preserves_rows(spark, awkward, tmp_path):
    source = Star.open(spark, awkward)
    export_csv(source, tmp_path)
    exported = Star.open(spark, tmp_path)
    for table in TABLES:
        assert_same_rows(exported.raw(table), source.raw(table))


def test_processed_tables_are_clean_and_produce_same_reports(spark, awkward, tmp_path):
    clean_all_tables(spark, awkward, tmp_path)
    processed = Star.open(spark, tmp_path)
    assert dict(processed.doctors.dtypes)["kol_flag"] == "boolean"
    assert dict(processed.products.dtypes)["launch_date"] == "date"
    assert_same_rows(
        doctor_kpi(spark, tmp_path), run_reference_query(awkward, "doctor_kpi")
    )
    rerun_counts_df = clean_all_tables(spark, Star(spark, processed.raw), tmp_path)
    assert rerun_counts_df.where("rows_in <> rows_out").isEmpty()


def test_failed_checks_are_recorded_and_reported(spark, awkward, tmp_path, caplog):
    summary = data_quality_report(spark, awkward, tmp_path).first()
    assert (summary.fit_to_load, summary.exit_code) == (False, 1)
    assert "funnel" in caplog.text
    report = Release(spark, tmp_path / "quality")
    checks_df = report.read("quality_checks")
    assert checks_df.columns == [
        "name",
        "category",
        "passed",
        "detail",
        "value",
        "target",
    ]
    check_values = collect_by_key(checks_df.dropna(), "name", "value")
    assert len(check_values) == 28
    for check in run_reference_query(awkward, "structural_checks").to_pylist():
        assert check_values[check["check_name"]] == str(check["violations"])
    expected_counts = {
        row["table_name"]: row["rows_out"]
        for row in run_reference_query(awkward, "clean_all_tables").to_pylist()
    }
    assert (
        collect_by_key(report.read("row_counts"), "table_name", "row_count")
        == expected_counts
    )
    assert (
        "| funnel | structural | no |"
        in render_brief(report).partition("## Passed checks")[0]
    )


def test_rejections_cascade_with_reasons_and_views_exclude_rejected_rows(
    spark, extracts, tmp_path
):
    source_dir = extracts(
        dim_territory=[{"rep_id": 99}, {"urbanicity_tier": "metro", "city": None}],
        dim_hospital=[{}, {"territory_id": 2}],
        dim_doctor=[{"hospital_id": None}, {"hospital_id": 2}],
        fact_prescriptions=[{"revenue": 7}, {"doctor_id": 2}, {"month_id": 202413}],
        fact_marketing_spend=[{"spend": 2500}],
    )
    session = spark.newSession()
    counts_df = warehouse_load(session, source_dir, tmp_path)
    assert collect_by_key(counts_df, "table_name", "rows_rejected", "rows_loaded")[
        "fact_prescriptions"
    ] == (2, 1)

    warehouse = Release(spark, tmp_path)
    assert (
        warehouse.read("dim_territory_rejected").first().reject_reason
        == "required:city, domain:urbanicity_tier"
    )
    assert (
        warehouse.read("dim_doctor_rejected").first().reject_reason
        == "link:hospital_id"
    )
    reject_reasons = collect_by_key(
        warehouse.read("fact_prescriptions_rejected"),
        "record.month_id",
        "reject_reason",
    )
    assert reject_reasons == {202606: "link:doctor_id", 202413: "link:month_id"}
    assert collect_by_key(
        orphan_keys(spark, tmp_path), "table_name", "column_name"
    ) == {"dim_territory": "rep_id"}
    assert all(session.catalog.tableExists(f"vw_{view.__name__}") for view in KPI_VIEWS)
    assert session.sql(
        "SELECT doctor_id, ttm_revenue FROM vw_doctor_kpi"
    ).collect() == [(1, 7)]
    assert session.sql("SELECT roi FROM vw_marketing_roi").collect() == [(2.0,)]


def get_stage_statuses(log_df, attempt):
    status_by_stage = collect_by_key(
        log_df.where(f"attempt = {attempt}"), "stage", "status"
    )
    return [status_by_stage.get(stage) for stage in ("clean", "validate", "load")]


def test_failed_quality_gate_blocks_load_and_restart_reuses_completed_stages(
    spark, silent, tmp_path, monkeypatch
):
    def run_rebuild(**kwargs):
        return rebuild_job.rebuild(spark, silent, tmp_path, **kwargs)

    def inject_failure(*_):
        raise Outage

    assert get_stage_statuses(run_rebuild(), 1) == ["done", "failed", "skipped"]
    assert get_stage_statuses(run_rebuild(), 2) == ["reused", "failed", "skipped"]
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(rebuild_job, "warehouse_load", inject_failure)
        run_rebuild(waive_gate=True)
    assert not Release(spark, tmp_path / "warehouse").tables
    assert get_stage_statuses(run_rebuild(waive_gate=True), 4) == [
        "reused",
        "waived",
        "done",
    ]
    assert get_stage_statuses(run_rebuild(waive_gate=True), 5) == [
        "reused",
        "waived",
        "reused",
    ]
    assert [
        Release(spark, tmp_path / stage).number
        for stage in ("processed", "quality", "warehouse")
    ] == [1, 1, 1]


def test_valid_data_passes_quality_gate_and_is_loaded_on_request(
    spark, healthy, tmp_path
):
    star = Star.open(spark, healthy, HEALTHY_SETTINGS)
    assert get_stage_statuses(
        rebuild_job.rebuild(spark, star, tmp_path, load=False), 1
    ) == ["done", "done", "skipped"]
    log_df = rebuild_job.rebuild(spark, star, tmp_path)
    assert get_stage_statuses(log_df, 2) == ["reused", "reused", "done"]
    counts = collect_by_key(log_df.where("attempt = 2"), "stage", "row_count")
    assert (counts["validate"], counts["load"]) == (0, counts["clean"])
    assert (
        Release(spark, tmp_path / "quality")
        .read("quality_checks")
        .where("passed")
        .count()
        == 28
    )


def test_corrected_source_is_reprocessed_after_failed_quality_gate(
    spark, extracts, tmp_path
):
    source_dir = extracts(fact_prescriptions=[{"revenue": 1}])
    assert get_stage_statuses(rebuild_job.rebuild(spark, source_dir, tmp_path), 1) == [
        "done",
        "failed",
        "skipped",
    ]
    write_rows(
        source_dir / "fact_prescriptions.parquet" / "part-000.parquet",
        PRESCRIPTIONS,
        [{"revenue": 999}],
    )
    assert get_stage_statuses(
        rebuild_job.rebuild(spark, source_dir, tmp_path, waive_gate=True), 1
    ) == ["done", "waived", "done"]
    assert (
        Star.open(spark, tmp_path / "warehouse").prescriptions().first().revenue == 999
    )


def test_fingerprint_depends_only_on_source_and_settings(spark, extracts):
    source_dir = extracts(fact_prescriptions=[{}])
    initial_fingerprint = Star.open(spark, source_dir).fingerprint()
    assert Star.open(spark, source_dir).fingerprint() == initial_fingerprint
    fingerprints = {
        initial_fingerprint,
        Star.open(spark, source_dir, Settings(expected_doctors=1)).fingerprint(),
    }
    append_fact_file(source_dir, PRESCRIPTIONS, [{}])
    fingerprints.add(Star.open(spark, source_dir).fingerprint())
    write_rows(source_dir / "dim_doctor.parquet", DOCTOR, [{"territory_id": 2}])
    assert len(fingerprints | {Star.open(spark, source_dir).fingerprint()}) == 4


def test_new_run_invalidates_stages_of_previous_run(spark, tmp_path):
    rebuild_job.RunLog(spark, tmp_path, "old").record("clean", "done", 5)
    assert rebuild_job.RunLog(spark, tmp_path, "old").earlier_count("clean") == 5
    rebuild_job.RunLog(spark, tmp_path, "new")
    assert rebuild_job.RunLog(spark, tmp_path, "old").earlier_count("clean") is None


def test_load_with_row_count_mismatch_is_not_published(
    spark, extracts, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "rxbeat.jobs.warehouse.with_defaults", lambda df, _: df.limit(1)
    )
    with pytest.raises(RuntimeError, match="does not add up"):
        warehouse_load(spark, extracts(), tmp_path)
    assert not Release(spark, tmp_path).tables


def read_plain_csv(directory: Path) -> list[dict[str, str]]:
    """Read all CSV files under a directory as an external consumer would, without Spark or release metadata."""
    contents = (file.read_bytes().decode() for file in directory.rglob("*.csv"))
    return [
        row
        for text in contents
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def test_rerun_overwrites_extracts_and_register_at_fixed_paths(
    spark, extracts, tmp_path
):
    for revenue in (1e7, 3e7):
        source_dir = extracts(fact_prescriptions=[{"revenue": revenue}])
        dashboard_extracts(spark, source_dir, tmp_path)
        opportunity_register(spark, source_dir, tmp_path)
    (region,) = read_plain_csv(tmp_path / "region_summary")
    assert list(region.values()) == ["1", "region_name", "North", "30000000.00", "3.0"]
    for name in ("kpis", "opportunity_register"):
        assert (
            len(read_plain_csv(tmp_path / name))
            == spark.read.csv(str(tmp_path / name), header=True).count()
            == 3
        )


def test_refresh_overwrites_all_files_and_matches_standalone_jobs(
    spark, awkward, healthy, tmp_path, monkeypatch
):
    dashboard_refresh(spark, healthy, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="nothing is published"
    ):
        patch.setattr(
            "rxbeat.sources.store.write_csv",
            lambda df, path: write_csv(df.limit(2), path),
        )
        dashboard_refresh(spark, awkward, tmp_path)
    assert len(read_plain_csv(tmp_path / "dim_doctor")) == 16

    totals = collect_by_key(
        dashboard_refresh(spark, awkward, tmp_path),
        "table_name",
        "row_count",
        "control_total",
    )
    assert {name: len(read_plain_csv(tmp_path / name)) for name in totals} == {
        name: totals[name][0] for name in totals
    }
    revenues = run_reference_query(awkward, "clean_prescriptions")[
        "revenue"
    ].to_pylist()
    assert (len(totals), totals["fact_prescriptions"], totals["kpis"]) == (
        23,
        (len(revenues), sum(revenues)),
        (3, None),
    )
    doctor_names = {
        row["doctor_name"] for row in read_plain_csv(tmp_path / "dim_doctor")
    }
    assert doctor_names == {
        row["doctor_name"] or "" for row in make_edge_case_rows()["dim_doctor"]
    }
    query_names = {
        "doctor_opportunity_score": "opportunity_score",
        "doctor_call_plan": "call_plan",
    }
    query_names |= {"fact_prescriptions": "clean_prescriptions"}
    for name in (
        *query_names,
        "doctor_segments",
        "hospital_segments",
        "territory_plan",
        "opportunity_register",
    ):
        assert_same_rows(
            Release(spark, tmp_path).read(name),
            run_reference_query(awkward, query_names.get(name, name)),
        )


def test_diagnostic_report_publishes_all_supporting_tables(spark, awkward, tmp_path):
    diagnostic_report(spark, awkward, tmp_path)
    report = Release(spark, tmp_path)
    query_names = {
        "headline": "diagnostic_report",
        "lifecycle_revenue": "lifecycle_revenue_matrix",
    }
    assert len(report.tables) == 11
    for name in report.tables:
        assert_same_rows(
            report.read(name), run_reference_query(awkward, query_names.get(name, name))
        )
    assert "| blended_roi |" in render_brief(report)


def test_field_planning_output_matches_standalone_jobs(spark, awkward, tmp_path):
    field_planning(spark, awkward, tmp_path)
    release = Release(spark, tmp_path)
    query_names = {
        "doctor_opportunity_score": "opportunity_score",
        "doctor_call_plan": "call_plan",
    }
    assert (release.number, len(release.tables)) == (1, 8)
    for name in release.tables:
        assert_same_rows(
            release.read(name),
            run_reference_query(awkward, query_names.get(name, name)),
        )
    assert "## Vacancies to fill" in render_brief(release)


def test_opportunity_register_publishes_segments_and_supporting_tables(
    spark, awkward, tmp_path
):
    opportunity_register(spark, awkward, tmp_path)
    for name in (
        "doctor_segments",
        "market_by_area",
        "region_quadrant",
        "product_matrix",
        "channel_reallocation",
    ):
        assert_same_rows(
            Release(spark, tmp_path).read(name), run_reference_query(awkward, name)
        )
    assert "| share_recapture | Revenue |" in render_brief(Release(spark, tmp_path))


def test_register_and_region_quadrant_use_white_space_from_stored_segments(
    spark, extracts, tmp_path
):
    source_dir = extracts(
        fact_prescriptions=[{}, {"month_id": 202506}], fact_competitor_rx=[{}]
    )
    segments_df = spark.sql("SELECT 1L AS doctor_id, 125e6 AS white_space_value")
    publish(spark, tmp_path / "segments", {"doctor_segments": segments_df})
    register_df = opportunity_register(
        spark, source_dir, tmp_path / "register", segments=tmp_path / "segments"
    )
    assert collect_by_key(register_df, "lever", "value_cr")["white_space"] == 12.5
    assert (
        Release(spark, tmp_path / "register")
        .read("region_quadrant")
        .first()
        .white_space_cr
        == 12.5
    )


def test_incremental_load_resumes_after_failure_and_is_idempotent(
    spark, awkward, tmp_path
):
    with outage_at_commit(3), pytest.raises(Outage):
        incremental_fact_load(spark, awkward, tmp_path, batches_per_commit=1)
    assert Release(spark, tmp_path).read("load_log").count() == 2

    expected = run_reference_query(awkward, "incremental_fact_load")
    assert_same_rows(
        incremental_fact_load(spark, awkward, tmp_path, batches_per_commit=3), expected
    )
    release = Release(spark, tmp_path)
    totals = expected.to_pandas().sum()
    loaded_df = release.read(PRESCRIPTIONS.name)
    assert (
        loaded_df.count()
        == loaded_df.select(*PRESCRIPTIONS.grain).distinct().count()
        == totals.rows_inserted
    )
    assert release.read("quarantine").count() == totals.rows_invalid
    assert_same_rows(incremental_fact_load(spark, awkward, tmp_path), expected)
    assert Release(spark, tmp_path).number == release.number


def test_month_with_new_arrivals_is_reloaded_without_duplicates(
    spark, extracts, tmp_path
):
    source_dir = extracts(
        fact_prescriptions=[
            received_in_month(6),
            {"revenue": -1, **received_in_month(7)},
            {"doctor_id": 2, **received_in_month(7)},
        ]
    )
    incremental_fact_load(spark, source_dir, tmp_path)
    new_rows = [
        {"rx_id": 4, "doctor_id": 2},
        {"rx_id": 5, "doctor_id": 3},
        {"rx_id": 2, "revenue": -1},
    ]
    append_fact_file(
        source_dir, PRESCRIPTIONS, [row | received_in_month(7) for row in new_rows]
    )
    assert_same_rows(
        incremental_fact_load(spark, source_dir, tmp_path),
        run_reference_query(source_dir, "incremental_fact_load"),
    )
    assert Release(spark, tmp_path).read("quarantine").count() == 2


@pytest.mark.parametrize("later_rows", [2, 3, 4])
def test_new_files_are_fully_loaded_after_processed_files_are_archived(
    spark, extracts, tmp_path, later_rows
):
    source_dir = extracts(
        fact_prescriptions=[{"doctor_id": 1}, {"doctor_id": 2}, {"revenue": -1}]
    )
    feed_dir = source_dir / "fact_prescriptions.parquet"
    target_dir = tmp_path / "fact"
    load_log = incremental_fact_load(spark, source_dir, target_dir).collect()
    (feed_dir / "part-000.parquet").rename(tmp_path / "archived.parquet")
    assert (
        incremental_fact_load(spark, source_dir, target_dir).collect()
        == load_log
        == [(202607, 3, 1, 0, 2, 1, 2)]
    )

    # The new file reuses the archived file's name, and its first row duplicates an already loaded grain key.
    append_fact_file(
        source_dir,
        PRESCRIPTIONS,
        [{"rx_id": 10 + n, "doctor_id": 2 + n} for n in range(later_rows)],
    )
    expected_count = later_rows + 1
    assert incremental_fact_load(spark, source_dir, target_dir).collect() == [
        (202607, 3 + later_rows, 1, 1, expected_count, 1, expected_count)
    ]
    release = Release(spark, target_dir)
    assert sorted(
        row.doctor_id for row in release.read(PRESCRIPTIONS.name).collect()
    ) == list(range(1, expected_count + 1))
    assert release.read("quarantine").count() == 1


def test_other_jobs_cannot_write_to_incremental_load_target(spark, extracts, tmp_path):
    source_dir = extracts(
        fact_prescriptions=[{"doctor_id": doctor_id} for doctor_id in (1, 2, 3)]
    )
    incremental_fact_load(spark, source_dir, tmp_path)
    files_before = set(tmp_path.rglob("*"))
    for job in (restatement_upsert, clean_all_tables):
        with pytest.raises(ValueError, match="needs its own target"):
            job(spark, source_dir, tmp_path)
    assert set(tmp_path.rglob("*")) == files_before


def test_each_fact_table_loads_incrementally_into_separate_target(
    spark, extracts, tmp_path
):
    calls = [
        {"call_id": 9, **received_in_month(6)},
        {"call_id": 1, **received_in_month(7)},
        {"call_id": 2, "rep_id": None, **received_in_month(7)},
    ]
    source_dir = extracts(fact_sales_calls=calls)
    incremental_fact_load(
        spark, source_dir, tmp_path, batches_per_commit=1, fact="fact_sales_calls"
    )
    assert collect_by_key(
        Release(spark, tmp_path).read("fact_sales_calls"), "call_id", "rep_id"
    ) == {9: 1, 2: None}
    with pytest.raises(ValueError, match="needs its own target"):
        incremental_fact_load(spark, source_dir, tmp_path)


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, extracts, tmp_path
):
    def make_source_df(*rows):
        return Star.open(spark, extracts(fact_prescriptions=list(rows))).raw(
            PRESCRIPTIONS
        )

    def read_target():
        return Release(spark, tmp_path).read(PRESCRIPTIONS.name)

    initial_rows = [
        {"rx_id": 10, "month_id": 202601},
        {"rx_id": 11, "revenue": 5},
        {"rx_id": 12, "doctor_id": None},
    ]
    merge_prescriptions(make_source_df(*initial_rows), tmp_path)
    before_df = read_target()
    changes_df = make_source_df(
        {"rx_id": 20, "revenue": 6},
        {"rx_id": 21, "revenue": None},
        {"rx_id": 3, "doctor_id": None},
        {"rx_id": 22, "month_id": 202413},
    )
    with outage_at_commit(1), pytest.raises(Outage):
        merge_prescriptions(changes_df, tmp_path)
    assert_same_rows(read_target(), before_df)

    merged = collect_by_key(
        merge_prescriptions(changes_df, tmp_path),
        "rx_id",
        "change_kind",
        "previous_revenue",
    )
    assert merged == {
        10: ("kept", 1),
        20: ("updated", 5),
        12: ("kept", 1),
        22: ("inserted", None),
    }
    after_df = read_target()
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "period=202601" in unchanged_file
    assert (
        merge_prescriptions(changes_df, tmp_path)
        .where("change_kind <> 'kept'")
        .isEmpty()
    )
    assert_same_rows(read_target(), after_df)
