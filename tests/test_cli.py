"""Tests for the CLI, run in-process with the test Spark session."""

from __future__ import annotations

import pytest

from rxbeat import Release
from rxbeat.catalog import CATALOG
from rxbeat.cli import main
from rxbeat.sources.schema import MONTH
from rxbeat.sources.store import publish
from tests.factory import calendar, create_df, write_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_list_prints_every_catalog_entry(capsys):
    assert run("list") == 0
    assert set(CATALOG) <= set(capsys.readouterr().out.split())


def test_run_accepts_parameters_and_publishes_result(spark, awkward, tmp_path):
    output_args = ["--output", tmp_path, "--format", "csv"]
    assert (
        run(
            "run",
            "top_hospitals",
            "--source",
            awkward,
            "--set",
            "limit=3",
            *output_args,
        )
        == 0
    )
    assert Release(spark, tmp_path).read("top_hospitals").count() == 3


def test_unknown_parameter_error_lists_valid_parameters(awkward):
    with pytest.raises(SystemExit, match="top_hospitals has no size; it takes limit"):
        run("run", "top_hospitals", "--source", awkward, "--set", "size=3")


def test_sql_applies_settings_to_views(extracts, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("margin_per_conversion = 431")
    source_dir = extracts(fact_marketing_spend=[{"spend": 100}])
    assert (
        run(
            "sql",
            "SELECT roi FROM vw_marketing_roi",
            "--source",
            source_dir,
            "--settings",
            settings_path,
        )
        == 0
    )
    assert "4.31" in capsys.readouterr().out


def test_sql_can_query_tables_published_by_a_job(extracts, tmp_path, capsys):
    source_dir = extracts(
        fact_prescriptions=[{"revenue": 300_050}], dim_sales_rep=[{"rep_name": "Ann"}]
    )
    run("run", "rep_incentives", "--source", source_dir, "--target", tmp_path)
    query = "SELECT rep_name || ' ' || incentive_bonus FROM rep_incentives_summary JOIN dim_sales_rep USING (rep_id)"
    assert run("sql", query, "--source", source_dir, "--with", tmp_path) == 0
    assert "Ann 6001.0000" in capsys.readouterr().out


def test_stream_starts_with_empty_input_directory(tmp_path):
    write_rows(tmp_path / "dim_month.parquet", MONTH, calendar())
    (tmp_path / "fact_prescriptions.parquet").mkdir()
    assert (
        run(
            "run",
            "stream_monthly_portfolio",
            "--source",
            tmp_path,
            "--target",
            tmp_path / "live",
        )
        == 0
    )


def test_tables_prints_current_or_superseded_paths(spark, tmp_path, capsys):
    old, new = (
        publish(spark, tmp_path, {"numbers": spark.range(1)}).paths("numbers")[0]
        for _ in range(2)
    )
    assert run("tables", tmp_path) == run("tables", tmp_path, "--superseded") == 0
    assert capsys.readouterr().out.splitlines() == [f"numbers\t{new}", old]
    with pytest.raises(SystemExit, match="no table is published"):
        run("tables", tmp_path / "elsewhere")


def test_brief_sorts_rows_escapes_text_and_reports_truncation(spark, tmp_path, capsys):
    schema = {"channel": "string", "spend": "decimal(14,2)", "roi": "double"}
    channels = create_df(
        spark,
        schema,
        [("Small", 1, 2.0), ("Print |\nRadio", 1234.5, None), ("Web", 20, 0.126)],
    )
    publish(spark, tmp_path, {"channel_roi": channels})
    assert run("brief", tmp_path, "--rows", 2) == 0
    assert capsys.readouterr().out.splitlines()[2:] == [
        "## Return by channel",
        "",
        "| channel | spend | roi |",
        "| --- | --- | --- |",
        "| Print \\| Radio | 1,234.50 |  |",
        "| Web | 20.00 | 0.13 |",
        "",
        "These are the first 2; the rest are in the table `channel_roi`.",
    ]


def test_failed_quality_checks_return_exit_code_one(silent, tmp_path):
    assert (
        run(
            "run",
            "data_quality_report",
            "--source",
            silent,
            "--target",
            tmp_path / "report",
        )
        == 1
    )
    rebuild_args = [
        "rebuild",
        "--source",
        silent,
        "--target",
        tmp_path / "nightly",
        "--run-id",
        "monday",
        "--no-load",
    ]
    assert run(*rebuild_args) == 1
    assert run(*rebuild_args, "--waive-gate") == 0
