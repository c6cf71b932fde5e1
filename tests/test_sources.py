"""Tests for reading extracts, publishing releases and resolving the scratch directory."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxbeat import Release, Settings, Star
from rxbeat.analytics.kpi import region_market_share
from rxbeat.jobs.incremental import incremental_fact_load
from rxbeat.quality.code_lists import code_list_checks
from rxbeat.quality.constraints import constraint_violations
from rxbeat.quality.links import orphan_keys
from rxbeat.sources.csv_format import read_csv, write_csv
from rxbeat.sources.schema import COMPETITOR_PRODUCT, DOCTOR, PRESCRIPTIONS, TABLES
from rxbeat.sources.scratch import get_scratch_root
from rxbeat.sources.store import Draft, publish
from tests.compare import assert_same_rows, collect_by_key
from tests.factory import calendar, create_df
from tests.faults import Outage

# Edge-case strings for CSV parsing.
TRICKY_TEXT = [
    "",
    None,
    "NA",
    "null",
    "\\N",
    " ",
    " a ",
    '"',
    '""',
    '\\"',
    "a\\",
    "a,b",
    "\t",
    "#x",
    "﻿",
    "é𝒱",
]
TRICKY_TEXT += ["\n", "\r", "a\r\nb", "a\n\nb\r", "\0", "x" * 30_000]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text("ab,\"\\\n\r\t #'"), max_size=80))
def test_csv_round_trip_is_lossless(at_scale, tmp_path_factory, texts):
    columns = {
        "first": "string",
        "id": "bigint",
        "money": "decimal(14,2)",
        "at": "timestamp",
        "last": "string",
    }
    timestamp = datetime(2025, 11, 2, 8, 30, 0, 123456, tzinfo=UTC)
    rows = [
        (text, 2**63 - 1 - n, "-999999999999.99", timestamp, text)
        for n, text in enumerate(TRICKY_TEXT + texts)
    ]
    source_df = create_df(at_scale, columns, [*rows, (None,) * 5])
    csv_dir = str(tmp_path_factory.mktemp("csv") / "rows")
    write_csv(source_df, csv_dir)
    assert_same_rows(read_csv(at_scale, csv_dir, source_df.schema), source_df)


@pytest.mark.parametrize(
    "text",
    ["b,a\n1,2\n", "a,b\n1,two\n", "a,b\n1\n", "a,b\n1,2,3\n", "a,b\n1,99999999999\n"],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "rows.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "rows.csv"), "a int, b int").collect()


def test_strict_read_fails_on_missing_column(spark, extracts):
    source_dir = extracts()
    path = source_dir / "dim_doctor.parquet"
    pq.write_table(pq.read_table(path).drop_columns("specialty"), path)
    with pytest.raises(ValueError, match="lacks the columns specialty"):
        Star.open(spark, source_dir, strict=True).raw(DOCTOR)


# Synthetic normalised CSV dump: the header and data rows of each file.
NORMALISED_DUMP = {
    "dim_month": [
        "month_id,month_date,year,quarter,month_num,month_name,fiscal_year,is_forecast",
        "202606,2026-06-01,2026,2,6,June,FY2026-27,False",
    ],
    "dim_zone": ["zone_id,zone_name", "7,North"],
    "dim_region": [
        "region_id,zone_id,region_name,state,rm_id",
        "1,7,Hills,Upland,3.0",
        "2,7,Plains,Lowland,",
    ],
    "dim_regional_manager": ["rm_id,region_id,rm_name,experience_years", "3,1,Ann,9"],
    "dim_territory": [
        "territory_id,region_id,rep_id,territory_name,city,urbanicity_tier",
        "1,1,1,T-1,Peak,Metro",
    ],
    "dim_sales_rep": [
        "rep_id,region_id,rm_id,territory_id,rep_name,experience_years,joining_date,monthly_call_target,"
        "employment_status",
        "1,1,3,1,Bo,2,2024-01-05,40,Active",
    ],
    "dim_hospital": [
        "hospital_id,territory_id,hospital_name,hospital_type,bed_count,annual_patient_volume,established_year",
        "1403,1,General,Private,50,900,1990",
    ],
    "dim_doctor": [
        ",".join(DOCTOR.columns),
        "1,1403.0,1,Cy,Heart,4,300,True",
        "2,,1,Di,Heart,6,200,False",
    ],
    "dim_therapeutic_area": ["ta_id,ta_name,seasonality_profile", "5,Cardiology,flat"],
    "dim_product": [
        "product_id,ta_id,brand_name,molecule,dosage_form,unit_price,cost_per_unit,launch_date,lifecycle_stage",
        "1,5,Pulsex,pulsine,Tablet,10.0,4.0,2020-01-01,Mature",
    ],
    "dim_campaign": [
        "campaign_id,product_id,campaign_name,channel,objective,start_month_id,end_month_id"
    ],
    "fact_prescriptions": [
        "doctor_id,product_id,month_id,units_prescribed,revenue,new_patient_count",
        "1,1,202606,30,300.0,1",
        "1,1,202606,5,50.0,1",
    ],
    "fact_competitor_rx": [
        "doctor_id,ta_id,month_id,competitor_units",
        "2,5,202606,90",
        "2,99,202606,10",
    ],
    "fact_sales_calls": [
        "rep_id,doctor_id,month_id,calls_planned,calls_made,samples_dropped"
    ],
    "fact_marketing_spend": [
        "campaign_id,product_id,region_id,month_id,spend,leads,conversions"
    ],
}


def write_dump(dump_dir: Path, line_end: str = "\n", **extra_lines: list[str]) -> Path:
    for name in NORMALISED_DUMP | extra_lines:
        lines = NORMALISED_DUMP.get(name, []) + extra_lines.get(name, [])
        (dump_dir / f"{name}.csv").write_text(
            line_end.join(lines) + line_end, newline=""
        )
    return dump_dir


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_normalised_dump_loads_as_star_schema(spark, tmp_path, line_end):
    star = Star.open(spark, write_dump(tmp_path, line_end))
    assert all(
        star.raw(table).dtypes == list(table.columns.items()) for table in TABLES
    )
    assert collect_by_key(star.doctors, "doctor_id", "hospital_id", "kol_flag") == {
        1: (1403, True),
        2: (None, False),
    }
    assert collect_by_key(star.regions, "region_id", "rm_name") == {1: "Ann", 2: None}
    assert region_market_share(spark, star).collect() == [
        (1, "Cardiology", "Hills", "North", 30, 90, 25.0)
    ]
    assert orphan_keys(spark, star).collect() == [
        ("fact_competitor_rx", "ta_name", "ta_id 99", "dim_product", 1)
    ]


def test_valid_dump_passes_code_list_checks_and_loads_incrementally(
    spark, silent, tmp_path
):
    assert code_list_checks(spark, write_dump(tmp_path)).filter("NOT passed").isEmpty()
    assert (
        incremental_fact_load(spark, tmp_path, fact="fact_competitor_rx")
        .first()
        .rows_inserted
        == 2
    )
    assert Star.open(spark, tmp_path).fingerprint()
    with pytest.raises(ValueError, match="only a normalised CSV dump"):
        code_list_checks(spark, silent)


def test_reports_code_list_violations_in_dump(spark, tmp_path):
    write_dump(
        tmp_path,
        dim_month=["202605,2026-05-01,2026,2,5,May,FY2026-27,"],
        dim_zone=["8,North"],
        dim_region=["3,70,Coast,Lowland,4", "4,7,Delta,Lowland,44"],
        dim_regional_manager=["4,55,Ed,-2"],
        dim_therapeutic_area=["6,Cardiology,"],
        dim_product=["2,50,Calmex,calmine,Tablet,10.0,4.0,2020-01-01,Mature"],
        dim_competitor_product=[
            ",".join(COMPETITOR_PRODUCT.columns),
            "1,5,Rivex,Other,0",
            "2,51,Foex,Other,3",
        ],
    )
    violations = {
        ("dim_zone", "unique", "zone_name", 1),
        ("dim_regional_manager", "range", "experience_years", 1),
        ("dim_therapeutic_area", "unique", "ta_name", 1),
        ("dim_therapeutic_area", "required", "seasonality_profile", 1),
        ("dim_competitor_product", "range", "unit_price", 1),
    }
    orphans = {
        ("dim_region", "zone_id", "70", "dim_zone", 1),
        ("dim_region", "rm_id", "44", "dim_regional_manager", 1),
        ("dim_regional_manager", "region_id", "55", "dim_region", 1),
        ("dim_product", "ta_id", "50", "dim_therapeutic_area", 1),
        ("dim_competitor_product", "ta_id", "51", "dim_therapeutic_area", 1),
    }
    assert set(constraint_violations(spark, tmp_path).collect()) == violations
    assert (
        set(orphan_keys(spark, tmp_path).filter("table_name LIKE 'dim%'").collect())
        == orphans
    )
    fk_errors = {(table, "link", column, 1) for table, column, *_ in orphans} | {
        ("dim_region", "mutual", "rm_id", 1)
    }
    assert (
        set(
            code_list_checks(spark, tmp_path)
            .filter("NOT passed")
            .drop("passed")
            .collect()
        )
        == violations | fk_errors
    )
    assert collect_by_key(
        Star.open(spark, tmp_path).months, "month_id", "is_forecast"
    ) == {202605: False, 202606: False}


def test_large_csv_without_string_columns_is_split_into_partitions(
    session_with, tmp_path
):
    session = session_with(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    write_dump(
        tmp_path,
        fact_prescriptions=[f"{2 + n % 1000},1,202606,{n},1.0,0" for n in range(2000)],
    )
    star = Star.open(session, tmp_path)
    assert (
        star.raw(PRESCRIPTIONS).select(F.spark_partition_id()).distinct().count() > 10
    )
    assert sorted(
        row.units_prescribed for row in star.prescriptions().collect()
    ) == sorted([30, *range(1000)])


@pytest.mark.parametrize(
    ("closed", "ttm", "py"), [(36, 12, 12), (20, 12, 8), (11, 11, 0), (0, 0, 0)]
)
def test_periods_cover_latest_closed_months(spark, extracts, closed, ttm, py):
    periods = Star.open(spark, extracts(dim_month=calendar(closed)[::-1])).calendar
    assert (len(periods.months), len(periods.ttm), len(periods.py)) == (
        closed + 2,
        ttm,
        py,
    )
    assert periods.py + periods.ttm == tuple(
        month["month_id"] for month in calendar(ttm + py, forecast=0)
    )


def test_rerun_replaces_tables_without_affecting_active_readers(spark, tmp_path):
    snapshot_df = publish(
        spark, tmp_path, {"a": spark.range(1), "b": spark.range(2)}
    ).read("a")
    publish(spark, tmp_path, {"a": spark.range(5)})
    latest = Release(spark, tmp_path)
    assert (
        latest.read("a").count(),
        latest.read("b").count(),
        snapshot_df.count(),
    ) == (5, 2, 1)


def test_table_versions_are_hidden_from_direct_reads(spark, tmp_path):
    for row_count in (1, 2):
        publish(spark, tmp_path, {"a": spark.range(row_count)})
    assert {entry.name for entry in tmp_path.iterdir()} == {"_releases", "_versions"}


def test_next_release_repairs_stable_path_after_post_commit_failure(spark, tmp_path):
    def count_rows_at_stable_path():
        return spark.read.csv(str(tmp_path / "a"), header=True).count()

    first_release = publish(spark, tmp_path, {"a": spark.range(1)}, "csv")
    with patch.object(Draft, "_show", side_effect=Outage), pytest.raises(Outage):
        publish(spark, tmp_path, {"a": spark.range(2)}, "csv")
    assert (
        count_rows_at_stable_path(),
        Release(spark, tmp_path).read("a").count(),
    ) == (1, 2)
    publish(spark, tmp_path, {"b": spark.range(3)})
    assert (count_rows_at_stable_path(), first_release.read("a").count()) == (2, 1)
    publish(spark, tmp_path, {"a": spark.range(4)})
    assert not (tmp_path / "a").exists()


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "a").mkdir()
    with pytest.raises(FileExistsError, match="not published by a job"):
        publish(spark, tmp_path, {"a": spark.range(1)}, "csv")


def test_replace_partitions_requires_partition_metadata(spark, tmp_path):
    draft = Draft(spark, tmp_path)
    df = spark.sql("SELECT 1 AS month, 2 AS units")
    draft.append("fact", df, ["month"])
    with pytest.raises(ValueError, match="not recorded by partitions"):
        draft.replace_partitions("fact", df, "month")


def test_publish_is_atomic_when_table_write_fails(spark, tmp_path):
    publish(spark, tmp_path, {"a": spark.range(1)})
    with pytest.raises(Exception, match="lost on the way"):
        publish(
            spark,
            tmp_path,
            {
                "a": spark.range(5),
                "b": spark.sql("SELECT int(raise_error('lost on the way')) x"),
            },
        )
    latest = Release(spark, tmp_path)
    assert (list(latest.tables), latest.read("a").count()) == (["a"], 1)


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    first_draft = Draft(spark, tmp_path)
    second_draft = Draft(spark, tmp_path)
    first_draft.commit(winner="first")
    with pytest.raises(FileExistsError):
        second_draft.commit(winner="second")
    assert Release(spark, tmp_path).notes == {"winner": "first"}


def test_only_unreferenced_directories_are_superseded(spark, tmp_path):
    def create_monthly_df(*months):
        return create_df(
            spark, {"month": "int", "units": "int"}, [(month, 1) for month in months]
        )

    draft = Draft(spark, tmp_path)
    draft.replace("whole", create_monthly_df(1))
    draft.append("log", create_monthly_df(1), ["month"])
    draft.replace_partitions("fact", create_monthly_df(1, 2), "month")
    draft.commit()
    first_release = Release(spark, tmp_path)
    assert first_release.superseded() == []

    draft.replace("whole", create_monthly_df(2))
    draft.append("log", create_monthly_df(2), ["month"])
    draft.replace_partitions("fact", create_monthly_df(2), "month")
    assert first_release.superseded() == []
    draft.commit()
    assert Release(spark, tmp_path).superseded() == [
        *first_release.paths("whole"),
        first_release.paths("fact")[1],
    ]


def make_stub_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared/checkpoints")
    assert get_scratch_root(session) == "hdfs:///shared/checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/checkpoints"
    )


def test_scratch_root_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_scratch_root(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn", None))


def test_settings_load_from_toml_and_reject_unknown_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('pressured_zones = ["East", "West"]\nmargin_per_conversion = 400')
    assert Settings.from_toml(path) == Settings(
        pressured_zones=("East", "West"), margin_per_conversion=400
    )
    path.write_text("margin = 400")
    with pytest.raises(ValueError, match="unknown settings"):
        Settings.from_toml(path)
