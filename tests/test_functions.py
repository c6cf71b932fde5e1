"""Tests for column expressions, checked against exact arithmetic and known examples."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import crore, percent, percent_gap, ratio
from rxbeat.functions.buckets import ntile_bucket, quantile_bucket
from rxbeat.functions.dates import fiscal_year, partition_period, utc_date
from rxbeat.functions.measures import correlation, coverage_rag, roi_status
from rxbeat.functions.parsing import parse_date, parse_boolean
from tests.factory import create_df

amounts = st.decimals(-(10**9), 10**9, places=2) | st.integers(-400, 400).map(Decimal)


def evaluate(spark, expression, data_type, values, column="x"):
    df = create_df(spark, {column: data_type}, [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    pairs=st.lists(st.tuples(amounts, amounts), max_size=60), places=st.integers(0, 3)
)
def test_rounded_ratio_is_exact(spark, pairs, places):
    pairs = [
        *pairs,
        (201, 200),
        (-201, 200),
        (5, 2),
        (1, 0),
        (Decimal("49999999.99"), 10**9),
    ]
    amounts_df = create_df(spark, {"a": "decimal(14,2)", "b": "decimal(14,2)"}, pairs)
    rows = amounts_df.select(ratio("a", "b", places)).collect()
    assert [row[0] for row in rows] == [
        round_half_away_from_zero(Fraction(a) / Fraction(b), places) if b else None
        for a, b in pairs
    ]


def test_rounding_is_exact_for_large_totals(spark):
    part = F.lit(Decimal("1005" + "0" * 15))
    total = F.lit(Decimal("1" + "0" * 20))
    expressions = [
        percent(part, total, 2),
        crore(total, 1),
        percent_gap((part, total), (1, 100), 2),
    ]
    assert tuple(spark.range(1).select(*expressions).first()) == (1.01, 1e13, 0.01)


def test_percent_gap_is_rounded_after_subtracting(spark):
    assert spark.range(1).select(percent_gap((2003, 6000), (1, 3), 1)).first()[0] == 0.1


@pytest.fixture(scope="module")
def positions(spark):
    return spark.range(1, 60).selectExpr(
        "id AS group_size", "explode(sequence(1L, id)) AS position"
    )


@pytest.mark.parametrize("buckets", [4, 10])
def test_ntile_bucket_matches_spark_ntile(positions, buckets):
    ntile = F.ntile(buckets).over(Window.partitionBy("group_size").orderBy("position"))
    assert all(
        actual == expected
        for actual, expected in positions.select(ntile_bucket(buckets), ntile).collect()
    )


@pytest.mark.parametrize("size", [2, 15, 23, 50])
def test_quantile_bucket_matches_pandas_qcut(positions, size):
    rows = (
        positions.where(F.col("group_size") == size)
        .orderBy("position")
        .select(quantile_bucket(10))
        .collect()
    )
    assert [row[0] for row in rows] == list(pd.qcut(range(size), 10, labels=False) + 1)


def test_parse_boolean(spark):
    cases = {" TRUE ": True, "y": True, "1": True, "No": False, "f": False}
    cases |= dict.fromkeys(["", "tbd", "true\n", "\ttrue", "yeſ", "10", None])
    assert evaluate(spark, parse_boolean(F.col("x")), "string", cases) == list(
        cases.values()
    )


def test_parse_date(spark):
    cases = {" 2024-02-29 ": date(2024, 2, 29), "2020-07": date(2020, 7, 1)}
    cases |= dict.fromkeys(
        [
            "2023-02-29",
            "2020-13",
            "2020",
            "2020-1-5",
            "17/03/2019",
            "2020-01-05 10:00",
            "",
            None,
        ]
    )
    assert evaluate(spark, parse_date(F.col("x")), "string", cases) == list(
        cases.values()
    )


def test_fiscal_year_rolls_over_in_start_month(spark):
    dates = [date(2025, 3, 31), date(2025, 4, 1), date(2099, 12, 1)]
    assert evaluate(spark, fiscal_year(F.col("x"), 4), "date", dates) == [
        "FY2024-25",
        "FY2025-26",
        "FY2099-00",
    ]


def test_utc_date_ignores_session_time_zone(at_scale):
    timestamps = [
        datetime(2025, 7, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    assert evaluate(at_scale, utc_date("x"), "timestamp", timestamps) == [
        date(2025, 7, 1),
        date(1969, 12, 31),
    ]


def test_invalid_months_map_to_default_partition(spark):
    months = [202412, 202413, 202500, -1, 2**40, None]
    assert (
        evaluate(spark, partition_period(), "bigint", months, "month_id")
        == [202412] + [0] * 5
    )


def test_roi_and_coverage_statuses_at_thresholds(spark):
    roi_statuses = evaluate(
        spark, roi_status(F.col("x")), "double", [0.99, 1, 2, 2.01, None]
    )
    assert roi_statuses == ["critical", "warning", "warning", "good", None]
    rag_statuses = evaluate(
        spark, coverage_rag(F.col("x")), "double", [85, 84.9, 70, 69.9, None]
    )
    assert rag_statuses == ["green", "amber", "amber", "red", "red"]


def test_correlation_with_a_constant_is_null(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "id", "0.1D AS flat", "if(id % 2 = 0, -id, NULL) AS falling"
    )
    flat_corr, falling_corr = df.agg(
        correlation("id", "flat"), correlation("id", "falling")
    ).first()
    assert flat_corr is None
    assert falling_corr == pytest.approx(-1)
