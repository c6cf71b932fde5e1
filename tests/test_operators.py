"""Compare distributed operators with single-task windows and NumPy on data with a skewed group and many ties."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxbeat.operators.cleaning import clean_table
from rxbeat.operators.combine import with_group_stats, with_scalars
from rxbeat.operators.quantiles import compute_quantiles
from rxbeat.operators.ranking import count_smaller_values, get_top_k, rank_rows
from rxbeat.operators.scaling import with_min_max, with_softmax, with_z_scores
from rxbeat.operators.series import fill_missing_months
from rxbeat.sources.schema import COMPETITOR_RX
from tests.compare import assert_same_rows, collect_by_key
from tests.factory import create_df

RNG = random.Random(3)
ROWS = [
    (
        key,
        RNG.choice(["hot", "hot", "hot", "cold", None, f"lone {key}"]),
        RNG.choice([0, 0, None, RNG.randint(-20, 20)]),
        RNG.randint(-5, 9),
    )
    for key in range(400)
]


@pytest.fixture(scope="module", params=["one slice", "many slices"])
def frame(request, spark, session_with):
    config = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = spark if request.param == "one slice" else session_with(config)
    return create_df(
        session,
        {"key": "bigint", "team": "string", "value": "int", "amount": "bigint"},
        ROWS,
    )


@pytest.mark.parametrize(
    ("within", "descending"), [([], True), (["team"], False), (["team"], True)]
)
def test_rank_rows_matches_window_functions(frame, within, descending):
    order = F.desc_nulls_last("value") if descending else F.asc_nulls_last("value")
    window = Window.partitionBy(*within)
    expected = frame.withColumns(
        {
            "position": F.row_number()
            .over(window.orderBy(order, "key"))
            .cast("bigint"),
            "group_size": F.count("*").over(window),
            "running_amount": F.sum("amount").over(window.orderBy(order, "key")),
            "total_amount": F.sum("amount").over(window),
            "rank": F.rank().over(window.orderBy(order)).cast("bigint"),
        }
    )
    actual = rank_rows(
        frame,
        "value",
        descending=descending,
        ties=["key"],
        within=within,
        running=["amount"],
        with_rank=True,
    )
    assert_same_rows(actual, expected)


def test_rank_rows_splits_group_of_equal_values_across_partitions(at_scale):
    df = at_scale.range(4000).selectExpr("id", "'hot' AS team", "0 AS value")
    partition_sizes = (
        rank_rows(df, "value", ties=["id"], within=["team"])
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 1600


def test_top_k_accounts_for_ties_beyond_limit(frame):
    amounts = [row[3] for row in ROWS]
    expected = {
        key: (
            position,
            1 + sum(other > amount for other in amounts),
            sum(other >= amount for other in amounts),
            sum(other for other in amounts if other >= amount),
            len(amounts),
            sum(amounts),
        )
        for position, (key, _, _, amount) in enumerate(
            sorted(ROWS, key=lambda row: (-row[3], row[0]))[:40], start=1
        )
    }
    rank_columns = [
        "position",
        "rank",
        "rows_at_least",
        "sum_at_least",
        "group_size",
        "sum_of_all",
    ]
    assert (
        collect_by_key(get_top_k(frame, "amount", "key", 40), "key", *rank_columns)
        == expected
    )


def test_count_smaller_values(frame):
    counts_df = count_smaller_values(
        frame, {"up": F.col("amount"), "down": -F.col("amount")}, "key", keep=["team"]
    )
    assert collect_by_key(counts_df, "key", "team", "up", "down", "population") == {
        key: (
            team,
            sum(row[3] < amount for row in ROWS),
            sum(row[3] > amount for row in ROWS),
            len(ROWS),
        )
        for key, team, _, amount in ROWS
    }


def test_quantiles_interpolate_and_skip_nulls(frame):
    quantiles_df = compute_quantiles(
        frame, ["team"], low=("value", 0.1), middle=("key", 0.5), top=("key", 1.0)
    )
    for team, actual in collect_by_key(
        quantiles_df, "team", "low", "middle", "top"
    ).items():
        keys = [row[0] for row in ROWS if row[1] == team]
        values = [row[2] for row in ROWS if row[1] == team and row[2] is not None]
        assert actual == pytest.approx(
            (np.quantile(values, 0.1) if values else None, np.median(keys), max(keys))
        )


def test_quantile_of_empty_input_is_null(frame):
    assert compute_quantiles(
        frame.filter("key < 0"), median=("value", 0.5)
    ).collect() == [(None,)]


def test_group_stats_treat_null_as_a_group(frame):
    expected = frame.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("team"))
    )
    assert_same_rows(with_group_stats(frame, ["team"], total=F.sum("amount")), expected)


def test_with_scalars_raises_on_multiple_rows(spark):
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        with_scalars(spark.range(3), spark.range(2).toDF("other")).collect()


def test_scaling_handles_constant_and_null_values(spark):
    df = create_df(
        spark, {"key": "int", "x": "double"}, [(1, 0.1), (2, 0.1), (3, 0.1), (4, None)]
    )
    scaled_df = with_z_scores(with_min_max(df, "unit", "x"), {"z": "x"})
    assert collect_by_key(scaled_df, "key", "unit", "z") == {
        1: (0.5, 0),
        2: (0.5, 0),
        3: (0.5, 0),
        4: (None, None),
    }


def test_softmax_is_numerically_stable_for_extreme_scores(spark):
    df = create_df(
        spark,
        {"key": "int", "team": "int", "x": "double"},
        [(1, 1, 5000), (2, 1, 5000), (3, 2, -5000)],
    )
    assert collect_by_key(with_softmax(df, "share", "x", ["team"]), "key", "share") == {
        1: 0.5,
        2: 0.5,
        3: 1,
    }


def test_fill_missing_months_fills_leading_interior_and_trailing_gaps(spark):
    df = create_df(
        spark,
        {"key": "int", "month_id": "bigint", "units": "int"},
        [(1, 202512, 7), (1, 202602, 0)],
    )
    filled_df = fill_missing_months(
        df, ["key"], ["units"], [202511, 202512, 202601, 202602, 202603]
    )
    assert collect_by_key(filled_df, "month_id", "observed", "units") == {
        202511: (False, 0),
        202512: (True, 7),
        202601: (False, 0),
        202602: (True, 0),
        202603: (False, 0),
    }


def test_clean_table_accepts_corrections_and_ignores_restatements(spark):
    raw_rows = [
        (1, 1, "Cardiology", 202601, -5, None),
        (2, 1, "Cardiology", 202601, 0, None),
        (2, 1, "Cardiology", 202601, 0, None),
        (3, 1, "Cardiology", 202601, 9, None),
        (4, 1, "cardiology", 202601, 4, None),
        (6, None, None, None, 6, None),
        (5, None, None, None, 5, None),
        (7, 2, "Cardiology", 202601, None, None),
    ]
    cleaned_df = clean_table(
        create_df(spark, COMPETITOR_RX.columns, raw_rows), COMPETITOR_RX
    )
    assert collect_by_key(cleaned_df, "comp_rx_id", "competitor_units") == {
        2: 0,
        4: 4,
        5: 5,
    }
    assert_same_rows(clean_table(cleaned_df, COMPETITOR_RX), cleaned_df)
