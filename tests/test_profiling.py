"""Test exact bucketed distinct counts and CSV timestamp formatting."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxbeat.operators.profiling import count_distinct_by_bucket
from rxbeat.sources.csv_format import read_csv, write_csv
from tests.compare import assert_same_rows, collect_by_key


def test_distinct_count_is_exact_and_buckets_adjacent_values(spark):
    df = spark.range(-640, 640).selectExpr(
        "id",
        "xxhash64(id % 90) AS sparse",
        "CAST(nullif(id % 300, 7) / 100 AS decimal(14,2)) AS amount",
        "timestamp_micros(id % 70) AS time",
        "string(nullif(id % 5, 0)) AS label",
    )
    buckets_df = count_distinct_by_bucket(df, ["label"])
    actual = collect_by_key(
        buckets_df.groupBy("column_name").agg(F.sum("distinct").alias("n")),
        "column_name",
        "n",
    )
    assert actual == {
        name: len(set(values) - {None})
        for name, values in df.toArrow().to_pydict().items()
    }
    assert buckets_df.filter("column_name = 'id'").count() == 20


def test_csv_timestamps_keep_precision_and_omit_zero_fractional_seconds(
    spark, tmp_path
):
    df = spark.range(1).selectExpr("explode(array(0, 1, -1, 1000, NULL)) AS n")
    df = df.withColumn("time", F.timestamp_micros("n"))
    folder = str(tmp_path / "times")
    write_csv(df, folder)
    assert_same_rows(read_csv(spark, folder, df.schema), df)
    assert ("0,1970-01-01T00:00:00Z",) in spark.read.text(folder).collect()
