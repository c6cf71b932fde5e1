"""Read raw extracts with their declared schemas rather than inferring types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.sources.csv_format import read_csv
from rxbeat.sources.folders import Folder
from rxbeat.sources.schema import Table


def resolve_extract_name(folder: Folder, table: Table) -> str:
    """Return ``<table>.parquet``, or ``<table>.csv`` if only that exists. Either may be a file or a directory."""
    parquet_name = f"{table.name}.parquet"
    csv_name = f"{table.name}.csv"
    return (
        csv_name
        if not folder.exists(parquet_name) and folder.exists(csv_name)
        else parquet_name
    )


def read_extract(
    spark: SparkSession, folder: Folder, table: Table, *, strict: bool = False
) -> DataFrame:
    """Read a table's extract. With ``strict``, Parquet files must have every declared column."""
    path = folder.path(resolve_extract_name(folder, table))
    if path.endswith(".csv"):
        return read_csv(spark, path, table.ddl)
    if strict and (
        missing_columns := table.columns.keys() - spark.read.parquet(path).columns
    ):
        raise ValueError(
            f"{path} lacks the columns {', '.join(sorted(missing_columns))}"
        )
    return spark.read.schema(table.ddl).parquet(path)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a ``file`` column with the source path, size and modification time, so a rewritten file counts as new."""
    if not df.inputFiles():
        return df.withColumn("file", F.lit(""))
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    return df.withColumn(
        "file",
        F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_ms),
    )
