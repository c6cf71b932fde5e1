"""Corpus conventions shared by the operators: word splitting, the holdout split and document keys."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxbeat.sources.folders import Location

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FOLDS = 5
MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of ids that are held out from all model training. A null id is not held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        0
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def document_key() -> dict[str, Column]:
    """Return a document's composite key as two non-null numeric columns. Rows with the same key are duplicates.

    Different texts with the same id get different keys, and a null id sorts last.
    """
    return {
        "doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID)),
        "version": F.xxhash64("text"),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return the column names not in ``excluded``, ignoring case. The excluded names must be lowercase."""
    return [name for name in df.columns if name.lower() not in excluded]


def join_results(
    docs: DataFrame,
    results: DataFrame,
    join_key: Mapping[str, Column],
    how: str = "left",
    *,
    once: bool = False,
) -> DataFrame:
    """Join the columns of ``results``, which has one row per ``join_key``, to the documents.

    If ``once`` is set, the documents are deduplicated on the join key. They are packed into a struct
    for the join, so their column names cannot collide with the key columns.
    """
    packed_df = docs.select(F.struct("*").alias("row"), *alias_columns(join_key))
    if once:
        dedup_window = Window.partitionBy(*join_key).orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
        packed_df = (
            packed_df.withColumn("repeat", F.row_number().over(dedup_window))
            .filter("repeat = 1")
            .drop("repeat")
        )
    result_cols = columns_except(results, join_key)
    doc_cols = [
        F.col("row")[name].alias(name) for name in columns_except(docs, result_cols)
    ]
    return packed_df.join(results, list(join_key), how).select(*doc_cols, *result_cols)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that protects all original columns from being overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
