"""Run vectorized Arrow code inside Spark tasks on row blocks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxbeat.llm.corpus import columns_except
from rxbeat.operators.combine import quote_columns

Columns = Mapping[str, Any]

# Word-level processing uses about twenty times the memory of the input text.
BLOCK_BYTES = 2 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since a worker holds a whole batch and its result in memory."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def split_into_blocks(values: pa.Array, block_size: int) -> list[slice]:
    """Slice an array of strings or lists into blocks of about ``block_size`` bytes or items, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // block_size
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(values)]
        )
    ]


def arrow_struct_column(
    spark: SparkSession,
    compute: Callable[..., Columns],
    ddl: str,
    *inputs: Column,
    block_size: int = BLOCK_BYTES,
) -> Column:
    """Return a struct column with schema ``ddl``, which ``compute`` derives row-wise from one Arrow array per input.

    Blocks are sized by the first input. Multiple such columns on one DataFrame share a Python worker.
    """
    _limit_batch_size(spark)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_in_blocks(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(column[block] for column in columns))
            for block in split_into_blocks(columns[0], block_size)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(result, schema=arrow_schema).to_struct_array()
                for result in results
            ]
        )

    return compute_in_blocks(*inputs)


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    ddl: str,
    *inputs: Column,
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the fields of ``arrow_struct_column`` as columns. Only the input columns leave the JVM."""
    struct_column = arrow_struct_column(
        df.sparkSession, compute, ddl, *inputs, block_size=block_size
    )
    # Wrap the UDF in a generator so that a downstream filter on the new columns cannot make Spark evaluate it twice.
    return df.select(
        *quote_columns(columns_except(df, StructType.fromDDL(ddl).names)),
        F.inline(F.array(struct_column)),
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column names to arrays or lists."""
    _limit_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns, schema=arrow_schema)
            for columns in transform(batches)
        )

    return df.mapInArrow(process_partition, schema)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks sized by their ``text`` column."""
    return (
        batch[block]
        for batch in batches
        for block in split_into_blocks(batch["text"], BLOCK_BYTES)
    )


def map_texts(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Map each block of texts to zero or more output rows."""
    return map_batches(df, lambda batches: map(compute, iter_text_blocks(batches)), ddl)
