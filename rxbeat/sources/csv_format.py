"""The CSV dialect for extracts: UTF-8, a header row, quotes escaped by doubling, and no whitespace trimming.

Null is an empty field and an empty string is ``""``, so no string, not even ``NA``, is read as null.
Strings may contain line breaks, so files with string columns are not splittable, and such tables must be delivered
as multiple files if large. All other files, including prescriptions, calls and spend, are splittable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rxbeat.operators.combine import quote_columns

# Limits task size when reading a non-splittable file.
ROWS_PER_FILE = 2_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format_timestamp(time: Column) -> Column:
    """Format a timestamp as ISO 8601 with its UTC offset, including microseconds only if non-zero."""
    without_micros, with_micros = (
        F.date_format(time, f"yyyy-MM-dd'T'HH:mm:ss{fraction}XXXXX")
        for fraction in ("", ".SSSSSS")
    )
    return F.when(F.unix_micros(time) % 10**6 == 0, without_micros).otherwise(
        with_micros
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that round-trip losslessly through ``read_csv``."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    formatted_df = df.withColumns(
        dict(
            zip(
                timestamp_columns,
                map(_format_timestamp, quote_columns(timestamp_columns)),
                strict=True,
            )
        )
    )
    formatted_df.write.options(
        **_DIALECT, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def get_read_options(schema: StructType | str) -> dict[str, str | bool]:
    """Return reader options that fail the job if a header or value does not match the schema."""
    # Spark reads both empty fields and strings equal to nullValue as null. With a sentinel that appears
    # in no file, only empty fields become null, which keeps quoted empty strings distinct from null.
    null_sentinel = uuid.uuid4().hex
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_strings = any(isinstance(field.dataType, StringType) for field in fields)
    return {
        **_DIALECT,
        "multiLine": has_strings,
        "nullValue": null_sentinel,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV with an explicit schema, failing on malformed records."""
    return spark.read.schema(schema).options(**get_read_options(schema)).csv(paths)
