"""Read a normalised CSV dump of the schema as the twelve tables.

In such a dump zones, regional managers and therapeutic areas are tables of their own, a few
columns have shorter names, and fact rows carry neither an id nor a time of arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.operators.combine import create_literal_df
from rxbeat.sources.csv_format import read_csv
from rxbeat.sources.extracts import with_source_file
from rxbeat.sources.folders import Folder
from rxbeat.sources.schema import (
    AREA,
    CODE_LISTS,
    COMPETITOR_PRODUCT,
    MANAGER,
    ZONE,
    Table,
)

# Star schema columns mapped to the code list that supplies them, or to their column name in the dump.
DENORMALISED_CODE_LISTS = {"zone_name": ZONE, "rm_name": MANAGER, "ta_name": AREA}
DUMP_COLUMN_NAMES = {
    "cal_year": "year",
    "cal_quarter": "quarter",
    "state_name": "state",
}


def is_normalised(folder: Folder) -> bool:
    return folder.exists(f"{ZONE.name}.csv")


def _dump_columns(table: Table) -> dict[str, str]:
    if table in CODE_LISTS:
        return dict(table.columns)
    columns = {}
    for name, dtype in table.columns.items():
        if name in DENORMALISED_CODE_LISTS:
            columns.setdefault(DENORMALISED_CODE_LISTS[name].key, "bigint")
        elif not (table.is_fact and name in (table.key, "received_at")):
            columns[DUMP_COLUMN_NAMES.get(name, name)] = dtype
    return columns


def read_dumped(spark: SparkSession, folder: Folder, table: Table) -> DataFrame:
    """Read a code list or table from the dump without resolving its codes. The competitor product file is optional."""
    columns = _dump_columns(table)
    file_name = f"{table.name}.csv"
    # Some tools write an id column that contains nulls as decimals, such as 1403.0.
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in columns.items()
        if name in table.optional
    }
    ddl = ", ".join(
        f"{name} {'decimal(20,1)' if name in casts else dtype}"
        for name, dtype in columns.items()
    )
    if table is COMPETITOR_PRODUCT and not folder.exists(file_name):
        return create_literal_df(spark, [], ddl)
    df = read_csv(spark, folder.path(file_name), ddl)
    return df.withColumns(casts) if casts else df


def fold_lists(
    dumped: Callable[[Table], DataFrame], table: Table, keep_file: bool = False
) -> DataFrame:
    """Denormalise a table read by ``dumped`` into its declared schema, optionally adding the source ``file`` column.

    A code missing from its code list gets a placeholder name like ``ta_id 99``, so its rows still count;
    the quality checks detect it in the dump files. Fact rows get surrogate keys in file order, and their
    file's modification time as ``received_at``.
    """
    df = with_source_file(dumped(table)) if keep_file else dumped(table)
    if table.is_fact:
        received_at = F.col("_metadata.file_modification_time")
        df = df.withColumns(
            {table.key: F.monotonically_increasing_id(), "received_at": received_at}
        )
    for name, code_list in DENORMALISED_CODE_LISTS.items():
        if name in table.columns:
            lookup_df = (
                dumped(code_list).groupBy(code_list.key).agg(F.min(name).alias(name))
            )
            placeholder = F.concat(F.lit(f"{code_list.key} "), code_list.key)
            df = df.join(lookup_df, code_list.key, "left").withColumn(
                name, F.coalesce(name, placeholder)
            )
    casts = [
        f"CAST({DUMP_COLUMN_NAMES.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in table.columns.items()
    ]
    return df.selectExpr(*casts, *["file"] * keep_file)
