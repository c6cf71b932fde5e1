"""Exact row numbers, ranks and running sums over data too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import coalesce_zero, sum_if
from rxbeat.operators.combine import explode_records, join_null_safe, with_scalars
from rxbeat.sources.scratch import pin

_SLICE = "_slice"
_ONE = "_one"

# Each slice has at most two runs that cross a boundary. Above this many slices, Spark chooses the join strategy.
MAX_SLICES_FOR_BROADCAST = 100_000


def unpartitioned_window() -> WindowSpec:
    """Return a window over the entire DataFrame, which runs in a single task.

    Use only for DataFrames of bounded size: a top-k result, or one row per month, region,
    brand or channel. Use ``rank_rows`` for doctors, hospitals, territories and campaigns.
    """
    return Window.partitionBy()


def rank_rows(
    df: DataFrame,
    by: str,
    *,
    descending: bool = False,
    ties: Sequence[str] = (),
    within: Sequence[str] = (),
    running: Sequence[str] = (),
    with_rank: bool = False,
) -> DataFrame:
    """Rank the rows of each ``within`` group on the column ``by``, nulls last, using ``ties`` as tiebreakers.

    Adds a 1-based ``position`` and ``group_size``; for each non-null column ``c`` in ``running``, the
    cumulative sum ``running_c`` and group total ``total_c``; and, if ``with_rank`` is set, a ``rank``
    shared by equal values of ``by``. The sort columns must uniquely identify each row in a group.

    Rows are range partitioned into slices on the full sort key, so a large group or a heavily tied
    value is spread over many tasks. Each slice is numbered independently. Only groups that cross a
    slice boundary then need an offset correction, and there are at most two of those per slice.
    """
    sort_order = F.desc_nulls_last(by) if descending else F.asc_nulls_last(by)
    # Range boundaries are sampled, so pin the slices to keep them stable before counting.
    sliced_df = pin(
        df.repartitionByRange(*within, sort_order, *ties).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    num_slices = max(sliced_df.rdd.getNumPartitions(), 1)
    sliced_df = sliced_df.withColumn(_ONE, F.lit(1))

    outputs = {_ONE: ("position", "group_size")} | {
        name: (f"running_{name}", f"total_{name}") for name in running
    }
    group_window = Window.partitionBy(_SLICE, *within)
    running_window = group_window.orderBy(sort_order, *ties).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {}
    for name, (running_col, total_col) in outputs.items():
        window_cols |= {
            running_col: F.sum(name).over(running_window),
            total_col: F.sum(name).over(full_window),
        }
    if with_rank:
        window_cols["rank"] = (
            F.rank().over(group_window.orderBy(sort_order)).cast("bigint")
        )
    result = sliced_df.repartitionById(num_slices, _SLICE).withColumns(window_cols)

    if num_slices > 1:
        bounds = {"_low": F.min(by), "_high": F.max(by)}
        group_offsets = _aggregate_cross_slice_runs(
            sliced_df, num_slices, within, list(outputs), "_group", **bounds
        )
        result = join_null_safe(result, group_offsets, [_SLICE, *within], "left")
        for name, (running_col, total_col) in outputs.items():
            result = result.withColumns(
                {
                    running_col: F.col(running_col)
                    + coalesce_zero(f"_group_before_{name}"),
                    total_col: F.coalesce(f"_group_total_{name}", total_col),
                }
            )
        if with_rank:
            # Ties can span slices only at a cross-slice group's first or last value within a slice.
            is_boundary_value = (
                F.col(by).isNull()
                | (F.col(by) == F.col("_low"))
                | (F.col(by) == F.col("_high"))
            )
            boundary_df = join_null_safe(
                sliced_df, group_offsets, [_SLICE, *within], "inner"
            ).filter(is_boundary_value)
            tie_offsets = _aggregate_cross_slice_runs(
                boundary_df, num_slices, [*within, by], [_ONE], "_tie"
            )
            result = join_null_safe(result, tie_offsets, [_SLICE, *within, by], "left")
            rank_offset = coalesce_zero(f"_group_before_{_ONE}") - coalesce_zero(
                f"_tie_before_{_ONE}"
            )
            result = result.withColumn("rank", F.col("rank") + rank_offset)
    return result.select(*df.columns, *window_cols)


def _aggregate_cross_slice_runs(
    df: DataFrame,
    num_slices: int,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    prefix: str,
    **slice_aggs: Column,
) -> DataFrame:
    """Return one row per slice for each run of equal ``keys`` that spans multiple slices.

    Each row holds the run's sums over preceding slices and over all slices, plus its ``slice_aggs`` for that slice.
    """
    agg_exprs = slice_aggs | {f"_sum_{name}": F.sum(name) for name in sum_cols}
    slice_stats = df.groupBy(_SLICE, *keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    run_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_stats = slice_stats.select(
        _SLICE,
        *keys,
        *slice_aggs,
        F.count("*").over(full_window).alias("_pieces"),
        *(
            F.sum(f"_sum_{name}")
            .over(preceding_window)
            .alias(f"{prefix}_before_{name}")
            for name in sum_cols
        ),
        *(
            F.sum(f"_sum_{name}").over(full_window).alias(f"{prefix}_total_{name}")
            for name in sum_cols
        ),
    )
    cross_slice_runs = slice_stats.filter("_pieces > 1").drop("_pieces")
    return (
        F.broadcast(cross_slice_runs)
        if num_slices <= MAX_SLICES_FOR_BROADCAST
        else cross_slice_runs
    )


def get_top_k(df: DataFrame, by: str, key: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows on the non-null column ``by`` without a full sort. Ties go to the lower ``key``.

    Adds statistics over the full input: ``position``, ``rank`` and ``group_size`` as in ``rank_rows``;
    ``rows_at_least`` and ``sum_at_least``, over rows with an equal or greater value; and ``sum_of_all``.
    """
    df = pin(df)
    value = F.col(by)
    desc_window = unpartitioned_window().orderBy(F.desc(by))
    top_df = df.orderBy(F.desc(by), key).limit(limit)
    # Every row above the cutoff is in the top k. Only ties at the cutoff need to be found in the remaining rows.
    meets_cutoff = value >= F.col("_cut")
    global_stats = with_scalars(df.select(by), top_df.agg(F.min(by).alias("_cut"))).agg(
        F.count("*").alias("group_size"),
        F.sum(by).alias("sum_of_all"),
        F.max("_cut").alias("_cut"),
        F.count_if(meets_cutoff).alias("_rows"),
        sum_if(meets_cutoff, by).alias("_sum"),
    )
    at_cutoff = value == F.col("_cut")
    return with_scalars(top_df, global_stats).select(
        *df.columns,
        F.row_number()
        .over(unpartitioned_window().orderBy(F.desc(by), key))
        .cast("bigint")
        .alias("position"),
        F.rank().over(desc_window).cast("bigint").alias("rank"),
        F.when(at_cutoff, F.col("_rows"))
        .otherwise(F.count("*").over(desc_window))
        .alias("rows_at_least"),
        F.when(at_cutoff, F.col("_sum"))
        .otherwise(F.sum(by).over(desc_window))
        .alias("sum_at_least"),
        "group_size",
        "sum_of_all",
    )


def count_smaller_values(
    df: DataFrame, values: Mapping[str, Column], key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """For each row and each named value, count the rows whose value is strictly smaller.

    Returns the unique ``key``, the ``keep`` columns, one count per name, and the ``population``.
    All values share a single sort.
    """
    # Store the ``keep`` columns on each row's first record to avoid a join back to the input.
    records = [
        {"_measure": i, "_value": value.cast("double")}
        | {name: F.col(name) if i == 0 else None for name in keep}
        for i, value in enumerate(values.values())
    ]
    ranked = rank_rows(
        explode_records(df, records, [key]),
        "_value",
        ties=[key],
        within=["_measure"],
        with_rank=True,
    )
    return ranked.groupBy(key).agg(
        *(F.max(name).alias(name) for name in keep),
        *(
            F.max(F.when(F.col("_measure") == i, F.col("rank") - 1)).alias(name)
            for i, name in enumerate(values)
        ),
        F.max("group_size").alias("population"),
    )
