"""Count keys such as n-grams over a corpus, where one shuffle row per key would exceed the size of the text.

Each task pre-aggregates its keys and sends each shard a compressed run of sorted keys with their counts.
Spark shuffles the runs, which are then merged per shard. Even a hot key takes only one entry per run.

A key is a 64-bit integer or a composite of several. Arrays of composite keys have one row per key part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from rxbeat.llm.arrays import run_start_mask, run_start_indices, mix64
from rxbeat.llm.blocks import Columns, map_batches, iter_text_blocks

# Sorted distinct keys and their counts.
Counts = tuple[np.ndarray, np.ndarray]

RUN_SCHEMA = "shard int, run binary"
# Number of keys (or key parts) that a task aggregates at a time, using about 100 MB.
KEYS_AT_ONCE = 3_000_000


def _max_bit_length(numbers: np.ndarray) -> int:
    return int(numbers.max(initial=0)).bit_length()


def _dense_ranks(numbers: np.ndarray) -> np.ndarray:
    return np.unique(numbers, return_inverse=True)[1].astype(np.uint64)


def _to_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Pack each key into one order-preserving integer, using dense ranks for parts that would overflow 64 bits."""
    packed, *remaining_parts = np.atleast_2d(keys)
    for part in remaining_parts:
        if _max_bit_length(packed) + _max_bit_length(part) > 64:
            packed = _dense_ranks(packed)
        if _max_bit_length(packed) + _max_bit_length(part) > 64:
            part = _dense_ranks(part)
        packed = packed << _max_bit_length(part) | part
    return packed


def hash_keys(keys: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    for part in np.atleast_2d(keys):
        seed = mix64(part ^ seed)
    return seed


def count_keys(keys: np.ndarray) -> Counts:
    keys = (
        np.sort(keys)
        if keys.ndim == 1
        else keys.take(np.argsort(_to_sort_keys(keys)), -1)
    )
    starts = np.flatnonzero(run_start_mask(*np.atleast_2d(keys)))
    return keys.take(starts, -1), np.diff(starts, append=keys.shape[-1])


def _merge_counts(partial_counts: list[Counts]) -> Counts:
    keys, counts = (
        np.concatenate(arrays, -1) for arrays in zip(*partial_counts, strict=True)
    )
    sort_keys = _to_sort_keys(keys)
    order = np.argsort(sort_keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(sort_keys[order]))
    return keys.take(order[starts], -1), np.add.reduceat(counts[order], starts)


def _encode_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress the delta-encoded keys and then the counts, split into byte planes to produce long runs of zeros.

    A key part's deltas restart from zero when an earlier part changes. The header stores each column's plane count.
    """
    columns = []
    prefix_changed = np.zeros(len(counts), bool)
    for part in np.atleast_2d(keys):
        deltas = np.diff(part, prepend=np.uint64(0))
        columns.append(np.where(prefix_changed, part, deltas))
        prefix_changed |= deltas != 0
    columns.append(counts)
    planes = [
        column.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T[: (_max_bit_length(column) + 7) // 8]
        for column in columns
    ]
    return bytes([len(planes), *map(len, planes)]) + zstandard.compress(
        b"".join(column_planes.tobytes() for column_planes in planes), 1
    )


def _decode_run(run: bytes) -> Counts:
    widths = list(run[1 : 1 + run[0]])
    planes = np.frombuffer(zstandard.decompress(run[1 + run[0] :]), np.uint8).reshape(
        sum(widths), -1
    )
    columns = np.zeros((len(widths), planes.shape[1]), "<u8")
    for column, column_planes in zip(
        columns, np.split(planes, np.cumsum(widths[:-1])), strict=True
    ):
        column.view(np.uint8).reshape(-1, 8)[:, : len(column_planes)] = column_planes.T
    keys = np.cumsum(columns[:-1], axis=1)
    for part in range(1, len(keys)):
        keys[part] -= (keys[part] - columns[part])[
            run_start_indices(run_start_mask(*keys[:part]))
        ]
    return keys if len(keys) > 1 else keys[0], columns[-1].astype(np.int64)


def partition_counts(key_counts: Counts, shards: int, grouped: bool = False) -> Columns:
    """Hash-partition counts into shards. If ``grouped``, keys that differ only in their last part share a shard."""
    keys, counts = key_counts
    shard_ids = (hash_keys(keys[:-1] if grouped else keys) % shards).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    partitions = (order[start:stop] for start, stop in pairwise([*starts, len(order)]))
    return {
        "shard": shard_ids[order[starts]],
        "run": [
            _encode_run(keys.take(indices, -1), counts[indices])
            for indices in partitions
        ],
    }


def build_count_runs(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    shards: int,
    grouped: bool = False,
) -> DataFrame:
    """Count the keys that ``extract_keys`` returns for each block of texts, and emit compressed runs per shard."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[np.ndarray] = []

        def flush() -> Columns:
            keys = np.concatenate(buffer, -1)
            buffer.clear()
            return partition_counts(count_keys(keys), shards, grouped)

        for block in iter_text_blocks(batches):
            buffer.append(extract_keys(block))
            if sum(keys.size for keys in buffer) >= KEYS_AT_ONCE:
                yield flush()
        if buffer:
            yield flush()

    return map_batches(rows, count_partition, RUN_SCHEMA)


def _total(runs: Iterable[bytes]) -> Counts:
    partial_counts, num_buffered = [], 0
    for run in runs:
        partial_counts.append(_decode_run(run))
        num_buffered += partial_counts[-1][0].size
        if num_buffered >= max(KEYS_AT_ONCE, partial_counts[0][0].size):
            partial_counts = [_merge_counts(partial_counts)]
            num_buffered = 0
    return _merge_counts(partial_counts)


def reduce_shards(
    runs: DataFrame, finish: Callable[[Counts], Columns], schema: str
) -> DataFrame:
    """Merge the runs of each shard, and convert the total counts to output rows with ``finish``."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard_rows in groupby(rows, itemgetter("shard")):
            yield finish(_total(row["run"] for row in shard_rows))

    return map_batches(
        runs.repartition("shard").sortWithinPartitions("shard"),
        reduce_partition,
        schema,
    )
