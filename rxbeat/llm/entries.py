"""Look up and sum values keyed by 64-bit hashes, when there are too many lookups to shuffle one row for each.

The most frequent entries are broadcast, with a Bloom filter of the others. Only the keys that pass the filter
are shuffled, as one row of arrays per block and shard. Each shard returns one partial sum per owner, the
record that the keys belong to.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxbeat.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from rxbeat.llm.blocks import Columns, map_batches
from rxbeat.operators.combine import union_by_name

# Each key sets three bits in one 64-bit word of the Bloom filter. These bit offsets into the key select them.
BLOOM_BIT_SHIFTS = (0, 6, 12)
BLOOM_WORD_SHIFT = 18
BLOOM_KEYS_PER_WORD = 6
# 32 MB. A fuller filter has more false positives, which add shuffle volume but do not affect the results.
MAX_BLOOM_WORDS = 2**22
# Number of entries that one task searches, using about 100 MB.
ENTRIES_PER_SHARD = 3_000_000
MIN_SHARDS = 6


class HashIndex(NamedTuple):
    """Sorted hashes with their values. Hashes are uniformly distributed, so they are bucketed by their leading bits."""

    hashes: np.ndarray
    values: np.ndarray
    starts: np.ndarray  # Start offset of each bucket.
    shift: int
    steps: int  # Binary search steps needed to find a hash within a bucket.

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashIndex:
        order = np.argsort(keys.view(np.uint64))
        hashes = keys.view(np.uint64)[order]
        prefix_bits = max(len(keys).bit_length() - 3, 1)
        bucket_sizes = np.bincount(
            (hashes >> 64 - prefix_bits).view(np.int64), minlength=2**prefix_bits
        )
        return cls(
            hashes,
            values[order],
            lengths_to_offsets(bucket_sizes).astype(np.int32),
            64 - prefix_bits,
            int(bucket_sizes.max()).bit_length(),
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each key was found, and its value (0 if missing)."""
        if not len(self.hashes):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.float32)
        query_hashes = keys.view(np.uint64)
        positions = self.starts.take(
            (query_hashes >> self.shift).view(np.int64)
        ).astype(np.intp)
        for step in (2**power for power in reversed(range(self.steps))):
            positions += step * (
                self.hashes[step - 1 :].take(positions, mode="clip") < query_hashes
            )
        found = self.hashes.take(positions, mode="clip") == query_hashes
        return found, np.where(found, self.values.take(positions, mode="clip"), 0)


class LookupTable(NamedTuple):
    """Entries broadcast in ``shared`` for ``search``, with any others as ``key``/``value`` rows in ``overflow``."""

    shared: Broadcast
    overflow: DataFrame | None
    overflow_size: int

    @property
    def hashes(self) -> np.ndarray:
        return HashIndex(*self.shared.value[0]).hashes


class PartialSums(NamedTuple):
    """The ``known`` partial sums of the ``owners``, plus unresolved ``keys`` with their owner indices in ``rows``."""

    owners: Columns
    known: np.ndarray
    rows: np.ndarray
    keys: np.ndarray


def split_most_frequent(
    df: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into at most ``limit`` rows with the highest ``count``, and the rest without that column (None if empty)."""
    count_bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(df.groupBy(count_bucket).count().collect(), reverse=True)
    cutoff_index = bisect_right(list(accumulate(size for _, size in histogram)), limit)
    if cutoff_index == len(histogram):
        return df, None
    is_frequent = count_bucket > histogram[cutoff_index][0]
    return df.where(is_frequent), df.where(~is_frequent).drop("count")


def _build_bloom_filter(entries: DataFrame, num_entries: int) -> np.ndarray:
    bloom_filter = np.zeros(
        min(num_entries // BLOOM_KEYS_PER_WORD + 1, MAX_BLOOM_WORDS), np.int64
    )
    word_index = F.pmod(
        F.shiftright("key", BLOOM_WORD_SHIFT), F.lit(len(bloom_filter))
    ).cast("int")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in BLOOM_BIT_SHIFTS
        )
    )
    for batch in (
        entries.groupBy(word_index).agg(F.bit_or(bitmask)).toArrow().to_batches()
    ):
        bloom_filter[batch[0].to_numpy()] = batch[1].to_numpy()
    return bloom_filter


def broadcast_entries(df: DataFrame, limit: int) -> LookupTable:
    """Broadcast the ``key`` and ``value`` of at most ``limit`` rows with the highest ``count`` in a materialised ``df``."""
    frequent_df, overflow_df = split_most_frequent(
        df.select("key", "value", "count"), limit
    )
    index = HashIndex.of(
        *(column.to_numpy() for column in frequent_df.drop("count").toArrow().columns)
    )
    overflow_size = 0 if overflow_df is None else overflow_df.count()
    bloom_filter = (
        _build_bloom_filter(overflow_df, overflow_size) if overflow_size else None
    )
    return LookupTable(
        df.sparkSession.sparkContext.broadcast((tuple(index), bloom_filter)),
        overflow_df,
        overflow_size,
    )


def search(
    lookup_broadcast: Broadcast, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return whether each key is in the broadcast index, its value (0 if not), and whether it may be in the overflow."""
    index, bloom_filter = lookup_broadcast.value
    found, values = HashIndex(*index).find(keys)
    maybe_in_overflow = np.zeros(len(keys), bool)
    if bloom_filter is not None:
        missing_keys = keys[~found]
        bitmasks = np.bitwise_or.reduce(
            [1 << (missing_keys >> shift & 63) for shift in BLOOM_BIT_SHIFTS]
        )
        maybe_in_overflow[~found] = (
            bloom_filter[(missing_keys >> BLOOM_WORD_SHIFT) % len(bloom_filter)]
            & bitmasks
            == bitmasks
        )
    return found, values, maybe_in_overflow


def _build_lookup_requests(
    sums: PartialSums, owner_schema: pa.Schema, shards: int
) -> Columns:
    """Build one request row per shard with its ``owners`` and their ``keys``. Each known sum goes to exactly one shard."""
    num_owners = len(sums.known)
    key_shards = sums.keys % shards
    primary_shards = np.arange(num_owners) % shards
    primary_shards[sums.rows] = key_shards
    lookup_pairs = key_shards * num_owners + sums.rows
    primary_pairs = primary_shards * num_owners + np.arange(num_owners)
    shard_owner_pairs, sizes = np.unique(
        np.concatenate([lookup_pairs, primary_pairs]), return_counts=True
    )
    owner_indices = shard_owner_pairs % num_owners
    is_primary = primary_pairs[owner_indices] == shard_owner_pairs
    starts = np.flatnonzero(run_start_mask(shard_owner_pairs // num_owners))
    sizes = sizes - is_primary
    owners_per_shard = np.diff(starts, append=len(shard_owner_pairs))
    return {
        "shard": shard_owner_pairs[starts] // num_owners,
        "keys": to_list_array(
            sums.keys[np.argsort(lookup_pairs)], np.add.reduceat(sizes, starts)
        ),
        "values": to_list_array(
            np.where(is_primary, sums.known[owner_indices], 0), owners_per_shard
        ),
        "owners": to_list_array(
            pa.record_batch(sums.owners, schema=owner_schema)
            .to_struct_array()
            .take(owner_indices),
            owners_per_shard,
        ),
        "sizes": to_list_array(sizes.astype(np.int32), owners_per_shard),
    }


def _partition_entries(entries: pa.RecordBatch, shards: int) -> Columns:
    keys = entries["key"].to_numpy()
    values = entries["value"].to_numpy().astype(float)
    order = np.argsort(keys % shards)
    shard_ids, lengths = np.unique(keys % shards, return_counts=True)
    return {
        "shard": shard_ids,
        "keys": to_list_array(keys[order], lengths),
        "values": to_list_array(values[order], lengths),
    }


def _resolve_lookup_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Index each shard's entries and resolve its lookup requests. Input must be sorted by shard, entries first."""

    def flatten_column(batch: pa.RecordBatch, name: str) -> np.ndarray:
        return batch[name].flatten().to_numpy()

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(
                run_start_mask(
                    batch["shard"].to_numpy(), np.asarray(batch["sizes"].is_valid())
                )
            )
            yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))

    for _, shard_batches in groupby(
        split_batches(), lambda batch: batch["shard"][0].as_py()
    ):
        index = HashIndex.of(np.empty(0, np.int64), np.empty(0))
        for is_request, group in groupby(
            shard_batches, lambda batch: batch["sizes"][0].is_valid
        ):
            if not is_request:
                entry_chunks = (
                    (
                        flatten_column(batch, "keys").copy(),
                        flatten_column(batch, "values").astype(np.float32),
                    )
                    for batch in group
                )
                index = HashIndex.of(
                    *map(np.concatenate, zip(*entry_chunks, strict=True))
                )
                continue
            for batch in group:
                owners = pa.RecordBatch.from_struct_array(batch["owners"].flatten())
                known_sums = flatten_column(batch, "values")
                _, values = index.find(flatten_column(batch, "keys"))
                overflow_sums = np.bincount(
                    np.repeat(
                        np.arange(len(known_sums)), flatten_column(batch, "sizes")
                    ),
                    values,
                    len(known_sums),
                )
                yield dict(zip(owners.schema.names, owners.columns, strict=True)) | {
                    "value": known_sums + overflow_sums
                }


def sum_entries(
    df: DataFrame,
    compute_partial_sums: Callable[[Iterator[pa.RecordBatch]], Iterable[PartialSums]],
    owner_ddl: str,
    tables: Sequence[LookupTable],
) -> DataFrame:
    """Finalise the sums from ``compute_partial_sums``, returning each owner's ``owner_ddl`` columns and total ``value``.

    If any of the ``tables`` has overflow entries, duplicate owners are aggregated into one row.
    """
    overflow_size = sum(table.overflow_size for table in tables)
    output_schema = f"{owner_ddl}, value double"
    if not overflow_size:
        return map_batches(
            df,
            lambda batches: (
                sums.owners | {"value": sums.known}
                for sums in compute_partial_sums(batches)
            ),
            output_schema,
        )
    shards = max(overflow_size // ENTRIES_PER_SHARD + 1, MIN_SHARDS)
    owner_schema = to_arrow_schema(StructType.fromDDL(owner_ddl))
    shard_schema = "shard int, keys array<bigint>, values array<double>"

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _build_lookup_requests(sums, owner_schema, shards)
            for sums in compute_partial_sums(batches)
            if len(sums.known)
        )

    overflow_df = union_by_name(
        table.overflow for table in tables if table.overflow_size
    )
    entries_and_requests = [
        map_batches(
            overflow_df,
            lambda batches: (_partition_entries(batch, shards) for batch in batches),
            shard_schema,
        ),
        map_batches(
            df,
            build_requests,
            f"{shard_schema}, owners array<struct<{owner_ddl}>>, sizes array<int>",
        ),
    ]
    # Spark hash-partitions the shard ids, so use extra partitions to make it less likely that shards share a task.
    partitioned_df = (
        union_by_name(entries_and_requests)
        .repartition(4 * shards, "shard")
        .sortWithinPartitions("shard", F.col("sizes").isNotNull())
    )
    return (
        map_batches(partitioned_df, _resolve_lookup_requests, output_schema)
        .groupBy(*owner_schema.names)
        .agg(F.sum("value").alias("value"))
    )
