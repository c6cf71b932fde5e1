"""Partition documents into size-bounded shards using extendible hashing.

A bucket holds the documents whose hashes share a prefix. All documents start in the empty-prefix bucket, and
a bucket splits on its next bit only if it exceeds the size limit. Adding documents therefore never moves data
between shards that remain within the limit, and an id's shard can be looked up from the directory alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxbeat.llm.corpus import join_results, text_or_empty
from rxbeat.operators.combine import MAX_BROADCAST_ROWS, union_by_name
from rxbeat.sources.folders import Location
from rxbeat.sources.scratch import stage
from rxbeat.sources.store import Draft, Release

SHARD_BYTES = 32 * 2**20
# Leaves room in a bigint for the leading 1 bit of a shard id.
HASH_BITS = 62
# The first pass over the sizes goes this many bits deeper than evenly filled buckets would need.
SPARE_BITS = 3
# Each subsequent pass covers only the buckets that are still too large and goes this many bits deeper.
EXTRA_PREFIX_BITS = 12


def _document_hash(seed: int) -> Column:
    hash_col = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    return F.shiftrightunsigned(hash_col, 64 - HASH_BITS)


def _text_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint")


def _hash_prefix(hash_col: Column, depth: Column | int) -> Column:
    return F.call_function("shiftright", hash_col, HASH_BITS - F.lit(depth))


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)


def _build_buckets_in_depth_range(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets in the depth range whose parent, if any, must split. ``split`` flags those that must too."""
    agg_funcs = {"shard_docs": F.sum, "shard_bytes": F.sum, "low": F.min, "high": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    leaf_buckets = entries.groupBy(_hash_prefix(F.col("low"), max_depth)).agg(
        *agg_exprs
    )
    tree = leaf_buckets.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    tree = tree.groupBy(
        "depth", _hash_prefix(F.col("low"), F.col("depth")).alias("prefix")
    ).agg(*agg_exprs)

    def must_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    split_columns = ("shard_bytes", "low", "high")
    flags = {
        "reached": (F.col("depth") == 0)
        | must_split(
            *(agg_funcs[name](name).over(sibling_window) for name in split_columns)
        ),
        "split": must_split(*map(F.col, split_columns)),
    }
    return tree.withColumns(flags).filter("reached")


def plan_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Return one row per non-empty bucket with its ``depth``, ``prefix``, ``shard_docs`` and ``shard_bytes``.

    ``shard_id`` is the prefix with a leading 1 bit, so shard n splits into 2n and 2n + 1. Sizes are the
    UTF-8 byte length of ``text``, or 0 for null. Every row counts. Rows are hashed by ``doc_id``, or by text
    if the id is null. If the rows for a single id exceed the limit, they get a dedicated shard marked
    ``oversized``.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    doc_sizes = stage(
        docs.select(
            _document_hash(seed).alias("low"), _text_bytes().alias("shard_bytes")
        )
    )
    entries = doc_sizes.withColumns({"high": F.col("low"), "shard_docs": F.lit(1)})
    total_bytes = entries.agg(F.sum("shard_bytes")).first()[0] or 0
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length() + SPARE_BITS
    final_buckets = []
    while True:
        buckets = stage(
            _build_buckets_in_depth_range(entries, min_depth, max_depth, max_bytes)
        )
        final_buckets.append(buckets.filter("NOT split"))
        overflow_prefixes = buckets.filter(
            F.col("split") & (F.col("depth") == max_depth)
        ).select("prefix")
        if overflow_prefixes.isEmpty():
            break
        entries = stage(
            entries.join(
                overflow_prefixes,
                _hash_prefix(F.col("low"), max_depth) == F.col("prefix"),
                "left_semi",
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + EXTRA_PREFIX_BITS, HASH_BITS)
    return union_by_name(final_buckets).select(
        (_power_of_two(F.col("depth")) + F.col("prefix")).alias("shard_id"),
        "depth",
        "prefix",
        "shard_docs",
        "shard_bytes",
        (F.col("shard_bytes") > max_bytes).alias("oversized"),
    )


def _build_shard_lookup(shards: DataFrame, bits: int) -> DataFrame:
    """Build a directory that maps each hash prefix of ``bits`` bits to its candidate shards.

    A shallower shard spans several slots. Deeper shards share a slot, so a single huge document that needs
    a long prefix to isolate does not double the directory size with every extra bit.
    """
    width = _power_of_two(HASH_BITS - F.col("depth"))
    min_hash = F.col("prefix") * width
    slots = shards.withColumn(
        "slot",
        F.explode(
            F.sequence(
                _hash_prefix(min_hash, bits), _hash_prefix(min_hash + width - 1, bits)
            )
        ),
    )
    return slots.groupBy("slot").agg(
        F.collect_list(F.struct("depth", "prefix", "shard_id")).alias("shard_id")
    )


def assign_shards(docs: DataFrame, shards: DataFrame, seed: int = 0) -> DataFrame:
    """Add each row's ``shard_id`` from a ``plan_shards`` plan, and its size as ``n_bytes``.

    ``shard_id`` is null if the document hashes to a bucket that was empty when the plan was built.
    """
    num_shards = shards.count()
    bits = num_shards.bit_length()
    directory = _build_shard_lookup(shards, bits)
    if 2**bits + num_shards <= MAX_BROADCAST_ROWS:
        directory = F.broadcast(directory)
    joined = join_results(
        docs, directory, {"slot": _hash_prefix(_document_hash(seed), bits)}
    )
    matches = F.filter(
        "shard_id",
        lambda shard: _hash_prefix(_document_hash(seed), shard["depth"])
        == shard["prefix"],
    )
    return joined.withColumns(
        {"shard_id": F.get(matches, 0)["shard_id"], "n_bytes": _text_bytes()}
    )


def write_shards(
    docs: DataFrame,
    target: Location | None,
    max_bytes: int = SHARD_BYTES,
    seed: int = 0,
) -> Release:
    """Publish the ``documents`` table with one Parquet file per shard, and the shard plan as ``shards``.

    An empty corpus produces two empty tables.
    """
    shards = plan_shards(docs, max_bytes, seed)
    # Shard ids at the same depth are consecutive, so the modulo gives nearly every shard its own partition.
    num_partitions = max(shards.count(), 1)
    sharded_docs = assign_shards(docs, shards, seed).repartitionById(
        num_partitions, (F.col("shard_id") % num_partitions).cast("int")
    )
    draft = Draft(docs.sparkSession, target)
    draft.replace("documents", sharded_docs, partition_by=["shard_id"])
    draft.replace("shards", shards)
    draft.commit(max_bytes=max_bytes, seed=seed)
    return draft
