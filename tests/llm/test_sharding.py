"""Tests that shards match the buckets produced by extendible hashing."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxbeat.llm import sharding
from rxbeat.llm.sharding import HASH_BITS, assign_shards, plan_shards, write_shards
from tests.compare import get_query_plan, collect_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus

MAX_SHARD_BYTES = 2000
TEXTS = [
    *EDGE_CASE_TEXTS,
    "x" * 2001,
    "y" * 2000,
    *("é" * random.Random(n).randrange(100) for n in range(600)),
]


def assign_shards_recursively(
    entries: list[tuple[int, int, int]], shard_id: int = 1
) -> dict[int, int]:
    if len(entries) < 2 or sum(size for _, _, size in entries) <= MAX_SHARD_BYTES:
        return {doc_id: shard_id for doc_id, _, _ in entries}
    shift = HASH_BITS - shard_id.bit_length()
    buckets = [
        [entry for entry in entries if entry[1] >> shift & 1 == bit] for bit in (0, 1)
    ]
    return assign_shards_recursively(
        buckets[0], 2 * shard_id
    ) | assign_shards_recursively(buckets[1], 2 * shard_id + 1)


@pytest.mark.parametrize("most_rows", [0, 10**6])
def test_splits_only_oversized_buckets_with_or_without_broadcast(
    at_scale, monkeypatch, most_rows
):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_ROWS", most_rows)
    monkeypatch.setattr(sharding, "SPARE_BITS", 0)
    docs = create_corpus(at_scale, TEXTS)
    entries = docs.selectExpr(
        "doc_id", "xxhash64(0, doc_id) >>> 2", "coalesce(octet_length(text), 0)"
    ).collect()
    assigned = assign_shards(docs, plan_shards(docs, MAX_SHARD_BYTES))
    assert collect_by_key(assigned, "doc_id", "shard_id") == assign_shards_recursively(
        entries
    )
    assert ("Broadcast" in get_query_plan(assigned)) == bool(most_rows)


def test_writes_one_file_per_shard_matching_the_plan(spark, tmp_path):
    release = write_shards(create_corpus(spark, TEXTS), tmp_path, MAX_SHARD_BYTES)
    (table_dir,), written_texts = release.paths("documents"), {}
    for shard in release.read("shards").collect():
        (file,) = Path(table_dir, f"shard_id={shard.shard_id}").glob("*.parquet")
        rows = pq.read_table(file).to_pylist()
        size = sum(len((row["text"] or "").encode()) for row in rows)
        assert (len(rows), size, size > MAX_SHARD_BYTES) == (
            shard.shard_docs,
            shard.shard_bytes,
            shard.oversized,
        )
        assert size <= MAX_SHARD_BYTES or len(rows) == 1
        written_texts |= {row["doc_id"]: row["text"] for row in rows}
    assert written_texts == dict(enumerate(TEXTS))


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (create_corpus(spark, TEXTS[:count]) for count in (300, 400))
    old, new = (
        collect_by_key(
            assign_shards(before, plan_shards(df, MAX_SHARD_BYTES)),
            "doc_id",
            "shard_id",
        )
        for df in (before, after)
    )
    assert all(bin(new[doc_id]).startswith(bin(old[doc_id])) for doc_id in old)
    assert 0 < sum(old[doc_id] != new[doc_id] for doc_id in old) < len(old)


def test_null_ids_are_distributed_and_duplicate_ids_share_a_shard(spark):
    docs = create_corpus(
        spark,
        [f"{n:010}" for n in range(40)] + ["z" * 10] * 5,
        doc_id=[None] * 40 + [1] * 5,
    )
    shards = plan_shards(docs, 30).collect()
    assert [
        (shard.shard_docs, shard.shard_bytes) for shard in shards if shard.oversized
    ] == [(5, 50)]
    assert sum(shard.shard_docs for shard in shards) == 45
