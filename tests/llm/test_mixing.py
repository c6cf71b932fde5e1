"""Tests for source mixing: water-filling targets, highest-quotient quotas, and blocks that satisfy both."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from rxbeat.llm.mixing import Mix, MixConfig
from rxbeat.llm.queries import source_mix
from tests.compare import get_query_plan, collect_by_key
from tests.factory import create_df
from tests.llm.corpora import create_corpus, documents, write_tables

RECIPE = MixConfig(volume=1.2, max_repeats=2, block_words=16, shard_blocks=50)
WEIGHTS = {"big": 7, "tiny": 5, "mid": 3.1, None: 1.3, "rare": 0.02, "banned": 0}
SOURCES = (
    ["big"] * 200
    + ["tiny"] * 3
    + ["mid"] * 80
    + [None] * 50
    + ["rare"] * 30
    + ["banned", "unlisted"] * 5
)
TEXTS = [
    "word " * random.Random(n).choice([0, 1, 7, 30, 90]) for n in range(len(SOURCES))
]


def create_mix(spark, docs, config=RECIPE, weights=WEIGHTS):
    return Mix(
        docs,
        create_df(
            spark, {"source": "string", "weight": "double"}, list(weights.items())
        ),
        config,
    )


@pytest.fixture(scope="module")
def mix(at_scale):
    return create_mix(at_scale, create_corpus(at_scale, TEXTS, source=SOURCES))


@pytest.fixture(scope="module")
def plan(mix):
    return sorted(mix.plan().collect())


@pytest.fixture(scope="module")
def quotas(mix):
    return {(row.shard, row.source): row.blocks for row in mix.quotas().collect()}


def test_small_source_shortfall_is_redistributed_by_weight(plan):
    sizes, targets = (
        {row.source: row[name] for row in plan} for name in ("source_size", "target")
    )
    remaining_words = 1.2 * sum(len(text.split()) for text in TEXTS) - 2 * sizes["tiny"]
    expected = {
        source: remaining_words * WEIGHTS.get(source, 0) / (sum(WEIGHTS.values()) - 5)
        for source in sizes
    }
    assert targets == pytest.approx(expected | {"tiny": 2 * sizes["tiny"]})


def test_quotas_match_highest_quotient_apportionment(plan, quotas):
    targets = {row.source: row.target for row in plan}
    allocated = Counter()
    expected = Counter()
    for block in range(round(sum(targets.values()) / RECIPE.block_words)):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        expected[block // RECIPE.shard_blocks, next_source] += 1
    assert quotas == expected


def test_pieces_fill_quotas_and_exhaust_each_source_before_repeating(plan, quotas):
    filled = Counter()
    usage_counts = {row.source: set() for row in plan}
    for row in plan:
        assert row.taken == sum(piece.words for piece in row.pieces) <= 2 * row.size
        position_counts = Counter(
            piece.first_word + n for piece in row.pieces for n in range(piece.words)
        )
        assert position_counts.keys() <= set(range(row.size))
        usage_counts[row.source] |= {position_counts[pos] for pos in range(row.size)}
        filled.update(
            Counter(
                (piece.shard, row.source)
                for piece in row.pieces
                for _ in range(piece.words)
            )
        )
    assert all(
        max(counts) - min(counts) <= 1 for counts in usage_counts.values() if counts
    )
    shortfalls = {
        key: blocks * 16 - filled[key]
        for key, blocks in quotas.items()
        if blocks * 16 != filled[key]
    }
    assert filled.keys() <= quotas.keys()
    assert all(
        source == "tiny" and 0 < missing < 16
        for (_, source), missing in shortfalls.items()
    )


def test_plan_depends_on_seed_but_not_partitioning(spark, plan):
    docs = create_corpus(spark, TEXTS, source=SOURCES).repartition(3)
    assert sorted(create_mix(spark, docs).plan().collect()) == plan
    reseeded_plan = sorted(
        create_mix(spark, docs, replace(RECIPE, seed=1)).plan().collect()
    )
    assert [row.taken for row in reseeded_plan] != [row.taken for row in plan]
    assert sum(row.taken for row in reseeded_plan) == sum(row.taken for row in plan)


def test_mix_returns_whole_documents_without_python_udfs(mix, plan):
    mixed = mix.documents()
    expected = {
        (row.doc_id, TEXTS[row.doc_id]): int(row.taken / row.size + 0.5)
        for row in plan
        if row.size
    }
    assert Counter((row.doc_id, row.text) for row in mixed.collect()) == +Counter(
        expected
    )
    assert not re.findall(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", get_query_plan(mixed)
    )


def test_duplicate_rows_are_counted_separately(spark):
    docs = create_corpus(spark, ["a b c d"] * 3 + [None], doc_id=[1, 1, None, 2])
    mix = create_mix(
        spark, docs, MixConfig(volume=2, max_repeats=2, block_words=2), {"web": 1}
    )
    assert sorted(row.taken for row in mix.plan().collect()) == [0, 8, 8, 8]
    assert Counter(row.doc_id for row in mix.documents().collect()) == {1: 4, None: 2}


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    docs = documents(["word " * 6400] * 5, source=["b", None, "Z", "é", "a"])
    actual = collect_by_key(
        source_mix(spark, write_tables(tmp_path, docs)), "source", "target", "taken"
    )
    # Z and é have weight 3 and are capped at 12,800 words; the other 22,400 split 1:2:1. Null gets the tied block.
    assert actual == {
        "Z": (12_800,) * 2,
        "a": (5600, 5568),
        "b": (11_200,) * 2,
        "é": (12_800,) * 2,
        None: (5600, 5632),
    }
