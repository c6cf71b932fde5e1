"""Tests for near-duplicate clustering against brute force, b-bit MinHash accuracy, and their building blocks."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from rxbeat.llm import linking
from rxbeat.llm.components import connected_components
from rxbeat.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_classes
from rxbeat.llm.queries import near_duplicates
from tests.compare import assert_same_rows, collect_by_key
from tests.factory import create_df
from tests.faults import simulate_executor_loss
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_corpus,
    run_reference_query,
    documents,
    write_tables,
)


def find_component_roots(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_connected_components_handles_long_paths_and_large_stars(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[99], node) for node in nodes[100:]),
        (7, 7),
        (nodes[0], nodes[1]),
    ]
    result = connected_components(
        create_df(spark, {"node": "bigint", "root": "bigint"}, [*edges, (None, 3)])
    )
    assert collect_by_key(result, "node", "root") == find_component_roots(edges)


def test_tiled_linking_matches_all_pairs_components_for_any_pivot(
    session_with, monkeypatch
):
    def build_distance_matcher(rows):
        values = rows["value"].to_numpy()
        return lambda left, right: abs(values[left] - values[right]) <= 3

    monkeypatch.setattr(linking, "SMALL_BLOCK_ROWS", 10)
    session = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(2)
    group_specs = [
        (150, 20),
        (150, 400),
        (60, 10**6),
        *((size, 12) for size in range(1, 12)),
    ]
    values = [
        (group, rng.randrange(spread))
        for group, (size, spread) in enumerate(group_specs)
        for _ in range(size)
    ]
    rows = [(group, node, value, 8) for node, (group, value) in enumerate(values)]
    members = create_df(
        session, dict.fromkeys(["group", "node", "value", "bytes"], "bigint"), rows
    )
    pairs = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and abs(a[2] - b[2]) <= 3
    ]
    edges = linking.find_spanning_links(members, build_distance_matcher).collect()
    assert find_component_roots(edges) == find_component_roots(pairs)
    assert len(edges) < len(pairs) / 2


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize(("size", "common"), [(9, 8), (600, 400), (50, 0)])
def test_estimate_is_unbiased_with_standard_error_assumed_by_cutoff(bits, size, common):
    minhash = MinHash(bits=bits)
    similarity = common / (2 * size - common)
    hashes = np.random.default_rng(1).integers(
        2**64, size=(300, 2 * size - common), dtype=np.uint64
    )
    left, right = (
        minhash.signatures(minhash.minima(list(sets)))
        for sets in (hashes[:, :size], hashes[:, -size:])
    )
    assert left.shape == (300, 4 * bits)
    p_collision = 2.0**-bits
    p_match = p_collision + (1 - p_collision) * similarity
    estimates = minhash.estimate(left, right)
    assert estimates.mean() == pytest.approx(similarity, abs=0.012)
    assert estimates.std() == pytest.approx(
        np.sqrt(p_match * (1 - p_match) / 256) / (1 - p_collision), rel=0.2
    )


def test_clusters_match_brute_force_after_executor_loss(at_scale, tmp_path):
    generator = TextGenerator(4)
    base = generator.prose(10)
    unique_words = [f"w{n}" for n in range(103)]
    chain = [" ".join(unique_words[start : start + 60]) for start in range(0, 40, 5)]
    # Sharing 80 of 100 shingles meets the similarity threshold; sharing 79 does not.
    boundary_texts = [
        " ".join(f"{tag}{n}" for n in range(n))
        for tag in "xy"
        for n in (103, 83 - (tag == "y"))
    ]
    variants = [generator.edited(base, 1 + n % 6) for n in range(230)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *chain,
        *boundary_texts,
        base.upper(),
        "TWO  WORDS",
        "É a",
        "é a",
        *[base] * 30,
    ]
    docs = documents(
        texts, doc_id=random.Random(4).sample(range(-99, 9999), len(texts))
    )
    result = near_duplicates(at_scale, write_tables(tmp_path, docs))
    result.collect()
    simulate_executor_loss(at_scale)
    assert_same_rows(result, run_reference_query(docs, "near_duplicates"))


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    generator = TextGenerator()
    first, second, third = (generator.prose(20) for _ in range(3))
    texts = [first, first, generator.edited(first, 1), first, second, third, None, None]
    docs = create_corpus(spark, texts, doc_id=[3, 3, 5, None, None, 5, 8, 9])
    deduplicated = drop_near_duplicates(docs).select("doc_id", "text").collect()
    assert sorted(deduplicated, key=str) == [
        (3, first),
        (5, third),
        (8, None),
        (9, None),
        (None, second),
    ]
    cluster = near_duplicate_classes(docs).filter("component_id = 3")
    assert sorted(cluster.select("doc_id", "kept").collect(), key=str) == [
        (3, True)
    ] * 2 + [(5, False), (None, False)]
