"""Test that sums are exact whether or not entries are broadcast, and that missing keys are rarely shuffled."""

from __future__ import annotations

import numpy as np
import pytest

from rxbeat.llm.arrays import mix64
from rxbeat.llm.entries import (
    HashIndex,
    PartialSums,
    search,
    broadcast_entries,
    sum_entries,
)
from tests.compare import collect_by_key


@pytest.mark.parametrize(
    "keys", [np.arange(0), np.arange(-50, 50), mix64(np.arange(5000)).view(np.int64)]
)
def test_hash_index_finds_only_indexed_keys_for_any_distribution(keys):
    values = np.arange(len(keys), dtype=np.float32)
    found, actual_values = HashIndex.of(keys[::2].copy(), values[::2]).find(keys)
    assert (found == (values % 2 == 0)).all()
    assert (actual_values == values * found).all()


def test_only_candidate_keys_are_shuffled_and_sums_are_exact(at_scale):
    df = at_scale.range(0, 3000, 1, 2).selectExpr(
        "xxhash64(id) AS key", "float(id) AS value", "id + 1 AS count"
    )
    table = broadcast_entries(df, 500)
    broadcast = table.shared
    assert 0 < len(table.hashes) <= 500
    assert search(broadcast, mix64(np.arange(10_000)).view(np.int64))[2].mean() < 0.05

    def compute_partial_sums(batches):
        for batch in batches:
            keys = batch["key"].to_numpy()
            owners = batch["value"].to_numpy().astype(np.int64) % 7
            _, values, pending = search(broadcast, keys)
            yield PartialSums(
                {"owner": np.arange(8)},
                np.bincount(owners, values, 8),
                owners[pending],
                keys[pending],
            )

    sums = sum_entries(df, compute_partial_sums, "owner bigint", [table])
    assert collect_by_key(sums, "owner", "value") == {
        owner: sum(range(owner, 3000, 7)) for owner in range(7)
    } | {7: 0}
