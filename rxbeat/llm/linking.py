"""Find connected components under a pairwise predicate within groups of any size, without materializing all pairs.

A small group is a single tile, which one task processes with union-find, skipping pairs that are already connected.
A large group is split into blocks, and its pivot is replicated to each. Members connected to the pivot need no
further comparison with each other, so a group of near-duplicates takes linear time. The remaining (unmatched)
members are then compared against every block in tiles of bounded size. No members are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxbeat.llm.arrays import run_start_mask, run_start_indices
from rxbeat.llm.blocks import Columns, map_batches
from rxbeat.sources.scratch import stage

# Takes a batch of tile rows and returns a function that tests which pairs of row indices are linked.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Blocks start small for parallelism, and grow once a group has many of them to limit row replication.
SMALL_BLOCK_ROWS = 100
SMALL_BLOCKS = 24
LARGE_BLOCK_ROWS = 1000
BLOCK_BYTES = 8 * 2**20


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_start_indices(
            run_start_mask(rows["group"].to_numpy(), rows["tile"].to_numpy())
        )[-1]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _find_tile_components(rows: pa.RecordBatch, predicate: PairPredicate) -> Columns:
    """Map each non-root node to the smallest node in its connected component within the tile.

    In step n, each tile that is not yet fully connected compares its n-th row with the rows after it.
    """
    group, tile, node = (rows[name].to_numpy() for name in ("group", "tile", "node"))
    are_linked = predicate(rows)
    tile_start = run_start_indices(run_start_mask(group, tile))
    tile_size = np.bincount(tile_start)[tile_start]
    component = run_start_indices(run_start_mask(group, tile, node))
    active = np.arange(len(node))
    parent = np.arange(len(node))
    for step in range(tile_size.max() - 1):
        in_disconnected_tile = (
            np.bincount(
                tile_start[active], component[active] != component[tile_start[active]]
            )[tile_start[active]]
            > 0
        )
        active = active[in_disconnected_tile & (tile_size[active] > step + 1)]
        probe = tile_start[active] + step
        is_candidate = (active > probe) & (component[active] != component[probe])
        left = probe[is_candidate]
        right = active[is_candidate]
        if len(left):
            is_match = are_linked(left, right)
            parent[component[right[is_match]]] = component[left[is_match]]
            component[active] = parent[component[active]]
    min_node = node.copy()
    np.minimum.at(min_node, component, node)
    emits_link = (min_node[component] != node) & run_start_mask(group, tile, node)
    return {
        "group": group[emits_link],
        "node": node[emits_link],
        "root": min_node[component[emits_link]],
    }


def _link_within_tiles(
    members: DataFrame, tiles: Column, columns: list[str], predicate: PairPredicate
) -> DataFrame:
    tiled_df = members.select(
        *columns, F.explode(tiles.cast("array<bigint>")).alias("tile")
    )
    tiled_df = tiled_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "node"
    )
    schema = "group bigint, node bigint, root bigint"
    return map_batches(
        tiled_df,
        lambda batches: (
            _find_tile_components(batch, predicate)
            for batch in _align_batches_to_tiles(batches)
        ),
        schema,
    )


def _required_block_count() -> Column:
    row_count = F.count("*")
    num_small_blocks = F.least(row_count / SMALL_BLOCK_ROWS, F.lit(SMALL_BLOCKS))
    return F.ceil(
        F.greatest(
            num_small_blocks, row_count / LARGE_BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES
        )
    )


def find_spanning_links(members: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as all within-group pairs that satisfy ``predicate``.

    ``members`` must have a ``group``, a ``node`` that is unique within the group, the columns ``predicate`` reads,
    and their size in ``bytes``. It is scanned several times, so it should be materialized.
    """
    columns = [name for name in members.columns if name != "bytes"]
    node, pivot, num_blocks, num_unmatched_blocks = map(
        F.col, ("node", "pivot", "blocks", "stray_blocks")
    )
    large_groups_df = members.groupBy("group").agg(
        _required_block_count().alias("blocks"), F.min(node).alias("pivot")
    )
    large_groups_df = stage(large_groups_df.filter(num_blocks > 1))
    initial_block_id = F.pmod(F.xxhash64(node), F.coalesce(num_blocks, F.lit(1)))
    tiles = F.when(node == pivot, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(initial_block_id)
    )
    block_links_df = stage(
        _link_within_tiles(
            members.join(large_groups_df, "group", "left"), tiles, columns, predicate
        )
    )
    if large_groups_df.isEmpty():
        return block_links_df.drop("group")

    labeled_df = members.join(large_groups_df, "group").join(
        block_links_df, ["group", "node"], "left"
    )
    labeled_df = labeled_df.withColumn("root", F.coalesce("root", node))
    is_unmatched = F.col("root") != pivot
    unmatched_blocks_df = stage(
        labeled_df.filter(is_unmatched)
        .groupBy("group")
        .agg(_required_block_count().alias("stray_blocks"))
    )
    block_id = F.when(
        is_unmatched, F.pmod(F.xxhash64(node), num_unmatched_blocks)
    ).otherwise(num_unmatched_blocks + initial_block_id)
    candidate_block_ids = F.sequence(
        F.lit(0),
        F.when(is_unmatched, num_unmatched_blocks + num_blocks).otherwise(
            num_unmatched_blocks
        )
        - 1,
    )
    tiles = F.transform(
        F.filter(candidate_block_ids, lambda other_id: other_id != block_id),
        lambda other_id: F.greatest(block_id, other_id) * num_unmatched_blocks
        + F.least(block_id, other_id),
    )
    # Replace each node with its root so that already connected members start in the same component in every tile.
    cross_block_df = labeled_df.join(unmatched_blocks_df, "group").withColumns(
        {"tiles": tiles, "node": F.col("root")}
    )
    return block_links_df.unionByName(
        _link_within_tiles(cross_block_df, F.col("tiles"), columns, predicate)
    ).drop("group")
