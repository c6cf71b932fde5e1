"""Byte-level BPE encoding and decoding, with a vocabulary's merges vectorised over many words at once.

Each task collects the distinct words in its partition and stores their bytes in a single linked list.
An inverted index maps every mergeable token pair to its positions. The merges are applied in rank
order, each at all of its positions, and only the neighbouring pairs are reindexed.
A word's tokens do not depend on other words, so no shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxbeat.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    run_start_indices,
    deduplicate_sorted,
)
from rxbeat.llm.blocks import Columns, split_into_blocks, with_arrow_columns
from rxbeat.llm.corpus import text_or_empty
from rxbeat.sources.folders import Location

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern for the public rank files. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text per merge replay. Larger blocks mean fewer words are re-encoded across blocks.
REPLAY_BYTES = 8 * 2**20
DECODE_TOKENS = 2**20
# Sentinel for an empty token position and for the rank of a pair that does not merge.
NO_MERGE = 2**31 - 1


class MergeTable(NamedTuple):
    """Array-backed merge rules. Two tokens merge if their concatenation is a token, whose id is the merge rank."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.asarray(left, np.int64) << 31 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.ranks[indices], NO_MERGE)


def read_ranks(path: Location | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. Defaults to the 50k file in ``TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def build_merge_table(ranks: Mapping[bytes, int]) -> MergeTable:
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    rank_by_pair = {NO_MERGE << 31 | NO_MERGE: NO_MERGE}
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            if token[:split_at] in ranks and token[split_at:] in ranks:
                rank_by_pair[
                    ranks[token[:split_at]] << 31 | ranks[token[split_at:]]
                ] = rank
    pairs, pair_ranks = zip(*sorted(rank_by_pair.items()), strict=True)
    byte_ids = [ranks[bytes([value])] for value in range(256)]
    return MergeTable(
        np.array(byte_ids, np.int32),
        np.array(pairs, np.int64),
        np.array(pair_ranks, np.int32),
    )


class MergeReplay:
    """Applies BPE merges to an indexed linked list of tokens, with words separated by a sentinel."""

    def __init__(self, words: Sequence[bytes], merges: MergeTable):
        self.merges = merges
        self.gaps = lengths_to_offsets([len(word) + 1 for word in words])
        self.tokens = merges.byte_ids[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self.tokens[self.gaps] = NO_MERGE
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        # Rank of the pair that currently starts at each position, used to detect stale index entries.
        self.pair_at = np.full(len(positions), NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._index_pairs(positions[:-1])

    def run(self) -> pa.ListArray:
        """Apply every merge, and return each word's token ids."""
        while self.due:
            rank = heapq.heappop(self.due)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.pair_at[positions] == rank]
            if len(positions):
                self._merge(
                    self._mergeable_together(deduplicate_sorted(positions), rank), rank
                )
        has_token = self.tokens != NO_MERGE
        return to_list_array(
            self.tokens[has_token], np.diff(np.cumsum(has_token)[self.gaps])
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        self.pair_at[positions] = self.merges.rank_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        positions = positions[self.pair_at[positions] != NO_MERGE]
        positions = positions[self.pair_at[positions].argsort()]
        starts = run_start_mask(self.pair_at[positions]).nonzero()[0]
        bounds = pairwise([*starts.tolist(), len(positions)])
        for rank, (start, stop) in zip(
            self.pair_at[positions[starts]].tolist(), bounds, strict=True
        ):
            if rank not in self.index:
                heapq.heappush(self.due, rank)
            self.index.setdefault(rank, []).append(positions[start:stop])

    def _mergeable_together(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions that sequential BPE (lowest rank, leftmost first) would merge consecutively."""
        is_first_in_word = run_start_mask(self.gaps.searchsorted(positions))
        if is_first_in_word.all():
            return positions
        # In a run of overlapping pairs, as in "aaaa", only every other pair merges.
        indices = np.arange(len(positions))
        is_candidate = (
            indices - run_start_indices(self.before[positions] != np.roll(positions, 1))
        ) % 2 == 0
        candidates = positions[is_candidate]
        is_first_in_word = is_first_in_word[is_candidate]
        # A merge can create a lower-rank pair, which takes priority, so defer the word's remaining merges.
        follows_merge = self.before[candidates] == np.roll(self.after[candidates], 1)
        left_ranks = self.merges.rank_of(
            np.where(follows_merge, rank, self.tokens[self.before[candidates]]), rank
        )
        right_ranks = self.merges.rank_of(
            rank, self.tokens[self.after[self.after[candidates]]]
        )
        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        prior_lower_rank_counts = np.cumsum(creates_lower_rank) - creates_lower_rank
        is_deferred = (
            prior_lower_rank_counts
            > prior_lower_rank_counts[run_start_indices(is_first_in_word)]
        )
        if is_deferred.any():
            self._index_pairs(positions)
        return candidates[~is_deferred]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.pair_at[right_positions] = NO_MERGE
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._index_pairs(np.concatenate([self.before[positions], positions]))


def encode_block(
    texts: Sequence[str], merges: MergeTable, pattern: str = SPLIT_PATTERN
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word only once."""
    find_words = regex.compile(pattern).findall
    word_to_id: dict[str, int] = defaultdict(count().__next__)
    word_ids, text_offsets = array("i"), [0]
    for text in texts:
        word_ids.fromlist(list(map(word_to_id.__getitem__, find_words(text))))
        text_offsets.append(len(word_ids))
    word_tokens = (
        MergeReplay([word.encode() for word in word_to_id], merges)
        .run()
        .take(np.asarray(word_ids))
    )
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(text_offsets), word_tokens.values
    )


def build_token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing null for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def decode_block(token_ids: pa.ListArray, table: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes, or to null if the list is null or has an id missing from ``table``."""
    unknown_id, chunks = len(table) - 1, []
    for block in split_into_blocks(token_ids, DECODE_TOKENS):
        flat_ids = token_ids[block].flatten().fill_null(unknown_id).to_numpy()
        tokens = table.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        chunks.append(
            pc.binary_join(
                to_list_array(
                    tokens, token_ids[block].value_lengths().fill_null(0).to_numpy()
                ),
                b"",
            )
        )
    return pc.if_else(token_ids.is_valid(), pa.concat_arrays(chunks), None)


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of the full ``text``.

    Special-token strings are encoded as ordinary text. Null or empty text produces an empty list.
    """
    merges_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(build_merge_table(ranks))
    )

    def encode_texts(texts: pa.Array) -> Columns:
        return {
            "token_ids": encode_block(
                texts.to_pylist(), MergeTable(*merges_broadcast.value), pattern
            )
        }

    return with_arrow_columns(
        docs,
        encode_texts,
        "token_ids array<int>",
        text_or_empty(),
        block_size=REPLAY_BYTES,
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column with the bytes that ``token_ids`` represent.

    The column is binary because a slice of ids may end mid-character. It is null if the list is
    null or contains a null or unknown id.
    """
    table_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        build_token_table(ranks)
    )

    def decode_ids(token_ids: pa.Array) -> Columns:
        return {"decoded": decode_block(token_ids, table_broadcast.value)}

    return with_arrow_columns(
        encoded_df, decode_ids, "decoded binary", F.col("token_ids")
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    tables_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tuple(build_merge_table(ranks)), build_token_table(ranks))
    )

    def encode_and_decode(texts: pa.Array) -> Columns:
        merges, table = tables_broadcast.value
        token_ids = encode_block(texts.to_pylist(), MergeTable(*merges), pattern)
        return {"token_ids": token_ids, "decoded": decode_block(token_ids, table)}

    schema = "token_ids array<int>, decoded binary"
    return with_arrow_columns(
        docs, encode_and_decode, schema, text_or_empty(), block_size=REPLAY_BYTES
    )
