"""Array helpers for executor code: tokenization, n-gram hashing, runs of equal values and sorted lookups."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment, shifts and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_ROUNDS = (30, np.uint64(0xBF58476D1CE4E5B9)), (
    27,
    np.uint64(0x94D049BB133111EB),
)


class Words(NamedTuple):
    """The dictionary-encoded words of a block of texts, in order."""

    vocabulary: pa.Array
    codes: np.ndarray  # The vocabulary index of each word.
    rows: np.ndarray  # The row index of each word's source text.
    counts: np.ndarray  # The number of words in each text.

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        row_indices,
        np.bincount(row_indices, minlength=len(texts)),
    )


def to_utf8_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64)
    values += GOLDEN_GAMMA
    for shift, multiplier in SPLITMIX_ROUNDS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_ngrams(
    token_hashes: np.ndarray, row_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of every n-gram that does not cross a text boundary."""
    count = max(len(token_hashes) - n + 1, 0)
    hashes = token_hashes[:count]
    for offset in range(1, n):
        hashes = hashes * GOLDEN_GAMMA + token_hashes[offset : offset + count]
    starts = np.flatnonzero(row_indices[:count] == row_indices[n - 1 :])
    return hashes[starts], starts


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    """Look up each query's value by sorted ``keys``, or ``default`` if absent. Queries are sorted for cache locality."""
    result = np.full(len(queries), default, values.dtype)
    if len(keys):
        order = np.argsort(queries)
        queries = queries[order]
        indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
        is_match = keys[indices] == queries
        result[order[is_match]] = values[indices[is_match]]
    return result


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
