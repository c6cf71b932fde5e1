"""Near-duplicate clustering with b-bit MinHash (Li and König, 2010) and exact verification of every match.

1. Compute a sketch per text: a signature packed from the low bits of its MinHash values, and a key per LSH band.
2. Collapse all texts with identical shingle sets into a single node.
3. Treat nodes that share a band key as candidates. Estimate their Jaccard similarity from the differing signature
   bits, and group the pairs that may reach the threshold into candidate components.
4. Re-read only the texts in those components, and link them by the exact similarity of their shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rxbeat.llm.arrays import (
    to_list_array,
    hash_ngrams,
    mix64,
    deduplicate_sorted,
    split_words,
)
from rxbeat.llm.blocks import Columns, with_arrow_columns
from rxbeat.llm.components import connected_components
from rxbeat.llm.corpus import join_results, document_key, alias_columns, text_or_empty
from rxbeat.llm.linking import find_spanning_links
from rxbeat.operators.combine import broadcast_if_small
from rxbeat.sources.scratch import stage

# Discard a pair only if its estimated similarity is this many standard errors below the threshold.
STANDARD_ERROR_MARGIN = 5
# Number of shingles permuted per batch, chosen to keep the working set in the CPU cache.
SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketch operations.

    Two texts match if the Jaccard similarity of their shingles (n-grams of ``shingle_words`` words) is at least
    ``percent`` percent. A signature stores ``bits`` bits of each of ``permutations`` MinHash values, and an LSH band
    spans ``band_rows`` values. With the defaults, the false negative rate at the threshold is about three in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the signature a whole number of 64-bit words"
            )
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.band_rows <= self.permutations
        ):
            raise ValueError("shingle_words, percent or band_rows is out of range")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one but fewer than ``shingle_words`` words yields a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        tokens = words.hashes()
        ends = np.cumsum(words.counts)
        hashes, starts = hash_ngrams(tokens, words.rows, self.shingle_words)
        sets = [
            deduplicate_sorted(shingles)
            for shingles in np.split(mix64(hashes), np.searchsorted(starts, ends))[:-1]
        ]
        for row in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            sets[row] = np.array(
                [xxh3_64_intdigest(tokens[ends[row] - words.counts[row] : ends[row]])],
                np.uint64,
            )
        return sets

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with its minimum under each permutation, rehashed so the low bits are independent."""
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.permutations), dtype=np.uint32
        )
        multipliers = coefficients[0] | 1
        offsets = coefficients[1]
        min_hashes = np.full(
            (len(shingle_sets), self.permutations), 2**32 - 1, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                    * multipliers
                )
                permuted += offsets
                np.minimum(row, permuted.min(axis=0), out=row)
        return mix64(min_hashes)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row's MinHash values into 64-bit words."""
        low_bits = (minima & 2**self.bits - 1).reshape(
            len(minima), self.permutations * self.bits // 64, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        num_bands = self.permutations // self.band_rows
        keys = np.arange(num_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix64(
                keys ^ minima[:, row : num_bands * self.band_rows : self.band_rows]
            )
        return keys

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of equal signature fields, corrected for random collisions."""
        diff_bits = left ^ right
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> shift
        low_bit_mask = (2**64 - 1) // (2**self.bits - 1)
        match_rate = (
            1
            - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) / self.permutations
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def lowest_plausible_estimate(self) -> float:
        collision_prob = 2.0**-self.bits
        threshold = self.percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - STANDARD_ERROR_MARGIN * sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel().view(np.int64), [matrix.shape[1]] * len(matrix))


def _compute_sketches(texts: pa.Array, method: MinHash) -> Columns:
    shingle_sets = method.shingle_sets(texts)
    minima = method.minima(shingle_sets)
    return {
        "n_shingles": list(map(len, shingle_sets)),
        "digest": list(map(xxh3_128_digest, shingle_sets)),
        "signature": _matrix_to_list_array(method.signatures(minima)),
        "bands": _matrix_to_list_array(method.band_keys(minima)),
    }


def _compute_shingle_sets(texts: pa.Array, method: MinHash) -> Columns:
    shingle_sets = method.shingle_sets(texts)
    return {
        "signature": _matrix_to_list_array(
            method.signatures(method.minima(shingle_sets))
        ),
        "shingles": [shingles.tobytes() for shingles in shingle_sets],
    }


def _make_candidate_predicate(
    rows: pa.RecordBatch, method: MinHash
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    signatures = (
        rows["signature"].flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    )
    min_estimate = method.lowest_plausible_estimate()
    return (
        lambda left, right: method.estimate(signatures[left], signatures[right])
        >= min_estimate
    )


def _make_exact_predicate(
    rows: pa.RecordBatch, method: MinHash
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    is_candidate = _make_candidate_predicate(rows, method)
    shingle_sets = [
        np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in rows["shingles"]
    ]

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= method.percent * (
            len(left) + len(right) - intersection_size
        )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = is_candidate(left, right)
        mask[mask] = [
            is_similar(shingle_sets[i], shingle_sets[j])
            for i, j in zip(left[mask], right[mask], strict=True)
        ]
        return mask

    return verify_pairs


def _find_cluster_roots(
    docs: DataFrame, nodes: DataFrame, method: MinHash
) -> DataFrame:
    """Map each node to its ``root``, the smallest node in its cluster. Roots themselves are omitted."""
    node_bands = nodes.select("node", F.explode("bands").alias("group"))
    shared_bands = stage(
        node_bands.groupBy("group").count().filter("count > 1").drop("count")
    )
    candidates = stage(
        node_bands.join(shared_bands, "group", "left_semi").join(
            nodes.select("node", "signature"), "node"
        )
    )
    candidates = candidates.withColumn(
        "bytes", F.lit(method.permutations * method.bits // 8)
    )
    components = connected_components(
        find_spanning_links(
            candidates, partial(_make_candidate_predicate, method=method)
        )
    )

    members = components.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("node")
    ).distinct()
    members = stage(
        members.join(nodes.select("node", "first.doc", "first.version"), "node")
    )
    texts = docs.select(*alias_columns(document_key()), "text").join(
        broadcast_if_small(members), ["doc", "version"]
    )
    schema = "signature array<bigint>, shingles binary"
    sets = with_arrow_columns(
        texts, partial(_compute_shingle_sets, method=method), schema, F.col("text")
    ).dropDuplicates(["node"])
    sets = stage(
        sets.select(
            "group",
            "node",
            "signature",
            "shingles",
            F.length("shingles").alias("bytes"),
        )
    )
    return connected_components(
        find_spanning_links(sets, partial(_make_exact_predicate, method=method))
    )


def _assign_clusters(docs: DataFrame, method: MinHash) -> DataFrame:
    """Return each row's key and id as ``own``, and those of its cluster representative as ``leader``."""
    keyed_docs = docs.select(
        F.struct(*alias_columns(document_key()), "doc_id").alias("own"), "text"
    )
    schema = (
        "n_shingles bigint, digest binary, signature array<bigint>, bands array<bigint>"
    )
    sketches = stage(
        with_arrow_columns(
            keyed_docs,
            partial(_compute_sketches, method=method),
            schema,
            text_or_empty(),
        ).drop("text")
    )
    sketch_aggs = (F.any_value(name).alias(name) for name in ("signature", "bands"))
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("own").alias("first"), *sketch_aggs)
    )
    nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))

    node_roots = nodes.join(_find_cluster_roots(docs, nodes, method), "node", "left")
    node_roots = node_roots.select(
        "digest", "first", F.coalesce("root", "node").alias("root")
    )
    representatives = stage(
        node_roots.groupBy("root").agg(F.min("first").alias("leader"))
    )
    assignments = sketches.join(
        node_roots.join(representatives, "root"), "digest", "left"
    )
    return assignments.select(
        "own", "n_shingles", F.coalesce("leader", "own").alias("leader")
    )


def near_duplicate_classes(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Words are split on ASCII whitespace and A-Z are lowercased. Null texts and texts without words match
    nothing. Each row is evaluated on its own text, so duplicate rows get the same result. A null id never
    represents a cluster that contains a non-null id.
    """
    return _assign_clusters(docs, method).select(
        "own.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("own") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep one row per cluster of ``near_duplicate_classes``: the one with the lowest id, with all its columns."""
    representatives = (
        _assign_clusters(docs, method)
        .filter("own = leader")
        .select("own.doc", "own.version")
    )
    return join_results(
        docs, representatives.distinct(), document_key(), "left_semi", once=True
    )
