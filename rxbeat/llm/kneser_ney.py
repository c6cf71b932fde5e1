"""Per-language n-gram models with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts every n-gram in every document. N-grams are sharded by context. Each shard computes its context
totals and emits the distinct suffixes, whose counts are the continuation counts for the next lower order.
Unigrams are the exception: their single context covers a language's whole vocabulary, so it spans all shards.

Model entries are additive terms of a log probability. A context entry is the log backoff weight. An n-gram
entry is the log of the factor by which its discounted count increases the backed-off probability. Entries
are stored as sorted arrays of hashes and values, with priority given to the most frequent.

N-grams are counted by a composite key of 64-bit parts: the language id followed by each token id, so the
vocabulary size is unbounded. Entries are keyed by 64-bit hashes of these keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxbeat.llm.arrays import (
    to_list_array,
    hash_strings,
    lookup_sorted,
    lengths_to_offsets,
    run_start_mask,
    run_start_indices,
    mix64,
    split_words,
)
from rxbeat.llm.blocks import Columns, map_batches, map_texts
from rxbeat.llm.corpus import text_or_empty
from rxbeat.llm.counting import (
    RUN_SCHEMA,
    Counts,
    count_keys,
    reduce_shards,
    hash_keys,
    partition_counts,
    build_count_runs,
)
from rxbeat.llm.entries import (
    LookupTable,
    PartialSums,
    split_most_frequent,
    search,
    broadcast_entries,
    sum_entries,
)
from rxbeat.operators.combine import explode_records
from rxbeat.sources.scratch import stage

MAX_ORDER = 3
# Bit offset of the language id within a token hash.
LANGUAGE_SHIFT = 54
# The highest language id is reserved for languages not seen in training.
MAX_LANGUAGES = 2 ** (63 - LANGUAGE_SHIFT) - 1
BEGIN, END, RARE, FIRST_WORD = 1, 2, 3, 4
# A word that does not fit in the broadcast arrays uses its hash, with this bit set, as its id.
HASHED_ID_FLAG = np.uint64(2**63)
# Any character other than a letter, mark or digit is a separate token.
SYMBOL_PATTERN = r"([^\p{L}\p{M}\p{N}])"
# Input text per shard. Aggregating its n-grams takes about 200 MB in one task.
SHARD_TEXT_BYTES = 16 * 2**20
# Discounts for counts of 1, 2 and 3+, used when a language has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Each broadcast array entry takes 12 bytes per Python worker.
MAX_ARRAY_ENTRIES = 10_000_000
COUNTS_SCHEMA = "keys array<bigint>, counts array<bigint>, totals array<bigint>, spectrum array<bigint>"
# Per-language frequency spectrum: the number of n-grams seen 1, 2, 3, 4 and 5+ times, then their total count.
SPECTRUM_BINS = 6


class Tokens(NamedTuple):
    """The lowercased tokens of a batch of texts, in order."""

    hashes: np.ndarray  # Hash of each token, with the language id in the high bits.
    rows: np.ndarray  # Row index of each token's text.
    numbers: np.ndarray  # Language id of each text.
    signs: np.ndarray  # Number of symbol tokens in each text.


class Vocabulary(NamedTuple):
    """The languages, indexed by id, and their most frequent tokens as sorted hashes with token ids.

    For each language, ``common`` counts the distinct tokens that occur more than once, and ``rare`` the singletons.
    """

    languages: list[str | None]
    hashes: np.ndarray
    ids: np.ndarray
    common: np.ndarray
    rare: np.ndarray

    def log_uniform(self) -> np.ndarray:
        """Return each language's order-0 log probability: uniform over its common tokens, ``RARE`` and ``END``."""
        return -np.log(self.common + 2)


@dataclass(frozen=True)
class LanguageModel:
    """The broadcast vocabulary ``words``, and one ``entries`` table per order (lowest first) covering all languages.

    ``overflow_words`` contains the ``hash`` of each common token that does not fit in the vocabulary arrays.
    """

    words: Broadcast
    entries: list[LookupTable]
    overflow_words: DataFrame | None

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(*self.words.value)

    @property
    def hashes(self) -> np.ndarray:
        """The keys of the broadcast entries."""
        return np.concatenate([table.hashes for table in self.entries])


def ngram_suffix(keys: np.ndarray, order: int) -> np.ndarray:
    """Truncate n-gram keys to their language id and last ``order`` tokens."""
    return keys[[0, *range(len(keys) - order, len(keys))]]


def ngram_language_ids(keys: np.ndarray) -> np.ndarray:
    return keys[0].astype(np.intp)


def entry_hashes(keys: np.ndarray, order: int) -> dict[str, np.ndarray]:
    """Return the lookup hashes for each n-gram's suffix of ``order`` tokens and for that suffix's context."""
    ngrams = ngram_suffix(keys, order)
    context_hashes = hash_keys(ngrams[:-1], mix64(np.array([order])))
    return {
        "context": context_hashes.view(np.int64),
        "gram": hash_keys(ngrams[-1], context_hashes).view(np.int64),
    }


def lookup_ngram_terms(
    keys: np.ndarray, order: int, entries_bc: Broadcast
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum each n-gram's broadcast entries for one order.

    Return the sums, followed by the n-gram index and the hash of each unresolved lookup.
    """
    hashes = entry_hashes(keys, order)
    context_found, log_backoffs, context_unresolved = search(
        entries_bc, hashes["context"]
    )
    # An n-gram has an entry only if its context has one.
    candidates = np.flatnonzero(context_found | context_unresolved)
    ngram_hashes = hashes["gram"][candidates]
    terms = log_backoffs.astype(float)
    _, log_gains, ngram_unresolved = search(entries_bc, ngram_hashes)
    terms[candidates] += log_gains
    unresolved_indices = np.concatenate(
        [np.flatnonzero(context_unresolved), candidates[ngram_unresolved]]
    )
    return (
        terms,
        unresolved_indices,
        np.concatenate(
            [hashes["context"][context_unresolved], ngram_hashes[ngram_unresolved]]
        ),
    )


def _token_language_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> LANGUAGE_SHIFT).astype(np.intp)


def tokenize(texts: pa.Array, langs: pa.Array, languages: list[str | None]) -> Tokens:
    words = split_words(texts)
    tokens = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), SYMBOL_PATTERN, r" \1 "
        )
    )
    hashes = (
        to_list_array(hash_strings(tokens.vocabulary)[tokens.codes], tokens.counts)
        .take(words.codes)
        .flatten()
        .to_numpy()
    )
    rows = np.repeat(words.rows, tokens.counts[words.codes])
    language_ids = pc.index_in(langs, pa.array(languages, langs.type)).fill_null(
        len(languages)
    )
    language_ids = language_ids.to_numpy().astype(np.uint64)
    is_symbol = pc.match_substring_regex(
        tokens.vocabulary, f"^{SYMBOL_PATTERN}"
    ).to_numpy(zero_copy_only=False)
    symbols_per_word = np.bincount(
        tokens.rows, is_symbol[tokens.codes], len(tokens.counts)
    )
    symbols_per_text = np.bincount(
        words.rows, symbols_per_word[words.codes], len(texts)
    )
    return Tokens(
        language_ids[rows] << LANGUAGE_SHIFT | hashes >> 64 - LANGUAGE_SHIFT,
        rows,
        language_ids,
        symbols_per_text,
    )


def build_ngrams(
    tokens: Tokens, vocabulary: Vocabulary, overflow_hashes: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each token and at each non-empty text's ``END``, with their row indices.

    ``overflow_hashes`` is the ``listed`` column added by ``with_overflow_words``.
    """
    hashes, rows, language_ids, _ = tokens
    encoded = pa.array(hashes).dictionary_encode()
    distinct_hashes = encoded.dictionary.to_numpy()
    ids = lookup_sorted(
        vocabulary.hashes, vocabulary.ids, distinct_hashes, RARE
    ).astype(np.uint64)
    is_overflow = np.isin(
        distinct_hashes, overflow_hashes.flatten().to_numpy().view(np.uint64)
    )
    ids = np.where(is_overflow, distinct_hashes | HASHED_ID_FLAG, ids)[
        encoded.indices.to_numpy()
    ]
    ends = np.flatnonzero(np.roll(run_start_mask(rows), -1))
    ids, rows = np.insert(ids, ends + 1, END), np.insert(rows, ends + 1, rows[ends])
    positions = np.arange(len(rows)) - run_start_indices(run_start_mask(rows))
    context_ids = (
        np.where(positions >= lag, np.roll(ids, lag), BEGIN)
        for lag in range(order - 1, 0, -1)
    )
    return np.stack([language_ids[rows], *context_ids, ids]), rows


def with_overflow_words(
    texts: DataFrame, vocabulary_bc: Broadcast, overflow_words: DataFrame | None
) -> DataFrame:
    """Add ``listed``: the hashes of the tokens in each ``text`` that appear in ``overflow_words`` for its ``lang``."""
    if overflow_words is None:
        return texts.withColumn("listed", F.array().cast("array<bigint>"))

    def find_missing_tokens(batch: pa.RecordBatch) -> Columns:
        vocabulary = Vocabulary(*vocabulary_bc.value)
        hashes, rows, _, _ = tokenize(
            batch["text"], batch["lang"], vocabulary.languages
        )
        is_missing = (
            lookup_sorted(vocabulary.hashes, vocabulary.ids, hashes, RARE) == RARE
        )
        (rows, hashes), _ = count_keys(
            np.stack([rows[is_missing].astype(np.uint64), hashes[is_missing]])
        )
        return {"digest": batch["digest"].take(rows), "hash": hashes.view(np.int64)}

    texts = texts.withColumn("digest", F.xxhash64("text", "lang"))
    matched_df = map_texts(
        texts, find_missing_tokens, "digest bigint, hash bigint"
    ).join(overflow_words, "hash", "semi")
    # Materialize this side so Spark can split the skewed join when a text has many duplicates.
    overflow_df = stage(
        matched_df.groupBy("digest").agg(F.collect_set("hash").alias("listed"))
    )
    return texts.join(overflow_df, "digest", "left").drop("digest")


def _learn_vocabulary(
    texts: DataFrame, languages: list[str | None], shards: int, max_entries: int
) -> tuple[Vocabulary, DataFrame | None]:
    """Return the vocabulary and the common tokens that do not fit in its arrays."""

    def aggregate_by_language(counted: Counts) -> Columns:
        hashes, counts = counted
        starts = np.flatnonzero(run_start_mask(_token_language_ids(hashes)))
        is_common = counts > 1
        num_common = np.add.reduceat(is_common.astype(int), starts)
        return {
            "number": _token_language_ids(hashes[starts]),
            "types": np.diff(starts, append=len(hashes)),
            "common": num_common,
            "hash": to_list_array(hashes[is_common].view(np.int64), num_common),
            "count": to_list_array(counts[is_common], num_common),
        }

    runs_df = build_count_runs(
        texts,
        lambda batch: tokenize(batch["text"], batch["lang"], languages).hashes,
        shards,
    )
    schema = "number int, types bigint, common bigint, hash array<bigint>, count array<bigint>"
    counts_df = stage(reduce_shards(runs_df, aggregate_by_language, schema))
    distinct_counts, common_counts = np.zeros((2, len(languages) + 1), np.int64)
    for language_id, *sums in (
        counts_df.groupBy("number").sum("types", "common").collect()
    ):
        distinct_counts[language_id], common_counts[language_id] = sums
    frequent_df, overflow_df = split_most_frequent(
        counts_df.select(F.inline(F.arrays_zip("hash", "count"))), max_entries
    )
    hashes, counts = (
        column.to_numpy() for column in frequent_df.toArrow().sort_by("hash").columns
    )
    language_ids = _token_language_ids(hashes)
    # Assign the smallest ids to the most frequent tokens to keep the n-gram runs compact.
    ids = np.empty(len(hashes), np.int32)
    language_offsets = lengths_to_offsets(np.bincount(language_ids))
    ids[np.lexsort((-counts, language_ids))] = (
        FIRST_WORD + np.arange(len(hashes)) - language_offsets[language_ids]
    )
    return (
        Vocabulary(
            languages,
            hashes.view(np.uint64),
            ids,
            common_counts,
            distinct_counts - common_counts,
        ),
        overflow_df,
    )


def _sum_contexts(
    counted: Counts, order: int, min_count: int, languages: int, shards: int
) -> Columns:
    """Aggregate a shard into one row: retained n-grams, partial per-language frequency spectra and suffix counts."""
    keys, counts = counted
    is_context_start = run_start_mask(*keys[:-1])
    bin_offsets = ngram_language_ids(keys) * SPECTRUM_BINS
    is_retained = counts >= (min_count if order > 1 else 1)
    spectrum = np.bincount(
        bin_offsets + np.minimum(counts, 5) - 1, minlength=SPECTRUM_BINS * languages
    )
    np.add.at(spectrum, bin_offsets + SPECTRUM_BINS - 1, counts)
    columns = {
        "keys": keys[:, is_retained].ravel().view(np.int64),
        "counts": counts[is_retained],
        "totals": np.add.reduceat(counts, np.flatnonzero(is_context_start))[
            np.cumsum(is_context_start)[is_retained] - 1
        ],
        "spectrum": spectrum,
    }
    suffix_runs = partition_counts(
        count_keys(ngram_suffix(keys, order - 1)), shards, grouped=order > 2
    )
    columns["lower"] = pa.StructArray.from_arrays(
        [suffix_runs["shard"].astype(np.int32), suffix_runs["run"]], list(suffix_runs)
    )
    return {
        name: to_list_array(values, [len(values)]) for name, values in columns.items()
    }


def estimate_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1, 2, 3 and 4 times."""
    if spectrum.all():
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1)
            * spectrum[0]
            / (spectrum[0] + 2 * spectrum[1])
            * spectrum[1:]
            / spectrum[:-1]
        )
        if (discounts > 0).all():
            return discounts
    return np.array(FALLBACK_DISCOUNTS)


def _apply_discounts(
    counted: DataFrame, lower_tables: Sequence[LookupTable], log_uniform: np.ndarray
) -> DataFrame:
    """Compute each retained n-gram's discounted ``weight`` and its context's ``backoff`` (the remaining probability mass).

    ``context`` and ``gram`` are its entry hashes; ``value`` is its log probability under the orders in ``lower_tables``.
    """
    bin_totals = (
        counted.select(F.posexplode("spectrum")).groupBy("pos").sum("col").collect()
    )
    spectra = np.array([total for _, total in sorted(bin_totals)], np.int64).reshape(
        -1, SPECTRUM_BINS
    )
    discounts = np.reshape(
        [estimate_discounts(spectrum[:4]) for spectrum in spectra], (-1, 3)
    )
    discount_totals = (spectra[:, :-1] * discounts[:, [0, 1, 2, 2, 2]]).sum(axis=1)
    order = len(lower_tables) + 1
    broadcasts = [table.shared for table in lower_tables]

    def discount_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[PartialSums]:
        for shard in (
            shard for batch in batches for shard in zip(*batch.columns, strict=True)
        ):
            keys, counts, totals = (column.values.to_numpy() for column in shard)
            keys = keys.view(np.uint64).reshape(order + 1, -1)
            language_ids = ngram_language_ids(keys)
            discounted_counts = (
                counts - discounts[language_ids, np.minimum(counts, 3) - 1]
            )
            if order > 1:
                emits_total = run_start_mask(*keys[:-1])
                backoff_mass = (
                    totals
                    - np.add.reduceat(discounted_counts, np.flatnonzero(emits_total))[
                        np.cumsum(emits_total) - 1
                    ]
                )
            else:
                emits_total = keys[-1] == END
                totals = spectra[language_ids, -1]
                backoff_mass = discount_totals[language_ids]
            columns = {
                "count": counts,
                "total": totals * emits_total,
                "weight": discounted_counts / totals,
                "backoff": backoff_mass / totals,
            }
            lower_lookups = [(log_uniform[language_ids], *np.empty((2, 0), np.int64))]
            lower_lookups += [
                lookup_ngram_terms(keys, n, entries_bc)
                for n, entries_bc in enumerate(broadcasts, start=1)
            ]
            terms, *unresolved = zip(*lower_lookups, strict=True)
            yield PartialSums(
                columns | entry_hashes(keys, order),
                sum(terms),
                *map(np.concatenate, unresolved),
            )

    # Only one n-gram per context has a nonzero total.
    schema = "count bigint, total bigint, weight double, backoff double, context bigint, gram bigint"
    return sum_entries(
        counted.select("keys", "counts", "totals"),
        discount_partition,
        schema,
        lower_tables,
    )


def _entries(
    counts_by_order: list[DataFrame], vocabulary: Vocabulary, max_entries: int
) -> list[LookupTable]:
    """Build each order's lookup table from its counts, lowest first, splitting the broadcast capacity evenly."""
    tables, remaining_capacity = [], max_entries

    def build_entry(key_col: str, value: Column, count_col: str) -> dict[str, object]:
        return {
            "key": F.col(key_col),
            "value": value.cast("float"),
            "count": F.col(count_col),
        }

    # Log ratio of the n-gram's discounted weight to its backed-off probability.
    log_ratio = F.log(F.col("weight") / F.col("backoff")) - F.col("value")
    records = [
        build_entry("context", F.log("backoff"), "total"),
        build_entry("gram", F.log1p(F.exp(log_ratio)), "count"),
    ]
    for counts_df in counts_by_order:
        entries_df = stage(
            explode_records(
                _apply_discounts(counts_df, tables, vocabulary.log_uniform()), records
            ).filter("count > 0")
        )
        tables.append(
            broadcast_entries(
                entries_df, remaining_capacity // (len(counts_by_order) - len(tables))
            )
        )
        remaining_capacity -= len(tables[-1].hashes)
    return tables


def train_language_model(
    docs: DataFrame,
    order: int = MAX_ORDER,
    min_count: int = 5,
    max_entries: int = MAX_ARRAY_ENTRIES,
) -> LanguageModel:
    """Train a model for each ``lang``, including null, on the full ``text`` of every row.

    Tokens that occur only once in their language form a single class and share its probability equally.
    Above order 1, n-grams seen fewer than ``min_count`` times are pruned. They still contribute to context totals,
    discounts and lower orders, and their probability mass goes to the next lower order.

    Model size grows with the corpus. ``max_entries`` does not affect results: it limits how many words and entries
    are broadcast. Looking up tokens and n-grams that may be in the overflow requires a shuffle.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    texts = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    bytes_by_lang = dict(
        texts.groupBy("lang")
        .agg(F.sum(F.octet_length("text")))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(bytes_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    shards = max(
        sum(bytes_by_lang.values()) // SHARD_TEXT_BYTES + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    languages = sorted(bytes_by_lang, key=lambda lang: (lang is None, lang))
    vocabulary, overflow_words = _learn_vocabulary(
        texts, languages, shards, max_entries
    )
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def extract_ngram_keys(batch: pa.RecordBatch) -> np.ndarray:
        worker_vocab = Vocabulary(*vocabulary_bc.value)
        return build_ngrams(
            tokenize(batch["text"], batch["lang"], worker_vocab.languages),
            worker_vocab,
            batch["listed"],
            order,
        )[0]

    runs_df = build_count_runs(
        with_overflow_words(texts, vocabulary_bc, overflow_words),
        extract_ngram_keys,
        shards,
        grouped=order > 1,
    )
    counts_by_order = []
    for n in range(order, 0, -1):
        aggregate_shard = partial(
            _sum_contexts,
            order=n,
            min_count=min_count,
            languages=len(bytes_by_lang),
            shards=shards,
        )
        counts_df = stage(
            reduce_shards(
                runs_df,
                aggregate_shard,
                f"{COUNTS_SCHEMA}, lower array<struct<{RUN_SCHEMA}>>",
            )
        )
        runs_df = counts_df.select(F.inline("lower"))
        counts_by_order.insert(0, counts_df)
    return LanguageModel(
        vocabulary_bc,
        _entries(counts_by_order, vocabulary, max_entries),
        overflow_words,
    )
