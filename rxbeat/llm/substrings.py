"""Substring deduplication: keep only the first occurrence of each long sentence or word sequence in the corpus.

These sequences ("spans") are hashed map-side, so corpus-wide matching shuffles only hashes and offsets.
The ranges to remove are then joined back to the texts.

A sliding window starts at every word, which gives too many to shuffle. Each window is therefore keyed by an
anchor (its minimizer: the shingle with the smallest hash), and adjacent windows with the same anchor are shuffled
as one segment. Identical windows have identical anchors, so windows only need to be matched individually when
different segments share an anchor.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rxbeat.llm.arrays import (
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    run_start_mask,
    run_start_indices,
    mix64,
)
from rxbeat.llm.blocks import Columns, map_texts
from rxbeat.llm.corpus import (
    WORD_PATTERN,
    join_results,
    document_key,
    alias_columns,
    pack_rows,
    text_or_empty,
)
from rxbeat.operators.combine import broadcast_if_small, union_by_name
from rxbeat.sources.scratch import stage

# A sentence ends after terminal punctuation and closing quotes, or at a line break. Trailing whitespace is included.
SENTENCE_END = re.compile(r"[.!?…][\"'”’»)\]]*\s+|\n\s*")
SPACED_WORD = re.compile(r"(?<!\S)(\S++)\s++(?=\S)")
# Average chunk size for splitting long sentences. Split points are chosen by word hash, so are position-independent.
WORDS_PER_CLAUSE = 6
CUTS_SCHEMA = "array<struct<start: int, stop: int>>"
SPANS_SCHEMA = "high bigint, low bigint, doc bigint, version bigint, start int, stop int, seen boolean"
# Affects performance only. Shorter anchors give fewer segments, but more matches outside long duplicate passages.
ANCHOR_WORDS = 16
# Lookup table of the code points that ``str.split`` splits on. The last entry covers all higher code points.
IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a repeated span counts as a duplicate rather than a chance match.

    A span needs at least ``sentences`` sentences and ``words`` words, so "Yes. No. Thanks." is never removed.
    The sentence minimum is waived at ``long_words`` words. Sentences longer than that are split into chunks
    that each count as a sentence, so duplicates are also found in unpunctuated text.

    Any ``window_words`` consecutive words also form a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    words: int = 30
    long_words: int = 40
    window_words: int = 51

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.words <= self.long_words:
            raise ValueError(
                "a span needs at least one sentence and 1 <= words <= long_words"
            )
        if self.window_words < 1:
            raise ValueError("a window needs at least one word")

    def spans(self, word_offsets: list[int]) -> set[tuple[int, int]]:
        """Return the shortest qualifying span starting at each sentence, and the shortest ending at each.

        Together they cover every sentence of any longer span.
        """
        candidates = set()
        for boundary, offset in enumerate(word_offsets):
            stop = max(
                boundary + self.sentences,
                bisect_left(word_offsets, offset + self.words),
            )
            candidates.add(
                (
                    boundary,
                    min(stop, bisect_left(word_offsets, offset + self.long_words)),
                )
            )
            start = min(
                boundary - self.sentences,
                bisect_right(word_offsets, offset - self.words) - 1,
            )
            candidates.add(
                (
                    max(
                        start, bisect_right(word_offsets, offset - self.long_words) - 1
                    ),
                    boundary,
                )
            )
        return {
            (start, stop)
            for start, stop in candidates
            if start >= 0 and stop < len(word_offsets)
        }


def find_sentence_boundaries(text: str, max_words: int) -> list[int]:
    """Return each sentence's start offset, then the text length. Sentences longer than ``max_words`` are split."""
    text_start = len(text) - len(text.lstrip())
    bounds = sorted(
        {
            text_start,
            *(match.end() for match in SENTENCE_END.finditer(text, text_start)),
            len(text),
        }
    )
    long_sentences = (
        (start, stop)
        for start, stop in pairwise(bounds)
        if len(text[start:stop].split()) > max_words
    )
    words = (
        word
        for sentence in long_sentences
        for word in SPACED_WORD.finditer(text, *sentence)
    )
    return sorted(
        [
            *bounds,
            *(
                word.end()
                for word in words
                if crc32(word[1].encode()) % WORDS_PER_CLAUSE == 0
            ),
        ]
    )


def _hash_spans(text: str, rule: SpanRule) -> Iterator[tuple[bytes, int, int]]:
    bounds = find_sentence_boundaries(text, rule.long_words)
    sentences = [text[start:stop].split() for start, stop in pairwise(bounds)]
    digests = [xxh3_128_digest(" ".join(words).encode()) for words in sentences]
    for start, stop in rule.spans([0, *accumulate(map(len, sentences))]):
        yield xxh3_128_digest(b"".join(digests[start:stop])), bounds[start], bounds[
            stop
        ]


def _hash_words(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash, row index, and start and stop offsets. Offsets include trailing whitespace."""
    joined = " ".join(texts)
    lengths = np.array([len(text) for text in texts], np.int64)
    is_space = IS_SPACE.take(
        np.frombuffer(f" {joined}".encode("utf-32-le"), "<u4"), mode="clip"
    )
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    text_offsets = lengths_to_offsets(lengths + 1)
    rows = np.searchsorted(text_offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, len(joined))[1:] - text_offsets[rows], lengths[rows]
    )
    words = pa.array(joined.split(), pa.large_string()).dictionary_encode()
    return (
        hash_strings(words.dictionary)[words.indices.to_numpy()],
        rows,
        starts - text_offsets[rows],
        stops,
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits and breaking ties leftmost."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 2**32 - 1).astype(np.intp)


def _extract_anchored_segments(block: pa.RecordBatch, window: int) -> Columns:
    """Return one row per segment, with the anchor hash in ``high`` and the hash of all its words in ``low``.

    ``mixed`` flags anchors shared by different segments within the block. ``leads`` flags one row per anchor.
    """
    hashes, rows, starts, stops = _hash_words(block["text"].to_pylist())
    shingle_size = min(ANCHOR_WORDS, window)
    shingles, positions = hash_ngrams(hashes, rows, shingle_size)
    anchors = _sliding_argmin(mix64(shingles), window - shingle_size + 1)
    valid_idx = np.flatnonzero(
        rows[positions[: len(anchors)]] == rows[positions[window - shingle_size :]]
    )
    is_start = run_start_mask(anchors[valid_idx])
    first = positions[valid_idx[is_start]]
    last = positions[valid_idx[np.roll(is_start, -1)]] + window - 1
    digests = (
        xxh3_64_intdigest(hashes[a : b + 1])
        for a, b in zip(first.tolist(), last.tolist(), strict=True)
    )
    high = shingles[anchors[valid_idx[is_start]]].view(np.int64)
    low = np.fromiter(digests, np.uint64).view(np.int64)
    columns = _sort_and_flag_duplicates(
        block, high, low, rows[first], starts[first], stops[last]
    )
    is_group_start = run_start_mask(columns["high"])
    group_ids = run_start_indices(is_group_start)
    return columns | {
        "leads": is_group_start,
        "mixed": np.bincount(group_ids, ~columns["seen"])[group_ids] > 1,
    }


def _extract_word_windows(block: pa.RecordBatch, window: int) -> Columns:
    """Return one row per word window in the segments delimited by each text's ``starts`` and ``stops``."""
    texts = enumerate(
        zip(
            *(block[name].to_pylist() for name in ("text", "starts", "stops")),
            strict=True,
        )
    )
    segments = [
        (text[a:b], row, a)
        for row, (text, *bounds) in texts
        for a, b in zip(*bounds, strict=True)
    ]
    hashes, segment_ids, starts, stops = _hash_words([text for text, _, _ in segments])
    first = np.flatnonzero(
        segment_ids[: max(len(segment_ids) - window + 1, 0)]
        == segment_ids[window - 1 :]
    )
    rows, offsets = (
        np.array([location for _, *location in segments], np.int64)
        .reshape(-1, 2)[segment_ids[first]]
        .T
    )
    digests = b"".join(xxh3_128_digest(hashes[a : a + window]) for a in first.tolist())
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return _compact_spans(
        _sort_and_flag_duplicates(
            block,
            high,
            low,
            rows,
            offsets + starts[first],
            offsets + stops[first + window - 1],
        )
    )


def _extract_sentence_spans(block: pa.RecordBatch, rule: SpanRule) -> Columns:
    """Return one row per sentence span."""
    texts = enumerate(block["text"].to_pylist())
    records = ((*span, row) for row, text in texts for span in _hash_spans(text, rule))
    spans = np.fromiter(
        records, [("hash", "V16"), ("start", "i4"), ("stop", "i4"), ("row", "i4")]
    )
    high, low = np.frombuffer(spans["hash"].tobytes(), np.int64).reshape(-1, 2).T
    return _compact_spans(
        _sort_and_flag_duplicates(
            block, high, low, spans["row"], spans["start"], spans["stop"]
        )
    )


def _sort_and_flag_duplicates(
    block: pa.RecordBatch,
    high: np.ndarray,
    low: np.ndarray,
    rows: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> Columns:
    """Sort spans by hash and flag as ``seen`` those with an earlier occurrence in the same block."""
    doc, version = (block[name].to_numpy()[rows] for name in ("doc", "version"))
    columns = {
        "high": high,
        "low": low,
        "doc": doc,
        "version": version,
        "start": start,
        "stop": stop,
    }
    order = np.lexsort(list(columns.values())[::-1])
    order = order[run_start_mask(*(values[order] for values in columns.values()))]
    seen = ~run_start_mask(high[order], low[order])
    return {name: values[order] for name, values in columns.items()} | {"seen": seen}


def _compact_spans(spans: Columns) -> Columns:
    """Sort spans by document for better compression, and merge overlapping ``seen`` spans, which need no matching."""
    order = np.lexsort([spans[name] for name in ("start", "seen", "version", "doc")])
    doc, version, seen, start, stop = (
        spans[name][order] for name in ("doc", "version", "seen", "start", "stop")
    )
    run_starts = np.flatnonzero(
        run_start_mask(doc, version, seen) | ~seen | (start > np.roll(stop, 1))
    )
    return {name: arr[order[run_starts]] for name, arr in spans.items()} | {
        "stop": np.maximum.reduceat(stop, run_starts)
    }


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Find segments that are exact duplicates (``repeated``) or that may share windows with another segment."""
    segments = map_texts(
        texts,
        partial(_extract_anchored_segments, window=window),
        f"{SPANS_SCHEMA}, leads boolean, mixed boolean",
    )
    # Rows without ``leads`` are already flagged ``seen`` or ``mixed``, so salt them to avoid skew on hot anchors.
    salt = F.when(~F.col("leads"), F.hash("doc", "version", "start"))
    anchor_window = Window.partitionBy("high", "salt").orderBy(
        "doc", "version", "start"
    )
    full_frame = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = (F.rank().over(anchor_window) > 1) & (
        F.col("low") == F.first("low").over(full_frame)
    )
    differs = F.max("mixed").over(full_frame) | (
        F.min("low").over(full_frame) != F.max("low").over(full_frame)
    )
    flagged = segments.withColumn("salt", salt).withColumns(
        {"repeated": F.col("seen") | is_duplicate, "differ": differs}
    )
    return flagged.filter("repeated OR differ").select(
        "doc", "version", "start", "stop", "repeated"
    )


def _find_repeated_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Find every occurrence of a span after its first in the corpus, ordering by document id and then offset."""
    texts = docs.select(*alias_columns(document_key()), text_or_empty().alias("text"))
    segments = stage(_find_candidate_segments(texts, rule.window_words))
    # A duplicate segment never contains the first occurrence of a window, so window matching can skip it.
    bound_aggs = (
        F.collect_list(bound).alias(f"{bound}s") for bound in ("start", "stop")
    )
    unresolved = (
        segments.filter("NOT repeated").groupBy("doc", "version").agg(*bound_aggs)
    )
    candidates = texts.join(broadcast_if_small(unresolved), ["doc", "version"])
    word_windows = map_texts(
        candidates,
        partial(_extract_word_windows, window=rule.window_words),
        SPANS_SCHEMA,
    )
    spans = union_by_name(
        [
            map_texts(texts, partial(_extract_sentence_spans, rule=rule), SPANS_SCHEMA),
            word_windows,
        ]
    )
    # Spans flagged ``seen`` within their block are known duplicates, so salt them to avoid skew. A very common
    # passage then sends one row per block to its task instead of one per document.
    salt = F.when(F.col("seen"), F.hash("doc", "version", "start"))
    hash_window = Window.partitionBy("high", "low", salt).orderBy(
        "doc", "version", "start"
    )
    duplicates = spans.withColumn("rank", F.rank().over(hash_window)).filter(
        "seen OR rank > 1"
    )
    return union_by_name([duplicates, segments.filter("repeated")]).select(
        "doc", "version", "start", "stop"
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy("doc", "version").orderBy("start", "stop")
    max_stop = F.max("stop").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("opens", F.col("start") > max_stop).withColumn(
        "cut", F.count_if("opens").over(doc_window)
    )
    merged = numbered.groupBy("doc", "version", "cut").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged.groupBy("doc", "version").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(text))
    return F.array_join(
        F.zip_with(
            starts, stops, lambda start, stop: text.substr(start + 1, stop - start)
        ),
        "",
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from each ``text`` all spans that occur earlier in the same text or under a lower ``doc_id``.

    Spans are compared by their words, ignoring whitespace differences. All rows are kept, even if the text
    becomes empty. ``n_chars`` is set to the new length, ``removed`` lists the removed ranges as ``start`` and
    ``stop`` code point offsets into the original text, and ``removed_chars`` is their total length.

    A null text stays null and has length 0, and a null id sorts last. Duplicate rows are treated as one
    document: they are not deduplicated against each other and get the same result.
    """
    joined = join_results(
        docs, _merge_overlapping_spans(_find_repeated_spans(docs, rule)), document_key()
    )
    text = F.col("text")
    removed = F.coalesce("removed", F.array().cast(CUTS_SCHEMA))
    updates = {
        "text": F.when(F.size(removed) > 0, _remove_spans(text, removed)).otherwise(
            text
        ),
        "removed": removed,
        "removed_chars": F.aggregate(
            removed,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x["stop"] - x["start"],
        ),
    }
    return joined.withColumns(updates).withColumn(
        "n_chars", F.length(text_or_empty()).cast("bigint")
    )


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Apply ``remove_repeated_spans``, drop the documents it leaves without words, and keep the input columns."""
    packed = pack_rows(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduped = remove_repeated_spans(packed, rule).filter(
        (F.col("removed_chars") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.col("n_chars"))
    return deduped.select(row.alias("row")).select("row.*")
