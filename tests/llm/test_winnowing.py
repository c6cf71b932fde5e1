"""Tests for the winnowing column expressions against a reference implementation and the algorithm's guarantees."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxbeat.llm.winnowing import (
    format_fingerprint,
    jaccard_similarity,
    shared_positions,
    winnow,
    with_fingerprints,
)
from tests.compare import get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, create_corpus, split_words

SPARK_HASH_SEED = 42


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> 64 - bits) % 2**64


def compute_reference_fingerprint(
    text: str | None, k: int, window: int
) -> list[tuple[int, int]]:
    token_hashes = [
        xxh64_intdigest(word.lower().encode(), SPARK_HASH_SEED)
        for word in split_words(text)
    ]
    hashes, state = [], 0
    for pos, token_hash in enumerate(token_hashes):
        state = (
            rotate_left(state, 1)
            ^ token_hash
            ^ (rotate_left(token_hashes[pos - k], k) if pos >= k else 0)
        )
        if pos >= min(k, len(token_hashes)) - 1:
            hashes.append(state - 2**64 * (state >= 2**63))
    windows = [
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window, 0) + 1)
    ]
    selected = {
        min(positions, key=lambda pos: (hashes[pos], -pos))
        for positions in windows
        if positions
    }
    return [(hashes[pos], pos) for pos in sorted(selected)]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 4), (2, 1)])
def test_fingerprints_are_rightmost_minima_of_rolling_hashes(spark, k, window):
    texts_with_ties = [" ".join(random.Random(n).choices("ab", k=n)) for n in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *texts_with_ties,
        "la " * 30,
        TextGenerator().prose(3000),
    ]
    result = with_fingerprints(create_corpus(spark, texts), k, window)
    assert [row.fingerprint for row in result.collect()] == [
        compute_reference_fingerprint(text, k, window) for text in texts
    ]
    assert not re.findall("Python|Exchange", get_query_plan(result))


def test_always_locates_twelve_word_matches_and_ignores_four_word_matches(spark):
    def make_words(prefix, count):
        return [f"{prefix}{n}" for n in range(count)]

    cases = [(start, length) for start in range(40) for length in (4, 12)]
    passages = [make_words(f"shared{start}x", length) for start, length in cases]
    left = [
        " ".join(make_words("l", start) + words + make_words("m", 20))
        for (start, _), words in zip(cases, passages)
    ]
    right = [
        " ".join(make_words("r", 17) + words + make_words("s", 9)).upper()
        for words in passages
    ]
    result = create_corpus(spark, left, other=right).select(
        shared_positions(winnow(F.col("text")), winnow(F.col("other")))
    )
    for (start, length), (positions,) in zip(cases, result.collect(), strict=True):
        assert bool(positions) == (length == 12)
        assert all(start <= position <= start + 7 for position in positions)


def test_jaccard_similarity_reflects_text_overlap(spark):
    generator = TextGenerator()
    first, second, third = (generator.prose(100) for _ in range(3))
    pairs = [
        (first, first.upper()),
        (f"{first} {second}", f"{first} {third}"),
        (first, second),
        (None, ""),
        ("a", ""),
    ]
    docs = create_corpus(
        spark, [pair[0] for pair in pairs], other=[pair[1] for pair in pairs]
    )
    actual = [
        row[0]
        for row in docs.select(
            jaccard_similarity(winnow(F.col("text")), winnow(F.col("other")))
        ).collect()
    ]
    assert actual == [1, pytest.approx(1 / 3, abs=0.05), 0, 1, 0]


def test_supports_character_level_tokens(spark):
    formatted = create_corpus(
        spark, ["日本語の 文章です。", "日本語の文章です。", None]
    ).select(format_fingerprint(winnow(F.col("text"), 3, 2, r"\S")))
    spaced, unspaced, empty = (row[0] for row in formatted.collect())
    assert (spaced, empty) == (unspaced, "")
    assert re.fullmatch(r"\d:[0-9A-F]+( \d:[0-9A-F]+){2,}", unspaced)
