"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

Each k-gram of tokens gets a rolling hash, and the minimum of every ``window`` consecutive hashes is kept with its
position. Two texts that share ``k + window - 1`` consecutive tokens are guaranteed to share a fingerprint hash in
that range, and sequences shorter than ``k`` tokens never match. Texts are processed row by row, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxbeat.llm.corpus import WORD_PATTERN

GRAM_TOKENS = 5
WINDOW = 8
FINGERPRINT_SCHEMA = "array<struct<hash: bigint, position: int>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _sliding_reduce(
    items: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of ``width`` items. Shorter arrays are left-padded with zeros.

    ``combine`` merges the values of two adjacent windows, given the width of the second. The width doubles
    with each pass over the array, so a wide window costs little more than a narrow one.
    """

    def merge_windows(
        left: Column, left_width: int, right: Column, right_width: int
    ) -> Column:
        count = F.size(right) - left_width
        slices = F.slice(left, 1, count), F.slice(right, left_width + 1, count)
        return F.zip_with(
            *slices, lambda first, second: combine(first, second, right_width)
        )

    def reduce_windows(padded: Column, length: int) -> Column:
        if length == 1:
            return padded
        if length % 2:
            return merge_windows(
                reduce_windows(padded, length - 1), length - 1, padded, 1
            )
        return _let(
            reduce_windows(padded, length // 2),
            lambda half: merge_windows(half, length // 2, half, length // 2),
        )

    return _let(
        F.concat(F.array_repeat(F.lit(0), width - F.size(items)), items),
        lambda arr: reduce_windows(arr, width),
    )


def _combine_rolling_hashes(earlier: Column, later: Column, steps: int) -> Column:
    """Extend the cyclic polynomial hash ``earlier`` by ``steps`` tokens whose hash is ``later``."""
    return (
        F.shiftleft(earlier, steps)
        .bitwiseOR(F.shiftrightunsigned(earlier, 64 - steps))
        .bitwiseXOR(later)
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Select the minimum hash of each window (rightmost on ties), deduplicated by position."""

    def argmin(left: Column, right: Column, _: int) -> Column:
        return F.when(F.get(hashes, left) < F.get(hashes, right), left).otherwise(right)

    positions = F.array_distinct(
        _sliding_reduce(F.sequence(F.lit(0), F.size(hashes) - 1), window, argmin)
    )
    return F.transform(
        positions,
        lambda pos: F.struct(hashes[pos].alias("hash"), pos.alias("position")),
    )


def winnow(
    text: Column,
    k: int = GRAM_TOKENS,
    window: int = WINDOW,
    token_pattern: str = WORD_PATTERN,
) -> Column:
    """Compute a text's fingerprint: entries of ``hash`` and zero-based token ``position``, in text order.

    Tokens are the lower-cased matches of ``token_pattern``; pass ``\\S`` for character k-grams. A text shorter
    than one window still gets one entry. A null text, or one without tokens, gets an empty fingerprint.
    """
    if not 1 <= k < 64 or window < 1:
        raise ValueError("k must be from 1 to 63 and window at least 1")

    def build_fingerprint(token_hashes: Column) -> Column:
        minima = _let(
            _sliding_reduce(token_hashes, k, _combine_rolling_hashes),
            lambda hashes: _window_minima(hashes, window),
        )
        return F.when(F.size(token_hashes) > 0, minima).otherwise(
            F.array().cast(FINGERPRINT_SCHEMA)
        )

    tokens = F.regexp_extract_all(F.lower(text), F.lit(token_pattern), 0)
    return _let(F.transform(tokens, lambda token: F.xxhash64(token)), build_fingerprint)


def with_fingerprints(
    docs: DataFrame, k: int = GRAM_TOKENS, window: int = WINDOW
) -> DataFrame:
    """Add a ``fingerprint`` column by applying ``winnow`` to the words of ``text``."""
    return docs.withColumn("fingerprint", winnow(F.col("text"), k, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection = F.array_intersect(left["hash"], right["hash"])
    union = F.array_union(left["hash"], right["hash"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the positions in ``left`` whose hash also appears in ``right``, to locate shared passages."""
    return _let(
        F.array_intersect(left["hash"], right["hash"]),
        lambda shared: F.filter(
            left, lambda entry: F.array_contains(shared, entry["hash"])
        )["position"],
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:HASH`` entries, with hashes in hexadecimal."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return F.array_join(entries, " ")
