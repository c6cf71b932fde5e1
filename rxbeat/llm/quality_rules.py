"""Filter documents by length, repetition and per-language perplexity bounds.

Perplexity is bounded on both sides: text stuffed with a few common words scores too low, while gibberish, menus
and text in the wrong language score too high. A model trained on the corpus also memorizes heavily duplicated text.
That is not a quality problem, and deduplication will keep one copy, so such text is evaluated without the top order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxbeat.llm.arrays import Words, run_start_mask, mix64, split_words, to_utf8_bytes
from rxbeat.llm.blocks import Columns, arrow_struct_column
from rxbeat.llm.corpus import text_or_empty
from rxbeat.llm.kneser_ney import LanguageModel
from rxbeat.llm.perplexity import with_perplexity
from rxbeat.operators.combine import join_null_safe
from rxbeat.operators.quantiles import compute_quantiles
from rxbeat.sources.scratch import stage

SYMBOLS = b"#*$%&|<>"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Maps each band (accepted perplexity range) to the column it applies to.
BAND_COLUMNS = {"band": "perplexity", "backoff_band": "backoff_perplexity"}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the width of the perplexity bands.

    A language's band is computed from the log perplexities of its documents that pass the base rules. It extends
    beyond the quartiles by ``fence`` interquartile ranges, and by at least a factor of ``min_reach`` in perplexity.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 1.5
    min_reach: float = 1.5


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a trigram occurring more than once in that text."""
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    head_keys = words.rows[starts] << 32 | words.codes[starts]
    tail_keys = words.codes[starts + 1].astype(np.int64) << 32 | words.codes[starts + 2]
    order = np.argsort(mix64(head_keys).view(np.int64) ^ tail_keys)
    is_duplicate = ~run_start_mask(head_keys[order], tail_keys[order])
    is_covered = np.zeros(len(words.rows), bool)
    is_covered[
        starts[order[is_duplicate | np.roll(is_duplicate, -1)], None] + np.arange(3)
    ] = True
    return np.bincount(words.rows[is_covered], minlength=len(words.counts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_statistics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    encoded_texts = to_utf8_bytes(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(words.rows, word_lengths, len(texts)).astype(
            np.int64
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded_texts],
        "n_repeat_words": _count_repeated_trigram_words(words),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics for each row's full ``text``, all 0 for null text. Words are split on ASCII whitespace.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters from
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated trigram).
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS)
    stats = arrow_struct_column(
        docs.sparkSession, _compute_statistics, schema, text_or_empty()
    )
    return docs.withColumns({name: stats[name] for name in STATISTIC_COLUMNS})


def compute_perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the ``_low`` and ``_high`` bounds of each band in ``BAND_COLUMNS`` per ``lang``."""
    # Rounding keeps the histogram small regardless of the number of documents.
    log_perplexities = metrics.select(
        "lang",
        *(
            F.round(F.log(column), 3).alias(band)
            for band, column in BAND_COLUMNS.items()
        ),
    )
    quantile_specs = {
        f"{band}_q{quartile}": (band, quartile / 4)
        for band in BAND_COLUMNS
        for quartile in (1, 3)
    }

    def compute_bounds(band: str) -> list[Column]:
        q1, q3 = F.col(f"{band}_q1"), F.col(f"{band}_q3")
        margin = F.greatest(rules.fence * (q3 - q1), F.log(F.lit(rules.min_reach)))
        return [
            F.exp(q1 - margin).alias(f"{band}_low"),
            F.exp(q3 + margin).alias(f"{band}_high"),
        ]

    return compute_quantiles(log_perplexities, ["lang"], **quantile_specs).select(
        "lang", *(bound for band in BAND_COLUMNS for bound in compute_bounds(band))
    )


def evaluate_quality(
    docs: DataFrame, model: LanguageModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``with_statistics`` counts, ``base_failed``, ``kept``, perplexities and bands.

    A document is kept if it passes the base rules and its ``perplexity`` is either within the band for its
    ``lang``, or below it with ``backoff_perplexity`` within the backoff band. Null is treated as a separate
    language. Languages that are not in the model have no bands, so only the base rules apply. Every row that
    passes the base rules contributes to the bands, including duplicates.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = ((F.col("n_words") < rules.min_words) | too_repetitive).alias(
        "base_failed"
    )
    metrics = with_perplexity(
        with_statistics(docs.select("doc_id", "lang", "text")), model
    )
    metrics = stage(
        metrics.select(
            "doc_id", *STATISTIC_COLUMNS, base_failed, "lang", *BAND_COLUMNS.values()
        )
    )
    bands = compute_perplexity_bands(metrics.filter("NOT base_failed"), rules)

    def is_in_band(band: str) -> Column:
        return F.col(BAND_COLUMNS[band]).between(
            F.col(f"{band}_low"), F.col(f"{band}_high")
        )

    is_inlier = F.when(
        F.col("perplexity") < F.col("band_low"), is_in_band("backoff_band")
    ).otherwise(is_in_band("band"))
    is_kept = (~F.col("base_failed") & F.coalesce(is_inlier, F.lit(True))).alias("kept")
    # Safe to broadcast: only the model's languages have bands, and there are at most a few hundred.
    joined = join_null_safe(metrics, F.broadcast(bands), ["lang"], "left")
    return joined.select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        is_kept,
        *BAND_COLUMNS.values(),
        *bands.columns,
    )
