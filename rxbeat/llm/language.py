"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary of sample text. A document is compressed with every
dictionary and assigned the language with the smallest output, unless the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxbeat.llm.arrays import to_utf8_bytes
from rxbeat.llm.blocks import Columns, with_arrow_columns
from rxbeat.llm.corpus import text_or_empty
from rxbeat.sources.scratch import stage

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
DICTIONARY_BYTES = 2**17
MAX_LANGUAGES = 500
# Maximum passage length, which prevents a single document from dominating a dictionary.
PASSAGE_CHARS = 128
# Compress text in chunks of this size. Longer inputs would match their own content instead of the dictionary.
CHUNK_BYTES = 2048
COMPRESSION_LEVEL = 5
# Padding makes even a single word compressible. Otherwise it would be stored raw, at the same size for all languages.
PADDING = bytes(32)
LETTERS_ONLY_TABLE = bytes(
    value if value > 127 or chr(value).isalpha() else ord(" ") for value in range(256)
)
MIN_MARGIN = 0.02


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize to lowercase, space-delimited words, dropping ASCII digits and symbols, which carry little signal."""
    return [
        b" ".join([b"", *text.translate(LETTERS_ONLY_TABLE).split(), b""])
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]


def train_dictionaries(
    docs: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES, seed: int = 0
) -> dict[str, bytes]:
    """Build a dictionary of about ``dictionary_bytes`` for each ``lang``, most frequent language first.

    Documents are sampled using ``seed``. Rows whose language is null or ``und``, or whose text has no letters,
    are ignored. Passages repeated in the sample, such as licences, are deduplicated and used last.
    """
    labeled_df = docs.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(LETTER_PATTERN)
    )
    labeled_df = labeled_df.select(
        "lang",
        "text",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**62)).alias("draw"),
    )
    # Sample about one document per dictionary passage, using a hash threshold to avoid a sort.
    doc_count = F.approx_count_distinct("draw")
    threshold = F.greatest(
        F.ceil(F.least(dictionary_bytes / PASSAGE_CHARS / doc_count, F.lit(1)) * 2**62),
        F.min("draw"),
    )
    thresholds_df = stage(
        labeled_df.groupBy("lang").agg(
            threshold.alias("cut"), doc_count.alias("documents")
        )
    )
    if thresholds_df.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sampled_df = labeled_df.join(F.broadcast(thresholds_df), "lang").filter(
        "draw <= cut"
    )
    langs_by_frequency = [
        row.lang
        for row in thresholds_df.orderBy(F.desc("documents"), "lang").take(
            MAX_LANGUAGES
        )
    ]

    passages = F.regexp_extract_all(
        F.lower("text"), F.lit(rf"[^\n]{{1,{PASSAGE_CHARS}}}"), 0
    )
    passage_counts_df = (
        sampled_df.select("lang", F.explode(passages).alias("passage"))
        .groupBy("lang", "passage")
        .count()
    )
    window = Window.partitionBy("lang").orderBy(
        "count", F.xxhash64(F.lit(seed), "passage"), "passage"
    )
    cumulative_df = passage_counts_df.withColumn(
        "filled", F.sum(F.octet_length("passage") + 1).over(window)
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("filled", "passage")))["passage"], " "
    )
    text_by_lang = dict(
        cumulative_df.filter(F.col("filled") <= dictionary_bytes)
        .groupBy("lang")
        .agg(content)
        .collect()
    )
    return {
        lang: _normalize_texts(pa.array([text_by_lang[lang]]))[0]
        for lang in langs_by_frequency
        if lang in text_by_lang
    }


def compressed_sizes(texts: list[bytes], dictionary: bytes) -> list[int]:
    """Return the compressed size in bytes of each full text, using a raw-content dictionary."""
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(dictionary),
        min_match=4,
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return [
        sum(
            len(compress(text[start : start + CHUNK_BYTES] + PADDING))
            for start in range(0, len(text), CHUNK_BYTES)
        )
        for text in texts
    ]


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``best_lang``, its ``margin`` and the prediction ``detected_lang``, based only on the full ``text``.

    The margin is the best language's reduction in compressed size relative to the runner-up, from 0 to 1. It is 1
    if there is only one dictionary. Below ``min_margin`` the prediction is ``und``. Ties go to the earlier dictionary.
    The result is ``und`` with margin 0 if the text is null or has no letters, or if there are no dictionaries.
    """
    languages = list(dictionaries)
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )

    def classify_batch(texts: pa.Array) -> Columns:
        normalized_texts = _normalize_texts(texts)
        sizes = np.full((len(languages) + 2, len(texts)), np.inf)
        for language_id, dictionary in enumerate(dictionaries_bc.value):
            sizes[language_id] = compressed_sizes(normalized_texts, dictionary)
        is_classifiable = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(languages)
        best_size, runner_up_size = np.sort(sizes, axis=0)[:2]
        margin = 1 - np.divide(
            best_size, runner_up_size, out=np.ones(len(texts)), where=is_classifiable
        )
        best_language_ids = np.where(
            is_classifiable, sizes.argmin(axis=0), len(languages)
        )
        return {
            "best_lang": pa.array([*languages, UNDETERMINED]).take(best_language_ids),
            "margin": margin,
        }

    scored_df = with_arrow_columns(
        docs, classify_batch, "best_lang string, margin double", text_or_empty()
    )
    detected_lang = F.when(F.col("margin") >= min_margin, F.col("best_lang")).otherwise(
        UNDETERMINED
    )
    return scored_df.withColumn("detected_lang", detected_lang)
