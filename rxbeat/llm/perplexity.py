"""Score texts with a Kneser-Ney model.

A text's log probability is a sum of model entries, so each entry can be added where it is stored: entries in
the sorted broadcast arrays in the text's own partition, and entries in any overflow tables in their shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxbeat.functions.arithmetic import sum_if
from rxbeat.llm.blocks import Columns, arrow_struct_column, iter_text_blocks
from rxbeat.llm.corpus import join_results, document_key, alias_columns, text_or_empty
from rxbeat.llm.entries import PartialSums, sum_entries
from rxbeat.llm.kneser_ney import (
    RARE,
    LanguageModel,
    Vocabulary,
    ngram_language_ids,
    build_ngrams,
    lookup_ngram_terms,
    tokenize,
    with_overflow_words,
)

# Symbols are easy to predict. Counting them as whole words would make symbol-padded text look fluent.
WORDS_PER_SYMBOL = 0.1
# Per-text sums: the length in words, and the top-order and lower-order terms of the log probability.
SUM_NAMES = ("words", "top", "lower")


def _compute_partial_sums(
    texts: pa.Array,
    langs: pa.Array,
    listed: pa.Array,
    words: Broadcast,
    entries: list[Broadcast],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute per-text partial sums from the broadcast entries.

    Return a matrix with one row per name in ``SUM_NAMES``, then the flat matrix indices and the hashes of the
    unresolved lookups. The sums are 0 for a text whose language is not in the model.
    """
    vocabulary = Vocabulary(*words.value)
    num_texts = len(texts)
    tokens = tokenize(texts, langs, vocabulary.languages)
    keys, rows = build_ngrams(tokens, vocabulary, listed, len(entries))
    is_known_lang = ngram_language_ids(keys) < len(vocabulary.languages)
    keys = keys.compress(is_known_lang, -1)
    rows = rows[is_known_lang]
    lang_ids = ngram_language_ids(keys)
    lengths = np.bincount(rows, minlength=num_texts)
    log_uniform = (
        vocabulary.log_uniform()[lang_ids]
        - (keys[-1] == RARE) * np.log1p(vocabulary.rare)[lang_ids]
    )
    sums = np.zeros((len(SUM_NAMES), num_texts))
    unresolved = []
    sums[SUM_NAMES.index("words")] = np.where(
        lengths > 0, lengths - (1 - WORDS_PER_SYMBOL) * tokens.signs, 0
    )
    sums[SUM_NAMES.index("lower")] = np.bincount(rows, log_uniform, num_texts)
    for order, broadcast_entries in enumerate(entries, start=1):
        sum_index = SUM_NAMES.index("top" if order == len(entries) else "lower")
        terms, unresolved_indices, hashes = lookup_ngram_terms(
            keys, order, broadcast_entries
        )
        sums[sum_index] += np.bincount(rows, terms, num_texts)
        unresolved.append((sum_index * num_texts + rows[unresolved_indices], hashes))
    return sums, *map(np.concatenate, zip(*unresolved, strict=True))


def _perplexity_columns(get_sum: Callable[[str], Column]) -> dict[str, Column]:
    log_probs = {
        "perplexity": get_sum("top") + get_sum("lower"),
        "backoff_perplexity": get_sum("lower"),
    }
    return {
        name: F.exp(-F.try_divide(log_prob, get_sum("words")))
        for name, log_prob in log_probs.items()
    }


def with_perplexity(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the per-word ``perplexity`` of each row's full ``text`` under the model for its ``lang``.

    ``backoff_perplexity`` excludes the model's top order. The lower orders count distinct contexts rather
    than occurrences, so it is largely unaffected by duplicates of the text in the training data.
    Both are null for texts without tokens and for languages that are not in the model.
    """
    spark = docs.sparkSession
    text = text_or_empty()
    lang = F.col("lang").cast("string")
    compute_sums = partial(
        _compute_partial_sums,
        words=model.words,
        entries=[table.shared for table in model.entries],
    )

    def compute_local_sums(*columns: pa.Array) -> Columns:
        return dict(zip(SUM_NAMES, compute_sums(*columns)[0], strict=True))

    def iter_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[PartialSums]:
        for block in iter_text_blocks(batches):
            sums, *unresolved = compute_sums(
                block["text"], block["lang"], block["listed"]
            )
            sum_indices, rows = np.indices(sums.shape).reshape(2, -1)
            group_keys = {
                "doc": block["doc"].take(rows),
                "version": block["version"].take(rows),
                "part": sum_indices,
            }
            yield PartialSums(group_keys, sums.ravel(), *unresolved)

    # Every word has an entry, so the vocabulary can overflow only if the entries do.
    if not any(table.overflow_size for table in model.entries):
        schema = ", ".join(f"{name} double" for name in SUM_NAMES)
        totals = arrow_struct_column(
            spark,
            compute_local_sums,
            schema,
            text,
            lang,
            F.array().cast("array<bigint>"),
        )
        return docs.withColumns(_perplexity_columns(totals.getField))

    join_key = document_key() | {"version": F.xxhash64(text, lang)}
    texts = with_overflow_words(
        docs.select(*alias_columns(join_key), lang, text.alias("text")),
        model.words,
        model.overflow_words,
    )
    totals = sum_entries(
        texts,
        iter_partial_sums,
        "doc bigint, version bigint, part tinyint",
        model.entries,
    )
    perplexities = _perplexity_columns(
        lambda name: sum_if(F.col("part") == SUM_NAMES.index(name), "value")
    )
    return join_results(
        docs, totals.groupBy(*join_key).agg(*alias_columns(perplexities)), join_key
    )
