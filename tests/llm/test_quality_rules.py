"""Tests for the language model against a reference, text statistics against SQL, and perplexity band filtering."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rxbeat.llm import counting
from rxbeat.llm.kneser_ney import FALLBACK_DISCOUNTS, train_language_model
from rxbeat.llm.perplexity import WORDS_PER_SYMBOL, with_perplexity
from rxbeat.llm.queries import quality_verdicts
from tests.compare import assert_same_rows, get_query_plan, collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_corpus,
    run_reference_query,
    documents,
    write_tables,
)


class ReferenceKneserNey:
    """Dict-based reference implementation of interpolated modified Kneser-Ney for a single language."""

    def __init__(self, texts: list[str], order: int, min_count: int):
        self.order, self.min_count = order, min_count
        self.seen = Counter(token for text in texts for token in self.tokens(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[1] and n[k]
            ]
            self.discounts[length] = (
                estimates
                if len(estimates) == 3 and n[4] and min(estimates) > 0
                else FALLBACK_DISCOUNTS
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def tokens(text: str) -> list[str]:
        return re.findall(r"\w+|\S", text.lower())

    def grams(self, text: str) -> list[tuple[str, ...]]:
        tokens = [
            token if self.seen[token] > 1 else "<rare>" for token in self.tokens(text)
        ]
        padded = ["<s>"] * (self.order - 1) + tokens + ["</s>"]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(tokens) + 1)
        ]

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (sum(count > 1 for count in self.seen.values()) + 2)
        counts = self.followers[ngram[:-1]]
        min_count = self.min_count if len(ngram) > 1 else 1
        total = counts.total()
        discounts = self.discounts[len(ngram)]
        discounted = {
            token: (n - discounts[min(n, 3) - 1]) / total
            for token, n in counts.items()
            if n >= min_count
        }
        return discounted.get(ngram[-1], 0) + (
            1 - sum(discounted.values())
        ) * self.probability(ngram[1:])

    def perplexity(self, text: str, backoff: int = 0) -> float:
        num_rare = 1 + sum(count == 1 for count in self.seen.values())
        ngrams = [ngram[backoff:] for ngram in self.grams(text)]
        log_probs = [
            math.log(
                self.probability(ngram) / (num_rare if ngram[-1] == "<rare>" else 1)
            )
            for ngram in ngrams
        ]
        word_count = 1 + sum(
            1 if token.isalnum() else WORDS_PER_SYMBOL for token in self.tokens(text)
        )
        return math.exp(-sum(log_probs) / word_count)


@pytest.mark.parametrize(
    ("order", "min_count", "max_entries"), [(3, 1, 10**6), (3, 2, 300), (2, 3, 0)]
)
def test_perplexity_matches_reference_regardless_of_model_overflow(
    at_scale, order, min_count, max_entries
):
    generators = {"north": TextGenerator(1), None: TextGenerator(1, "south")}
    training = {
        lang: [generator.prose(4) for _ in range(60)]
        for lang, generator in generators.items()
    }
    langs = [lang for lang, texts in training.items() for _ in texts]
    training_docs = create_corpus(at_scale, sum(training.values(), []), lang=langs)
    model = train_language_model(training_docs, order, min_count, max_entries)
    assert len(model.hashes) <= max_entries

    cases = [
        (lang, text)
        for lang in generators
        for text in (training[lang][0], generators[lang].prose(3), "Zzz, qq!")
    ]
    reference_models = {
        lang: ReferenceKneserNey(training[lang], order, min_count)
        for lang in generators
    }
    expected = [
        reference_models[lang].perplexity(text, backoff)
        for lang, text in cases
        for backoff in (0, 1)
    ]
    cases += [("west", "A language without a model."), ("north", None), ("north", " ")]
    docs = create_corpus(
        at_scale, [text for _, text in cases], lang=[lang for lang, _ in cases]
    )
    scored = with_perplexity(docs.union(docs), model)
    assert ("Join" in get_query_plan(scored)) == (max_entries < 10**6)
    rows = (
        scored.orderBy("doc_id")
        .select("perplexity", "backoff_perplexity")
        .collect()[::2]
    )
    actual = [value for row in rows for value in row]
    assert (actual[:-6], actual[-6:]) == (pytest.approx(expected, rel=1e-5), [None] * 6)


@pytest.mark.parametrize("max_entries", [10**6, 1000])
def test_word_seen_twice_is_not_pruned_in_large_corpus(at_scale, max_entries):
    generator = TextGenerator(4)
    training = [
        *(generator.prose(100) for _ in range(550)),
        "Quince jam.",
        "Quince jam.",
    ]
    reference_model = ReferenceKneserNey(training, 3, 2)
    assert reference_model.seen.total() > 500_000
    model = train_language_model(create_corpus(at_scale, training), 3, 2, max_entries)
    assert model.vocabulary.common[0] == sum(
        count > 1 for count in reference_model.seen.values()
    )
    assert len(model.vocabulary.hashes) <= max_entries

    texts = ["Quince jam.", "Zzz qq.", generator.prose(3)]
    actual = [
        row.perplexity
        for row in with_perplexity(create_corpus(at_scale, texts), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == pytest.approx(
        [reference_model.perplexity(text) for text in texts], rel=1e-5
    )
    assert actual[0] < actual[1]


def test_composite_keys_are_counted_exactly_at_any_bit_width():
    rng = random.Random(6)
    key_values = [0, 1, 2**18, 2**18 + 1, 2**40, 2**64 - 1]
    blocks = [
        [(0, *rng.choices(key_values, k=3)) for _ in range(size)]
        for size in (1, 300, 500)
    ]
    runs = [
        counting.partition_counts(
            counting.count_keys(np.array(block, np.uint64).T), 3, grouped=True
        )
        for block in blocks
    ]
    keys, counts = counting._total(
        run for block_runs in runs for run in block_runs["run"]
    )
    assert list(zip(map(tuple, keys.T.tolist()), counts, strict=True)) == sorted(
        Counter(sum(blocks, [])).items()
    )


def test_packed_runs_sum_to_exact_counts_with_frequent_flushes(at_scale, monkeypatch):
    def extract_keys(block):
        return np.array(
            [int(word) for text in block["text"].to_pylist() for word in text.split()],
            np.uint64,
        )

    def to_columns(key_counts):
        return {"key": list(map(str, key_counts[0])), "n": key_counts[1]}

    monkeypatch.setattr(counting, "KEYS_AT_ONCE", 10)
    monkeypatch.setattr("rxbeat.llm.blocks.BLOCK_BYTES", 100)
    rng = random.Random(5)
    keys = [0, 2**64 - 1, *(rng.getrandbits(bits) for bits in range(1, 65))]
    texts = [" ".join(map(str, rng.choices(keys, k=n % 20))) for n in range(200)]
    runs = counting.build_count_runs(create_corpus(at_scale, texts), extract_keys, 3)
    totals = counting.reduce_shards(runs, to_columns, "key string, n bigint")
    assert collect_by_key(totals, "key", "n") == Counter(" ".join(texts).split())


def test_keeps_prose_and_rejects_on_both_perplexity_bounds_and_base_rules(
    spark, tmp_path
):
    north = TextGenerator(2)
    south = TextGenerator(2, "south")
    rng = random.Random(2)
    unique_words = [f"w{n}" for n in range(50)]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a b\n\na b\n \n \na b \na b\r\n<a> & #1",
        "x x x x",
        " ".join(unique_words[:49]),
    ]
    edge_cases += [
        " ".join(unique_words[:repeated] * 2 + north.words(60 - 2 * repeated))
        for repeated in (15, 16)
    ]
    rejected = {
        "too easy": " ".join(rng.choices(sorted(set(north.lexicon[:12])), k=80)),
        "padded with signs": " ".join(f"{word}###" for word in north.words(80)),
        "too hard": " ".join("".join(rng.choices("qxzjkvw", k=7)) for _ in range(80)),
        "wrong language": south.prose(),
    }
    texts = [
        *(north.prose(15) for _ in range(150)),
        *(south.prose(15) for _ in range(100)),
        *rejected.values(),
        *edge_cases,
    ]
    docs = documents(
        texts, lang=["north"] * 150 + [None] * 100 + ["north"] * (len(texts) - 250)
    )
    result = quality_verdicts(spark, write_tables(tmp_path, docs))
    assert_same_rows(
        result.select(result.columns[:7]), run_reference_query(docs, "text_statistics")
    )

    rows = sorted(result.collect())
    assert sum(row.kept for row in rows[:250]) >= 240
    low_ppl, *high_ppl = rows[250:254]
    assert not any(row.base_failed or row.kept for row in (low_ppl, *high_ppl))
    assert (
        low_ppl.perplexity
        < low_ppl.band_low
        < low_ppl.band_high
        < min(row.perplexity for row in high_ppl)
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert len({(row.band_low, row.band_high) for row in rows}) == 2


def test_keeps_heavily_duplicated_clean_prose(spark, tmp_path):
    generator = TextGenerator(6)
    texts = [*(generator.prose(15) for _ in range(200)), *[generator.prose(15)] * 30]
    duplicates = (
        quality_verdicts(spark, write_tables(tmp_path, documents(texts)))
        .filter("doc_id >= 200")
        .collect()
    )
    assert [(row.perplexity < row.band_low, row.kept) for row in duplicates] == [
        (True, True)
    ] * 30
