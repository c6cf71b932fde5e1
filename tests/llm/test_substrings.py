"""Tests that substring deduplication removes repeated spans, keeping the first occurrence and all other text."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from rxbeat.llm import substrings
from rxbeat.llm.substrings import (
    SpanRule,
    drop_repeated_spans,
    remove_repeated_spans,
    find_sentence_boundaries,
)
from tests.compare import collect_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, create_corpus


def deduplicate_brute_force(texts: list[str], rule: SpanRule) -> list[str]:
    """Remove repeated sentence spans, checking every span that meets the length threshold, not only the shortest."""
    seen, results = set(), []
    for text in texts:
        boundaries = find_sentence_boundaries(text, rule.long_words)
        sentences, removed_indices = [
            text[start:stop] for start, stop in pairwise(boundaries)
        ], set()
        for start, stop in combinations(range(len(boundaries)), 2):
            span = tuple(tuple(sentence.split()) for sentence in sentences[start:stop])
            word_count = sum(map(len, span))
            if (
                word_count >= rule.long_words
                or word_count >= rule.words
                and len(span) >= rule.sentences
            ):
                removed_indices.update(range(start, stop) if span in seen else ())
                seen.add(span)
        results.append(
            text[: boundaries[0]]
            + "".join(s for n, s in enumerate(sentences) if n not in removed_indices)
        )
    return results


def collect_deduplicated_texts(docs, rule=SpanRule()):
    return [
        row.text
        for row in remove_repeated_spans(docs, rule).orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 1000)])
def test_matches_brute_force_on_small_sentence_pool(at_scale, rule):
    generator = TextGenerator(3)
    rng = random.Random(3)
    sentence_pool = [generator.sentence(count) for count in (1, 2, 5, 9, 14, 22, 45)]
    texts = [
        "".join(
            s + rng.choice([" ", "\n", "  "])
            for s in rng.choices(sentence_pool, k=n % 14)
        )
        for n in range(80)
    ]
    assert collect_deduplicated_texts(
        create_corpus(at_scale, texts).repartition(5), rule
    ) == deduplicate_brute_force(texts, rule)


def test_removes_entire_shared_passage_and_keeps_short_phrases(spark):
    generator = TextGenerator(lang="south")
    passage = generator.prose(9)
    unique = [
        f"{generator.prose(3)} Yes. No. Thanks. {generator.prose(3)}" for _ in range(4)
    ]
    texts = [
        f"{unique[0]}\n{passage}",
        f"🙂 {unique[1]}\n{passage.replace(' ', '  ')}\n{unique[2]}",
        unique[3],
        passage,
    ]
    rows = (
        remove_repeated_spans(create_corpus(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [
        texts[0],
        f"🙂 {unique[1]}\n{unique[2]}",
        unique[3],
        "",
    ]
    assert [row.n_chars + row.removed_chars for row in rows] == list(map(len, texts))
    assert rows[1].removed == [(len(unique[1]) + 3, len(texts[1]) - len(unique[2]))]
    assert collect_by_key(
        drop_repeated_spans(create_corpus(spark, texts)), "doc_id", "n_chars"
    ) == {row.doc_id: len(row.text) for row in rows[:3]}


def test_detects_repeated_passage_in_unpunctuated_text(spark):
    generator = TextGenerator(5)
    passage, *unique = (" ".join(generator.words(80)) for _ in range(5))
    texts = [f"{unique[0]} {passage} {unique[1]}", f"{unique[2]} {passage} {unique[3]}"]
    first, second = collect_deduplicated_texts(create_corpus(spark, texts))
    assert (
        first == texts[0]
        and second.startswith(unique[2])
        and second.endswith(unique[3])
    )
    assert len(second.split()) <= 3 * 80 - 50


@pytest.mark.parametrize("length", [50, 51])
def test_removes_passage_over_fifty_words_regardless_of_sentence_boundaries(
    at_scale, length
):
    generator = TextGenerator(9, "south")
    texts = []
    expected = []
    for i in range(40):
        passage = f"{generator.sentence(17)} {generator.sentence(17)} {' '.join(generator.words(length - 34))}"
        for copy_index, separator in enumerate([" ", "  ", "\u00a0"]):
            prefix = f"🙂 before{i}-{copy_index} "
            suffix = f"after{i}-{copy_index}."
            texts.append(f"{prefix}{passage.replace(' ', separator)} {suffix}")
            expected.append(
                prefix + suffix if copy_index and length > 50 else texts[-1]
            )
    assert (
        collect_deduplicated_texts(create_corpus(at_scale, texts).repartition(3))
        == expected
    )


@pytest.mark.parametrize(("window", "partitions"), [(51, 1), (51, 5), (9, 3)])
def test_windows_match_brute_force_on_overlapping_and_periodic_texts(
    at_scale, window, partitions
):
    rng, seen, expected = random.Random(4), set(), []
    word_lists = [
        TextGenerator(4).words(600),
        TextGenerator(5).words(600),
        ["buy"] * 200,
        TextGenerator(6).words(7) * 30,
    ]

    def sample_span() -> list[str]:
        words = rng.choice(word_lists)
        return words[rng.randrange(len(words)) :][: rng.randint(20, 90)]

    texts = [[word for _ in range(i % 4) for word in sample_span()] for i in range(80)]
    for words in texts:
        removed_indices = set()
        for start in range(len(words) - window + 1):
            span = tuple(words[start : start + window])
            removed_indices.update(range(start, start + window) if span in seen else ())
            seen.add(span)
        expected.append(
            [word for pos, word in enumerate(words) if pos not in removed_indices]
        )
    docs = create_corpus(at_scale, [" ".join(words) for words in texts]).repartition(
        partitions
    )
    assert [
        text.split()
        for text in collect_deduplicated_texts(docs, SpanRule(1, 1000, 1000, window))
    ] == expected


def test_passage_in_every_document_is_kept_once(at_scale):
    passage = TextGenerator().prose(8)
    assert (
        collect_deduplicated_texts(
            create_corpus(at_scale, [passage] * 500).repartition(7)
        )
        == [passage] + [""] * 499
    )


def test_edge_case_texts_are_unchanged(spark):
    assert (
        collect_deduplicated_texts(create_corpus(spark, EDGE_CASE_TEXTS * 2))
        == EDGE_CASE_TEXTS * 2
    )


def test_identical_rows_keep_their_text_and_null_ids_rank_last(spark):
    passage = TextGenerator().prose(8)
    for partitions in (1, 3):
        result = remove_repeated_spans(
            create_corpus(spark, [passage] * 3, doc_id=[None, 4, 4]).coalesce(
                partitions
            )
        )
        assert result.orderBy("doc_id").select("doc_id", "text").collect() == [
            (None, ""),
            (4, passage),
            (4, passage),
        ]


def test_overlapping_duplicate_windows_in_a_block_merge_into_one_row():
    # Synthetic text consisting of a single repeated word.
    text = "buy " * 500
    block = pa.record_batch(
        {
            "doc": [1],
            "version": [1],
            "text": [text],
            "starts": [[0]],
            "stops": [[len(text)]],
        }
    )
    rows = substrings._extract_word_windows(block, 51)
    assert list(zip(rows["start"], rows["stop"], rows["seen"], strict=True)) == [
        (0, 204, False),
        (4, 2000, True),
    ]
