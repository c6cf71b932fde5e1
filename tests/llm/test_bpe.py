"""Test that BPE encoding matches tiktoken and that decoding restores the original bytes."""

from __future__ import annotations

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rxbeat.llm import bpe
from rxbeat.llm.queries import token_round_trip
from tests.compare import get_query_plan, collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_corpus,
    documents,
    write_tables,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's   we'll\n\n  <|endoftext|> 1234567 ",
    "-" * 5001,
    "the" * 2000,
    TextGenerator(1, "east").prose(400),
]


def create_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.build_merge_table(ranks), create_tiktoken_encoding(ranks)


@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(st.characters(exclude_categories=["Cn", "Cs"]))))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    merges, reference = encoders
    assert bpe.encode_block(texts, merges).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    tokens=st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=5, max_size=40
    ),
    words=st.lists(st.text("ab", min_size=6, max_size=60), max_size=8),
)
def test_overlapping_and_out_of_order_merges_match_tiktoken(tokens, words):
    vocabulary = [*(bytes([value]) for value in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = create_tiktoken_encoding(ranks)
    assert bpe.encode_block(words, bpe.build_merge_table(ranks)).to_pylist() == list(
        map(reference.encode_ordinary, words)
    )


def test_million_byte_word_is_merged_in_bulk(ranks, encoders):
    assert bpe.encode_block(["a" * 1_000_000], encoders[0]).to_pylist() == [
        [ranks[b"aaaa"]] * 250_000
    ]


def test_encoding_is_independent_of_block_size_and_avoids_shuffle(
    spark, ranks, encoders, monkeypatch
):
    monkeypatch.setattr(bpe, "REPLAY_BYTES", 20)
    encoded = bpe.encode(create_corpus(spark, TEXTS).coalesce(1), ranks)
    assert [row.token_ids for row in encoded.collect()] == [
        encoders[1].encode_ordinary(text or "") for text in TEXTS
    ]
    assert "Exchange" not in get_query_plan(encoded)


def test_round_trip_reports_digests_of_ids_and_bytes(spark, encoders, tmp_path):
    rows = token_round_trip(spark, write_tables(tmp_path, documents(TEXTS))).collect()
    for row, text in zip(sorted(rows), TEXTS, strict=True):
        ids = encoders[1].encode_ordinary(text or "")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        ]
        assert row[1:] == (len(ids), *digests)


def test_decode_returns_null_for_unknown_ids_and_allows_partial_utf8(spark, ranks):
    id_lists = [[ranks[b"a"], ranks[b"\xc3"]], [], None, [-1], [10**6], [0, None]]
    decoded = bpe.decode(
        spark.createDataFrame(enumerate(id_lists), "n int, token_ids array<int>"), ranks
    )
    assert list(collect_by_key(decoded, "n", "decoded").values()) == [
        b"a\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.build_merge_table({b"a": 0})
