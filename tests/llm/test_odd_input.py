"""Tests that every operator handles empty tables, nulls in any column, duplicate rows and conflicting column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxbeat.llm import bpe, queries
from rxbeat.llm.classifier import train_classifier, with_score
from rxbeat.llm.html_text import extract_text
from rxbeat.llm.kneser_ney import train_language_model
from rxbeat.llm.language import identify_language, train_dictionaries
from rxbeat.llm.minhash import near_duplicate_classes
from rxbeat.llm.perplexity import with_perplexity
from rxbeat.llm.quality_rules import evaluate_quality
from rxbeat.llm.sharding import write_shards
from rxbeat.llm.substrings import remove_repeated_spans
from rxbeat.llm.winnowing import with_fingerprints
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_edge_case_corpus,
    documents,
    write_tables,
)

QUERIES = [
    queries.token_round_trip,
    queries.deduplicated_passages,
    queries.document_shards,
    queries.source_mix,
    queries.quality_scores,
    queries.near_duplicates,
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
]


def scored(docs):
    return with_score(
        docs, train_classifier(docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"))
    )


# Each operator with the conflicting columns it overwrites, or None if it does not pass input columns through.
OPERATORS = {
    "encoding": (lambda docs: bpe.encode(docs, bpe.read_ranks()), {"token_ids"}),
    "passages": (remove_repeated_spans, {"removed"}),
    "sharding": (lambda docs: write_shards(docs, None).read("documents"), {"shard_id"}),
    "mixing": (lambda docs: queries.build_weighted_mix(docs).plan(), None),
    "classifier": (scored, {"Score"}),
    "winnowing": (with_fingerprints, {"fingerprint"}),
    "minhash": (near_duplicate_classes, None),
    "html": (lambda docs: extract_text(docs.withColumn("html", F.col("text"))), set()),
    "language": (
        lambda docs: identify_language(docs, train_dictionaries(docs)),
        {"margin"},
    ),
    "perplexity": (
        lambda docs: with_perplexity(
            docs, train_language_model(docs, 2, max_entries=9)
        ),
        {"perplexity"},
    ),
    "rules": (lambda docs: evaluate_quality(docs, train_language_model(docs)), None),
}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, documents([]))).collect() == []


def test_empty_table_has_no_fingerprints(spark):
    assert with_fingerprints(create_edge_case_corpus(spark).limit(0)).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_all_null_input_preserves_row_count(spark, tmp_path, query):
    docs = documents(
        [None] * 2, **dict.fromkeys(["doc_id", "lang", "source", "n_chars"], [None] * 2)
    )
    assert len(query(spark, write_tables(tmp_path, docs, {1: None})).collect()) == 2


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, name):
    operator, overwritten = OPERATORS[name]
    docs = create_edge_case_corpus(spark)
    rows = operator(docs).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row.doc_id) for row in docs.collect()
    )
    if overwritten is not None:
        preserved = [
            {column for column, value in row.asDict().items() if value == "mine"}
            for row in rows
        ]
        assert preserved == [CONFLICTING_COLUMNS - overwritten] * len(rows)
