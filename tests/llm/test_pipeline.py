"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from rxbeat.llm import bpe
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    create_edge_case_corpus,
    documents,
    write_tables,
)

TEXT_GENERATOR = TextGenerator(8)
SHARED_PASSAGE = TEXT_GENERATOR.prose(8)
CLEAN_TEXTS = [TEXT_GENERATOR.prose(20) for _ in range(60)]
JUNK_TEXTS = [TEXT_GENERATOR.junk() for _ in range(40)]
UNIQUE_TEXTS = [TEXT_GENERATOR.prose(20) for _ in range(2)]
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    TEXT_GENERATOR.edited(CLEAN_TEXTS[1], 2),
    f"{UNIQUE_TEXTS[0]}\n{SHARED_PASSAGE}",
    f"{SHARED_PASSAGE}\n{UNIQUE_TEXTS[1]}",
    SHARED_PASSAGE,
    TEXT_GENERATOR.junk(),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = {doc_id: int(doc_id < len(CLEAN_TEXTS)) for doc_id in range(100)}
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents([*CLEAN_TEXTS, *JUNK_TEXTS, *INJECTED_TEXTS]),
        labels,
    )


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, folder):
    rows = bpe.decode(
        corpus_pipeline.run(spark, str(folder)), bpe.read_ranks()
    ).collect()
    assert {row.doc_id: row.decoded.decode() for row in rows} == dict(
        enumerate(CLEAN_TEXTS)
    ) | {102: INJECTED_TEXTS[2], 103: UNIQUE_TEXTS[1]}
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert len(rows) == pytest.approx(1.5 * 62, abs=3)
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, folder, name, step):
    docs = create_edge_case_corpus(spark)
    result = step(spark, docs, str(folder))
    rows = result.collect()
    assert rows
    if name == corpus_pipeline.STAGES[-1][0]:
        assert [row.lossless for row in rows] == [True] * docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, str(write_tables(tmp_path, documents([])))).collect()
        == []
    )
