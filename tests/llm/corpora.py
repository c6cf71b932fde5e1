"""Small test corpora. All words, low-quality text and malformed strings are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rxbeat.definitions import build_definition_sql
from rxbeat.llm.corpus import WORD_PATTERN

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en".split(),
    "south": "ción ña ez ado llo ue ja mi rr os ó ci".split(),
    "east": "ко ва ли ны ст ра же до пр ую ще бы".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", "Two words"]
EDGE_CASE_TEXTS += ["a\x00b \x1c\x85 c d", "🙂 é 𝒱 日本語。", "... 42 ###"]
# Names that collide with the operators' output or intermediate columns, plus some that need escaping.
CONFLICTING_COLUMNS = {
    "token_ids",
    "removed",
    "shard_id",
    "Score",
    "fingerprint",
    "margin",
    "perplexity",
    "label",
    "size",
}
CONFLICTING_COLUMNS |= {
    "count",
    "doc",
    "version",
    "row",
    "repeat",
    "origin",
    "copies",
    "slot",
    "node",
    "group",
    "cut",
    "a.b",
    "`",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


class TextGenerator:
    """Generates text in a synthetic language whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int = 0, lang: str = "north"):
        rng = random.Random(lang)
        self.lexicon = [
            "".join(rng.choices(SYLLABLES[lang], k=1 + min(rank // 6, 3)))
            for rank in range(3000)
        ]
        self.weights = [1 / rank for rank in range(1, len(self.lexicon) + 1)]
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.lexicon, self.weights, k=count)

    def sentence(self, num_words: int = 10) -> str:
        return " ".join(self.words(num_words)).capitalize() + "."

    def prose(self, num_sentences: int = 12) -> str:
        return " ".join(
            self.sentence(self.random.randint(4, 16)) for _ in range(num_sentences)
        )

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.random.randrange(10**9)}"
        return " ".join(words)

    def junk(self) -> str:
        words = self.words(self.random.randint(60, 120))
        variants = (
            " ".join(word.upper() + "!!" for word in words),
            " | ".join(words),
            " ".join(word + 3 * self.random.choice("#*$%&") for word in words),
            " ".join(word for word in words[:6] for _ in range(20)),
        )
        return self.random.choice(variants)


def documents(texts: Sequence[str | None], **columns: Sequence) -> pa.Table:
    """Build a documents table, defaulting to sequential ids from 0 and a single language and source."""
    base = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["north"] * len(texts),
        "source": ["web"] * len(texts),
    }
    values = base | {"n_chars": [len(text or "") for text in texts]} | columns
    types = {
        name: pa.int64() if name in ("doc_id", "n_chars") else pa.string()
        for name in values
    }
    return pa.table(
        {name: pa.array(column, types[name]) for name, column in values.items()}
    )


def create_corpus(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    return spark.createDataFrame(documents(texts, **columns))


def write_tables(
    folder: Path, docs: pa.Table, quality: dict[int, int | None] | None = None
) -> Path:
    """Write the documents, their labels and one HTML page per document as Parquet tables in a folder."""
    quality = quality or {}
    labels = {
        "doc_id": pa.array(quality.keys(), pa.int64()),
        "quality": pa.array(quality.values(), pa.int32()),
    }
    html = pa.array(
        [text and f"<p>{text}" for text in docs["text"].to_pylist()], pa.string()
    )
    pages = {"page_id": docs["doc_id"], "url": docs["source"], "html": html}
    for name, table in {
        "documents": docs,
        "labels": pa.table(labels),
        "pages": pa.table(pages),
    }.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def run_reference_query(docs: pa.Table, name: str) -> pa.Table:
    """Run the named SQL definition against the given documents in DuckDB."""
    with duckdb.connect() as conn:
        conn.register("documents", docs)
        return conn.sql(build_definition_sql(name)).to_arrow_table()


def create_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Create a corpus with edge-case and very long texts, nulls, duplicate rows and ids, and ``CONFLICTING_COLUMNS``."""
    generator = TextGenerator(7)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.prose(5000),
        "x" * 100_000,
        *[generator.prose()] * 4,
    ]
    ids = [None, *range(1, len(texts) - 4), 50, 50, None, 1]
    labels = [None if n % 3 else "north" for n in range(len(texts) - 4)] + ["north"] * 4
    extra = dict.fromkeys(sorted(CONFLICTING_COLUMNS), ["mine"] * len(texts))
    return create_corpus(
        spark,
        texts,
        doc_id=ids,
        lang=labels,
        source=labels,
        n_chars=[None] * len(texts),
        **extra,
    )
