"""From raw documents to a tokenized training mix, in five stages.

Each stage takes a SparkSession, the previous stage's output and the source table directory.
All stages except the last preserve their input columns.

    spark-submit corpus_pipeline.py /data/corpus /data/tokens
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat import build_session, size_shuffles
from rxbeat.llm import bpe
from rxbeat.llm.classifier import filter_by_score
from rxbeat.llm.corpus import read_table, text_or_empty
from rxbeat.llm.minhash import drop_near_duplicates
from rxbeat.llm.queries import (
    MIN_QUALITY_SCORE,
    train_quality_classifier,
    build_weighted_mix,
)
from rxbeat.llm.substrings import drop_repeated_spans
from rxbeat.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled source documents."""
    return filter_by_score(
        docs, train_quality_classifier(spark, sf_dir), MIN_QUALITY_SCORE
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_spans(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source reaches its weighted target."""
    return build_weighted_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids and flag whether they decode to the original text."""
    return bpe.round_trip(docs, bpe.read_ranks()).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty().cast("binary")).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES[:-1]:
        docs = stage(transform(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    spark = build_session()
    size_shuffles(read_table(spark, args.source, "documents"))
    run(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
