"""Queries that run each operator with production settings on a full table from a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) for a
subset of the documents, and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxbeat.llm import bpe
from rxbeat.llm.classifier import Classifier, train_classifier, with_score
from rxbeat.llm.corpus import is_held_out, read_table
from rxbeat.llm.html_text import extract_text
from rxbeat.llm.kneser_ney import train_language_model
from rxbeat.llm.language import identify_language, train_dictionaries
from rxbeat.llm.minhash import MinHash, near_duplicate_classes
from rxbeat.llm.mixing import Mix, MixConfig
from rxbeat.llm.quality_rules import evaluate_quality
from rxbeat.llm.sharding import write_shards
from rxbeat.llm.substrings import remove_repeated_spans
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.sources.folders import Location

# Set below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = [3, 1, 2]
MIX_CONFIG = MixConfig(volume=1.5, max_repeats=2)


def train_quality_classifier(spark: SparkSession, folder: Location) -> Classifier:
    """Train a classifier on ``labels.quality``, excluding the held-out documents."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    examples = labels.select("doc_id", F.col("quality").alias("label"))
    return train_classifier(read_table(spark, folder, "documents"), examples)


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Build a mix that assigns ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = (
        F.row_number().over(unpartitioned_window().orderBy(F.asc_nulls_last("source")))
        - 1
    )
    weights = (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(SOURCE_WEIGHTS)[source_index % len(SOURCE_WEIGHTS)])
    )
    return Mix(docs, weights, MIX_CONFIG)


def token_round_trip(
    spark: SparkSession, folder: Location, rank_file: Location | None = None
) -> DataFrame:
    """Encode and decode every document, returning the token count and digests of the token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, folder, "documents"), bpe.read_ranks(rank_file)
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_passages(spark: SparkSession, folder: Location) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document's remaining text and removed spans."""
    deduplicated = remove_repeated_spans(read_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "text", "n_chars", "removed_chars", "removed")


def document_shards(
    spark: SparkSession, folder: Location, target: Location | None = None
) -> DataFrame:
    """Write the documents to size-bounded shards and return each stored document with its shard."""
    release = write_shards(read_table(spark, folder, "documents"), target)
    shards = release.read("shards")
    stored_docs = release.read("documents").select("doc_id", "n_bytes", "shard_id")
    return stored_docs.join(shards, "shard_id").select(
        "doc_id", "n_bytes", *shards.columns
    )


def source_mix(spark: SparkSession, folder: Location) -> DataFrame:
    """Plan a source-weighted mix of 1.5 times the corpus size, sampling each word at most twice."""
    return build_weighted_mix(read_table(spark, folder, "documents")).plan()


def quality_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Score every document's quality and flag the documents held out from training."""
    scored = with_score(
        read_table(spark, folder, "documents"), train_quality_classifier(spark, folder)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, folder: Location) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 80%."""
    return near_duplicate_classes(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def page_texts(spark: SparkSession, folder: Location) -> DataFrame:
    """Extract the article text from every web page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, folder: Location) -> DataFrame:
    """Predict each document's language with its margin as the score, setting ``rejected`` if the margin is too low."""
    docs = read_table(spark, folder, "documents")
    return identify_language(
        docs, train_dictionaries(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("detected_lang") != F.col("best_lang")).alias("rejected"),
    )


def quality_verdicts(spark: SparkSession, folder: Location) -> DataFrame:
    """Evaluate every document using the base rules and a language model trained on the same corpus."""
    docs = read_table(spark, folder, "documents")
    return evaluate_quality(docs, train_language_model(docs))
