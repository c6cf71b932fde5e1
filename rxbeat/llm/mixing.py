"""Mix sources by target weight, allocating fixed-size word blocks with the Sainte-Laguë method.

A mix is a sequence of shards. Blocks go to the sources with the highest quotients, target / (2 * allocated
blocks + 1), giving every shard an integer quota per source. Blocks are then selected to fill the quotas. Each
source's documents form a circular sequence in seeded order, which the shards read consecutively from a seeded
starting block. No word is repeated until all have been used, and documents are split only at shard boundaries.

Planning uses only DataFrame operations on word counts; texts are read once and never shuffled. Windows that
put all sources in one task assume the list of sources is small, like the weights table.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxbeat.llm.corpus import (
    WORD_PATTERN,
    join_results,
    document_key,
    alias_columns,
    text_or_empty,
)
from rxbeat.operators.combine import explode_records
from rxbeat.operators.ranking import unpartitioned_window
from rxbeat.session import get_shuffle_partitions
from rxbeat.sources.scratch import stage

SEGMENTS_SCHEMA = "array<struct<shard: bigint, first_word: bigint, words: bigint>>"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, using each word at most ``max_repeats`` times."""

    volume: float = 1.0
    max_repeats: float = 1.0
    block_words: int = 64
    shard_blocks: int = 2**16
    seed: int = 0

    def __post_init__(self):
        if min(self.volume, self.max_repeats, self.block_words, self.shard_blocks) <= 0:
            raise ValueError(
                "volume, max_repeats, block_words and shard_blocks must be positive"
            )


def _document_source_key() -> dict[str, Column]:
    # Wrap the source in a struct to make the join key null-safe.
    return document_key() | {"origin": F.struct("source")}


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing whatever exceeds a source's capacity to the others.

    Sources saturate in order of capacity per unit weight (water-filling). Treating each prefix of that order as
    saturated and splitting the remaining budget gives a candidate level in words per unit weight; the highest applies.
    """
    weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.col("source_size") * config.max_repeats
    asc_window = unpartitioned_window().orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "origin"
    )
    saturated_words = F.coalesce(
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    desc_window = unpartitioned_window().orderBy(
        F.try_divide(capacity, weight).desc_nulls_first(), F.desc("origin")
    )
    budget = F.sum("source_size").over(unpartitioned_window()) * config.volume
    sources = sources.withColumn(
        "level", F.try_divide(budget - saturated_words, F.sum(weight).over(desc_window))
    )
    level = F.coalesce(F.max("level").over(unpartitioned_window()), F.lit(0))
    sources = sources.select(
        "origin", "source_size", F.least(capacity, level * weight).alias("target")
    )
    total_target = F.sum("target").over(unpartitioned_window())
    return sources.select(
        "*",
        F.try_divide("target", total_target).alias("share"),
        F.round(total_target / config.block_words).cast("bigint").alias("all_blocks"),
        F.count_if(F.col("target") > 0).over(unpartitioned_window()).alias("rivals"),
    )


def _allocate_shard_quotas(sources: DataFrame, shard_blocks: int) -> DataFrame:
    """Return each shard's quota per source as the block range [``won_before``, ``won``).

    A Sainte-Laguë allocation never shrinks as the total grows, so a shard's quota is the difference between
    the cumulative allocations at its end and start, and rounding errors do not accumulate. Each source's
    allocation can be bounded to within a few blocks in advance, so only those blocks are ranked by quotient.
    """
    shard_ids = F.sequence(F.lit(0), _div(F.col("all_blocks") - 1, shard_blocks))
    candidates = sources.filter("target > 0 AND all_blocks > 0").withColumn(
        "shard", F.explode(shard_ids)
    )
    cumulative_blocks = F.least((F.col("shard") + 1) * shard_blocks, "all_blocks")
    min_blocks = F.greatest(
        F.floor(F.col("share") * (cumulative_blocks - F.col("rivals") / 2) - 0.5),
        F.lit(0),
    )
    max_blocks = F.ceil(
        F.col("share") * (cumulative_blocks + F.col("rivals") / 2) + 0.5
    )
    shard_window = Window.partitionBy("shard")
    candidates = candidates.withColumns(
        {
            "sure": min_blocks,
            "contested": cumulative_blocks - F.sum(min_blocks).over(shard_window),
        }
    )
    candidates = candidates.withColumn(
        "held", F.explode(F.sequence("sure", max_blocks - 1))
    )
    quotient = F.col("target") / (2 * F.col("held") + 1)
    is_allocated = F.row_number().over(
        shard_window.orderBy(quotient.desc(), "origin")
    ) <= F.col("contested")
    allocated_blocks = F.max("sure") + F.count_if("wins")
    totals = (
        candidates.withColumn("wins", is_allocated)
        .groupBy("shard", "origin")
        .agg(allocated_blocks.alias("won"))
    )
    boundaries = [
        {"shard": F.col("shard"), "won_before": 0, "won": F.col("won")},
        {"shard": F.col("shard") + 1, "won_before": F.col("won"), "won": 0},
    ]
    quotas = explode_records(totals, boundaries, ["origin"]).groupBy("shard", "origin")
    return quotas.agg(
        *(F.max(name).alias(name) for name in ("won_before", "won"))
    ).filter("won > won_before")


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the number of words preceding each document in its source's seeded order.

    Documents are bucketed by the leading bits of the sort key to spread a large source across all tasks.
    """
    bucket_bits = get_shuffle_partitions(doc_sizes.sparkSession).bit_length() + 1
    sort_key = F.xxhash64(F.lit(seed), "doc", "version")
    doc_sizes = doc_sizes.withColumn("arc", F.shiftright(sort_key, 64 - bucket_bits))
    buckets = doc_sizes.groupBy("origin", "arc").agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("origin").orderBy("arc")
    ) - F.col("size")
    bucket_window = Window.partitionBy("origin", "arc").orderBy(
        sort_key, "doc", "version"
    )
    offset = (
        F.col("before")
        + F.sum("size").over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("size")
    )
    joined = doc_sizes.join(
        buckets.select("origin", "arc", bucket_offset.alias("before")),
        ["origin", "arc"],
    )
    return joined.withColumn("offset", offset).drop("arc", "before")


def _select_blocks(
    doc_offsets: DataFrame, sources: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per document segment that falls within the block range of a shard's quota."""
    block_words = config.block_words
    source_size = F.col("source_size")
    first_block = F.pmod(
        F.xxhash64(F.lit(config.seed), "origin"),
        F.greatest(_div(source_size, block_words), F.lit(1)),
    )
    # Word positions start at the first block and continue across epochs. The range join uses bins one quota wide.
    sources = sources.filter("target > 0").select(
        "origin",
        "source_size",
        (first_block * block_words).alias("skipped"),
        (F.ceil(F.col("share") * config.shard_blocks) * block_words).alias(
            "cell_words"
        ),
    )

    def bin_index(position: Column) -> Column:
        return _div(position, F.col("cell_words"))

    def explode_bins(ranges: DataFrame, start: Column, stop: Column) -> DataFrame:
        return ranges.filter(start < stop).withColumn(
            "cell", F.explode(F.sequence(bin_index(start), bin_index(stop - 1)))
        )

    doc_epochs = doc_offsets.join(sources, "origin")
    doc_epochs = doc_epochs.withColumn(
        "lap", F.explode(F.sequence(F.lit(0), F.lit(ceil(config.max_repeats))))
    )
    doc_start = F.col("offset") + F.col("lap") * source_size - F.col("skipped")
    doc_range = F.greatest(doc_start, F.lit(0)), F.least(
        doc_start + F.col("size"), F.floor(source_size * config.max_repeats)
    )
    quota_range = F.col("won_before") * block_words, F.col("won") * block_words
    binned_quotas = explode_bins(quotas.join(sources, "origin"), *quota_range).select(
        *quotas.columns, "cell"
    )
    start = F.greatest(doc_range[0], quota_range[0])
    stop = F.least(doc_range[1], quota_range[1])
    overlaps = explode_bins(doc_epochs, *doc_range).join(
        binned_quotas, ["origin", "cell"]
    )
    overlaps = overlaps.filter((start < stop) & (bin_index(start) == F.col("cell")))
    return overlaps.withColumns(
        {"first_word": start - doc_start, "words": stop - start}
    )


class Mix:
    """A sampling plan that mixes ``docs`` by ``weights``, a DataFrame of ``source`` and ``weight``.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and a null
    text has no words. Every row counts, including duplicates. The plan depends only on the rows and the config,
    not on row order or partitioning, and is empty for an empty corpus.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
    ):
        word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
        doc_sizes = stage(
            docs.select(
                "doc_id",
                *alias_columns(_document_source_key()),
                word_count.alias("size"),
            )
        )
        sources = stage(_compute_source_targets(doc_sizes, weights, config))
        self._docs = docs
        self._quotas = stage(_allocate_shard_quotas(sources, config.shard_blocks))
        doc_offsets = stage(_with_word_offsets(doc_sizes, config.seed))
        join_keys = ["origin", "offset", "size"]
        segments = F.sort_array(
            F.collect_list(F.struct("shard", "first_word", "words"))
        )
        selected = _select_blocks(doc_offsets, sources, self._quotas, config)
        sampled = selected.groupBy(*join_keys).agg(
            F.sum("words").alias("taken"), segments.alias("pieces")
        )
        self._plan = (
            doc_offsets.join(sampled, join_keys, "left")
            .join(sources, "origin")
            .fillna(0, ["taken"])
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``. A source's last block may be partial."""
        return self._quotas.select(
            "shard",
            "origin.source",
            (F.col("won") - F.col("won_before")).alias("blocks"),
        )

    def plan(self) -> DataFrame:
        """Return each row's ``size`` in words, its source's size and ``target``, and its sampled word count ``taken``.

        ``taken`` includes repeats. ``pieces`` lists each sampled segment's shard, starting word and length.
        """
        segments = F.coalesce("pieces", F.array().cast(SEGMENTS_SCHEMA)).alias("pieces")
        return self._plan.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
            segments,
        )

    def documents(self) -> DataFrame:
        """Return each input row once for every time it is sampled, excluding rows without words.

        Texts are never split: the two at the ends of a source's block range count if at least half is sampled.
        """
        copies = (
            F.sum(F.round(F.col("taken") / F.col("size")))
            .cast("bigint")
            .alias("copies")
        )
        copy_counts = (
            self._plan.filter("size > 0")
            .groupBy(*_document_source_key())
            .agg(copies)
            .filter("copies > 0")
        )
        repeated_keys = copy_counts.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        ).drop("copies")
        return join_results(
            self._docs, repeated_keys, _document_source_key(), "inner", once=True
        )
