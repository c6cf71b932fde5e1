"""Read fact folders as streams, and apply each micro-batch to a target exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rxbeat.sources.csv_format import get_read_options
from rxbeat.sources.extracts import resolve_extract_name
from rxbeat.sources.folders import Location
from rxbeat.sources.schema import Table
from rxbeat.sources.star import Star
from rxbeat.sources.store import Draft, create_empty_df

CHECKPOINT = "_checkpoint"

# Limits micro-batch size, and therefore the cost of a retry, while processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30


def read_feed(star: Star, fact: Table, files_per_batch: int | None = None) -> DataFrame:
    """Read a fact table's raw Parquet or CSV extract as a stream with the declared schema."""
    folder = star.folder
    if folder is None:
        raise ValueError(
            "a stream reads a folder of raw extracts, not published tables or a normalised dump"
        )
    name = resolve_extract_name(folder, fact)
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    # The file source requires a folder or a glob, so wrap a single file in a glob that matches only that file.
    path = folder.path(f"{{{name}}}" if folder.is_file(name) else name)
    # By default Spark ignores files more than a week older than the newest one; late files must still be processed.
    reader = star.spark.readStream.schema(fact.ddl).options(
        **limit, maxFileAge="36500d"
    )
    return (
        reader.options(**get_read_options(fact.ddl)).csv(path)
        if name.endswith(".csv")
        else reader.parquet(path)
    )


def consume_feed(
    stream_df: DataFrame,
    target: Location | None,
    owner: str,
    write_batch: Callable[[Draft, DataFrame], None],
) -> Draft:
    """Write each available micro-batch to the target of ``owner`` using ``write_batch``, and open the result.

    The batch id is committed atomically with the tables, which makes writes idempotent. Spark replays a batch
    if the job stops before its checkpoint is written; the stored id is used to detect and skip the replay.
    """
    spark = stream_df.sparkSession
    initial = Draft(spark, target, owner)
    root = initial.folder.root
    if "batch_id" in initial.notes and not initial.folder.exists(CHECKPOINT):
        raise FileNotFoundError(
            f"{root} has lost its stream checkpoint; rebuild the tables in a new target"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = Draft(spark, root, owner)
        if "batch_id" not in draft.notes or batch_id > draft.notes["batch_id"]:
            write_batch(draft, batch_df)
            draft.commit(batch_id=batch_id)

    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", initial.folder.path(CHECKPOINT)
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    # No batch runs until the first file arrives, so publish empty tables for readers in the meantime.
    commit_batch(create_empty_df(spark, stream_df.schema), -1)
    return Draft(spark, root, owner)
