"""Materialise intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_CONFIG_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="rxbeat-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(frame: DataFrame) -> DataFrame:
    """Materialise an aggregate as a reliable checkpoint so that downstream steps do not recompute it."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet and read it back.

    Use this instead of ``pin`` for fact-sized data: Parquet is compact and supports column pruning
    and predicate pushdown on months.
    """
    staging_path = new_folder(frame.sparkSession, "staged")
    frame.write.parquet(staging_path)
    return frame.sparkSession.read.schema(frame.schema).parquet(staging_path)
