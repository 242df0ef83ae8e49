"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dashledger.sources.files import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dashledger-"))
    return sc.getCheckpointDir()


@cache
def _create_app_temp_dir(spark: SparkSession, parent: str) -> str:
    return FileSystem(spark, parent).create_temporary_folder(
        parent, f"dashledger-{uuid.uuid4().hex}"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's temporary directory, which is deleted on exit."""
    return f"{_create_app_temp_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, Parquet allows column pruning and gives Spark accurate size statistics for
    choosing broadcast joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
