"""Helpers for reading corpus tables and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, max_by, struct

from dashledger.sources.files import FileSystem
from dashledger.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FILE_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. A single-file documents table may be one row group, so it is repartitioned."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    if name == "documents" and FileSystem(spark, path).is_file(path):
        return df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return df


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions, and drop rows with a null id."""
    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).dropna(subset="doc_id")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    Duplicate ids are found first from the id column alone, which avoids shuffling the text of the other rows.
    """
    ids = documents.select("doc_id").dropna()
    duplicate_ids = store(
        ids.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id"),
        "repeated",
    )
    if duplicate_ids.isEmpty():
        return documents
    join_condition = documents["doc_id"] == duplicate_ids["doc_id"]
    row = col("row")
    duplicates = documents.join(duplicate_ids, join_condition, "left_semi").select(
        struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("row.doc_id").agg(
        max_by(row, struct(row["text"], row.cast("string"))).alias("row")
    )
    return documents.join(duplicate_ids, join_condition, "left_anti").union(
        deduplicated.select("row.*")
    )


def is_held_out() -> Column:
    """Flag the holdout split: a deterministic quarter of the documents, excluded from training and used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Prevent Spark from packing multiple files into a task, for steps that need many times a file's size in memory."""
    previous_value = spark.conf.get(_FILE_OPEN_COST_CONF)
    spark.conf.set(_FILE_OPEN_COST_CONF, spark.conf.get(_MAX_PARTITION_BYTES_CONF))
    try:
        yield
    finally:
        spark.conf.set(_FILE_OPEN_COST_CONF, previous_value)
