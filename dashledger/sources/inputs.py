"""Batch and streaming readers that apply the declared schemas to the input tables."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substr
from pyspark.sql.types import StructType

from dashledger.schemas import INPUT_SCHEMAS, RECORD_FILES_SCHEMA
from dashledger.sources.files import FileSystem

CATALOG_PREFIX = "table:"
BYTE_ORDER_MARK = "\ufeff"

# A record file is parsed as one value, which must stay well below Spark's limit of 2 GiB.
MAX_FILE_BYTES = 1 << 29

# File names that Spark's readers skip as hidden, metadata or temporary files.
HIDDEN_FILE_PATTERN = r"(?:(?:^|/)[_.][^/]*|\._COPYING_)$"

# Repartition keys for inputs that are much more expensive to parse than to shuffle.
_PARSED_INPUT_KEYS = {"listing_responses": "response_id", "record_files": "file_path"}


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, keeping the ``event_date`` partition column if present."""
    target_schema = StructType(
        [*schema, *(field for field in df.schema if field.name == "event_date")]
    ).toNullable()
    return df if df.schema == target_schema else df.to(target_schema)


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read Parquet at a path, or a catalog table given as ``table:catalog.schema.name``."""
    if location.startswith(CATALOG_PREFIX):
        return _conform_to_schema(
            spark.table(location.removeprefix(CATALOG_PREFIX)), schema
        )
    return _conform_to_schema(spark.read.schema(schema).parquet(location), schema)


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a path or catalog table as a stream, with at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if location.startswith(CATALOG_PREFIX):
        return _conform_to_schema(
            reader.table(location.removeprefix(CATALOG_PREFIX)), schema
        )
    if FileSystem(spark, location).is_file(location):
        # File streams require a directory or glob, so wrap a single file name in braces to make it a glob.
        location = re.sub(r"[^/]+$", r"{\g<0>}", location)
    return _conform_to_schema(reader.schema(schema).parquet(location), schema)


class Inputs:
    """Access input tables by name, at ``<folder>/<name>.parquet`` unless overridden in ``locations``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._locations = dict(locations or {})
        if unknown := self._locations.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(
                f"unknown inputs {sorted(unknown)}; choose from {sorted(INPUT_SCHEMAS)}"
            )

    def location(self, name: str) -> str:
        """Return the path or catalog reference of an input."""
        if name in self._locations:
            return self._locations[name]
        if self._folder is None:
            raise ValueError(f"no location is given for the input {name}")
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self._spread(
            name, read_table(self.spark, self.location(name), INPUT_SCHEMAS[name])
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input as a streaming DataFrame."""
        return self._spread(
            name,
            stream_table(
                self.spark, self.location(name), INPUT_SCHEMAS[name], files_per_batch
            ),
        )

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition single-file inputs that are expensive to parse.

        The file may have only one row group, in which case a single task would do all the parsing.
        """
        location = self.location(name)
        if name not in _PARSED_INPUT_KEYS or location.startswith(CATALOG_PREFIX):
            return df
        if not FileSystem(self.spark, location).is_file(location):
            return df
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, _PARSED_INPUT_KEYS[name]
        )


def read_folder(
    spark: SparkSession, path: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Read a file or directory tree into one row per file, with a relative ``file_path`` and its ``file_text``.

    Spark's reader skips empty files and hidden paths (names starting with an underscore or a dot), but the result
    includes them. The text is null for non-empty files whose own name is hidden or that exceed ``max_file_bytes``.
    """
    fs = FileSystem(spark, path)
    path = fs.existing(path)
    prefix = (
        path.rpartition("/")[0] + "/" if fs.is_file(path) else path.rstrip("/") + "/"
    )
    roots, skipped_files = set(), []
    for file_path, size in fs.walk(path):
        relative_path = file_path.removeprefix(prefix)
        if (
            size == 0
            or size > max_file_bytes
            or re.search(HIDDEN_FILE_PATTERN, relative_path)
        ):
            skipped_files.append((relative_path, None if size else ""))
        else:
            hidden_dir_match = re.match(
                r"(?:.*/)?(?:_[^/=]*|\.[^/]*)(?=/)", relative_path, re.DOTALL
            )
            roots.add(prefix + hidden_dir_match[0] if hidden_dir_match else path)
    skipped_df = spark.createDataFrame(skipped_files, RECORD_FILES_SCHEMA)
    if not roots:
        return skipped_df
    patterns = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", root) for root in sorted(roots)]
    binary_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(patterns)
    )
    text_df = binary_df.filter(
        col("length").between(1, max_file_bytes)
        & ~col("path").rlike(HIDDEN_FILE_PATTERN)
    ).select(
        substr("path", lit(len(prefix) + 1)).alias("file_path"),
        regexp_replace(col("content").cast("string"), f"^{BYTE_ORDER_MARK}", "").alias(
            "file_text"
        ),
    )
    return text_df.union(skipped_df)
