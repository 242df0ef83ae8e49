"""Versioned Parquet tables that a job can read and write in the same run.

Parquet cannot be updated in place, so every run writes new directories followed by a commit marker::

    <table>/rows/version=7/attempt=3f9c.../         table data
    <table>/quarantine/version=7/attempt=3f9c.../   side outputs of the same run
    <table>/_labels/<label>/7                       index from a run's label to its candidate versions
    <table>/_versions/7.json                        commit marker, written last; holds the attempt ID and run report

Directories without a commit marker are ignored. An interrupted run therefore leaves the table unchanged, and a label
shows whether a run or micro-batch has committed. Nothing is overwritten or deleted, and no run lists the history.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dashledger.sources.files import FileSystem

log = logging.getLogger(__name__)

ROWS = "rows"
QUARANTINE = "quarantine"


class ConcurrentRunError(RuntimeError):
    """Raised when another run commits to the same table while this run is in progress."""


@dataclass(frozen=True)
class Version:
    """The output of one run, with metrics and settings in ``report``. Versions are numbered from 0 without gaps."""

    table: VersionedTable = field(repr=False, compare=False)
    number: int
    label: str
    attempt: str
    report: dict[str, Any] = field(compare=False)

    def folder(self, part: str = ROWS) -> str:
        """Return the directory of this version's table data or of a side output."""
        return f"{self.table.path}/{part}/version={self.number}/attempt={self.attempt}"

    def read(self, part: str = ROWS) -> DataFrame:
        """Read this version's table data or one of its side outputs."""
        return (
            self.table.rows_of(self)
            if part == ROWS
            else self.table.spark.read.parquet(self.folder(part))
        )


class DraftVersion:
    """An uncommitted version built on top of ``base``. Entries added to ``report`` are saved on commit."""

    def __init__(self, table: VersionedTable, label: str, thread_pool: Executor):
        self.base = table.latest()
        self.report: dict[str, Any] = {}
        self.version = Version(
            table,
            self.base.number + 1 if self.base else 0,
            label,
            str(uuid.uuid4()),
            self.report,
        )
        self._background = thread_pool
        self._set_aside: dict[str, Future] = {}

    def write(self, df: DataFrame) -> None:
        """Write the version's data in the table's layout and record the row count in the report."""
        table = self.version.table
        observation = Observation()
        table.write_rows(
            table.arrange(df).observe(observation, F.count("*").alias("total_rows")),
            self.version.folder(),
        )
        self.report.update(observation.get)

    def attach(self, part: str, df: DataFrame, *metrics: Column) -> DataFrame:
        """Write a side output and read it back. The named aggregates in ``metrics`` are added to the report."""
        self.report.update(self._write_part(part, df, *metrics))
        return df.sparkSession.read.schema(df.schema).parquet(self.version.folder(part))

    def set_aside(self, part: str, df: DataFrame) -> None:
        """Write and count rejected rows in a background thread while the run continues."""
        write_fn = inheritable_thread_target(df.sparkSession)(self._write_part)
        self._set_aside[part] = self._background.submit(
            write_fn, part, df, F.count("*").alias(part)
        )

    def finish(self) -> None:
        """Wait for the background writes of rejected rows and propagate any failure."""
        for part, future in self._set_aside.items():
            self.report.update(future.result())
            if self.report[part]:
                log.warning(
                    "%d rows were set aside in %s",
                    self.report[part],
                    self.version.folder(part),
                )

    def _write_part(self, part: str, df: DataFrame, *metrics: Column) -> dict[str, Any]:
        observation = Observation()
        (df.observe(observation, *metrics) if metrics else df).write.parquet(
            self.version.folder(part)
        )
        return observation.get if metrics else {}


class VersionedTable:
    """A directory of table versions, optionally partitioned by the ``partition_by`` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualified(path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def version(self, number: int) -> Version:
        """Load a committed version by number."""
        return Version(
            self, number, **json.loads(self.files.read_text(self._marker(number)))
        )

    def versions(self, start_version: int = 0) -> list[Version]:
        """Return the committed versions from ``start_version`` onward, oldest first."""
        return [self.version(number) for number in range(start_version, self._count())]

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by label, or None if there is none."""
        count = self._count()
        numbers = (
            map(int, self.files.names(f"{self.path}/_labels/{label}"))
            if label
            else [count - 1]
        )
        committed = (
            self.version(number)
            for number in sorted(numbers, reverse=True)
            if 0 <= number < count
        )
        return next(
            (version for version in committed if label in (None, version.label)), None
        )

    @contextmanager
    def publish(self, label: str) -> Iterator[DraftVersion]:
        """Yield a draft version and commit it only if the block exits without an error.

        A table supports a single writer at a time. The conflict check before the commit detects overlapping
        scheduled runs; it is not a lock.
        """
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label holds letters, digits, underscores and hyphens only: {label!r}"
            )
        with ThreadPoolExecutor() as thread_pool:
            draft = DraftVersion(self, label, thread_pool)
            yield draft
            draft.finish()
        number = draft.version.number
        attempt = draft.version.attempt
        if self.files.is_file(marker := self._marker(number)):
            raise ConcurrentRunError(
                f"{self.path} changed during the run {label}; run it again"
            )
        content = json.dumps(
            {"label": label, "attempt": attempt, "report": draft.report}
        )
        self.files.create_folder(f"{self.path}/_labels/{label}/{number}")
        self.files.create_text(f"{marker}.{attempt}", content)
        self.files.rename(f"{marker}.{attempt}", marker)
        log.info(
            "%s is at version %d after %s: %s", self.path, number, label, draft.report
        )

    def publish_once(
        self, label: str, write_fn: Callable[[DraftVersion], None]
    ) -> Version:
        """Commit the output of ``write_fn``, unless a version with this label is already committed."""
        if existing_version := self.latest(label):
            log.info("%s has finished on %s before; nothing to do", label, self.path)
            return existing_version
        with self.publish(label) as draft:
            write_fn(draft)
        return draft.version

    def store(self, label: str, df: DataFrame) -> Version:
        """Commit ``df`` as a new version with no side outputs."""
        with self.publish(label) as draft:
            draft.write(df)
        return draft.version

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_empty_df(self.spark, self.schema)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema and rebalance it if the table is partitioned.

        Rebalancing splits a large partition across tasks and writes a small one as a single file.
        """
        df = df.to(self.schema.toNullable())
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def write_rows(self, df: DataFrame, output_dir: str) -> None:
        """Write a DataFrame prepared by ``arrange`` to a new directory."""
        df.write.parquet(output_dir, partitionBy=self.partition_by)

    def rows_of(self, version: Version) -> DataFrame:
        """Read the rows written by a single version."""
        return self._read_folders([version.folder()])

    def _read_folders(self, paths: Collection[str]) -> DataFrame:
        return read_parquet_folders(
            self.spark, self.schema, f"{self.path}/{ROWS}", paths
        )

    def _marker(self, number: int) -> str:
        return f"{self.path}/_versions/{number}.json"

    def _count(self) -> int:
        """Count versions by exponential search for the first missing commit marker. Relies on gapless numbering."""
        bound = 1
        while self.files.is_file(self._marker(bound - 1)):
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            bound // 2,
            key=lambda n: not self.files.is_file(self._marker(n)),
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
    ]
    return spark.range(0).select(*columns).limit(0)


def read_parquet_folders(
    spark: SparkSession, schema: StructType, base_path: str, paths: Collection[str]
) -> DataFrame:
    """Read the given Parquet directories, discovering partition columns relative to ``base_path``."""
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*paths)
        .select(*schema.names)
    )
