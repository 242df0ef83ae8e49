"""Table types used to store job output."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dashledger.sources.buckets import read_bucketed, write_bucketed
from dashledger.sources.files import FileSystem
from dashledger.sources.versions import Version, VersionedTable, read_parquet_folders
from dashledger.vocabulary import KEY

_DATE_COLUMN = "event_date"


class SnapshotTable(VersionedTable):
    """A table in which every version is a full snapshot."""

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, or return an empty DataFrame if there is none."""
        latest = self.latest()
        return latest.read() if latest else self.empty()


class KeyedTable(SnapshotTable):
    """A snapshot table with one row per dashboard, optionally bucketed by dashboard ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        buckets: int | None = None,
    ):
        super().__init__(spark, path, schema)
        self.buckets = buckets

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition one side of a merge to match the bucketing. Rows read from the buckets are not shuffled."""
        return df.repartition(self.buckets, KEY) if self.buckets else df

    def write_rows(self, df: DataFrame, output_dir: str) -> None:
        if self.buckets:
            write_bucketed(df, output_dir, self.buckets)
        else:
            super().write_rows(df, output_dir)

    def rows_of(self, version: Version) -> DataFrame:
        if self.buckets:
            return read_bucketed(
                self.spark, version.folder(), self.schema, self.buckets
            )
        return super().rows_of(version)


class LogTable(VersionedTable):
    """An append-only table in which every version adds rows."""

    def read(self, start_version: int = 0) -> DataFrame:
        """Read the rows appended in ``start_version`` and all later versions."""
        return self._read_folders(
            [version.folder() for version in self.versions(start_version)]
        )


class DailyPartitionedTable(VersionedTable):
    """Events partitioned by date. A version replaces the partitions it writes and the ``days`` range in its report."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema, partition_by=_DATE_COLUMN)

    def read(self) -> DataFrame:
        """Read the latest version of each date partition."""
        partitions = {}
        for version in self.versions():
            if date_range := version.report.get("days"):
                start_date, end_date = map(date.fromisoformat, date_range)
                partitions = {
                    day: path
                    for day, path in partitions.items()
                    if not start_date <= day <= end_date
                }
            partitions |= _list_date_partitions(self.files, version.folder())
        return self._read_folders(partitions.values())


class EventTable:
    """A plain Parquet table partitioned by ``event_date``, with one row per key.

    It needs no versioning: filtering with ``unseen`` makes appends idempotent, even after a partial write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = ("event_id",),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days`` without opening any others."""
        partitions = _list_date_partitions(FileSystem(self.spark, self.path), self.path)
        selected_paths = [
            path for day, path in partitions.items() if days is None or day in days
        ]
        return read_parquet_folders(self.spark, self.schema, self.path, selected_paths)

    def unseen(self, df: DataFrame, days: Collection[date]) -> DataFrame:
        """Deduplicate ``df`` and drop rows whose key is already stored.

        All rows must fall within ``days``, and rows that share a key must be exact duplicates.
        """
        return df.distinct().join(self.read(days), self.keys, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must have an ``event_date`` column."""
        output_df = df.select(*dict.fromkeys([*self.schema.names, _DATE_COLUMN])).hint(
            "rebalance", _DATE_COLUMN
        )
        output_df.write.parquet(self.path, mode="append", partitionBy=_DATE_COLUMN)


def get_event_dates(events: DataFrame) -> set[date]:
    """Collect the distinct event dates."""
    return {day for (day,) in events.select(_DATE_COLUMN).distinct().collect()}


def _list_date_partitions(fs: FileSystem, base_path: str) -> dict[date, str]:
    names = (
        name for name in fs.names(base_path) if name.startswith(f"{_DATE_COLUMN}=")
    )
    return {
        date.fromisoformat(name.partition("=")[2]): f"{base_path}/{name}"
        for name in names
    }
