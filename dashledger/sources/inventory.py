"""Versioned inventory table with one row per dashboard."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from dashledger.schemas import INVENTORY_SCHEMA
from dashledger.sources.buckets import MAX_BUCKETS, quote_sql_string
from dashledger.sources.files import FileSystem
from dashledger.sources.inputs import CATALOG_PREFIX, read_table
from dashledger.sources.tables import KeyedTable
from dashledger.sources.versions import (
    ROWS,
    DraftVersion,
    Version,
    read_parquet_folders,
)

CHANGES = "changes"
CREATION = "create"

# Report key on versions written by a stream. Holds the number of the last batch version.
ORIGIN = "origin"

# Catalog table property that stores the path of the table's versions directory.
_PATH_PROPERTY = "dashledger.path"

_CHANGE_FEED_SCHEMA = StructType(
    [
        StructField("change_type", StringType()),
        *INVENTORY_SCHEMA.fields,
        StructField("version", IntegerType()),
    ]
)


class InventoryTable(KeyedTable):
    """Inventory table stored at a path. Its settings are fixed at creation and apply to all later runs."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, INVENTORY_SCHEMA)
        self._named_version: Version | None = None
        self._load_settings()

    def _load_settings(self) -> None:
        creation_version = self.latest(CREATION)
        self._apply_settings(**(creation_version.report if creation_version else {}))

    def _apply_settings(
        self,
        start_from: str | None = None,
        buckets: int | None = None,
        change_feed: bool = False,
        catalog_name: str | None = None,
    ) -> None:
        self.start_from = start_from
        self.buckets = buckets
        self.change_feed = change_feed
        self.catalog_name = catalog_name

    def create(
        self,
        *,
        start_from: str | None = None,
        buckets: int | None = None,
        change_feed: bool = False,
        catalog_name: str | None = None,
    ) -> None:
        """Create the table with its schema and column comments. An existing table keeps its data and settings.

        ``start_from``: initial data. A path is read in place and never modified; ``table:NAME`` is copied.
        ``buckets``: number of buckets by dashboard ID, so that even large merges do not shuffle the stored rows.
        ``change_feed``: store the row-level changes of every merge alongside its data.
        ``catalog_name``: name of a catalog table to keep pointed at the latest version, for SQL access.
        """
        if self.latest():
            self._load_settings()
            self._point_catalog()
            return
        if buckets is not None and not 0 < buckets <= MAX_BUCKETS:
            raise ValueError(f"the number of buckets must be from 1 to {MAX_BUCKETS}")
        copy_from = None
        if start_from and start_from.startswith(CATALOG_PREFIX):
            copy_from, start_from = start_from, None
        elif start_from:
            start_from = FileSystem(self.spark, start_from).existing(start_from)
        if catalog_name and self.spark.catalog.tableExists(catalog_name):
            if _get_parquet_location(self.spark, catalog_name) != start_from:
                raise ValueError(f"the catalog has a table {catalog_name} already")
        with self.publish(CREATION) as draft:
            draft.report.update(
                start_from=start_from,
                buckets=buckets,
                change_feed=change_feed,
                catalog_name=catalog_name,
            )
            self._apply_settings(**draft.report)
            if not start_from:
                draft.attach(
                    ROWS,
                    (
                        read_table(self.spark, copy_from, self.schema)
                        if copy_from
                        else self.empty()
                    ),
                )

    @contextmanager
    def publish(self, label: str) -> Iterator[DraftVersion]:
        with super().publish(label) as draft:
            yield draft
        self._point_catalog()

    def rows_of(self, version: Version) -> DataFrame:
        if version == self._named_version == self.latest() and not self.buckets:
            return read_table(
                self.spark, CATALOG_PREFIX + self.catalog_name, self.schema
            )
        if version.label == CREATION:
            return read_table(self.spark, self._location(version), self.schema)
        return super().rows_of(version)

    def changes(self, after_version: int = 0) -> DataFrame:
        """Read the change feed after ``after_version``, including the ``version`` that made each change."""
        if not self.change_feed:
            raise ValueError(f"{self.path} was created without a change feed")
        change_dirs = [
            version.folder(CHANGES)
            for version in self.versions(max(after_version, 0) + 1)
        ]
        return read_parquet_folders(
            self.spark, _CHANGE_FEED_SCHEMA, f"{self.path}/{CHANGES}", change_dirs
        )

    def last_batch_version(self) -> Version:
        """Return the latest version not written by a stream. Streams use it as their base snapshot."""
        latest = self.latest()
        return self.version(latest.report.get(ORIGIN, latest.number))

    def obsolete_folders(self) -> list[str]:
        """Return the data directories of old versions that no job needs. The caller is responsible for deletion."""
        latest_number = self.latest().number
        retained = {self.last_batch_version().number}
        if self.change_feed:
            retained.add(0)
        version_numbers = sorted(
            int(name.partition("=")[2])
            for name in self.files.names(f"{self.path}/{ROWS}")
        )
        return [
            f"{self.path}/{ROWS}/version={n}"
            for n in version_numbers
            if n < latest_number and n not in retained
        ]

    def _location(self, version: Version) -> str:
        return (
            self.start_from
            if version.label == CREATION and self.start_from
            else version.folder()
        )

    def _point_catalog(self) -> None:
        if not self.catalog_name:
            return
        latest = self.latest()
        location = quote_sql_string(self._location(latest))
        table = f"IDENTIFIER({quote_sql_string(self.catalog_name)})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({self.schema.toDDL()}) USING parquet "
            f"COMMENT 'The dashboards of all workspaces, one row each' LOCATION {location}"
        )
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_PATH_PROPERTY}' = {quote_sql_string(self.path)})"
        )
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        self.spark.catalog.refreshTable(self.catalog_name)
        self._named_version = latest


def open_inventory(spark: SparkSession, target: str) -> InventoryTable:
    """Open an existing inventory at a path, or a catalog table given as ``table:catalog.schema.name``.

    A missing target raises ``FileNotFoundError`` so that it is not mistaken for a day with no dashboards.
    """
    if target.startswith(CATALOG_PREFIX):
        if spark.catalog.tableExists(target.removeprefix(CATALOG_PREFIX)):
            return create_inventory(spark, target)
    elif (table := InventoryTable(spark, target)).latest():
        return table
    raise FileNotFoundError(
        f"there is no inventory at {target}; create or seed it first"
    )


def create_inventory(spark: SparkSession, target: str, **settings) -> InventoryTable:
    """Open the inventory at a path or ``table:NAME``, creating it with ``InventoryTable.create`` if needed.

    An existing Parquet catalog table is converted in place: its files become version 0 unchanged, later versions
    are stored alongside them, and each completed run updates the table location to the new version.
    """
    if target.startswith(CATALOG_PREFIX):
        table_name = settings["catalog_name"] = target.removeprefix(CATALOG_PREFIX)
        if not spark.catalog.tableExists(table_name):
            database, _, short_name = table_name.rpartition(".")
            database_dir = unquote(
                spark.catalog.getDatabase(
                    database or spark.catalog.currentDatabase()
                ).locationUri
            )
            target = f"{database_dir}/{short_name}.versions"
        elif not (
            target := dict(
                _query_table_metadata(spark, "SHOW TBLPROPERTIES", table_name)
            ).get(_PATH_PROPERTY)
        ):
            settings["start_from"] = _get_parquet_location(spark, table_name)
            target = f"{settings['start_from']}.versions"
    table = InventoryTable(spark, target)
    table.create(**settings)
    return table


def _query_table_metadata(
    spark: SparkSession, command: str, table_name: str
) -> list[tuple[str, str]]:
    return [
        row[:2]
        for row in spark.sql(
            f"{command} IDENTIFIER({quote_sql_string(table_name)})"
        ).collect()
    ]


def _get_parquet_location(spark: SparkSession, table_name: str) -> str:
    details = dict(_query_table_metadata(spark, "DESCRIBE EXTENDED", table_name))
    if details.get("Provider", "").lower() != "parquet" or details.keys() & {
        "# Partition Information",
        "Num Buckets",
    }:
        raise ValueError(
            f"the catalog has a table {table_name} already, and it is not plain Parquet; start from it instead"
        )
    return FileSystem(spark, details["Location"]).qualified(details["Location"])
