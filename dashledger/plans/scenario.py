"""Fixed run dates and table setup helpers for the named queries."""

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from dashledger.sources.inputs import Inputs
from dashledger.sources.inventory import InventoryTable, create_inventory
from dashledger.sources.scratch import scratch_path

TODAY = date(2025, 11, 5)
SEED_TIME = datetime(2025, 11, 5, 10, tzinfo=UTC)
SYNC_TIME = datetime(2025, 11, 5, 13, 0, 46, tzinfo=UTC)

# The last day on which the stored inventory was synced.
LAST_SYNC_DAY = date(2025, 10, 29)


def allocate_scratch_table(spark: SparkSession) -> InventoryTable:
    """Return an inventory table handle at a new scratch path without creating the table."""
    return InventoryTable(spark, scratch_path(spark, "inventory"))


def create_table_from_inputs(
    inputs: Inputs, change_feed: bool = False
) -> InventoryTable:
    """Create a table initialized from the input inventory without copying or modifying the source data."""
    path = scratch_path(inputs.spark, "inventory")
    return create_inventory(
        inputs.spark,
        path,
        start_from=inputs.location("inventory"),
        change_feed=change_feed,
    )


def create_catalog_table(inputs: Inputs) -> str:
    """Save the input inventory as a new Parquet catalog table and return its fully qualified name."""
    catalog = inputs.spark.catalog
    table_name = f"{catalog.currentCatalog()}.{catalog.currentDatabase()}.inventory_{uuid.uuid4().hex}"
    inputs["inventory"].write.saveAsTable(
        table_name, format="parquet", path=scratch_path(inputs.spark, "inventory")
    )
    return table_name
