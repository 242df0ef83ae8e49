"""Queries for syncing the inventory from the audit log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dashledger.jobs.sync import catch_up, resync_inventory, sync_inventory
from dashledger.jobs.upkeep import update_row_history
from dashledger.jobs.workflows import install
from dashledger.operators.workspaces import classify_workspaces
from dashledger.plans.scenario import (
    LAST_SYNC_DAY,
    SEED_TIME,
    SYNC_TIME,
    TODAY,
    allocate_scratch_table,
    create_table_from_inputs,
)
from dashledger.reports.dry_runs import sync_effects, sync_totals
from dashledger.schedule import HISTORY_START
from dashledger.sources.inputs import Inputs
from dashledger.sources.scratch import scratch_path

LOOKBACK = timedelta(days=7)


def workspace_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier and deprecation flag that the sync assigns to each running workspace."""
    return classify_workspaces(Inputs(spark, data_dir)["workspaces"])


def daily_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory after merging audit events newer than its cursor."""
    inputs = Inputs(spark, data_dir)
    return sync_inventory(
        create_table_from_inputs(inputs),
        inputs["audit_log"],
        inputs["workspaces"],
        SYNC_TIME,
    ).read()


def sync_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory after syncing from a week before its cursor to pick up late-arriving events."""
    inputs = Inputs(spark, data_dir)
    table = create_table_from_inputs(inputs)
    return sync_inventory(
        table, inputs["audit_log"], inputs["workspaces"], SYNC_TIME, lookback=LOOKBACK
    ).read()


def first_sync_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new inventory from the audit log alone with all dashboards created after ``HISTORY_START``."""
    inputs = Inputs(spark, data_dir)
    return sync_inventory(
        allocate_scratch_table(spark),
        inputs["audit_log"],
        inputs["workspaces"],
        SYNC_TIME,
    ).read()


def full_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory after replaying the full history to recover events skipped by the cursor."""
    inputs = Inputs(spark, data_dir)
    table = create_table_from_inputs(inputs)
    return resync_inventory(
        table, inputs["audit_log"], inputs["workspaces"], SYNC_TIME, HISTORY_START
    ).read()


def sync_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory after running each missed daily sync in order."""
    inputs = Inputs(spark, data_dir)
    table = create_table_from_inputs(inputs)
    catch_up(
        table,
        inputs["audit_log"],
        inputs["workspaces"],
        LAST_SYNC_DAY + timedelta(days=1),
        TODAY,
    )
    return table.read()


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 row history for ``sync_catch_up``, built from the change feed alone."""
    inputs = Inputs(spark, data_dir)
    table = create_table_from_inputs(inputs, change_feed=True)
    catch_up(
        table,
        inputs["audit_log"],
        inputs["workspaces"],
        LAST_SYNC_DAY + timedelta(days=1),
        TODAY,
    )
    return update_row_history(scratch_path(spark, "history"), table).read()


def setup_then_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new inventory after its first day: seeded from the listings, then synced with the audit history."""
    inputs = Inputs(spark, data_dir)
    sources = inputs["audit_log"], inputs["workspaces"], inputs["listing_responses"]
    return install(allocate_scratch_table(spark), *sources, SEED_TIME, SYNC_TIME).read()


def sync_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of ``daily_sync``: inserts, plus the preimages and postimages of updated rows."""
    inputs = Inputs(spark, data_dir)
    table = create_table_from_inputs(inputs, change_feed=True)
    sync_inventory(table, inputs["audit_log"], inputs["workspaces"], SYNC_TIME)
    return table.changes().drop("version")


def sync_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``daily_sync`` and return one row with its cursor and its read, insert, update and drop counts."""
    inputs = Inputs(spark, data_dir)
    return sync_totals(
        inputs["inventory"], inputs["audit_log"], inputs["workspaces"], SYNC_TIME
    )


def sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``daily_sync`` and return the merge action for each dashboard with new events."""
    inputs = Inputs(spark, data_dir)
    return sync_effects(
        inputs["inventory"], inputs["audit_log"], inputs["workspaces"], SYNC_TIME
    )
