"""Maintenance jobs that correct the inventory and build derived tables from it and the audit log."""

from functools import partial

from pyspark.sql import DataFrame

from dashledger.jobs.merging import choose_join_strategy, merge_and_write
from dashledger.operators.audit import get_tracked_events
from dashledger.operators.changes import (
    update_history,
    initialize_history,
    compute_change_feed,
)
from dashledger.operators.history import build_status_intervals
from dashledger.operators.refresh import merge_corrections, find_workspace_corrections
from dashledger.sources.inventory import InventoryTable
from dashledger.sources.tables import SnapshotTable
from dashledger.sources.versions import DraftVersion, Version

CORRECTIONS = "corrections"


def refresh_workspaces(table: InventoryTable, directory: DataFrame) -> Version:
    """Update stored names, tiers and flags after workspace renames, and attach the ``corrections`` to the version."""
    table.create()
    with table.publish("refresh") as draft:
        corrections = draft.attach(
            CORRECTIONS, find_workspace_corrections(draft.base.read(), directory)
        )
        merge_and_write(
            table,
            draft,
            partial(merge_corrections, pair=choose_join_strategy(table)),
            corrections,
        )
    return draft.version


def write_changes(path: str, before: DataFrame, after: DataFrame) -> Version:
    """Write the change feed between two versions of the inventory."""
    changes = compute_change_feed(before, after)
    return SnapshotTable(after.sparkSession, path, changes.schema).store(
        "compare", changes
    )


def update_row_history(path: str, table: InventoryTable) -> Version:
    """Maintain an SCD Type 2 row history, with validity ranges by version, from version 0 and the change feed.

    Later runs process only the versions added since the last run, and are a no-op if there are none.
    """
    history_table = SnapshotTable(
        table.spark, path, f"{table.schema.toDDL()}, from_version INT, to_version INT"
    )
    latest_version = table.latest().number

    def write(draft: DraftVersion) -> None:
        history = (
            draft.base.read()
            if draft.base
            else initialize_history(table.version(0).read(), 0)
        )
        draft.write(
            update_history(
                history,
                table.changes(draft.base.report["through"] if draft.base else 0),
            )
        )
        draft.report["through"] = latest_version

    return history_table.publish_once(f"through-{latest_version}", write)


def write_status_history(path: str, audit: DataFrame) -> Version:
    """Write the active and trashed status intervals of every dashboard."""
    intervals = build_status_intervals(get_tracked_events(audit))
    return SnapshotTable(audit.sparkSession, path, intervals.schema).store(
        "history", intervals
    )
