"""Dry runs of the seed and sync jobs that reuse their transformations without writing to the table."""

from datetime import datetime

from pyspark.sql import DataFrame

from dashledger.operators.merge import KEPT, has_merge_action
from dashledger.operators.seed import (
    merge_seed,
    scan_workspaces,
    compute_seed_metrics,
    build_seed_rows,
)
from dashledger.operators.sync import (
    merge_audit,
    pending_changes,
    sync_cursor,
    compute_sync_metrics,
)
from dashledger.schedule import HISTORY_START
from dashledger.schemas import INVENTORY_COLUMNS
from dashledger.sources.scratch import materialize


def seed_totals(
    inventory: DataFrame,
    workspaces: DataFrame,
    responses: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return one row counting the listed items that a seed would reject, deduplicate, insert and match."""
    scan_results, items = scan_workspaces(workspaces, responses)
    return compute_seed_metrics(
        merge_seed(inventory, build_seed_rows(items, run_time)), scan_results
    )


def sync_totals(
    inventory: DataFrame,
    audit: DataFrame,
    workspaces: DataFrame,
    run_time: datetime,
    history_start: datetime = HISTORY_START,
) -> DataFrame:
    """Return one row with a sync's cursor, input counts, and how many dashboards it would insert, update and drop."""
    cursor = sync_cursor(inventory, history_start)
    changes = materialize(
        pending_changes(audit, workspaces, cursor, run_time), "changes"
    )
    return compute_sync_metrics(merge_audit(inventory, changes), cursor, history_start)


def sync_effects(
    inventory: DataFrame,
    audit: DataFrame,
    workspaces: DataFrame,
    run_time: datetime,
    history_start: datetime = HISTORY_START,
) -> DataFrame:
    """Return the merge action and resulting row for each dashboard with new events.

    Unlike the change feed, this includes dashboards that are dropped because they have no create event.
    """
    changes = materialize(
        pending_changes(
            audit, workspaces, sync_cursor(inventory, history_start), run_time
        ),
        "changes",
    )
    return (
        merge_audit(inventory, changes)
        .filter(~has_merge_action(KEPT))
        .select("effect", "event_rows", *INVENTORY_COLUMNS)
    )
