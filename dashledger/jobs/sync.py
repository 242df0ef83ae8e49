"""Daily batch jobs that incrementally sync the inventory from the audit log."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros

from dashledger.functions.times import timestamp_literal
from dashledger.jobs.merging import (
    INCOMING,
    choose_join_strategy,
    build_run_label,
    merge_and_write,
)
from dashledger.operators.merge import pair_touched
from dashledger.operators.sync import (
    cursor_from_micros,
    cursor_expr,
    merge_audit,
    pending_changes,
    sync_cursor,
)
from dashledger.schedule import HISTORY_START, as_utc, get_sync_times
from dashledger.schemas import INVENTORY_COLUMNS
from dashledger.sources.inventory import InventoryTable
from dashledger.sources.versions import DraftVersion, Version

# Report key for the cursor computed from the rows a sync wrote.
NEXT_CURSOR = "next_cursor_micros"


def sync_inventory(
    table: InventoryTable,
    audit: DataFrame,
    directory: DataFrame,
    run_time: datetime,
    floor: datetime = HISTORY_START,
    lookback: timedelta = timedelta(0),
    known_cursor: datetime | None = None,
) -> Version:
    """Merge the events after the table's cursor, creating the table if it does not exist.

    The cursor is the time of a previous run, so late-arriving events (timestamped before it but delivered after it)
    are skipped. To include them, ``lookback`` moves the start back by that amount, but no earlier than ``floor``.
    Late events cannot overwrite a newer status, and events after the cursor are applied as they are without a lookback.
    Pass the table's current cursor as ``known_cursor``, if available, to avoid a table scan.
    """

    def write(draft: DraftVersion) -> None:
        cursor = known_cursor or sync_cursor(draft.base.read(), floor)
        start = max(cursor - lookback, min(cursor, as_utc(floor)))
        draft.report["cursor"] = str(start)
        changes = pending_changes(audit, directory, start, run_time)
        next_cursor = unix_micros(cursor_expr(floor)).alias(NEXT_CURSOR)
        _merge_changes(
            table, draft, changes, next_cursor, late_until=cursor if lookback else None
        )

    if lookback < timedelta(0):
        raise ValueError("a negative lookback would skip events")
    table.create()
    return table.publish_once(
        build_run_label("sync", run_time, str(lookback) if lookback else None), write
    )


def resync_inventory(
    table: InventoryTable,
    audit: DataFrame,
    directory: DataFrame,
    run_time: datetime,
    cursor: datetime,
) -> Version:
    """Merge the events after ``cursor``, ignoring the table's own cursor, to recover events earlier syncs missed."""
    cursor = as_utc(cursor)

    def write(draft: DraftVersion) -> None:
        draft.report["cursor"] = str(cursor)
        _merge_changes(
            table, draft, pending_changes(audit, directory, cursor, run_time)
        )

    table.create()
    return table.publish_once(
        build_run_label("resync", run_time, cursor.isoformat()), write
    )


def catch_up(
    table: InventoryTable,
    audit: DataFrame,
    directory: DataFrame,
    first_day: date,
    last_day: date,
    floor: datetime = HISTORY_START,
) -> list[Version]:
    """Backfill the syncs for a date range in order, each reading only the events delivered by its run time.

    Completed runs are skipped, so repeating an interrupted call resumes at the first incomplete run. That run scans
    the table for its cursor; each later run reuses the cursor that the previous run computed while writing.
    """
    versions, cursor = [], None
    for run_time in get_sync_times(first_day, last_day):
        existing_version = table.latest(build_run_label("sync", run_time))
        delivered_events = audit.filter(
            col("delivered_at") <= timestamp_literal(run_time)
        )
        version = sync_inventory(
            table, delivered_events, directory, run_time, floor, known_cursor=cursor
        )
        cursor = (
            None
            if existing_version
            else cursor_from_micros(version.report[NEXT_CURSOR])
        )
        versions.append(version)
    return versions


def _merge_changes(
    table: InventoryTable,
    draft: DraftVersion,
    changes: DataFrame,
    *metrics: Column,
    late_until: datetime | None = None
) -> None:
    incoming = draft.attach(INCOMING, changes.select(*INVENTORY_COLUMNS))
    join_strategy = (
        pair_touched
        if table.change_feed and not table.buckets
        else choose_join_strategy(table)
    )
    merge_and_write(
        table,
        draft,
        partial(merge_audit, late_until=late_until, pair=join_strategy),
        incoming,
        *metrics
    )
