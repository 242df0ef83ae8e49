"""Sync operators: aggregate audit events and merge them into the inventory."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from dashledger.functions.times import timestamp_literal, utc_date
from dashledger.operators.audit import (
    filter_events_after,
    aggregate_events,
    derive_status,
    get_tracked_events,
)
from dashledger.operators.merge import (
    JoinStrategy,
    incoming,
    count_merge_actions,
    get_merged_rows,
    overwrite,
    overwrite_unless,
    pair_with_changes,
    stored,
    upsert,
)
from dashledger.operators.workspaces import enrich_workspace
from dashledger.schedule import HISTORY_START
from dashledger.schemas import WORKSPACE_COLUMNS
from dashledger.vocabulary import AUDIT_LOG

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def cursor_expr(floor: datetime = HISTORY_START) -> Column:
    """Build an inventory aggregate for the time of the last sync that inserted a row, defaulting to ``floor``."""
    return coalesce(
        F.max(when(col("source") == AUDIT_LOG, col("seed_timestamp"))),
        timestamp_literal(floor),
    )


def cursor_from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC cursor. Cursors are collected in this form to avoid time zone conversion."""
    return _EPOCH + timedelta(microseconds=micros)


def sync_cursor(inventory: DataFrame, floor: datetime = HISTORY_START) -> datetime:
    """Return the cursor for the next sync. It is derived from the inventory; there is no separate checkpoint."""
    return cursor_from_micros(inventory.agg(unix_micros(cursor_expr(floor))).first()[0])


def summarize_events(
    events_df: DataFrame, directory_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate events per dashboard and enrich each summary with the workspace of its first event.

    Dashboards with a create event get ``run_time`` as their insert timestamp. Aggregating before the join
    means one lookup per dashboard rather than one per event.
    """
    summaries_df = aggregate_events(events_df).withColumns(
        {
            "workspace_id": col("first_event.workspace_id"),
            "seed_timestamp": when(
                col("create_time").isNotNull(), timestamp_literal(run_time)
            ),
        }
    )
    return enrich_workspace(summaries_df, directory_df)


def combine_summaries(
    earlier_df: DataFrame, later_df: DataFrame, pair: JoinStrategy
) -> DataFrame:
    """Merge two sets of summaries as if their events were aggregated together, keeping the first ``seed_timestamp``."""
    stored_is_first = stored("first_event") <= incoming("first_event")
    merge_rules = {
        **dict.fromkeys(("creator_user_name", "create_time"), least),
        **dict.fromkeys(("update_time", "trash_time"), greatest),
        **dict.fromkeys(
            ("first_event", *WORKSPACE_COLUMNS), overwrite_unless(stored_is_first)
        ),
        "seed_timestamp": coalesce,
    }
    return get_merged_rows(upsert(earlier_df, later_df, merge_rules, pair=pair))


def summaries_to_inventory_rows(summaries_df: DataFrame) -> DataFrame:
    """Add the remaining inventory columns to event summaries."""
    return summaries_df.withColumns(
        {
            "parent_path": lit(None).cast("string"),
            "lifecycle_status": derive_status(col("update_time"), col("trash_time")),
            "first_seen_date": utc_date("seed_timestamp"),
            "source": lit(AUDIT_LOG),
        }
    )


def pending_changes(
    audit_df: DataFrame, directory_df: DataFrame, cursor: datetime, run_time: datetime
) -> DataFrame:
    """Return one inventory row for each dashboard with tracked events after the cursor."""
    return summaries_to_inventory_rows(
        summarize_events(
            get_tracked_events(filter_events_after(audit_df, cursor)),
            directory_df,
            run_time,
        )
    )


def merge_audit(
    inventory: DataFrame,
    rows: DataFrame,
    late_until: datetime | None = None,
    pair: JoinStrategy = pair_with_changes,
) -> DataFrame:
    """Upsert audit rows into the inventory and return the merge result.

    Matched rows get the incoming status and the later update time, and null creator or workspace columns are
    filled in. Unmatched rows are inserted only if they have a create event. Use ``late_until`` when reading
    old events: events up to that time cannot overwrite the status of a more recently updated row.
    """
    status_rule = overwrite
    if late_until:
        is_late = incoming("update_time") <= timestamp_literal(late_until)
        status_rule = overwrite_unless(
            is_late & (stored("update_time") > incoming("update_time"))
        )
    merge_rules = {
        "update_time": greatest,
        "lifecycle_status": status_rule,
        **dict.fromkeys(("creator_user_name", *WORKSPACE_COLUMNS), coalesce),
    }
    return upsert(
        inventory,
        rows,
        merge_rules,
        admit=incoming("create_time").isNotNull(),
        pair=pair,
    )


def compute_sync_metrics(
    merge_result_df: DataFrame, cursor: datetime, floor: datetime = HISTORY_START
) -> DataFrame:
    """Return one row of sync metrics: input counts, merge action counts, and the current and next cursors."""
    return merge_result_df.agg(
        timestamp_literal(cursor).alias("cursor_time"),
        zeroifnull(F.sum("event_rows")).alias("event_rows"),
        count("event_rows").alias("dashboards"),
        *count_merge_actions(),
        cursor_expr(floor).alias("next_cursor"),
    )
