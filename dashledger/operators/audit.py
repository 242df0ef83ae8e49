"""Flatten and filter audit events, and aggregate them per dashboard."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from dashledger.functions.times import timestamp_literal, utc_date, within_days
from dashledger.operators.workspaces import parse_workspace_id
from dashledger.schedule import as_utc
from dashledger.vocabulary import ACTIVE, CHANGE_ACTIONS, CREATE, KEY, TRASH, TRASHED

# The audit log's event_date may be in a time zone other than UTC.
_TIMEZONE_MARGIN = timedelta(days=1)


def action_is(*actions: str) -> Column:
    """Return whether an event has one of the given actions."""
    return col("action_name").isin(*actions)


def flatten_audit(audit: DataFrame) -> DataFrame:
    """Flatten audit rows into typed columns. Column pruning skips those a query does not use."""
    return audit.select(
        "event_id",
        "event_time",
        utc_date("event_time").alias("event_date"),
        "delivered_at",
        "action_name",
        col("request_params")[KEY].alias(KEY),
        col("request_params")["display_name"].alias("display_name"),
        col("user_identity.email").alias("user_email"),
        "user_agent",
        parse_workspace_id().alias("workspace_id"),
        col("workspace_id").alias("workspace_text"),
    )


def get_change_events(audit: DataFrame) -> DataFrame:
    """Return flattened create, update and trash events. Redelivered events are not deduplicated."""
    return flatten_audit(audit).filter(action_is(*CHANGE_ACTIONS))


def get_tracked_events(audit: DataFrame) -> DataFrame:
    """Return change events with a dashboard id. The inventory is built from these."""
    return get_change_events(audit).filter(col(KEY).isNotNull())


def unidentified_events(audit: DataFrame) -> DataFrame:
    """Return change events that cannot be applied because they have no dashboard id."""
    return get_change_events(audit).filter(col(KEY).isNull())


def filter_events_after(audit: DataFrame, cursor: datetime) -> DataFrame:
    """Return audit rows strictly after ``cursor``. Comparing with a literal lets the scan skip older files."""
    filtered = audit.filter(col("event_time") > timestamp_literal(cursor))
    return _prune_partitions(
        filtered, col("event_date") < as_utc(cursor).date() - _TIMEZONE_MARGIN
    )


def filter_events_by_date(
    audit: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return audit rows within an inclusive UTC date range."""
    filtered = audit.filter(within_days("event_time", start_date, end_date))
    return _prune_partitions(
        filtered,
        ~col("event_date").between(
            start_date - _TIMEZONE_MARGIN, end_date + _TIMEZONE_MARGIN
        ),
    )


def _prune_partitions(audit: DataFrame, out_of_range: Column) -> DataFrame:
    """Prune out-of-range partitions if the log is partitioned by ``event_date``."""
    return (
        audit.filter(~out_of_range.eqNullSafe(True))
        if "event_date" in audit.columns
        else audit
    )


def last_trash_time() -> Column:
    """Return an aggregate for the time of the group's latest trash event."""
    return F.max(when(action_is(TRASH), col("event_time")))


def derive_status(last_event_at: Column, last_trash_at: Column) -> Column:
    """Return TRASHED if no event follows the last trash event, else ACTIVE. Trash events win timestamp ties."""
    return when(last_trash_at == last_event_at, TRASHED).otherwise(ACTIVE)


def final_status() -> Column:
    """Return an aggregate for a dashboard's status after all events in the group."""
    return derive_status(F.max("event_time"), last_trash_time())


def aggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate tracked events into one row per dashboard.

    Every column except ``event_rows`` is a min or max, so duplicate events do not affect it. A hot key is reduced
    to one row per task before the shuffle, and two aggregated results can be merged later.
    ``first_event`` holds the workspace of the earliest event; ties go to the smallest non-null workspace id.
    """
    is_create = action_is(CREATE)
    first_event = struct(
        "event_time", col("workspace_id").isNull().alias("unnumbered"), "workspace_id"
    )
    return events.groupBy(KEY).agg(
        F.min(when(is_create, col("user_email"))).alias("creator_user_name"),
        F.min(when(is_create, col("event_time"))).alias("create_time"),
        F.max("event_time").alias("update_time"),
        last_trash_time().alias("trash_time"),
        F.min(first_event).alias("first_event"),
        count("*").alias("event_rows"),
    )
