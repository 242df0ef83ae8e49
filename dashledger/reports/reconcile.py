"""Reconciliation reports comparing the inventory with the listings, audit log and workspace directory.

The audit log is aggregated per dashboard before joining the inventory to avoid skew from hot keys.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    sequence,
    struct,
    try_divide,
    when,
)

from dashledger.functions.tiers import seed_deprecated, classify_seed_tier
from dashledger.functions.times import (
    DAY,
    floor_div,
    timestamp_literal,
    local_time_to_timestamp,
    micros_between,
    next_scheduled_day,
    utc_date,
)
from dashledger.operators.asof import with_next_timestamp, with_previous_timestamp
from dashledger.operators.audit import (
    action_is,
    filter_events_after,
    final_status,
    get_tracked_events,
)
from dashledger.operators.check import is_active
from dashledger.operators.seed import get_latest_per_dashboard, scan_workspaces
from dashledger.operators.sync import sync_cursor
from dashledger.operators.workspaces import classify_workspaces, parse_workspace_id
from dashledger.schedule import ALERTS_AT, HISTORY_START, SYNC_AT, SCHEDULE_TIMEZONE
from dashledger.vocabulary import ACTIVE, AUDIT_LOG, CREATE, KEY, RUNNING


def _flag_members(
    df: DataFrame, lookup_df: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key exists in ``lookup_df``, which must have unique keys."""
    return df.join(
        lookup_df.select(join_key, lit(True).alias(flag_col)), join_key, "left"
    ).fillna(False, flag_col)


def listing_differences(
    inventory: DataFrame, directory: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return dashboards that are missing from the inventory or the listings, or differ between the two.

    A dashboard is reported as no longer listed only if its workspace was scanned completely.
    """

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            KEY,
            lit(True).alias(prefix),
            col("lifecycle_status").alias(f"{prefix}_status"),
            col("workspace_id").alias(f"{prefix}_workspace_id"),
            col("parent_path").alias(f"{prefix}_path"),
        )

    def differs(suffix: str) -> Column:
        return ~col(f"stored_{suffix}").eqNullSafe(col(f"listed_{suffix}"))

    scan_results, items = scan_workspaces(directory, responses)
    listed = get_latest_per_dashboard(items, ["response_id", "item_no"])
    finding = (
        when(col("stored").isNull(), "not_stored")
        .when(
            col("listed").isNull(), when(col("stored_status") == ACTIVE, "not_listed")
        )
        .when(differs("status"), "status_differs")
        .when(differs("workspace_id"), "workspace_differs")
        .when(differs("path"), "path_differs")
    )
    compared = (
        select_with_prefix(inventory, "stored")
        .join(select_with_prefix(listed, "listed"), KEY, "full")
        .withColumn("finding", finding)
    )
    complete_scans = scan_results.filter(col("error").isNull())
    scanned_workspaces = complete_scans.select(
        col("workspace_id").alias("stored_workspace_id")
    )
    return (
        _flag_members(
            compared.dropna(subset="finding"),
            scanned_workspaces,
            "stored_workspace_id",
            "scanned",
        )
        .filter(col("listed") | col("scanned"))
        .select(
            KEY,
            "finding",
            "stored_status",
            "listed_status",
            "stored_workspace_id",
            "listed_workspace_id",
        )
    )


def _get_sync_timestamps(inventory: DataFrame) -> DataFrame:
    """Return the timestamps of past syncs that inserted rows, which are the historical cursor values."""
    return inventory.filter(col("source") == AUDIT_LOG).select("seed_timestamp")


def lost_events(
    inventory: DataFrame, audit: DataFrame, history_start: datetime = HISTORY_START
) -> DataFrame:
    """Return late-arriving events that no daily sync will read.

    The cursor advanced past each event at ``passed_at``, before the event was delivered.
    """
    columns = ["event_id", KEY, "action_name", "event_time", "delivered_at"]
    events = get_tracked_events(filter_events_after(audit, history_start)).select(
        *columns
    )
    events_with_next_sync = with_next_timestamp(
        events, "event_time", _get_sync_timestamps(inventory), "passed_at"
    )
    late_events = events_with_next_sync.filter(
        col("passed_at") < col("delivered_at")
    ).distinct()
    return _flag_members(late_events, inventory, KEY, "in_inventory").select(
        *columns, "passed_at", "in_inventory"
    )


def lookback_recovery(
    inventory: DataFrame, audit: DataFrame, history_start: datetime = HISTORY_START
) -> DataFrame:
    """Report how many lost events each lookback window would have recovered, per action.

    ``events`` counts those that need exactly ``lookback_days``, based on their lag behind the cursor at delivery.
    ``recovered_share`` is the cumulative fraction of the action's lost events that the lookback recovers.
    """
    events = get_tracked_events(filter_events_after(audit, history_start)).select(
        "event_id", "action_name", "event_time", "delivered_at"
    )
    events_with_cursor = with_previous_timestamp(
        events, "delivered_at", _get_sync_timestamps(inventory), "cursor"
    )
    lookback_days = (
        (floor_div(micros_between("event_time", "cursor"), DAY) + 1)
        .cast("int")
        .alias("lookback_days")
    )
    lookback_counts = (
        events_with_cursor.filter(col("event_time") <= col("cursor"))
        .groupBy("action_name", lookback_days)
        .agg(count_distinct("event_id").alias("events"))
    )
    action_window = Window.partitionBy("action_name")
    cumulative_count = F.sum("events").over(action_window.orderBy("lookback_days"))
    return lookback_counts.withColumn(
        "recovered_share", cumulative_count / F.sum("events").over(action_window)
    )


def missed_syncs(
    inventory: DataFrame,
    audit: DataFrame,
    end_date: date,
    history_start: datetime = HISTORY_START,
) -> DataFrame:
    """Return days since the first sync on which no sync inserted a row despite a backlog of ``waiting`` dashboards.

    A dashboard is in the backlog from the first scheduled sync at or after its create event is delivered until its
    insert date, so dashboards already stored are never counted. The daily check reports OK on these days, so this
    report is the only indication that the job did not run.
    """
    create_events = get_tracked_events(
        filter_events_after(audit, history_start)
    ).filter(action_is(CREATE))
    first_creates = create_events.groupBy(KEY).agg(
        F.min("delivered_at").alias("delivered_at")
    )
    inserts = inventory.select(
        KEY, utc_date("seed_timestamp").alias("inserted"), lit(True).alias("is_stored")
    )
    wait_intervals = (
        first_creates.withColumn(
            "due", next_scheduled_day("delivered_at", SYNC_AT, SCHEDULE_TIMEZONE)
        )
        .join(inserts, KEY, "left")
        .filter(col("is_stored").isNull() | (col("inserted") > col("due")))
    )
    backlog_deltas = wait_intervals.selectExpr(
        "stack(2, due, 1, inserted, -1) AS (run_date, change)"
    ).dropna()
    sync_dates = (
        _get_sync_timestamps(inventory)
        .select(utc_date("seed_timestamp").alias("run_date"))
        .distinct()
    )
    first_sync = sync_dates.filter(col("run_date") <= end_date).agg(
        F.min("run_date").alias("run_date")
    )
    date_spine = first_sync.select(explode(sequence("run_date", lit(end_date))), lit(0))
    daily_deltas = (
        backlog_deltas.union(date_spine)
        .groupBy("run_date")
        .agg(
            F.sum("change").alias("change"),
            bool_or(col("change") == 0).alias("in_service"),
        )
    )
    backlog = daily_deltas.withColumn(
        "waiting", F.sum("change").over(Window.orderBy("run_date"))
    )
    days_with_backlog = backlog.filter(col("in_service") & (col("waiting") > 0)).select(
        "run_date", "waiting"
    )
    return days_with_backlog.join(sync_dates, "run_date", "left_anti")


def missing_dashboards(
    inventory: DataFrame, audit: DataFrame, history_start: datetime = HISTORY_START
) -> DataFrame:
    """Return dashboards in the audit log but not the inventory. The next sync inserts only the ``pending`` ones."""
    audit_summary = (
        get_tracked_events(audit)
        .groupBy(KEY)
        .agg(
            count_distinct("event_id").alias("event_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.max(when(action_is(CREATE), col("event_time"))).alias("last_create"),
        )
    )
    last_create = col("last_create")
    reason = (
        when(last_create.isNull(), "no_create")
        .when(
            last_create > timestamp_literal(sync_cursor(inventory, history_start)),
            "pending",
        )
        .when(last_create > timestamp_literal(history_start), "missed")
        .otherwise("before_floor")
    )
    return (
        audit_summary.join(inventory, KEY, "left_anti")
        .withColumn("reason", reason)
        .drop("last_create")
    )


def outdated_statuses(
    inventory: DataFrame, audit: DataFrame, history_start: datetime = HISTORY_START
) -> DataFrame:
    """Return stored dashboards whose status differs from the audit log as of the cursor.

    All events up to the cursor should already have been applied.
    """
    past_events = get_tracked_events(audit).filter(
        col("event_time") <= timestamp_literal(sync_cursor(inventory, history_start))
    )
    expected = past_events.groupBy(KEY).agg(
        final_status().alias("log_status"), F.max("event_time").alias("last_event")
    )
    mismatches = inventory.join(expected, KEY).filter(
        ~col("lifecycle_status").eqNullSafe(col("log_status"))
    )
    return mismatches.select(
        KEY,
        col("lifecycle_status").alias("stored_status"),
        "log_status",
        col("update_time").alias("stored_update_time"),
        "last_event",
    )


def creator_conflicts(inventory: DataFrame, audit: DataFrame) -> DataFrame:
    """Return dashboards whose stored creator differs from the earliest creator in the audit log, ignoring case."""
    create_events = get_tracked_events(audit).filter(
        action_is(CREATE) & col("user_email").isNotNull()
    )
    audit_creators = create_events.groupBy(KEY).agg(
        F.min(struct("event_time", "user_email")).alias("first"),
        count_distinct(lower("user_email")).alias("creator_count"),
    )
    compared = inventory.join(audit_creators, KEY).select(
        KEY,
        col("creator_user_name").alias("stored_creator"),
        col("first.user_email").alias("first_creator"),
        col("first.event_time").alias("first_created"),
        "creator_count",
    )
    return compared.filter(~lower("stored_creator").eqNullSafe(lower("first_creator")))


def tier_rule_conflicts(inventory: DataFrame, directory: DataFrame) -> DataFrame:
    """Return workspaces that the seed and the sync classify differently, with their stored dashboard counts."""
    workspace_name = col("workspace_name")
    classifications = classify_workspaces(directory).select(
        "workspace_id",
        workspace_name,
        col("workspace_environment").alias("sync_environment"),
        classify_seed_tier(workspace_name).alias("seed_environment"),
        col("is_deprecated").alias("sync_deprecated"),
        seed_deprecated(workspace_name).alias("seed_deprecated"),
    )
    conflicts = classifications.filter(
        "sync_environment <> seed_environment OR sync_deprecated <> seed_deprecated"
    )
    dashboard_counts = inventory.groupBy("workspace_id").agg(
        count("*").alias("dashboards")
    )
    return conflicts.join(dashboard_counts, "workspace_id", "left").fillna(
        0, "dashboards"
    )


def workspace_coverage(
    inventory: DataFrame, audit: DataFrame, directory: DataFrame
) -> DataFrame:
    """For each workspace ID in any input, return the fraction of its logged dashboards found in the inventory."""
    listed = directory.select(
        parse_workspace_id().alias("workspace_id"),
        lit(True).alias("listed"),
        col("status"),
    )
    stored = inventory.select("workspace_id", lit(True).alias("stored"))
    logged = _flag_members(
        get_tracked_events(audit).select("workspace_id", KEY).distinct(),
        inventory,
        KEY,
        "covered",
    )
    combined = listed.unionByName(stored, allowMissingColumns=True).unionByName(
        logged, allowMissingColumns=True
    )
    counts = (
        combined.filter(col("workspace_id").isNotNull())
        .groupBy("workspace_id")
        .agg(
            (count("listed") > 0).alias("in_directory"),
            (count_if(col("status") == RUNNING) > 0).alias("is_running"),
            count("stored").alias("stored"),
            count("covered").alias("logged"),
            count_if("covered").alias("covered"),
        )
    )
    return counts.withColumn("coverage", try_divide("covered", "logged"))


def unalerted_dashboards(inventory: DataFrame, rules: DataFrame) -> DataFrame:
    """Return active dashboards that no scheduled alert could report, each with the first matching reason."""
    alert_time = local_time_to_timestamp(
        utc_date("seed_timestamp"), ALERTS_AT, SCHEDULE_TIMEZONE
    )
    reason = (
        when(col("workspace_environment").isNull(), "no_tier")
        .when(~col("watched"), "no_rule")
        .when(col("create_time").isNull(), "no_create_time")
        .when(col("seed_timestamp").isNull(), "no_insert_time")
        .when(col("seed_timestamp") > alert_time, "after_alert")
    )
    monitored_tiers = rules.select("workspace_environment").distinct()
    return (
        _flag_members(
            inventory.filter(is_active()),
            monitored_tiers,
            "workspace_environment",
            "watched",
        )
        .select(
            KEY,
            "workspace_id",
            "workspace_environment",
            "seed_timestamp",
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )
