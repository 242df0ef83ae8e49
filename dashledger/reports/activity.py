"""Reports on dashboard lifecycle activity over time and across workspaces, based on the audit log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    unix_date,
    unix_micros,
    zeroifnull,
)

from dashledger.operators.audit import action_is, final_status, get_tracked_events
from dashledger.operators.calendar import cross_join_dates
from dashledger.operators.workspaces import with_tier
from dashledger.sources.scratch import materialize
from dashledger.vocabulary import ACTIVE, CREATE, KEY, PRODUCTION, UNKNOWN

_TIER_COLUMN = "workspace_environment"


def active_by_day(inventory: DataFrame, audit: DataFrame) -> DataFrame:
    """Count the audit log's dashboards active at end of day, gained and lost, per inventory tier and day.

    Status is evaluated only on days when a dashboard has events. The active count is a running sum of daily
    deltas, which avoids cross joining dashboards with dates; both windows hold at most one row per day.
    """
    daily_status = (
        get_tracked_events(audit)
        .groupBy(KEY, "event_date")
        .agg((final_status() == ACTIVE).alias("is_active"))
    )
    was_active = lag("is_active", 1, False).over(
        Window.partitionBy(KEY).orderBy("event_date")
    )
    daily_deltas = (
        daily_status.withColumn("was_active", was_active)
        .join(inventory.select(KEY, _TIER_COLUMN), KEY, "left")
        .fillna(UNKNOWN, _TIER_COLUMN)
        .groupBy(_TIER_COLUMN, "event_date")
        .agg(
            count_if(col("is_active") & ~col("was_active")).alias("gained"),
            count_if(col("was_active") & ~col("is_active")).alias("lost"),
        )
    )
    daily_deltas = materialize(daily_deltas, "movements")
    date_spine = cross_join_dates(
        daily_deltas.select(_TIER_COLUMN).distinct(), daily_deltas, "event_date"
    )
    active_count = F.sum(col("gained") - col("lost")).over(
        Window.partitionBy(_TIER_COLUMN).orderBy("event_date")
    )
    filled_deltas = date_spine.join(
        daily_deltas, [_TIER_COLUMN, "event_date"], "left"
    ).fillna(0)
    return filled_deltas.select(
        _TIER_COLUMN, "event_date", active_count.alias("active"), "gained", "lost"
    )


def creation_bursts(
    audit: DataFrame, min_created: int = 10, factor: int = 5, baseline_days: int = 14
) -> DataFrame:
    """Find days when a workspace's creations reach both ``min_created`` and ``factor`` times its trailing daily average."""
    create_events = get_tracked_events(audit).filter(
        action_is(CREATE) & col("workspace_id").isNotNull()
    )
    daily_counts = create_events.groupBy("workspace_id", "event_date").agg(
        count_distinct(KEY).alias("created")
    )
    baseline_window = (
        Window.partitionBy("workspace_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    created = col("created")
    return daily_counts.withColumn(
        "previous_created", zeroifnull(F.sum(created).over(baseline_window))
    ).filter(
        (created >= min_created)
        & (created * baseline_days >= col("previous_created") * factor)
    )


def cross_workspace_dashboards(audit: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Find dashboards changed in more than one workspace.

    The first workspace determines which alert fires, so those flagged ``reached_production`` bypass production review.
    """
    events = get_tracked_events(audit).filter(col("workspace_id").isNotNull())
    activity_ranges = events.groupBy(KEY, "workspace_id").agg(
        F.min("event_time").alias("arrived"), F.max("event_time").alias("last_seen")
    )
    per_dashboard = (
        with_tier(activity_ranges, workspaces)
        .groupBy(KEY)
        .agg(
            count("*").alias("workspace_count"),
            F.min(struct("arrived", "workspace_id", _TIER_COLUMN)).alias("first"),
            F.min(
                struct(-unix_micros("last_seen"), "workspace_id", _TIER_COLUMN)
            ).alias("last"),
            bool_or(col(_TIER_COLUMN).eqNullSafe(PRODUCTION)).alias(
                "was_in_production"
            ),
        )
    )
    first, last = col("first"), col("last")
    return per_dashboard.filter(col("workspace_count") > 1).select(
        KEY,
        "workspace_count",
        first.workspace_id.alias("first_workspace_id"),
        last.workspace_id.alias("last_workspace_id"),
        first[_TIER_COLUMN].alias("first_environment"),
        last[_TIER_COLUMN].alias("last_environment"),
        (col("was_in_production") & ~first[_TIER_COLUMN].eqNullSafe(PRODUCTION)).alias(
            "reached_production"
        ),
    )
