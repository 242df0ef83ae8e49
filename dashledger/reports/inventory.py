"""Summaries of the inventory, and lists of dashboards that need attention."""

from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    col,
    concat,
    count_distinct,
    count_if,
    date_diff,
    desc,
    explode,
    greatest,
    grouping,
    lit,
    lower,
    min_by,
    row_number,
    sequence,
    split,
    struct,
    when,
)

from dashledger.functions.times import (
    DAY,
    SECOND,
    timestamp_literal,
    seconds_between,
    utc_date,
)
from dashledger.operators.audit import action_is, filter_events_after, flatten_audit
from dashledger.operators.check import is_active
from dashledger.operators.ordering import (
    exact_quantiles,
    join_null_safe,
    add_row_number,
)
from dashledger.sources.scratch import materialize
from dashledger.vocabulary import KEY, TRASHED, UPDATE, VIEW

RECENT_PERIOD = timedelta(days=30)

_TIER_COLUMN = "workspace_environment"


def inventory_rollup(inventory: DataFrame) -> DataFrame:
    """Count dashboards by status and distinct creators (case-insensitive) per workspace, per tier and overall."""
    counts = {
        "dashboards": F.count("*"),
        "active": count_if(is_active()),
        "trashed": count_if(col("lifecycle_status") == TRASHED),
        "deprecated": count_if("is_deprecated"),
    }
    per_creator = inventory.groupBy(
        _TIER_COLUMN, "workspace_id", lower("creator_user_name").alias("creator")
    ).agg(*(count.alias(name) for name, count in counts.items()))
    # A rollup over empty input has no grand total row. Adding a row of zeros guarantees one.
    zero_row = inventory.sparkSession.range(1).select(
        *(lit(0).alias(name) for name in counts)
    )
    level = (
        when(grouping(_TIER_COLUMN) == 1, "total")
        .when(grouping("workspace_id") == 1, "tier")
        .otherwise("workspace")
    )
    rollup = (
        per_creator.unionByName(zero_row, allowMissingColumns=True)
        .rollup(_TIER_COLUMN, "workspace_id")
        .agg(
            level.alias("level_name"),
            *(F.sum(name).alias(name) for name in counts),
            count_distinct("creator").alias("creators"),
        )
        .select("level_name", _TIER_COLUMN, "workspace_id", *counts, "creators")
    )
    return rollup.filter((col("dashboards") > 0) | (col("level_name") == "total"))


def folder_rollup(inventory: DataFrame) -> DataFrame:
    """Count active dashboards per tier and folder, including subfolders; ``direct`` excludes subfolders."""
    per_path = (
        inventory.filter(is_active() & col("parent_path").isNotNull())
        .groupBy(_TIER_COLUMN, "parent_path")
        .count()
    )
    ancestors = per_path.withColumn(
        "segments", array_remove(split("parent_path", "/"), "")
    ).withColumn("depth", explode(sequence(lit(0), array_size("segments"))))
    folder = concat(lit("/"), array_join(F.slice("segments", 1, col("depth")), "/"))
    return ancestors.groupBy(_TIER_COLUMN, folder.alias("folder"), "depth").agg(
        F.sum("count").alias("dashboards"),
        F.sum(
            when(col("depth") == array_size("segments"), col("count")).otherwise(0)
        ).alias("direct"),
    )


def top_creators(inventory: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` creators by active dashboard count in each tier, with their share of the tier.

    Each task keeps only its local top N before the final ranking, so no single task receives all of a tier's creators.
    """
    active_with_creator = inventory.filter(
        is_active() & col("creator_user_name").isNotNull()
    )
    per_creator = active_with_creator.groupBy(
        _TIER_COLUMN, lower("creator_user_name").alias("creator")
    ).agg(
        F.count("*").alias("dashboards"),
        count_distinct("workspace_id").alias("workspace_count"),
    )
    rank = row_number().over(
        Window.partitionBy(_TIER_COLUMN).orderBy(desc("dashboards"), "creator")
    )
    top_ranked = per_creator.withColumn("rank_no", rank).filter(col("rank_no") <= top_n)
    return join_null_safe(
        top_ranked, active_with_creator.groupBy(_TIER_COLUMN).count(), [_TIER_COLUMN]
    ).select(
        _TIER_COLUMN,
        "rank_no",
        "creator",
        "dashboards",
        "workspace_count",
        (col("dashboards") / col("count")).alias("tier_share"),
    )


def detection_delay(inventory: DataFrame) -> DataFrame:
    """Compute exact statistics of the seconds from dashboard creation to inventory insert, per tier and source."""
    group_columns = [_TIER_COLUMN, "source"]
    delays = inventory.select(
        *group_columns, seconds_between("create_time", "seed_timestamp").alias("delay")
    )
    delays = delays.filter(col("delay").isNotNull())
    totals = delays.groupBy(*group_columns).agg(
        F.count("*").alias("dashboards"),
        F.max("delay").alias("max_seconds"),
        count_if(col("delay") > DAY // SECOND).alias("over_one_day"),
    )
    probabilities = {"median_seconds": Fraction(1, 2), "p95_seconds": Fraction(19, 20)}
    quantiles = exact_quantiles(
        delays.groupBy(*group_columns, "delay").count(),
        group_columns,
        "delay",
        probabilities,
    )
    return join_null_safe(totals, quantiles, group_columns).select(
        *group_columns, "dashboards", *probabilities, "max_seconds", "over_one_day"
    )


def _get_recent_events(
    audit: DataFrame, as_of: datetime, period: timedelta
) -> DataFrame:
    """Return flattened events in ``[as_of - period, as_of)``, with the lowercased email as ``user``."""
    recent_events = filter_events_after(
        audit, as_of - period - timedelta.resolution
    ).filter(col("event_time") < timestamp_literal(as_of))
    return flatten_audit(recent_events).withColumn("user", lower("user_email"))


def _count_usage_by_user(dashboards: DataFrame, events: DataFrame) -> DataFrame:
    """Count distinct views and updates of the given dashboards per user, aggregating before the join."""
    usage_events = events.filter(action_is(VIEW, UPDATE) & col(KEY).isNotNull()).select(
        "event_id", KEY, "action_name", "user"
    )
    per_user = (
        usage_events.distinct()
        .groupBy(KEY, "user")
        .agg(
            count_if(action_is(VIEW)).alias("view_count"),
            count_if(action_is(UPDATE)).alias("update_count"),
        )
    )
    return per_user.join(dashboards.select(KEY), KEY)


def decommission_worklist(
    inventory: DataFrame,
    audit: DataFrame,
    as_of: datetime,
    period: timedelta = RECENT_PERIOD,
) -> DataFrame:
    """Rank the active dashboards in each deprecated workspace by recent usage; ``priority`` 1 is the most used."""
    deprecated_dashboards = inventory.filter(is_active() & col("is_deprecated")).select(
        KEY, "workspace_id", "creator_user_name"
    )
    per_user = _count_usage_by_user(
        deprecated_dashboards, _get_recent_events(audit, as_of, period)
    )
    sums = (F.sum(name).alias(name) for name in ("view_count", "update_count"))
    usage_counts = per_user.groupBy(KEY).agg(*sums, F.count("user").alias("user_count"))
    worklist = deprecated_dashboards.join(usage_counts, KEY, "left").fillna(
        0, ["view_count", "update_count", "user_count"]
    )
    priority_order = [(col("view_count") + col("update_count")).desc(), KEY]
    return add_row_number(worklist, ["workspace_id"], priority_order, "priority")


def orphaned_dashboards(
    inventory: DataFrame,
    audit: DataFrame,
    as_of: datetime,
    period: timedelta = RECENT_PERIOD,
) -> DataFrame:
    """Find active, recently used dashboards whose creator is unknown or has no recent events of any kind.

    These have no owner to respond to a review or migration request. The ``contact`` is the user with the most
    updates, with ties broken by most views, then by ascending email address. The counts are for that user.
    """
    events = _get_recent_events(audit, as_of, period).filter(col("user").isNotNull())
    active_dashboards = inventory.filter(is_active()).withColumn(
        "user", lower("creator_user_name")
    )
    orphans = join_null_safe(
        active_dashboards, events.select("user").distinct(), ["user"], "left_anti"
    )
    orphans = materialize(
        orphans.select(KEY, _TIER_COLUMN, "creator_user_name"), "orphans"
    )
    per_user = _count_usage_by_user(orphans, events).withColumnRenamed(
        "user", "contact"
    )
    contact_sort_key = struct(-col("update_count"), -col("view_count"), "contact")
    top_contact = min_by(
        struct("contact", "update_count", "view_count"), contact_sort_key
    )
    return orphans.join(
        per_user.groupBy(KEY).agg(top_contact.alias("closest")), KEY
    ).select(*orphans.columns, "closest.*")


def stale_dashboards(
    inventory: DataFrame, audit: DataFrame, as_of: date, min_idle_days: int = 60
) -> DataFrame:
    """Find active dashboards with no change or event of any kind for ``min_idle_days``, or no known activity time."""
    last_event_times = (
        flatten_audit(audit).groupBy(KEY).agg(F.max("event_time").alias("last_event"))
    )
    last_activity = greatest("create_time", "update_time", "last_event")
    candidates = (
        inventory.filter(is_active())
        .join(last_event_times, KEY, "left")
        .select(
            KEY,
            _TIER_COLUMN,
            "creator_user_name",
            last_activity.alias("last_activity"),
            date_diff(lit(as_of), utc_date(last_activity)).alias("idle_days"),
        )
    )
    return candidates.filter(
        col("idle_days").isNull() | (col("idle_days") >= min_idle_days)
    )
