"""Streams that derive tables from the audit log: landed events, daily counts and short-lived dashboards."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, date_add, explode
from pyspark.sql.streaming import StreamingQuery

from dashledger.functions.times import DAY, micros_between
from dashledger.operators.audit import action_is, get_change_events, get_tracked_events
from dashledger.operators.workspaces import with_tier
from dashledger.schemas import LANDED_EVENTS_SCHEMA
from dashledger.sources.tables import EventTable, SnapshotTable, get_event_dates
from dashledger.sources.versions import DraftVersion
from dashledger.streaming.batches import StreamConfig, start_foreach_batch
from dashledger.vocabulary import CREATE, KEY, TRASH, UNKNOWN, UPDATE

_UNIDENTIFIED_EVENTS_SCHEMA = (
    "event_id STRING, event_time TIMESTAMP, action_name STRING, display_name STRING, user_email STRING, "
    "workspace_text STRING"
)
_COUNTED_EVENTS_SCHEMA = (
    "event_id STRING, event_date DATE, action_name STRING, workspace_id BIGINT"
)
_ACTIVITY_SCHEMA = "event_date DATE, workspace_environment STRING, creates BIGINT, updates BIGINT, trashes BIGINT"
_SHORT_LIVED_DASHBOARDS_SCHEMA = (
    "create_event_id STRING, trash_event_id STRING, dashboard_id STRING, creator STRING, "
    "created_time TIMESTAMP, trashed_time TIMESTAMP"
)
_ACTION_BY_COUNT_COLUMN = {"creates": CREATE, "updates": UPDATE, "trashes": TRASH}


def streamed_events(spark: SparkSession, path: str) -> EventTable:
    """Return the table that ``start_landing_stream`` appends to."""
    return EventTable(
        spark,
        f"{path}/events",
        f"{LANDED_EVENTS_SCHEMA.toDDL()}, workspace_environment STRING",
    )


def get_quarantine_table(spark: SparkSession, path: str) -> EventTable:
    """Return the table where ``start_landing_stream`` quarantines change events with no dashboard ID."""
    return EventTable(spark, f"{path}/unidentified_events", _UNIDENTIFIED_EVENTS_SCHEMA)


def start_landing_stream(
    audit: DataFrame, workspaces: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Deduplicate tracked events, add their workspace tier and append them to their date partitions.

    Duplicates share an event date, so deduplication only scans the partitions for dates in the micro-batch.
    """
    spark = audit.sparkSession
    landing_table = streamed_events(spark, path)
    quarantine_table = get_quarantine_table(spark, path)

    def process_batch(events: DataFrame, _label: str) -> None:
        days = get_event_dates(events)
        invalid_events = events.filter(col(KEY).isNull()).select(
            *quarantine_table.schema.names, "event_date"
        )
        quarantine_table.append(quarantine_table.unseen(invalid_events, days))
        valid_events = events.filter(col(KEY).isNotNull()).select(
            *LANDED_EVENTS_SCHEMA.names
        )
        landing_table.append(
            with_tier(landing_table.unseen(valid_events, days), workspaces)
        )

    return start_foreach_batch(get_change_events(audit), config, process_batch)


def tier_activity(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table maintained by ``start_tier_activity_stream``."""
    return SnapshotTable(spark, path, _ACTIVITY_SCHEMA)


def start_tier_activity_stream(
    audit: DataFrame, workspaces: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Count distinct create, update and trash events per day and tier. Late events update their event date's counts."""
    spark = audit.sparkSession
    event_table = EventTable(spark, f"{path}/counted_events", _COUNTED_EVENTS_SCHEMA)
    activity_table = tier_activity(spark, path)

    def recompute_counts(events: DataFrame, draft: DraftVersion) -> None:
        days = get_event_dates(events)
        event_table.append(event_table.unseen(events, days))
        count_exprs = (
            count_if(action_is(action)).alias(name)
            for name, action in _ACTION_BY_COUNT_COLUMN.items()
        )
        per_workspace = (
            event_table.read(days)
            .groupBy("event_date", "workspace_id")
            .agg(*count_exprs)
        )
        per_tier = with_tier(per_workspace, workspaces, UNKNOWN).groupBy(
            "event_date", "workspace_environment"
        )
        unchanged = activity_table.read().filter(~col("event_date").isin(days))
        draft.write(
            unchanged.unionByName(
                per_tier.agg(
                    *(F.sum(name).alias(name) for name in _ACTION_BY_COUNT_COLUMN)
                )
            )
        )

    def process_batch(events: DataFrame, label: str) -> None:
        activity_table.publish_once(label, partial(recompute_counts, events))

    return start_foreach_batch(
        get_tracked_events(audit).select(*event_table.schema.names),
        config,
        process_batch,
    )


def short_lives(spark: SparkSession, path: str) -> EventTable:
    """Return the table that ``start_short_lived_dashboard_stream`` appends to, partitioned by trash date."""
    return EventTable(
        spark,
        f"{path}/pairs",
        _SHORT_LIVED_DASHBOARDS_SCHEMA,
        keys=("create_event_id", "trash_event_id"),
    )


def find_short_lived_dashboards(events: DataFrame) -> DataFrame:
    """Join each create event to every trash event for the same dashboard 0 to 24 hours later.

    The output ``event_date`` is the trash date. It is part of the join key, so a create event is only compared with
    trash events from the same day and the next.
    """
    creates = events.filter(action_is(CREATE)).select(
        col("event_id").alias("create_event_id"),
        KEY,
        col("user_email").alias("creator"),
        col("event_time").alias("created_time"),
        explode(array("event_date", date_add("event_date", 1))).alias("event_date"),
    )
    trashes = events.filter(action_is(TRASH)).select(
        col("event_id").alias("trash_event_id"),
        KEY,
        col("event_time").alias("trashed_time"),
        "event_date",
    )
    pairs = creates.join(trashes, [KEY, "event_date"])
    return pairs.filter(micros_between("created_time", "trashed_time").between(0, DAY))


def start_short_lived_dashboard_stream(
    audit: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Append a row for each create event followed by a trash event within 24 hours, once both have arrived."""
    spark = audit.sparkSession
    event_table = EventTable(spark, f"{path}/seen_events", LANDED_EVENTS_SCHEMA)
    pair_table = short_lives(spark, path)

    def process_batch(events: DataFrame, _label: str) -> None:
        days = get_event_dates(events)
        event_table.append(event_table.unseen(events, days))
        candidate_days = {
            day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)
        }
        candidate_events = event_table.read(candidate_days)
        pair_table.append(
            pair_table.unseen(
                find_short_lived_dashboards(candidate_events), candidate_days
            )
        )

    lifecycle_events = (
        get_tracked_events(audit)
        .filter(action_is(CREATE, TRASH))
        .select(*event_table.schema.names)
    )
    return start_foreach_batch(lifecycle_events, config, process_batch)
