"""Streaming alerts, raised when an unknown dashboard's create event arrives rather than in the next daily run."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dashledger.operators.alerts import route_alerts
from dashledger.operators.audit import (
    action_is,
    filter_events_after,
    get_tracked_events,
)
from dashledger.operators.workspaces import classify_workspaces
from dashledger.schedule import HISTORY_START
from dashledger.sources.tables import LogTable
from dashledger.streaming.batches import StreamConfig, start_foreach_batch
from dashledger.vocabulary import CREATE, KEY

CREATES = "creates"

_RAISED_ALERTS_SCHEMA = "alert_name STRING, dashboard_id STRING, workspace_id BIGINT, workspace_name STRING, workspace_environment STRING"


def raised_alerts(spark: SparkSession, path: str) -> LogTable:
    """Return the table that ``start_alert_stream`` appends to."""
    return LogTable(spark, path, _RAISED_ALERTS_SCHEMA)


def start_alert_stream(
    audit: DataFrame,
    read_workspaces: Callable[[], DataFrame],
    inventory: DataFrame,
    rules: DataFrame,
    path: str,
    config: StreamConfig,
    cutoff: datetime = HISTORY_START,
) -> StreamingQuery:
    """Alert on created dashboards missing from the inventory, once per rule for the workspace's tier.

    The workspace directory is reloaded for every micro-batch, so a running stream picks up new workspaces. Create
    events are deduplicated in Spark's state store, which holds one entry per unknown dashboard and workspace.
    """
    table = raised_alerts(audit.sparkSession, path)

    def process_batch(new_creates: DataFrame, label: str) -> None:
        # The state store only advances if every micro-batch is fully consumed, including replayed ones.
        if table.latest(label):
            new_creates.write.format("noop").mode("append").save()
            return
        with table.publish(label) as draft:
            enriched = draft.attach(CREATES, new_creates).join(
                classify_workspaces(read_workspaces()), "workspace_id"
            )
            draft.write(route_alerts(enriched, rules))

    creates = (
        get_tracked_events(filter_events_after(audit, cutoff))
        .filter(action_is(CREATE))
        .select(KEY, "workspace_id")
    )
    return start_foreach_batch(
        creates.join(inventory, KEY, "left_anti").dropDuplicates(),
        config,
        process_batch,
    )
