"""Reporting new dashboards. Messages are queued in a table; sending them is left to a mailer."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dashledger.operators.alerts import (
    ROWS_PER_MESSAGE,
    build_alert_rows,
    build_outbox,
    decide_notifications,
    evaluate_alerts,
    merge_alert_history,
    build_notification_rows,
)
from dashledger.operators.check import build_tier_messages
from dashledger.sources.tables import LogTable, SnapshotTable
from dashledger.sources.versions import Version, VersionedTable

log = logging.getLogger(__name__)

# Datasets attached to an outbox version: the evaluations behind its messages, and their full dashboard lists.
DUE = "due"
LISTS = "lists"

_ALERT_ROWS_SCHEMA = "alert_name STRING, row_no BIGINT, dashboard_id STRING, creator STRING, workspace_name STRING, created_at STRING"
_STATUS_SCHEMA = "alert_name STRING, run_date DATE, row_count BIGINT, status STRING"
_MESSAGE_SCHEMA = "alert_name STRING, run_date DATE, subscriber STRING, status STRING, row_count BIGINT, subject STRING, body STRING"
_EVALUATION_KEYS = ["alert_name", "run_date", "status"]


class CheckResult(NamedTuple):
    """The result of a new-dashboard check: a summary and one row per tier."""

    summary: str
    tiers: DataFrame


def check_new_dashboards(inventory_df: DataFrame, run_date: date) -> CheckResult:
    """Count the day's new dashboards, log a line for each tier, and end with the summary."""
    tiers_df = build_tier_messages(inventory_df, run_date)
    rows = tiers_df.collect()
    for row in rows:
        log.info("%s", ". ".join(filter(None, (row.message, row.advice))))
    log.info("%s", rows[0].summary)
    return CheckResult(rows[0].summary, tiers_df)


class AlertLists(VersionedTable):
    """The full dashboard list for each alert, versioned by day and partitioned by alert name."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _ALERT_ROWS_SCHEMA, partition_by="alert_name")

    def rows_of(self, version: Version) -> DataFrame:
        # Empty partition values are read back as null. Alert names are never null, so restore the empty string.
        return super().rows_of(version).fillna("", "alert_name")

    def read_day(self, run_date: date) -> DataFrame:
        """Read the lists written by the latest run for ``run_date``."""
        version = self.latest(str(run_date))
        return version.read() if version else self.empty()


def write_alert_rows(
    path: str, inventory_df: DataFrame, rules_df: DataFrame, run_date: date
) -> Version:
    """Write each alert's full list for ``run_date`` to ``AlertLists``. A rerun replaces that day's lists."""
    return AlertLists(inventory_df.sparkSession, path).store(
        str(run_date), build_alert_rows(inventory_df, rules_df, run_date)
    )


def get_alert_status_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of daily alert statuses maintained by ``queue_alerts``."""
    return SnapshotTable(spark, f"{path}/statuses", _STATUS_SCHEMA)


def get_outbox_table(spark: SparkSession, path: str) -> LogTable:
    """Return the table of all messages queued by ``queue_alerts``. A mailer sends each version's rows once."""
    return LogTable(spark, f"{path}/outbox", _MESSAGE_SCHEMA)


def queue_alerts(
    path: str,
    inventory_df: DataFrame,
    rules_df: DataFrame,
    end_date: date | None = None,
    since: date | None = None,
    rows_per_message: int = ROWS_PER_MESSAGE,
) -> Version:
    """Evaluate all alerts up to ``end_date`` and queue the messages that are due and not yet in the outbox.

    Skipped days are backfilled, except those before ``since``. Only evaluations not stored by earlier runs can notify,
    so new subscribers receive no historical alerts. Returns the outbox version containing the new messages. Each
    message includes at most ``rows_per_message`` dashboards; the version's ``lists`` dataset contains all of them.
    """
    spark = inventory_df.sparkSession
    status_table = get_alert_status_table(spark, path)
    outbox_table = get_outbox_table(spark, path)
    # Statuses are committed after the outbox, so a failure between the two commits loses no messages.
    with status_table.publish("evaluate") as status_draft, outbox_table.publish(
        "queue"
    ) as outbox_draft:
        processed_df = status_table.read()
        status_draft.write(
            merge_alert_history(
                processed_df, evaluate_alerts(inventory_df, rules_df, end_date)
            )
        )
        decisions_df = decide_notifications(status_draft.version.read(), rules_df).join(
            processed_df, _EVALUATION_KEYS, "left_anti"
        )
        is_due = col("notify") & (col("run_date") >= since) if since else col("notify")
        due_df = outbox_draft.attach(DUE, decisions_df.filter(is_due))
        lists_df = outbox_draft.attach(
            LISTS, build_notification_rows(due_df, inventory_df, rules_df)
        )
        messages_df = build_outbox(
            due_df,
            lists_df,
            outbox_draft.version.folder(LISTS),
            rules_df,
            rows_per_message,
        )
        already_queued_df = outbox_table.read(
            status_draft.base.report["outbox_version"] + 1 if status_draft.base else 0
        )
        outbox_draft.write(
            messages_df.join(
                already_queued_df, [*_EVALUATION_KEYS, "subscriber"], "left_anti"
            )
        )
        status_draft.report["outbox_version"] = outbox_draft.version.number
    return outbox_draft.version
