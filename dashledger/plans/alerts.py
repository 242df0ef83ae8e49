"""Queries for the daily new-dashboard check and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dashledger.jobs.alerts import (
    LISTS,
    check_new_dashboards,
    queue_alerts,
    write_alert_rows,
)
from dashledger.jobs.seed import seed_inventory
from dashledger.jobs.workflows import (
    run_daily_workflow,
    sync_and_check,
    sync_and_list_alerts,
)
from dashledger.operators import alerts
from dashledger.operators.check import check_history
from dashledger.plans.scenario import (
    LAST_SYNC_DAY,
    SEED_TIME,
    SYNC_TIME,
    TODAY,
    create_catalog_table,
    allocate_scratch_table,
    create_table_from_inputs,
)
from dashledger.sources.inputs import Inputs
from dashledger.sources.scratch import scratch_path


def new_dashboard_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check for the last sync date and return the count, message and advice per tier, with the summary."""
    return check_new_dashboards(
        Inputs(spark, data_dir)["inventory"], LAST_SYNC_DAY
    ).tiers


def daily_sync_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's sync and return the number of new active dashboards per tier, with the summary."""
    inputs = Inputs(spark, data_dir)
    result = sync_and_check(
        create_table_from_inputs(inputs),
        inputs["audit_log"],
        inputs["workspaces"],
        SYNC_TIME,
    )
    return result.tiers.drop("message", "advice")


def check_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check's counts and summary for each day in the inventory's date range."""
    return check_history(Inputs(spark, data_dir)["inventory"])


def alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's rows for the last sync date, numbered newest first."""
    inputs = Inputs(spark, data_dir)
    return alerts.build_alert_rows(
        inputs["inventory"], inputs["alert_rules"], LAST_SYNC_DAY
    )


def daily_sync_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's sync and return each alert's rows for the newly inserted active dashboards."""
    inputs = Inputs(spark, data_dir)
    source_dfs = inputs["audit_log"], inputs["workspaces"], inputs["alert_rules"]
    return sync_and_list_alerts(
        create_table_from_inputs(inputs),
        *source_dfs,
        scratch_path(spark, "lists"),
        SYNC_TIME
    ).read()


def seed_backfill_alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's rows after the initial seed, when every active dashboard counts as new."""
    inputs = Inputs(spark, data_dir)
    seed_result = seed_inventory(
        allocate_scratch_table(spark),
        inputs["workspaces"],
        inputs["listing_responses"],
        SEED_TIME,
    )
    return write_alert_rows(
        scratch_path(spark, "lists"), seed_result.read(), inputs["alert_rules"], TODAY
    ).read()


def alert_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's row count and status for each day in the inventory's date range."""
    inputs = Inputs(spark, data_dir)
    return alerts.evaluate_alerts(inputs["inventory"], inputs["alert_rules"])


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each daily evaluation sends a notification, based on its rule's notification mode."""
    rules_df = Inputs(spark, data_dir)["alert_rules"]
    return alerts.decide_notifications(
        alert_status_history(spark, data_dir), rules_df
    ).drop("row_count")


def silenced_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days a triggered alert was suppressed because it notifies only once for consecutive triggers."""
    inputs = Inputs(spark, data_dir)
    return alerts.find_suppressed_alerts(inputs["inventory"], inputs["alert_rules"])


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rendered message per subscriber for each evaluation that sends a notification."""
    inputs = Inputs(spark, data_dir)
    return queue_alerts(
        scratch_path(spark, "alerts"), inputs["inventory"], inputs["alert_rules"]
    ).read()


def alert_outbox_later_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new messages queued for the current inventory after a run on the earlier snapshot."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "alerts")
    queue_alerts(path, inputs["inventory_earlier"], inputs["alert_rules"])
    return queue_alerts(path, inputs["inventory"], inputs["alert_rules"]).read()


def daily_run_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily workflow on a catalog table and return today's default alert messages with all their rows."""
    inputs = Inputs(spark, data_dir)
    outbox = run_daily_workflow(
        create_catalog_table(inputs),
        inputs["audit_log"],
        inputs["workspaces"],
        SYNC_TIME,
        scratch_path(spark, "alerts"),
        since=TODAY,
        subscribers=["duty@corp.example"],
        link="https://alerts.example/view",
    )
    message_rows_df = (
        outbox.read()
        .drop("status")
        .join(outbox.read(LISTS), ["alert_name", "run_date"])
    )
    return message_rows_df.withColumn("body", when(col("row_no") == 1, col("body")))
