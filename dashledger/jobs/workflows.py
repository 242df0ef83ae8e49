"""Workflows that chain jobs. Each step reads the previous step's stored output and runs only if it succeeded."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from dashledger.jobs.alerts import (
    CheckResult,
    check_new_dashboards,
    queue_alerts,
    write_alert_rows,
)
from dashledger.jobs.seed import seed_inventory
from dashledger.jobs.sync import sync_inventory
from dashledger.schedule import HISTORY_START, as_utc
from dashledger.sources.inputs import CATALOG_PREFIX
from dashledger.sources.inventory import InventoryTable, open_inventory
from dashledger.sources.rules import build_default_rules
from dashledger.sources.versions import Version


def install(
    table: InventoryTable,
    audit: DataFrame,
    directory: DataFrame,
    responses: DataFrame,
    seed_time: datetime,
    sync_time: datetime,
    floor: datetime = HISTORY_START,
) -> Version:
    """Run the initial load: create and seed the table, then merge the audit history. A completed seed is skipped."""
    seed_inventory(table, directory, responses, seed_time)
    return sync_inventory(table, audit, directory, sync_time, floor)


def sync_and_check(
    table: InventoryTable,
    audit: DataFrame,
    directory: DataFrame,
    run_time: datetime,
    floor: datetime = HISTORY_START,
    lookback: timedelta = timedelta(0),
) -> CheckResult:
    """Run the daily sync, then count the new dashboards for the run's UTC date."""
    version = sync_inventory(table, audit, directory, run_time, floor, lookback)
    return check_new_dashboards(version.read(), as_utc(run_time).date())


def sync_and_list_alerts(
    table: InventoryTable,
    audit: DataFrame,
    directory: DataFrame,
    rules: DataFrame,
    output_path: str,
    run_time: datetime,
    floor: datetime = HISTORY_START,
) -> Version:
    """Sync the inventory, then write each alert's rows for the run's UTC date."""
    version = sync_inventory(table, audit, directory, run_time, floor)
    return write_alert_rows(output_path, version.read(), rules, as_utc(run_time).date())


def run_daily_workflow(
    table_name: str,
    audit: DataFrame,
    directory: DataFrame,
    run_time: datetime,
    alerts_path: str,
    since: date,
    subscribers: Sequence[str],
    link: str | None = None,
) -> Version:
    """Sync a catalog table, check for new dashboards, and queue the default alerts for each day from ``since``.

    Returns the outbox version. The merged rows are visible under ``table_name`` as soon as the sync completes.
    """
    table = open_inventory(audit.sparkSession, CATALOG_PREFIX + table_name)
    sync_and_check(table, audit, directory, run_time)
    rules = build_default_rules(table.spark, subscribers, link)
    return queue_alerts(
        alerts_path, table.read(), rules, as_utc(run_time).date(), since
    )
