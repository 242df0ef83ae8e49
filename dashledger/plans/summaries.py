"""Exact and sketch-based aggregate queries over the inventory and the audit log."""

from pyspark.sql import DataFrame, SparkSession

from dashledger.plans.scenario import SYNC_TIME, TODAY
from dashledger.reports import activity, estimates, inventory
from dashledger.sources.inputs import Inputs


def inventory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard counts by status and distinct creator counts per workspace, per tier and overall."""
    return inventory.inventory_rollup(Inputs(spark, data_dir)["inventory"])


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active dashboards per tier and folder, including subfolders."""
    return inventory.folder_rollup(Inputs(spark, data_dir)["inventory"])


def top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten creators in each tier by active dashboard count."""
    return inventory.top_creators(Inputs(spark, data_dir)["inventory"])


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p95 and maximum delay until a dashboard is added to the inventory, per tier and source."""
    return inventory.detection_delay(Inputs(spark, data_dir)["inventory"])


def decommission_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active dashboards in deprecated workspaces by usage over the last 30 days."""
    inputs = Inputs(spark, data_dir)
    return inventory.decommission_worklist(
        inputs["inventory"], inputs["audit_log"], SYNC_TIME
    )


def orphaned_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboards used in the last 30 days whose creator was inactive in that period, with a fallback contact."""
    inputs = Inputs(spark, data_dir)
    return inventory.orphaned_dashboards(
        inputs["inventory"], inputs["audit_log"], SYNC_TIME
    )


def stale_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active dashboards that have not been modified or used for 60 days."""
    inputs = Inputs(spark, data_dir)
    return inventory.stale_dashboards(inputs["inventory"], inputs["audit_log"], TODAY)


def active_dashboards_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active dashboards per day and tier, along with daily additions and removals."""
    inputs = Inputs(spark, data_dir)
    return activity.active_by_day(inputs["inventory"], inputs["audit_log"])


def creation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a workspace has at least ten new dashboards and at least five times its two-week average."""
    return activity.creation_bursts(Inputs(spark, data_dir)["audit_log"])


def cross_workspace_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboards modified in multiple workspaces, flagging those promoted to production from another tier."""
    inputs = Inputs(spark, data_dir)
    return activity.cross_workspace_dashboards(
        inputs["audit_log"], inputs["workspaces"]
    )


def approx_distinct_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of editors and edited dashboards per tier, weekly and overall."""
    inputs = Inputs(spark, data_dir)
    return estimates.distinct_editors(inputs["audit_log"], inputs["workspaces"])


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of event delivery lag to help size the sync lookback window."""
    return estimates.delivery_lag(Inputs(spark, data_dir)["audit_log"])


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboards, workspaces and users that account for at least 0.2% of the tracked rows."""
    return estimates.heavy_hitters(Inputs(spark, data_dir)["audit_log"])
