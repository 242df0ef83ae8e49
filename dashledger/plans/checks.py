"""Queries that check input data quality and reconcile the inventory against its sources."""

from pyspark.sql import DataFrame, SparkSession

from dashledger.plans.scenario import TODAY
from dashledger.reports import quality, reconcile
from dashledger.sources.inputs import Inputs


def audit_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, duplicates, missing IDs and users, unknown workspaces and delivery time anomalies by day and action."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_log_faults(inputs["audit_log"], inputs["workspaces"])


def listing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed items with missing, duplicate or shared IDs, or with invalid fields, per host."""
    return quality.listing_faults(Inputs(spark, data_dir)["listing_responses"])


def listing_throttle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rate-limited requests and the seed's wait time per host."""
    return quality.throttling(Inputs(spark, data_dir)["listing_responses"])


def inventory_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema constraint violations of each inventory row."""
    return quality.inventory_violations(Inputs(spark, data_dir)["inventory"])


def snapshot_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row deletions and value changes since the earlier inventory snapshot that violate sync invariants."""
    inputs = Inputs(spark, data_dir)
    return quality.impossible_changes(inputs["inventory_earlier"], inputs["inventory"])


def events_lost_to_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving audit events delivered after the cursor had passed their event time."""
    inputs = Inputs(spark, data_dir)
    return reconcile.lost_events(inputs["inventory"], inputs["audit_log"])


def lookback_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of missed events a sync would have recovered, per action and lookback window in days."""
    inputs = Inputs(spark, data_dir)
    return reconcile.lookback_recovery(inputs["inventory"], inputs["audit_log"])


def missed_syncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days up to today that had pending create events but no rows inserted by a sync."""
    inputs = Inputs(spark, data_dir)
    return reconcile.missed_syncs(inputs["inventory"], inputs["audit_log"], TODAY)


def dashboards_missing_from_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboards that have tracked events but no inventory row, with the reason."""
    inputs = Inputs(spark, data_dir)
    return reconcile.missing_dashboards(inputs["inventory"], inputs["audit_log"])


def status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboards whose stored status differs from the status derived from events up to the cursor."""
    inputs = Inputs(spark, data_dir)
    return reconcile.outdated_statuses(inputs["inventory"], inputs["audit_log"])


def creator_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboards whose stored creator differs from the user on their first create event."""
    inputs = Inputs(spark, data_dir)
    return reconcile.creator_conflicts(inputs["inventory"], inputs["audit_log"])


def tier_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workspaces whose tier or deprecation flag differs between the seed and sync rules."""
    inputs = Inputs(spark, data_dir)
    return reconcile.tier_rule_conflicts(inputs["inventory"], inputs["workspaces"])


def workspace_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and logged dashboards per workspace, with the share of logged dashboards in the inventory."""
    inputs = Inputs(spark, data_dir)
    return reconcile.workspace_coverage(
        inputs["inventory"], inputs["audit_log"], inputs["workspaces"]
    )


def unalerted_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active dashboards that no scheduled alert reported, with the reason."""
    inputs = Inputs(spark, data_dir)
    return reconcile.unalerted_dashboards(inputs["inventory"], inputs["alert_rules"])
