"""Queries for file ingestion, event landing and inventory change tracking."""

from pyspark.sql import DataFrame, SparkSession

from dashledger.jobs.landing import land_events
from dashledger.jobs.records import import_records, load_generic_records, load_records
from dashledger.jobs.upkeep import (
    CORRECTIONS,
    refresh_workspaces,
    write_changes,
    write_status_history,
)
from dashledger.operators import history
from dashledger.operators.audit import get_tracked_events
from dashledger.operators.changes import apply_changes
from dashledger.operators.records import rejected_files
from dashledger.plans.scenario import LAST_SYNC_DAY, create_table_from_inputs
from dashledger.schedule import start_of_day
from dashledger.sources.inputs import Inputs
from dashledger.sources.scratch import scratch_path


def read_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from all readable JSON and CSV files, with every value as a string."""
    files = Inputs(spark, data_dir)["record_files"]
    return load_records(scratch_path(spark, "records"), files).read().drop("record_no")


def read_any_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of every record in the readable files, with its type inferred per file."""
    return load_generic_records(
        scratch_path(spark, "fields"), Inputs(spark, data_dir)["record_files"]
    ).read()


def rejected_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files an import would reject, with the rejection reason."""
    return rejected_files(Inputs(spark, data_dir)["record_files"])


def import_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per dashboard from the files and return the updated inventory."""
    inputs = Inputs(spark, data_dir)
    return import_records(
        create_table_from_inputs(inputs), inputs["record_files"]
    ).read()


def land_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated, flattened and typed tracked events to a date-partitioned table and return it."""
    return land_events(
        scratch_path(spark, "events"), Inputs(spark, data_dir)["audit_log"]
    ).read()


def refresh_workspace_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the inventory's workspace names, tiers and flags from the directory and return the corrections."""
    inputs = Inputs(spark, data_dir)
    return refresh_workspaces(
        create_table_from_inputs(inputs), inputs["workspaces"]
    ).read(CORRECTIONS)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates between the earlier and current inventory snapshots."""
    inputs = Inputs(spark, data_dir)
    return write_changes(
        scratch_path(spark, "changes"), inputs["inventory_earlier"], inputs["inventory"]
    ).read()


def replica_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an up-to-date replica by applying the stored change feed to the earlier inventory snapshot."""
    return apply_changes(
        Inputs(spark, data_dir)["inventory_earlier"], snapshot_changes(spark, data_dir)
    )


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alternating active and trashed intervals for each dashboard in the audit log."""
    return write_status_history(
        scratch_path(spark, "history"), Inputs(spark, data_dir)["audit_log"]
    ).read()


def status_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard's status interval as of the start of the last sync day."""
    intervals = history.build_status_intervals(
        get_tracked_events(Inputs(spark, data_dir)["audit_log"])
    )
    return history.get_intervals_as_of(intervals, start_of_day(LAST_SYNC_DAY))
