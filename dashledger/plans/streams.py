"""Streaming queries that process all available input and return the sink table."""

from pyspark.sql import DataFrame, SparkSession

from dashledger.plans.scenario import SYNC_TIME, create_table_from_inputs
from dashledger.sources.inputs import Inputs
from dashledger.sources.scratch import scratch_path
from dashledger.streaming import alerts, events, listings
from dashledger.streaming.batches import StreamConfig
from dashledger.streaming.sync import start_sync_stream


def _create_initial_progress(spark: SparkSession) -> StreamConfig:
    return StreamConfig(scratch_path(spark, "progress"))


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events after the history start, including late arrivals, and return the updated inventory."""
    inputs = Inputs(spark, data_dir)
    table = create_table_from_inputs(inputs)
    audit_stream = inputs.stream("audit_log")
    start_sync_stream(
        audit_stream,
        inputs["workspaces"],
        table,
        _create_initial_progress(spark),
        SYNC_TIME,
    ).awaitTermination()
    return table.read()


def stream_new_dashboard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per matching rule for each created dashboard missing from the inventory."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "alerts")
    sources = (
        inputs.stream("audit_log"),
        lambda: inputs["workspaces"],
        inputs["inventory"],
        inputs["alert_rules"],
    )
    alerts.start_alert_stream(
        *sources, path, _create_initial_progress(spark)
    ).awaitTermination()
    return alerts.raised_alerts(spark, path).read()


def stream_audit_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land deduplicated tracked events enriched with their workspace tier."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "events")
    sources = inputs.stream("audit_log"), inputs["workspaces"]
    events.start_landing_stream(
        *sources, path, _create_initial_progress(spark)
    ).awaitTermination()
    return events.streamed_events(spark, path).read()


def stream_tier_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct create, update and trash events per day and tier."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "activity")
    sources = inputs.stream("audit_log"), inputs["workspaces"]
    events.start_tier_activity_stream(
        *sources, path, _create_initial_progress(spark)
    ).awaitTermination()
    return events.tier_activity(spark, path).read()


def stream_short_lived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each create event to every trash event for the same dashboard in the following 24 hours."""
    audit_stream = Inputs(spark, data_dir).stream("audit_log")
    path = scratch_path(spark, "short-lives")
    events.start_short_lived_dashboard_stream(
        audit_stream, path, _create_initial_progress(spark)
    ).awaitTermination()
    return events.short_lives(spark, path).read()


def stream_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing record for each dashboard and the number of times it was listed."""
    response_stream = Inputs(spark, data_dir).stream("listing_responses")
    path = scratch_path(spark, "staging")
    listings.start_listing_stream(
        response_stream, path, _create_initial_progress(spark)
    ).awaitTermination()
    return listings.staged_items(spark, path).read().drop("item_no")
