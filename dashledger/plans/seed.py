"""Queries that scan workspace listings and seed the inventory from them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc

from dashledger.jobs.seed import (
    ListingFailedError,
    seed_inventory,
    seed_workspace,
    write_pages,
)
from dashledger.operators.listing import HTTP_OK, extract_response_items
from dashledger.operators.seed import summarize_endpoint_scans, build_ingest_report
from dashledger.operators.workspaces import resolve_workspace, get_workspace_endpoints
from dashledger.plans.scenario import (
    SEED_TIME,
    allocate_scratch_table,
    create_table_from_inputs,
)
from dashledger.reports.dry_runs import seed_totals
from dashledger.reports.reconcile import listing_differences
from dashledger.sources.inputs import Inputs
from dashledger.sources.scratch import materialize, scratch_path

log = logging.getLogger(__name__)


def initial_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new inventory from every running workspace whose listing scan completed."""
    inputs = Inputs(spark, data_dir)
    return seed_inventory(
        allocate_scratch_table(spark),
        inputs["workspaces"],
        inputs["listing_responses"],
        SEED_TIME,
    ).read()


def reseed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reseed the inventory, inserting new rows and overwriting update time, parent path and status on matches."""
    inputs = Inputs(spark, data_dir)
    return seed_inventory(
        create_table_from_inputs(inputs),
        inputs["workspaces"],
        inputs["listing_responses"],
        SEED_TIME,
    ).read()


def seed_single_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed only the host with the most successful responses. The inventory is unchanged if its listing fails."""
    inputs = Inputs(spark, data_dir)
    table = create_table_from_inputs(inputs)
    responses = inputs["listing_responses"]
    success_counts = responses.groupBy("host").agg(
        count_if(col("http_status") == HTTP_OK).alias("successes")
    )
    if top_host_row := success_counts.orderBy(desc("successes"), "host").first():
        try:
            seed_workspace(
                table, inputs["workspaces"], responses, SEED_TIME, top_host_row.host
            )
        except ListingFailedError as exc:
            log.error("the seed failed: %s", exc)
    return table.read()


def seed_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workspaces a seed scans, deduplicated by name, with their host and tier."""
    return get_workspace_endpoints(Inputs(spark, data_dir)["workspaces"])


def resolve_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each host in the listing responses to its workspace."""
    inputs = Inputs(spark, data_dir)
    return resolve_workspace(inputs["listing_responses"], inputs["workspaces"])


def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's page requests with their attempt count, outcome and item count."""
    responses = Inputs(spark, data_dir)["listing_responses"]
    return write_pages(scratch_path(spark, "pages"), responses).read()


def listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed items from all successful responses, including duplicates and items without an ID."""
    return extract_response_items(Inputs(spark, data_dir)["listing_responses"]).drop(
        "host"
    )


def seed_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workspace's seed ingestion counts or failure reason, plus overall totals."""
    inputs = Inputs(spark, data_dir)
    scan_results = summarize_endpoint_scans(
        get_workspace_endpoints(inputs["workspaces"]), listing_scan(spark, data_dir)
    )
    return build_ingest_report(materialize(scan_results, "results"))


def seed_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate, inserted and matched listing items in a dry run of ``reseed_inventory``."""
    inputs = Inputs(spark, data_dir)
    return seed_totals(
        inputs["inventory"],
        inputs["workspaces"],
        inputs["listing_responses"],
        SEED_TIME,
    )


def listing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboards that differ between the listings and the stored inventory."""
    inputs = Inputs(spark, data_dir)
    return listing_differences(
        inputs["inventory"], inputs["workspaces"], inputs["listing_responses"]
    )
