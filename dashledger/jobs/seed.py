"""Jobs that seed the inventory from workspace dashboard listings.

In addition to the merged rows, a seed version stores the parsed ``pages``, the ``scan``, per-workspace ``results``
(including the error for each failed workspace), and a ``quarantine`` of items with a null id.
"""

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from dashledger.jobs.merging import build_run_label, merge_and_write
from dashledger.operators.listing import parse_responses
from dashledger.operators.paging import scan_listing
from dashledger.operators.seed import (
    summarize_endpoint_scans,
    get_listed_items,
    merge_seed,
    build_seed_rows,
)
from dashledger.operators.workspaces import (
    resolve_workspace,
    create_host_df,
    get_workspace_endpoints,
)
from dashledger.sources.inventory import InventoryTable
from dashledger.sources.listing_client import (
    FETCHED_RESPONSES_SCHEMA,
    ListingClient,
    fetch_listings,
)
from dashledger.sources.tables import SnapshotTable
from dashledger.sources.versions import QUARANTINE, DraftVersion, Version
from dashledger.vocabulary import KEY

PAGES = "pages"
SCAN = "scan"
RESULTS = "results"

_REQUEST_SCHEMA = "host STRING, page_no INT, response_id BIGINT, attempts INT, outcome STRING, item_count INT"


class ListingFailedError(RuntimeError):
    """Raised when the listing fails in a single-workspace seed."""


def fetch_responses(
    path: str,
    hosts: DataFrame,
    client: ListingClient,
    run_time: datetime,
    num_tasks: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    scope: str | None = None,
) -> Version:
    """Fetch the listings of the given hosts with ``client`` and store all responses as input for a seed job.

    Retrying a completed run sends no new requests. Concurrent runs for different hosts each need their own ``scope``.
    """
    table = SnapshotTable(hosts.sparkSession, path, FETCHED_RESPONSES_SCHEMA)
    responses = fetch_listings(hosts, client, num_tasks, sleep)
    return table.publish_once(
        build_run_label("fetch", run_time, scope), lambda draft: draft.write(responses)
    )


def write_pages(path: str, responses: DataFrame) -> Version:
    """Scan the responses of every host and write each request's outcome, with the parsed ``pages`` attached."""
    with SnapshotTable(responses.sparkSession, path, _REQUEST_SCHEMA).publish(
        "scan"
    ) as draft:
        draft.write(scan_listing(draft.attach(PAGES, parse_responses(responses))))
    return draft.version


def seed_inventory(
    table: InventoryTable,
    directory: DataFrame,
    responses: DataFrame,
    run_time: datetime,
) -> Version:
    """Upsert the listings of all running workspaces, creating the table if it does not exist.

    A failed workspace is recorded and does not block the others.
    """

    def write(draft: DraftVersion) -> None:
        _upsert_listings(
            table,
            draft,
            get_workspace_endpoints(directory),
            responses,
            run_time,
            must_complete=False,
        )

    table.create()
    return table.publish_once(build_run_label("seed", run_time), write)


def seed_workspace(
    table: InventoryTable,
    directory: DataFrame,
    responses: DataFrame,
    run_time: datetime,
    host: str,
) -> Version:
    """Upsert the listing of one host. If it fails, raise ``ListingFailedError`` and leave the table unchanged."""

    def write(draft: DraftVersion) -> None:
        candidates = directory.filter(col("workspace_url").startswith(host))
        endpoint = resolve_workspace(create_host_df(table.spark, host), candidates)
        _upsert_listings(
            table,
            draft,
            endpoint,
            responses.filter(col("host") == host),
            run_time,
            must_complete=True,
        )

    table.create()
    return table.publish_once(build_run_label("seed", run_time, host), write)


def _upsert_listings(
    table: InventoryTable,
    draft: DraftVersion,
    endpoints: DataFrame,
    responses: DataFrame,
    run_time: datetime,
    must_complete: bool,
) -> None:
    pages = draft.attach(PAGES, parse_responses(responses))
    scan = draft.attach(SCAN, scan_listing(pages))
    metrics = count("*").alias("workspaces"), count("error").alias("failures")
    results = draft.attach(RESULTS, summarize_endpoint_scans(endpoints, scan), *metrics)
    if must_complete and draft.report["failures"]:
        failure = results.first()
        raise ListingFailedError(f"listing {failure.host} ended with {failure.error}")
    items = get_listed_items(results, scan, pages)
    draft.set_aside(QUARANTINE, items.filter(col(KEY).isNull()))
    merge_and_write(table, draft, merge_seed, build_seed_rows(items, run_time))
