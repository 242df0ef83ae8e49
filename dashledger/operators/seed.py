"""The seed: from scanned listing pages to a merge into the inventory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from dashledger.functions.times import floor_div, timestamp_literal
from dashledger.operators.listing import (
    explode_listing,
    normalize_listing,
    parse_responses,
)
from dashledger.operators.merge import (
    conform_inventory,
    count_merge_actions,
    overwrite,
    pair_with_snapshot,
    upsert,
)
from dashledger.operators.ordering import join_null_safe
from dashledger.operators.paging import LAST, NO_RESPONSE, scan_listing
from dashledger.operators.workspaces import get_workspace_endpoints
from dashledger.schedule import as_utc
from dashledger.schemas import WORKSPACE_COLUMNS
from dashledger.sources.scratch import materialize
from dashledger.vocabulary import API_SEED, KEY

# A listing is the truth about these columns; the others keep what was stored first.
LISTED_COLUMNS = ("update_time", "parent_path", "lifecycle_status")

_PAGES_PER_BLOCK = 64


def summarize_endpoint_scans(endpoints: DataFrame, scan: DataFrame) -> DataFrame:
    """Each endpoint with the ``pages`` and ``item_count`` it delivered, or with its ``error``."""
    hosts = scan.groupBy("host").agg(
        count("*").alias("pages"),
        F.sum("item_count").alias("item_count"),
        max_by("outcome", "page_no").alias("outcome"),
    )
    complete = col("outcome").eqNullSafe(LAST)
    return join_null_safe(endpoints, hosts, ["host"], "left").select(
        *endpoints.columns,
        *(
            when(complete, col(name)).otherwise(0).alias(name)
            for name in ("pages", "item_count")
        ),
        when(~complete, coalesce("outcome", lit(NO_RESPONSE))).alias("error"),
    )


def get_listed_items(
    results: DataFrame, scan: DataFrame, pages: DataFrame
) -> DataFrame:
    """The items of every endpoint whose result has no error, with their workspace.

    Where endpoints share a host, its items appear once, under the greatest name, and ``endpoints`` says for
    how many they stand. Requests meet their host in blocks and their parsed pages by response, so that no
    task gets the whole of a huge host.
    """
    hosts = (
        results.filter(col("error").isNull())
        .groupBy("host", "pages")
        .agg(
            F.max(struct(*WORKSPACE_COLUMNS)).alias("workspace"),
            count("*").alias("endpoints"),
        )
    )
    each_block = explode(sequence(lit(0), floor_div(col("pages"), _PAGES_PER_BLOCK)))
    requests = scan.withColumn(
        "block", floor_div(col("page_no"), _PAGES_PER_BLOCK)
    ).join(hosts.withColumn("block", each_block), ["host", "block"])
    # Hashing the narrow side keeps the items from being sorted, or broadcast because they compress well.
    answers = pages.select("response_id", "items").join(
        requests.hint("shuffle_hash"), "response_id"
    )
    return normalize_listing(
        explode_listing(
            answers.select("workspace.*", "endpoints", "response_id", "items")
        )
    )


def scan_workspaces(
    directory: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The ``endpoint_results`` and ``listed_items`` of all running workspaces, for those who store nothing."""
    pages = materialize(parse_responses(responses), "pages")
    scan = materialize(scan_listing(pages), "scan")
    results = materialize(
        summarize_endpoint_scans(get_workspace_endpoints(directory), scan), "results"
    )
    return results, get_listed_items(results, scan, pages)


def get_latest_per_dashboard(
    rows: DataFrame, tie_breakers: Sequence[str], *totals: Column
) -> DataFrame:
    """Per id the whole row with the latest ``update_time``, then the greatest tie breakers; nulls are lowest.

    Rows without an id are left out. ``totals`` are further aggregates over each id's rows.
    """
    order = ["update_time", *tie_breakers]
    newest = F.max(struct(*order, *rows.drop(KEY, *order).columns)).alias("newest")
    grouped = rows.filter(col(KEY).isNotNull()).groupBy(KEY).agg(newest, *totals)
    return grouped.select("*", "newest.*").drop("newest")


def build_seed_rows(items: DataFrame, run_time: datetime) -> DataFrame:
    """One inventory row per listed id, with ``times_listed``."""
    newest = get_latest_per_dashboard(
        items, ["response_id", "item_no"], F.sum("endpoints").alias("times_listed")
    )
    return newest.withColumns(
        {
            "first_seen_date": lit(as_utc(run_time).date()),
            "source": lit(API_SEED),
            "seed_timestamp": timestamp_literal(run_time),
        }
    )


def merge_seed(inventory: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge listed or imported rows and return the trail. Unknown ids are inserted and nothing is deleted."""
    return upsert(
        inventory,
        conform_inventory(rows),
        dict.fromkeys(LISTED_COLUMNS, overwrite),
        pair=pair_with_snapshot,
    )


def build_ingest_report(results: DataFrame) -> DataFrame:
    """Pages, items and error per workspace, and a row of totals that is there even without workspaces."""
    lines = results.select(
        lit(False).alias("is_total"),
        "workspace_name",
        "pages",
        "item_count",
        col("error").isNotNull().cast("bigint").alias("failures"),
        "error",
    )
    sums = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("pages", "item_count", "failures")
    )
    return lines.unionByName(
        lines.agg(lit(True).alias("is_total"), *sums), allowMissingColumns=True
    )


def compute_seed_metrics(trail: DataFrame, results: DataFrame) -> DataFrame:
    """One row that accounts for every listed item, from the merge's trail and the ``endpoint_results``."""
    listed = results.agg(zeroifnull(F.sum("item_count"))).scalar()
    counts = trail.agg(
        zeroifnull(F.sum("times_listed")).alias("identified"), *count_merge_actions()
    )
    return counts.withColumn("listed", listed).select(
        "listed",
        (col("listed") - col("identified")).alias("rejected"),
        (col("identified") - col("inserted") - col("matched")).alias("repeated"),
        "inserted",
        "matched",
        "changed",
        "total_rows",
    )
