"""Maintain a staging table of each dashboard's latest state as listing pages arrive."""

import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from dashledger.jobs.merging import INCOMING
from dashledger.jobs.seed import PAGES
from dashledger.operators.listing import (
    extract_page_items,
    parse_responses,
    find_malformed_pages,
)
from dashledger.operators.merge import (
    incoming,
    get_merged_rows,
    overwrite_unless,
    stored,
    upsert,
)
from dashledger.operators.seed import get_latest_per_dashboard
from dashledger.sources.tables import SnapshotTable
from dashledger.sources.versions import QUARANTINE, DraftVersion
from dashledger.streaming.batches import StreamConfig, start_foreach_batch
from dashledger.vocabulary import KEY

UNREADABLE = "unreadable"

_STAGED_ITEMS_SCHEMA = (
    "dashboard_id STRING, creator_user_name STRING, create_time TIMESTAMP, update_time TIMESTAMP, "
    "parent_path STRING, lifecycle_status STRING, host STRING, response_id BIGINT, item_no INT, times_listed BIGINT"
)
_TIE_BREAKERS = ("response_id", "item_no")


def staged_items(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the staging table maintained by ``start_listing_stream``."""
    return SnapshotTable(spark, path, _STAGED_ITEMS_SCHEMA)


def _upsert_latest_items(staged: DataFrame, updates: DataFrame) -> DataFrame:
    order_columns = ("update_time", *_TIE_BREAKERS)
    staged_is_newer = struct(*map(stored, order_columns)) > struct(
        *map(incoming, order_columns)
    )
    merge_rules = dict.fromkeys(
        staged.drop(KEY).columns, overwrite_unless(staged_is_newer)
    )
    return get_merged_rows(
        upsert(staged, updates, {**merge_rules, "times_listed": operator.add})
    )


def start_listing_stream(
    responses: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Upsert the items of every successful response, whether or not its host's scan completes.

    Each micro-batch's version includes side outputs for parsed pages (``pages``), malformed pages (``unreadable``)
    and items with no dashboard ID (``quarantine``).
    """
    table = staged_items(responses.sparkSession, path)

    def write_batch(batch: DataFrame, draft: DraftVersion) -> None:
        pages = draft.attach(PAGES, parse_responses(batch))
        draft.set_aside(UNREADABLE, find_malformed_pages(pages))
        items = extract_page_items(pages)
        draft.set_aside(QUARANTINE, items.filter(col(KEY).isNull()))
        updates = get_latest_per_dashboard(
            items, _TIE_BREAKERS, count("*").alias("times_listed")
        )
        draft.write(
            _upsert_latest_items(draft.base.read(), draft.attach(INCOMING, updates))
            if draft.base
            else updates
        )

    return start_foreach_batch(
        responses,
        config,
        lambda df, label: table.publish_once(label, partial(write_batch, df)),
    )
