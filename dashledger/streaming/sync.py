"""Streaming inventory sync. The checkpoint replaces the batch cursor, so late events are applied, not dropped."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dashledger.jobs.merging import INCOMING, choose_join_strategy, merge_and_write
from dashledger.operators.audit import filter_events_after, get_tracked_events
from dashledger.operators.merge import (
    KEPT,
    has_merge_action,
    get_merged_rows,
    replace_rows,
)
from dashledger.operators.sync import (
    summaries_to_inventory_rows,
    combine_summaries,
    merge_audit,
    summarize_events,
)
from dashledger.schedule import HISTORY_START
from dashledger.sources.inventory import ORIGIN, InventoryTable
from dashledger.sources.tables import KeyedTable
from dashledger.sources.versions import DraftVersion, Version
from dashledger.streaming.batches import StreamConfig, start_foreach_batch
from dashledger.vocabulary import KEY

TOUCHED = "touched"

_SUMMARIES_SCHEMA = (
    "dashboard_id STRING, creator_user_name STRING, create_time TIMESTAMP, update_time TIMESTAMP, "
    "trash_time TIMESTAMP, first_event STRUCT<event_time: TIMESTAMP, unnumbered: BOOLEAN, workspace_id: BIGINT>, "
    "workspace_name STRING, workspace_id BIGINT, workspace_environment STRING, is_deprecated BOOLEAN, "
    "seed_timestamp TIMESTAMP"
)

# In a stream, any event may arrive late.
_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)


def start_sync_stream(
    audit: DataFrame,
    workspaces: DataFrame,
    table: InventoryTable,
    config: StreamConfig,
    run_time: datetime | None = None,
    cutoff: datetime = HISTORY_START,
) -> StreamingQuery:
    """Merge the audit stream into the inventory, committing a version for each micro-batch with tracked events.

    Merging each micro-batch directly would depend on arrival order: a trash event that arrives before its create
    event would be dropped. Instead, the stream maintains a running event summary per dashboard and recomputes the
    affected rows from that summary and the inventory version written by the last batch job.
    Each micro-batch is aggregated once, and only the affected rows are shuffled, provided Spark can broadcast them.
    Inserted rows are timestamped with ``run_time``, which defaults to the micro-batch's processing time.
    """
    table.create()
    summaries = KeyedTable(
        table.spark, f"{table.path}/event_summaries", _SUMMARIES_SCHEMA, table.buckets
    )
    join_fn = choose_join_strategy(table)
    merge_fn = partial(merge_audit, late_until=_MAX_TIMESTAMP, pair=join_fn)

    def update_summaries(events: DataFrame, draft: DraftVersion) -> None:
        updates = summarize_events(events, workspaces, run_time or datetime.now(UTC))
        if draft.base:
            draft.write(
                combine_summaries(
                    draft.base.read(),
                    summaries.align(draft.attach(INCOMING, updates)),
                    join_fn,
                )
            )
        else:
            draft.write(summaries.align(updates))

    def update_inventory(summary_version: Version, draft: DraftVersion) -> None:
        baseline_version = table.last_batch_version()
        affected = summary_version.read()
        if summary_version.number:
            affected = draft.attach(
                TOUCHED, affected.join(summary_version.read(INCOMING), KEY, "left_semi")
            )
        draft.report[ORIGIN] = baseline_version.number
        if baseline_version == draft.base:
            merge_and_write(
                table, draft, merge_fn, summaries_to_inventory_rows(affected)
            )
        else:
            merged = merge_fn(
                table.align(baseline_version.read()),
                table.align(summaries_to_inventory_rows(affected)),
            )
            updates = draft.attach(
                INCOMING, get_merged_rows(merged.filter(~has_merge_action(KEPT)))
            )
            merge_and_write(table, draft, partial(replace_rows, pair=join_fn), updates)

    def process_batch(events: DataFrame, label: str) -> None:
        if not events.isEmpty():
            summary_version = summaries.publish_once(
                label, partial(update_summaries, events)
            )
            table.publish_once(label, partial(update_inventory, summary_version))

    return start_foreach_batch(
        get_tracked_events(filter_events_after(audit, cutoff)), config, process_batch
    )
