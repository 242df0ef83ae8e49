"""Shared helpers for jobs that modify the inventory."""

import hashlib
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation

from dashledger.operators.changes import (
    change_feed,
    get_inserted_rows,
    get_upserted_rows,
)
from dashledger.operators.merge import (
    JoinStrategy,
    count_merge_actions,
    get_merged_rows,
    pair_with_changes,
    pair_with_snapshot,
    replace_rows,
)
from dashledger.schedule import as_utc
from dashledger.sources.inventory import CHANGES, InventoryTable
from dashledger.sources.versions import DraftVersion

# The dataset attached to a version that holds the source rows of its merge.
INCOMING = "incoming"

# Takes the target and source rows and returns the merge result, including each row's merge action.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def build_run_label(job: str, run_time: datetime, variant: str | None = None) -> str:
    """Build the label that identifies a run. Rerunning a job with the same run time and variant counts as a retry."""
    label = f"{job}-{as_utc(run_time):%Y%m%dT%H%M%S_%f}"
    return (
        label
        if variant is None
        else f"{label}-{hashlib.sha256(variant.encode()).hexdigest()[:12]}"
    )


def choose_join_strategy(
    table: InventoryTable, unknown: DataFrame | None = None
) -> JoinStrategy:
    """Choose how to join changes to a table. Buckets need no shuffle, and one join keeps each in one sorted file."""
    return (
        pair_with_snapshot
        if table.buckets
        else partial(pair_with_changes, unknown=unknown)
    )


def merge_and_write(
    table: InventoryTable,
    draft: DraftVersion,
    merge_fn: MergeFunction,
    source_df: DataFrame,
    *aggregates: Column,
) -> None:
    """Merge ``source_df`` into the draft's base version and write the result, observing merge counts during the write.

    With a change feed, the changes are written first and the new rows are derived from them, keeping both consistent.
    ``merge_fn`` may then omit unchanged rows. Named ``aggregates`` over the new table are added to the report.
    """
    target_df = table.align(draft.base.read())
    counts = Observation()
    summary = Observation()
    merge_result_df = merge_fn(target_df, table.align(source_df)).observe(
        counts, *count_merge_actions()
    )
    if table.change_feed:
        changes_df = draft.attach(CHANGES, change_feed(merge_result_df))
        merge_result_df = replace_rows(
            target_df,
            table.align(get_upserted_rows(changes_df)),
            choose_join_strategy(table, unknown=get_inserted_rows(changes_df)),
        )
    output_df = get_merged_rows(merge_result_df)
    draft.write(output_df.observe(summary, *aggregates) if aggregates else output_df)
    draft.report.update(counts.get, total_rows=draft.report["total_rows"])
    if aggregates:
        draft.report.update(summary.get)
