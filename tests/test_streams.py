"""Check that each stream produces the same table regardless of micro-batch boundaries, restarts and replays."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from dashledger.jobs.records import import_records
from dashledger.plans import streams_sql
from dashledger.plans.scenario import SYNC_TIME
from dashledger.sources.inputs import Inputs
from dashledger.sources.inventory import InventoryTable, create_inventory
from dashledger.streaming import alerts, events, listings
from dashledger.streaming.batches import StreamConfig
from dashledger.streaming.sync import start_sync_stream
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    add_file,
    assert_matches_sql,
    to_multiset,
    collect_by_id,
    crash_after_next_write,
    event,
    create_input_df,
    page,
    response,
    make_rule,
    workspace,
    write_tables,
)


def start_sync(inputs, path, progress, buckets=None):
    table = create_inventory(
        inputs.spark, path, start_from=inputs.location("inventory"), buckets=buckets
    )
    return start_sync_stream(
        inputs.stream("audit_log", 1), inputs["workspaces"], table, progress, SYNC_TIME
    )


def start_alerts(inputs, path, progress):
    tables = lambda: inputs["workspaces"], inputs["inventory"], inputs["alert_rules"]
    return alerts.start_alert_stream(
        inputs.stream("audit_log", 1), *tables, path, progress
    )


def start_landing(inputs, path, progress):
    return events.start_landing_stream(
        inputs.stream("audit_log", 1), inputs["workspaces"], path, progress
    )


def start_activity(inputs, path, progress):
    return events.start_tier_activity_stream(
        inputs.stream("audit_log", 1), inputs["workspaces"], path, progress
    )


def start_short_lives(inputs, path, progress):
    return events.start_short_lived_dashboard_stream(
        inputs.stream("audit_log", 1), path, progress
    )


def start_listings(inputs, path, progress):
    return listings.start_listing_stream(
        inputs.stream("listing_responses", 1), path, progress
    )


STREAMS = {
    "sync": (start_sync, InventoryTable, streams_sql.STREAM_SYNC),
    "bucketed sync": (
        partial(start_sync, buckets=3),
        InventoryTable,
        streams_sql.STREAM_SYNC,
    ),
    "alerts": (
        start_alerts,
        alerts.raised_alerts,
        streams_sql.STREAM_NEW_DASHBOARD_ALERTS,
    ),
    "landing": (
        start_landing,
        events.streamed_events,
        streams_sql.STREAM_AUDIT_LANDING,
    ),
    "activity": (
        start_activity,
        events.tier_activity,
        streams_sql.STREAM_TIER_ACTIVITY,
    ),
    "short lives": (
        start_short_lives,
        events.short_lives,
        streams_sql.STREAM_SHORT_LIVED,
    ),
    "listings": (
        start_listings,
        listings.staged_items,
        streams_sql.STREAM_LISTING_UPSERT,
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    def run_to_completion(start_stream):
        inputs = Inputs(spark, str(tmp_path))
        progress = StreamConfig(f"{tmp_path}/progress")
        start_stream(inputs, f"{tmp_path}/table", progress).awaitTermination()

    return run_to_completion


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, tmp_path, monkeypatch, run, name
):
    start_stream, open_table, reference_sql = STREAMS[name]
    tables = generate_edge_case_rows(seed=11)
    stream_rows = {
        source: tables[source] for source in ("audit_log", "listing_responses")
    }
    write_tables(
        tmp_path, **tables | {source: rows[::3] for source, rows in stream_rows.items()}
    )
    run(start_stream)

    for source, rows in stream_rows.items():
        add_file(tmp_path, source, rows[1::3])
        add_file(tmp_path, source, rows[2::3])
    with crash_after_next_write(monkeypatch), pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        run(start_stream)
    run(start_stream)

    assert_matches_sql(
        open_table(spark, f"{tmp_path}/table").read().drop("item_no"),
        tmp_path,
        reference_sql,
    )


def test_sync_stream_preserves_insert_timestamps_and_interleaved_batch_writes(
    spark, tmp_path, run
):
    table = create_inventory(spark, f"{tmp_path}/table", change_feed=True)

    def start_stream(inputs, _, progress):
        return start_sync_stream(
            inputs.stream("audit_log"), inputs["workspaces"], table, progress
        )

    write_tables(
        tmp_path,
        audit_log=[
            event("create", "a", "2025-11-01"),
            event("trash", "b", "2025-11-02"),
        ],
    )
    run(start_stream)
    (inserted_row,) = collect_by_id(table.read()).values()
    export_file = {
        "file_path": "moved.csv",
        "file_text": "dashboard_id,parent_path\na,/moved",
    }
    import_version = import_records(
        table, create_input_df(spark, "record_files", [export_file])
    )
    add_file(
        tmp_path,
        "audit_log",
        [event("update", "a", "2025-11-03"), event("create", "b", "2025-11-01")],
    )
    run(start_stream)

    final_rows = collect_by_id(table.read())
    assert (final_rows["a"]["seed_timestamp"], final_rows["a"]["parent_path"]) == (
        inserted_row["seed_timestamp"],
        "/moved",
    )
    assert final_rows["b"]["lifecycle_status"] == "TRASHED"
    assert final_rows["b"]["seed_timestamp"] > inserted_row["seed_timestamp"]
    changes_df = table.changes(import_version.number).select(
        "dashboard_id", "change_type"
    )
    assert set(to_multiset(changes_df)) == {
        ("a", "update_preimage"),
        ("a", "update_postimage"),
        ("b", "insert"),
    }
    assert table.obsolete_folders() == [table.version(1).folder().rpartition("/")[0]]


def test_micro_batch_without_changes_does_not_rewrite_inventory(spark, tmp_path, run):
    write_tables(tmp_path, audit_log=[event("get", "a", "2025-11-01")])
    run(start_sync)
    assert len(InventoryTable(spark, f"{tmp_path}/table").versions()) == 1


def test_redelivered_event_without_dashboard_id_is_quarantined_once(
    spark, tmp_path, run
):
    invalid_event = event("trash", None, "2025-11-01")
    write_tables(tmp_path, files=2, audit_log=[invalid_event, invalid_event])
    run(start_landing)
    assert events.get_quarantine_table(spark, f"{tmp_path}/table").read().count() == 1
    assert events.streamed_events(spark, f"{tmp_path}/table").read().isEmpty()


def test_malformed_pages_and_items_without_id_are_quarantined(spark, tmp_path, run):
    # Synthetic responses; the first is deliberately malformed.
    responses = [
        response("<html>"),
        response(page("a", None, None)),
        response(status=500),
    ]
    write_tables(tmp_path, listing_responses=responses)
    run(start_listings)
    latest_version = listings.staged_items(spark, f"{tmp_path}/table").latest()
    assert latest_version.report == {"total_rows": 1, "unreadable": 1, "quarantine": 2}


def test_stream_with_processing_time_trigger_keeps_running(spark, tmp_path):
    write_tables(tmp_path, audit_log=[event("trash", "a", "2025-11-02 08:00")])
    query = start_short_lives(
        Inputs(spark, str(tmp_path)),
        f"{tmp_path}/table",
        StreamConfig(f"{tmp_path}/p", "1 second"),
    )
    try:
        query.processAllAvailable()
        add_file(
            tmp_path,
            "audit_log",
            [
                event("create", "a", "2025-11-01 08:00"),
                event("create", "a", "2025-11-01"),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert events.short_lives(spark, f"{tmp_path}/table").read().count() == 1


def test_alert_stream_picks_up_workspace_added_after_start(spark, tmp_path):
    write_tables(
        tmp_path,
        alert_rules=[make_rule("dev")],
        audit_log=[event("create", "early", "2025-11-01", workspace="9")],
    )
    query = start_alerts(
        Inputs(spark, str(tmp_path)),
        f"{tmp_path}/table",
        StreamConfig(f"{tmp_path}/p", "1 second"),
    )
    try:
        query.processAllAvailable()
        add_file(tmp_path, "workspaces", [workspace(1, "fresh-dev")])
        add_file(tmp_path, "audit_log", [event("create", "later", "2025-11-02")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_by_id(
        alerts.raised_alerts(spark, f"{tmp_path}/table").read()
    ).keys() == {"later"}
