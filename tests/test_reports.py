"""Report tests with hand-computed expected results, covering both sides of each boundary."""

from datetime import date

from dashledger.operators.alerts import find_suppressed_alerts
from dashledger.operators.audit import get_tracked_events
from dashledger.operators.history import get_intervals_as_of, build_status_intervals
from dashledger.reports.activity import creation_bursts
from dashledger.reports.dry_runs import sync_effects
from dashledger.reports.inventory import folder_rollup, orphaned_dashboards
from dashledger.reports.reconcile import lookback_recovery, missed_syncs
from tests.support import at, to_multiset, dashboard, event, create_input_df, make_rule


def synced(dashboard_id, sync_time):
    return dashboard(dashboard_id, source="AUDIT_LOG", seed_timestamp=at(sync_time))


def rows_of(df, *columns):
    return sorted(to_multiset(df.select(*columns or df.columns)).elements())


def test_backlog_grows_during_outage_and_ignores_duplicate_creates(spark):
    dashboards = [
        synced("before", "2025-10-01 12:00:46"),
        *(synced(key, "2025-10-06 12:00:46") for key in "abc"),
    ]
    events = [
        event("create", "before", "2025-09-30"),
        event("create", "before", "2025-10-01 20:00"),
        event("create", "a", "2025-10-03 12:00:46"),
        event("create", "b", "2025-10-03 12:00:47"),
        event("create", "b", "2025-10-04 20:00"),
        event("create", "c", "2025-10-02", delivered="2025-10-06"),
        event("create", "never stored", "2025-10-08"),
        event("create", "before the floor", "2025-09-05"),
    ]
    missed_df = missed_syncs(
        create_input_df(spark, "inventory", dashboards),
        create_input_df(spark, "audit_log", events),
        date(2025, 10, 9),
    )
    assert [(run_date.day, backlog) for run_date, backlog in rows_of(missed_df)] == [
        (3, 1),
        (4, 2),
        (5, 2),
        (8, 1),
        (9, 1),
    ]


def test_orphaned_dashboard_contact_is_ranked_by_updates_then_views(spark):
    creators = {"left": "gone", "unknown": None, "kept": "Here", "unused": "gone"}
    dashboards = [
        dashboard(key, creator_user_name=creator) for key, creator in creators.items()
    ]
    redelivered = event("get", "unknown", "2025-10-20", "zed")
    events = [
        event("get", "other", "2025-09-30 23:59:59", "gone"),
        event("get", "other", "2025-10-01", "HERE"),
        *(event("get", "left", "2025-10-20", "viewer") for _ in range(3)),
        event("update", "left", "2025-10-20", "writer"),
        *(redelivered, redelivered, event("get", "unknown", "2025-10-20", "amy")),
        event("get", "kept", "2025-10-20", "viewer"),
        event("get", "unused", "2025-10-31", "viewer"),
    ]
    orphaned_df = orphaned_dashboards(
        create_input_df(spark, "inventory", dashboards),
        create_input_df(spark, "audit_log", events),
        at("2025-10-31"),
    )
    contacts = rows_of(
        orphaned_df, "dashboard_id", "contact", "update_count", "view_count"
    )
    assert contacts == [("left", "writer", 1, 0), ("unknown", "amy", 0, 1)]


def test_lookback_window_must_start_strictly_before_missed_event(spark):
    inventory_df = create_input_df(
        spark, "inventory", [synced("a", "2025-10-10 12:00")]
    )
    event_times = [
        "2025-10-10 12:00:01",
        "2025-10-10 12:00",
        "2025-10-09 12:00:01",
        "2025-10-09 12:00",
        "2025-10-05 13:00",
    ]
    late_events = [
        event("create", "x", event_time, delivered="2025-10-11")
        for event_time in event_times
    ]
    audit_df = create_input_df(
        spark,
        "audit_log",
        [*late_events, late_events[1], event("create", "on time", "2025-10-09")],
    )
    recovery = rows_of(
        lookback_recovery(inventory_df, audit_df),
        "lookback_days",
        "events",
        "recovered_share",
    )
    assert recovery == [(1, 2, 0.5), (2, 1, 0.75), (5, 1, 1.0)]


def test_consecutive_daily_alerts_are_suppressed_after_first(spark):
    inventory_df = create_input_df(
        spark,
        "inventory",
        [synced(str(day), f"2025-10-0{day}") for day in (1, 2, 3, 5, 6)],
    )
    rules_df = create_input_df(
        spark,
        "alert_rules",
        [make_rule("once"), make_rule("loud", notify_mode="always")],
    )
    suppressed = rows_of(
        find_suppressed_alerts(inventory_df, rules_df),
        "alert_name",
        "run_date",
        "last_notified",
    )
    days = [
        (name, run_date.day, last_notified.day)
        for name, run_date, last_notified in suppressed
    ]
    assert days == [("once", 2, 1), ("once", 3, 1), ("once", 6, 5)]


def test_status_interval_includes_start_and_excludes_end(spark):
    events = [
        *(
            event("create", "just trashed", "2025-10-01"),
            event("trash", "just trashed", "2025-10-05"),
        ),
        *(
            event("create", "still there", "2025-10-01"),
            event("trash", "still there", "2025-10-05 00:00:00.000001"),
        ),
        event("create", "not yet", "2025-10-05 00:00:01"),
    ]
    intervals_df = get_intervals_as_of(
        build_status_intervals(
            get_tracked_events(create_input_df(spark, "audit_log", events))
        ),
        at("2025-10-05"),
    )
    statuses = rows_of(intervals_df, "dashboard_id", "interval_no", "lifecycle_status")
    assert statuses == [("just trashed", 2, "TRASHED"), ("still there", 1, "ACTIVE")]


def test_sync_dry_run_reports_effect_per_dashboard(spark):
    populated_fields = {
        "creator_user_name": "ann",
        "workspace_id": 1,
        "update_time": at("2025-10-11"),
    }
    dashboards = [
        synced("at the cursor", "2025-10-10"),
        dashboard("same", **populated_fields),
        dashboard("later", **populated_fields),
    ]
    events = [
        event("trash", "at the cursor", "2025-10-10"),
        event("update", "same", "2025-10-11"),
        event("update", "later", "2025-10-11 00:00:01"),
        *(event("create", "new", "2025-10-11"), event("update", "new", "2025-10-12")),
        event("update", "x", "2025-10-11"),
    ]
    input_dfs = (
        create_input_df(spark, "inventory", dashboards),
        create_input_df(spark, "audit_log", events),
        create_input_df(spark, "workspaces", []),
    )
    effects = rows_of(
        sync_effects(*input_dfs, at("2025-10-20")),
        "dashboard_id",
        "effect",
        "event_rows",
    )
    assert effects == [
        ("later", "changed", 1),
        ("new", "inserted", 2),
        ("same", "unchanged", 1),
        ("x", "dropped", 1),
    ]


def test_burst_requires_ten_creates_and_five_times_two_week_average(spark):
    counts = {
        1: {16: 10},
        2: {16: 9},
        3: {2: 28, 16: 10},
        4: {2: 29, 16: 10},
        5: {1: 29, 16: 10},
    }
    events = [
        event("create", str(index), f"2025-10-{day:02}", workspace=str(workspace_id))
        for workspace_id, daily_counts in counts.items()
        for day, count in daily_counts.items()
        for index in [0, *range(count)]
    ]
    bursts_df = creation_bursts(create_input_df(spark, "audit_log", events)).filter(
        "day(event_date) = 16"
    )
    assert rows_of(bursts_df, "workspace_id", "created", "previous_created") == [
        (1, 10, 0),
        (3, 10, 28),
        (5, 10, 0),
    ]


def test_folder_rollup_counts_dashboards_recursively(spark):
    paths = ["/a/b", "a//b/", "/a", "/A", "", None]
    dashboards = [
        dashboard(str(index), parent_path=path) for index, path in enumerate(paths)
    ]
    inventory_df = create_input_df(
        spark,
        "inventory",
        [*dashboards, dashboard("gone", parent_path="/a", lifecycle_status="TRASHED")],
    )
    folders = rows_of(
        folder_rollup(inventory_df), "folder", "depth", "dashboards", "direct"
    )
    assert folders == [
        ("/", 0, 5, 1),
        ("/A", 1, 1, 1),
        ("/a", 1, 3, 1),
        ("/a/b", 2, 2, 2),
    ]
