from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, udf

from dashledger.jobs import sync as sync_jobs
from dashledger.jobs.merging import merge_and_write
from dashledger.jobs.sync import catch_up, resync_inventory, sync_inventory
from dashledger.jobs.upkeep import update_row_history
from dashledger.jobs.workflows import install, sync_and_check
from dashledger.operators.changes import (
    apply_changes,
    get_snapshot_at_version,
    change_feed,
    update_history,
)
from dashledger.operators.merge import count_merge_actions, get_merged_rows
from dashledger.operators.sync import merge_audit, pending_changes, sync_cursor
from dashledger.schedule import HISTORY_START, get_sync_times
from dashledger.sources.inputs import Inputs
from dashledger.sources.inventory import InventoryTable, create_inventory
from tests.support import (
    at,
    to_multiset,
    collect_by_id,
    dashboard,
    event,
    make_failing_df,
    create_input_df,
    page,
    response,
    create_inventory_table,
    workspace,
)

CURSOR = "2025-10-10"
T1 = "2025-10-11"
T2 = "2025-10-12"
T3 = "2025-10-13"
RUN_TIME = at("2025-10-20 12:00")


@pytest.fixture(scope="module")
def directory(spark):
    return create_input_df(
        spark, "workspaces", [workspace(1, "one-prod"), workspace(2, "two-sit")]
    )


def merge(spark, workspaces_df, inventory_df, events):
    return merge_audit(
        inventory_df,
        pending_changes(
            create_input_df(spark, "audit_log", events),
            workspaces_df,
            at(CURSOR),
            RUN_TIME,
        ),
    )


def test_merge_inserts_new_dashboards_only_with_create_event(spark, directory):
    events = [
        *(event("create", "plain", T1), event("update", "plain", T2, workspace="2")),
        *(
            event("create", "two creators", T1, "z@example.com"),
            event("create", "two creators", T2, "a@example.com"),
        ),
        *(
            event("trash", "tie", T1, workspace=None),
            event("create", "tie", T1, workspace="2"),
        ),
        event("create", "stray", T1, workspace="9"),
        event("update", "no create", T1),
        event("create", "at the cursor", CURSOR),
        event("get", "only viewed", T1),
    ]
    merged_df = get_merged_rows(
        merge(spark, directory, create_input_df(spark, "inventory", []), events)
    )
    columns = (
        "dashboard_id",
        "creator_user_name",
        "update_time",
        "lifecycle_status",
        "workspace_environment",
    )
    assert set(to_multiset(merged_df.select(*columns))) == {
        ("plain", "ann@example.com", at(T2), "ACTIVE", "Production"),
        ("two creators", "a@example.com", at(T2), "ACTIVE", "Production"),
        ("tie", "ann@example.com", at(T1), "TRASHED", "SIT"),
        ("stray", "ann@example.com", at(T1), "ACTIVE", None),
    }
    assert to_multiset(merged_df.select("create_time", "source", "seed_timestamp")) == {
        (at(T1), "AUDIT_LOG", RUN_TIME): 4
    }


def test_merge_updates_existing_dashboards_using_per_column_rules(spark, directory):
    existing_rows = [
        dashboard("newer", update_time=at(T3)),
        dashboard("revived", lifecycle_status="TRASHED", update_time=None),
        dashboard("gaps", create_time=None),
    ]
    inventory_df = create_input_df(spark, "inventory", existing_rows)
    events = [
        event("trash", "newer", T1),
        event("update", "revived", T2),
        event("create", "gaps", T1),
    ]
    before = collect_by_id(inventory_df)
    after = collect_by_id(
        get_merged_rows(merge(spark, directory, inventory_df, events))
    )
    workspace_fields = {
        "workspace_name": "one-prod",
        "workspace_id": 1,
        "is_deprecated": False,
    }
    assert after["newer"] == before["newer"] | workspace_fields | {
        "lifecycle_status": "TRASHED"
    }
    assert after["revived"] == before["revived"] | workspace_fields | {
        "lifecycle_status": "ACTIVE",
        "update_time": at(T2),
    }
    assert after["gaps"] == before["gaps"] | workspace_fields | {
        "creator_user_name": "ann@example.com",
        "update_time": at(T1),
    }


_events = st.builds(
    event,
    st.sampled_from(["create", "update", "trash"]),
    st.sampled_from("abcd"),
    st.sampled_from([CURSOR, T1, T2, T3]),
    st.sampled_from([None, "a@example.com", "B@example.com"]),
    st.sampled_from([None, "1", "2", "9"]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(events=st.lists(_events, min_size=4, max_size=20))
def test_merge_invariants(spark, directory, events):
    inventory_df = create_input_df(
        spark,
        "inventory",
        [dashboard("a"), dashboard("b", update_time=at(T2)), dashboard("e")],
    )
    merge_result_df = merge(spark, directory, inventory_df, events)
    before = collect_by_id(inventory_df)
    after = collect_by_id(get_merged_rows(merge_result_df))

    for key, old_row in before.items():
        assert after[key]["update_time"] >= old_row["update_time"]
        assert all(
            after[key][name] == old_row[name]
            for name in ("create_time", "source", "seed_timestamp")
        )
    assert (
        collect_by_id(
            get_merged_rows(
                merge(spark, directory, inventory_df, events[::-1] + events)
            )
        )
        == after
    )
    assert (
        collect_by_id(
            get_merged_rows(
                merge(
                    spark,
                    directory,
                    create_input_df(spark, "inventory", after.values()),
                    events,
                )
            )
        )
        == after
    )
    assert (
        collect_by_id(apply_changes(inventory_df, change_feed(merge_result_df)))
        == after
    )


def test_cursor_is_timestamp_of_last_sync_with_inserts(spark):
    seeded_row = dashboard("seeded", seed_timestamp=at(T3))
    synced_row = dashboard(
        "synced", source="AUDIT_LOG", seed_timestamp=at("2025-10-11 12:00:00.000001")
    )
    assert (
        sync_cursor(create_input_df(spark, "inventory", [seeded_row])) == HISTORY_START
    )
    assert (
        sync_cursor(create_input_df(spark, "inventory", [seeded_row, synced_row]))
        == synced_row["seed_timestamp"]
    )


def test_failed_sync_leaves_table_readable_and_rerun_is_idempotent(
    spark, tmp_path, directory, caplog
):
    table = create_inventory_table(
        spark, tmp_path, [dashboard("old")], change_feed=True
    )
    audit_df = create_input_df(
        spark, "audit_log", [event("create", "new", T1), event("trash", "old", T1)]
    )
    caplog.set_level("INFO", "dashledger.jobs.alerts")

    with pytest.raises(PySparkException):
        sync_and_check(table, make_failing_df(audit_df), directory, RUN_TIME)
    assert collect_by_id(table.read()).keys() == {"old"}
    assert "new dashboard" not in caplog.text

    for run_time in (RUN_TIME, RUN_TIME, RUN_TIME + timedelta(hours=1)):
        assert (
            sync_and_check(table, audit_df, directory, run_time).summary
            == "TRIGGERED: Production=1"
        )
    assert "[PROD] 1 new dashboard(s) in Production" in caplog.text
    assert [version.report["inserted"] for version in table.versions()[1:]] == [1, 0]
    assert to_multiset(table.changes().select("dashboard_id", "change_type")) == {
        ("new", "insert"): 1,
        ("old", "update_preimage"): 1,
        ("old", "update_postimage"): 1,
    }
    assert table.changes(after_version=table.latest().number).isEmpty()


def test_task_retries_do_not_affect_rows_or_counts(spark, tmp_path, odd_dir):
    @udf("boolean")
    def fail_first_attempt(dashboard_id):
        if TaskContext.get().attemptNumber() == 0 and dashboard_id > "d5":
            raise OSError("a made-up loss of an executor")
        return True

    def merge_with_task_failures(inventory_df, changes_df):
        return merge_audit(inventory_df, changes_df).filter(
            fail_first_attempt("dashboard_id")
        )

    inputs = Inputs(spark, odd_dir)
    table = create_inventory(
        spark, str(tmp_path), start_from=inputs.location("inventory")
    )
    changes_df = pending_changes(
        inputs["audit_log"], inputs["workspaces"], HISTORY_START, RUN_TIME
    )
    with table.publish("shaky") as draft:
        merge_and_write(table, draft, merge_with_task_failures, changes_df)

    expected_df = merge_audit(inputs["inventory"], changes_df)
    assert to_multiset(table.read()) == to_multiset(get_merged_rows(expected_df))
    assert (
        table.latest().report
        == expected_df.agg(*count_merge_actions()).first().asDict()
    )


def test_late_events_require_lookback_or_resync(spark, tmp_path, directory):
    table = create_inventory_table(
        spark, tmp_path, [dashboard("old", source="AUDIT_LOG", seed_timestamp=at(T3))]
    )
    audit_df = create_input_df(
        spark,
        "audit_log",
        [event("create", "late", T2), event("create", "very late", "2025-09-10")],
    )

    assert collect_by_id(
        sync_inventory(table, audit_df, directory, RUN_TIME).read()
    ).keys() == {"old"}
    lookback_version = sync_inventory(
        table, audit_df, directory, RUN_TIME, lookback=timedelta(days=2)
    )
    assert collect_by_id(lookback_version.read()).keys() == {"old", "late"}
    resync_version = resync_inventory(
        table, audit_df, directory, RUN_TIME, HISTORY_START
    )
    assert (
        resync_version.report.items()
        >= {"inserted": 1, "matched": 1, "total_rows": 3}.items()
    )


def test_lookback_applies_new_statuses_and_ignores_stale_ones(
    spark, tmp_path, directory
):
    future_update_fields = {
        "update_time": at("2030-01-01"),
        "source": "AUDIT_LOG",
        "seed_timestamp": at(T2),
    }
    existing_rows = [
        dashboard("fresh", **future_update_fields),
        dashboard("outdated", **future_update_fields),
        dashboard("late"),
    ]
    event_times = {"fresh": f"{T2} 00:00:00.000001", "outdated": T2, "late": T1}
    table = create_inventory_table(spark, tmp_path, existing_rows)
    events = [event("trash", key, time) for key, time in event_times.items()]

    sync_version = sync_inventory(
        table,
        create_input_df(spark, "audit_log", events),
        directory,
        RUN_TIME,
        lookback=timedelta(days=7),
    )

    statuses = {
        key: row["lifecycle_status"]
        for key, row in collect_by_id(sync_version.read()).items()
    }
    assert statuses == {"fresh": "TRASHED", "outdated": "ACTIVE", "late": "TRASHED"}


def test_multi_version_change_feed_rebuilds_table_and_row_history(
    spark, tmp_path, directory
):
    table = create_inventory_table(
        spark, tmp_path, [dashboard("a"), dashboard("quiet")], change_feed=True
    )
    event_batches = (
        [event("trash", "a", T1), event("create", "b", T1)],
        [],
        [event("update", "a", T2), event("trash", "b", T2)],
    )
    for day, events in enumerate(event_batches):
        resync_inventory(
            table,
            create_input_df(spark, "audit_log", events),
            directory,
            RUN_TIME + timedelta(day),
            HISTORY_START,
        )
        incremental_history = update_row_history(f"{tmp_path}/steps", table)
    history_df = update_row_history(f"{tmp_path}/at once", table).read()

    assert collect_by_id(
        apply_changes(table.version(0).read(), table.changes())
    ) == collect_by_id(table.read())
    version_ranges = set(
        to_multiset(history_df.select("dashboard_id", "from_version", "to_version"))
    )
    assert version_ranges == {
        ("a", 0, 1),
        ("a", 1, 3),
        ("a", 3, None),
        ("b", 1, 3),
        ("b", 3, None),
        ("quiet", 0, None),
    }
    assert (
        to_multiset(history_df)
        == to_multiset(incremental_history.read())
        == to_multiset(update_history(history_df, table.changes()))
    )
    assert update_row_history(f"{tmp_path}/steps", table) == incremental_history
    for version in table.versions():
        assert collect_by_id(
            get_snapshot_at_version(history_df, version.number)
        ) == collect_by_id(version.read())


def test_catch_up_resumes_from_first_incomplete_run(
    spark, tmp_path, directory, monkeypatch
):
    events = [
        event("create", "first", "2025-11-01 01:00"),
        event("create", "lost", "2025-11-01 02:00", delivered="2025-11-01 20:00"),
        event("create", "slow", "2025-11-01 20:00", delivered="2025-11-02 20:00"),
    ]
    catch_up_args = (
        create_input_df(spark, "audit_log", events),
        directory,
        date(2025, 11, 1),
        date(2025, 11, 3),
    )

    def fail_on_second_day(audit_df, workspaces_df, cursor, run_time):
        return pending_changes(
            make_failing_df(audit_df) if run_time.day == 2 else audit_df,
            workspaces_df,
            cursor,
            run_time,
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(sync_jobs, "pending_changes", fail_on_second_day)
        catch_up(InventoryTable(spark, str(tmp_path)), *catch_up_args)
    table = InventoryTable(spark, str(tmp_path))
    last_committed_version = table.latest()

    versions = catch_up(table, *catch_up_args)
    assert versions[0] == last_committed_version
    assert [version.report["inserted"] for version in versions] == [1, 0, 1]
    seed_timestamps = {
        key: row["seed_timestamp"] for key, row in collect_by_id(table.read()).items()
    }
    assert seed_timestamps == {
        "first": at("2025-11-01 12:00:46"),
        "slow": at("2025-11-03 13:00:46"),
    }


def test_catch_up_on_dirty_data_matches_individual_syncs_without_change_feed(
    spark, tmp_path, directory
):
    # Synthetic bad data: a null ID and a duplicate ID.
    existing_rows = [
        dashboard(None, source="AUDIT_LOG"),
        dashboard("twice"),
        dashboard("twice"),
        dashboard("old"),
    ]
    events = [
        *[event("create", "new", "2025-11-02", email=None, workspace=None)] * 2,
        *(event("trash", key, "2025-11-02") for key in ("old", "unknown", None)),
    ]
    audit_df = create_input_df(spark, "audit_log", events)
    date_range = (date(2025, 11, 1), date(2025, 11, 3))
    baseline_table = create_inventory_table(spark, tmp_path / "plain", existing_rows)

    versions = catch_up(
        create_inventory_table(
            spark, tmp_path / "fed", existing_rows, change_feed=True
        ),
        audit_df,
        directory,
        *date_range,
    )

    for version, run_time in zip(versions, get_sync_times(*date_range), strict=True):
        baseline_version = sync_inventory(
            baseline_table,
            audit_df.filter(col("delivered_at") <= run_time),
            directory,
            run_time,
        )
        assert version.report == baseline_version.report
        assert to_multiset(version.read()) == to_multiset(baseline_version.read())
    assert [version.report["total_rows"] for version in versions] == [4, 5, 5]


def test_catch_up_does_not_reuse_cursor_from_previously_completed_run(
    spark, tmp_path, directory
):
    table = InventoryTable(spark, str(tmp_path))
    first_day = date(2025, 11, 1)
    audit_df = create_input_df(
        spark, "audit_log", [event("create", "between", "2025-11-01 15:00")]
    )
    catch_up(table, audit_df, directory, first_day, first_day)
    sync_inventory(table, audit_df, directory, at("2025-11-01 18:00"))
    _, second_day_version = catch_up(
        table, audit_df, directory, first_day, first_day + timedelta(days=1)
    )
    assert second_day_version.report["cursor"] == str(at("2025-11-01 18:00"))


def test_install_resumes_without_rereading_listing_responses(
    spark, tmp_path, directory
):
    table = InventoryTable(spark, str(tmp_path))
    audit_df = create_input_df(spark, "audit_log", [event("create", "logged", T1)])
    responses_df = create_input_df(
        spark, "listing_responses", [response(page("listed"))]
    )
    with pytest.raises(PySparkException):
        install(
            table,
            make_failing_df(audit_df),
            directory,
            responses_df,
            RUN_TIME,
            RUN_TIME,
        )
    assert collect_by_id(
        install(
            table,
            audit_df,
            directory,
            make_failing_df(responses_df),
            RUN_TIME,
            RUN_TIME,
        ).read()
    ).keys() == {"listed", "logged"}
