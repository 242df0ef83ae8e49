from datetime import date

import pytest
from pyspark.errors import PySparkException

from dashledger.jobs.landing import land_events, get_landing_table
from dashledger.jobs.sync import catch_up, sync_inventory
from dashledger.jobs.upkeep import CORRECTIONS, refresh_workspaces
from dashledger.operators.sync import merge_audit, pending_changes
from dashledger.plans.sync_sql import SYNC_CATCH_UP
from dashledger.schemas import INVENTORY_SCHEMA
from dashledger.sources.files import FileSystem
from dashledger.sources.inputs import Inputs
from dashledger.sources.inventory import (
    InventoryTable,
    create_inventory,
    open_inventory,
)
from dashledger.sources.tables import EventTable, SnapshotTable, get_event_dates
from dashledger.sources.versions import QUARANTINE, ConcurrentRunError
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    collect_by_id,
    dashboard,
    event,
    make_failing_df,
    create_input_df,
    physical_plan,
    record_calls,
    create_inventory_table,
    workspace,
)

RUN_TIME = at("2025-11-05 13:00")


@pytest.fixture
def numbers(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    table.store("first", spark.range(1))
    return table


def test_version_is_committed_only_if_all_writes_succeed(spark, numbers):
    with pytest.raises(PySparkException), numbers.publish("second") as draft:
        draft.set_aside(QUARANTINE, make_failing_df(spark.range(1)))
        draft.write(spark.range(2))
    assert numbers.read().count() == 1
    assert numbers.store("second", spark.range(3)) == numbers.latest()
    assert numbers.read().count() == 3


def test_concurrent_runs_are_detected(spark, numbers):
    with pytest.raises(ConcurrentRunError), numbers.publish("slow") as draft:
        draft.write(spark.range(2))
        numbers.store("quick", spark.range(3))
    assert numbers.read().count() == 3


def test_label_resolves_only_to_committed_version(spark, numbers, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "rename", lambda *_: 1 / 0)
        numbers.store("stopped", spark.range(2))
    numbers.store("other", spark.range(3))
    assert numbers.latest("stopped") is None
    assert [numbers.latest(label).number for label in ("first", "other")] == [0, 1]


def test_publish_file_accesses_scale_sublinearly_with_version_count(
    tmp_path, numbers, monkeypatch
):
    def count_file_accesses(version_count):
        for number in range(numbers.latest().number + 1, version_count):
            (tmp_path / "_versions" / f"{number}.json").write_text(
                '{"label": "old", "attempt": "a", "report": {}}'
            )
        calls = []
        with monkeypatch.context() as patch:
            for name in ("is_file", "read_text", "names"):
                patch.setattr(
                    FileSystem, name, record_calls(getattr(FileSystem, name), calls)
                )
            assert (
                numbers.publish_once(
                    f"after-{version_count}", lambda draft: None
                ).number
                == version_count
            )
        return sum(
            len(result) + 1 if isinstance(result, list) else 1 for _, result in calls
        )

    assert count_file_accesses(10) * 3 >= count_file_accesses(5000)


def test_deduplication_scans_only_date_partitions_of_incoming_rows(spark, tmp_path):
    def create_events_df(start, end):
        return spark.range(start, end).selectExpr(
            "id", "date_add(DATE '2025-11-01', int(id / 10)) AS event_date"
        )

    table = EventTable(spark, str(tmp_path), "id BIGINT, event_date DATE", keys=["id"])
    table.append(create_events_df(0, 25))
    new_events_df = table.unseen(
        create_events_df(22, 32), get_event_dates(create_events_df(22, 32))
    )

    assert sorted(row.id for row in new_events_df.collect()) == list(range(25, 32))
    assert {file.split("/")[-2] for file in new_events_df.inputFiles()} == {
        "event_date=2025-11-03"
    }
    assert table.read(days=[]).isEmpty()


def test_open_inventory_raises_when_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_inventory(spark, str(tmp_path))


@pytest.mark.parametrize("buckets", [None, 2])
def test_inventory_is_created_once_with_column_comments_and_synced_to_catalog(
    spark, tmp_path, buckets
):
    path = str(tmp_path / "it's here")
    table_name = f"default.inventory_in_{buckets}_buckets"
    expected_fields = [
        (field.name, field.dataType, field.metadata["comment"])
        for field in INVENTORY_SCHEMA
    ]
    table = create_inventory(spark, path, catalog_name=table_name, buckets=buckets)
    for inventory_df in (
        spark.read.parquet(table.latest().folder()),
        spark.table(table_name),
    ):
        assert [
            (field.name, field.dataType, field.metadata["comment"])
            for field in inventory_df.schema
        ] == expected_fields
        assert inventory_df.isEmpty()

    audit_df = create_input_df(
        spark, "audit_log", [event("create", "new", "2025-11-01")]
    )
    sync_inventory(
        InventoryTable(spark, path),
        audit_df,
        create_input_df(spark, "workspaces", []),
        RUN_TIME,
    )

    assert collect_by_id(create_inventory(spark, path).read()).keys() == {"new"}
    assert collect_by_id(
        Inputs(spark, None, {"inventory": f"table:{table_name}"})["inventory"]
    ).keys() == {"new"}
    with pytest.raises(ValueError, match="already"):
        create_inventory(spark, str(tmp_path / "another"), catalog_name=table_name)


def test_bucketed_merge_matches_sql_without_shuffling_inventory(
    spark, tmp_path, odd_dir
):
    inputs = Inputs(spark, odd_dir)
    table = create_inventory(
        spark,
        str(tmp_path),
        start_from=inputs.location("inventory"),
        buckets=3,
        change_feed=True,
    )
    catch_up(
        table,
        inputs["audit_log"],
        inputs["workspaces"],
        date(2025, 10, 30),
        date(2025, 11, 5),
    )

    assert_matches_sql(table.read(), odd_dir, SYNC_CATCH_UP)
    assert len(table.read().inputFiles()) == 3
    changes_df = pending_changes(
        inputs["audit_log"], inputs["workspaces"], RUN_TIME, RUN_TIME
    )
    plan = physical_plan(
        merge_audit(table.align(table.read()), table.align(changes_df))
    )
    plan_above_inventory_scan, bucketed_scan_marker, _ = plan.partition(
        "Bucketed: true"
    )
    assert bucketed_scan_marker
    assert "Exchange" not in plan_above_inventory_scan


def test_existing_catalog_table_becomes_versioned_and_stays_readable_after_failed_run(
    spark, tmp_path
):
    table_name = "spark_catalog.default.adopted"
    original_path = str(tmp_path / "plain rows")
    create_input_df(spark, "inventory", [dashboard("old")]).write.saveAsTable(
        table_name, format="parquet", path=original_path
    )
    audit_df = create_input_df(
        spark, "audit_log", [event("create", "new", "2025-11-01")]
    )
    workspaces_df = create_input_df(spark, "workspaces", [])

    with pytest.raises(PySparkException):
        sync_inventory(
            open_inventory(spark, f"table:{table_name}"),
            make_failing_df(audit_df),
            workspaces_df,
            RUN_TIME,
        )
    assert collect_by_id(spark.table(table_name)).keys() == {"old"}
    sync_inventory(
        open_inventory(spark, f"table:{table_name}"), audit_df, workspaces_df, RUN_TIME
    )

    assert collect_by_id(spark.table(table_name)).keys() == {"old", "new"}
    assert collect_by_id(spark.read.parquet(original_path)).keys() == {"old"}
    assert len(open_inventory(spark, f"table:{table_name}").versions()) == 2
    table_copy = create_inventory(
        spark, "table:copy_of_adopted", start_from=f"table:{table_name}"
    )
    assert (
        collect_by_id(table_copy.read())
        == collect_by_id(spark.table("copy_of_adopted"))
        == collect_by_id(spark.table(table_name))
    )
    with pytest.raises(FileNotFoundError):
        open_inventory(spark, "table:mistyped")


def test_landing_rerun_clears_partitions_with_no_source_events(spark, tmp_path):
    monday_event = event("create", "a", "2025-11-03")
    tuesday_event = event("create", "b", "2025-11-04")
    land_events(
        str(tmp_path),
        create_input_df(spark, "audit_log", [monday_event, tuesday_event]),
    )
    land_events(
        str(tmp_path),
        create_input_df(spark, "audit_log", [monday_event]),
        (date(2025, 11, 4), date(2025, 11, 5)),
    )
    assert collect_by_id(get_landing_table(spark, str(tmp_path)).read()).keys() == {"a"}


def test_landing_rerun_overwrites_only_partitions_in_date_range(spark, tmp_path):
    monday_event = event("create", "a", "2025-11-03 23:59")
    tuesday_event = event("create", "b", "2025-11-04")
    late_event = event("update", "b", "2025-11-04 08:00")
    null_key_event = event("trash", None, "2025-11-04")
    land_events(
        str(tmp_path),
        create_input_df(
            spark, "audit_log", [monday_event, tuesday_event, tuesday_event]
        ),
    )
    day = date(2025, 11, 4)
    rerun = land_events(
        str(tmp_path),
        create_input_df(
            spark,
            "audit_log",
            [monday_event, tuesday_event, late_event, null_key_event],
        ),
        (day, day),
    )

    landed_df = get_landing_table(spark, str(tmp_path)).read()
    assert to_multiset(landed_df.select("event_id")) == {
        (row["event_id"],): 1 for row in (monday_event, tuesday_event, late_event)
    }
    assert {path.split("/")[-2] for path in rerun.read().inputFiles()} == {
        "event_date=2025-11-04"
    }
    assert rerun.read(QUARANTINE).first().event_id == null_key_event["event_id"]


def test_refresh_updates_workspace_columns_and_is_idempotent(spark, tmp_path):
    table = create_inventory_table(
        spark,
        tmp_path,
        [dashboard("renamed", workspace_id=1), dashboard("stopped", workspace_id=2)],
    )
    workspaces_df = create_input_df(
        spark,
        "workspaces",
        [workspace(1, "now-sit"), workspace(2, "b-prod", status="STOPPED")],
    )
    before = collect_by_id(table.read())

    refresh_workspaces(table, workspaces_df)

    updated_fields = {
        "workspace_name": "now-sit",
        "workspace_environment": "SIT",
        "is_deprecated": True,
    }
    assert collect_by_id(table.read()) == before | {
        "renamed": before["renamed"] | updated_fields
    }
    assert refresh_workspaces(table, workspaces_df).read(CORRECTIONS).isEmpty()
