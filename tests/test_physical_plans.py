"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, lit, to_date, xxhash64

from dashledger.jobs import sync as sync_jobs
from dashledger.jobs.alerts import queue_alerts
from dashledger.jobs.seed import seed_inventory
from dashledger.jobs.sync import catch_up, sync_inventory
from dashledger.operators.check import build_tier_messages
from dashledger.operators.listing import parse_responses, extract_response_items
from dashledger.operators.paging import scan_listing
from dashledger.operators.records import read_records
from dashledger.operators.sync import pending_changes
from dashledger.operators.workspaces import with_tier
from dashledger.plans.scenario import (
    SEED_TIME,
    SYNC_TIME,
    TODAY,
    allocate_scratch_table,
    create_table_from_inputs,
)
from dashledger.reports.estimates import distinct_editors
from dashledger.reports.inventory import (
    decommission_worklist,
    orphaned_dashboards,
    top_creators,
)
from dashledger.schedule import HISTORY_START
from dashledger.sources.inputs import Inputs
from dashledger.streaming.batches import StreamConfig, start_foreach_batch
from dashledger.streaming.sync import start_sync_stream
from tests.support import add_file, to_multiset, event, physical_plan, record_calls


@pytest.fixture
def inputs(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    return Inputs(spark, sample_dir)


@pytest.fixture
def written_plans(monkeypatch):
    """Provide a function that returns the physical plans of all Parquet writes since its previous call."""
    calls = []
    monkeypatch.setattr(
        DataFrameWriter, "parquet", record_calls(DataFrameWriter.parquet, calls)
    )

    def drain_plans():
        plans = [physical_plan(args[0]._df) for args, _ in calls]
        calls.clear()
        return plans

    return drain_plans


def get_operators_after_scan(plans, scan_pattern):
    """Return the downstream operators of each matching file scan, ordered from the scan to the plan root."""
    operator_chains = []
    for plan in plans:
        stack = []
        for line in plan.splitlines():
            operator = line.lstrip(" :+-")
            stack[(len(line) - len(operator)) // 3 :] = [operator]
            if re.match(f"FileScan.*{scan_pattern}", operator):
                operator_chains.append(stack[-2::-1])
    assert operator_chains
    return operator_chains


def find_first_operator(operators, *keywords):
    return next(
        (
            keyword
            for operator in operators
            for keyword in keywords
            if keyword in operator
        ),
        None,
    )


def assert_no_full_shuffle(plans, scan_pattern):
    assert all(
        find_first_operator(chain, "Exchange", "LeftSemi") != "Exchange"
        for chain in get_operators_after_scan(plans, scan_pattern)
    )


@pytest.mark.parametrize("change_feed", [False, True])
def test_small_sync_does_not_shuffle_existing_rows(inputs, written_plans, change_feed):
    sync_inventory(
        create_table_from_inputs(inputs, change_feed),
        inputs["audit_log"],
        inputs["workspaces"],
        SYNC_TIME,
    )
    assert_no_full_shuffle(written_plans(), "inventory.parquet")


def test_catch_up_scans_once_for_cursor_and_once_per_change_feed_and_table_write(
    inputs, written_plans, monkeypatch
):
    cursor_scans = []
    monkeypatch.setattr(
        sync_jobs, "sync_cursor", record_calls(sync_jobs.sync_cursor, cursor_scans)
    )
    table = create_table_from_inputs(inputs, change_feed=True)
    catch_up(
        table,
        inputs["audit_log"],
        inputs["workspaces"],
        TODAY - timedelta(days=1),
        TODAY,
    )
    scan_counts = [
        len(re.findall("FileScan.*(inventory.parquet|/rows/version=)", plan))
        for plan in written_plans()
    ]
    assert scan_counts == [0, 1, 1] * 2
    assert len(cursor_scans) == 1


def test_subsequent_micro_batch_does_not_shuffle_table_or_summaries(
    spark, tmp_path, inputs, written_plans
):
    table = create_table_from_inputs(inputs, change_feed=True)
    for action in ("create", "trash"):
        add_file(tmp_path, "audit_log", [event(action, "a", "2025-11-01")])
        audit_df = Inputs(spark, str(tmp_path)).stream("audit_log")
        start_sync_stream(
            audit_df, inputs["workspaces"], table, StreamConfig(f"{tmp_path}/progress")
        ).awaitTermination()
        plans = written_plans()
    assert_no_full_shuffle(plans, "(inventory.parquet|/rows/version=)")


def test_seed_reads_response_bodies_once_without_joining_them(
    spark, inputs, written_plans
):
    seed_inventory(
        allocate_scratch_table(spark),
        inputs["workspaces"],
        inputs["listing_responses"],
        SEED_TIME,
    )
    (parse_plan,) = (plan for plan in written_plans() if "body#" in plan)
    assert "Join" not in parse_plan


def test_reports_aggregate_audit_log_before_joining(inputs, written_plans):
    inventory_df = inputs["inventory"]
    audit_df = inputs["audit_log"]
    reports = [
        distinct_editors(audit_df, inputs["workspaces"]),
        decommission_worklist(inventory_df, audit_df, SYNC_TIME),
        orphaned_dashboards(inventory_df, audit_df, SYNC_TIME),
    ]
    operator_chains = get_operators_after_scan(
        [*written_plans(), *map(physical_plan, reports)], "audit_log"
    )
    assert {
        find_first_operator(chain, "Aggregate", "Join") for chain in operator_chains
    } == {"Aggregate"}


def test_sorts_only_rows_for_due_alerts(tmp_path, inputs, written_plans):
    queue_alerts(
        str(tmp_path), inputs["inventory"], inputs["alert_rules"], TODAY, since=TODAY
    )
    assert_no_full_shuffle(
        [plan for plan in written_plans() if "rangepartitioning" in plan],
        "inventory.parquet",
    )


def test_sync_uses_pushdown_and_partial_aggregation_before_single_shuffle(inputs):
    plan = physical_plan(
        pending_changes(
            inputs["audit_log"], inputs["workspaces"], HISTORY_START, SYNC_TIME
        )
    )
    assert "GreaterThan(event_time," in plan
    assert "In(action_name," in plan
    assert not any(
        unused_column in plan
        for unused_column in ("event_id", "user_agent", "delivered_at")
    )
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "partial_min" in before_shuffle


def test_prunes_old_partitions_of_date_partitioned_audit_log(spark, tmp_path, inputs):
    def collect_changes(location):
        audit_df = Inputs(spark, None, {"audit_log": location})["audit_log"]
        return to_multiset(
            pending_changes(
                audit_df, inputs["workspaces"], HISTORY_START, SYNC_TIME
            ).drop("first_event")
        )

    dated_df = inputs["audit_log"].withColumns(
        {"event_date": to_date("event_time"), "region": lit("north")}
    )
    dated_df.write.saveAsTable(
        "log_by_day", format="parquet", partitionBy="event_date", path=f"{tmp_path}/log"
    )
    # Add a corrupt file so that any scan of this partition fails.
    (tmp_path / "log" / "event_date=2025-08-20" / "broken.parquet").write_text(
        "not Parquet"
    )
    assert (
        collect_changes(f"{tmp_path}/log")
        == collect_changes("table:log_by_day")
        == collect_changes(inputs.location("audit_log"))
    )


def test_tier_check_uses_single_scan_filtered_to_one_day(inputs):
    plan = physical_plan(build_tier_messages(inputs["inventory"], TODAY))
    assert plan.count("FileScan") == 1
    assert "GreaterThanOrEqual(seed_timestamp," in plan


def test_json_is_parsed_once_without_python_udfs(inputs):
    # Listing pages have a fallback parse that runs only when the first parse fails.
    for df, parse_count in (
        (extract_response_items(inputs["listing_responses"]), 2),
        (read_records(inputs["record_files"]), 1),
    ):
        plan = physical_plan(df)
        assert plan.count("from_json(StructField(seal_") == parse_count
        assert "Python" not in plan


def test_window_group_limits_apply_before_shuffle(inputs):
    for df in (
        top_creators(inputs["inventory"]),
        scan_listing(parse_responses(inputs["listing_responses"])),
    ):
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in physical_plan(df).splitlines()
        )


def test_micro_batches_use_adaptive_query_execution(tmp_path, inputs):
    plans = []

    def capture_plan(batch_df, _label):
        plans.append(physical_plan(batch_df.groupBy("workspace_id").count()))

    start_foreach_batch(
        inputs.stream("audit_log"), StreamConfig(str(tmp_path)), capture_plan
    ).awaitTermination()
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_large_workspace_table_is_not_broadcast_and_skewed_partition_is_split(
    spark, inputs, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": 1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    events_df = spark.range(60_000).select(
        xxhash64("id"), expr("if(id % 3 = 0, 1, id)").alias("workspace_id")
    )
    joined_df = with_tier(events_df, inputs["workspaces"])
    assert len(joined_df.collect()) == 60_000
    assert "Broadcast" not in physical_plan(joined_df)
    assert "skew=true" in physical_plan(joined_df)
