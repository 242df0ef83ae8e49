from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dashledger.jobs.alerts import (
    LISTS,
    AlertLists,
    get_alert_status_table,
    check_new_dashboards,
    get_outbox_table,
    queue_alerts,
    write_alert_rows,
)
from dashledger.operators.alerts import (
    ROWS_PER_MESSAGE,
    build_alert_rows,
    build_outbox,
    decide_notifications,
    evaluate_alerts,
    build_notification_rows,
    notify_always,
)
from dashledger.plans.alerts import (
    alert_outbox,
    alert_outbox_later_run,
    daily_run_by_name,
)
from dashledger.plans.alerts_sql import (
    ALERT_RECIPIENTS,
    LATER_RECIPIENTS,
    MORNING_MESSAGE_LISTS,
)
from dashledger.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    crash_after_next_write,
    dashboard,
    create_input_df,
    make_rule,
)

DAY = date(2025, 10, 2)


def make_dashboards_seeded_on(*days):
    return [dashboard(f"d{day}", seed_timestamp=at(f"2025-10-0{day}")) for day in days]


def get_notification_days(inventory, rules):
    decisions = (
        decide_notifications(evaluate_alerts(inventory, rules), rules)
        .filter("notify")
        .orderBy("run_date")
    )
    days_by_alert = {}
    for row in decisions.collect():
        days_by_alert.setdefault(row.alert_name, []).append(row.run_date.day)
    return days_by_alert


def test_notify_mode_determines_notification_days(spark):
    inventory = create_input_df(spark, "inventory", make_dashboards_seeded_on(1, 2, 5))
    rules = [
        make_rule("always", notify_mode="always"),
        make_rule("unset"),
        make_rule("all clear", notify_on_ok=True),
    ]
    rules = create_input_df(spark, "alert_rules", rules)
    assert get_notification_days(inventory, rules) == {
        "always": [1, 2, 5],
        "unset": [1, 5],
        "all clear": [1, 3, 5],
    }
    assert get_notification_days(inventory, notify_always(rules))["unset"] == [1, 2, 5]


def test_dashboard_with_null_create_time_is_counted_but_not_listed(spark):
    rows = [
        dashboard("a", create_time=None),
        *(dashboard(key, workspace_environment="SIT") for key in "bc"),
    ]
    inventory = create_input_df(spark, "inventory", rows)
    assert check_new_dashboards(inventory, DAY).summary == "TRIGGERED: SIT=2, Dev=1"
    assert check_new_dashboards(inventory, date(2025, 10, 3)).summary == "OK"
    assert build_alert_rows(
        inventory, create_input_df(spark, "alert_rules", [make_rule("dev")]), DAY
    ).isEmpty()


def test_notification_queues_one_message_per_subscriber(spark, data_dir):
    assert_matches_sql(
        alert_outbox(spark, data_dir).drop("subject", "body"),
        data_dir,
        ALERT_RECIPIENTS,
    )


def test_incremental_run_queues_only_new_messages(spark, data_dir):
    assert_matches_sql(
        alert_outbox_later_run(spark, data_dir).drop("subject", "body"),
        data_dir,
        LATER_RECIPIENTS,
    )


def test_daily_run_queues_messages_for_run_date_with_full_lists(spark, data_dir):
    queued_df = daily_run_by_name(spark, data_dir)
    assert_matches_sql(queued_df.drop("body"), data_dir, MORNING_MESSAGE_LISTS)
    assert queued_df.filter(col("body").isNull() == (col("row_no") == 1)).isEmpty()


def test_message_contains_first_rows_of_full_list(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    backfill_day = date(2025, 9, 15)
    rows = (
        build_alert_rows(inputs["inventory"], inputs["alert_rules"], backfill_day)
        .orderBy("row_no")
        .collect()
    )
    messages = (
        alert_outbox(spark, sample_dir)
        .filter(col("run_date") == backfill_day)
        .collect()
    )
    assert max(message.row_count for message in messages) > ROWS_PER_MESSAGE
    for message in messages:
        body_ids = [
            line.split()[1]
            for line in message.body.splitlines()
            if line.startswith("| ")
        ][2:]
        assert (
            body_ids
            == [
                row.dashboard_id for row in rows if row.alert_name == message.alert_name
            ][:ROWS_PER_MESSAGE]
        )


def test_message_includes_newest_rows_and_total_count(spark):
    rows = [
        dashboard("oldest", create_time=at("2025-09-01")),
        dashboard("b", creator_user_name="ann", workspace_name="x | @ALERT_NAME"),
        dashboard("a"),
    ]
    templates = {
        "subject_template": "@ALERT_NAME @ALERT_STATUS <@ALERT_URL> @QUERY_RESULT_TABLE",
        "body_template": "@ALERT_COLUMN @ALERT_CONDITION @ALERT_THRESHOLD @DESK\n@QUERY_RESULT_TABLE",
    }
    inventory = create_input_df(spark, "inventory", rows)
    rules = create_input_df(
        spark, "alert_rules", [make_rule("watch", notify_on_ok=True, **templates)]
    )
    decisions = decide_notifications(
        evaluate_alerts(inventory, rules, through=date(2025, 10, 9)), rules
    )

    messages = build_outbox(
        decisions,
        build_notification_rows(decisions, inventory, rules),
        "/lists",
        rules,
        rows_per_message=2,
    )
    triggered, recovered = messages.orderBy("run_date").collect()

    assert triggered.subject == "watch TRIGGERED <> @QUERY_RESULT_TABLE"
    assert triggered.body.splitlines() == [
        "dashboard_id IS_NOT_NULL 0 @DESK",
        "| dashboard_id | creator | workspace_name | created_at |",
        "| --- | --- | --- | --- |",
        "| a |  |  | 2025-10-01 00:00 |",
        "| b | ann | x \\| @ALERT_NAME | 2025-10-01 00:00 |",
        "",
        "These are the newest 2 of 3 dashboards. All of them are listed in `/lists`.",
    ]
    assert recovered.body.endswith("@DESK\nNo new dashboards.")


def test_truncated_message_contains_path_to_full_list(spark, tmp_path):
    ids = [f"d{i:03}" for i in range(250)]
    rules = create_input_df(
        spark, "alert_rules", [make_rule("watch", body_template="@QUERY_RESULT_TABLE")]
    )
    queued = queue_alerts(
        str(tmp_path),
        create_input_df(spark, "inventory", map(dashboard, ids)),
        rules,
        rows_per_message=7,
    )

    (message,) = queued.read().collect()
    assert "newest 7 of 250" in message.body
    full_list_df = spark.read.parquet(message.body.split("`")[1])
    assert to_multiset(full_list_df) == to_multiset(queued.read(LISTS))
    assert sorted(
        to_multiset(full_list_df.select("row_no", "dashboard_id")).elements()
    ) == list(enumerate(ids, 1))


def test_later_runs_queue_no_duplicates_and_preserve_status_history(spark, tmp_path):
    path = str(tmp_path)
    rules = create_input_df(
        spark, "alert_rules", [make_rule("once", notify_on_ok=True)]
    )
    first, second = make_dashboards_seeded_on(1, 2)
    queue_alerts(path, create_input_df(spark, "inventory", [first, second]), rules, DAY)
    assert (
        queue_alerts(
            path, create_input_df(spark, "inventory", [first, second]), rules, DAY
        )
        .read()
        .isEmpty()
    )

    updated_inventory = create_input_df(
        spark, "inventory", [first | {"lifecycle_status": "TRASHED"}, second]
    )
    queue_alerts(path, updated_inventory, rules, date(2025, 10, 3))

    queued_df = get_outbox_table(spark, path).read().select("run_date", "status")
    assert to_multiset(queued_df) == {
        (date(2025, 10, 1), "TRIGGERED"): 1,
        (date(2025, 10, 3), "OK"): 1,
    }
    assert to_multiset(get_alert_status_table(spark, path).read().select("status")) == {
        ("TRIGGERED",): 2,
        ("OK",): 1,
    }


def test_retry_after_crash_is_idempotent_and_new_subscribers_are_not_backfilled(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    inventory = create_input_df(spark, "inventory", make_dashboards_seeded_on(1, 2))
    rules = create_input_df(
        spark,
        "alert_rules",
        [make_rule("dev", notify_mode="always", subscribers=["ann"])],
    )
    with crash_after_next_write(monkeypatch), pytest.raises(
        OSError, match="made-up crash"
    ):
        queue_alerts(path, inventory, rules, date(2025, 10, 1))
    queue_alerts(path, inventory, rules, date(2025, 10, 1))
    queue_alerts(
        path, inventory, rules.withColumn("subscribers", lit(["ann", "bo"])), DAY
    )

    queued_df = (
        get_outbox_table(spark, path).read().select(F.day("run_date"), "subscriber")
    )
    assert to_multiset(queued_df) == {(1, "ann"): 1, (2, "ann"): 1, (2, "bo"): 1}


def test_rerun_overwrites_only_lists_for_run_date(spark, tmp_path):
    path = str(tmp_path)
    rules = create_input_df(spark, "alert_rules", [make_rule("one"), make_rule("two")])
    for day in (date(2025, 10, 1), DAY):
        write_alert_rows(
            path,
            create_input_df(spark, "inventory", make_dashboards_seeded_on(1, 2)),
            rules,
            day,
        )
    write_alert_rows(path, create_input_df(spark, "inventory", []), rules, DAY)

    alert_lists = AlertLists(spark, path)
    assert alert_lists.read_day(DAY).isEmpty()
    partition_dirs = {
        file.split("/")[-2]
        for file in alert_lists.read_day(date(2025, 10, 1)).inputFiles()
    }
    assert partition_dirs == {"alert_name=one", "alert_name=two"}
