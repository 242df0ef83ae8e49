import json

import pytest

from dashledger.cli import COMMANDS, REPORTS, RunContext, build_parser, main
from dashledger.jobs.alerts import get_outbox_table
from tests.support import (
    HOST,
    dashboard,
    event,
    create_input_df,
    page,
    response,
    workspace,
    write_tables,
)


@pytest.fixture
def small_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        workspaces=[workspace(1, "one-prod")],
        listing_responses=[
            response(page({"dashboard_id": "listed", "create_time": "2025-01-01"}))
        ],
        audit_log=[event("create", "logged", "2025-11-04 20:00")],
    )


@pytest.fixture
def call(spark, small_dir, capsys):
    def run_command(*args):
        exit_code = main([*map(str, args), "--data", small_dir], spark)
        return exit_code, capsys.readouterr().out.strip()

    return run_command


def test_end_to_end_from_seed_to_outbox_over_two_days(spark, tmp_path, call):
    table_args = ("--table", tmp_path / "inventory")
    day_two_args = ("--run-time", "2025-11-05T08:00:46-05:00")
    assert (
        json.loads(call("seed", *table_args, "--run-time", "2025-11-04")[1])[
            "total_rows"
        ]
        == 1
    )
    assert call("daily", *table_args, *day_two_args) == (0, "TRIGGERED: Production=1")
    assert (
        call(
            "alerts",
            *table_args,
            *day_two_args,
            "--out",
            tmp_path / "alerts",
            "--subscriber",
            "ann@example.com",
        )[0]
        == 0
    )

    first, second = (
        get_outbox_table(spark, str(tmp_path / "alerts"))
        .read()
        .orderBy("run_date")
        .collect()
    )
    assert "| listed |" in first.body
    assert "| logged |" in second.body


def test_daily_job_supports_catalog_table_and_alerts_only_for_run_date(
    spark, tmp_path, call
):
    table_name = "spark_catalog.default.dashboards"
    create_input_df(spark, "inventory", [dashboard("long ago")]).write.saveAsTable(
        table_name, format="parquet"
    )
    args = [
        "daily",
        "--table",
        f"table:{table_name}",
        "--run-time",
        "2025-11-05T13:00:46",
        "--out",
        tmp_path / "alerts",
    ]
    args += [
        "--since",
        "2025-11-05",
        "--subscriber",
        "ann@example.com",
        "--link",
        "https://alerts.example/",
    ]

    assert call(*args) == call(*args) == (0, "TRIGGERED: Production=1")

    assert spark.table(table_name).count() == 2
    (message,) = get_outbox_table(spark, str(tmp_path / "alerts")).read().collect()
    assert message.subject == "Prod_Dashboard_Alert - TRIGGERED"
    for expected_text in (
        "dashboard_id IS_NOT_NULL 0",
        "(https://alerts.example/Prod_Dashboard_Alert)",
        "| logged |",
    ):
        assert expected_text in message.body


def test_failures_return_exit_code_one(tmp_path, call):
    assert call("daily", "--table", tmp_path / "mistyped") == (1, "")
    assert call("check", "--input", f"inventory={tmp_path}/absent") == (1, "")
    assert call(
        "create", "--table", tmp_path / "inventory", "--start-from", tmp_path / "absent"
    ) == (1, "")
    assert call(
        "seed", "--table", tmp_path / "inventory", "--host", f"{HOST}.absent"
    ) == (1, "")


@pytest.mark.parametrize(
    "command", [name for name in COMMANDS if name not in ("seed", "daily", "alerts")]
)
def test_command_succeeds_with_required_options(tmp_path, call, command):
    option_values = {"cursor": ["2025-10-01"], "days": ["2025-11-05", "2025-11-05"]}
    args = ["top-creators"] if command == "report" else []
    for option in COMMANDS[command][1].split():
        args += [f"--{option}", *option_values.get(option, [tmp_path / option])]
    call("create", "--table", tmp_path / "table", "--change-feed")
    assert call(command, *args)[0] == 0


@pytest.mark.parametrize("name", REPORTS)
def test_report_resolves_inputs(spark, empty_dir, name):
    assert REPORTS[name](
        RunContext(
            spark, build_parser().parse_args(["report", name, "--data", empty_dir])
        )
    ).columns
