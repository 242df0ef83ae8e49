"""Alerts: daily rule evaluation, notification decisions and message rendering."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    asc,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    format_string,
    lag,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from dashledger.functions.templates import (
    render_template,
    format_markdown_header,
    format_markdown_row,
)
from dashledger.functions.times import utc_date, format_utc_minute
from dashledger.operators.calendar import cross_join_dates
from dashledger.operators.check import is_active, filter_new_dashboards
from dashledger.operators.ordering import add_row_number
from dashledger.vocabulary import KEY, OK, TRIGGERED

ALWAYS = "always"

# Dashboard columns shown in an alert.
ALERT_COLUMNS = (KEY, "creator", "workspace_name", "created_at")

# Default limit on dashboards per message, newest first. Truncated messages give the total and the full list's location.
ROWS_PER_MESSAGE = 100

# Placeholders that describe the condition, which is the same for every alert.
_CONDITION_PLACEHOLDERS = {
    "@ALERT_COLUMN": KEY,
    "@ALERT_CONDITION": "IS_NOT_NULL",
    "@ALERT_THRESHOLD": "0",
}

_TIER_DATE_KEYS = ["workspace_environment", "run_date"]


def _filter_alertable(inventory: DataFrame) -> DataFrame:
    """Select alertable rows, with their insert date as ``run_date``. Unlike the check, alerts require a create time."""
    is_alertable = (
        is_active()
        & col("create_time").isNotNull()
        & col("workspace_environment").isNotNull()
    )
    return inventory.filter(is_alertable).select(
        "workspace_environment",
        utc_date("seed_timestamp").alias("run_date"),
        KEY,
        col("creator_user_name").alias("creator"),
        "workspace_name",
        "create_time",
    )


def _newest_first() -> list[Column]:
    return [desc("create_time"), asc(KEY)]


def route_alerts(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the ``alert_name`` of every rule for its tier. Rows with no matching rule are dropped."""
    return df.join(
        rules.select("alert_name", "workspace_environment"), "workspace_environment"
    )


def build_alert_rows(
    inventory: DataFrame, rules: DataFrame, run_date: date
) -> DataFrame:
    """Return all of each alert's result rows for ``run_date``, numbered newest first.

    After the initial seed the whole inventory is new, so this avoids sorting a tier in a single task.
    """
    numbered = _with_row_numbers(
        _filter_alertable(filter_new_dashboards(inventory, run_date))
    )
    return route_alerts(numbered, rules).select("alert_name", "row_no", *ALERT_COLUMNS)


def _with_row_numbers(df: DataFrame) -> DataFrame:
    numbered = add_row_number(df, _TIER_DATE_KEYS, _newest_first(), "row_no")
    return numbered.withColumn("created_at", format_utc_minute("create_time"))


def build_notification_rows(
    decisions: DataFrame, inventory: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return all numbered result rows for each evaluation that notifies. Other tiers and dates are not sorted."""
    to_notify = (
        decisions.filter("notify")
        .join(rules, "alert_name")
        .select("alert_name", *_TIER_DATE_KEYS)
    )
    numbered = _with_row_numbers(
        _filter_alertable(inventory).join(to_notify, _TIER_DATE_KEYS, "left_semi")
    )
    return numbered.join(to_notify, _TIER_DATE_KEYS).select(
        "alert_name", "run_date", "row_no", *ALERT_COLUMNS
    )


def evaluate_alerts(
    inventory: DataFrame, rules: DataFrame, through: date | None = None
) -> DataFrame:
    """Compute each alert's daily ``row_count`` and ``status`` since the first insert, including days with no rows.

    The date range ends at ``through`` (inclusive), which defaults to the latest insert date.
    """
    run_dates = inventory.select(utc_date("seed_timestamp").alias("run_date"))
    if through:
        run_dates = run_dates.filter(col("run_date") < through).union(
            inventory.sparkSession.range(1).select(lit(through))
        )
    counts = _filter_alertable(inventory).groupBy(*_TIER_DATE_KEYS).count()
    date_spine = cross_join_dates(
        rules.select("alert_name", "workspace_environment"), run_dates, "run_date"
    )
    return date_spine.join(counts, _TIER_DATE_KEYS, "left").select(
        "alert_name",
        "run_date",
        zeroifnull("count").alias("row_count"),
        when(col("count") > 0, TRIGGERED).otherwise(OK).alias("status"),
    )


def merge_alert_history(history: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Merge new evaluations into the stored history.

    The highest count per alert and date is kept, so dashboards trashed later do not change past results.
    """
    max_evaluation = F.max(struct("row_count", "status")).alias("highest")
    merged = (
        history.unionByName(evaluations)
        .groupBy("alert_name", "run_date")
        .agg(max_evaluation)
    )
    return merged.select("alert_name", "run_date", "highest.*")


def notify_always(rules: DataFrame) -> DataFrame:
    """Set every rule to notify on each triggered day, rather than only on the transition to TRIGGERED."""
    return rules.withColumn("notify_mode", lit(ALWAYS))


def decide_notifications(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``previous_status`` and ``notify`` to daily evaluations.

    A transition to TRIGGERED always notifies. Remaining TRIGGERED notifies only in ``always`` mode, and returning to
    OK only if the rule sets ``notify_on_ok``. Each window partition has one row per day.
    """
    previous_status = lag("status", 1, OK).over(
        Window.partitionBy("alert_name").orderBy("run_date")
    )
    is_triggered = col("status") == TRIGGERED
    was_triggered = col("previous_status") == TRIGGERED
    should_notify = when(
        is_triggered, ~was_triggered | col("notify_mode").eqNullSafe(ALWAYS)
    ).otherwise(was_triggered & col("notify_on_ok").eqNullSafe(True))
    return (
        history.withColumn("previous_status", previous_status)
        .join(rules.select("alert_name", "notify_mode", "notify_on_ok"), "alert_name")
        .select(*history.columns, "previous_status", should_notify.alias("notify"))
    )


def find_suppressed_alerts(inventory: DataFrame, rules: DataFrame) -> DataFrame:
    """Return triggered evaluations that did not notify, with the alert's ``last_notified`` date."""
    decisions = decide_notifications(evaluate_alerts(inventory, rules), rules)
    running_window = Window.partitionBy("alert_name").orderBy("run_date")
    last_notified = F.max(when(col("notify"), col("run_date"))).over(running_window)
    suppressed = decisions.withColumn("last_notified", last_notified).filter(
        (col("status") == TRIGGERED) & ~col("notify")
    )
    return suppressed.select("alert_name", "run_date", "row_count", "last_notified")


def _collect_message_rows(results: DataFrame, rows_per_message: int) -> DataFrame:
    lines = sort_array(
        collect_list(struct("row_no", format_markdown_row(ALERT_COLUMNS).alias("line")))
    ).line
    return (
        results.filter(col("row_no") <= rows_per_message)
        .groupBy("alert_name", "run_date")
        .agg(lines.alias("lines"))
    )


def _render_result_table(results_location: str) -> Column:
    num_shown = coalesce(array_size("lines"), lit(0))
    note_template = (
        "\nThese are the newest %s of %s dashboards. All of them are listed in `%s`."
    )
    truncation_note = format_string(
        note_template, num_shown, "row_count", lit(results_location)
    )
    header = lit(format_markdown_header(ALERT_COLUMNS))
    table = concat_ws(
        "\n", header, "lines", when(num_shown < col("row_count"), truncation_note)
    )
    return when(col("status") == TRIGGERED, table).otherwise("No new dashboards.")


def build_outbox(
    decisions: DataFrame,
    results: DataFrame,
    results_location: str,
    rules: DataFrame,
    rows_per_message: int = ROWS_PER_MESSAGE,
) -> DataFrame:
    """Render one message per notification and distinct subscriber, listing rows from ``build_notification_rows``."""
    values = {
        "@ALERT_NAME": col("alert_name"),
        "@ALERT_STATUS": col("status"),
        "@ALERT_URL": coalesce("alert_url", lit("")),
        **{
            placeholder: lit(text)
            for placeholder, text in _CONDITION_PLACEHOLDERS.items()
        },
    }
    result_table = _render_result_table(results_location)
    messages = (
        decisions.filter("notify")
        .join(rules, "alert_name")
        .join(
            _collect_message_rows(results, rows_per_message),
            ["alert_name", "run_date"],
            "left",
        )
        .withColumns(
            {
                "subject": render_template(col("subject_template"), values),
                "body": render_template(
                    col("body_template"),
                    {**values, "@QUERY_RESULT_TABLE": result_table},
                ),
            }
        )
    )
    subscriber = explode(array_distinct(array_compact("subscribers"))).alias(
        "subscriber"
    )
    return messages.select(
        "alert_name", "run_date", subscriber, "status", "row_count", "subject", "body"
    )
