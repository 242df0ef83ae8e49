"""Command-line interface with one command per job, for use by a scheduler. Each prints its result as the last line."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dashledger.jobs import alerts, landing, records, seed, sync, upkeep, workflows
from dashledger.learning import early_trash, forecast, workspace_tier
from dashledger.operators.alerts import (
    ROWS_PER_MESSAGE,
    notify_always,
    find_suppressed_alerts,
)
from dashledger.operators.check import check_history
from dashledger.operators.workspaces import (
    classify_workspaces,
    create_host_df,
    get_workspace_endpoints,
)
from dashledger.reports import (
    activity,
    dry_runs,
    estimates,
    inventory,
    quality,
    reconcile,
)
from dashledger.schedule import HISTORY_START, as_utc
from dashledger.schemas import INPUT_SCHEMAS
from dashledger.session import build_session
from dashledger.sources.inputs import Inputs, read_folder
from dashledger.sources.inventory import (
    InventoryTable,
    create_inventory,
    open_inventory,
)
from dashledger.sources.rules import build_default_rules
from dashledger.sources.versions import ConcurrentRunError, Version
from dashledger.streaming.alerts import start_alert_stream
from dashledger.streaming.batches import StreamConfig
from dashledger.streaming.events import (
    start_landing_stream,
    start_short_lived_dashboard_stream,
    start_tier_activity_stream,
)
from dashledger.streaming.listings import start_listing_stream
from dashledger.streaming.sync import start_sync_stream

log = logging.getLogger("dashledger")


class RunContext:
    """The ``args`` of one CLI invocation and the tables they reference, which are opened lazily."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.inputs = Inputs(spark, args.data, dict(args.input))
        self.time = args.run_time or datetime.now(UTC)
        self.day = self.time.date()

    @property
    def table(self) -> InventoryTable:
        """The inventory table. It must exist, or a mistyped path would make every dashboard appear new."""
        return open_inventory(self.spark, self.args.table)

    @property
    def new_or_existing_table(self) -> InventoryTable:
        return create_inventory(self.spark, self.args.table)

    @property
    def inventory(self) -> DataFrame:
        return self.table.read() if self.args.table else self.inputs["inventory"]

    @property
    def audit(self) -> DataFrame:
        return self.inputs["audit_log"]

    @property
    def directory(self) -> DataFrame:
        return self.inputs["workspaces"]

    @property
    def recorded(self) -> DataFrame:
        return self.inputs["listing_responses"]

    @property
    def files(self) -> DataFrame:
        return (
            read_folder(self.spark, self.args.folder)
            if self.args.folder
            else self.inputs["record_files"]
        )

    @property
    def rules(self) -> DataFrame:
        subscribers = self.args.subscriber
        link = getattr(self.args, "link", None)
        return (
            build_default_rules(self.spark, subscribers, link)
            if subscribers
            else self.inputs["alert_rules"]
        )

    @property
    def floor(self) -> datetime:
        return self.args.floor

    @property
    def progress(self) -> StreamConfig:
        return StreamConfig(self.args.checkpoint, self.args.interval)

    def stream(self, name: str = "audit_log") -> DataFrame:
        return self.inputs.stream(name, self.args.files_per_batch)

    def responses(self, host: str | None = None) -> DataFrame:
        """Fetch listing responses and store them under the table path, or return recorded ones if no client is set."""
        if not self.args.client:
            return self.recorded
        hosts_df = (
            create_host_df(self.spark, host)
            if host
            else get_workspace_endpoints(self.directory)
        )
        path = f"{self.table.path}/responses"
        client = pkgutil.resolve_name(self.args.client)
        return seed.fetch_responses(
            path, hosts_df, client, self.time, self.args.tasks, scope=host
        ).read()


def utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def days(text: str) -> timedelta:
    return timedelta(days=float(text))


def named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in INPUT_SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION, where NAME is one of {', '.join(INPUT_SCHEMAS)}"
        )
    return name, location


OPTIONS = {
    "data": dict(
        metavar="FOLDER", help="folder that holds the inputs as <name>.parquet"
    ),
    "input": dict(
        type=named_location,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="a Parquet path or table:<catalog name> for one input; may be repeated",
    ),
    "run-time": dict(
        type=utc_time,
        metavar="TIME",
        help="ISO time of the run, by default now; repeat it to retry",
    ),
    "table": dict(
        metavar="TARGET", help="the inventory: a path, or table:<catalog name>"
    ),
    "out": dict(metavar="PATH", help="where to store the result"),
    "start-from": dict(
        metavar="LOCATION",
        help="rows to begin with: a Parquet path, or table:<catalog name>",
    ),
    "buckets": dict(
        type=int,
        help="store the rows in buckets by id, so that merges do not shuffle them",
    ),
    "change-feed": dict(
        action="store_true", help="store the row-level changes of every merge"
    ),
    "catalog-name": dict(
        metavar="NAME", help="keep a catalog table pointing at the newest version"
    ),
    "host": dict(help="seed this host only, and fail if it cannot be listed"),
    "client": dict(
        metavar="MODULE:NAME", help="fetch the listings now with this client"
    ),
    "tasks": dict(type=int, help="number of tasks that fetch at the same time"),
    "floor": dict(
        type=utc_time,
        default=HISTORY_START,
        metavar="TIME",
        help="where the first sync starts to read",
    ),
    "lookback": dict(
        type=days,
        default=timedelta(0),
        metavar="DAYS",
        help="also read this far behind the cursor",
    ),
    "cursor": dict(
        type=utc_time, metavar="TIME", help="merge the events after this time"
    ),
    "days": dict(
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="a range of days",
    ),
    "subscriber": dict(
        action="append",
        metavar="ADDRESS",
        help="use the default rules and tell this address",
    ),
    "link": dict(metavar="URL", help="let the default rules link to URL/<alert name>"),
    "since": dict(
        type=date.fromisoformat,
        metavar="DAY",
        help="queue no message for a day before this one",
    ),
    "rows-per-message": dict(
        type=int,
        default=ROWS_PER_MESSAGE,
        metavar="N",
        help="dashboards quoted in a message",
    ),
    "schema": dict(
        metavar="DDL",
        help='store typed records with these fields, such as "id BIGINT, name STRING"',
    ),
    "notify-always": dict(
        action="store_true",
        help="notify on every triggered day, whatever the rules say",
    ),
    "folder": dict(
        metavar="PATH",
        help="read this file or folder instead of the input record_files",
    ),
    "checkpoint": dict(metavar="PATH", help="where the stream saves its progress"),
    "interval": dict(
        help='keep running and look for more this often, such as "10 minutes"'
    ),
    "files-per-batch": dict(
        type=int, metavar="N", help="take at most this many input files into a batch"
    ),
}

REPORTS: dict[str, Callable[[RunContext], DataFrame]] = {
    "workspace-tiers": lambda run: classify_workspaces(run.directory),
    "seed-totals": lambda run: dry_runs.seed_totals(
        run.inventory, run.directory, run.recorded, run.time
    ),
    "sync-totals": lambda run: dry_runs.sync_totals(
        run.inventory, run.audit, run.directory, run.time, run.floor
    ),
    "sync-effects": lambda run: dry_runs.sync_effects(
        run.inventory, run.audit, run.directory, run.time, run.floor
    ),
    "silenced-alerts": lambda run: find_suppressed_alerts(run.inventory, run.rules),
    "check-history": lambda run: check_history(run.inventory),
    "audit-log-faults": lambda run: quality.audit_log_faults(run.audit, run.directory),
    "listing-faults": lambda run: quality.listing_faults(run.recorded),
    "throttling": lambda run: quality.throttling(run.recorded),
    "inventory-violations": lambda run: quality.inventory_violations(run.inventory),
    "impossible-changes": lambda run: quality.impossible_changes(
        run.inputs["inventory_earlier"], run.inventory
    ),
    "listing-differences": lambda run: reconcile.listing_differences(
        run.inventory, run.directory, run.recorded
    ),
    "lost-events": lambda run: reconcile.lost_events(
        run.inventory, run.audit, run.floor
    ),
    "lookback-recovery": lambda run: reconcile.lookback_recovery(
        run.inventory, run.audit, run.floor
    ),
    "missed-syncs": lambda run: reconcile.missed_syncs(
        run.inventory, run.audit, run.day, run.floor
    ),
    "missing-dashboards": lambda run: reconcile.missing_dashboards(
        run.inventory, run.audit, run.floor
    ),
    "outdated-statuses": lambda run: reconcile.outdated_statuses(
        run.inventory, run.audit, run.floor
    ),
    "creator-conflicts": lambda run: reconcile.creator_conflicts(
        run.inventory, run.audit
    ),
    "tier-rule-conflicts": lambda run: reconcile.tier_rule_conflicts(
        run.inventory, run.directory
    ),
    "workspace-coverage": lambda run: reconcile.workspace_coverage(
        run.inventory, run.audit, run.directory
    ),
    "unalerted-dashboards": lambda run: reconcile.unalerted_dashboards(
        run.inventory, run.rules
    ),
    "inventory-rollup": lambda run: inventory.inventory_rollup(run.inventory),
    "folder-rollup": lambda run: inventory.folder_rollup(run.inventory),
    "top-creators": lambda run: inventory.top_creators(run.inventory),
    "detection-delay": lambda run: inventory.detection_delay(run.inventory),
    "decommission-worklist": lambda run: inventory.decommission_worklist(
        run.inventory, run.audit, run.time
    ),
    "stale-dashboards": lambda run: inventory.stale_dashboards(
        run.inventory, run.audit, run.day
    ),
    "orphaned-dashboards": lambda run: inventory.orphaned_dashboards(
        run.inventory, run.audit, run.time
    ),
    "active-by-day": lambda run: activity.active_by_day(run.inventory, run.audit),
    "creation-bursts": lambda run: activity.creation_bursts(run.audit),
    "cross-workspace-dashboards": lambda run: activity.cross_workspace_dashboards(
        run.audit, run.directory
    ),
    "distinct-editors": lambda run: estimates.distinct_editors(
        run.audit, run.directory
    ),
    "delivery-lag": lambda run: estimates.delivery_lag(run.audit),
    "heavy-hitters": lambda run: estimates.heavy_hitters(run.audit),
    "suggested-tiers": lambda run: workspace_tier.predict_tiers(
        run.audit, run.directory
    ),
    "early-trash": lambda run: early_trash.score_early_trash(
        run.audit, run.directory, run.day - timedelta(weeks=4)
    ),
    "forecast": lambda run: forecast.forecast_creates(
        run.audit, run.directory, run.day
    ),
}

CommandResult = Version | list[Version] | list[str] | StreamingQuery | str | None


def _cmd_create(run: RunContext) -> CommandResult:
    """Create the inventory table if it does not exist."""
    settings = {
        name: getattr(run.args, name)
        for name in ("start_from", "buckets", "change_feed", "catalog_name")
    }
    return create_inventory(run.spark, run.args.table, **settings).latest()


def _cmd_seed(run: RunContext) -> CommandResult:
    """Upsert dashboard listings from all running workspaces or from a single host."""
    table = run.new_or_existing_table
    if host := run.args.host:
        return seed.seed_workspace(
            table, run.directory, run.responses(host), run.time, host
        )
    return seed.seed_inventory(table, run.directory, run.responses(), run.time)


def _cmd_install(run: RunContext) -> CommandResult:
    """Create and seed the inventory, then merge the audit history."""
    table = run.new_or_existing_table
    return workflows.install(
        table, run.audit, run.directory, run.responses(), run.time, run.time, run.floor
    )


def _cmd_sync(run: RunContext) -> CommandResult:
    """Merge the audit events after the table's cursor."""
    return sync.sync_inventory(
        run.table, run.audit, run.directory, run.time, run.floor, run.args.lookback
    )


def _cmd_resync(run: RunContext) -> CommandResult:
    """Merge the audit events after a given cursor."""
    return sync.resync_inventory(
        run.table, run.audit, run.directory, run.time, run.args.cursor
    )


def _cmd_catch_up(run: RunContext) -> CommandResult:
    """Backfill the daily syncs for a date range, resuming after an interruption."""
    return sync.catch_up(run.table, run.audit, run.directory, *run.args.days, run.floor)


def _cmd_daily(run: RunContext) -> CommandResult:
    """Sync, then check for new dashboards. With --out, then queue the alerts too."""
    result = workflows.sync_and_check(
        run.table, run.audit, run.directory, run.time, run.floor, run.args.lookback
    )
    if run.args.out:
        _cmd_alerts(run)
    return result.summary


def _cmd_check(run: RunContext) -> CommandResult:
    """Count each tier's new dashboards on the run's date."""
    return alerts.check_new_dashboards(run.inventory, run.day).summary


def _cmd_alert_lists(run: RunContext) -> CommandResult:
    """Write each alert's full dashboard list for the run date."""
    return alerts.write_alert_rows(run.args.out, run.inventory, run.rules, run.day)


def _cmd_alerts(run: RunContext) -> CommandResult:
    """Evaluate the alerts up to the run date and queue the messages that are due."""
    rules_df = notify_always(run.rules) if run.args.notify_always else run.rules
    return alerts.queue_alerts(
        run.args.out,
        run.inventory,
        rules_df,
        run.day,
        run.args.since,
        run.args.rows_per_message,
    )


def _cmd_import(run: RunContext) -> CommandResult:
    """Upsert records from JSON and CSV files."""
    return records.import_records(run.table, run.files)


def _cmd_load(run: RunContext) -> CommandResult:
    """Load records with arbitrary fields from JSON and CSV files into a table."""
    return records.load_generic_records(run.args.out, run.files, run.args.schema)


def _cmd_land(run: RunContext) -> CommandResult:
    """Write the tracked audit events, partitioned by day."""
    return landing.land_events(run.args.out, run.audit, run.args.days)


def _cmd_refresh(run: RunContext) -> CommandResult:
    """Update stored workspace names, tiers and flags from the workspace directory."""
    return upkeep.refresh_workspaces(run.table, run.directory)


def _cmd_compare(run: RunContext) -> CommandResult:
    """Write the changes since the inventory_earlier snapshot."""
    return upkeep.write_changes(
        run.args.out, run.inputs["inventory_earlier"], run.inventory
    )


def _cmd_history(run: RunContext) -> CommandResult:
    """Write each dashboard's active and trashed intervals."""
    return upkeep.write_status_history(run.args.out, run.audit)


def _cmd_follow(run: RunContext) -> CommandResult:
    """Update the full history of each inventory row from the change feed."""
    return upkeep.update_row_history(run.args.out, run.table)


def _versions(run: RunContext) -> CommandResult:
    """Print the report of every completed run on the inventory."""
    return run.table.versions()


def _cmd_obsolete(run: RunContext) -> CommandResult:
    """Print the inventory folders that can be deleted."""
    return run.table.obsolete_folders()


def _cmd_stream_sync(run: RunContext) -> CommandResult:
    """Stream the audit log into the inventory."""
    return start_sync_stream(
        run.stream(),
        run.directory,
        run.table,
        run.progress,
        run.args.run_time,
        run.floor,
    )


def _cmd_stream_alerts(run: RunContext) -> CommandResult:
    """Raise alerts as create events arrive for unknown dashboards."""
    sources = run.stream(), lambda: run.directory, run.inventory, run.rules
    return start_alert_stream(*sources, run.args.out, run.progress, run.floor)


def _cmd_stream_landing(run: RunContext) -> CommandResult:
    """Deduplicate tracked events and append them with their tier."""
    return start_landing_stream(run.stream(), run.directory, run.args.out, run.progress)


def _cmd_stream_activity(run: RunContext) -> CommandResult:
    """Maintain daily change counts per tier."""
    return start_tier_activity_stream(
        run.stream(), run.directory, run.args.out, run.progress
    )


def _cmd_stream_short_lives(run: RunContext) -> CommandResult:
    """Detect dashboards that are trashed within a day of their creation."""
    return start_short_lived_dashboard_stream(run.stream(), run.args.out, run.progress)


def _cmd_stream_listings(run: RunContext) -> CommandResult:
    """Maintain each dashboard's latest state as listing pages arrive."""
    return start_listing_stream(
        run.stream("listing_responses"), run.args.out, run.progress
    )


def _cmd_report(run: RunContext) -> CommandResult:
    """Write a report as Parquet to a new folder, or show its first rows."""
    report_df = REPORTS[run.args.name](run)
    return (
        report_df.write.parquet(run.args.out)
        if run.args.out
        else report_df.show(truncate=False)
    )


_ALERT_OPTIONS = "subscriber link since rows-per-message notify-always"

# Command name -> (handler, required options, optional options).
COMMANDS = {
    "create": (_cmd_create, "table", "start-from buckets change-feed catalog-name"),
    "seed": (_cmd_seed, "table", "host client tasks"),
    "install": (_cmd_install, "table", "client tasks floor"),
    "sync": (_cmd_sync, "table", "floor lookback"),
    "resync": (_cmd_resync, "table cursor", ""),
    "catch-up": (_cmd_catch_up, "table days", "floor"),
    "daily": (_cmd_daily, "table", f"floor lookback out {_ALERT_OPTIONS}"),
    "check": (_cmd_check, "", "table"),
    "alert-lists": (_cmd_alert_lists, "out", "table subscriber"),
    "alerts": (_cmd_alerts, "out", f"table {_ALERT_OPTIONS}"),
    "import": (_cmd_import, "table", "folder"),
    "load": (_cmd_load, "out", "folder schema"),
    "land": (_cmd_land, "out", "days"),
    "refresh": (_cmd_refresh, "table", ""),
    "compare": (_cmd_compare, "out", "table"),
    "history": (_cmd_history, "out", ""),
    "follow": (_cmd_follow, "table out", ""),
    "versions": (_versions, "table", ""),
    "obsolete": (_cmd_obsolete, "table", ""),
    "stream-sync": (
        _cmd_stream_sync,
        "table checkpoint",
        "floor interval files-per-batch",
    ),
    "stream-alerts": (
        _cmd_stream_alerts,
        "out checkpoint",
        "table subscriber floor interval files-per-batch",
    ),
    "stream-landing": (
        _cmd_stream_landing,
        "out checkpoint",
        "interval files-per-batch",
    ),
    "stream-activity": (
        _cmd_stream_activity,
        "out checkpoint",
        "interval files-per-batch",
    ),
    "stream-short-lives": (
        _cmd_stream_short_lives,
        "out checkpoint",
        "interval files-per-batch",
    ),
    "stream-listings": (
        _cmd_stream_listings,
        "out checkpoint",
        "interval files-per-batch",
    ),
    "report": (_cmd_report, "", "table out subscriber floor"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="dashledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in f"{required} {optional} data input run-time".split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **OPTIONS[option]
            )
    subparsers.choices["report"].add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _handle_result(args.action(RunContext(spark or build_session(), args)))
    except (
        seed.ListingFailedError,
        ConcurrentRunError,
        AnalysisException,
        FileNotFoundError,
        ValueError,
    ) as exc:
        log.error("%s failed: %s", args.command, exc)
        return 1
    return 0


def _handle_result(result: CommandResult) -> None:
    match result:
        case Version():
            print(
                json.dumps(
                    {"version": result.number, "label": result.label, **result.report}
                )
            )
        case list():
            for entry in result:
                _handle_result(entry)
        case StreamingQuery():
            result.awaitTermination()
        case str():
            print(result)
