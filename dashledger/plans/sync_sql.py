"""DuckDB reference SQL for the sync queries."""

from dashledger.plans import shared_sql
from dashledger.plans.seed_sql import INITIAL_SETUP
from dashledger.plans.shared_sql import (
    HISTORY_START,
    LAST_STATUS,
    SYNC_TIME,
    TRACKED_ROWS,
    change_feed_sql,
    cursor_sql,
    utc_date_sql,
)

WORKSPACE_TIERS = shared_sql.WORKSPACE_TIERS


def _audit_inventory_rows_sql(event_filter: str, run_time: str) -> str:
    return f"""
    SELECT dashboard_id, creator_user_name, create_time, update_time, NULL::VARCHAR AS parent_path,
           lifecycle_status, workspace_name, workspace_id, workspace_environment, is_deprecated,
           {utc_date_sql("stamp")} AS first_seen_date, 'AUDIT_LOG' AS source, stamp AS seed_timestamp
    FROM (
        SELECT dashboard_id, min(user_email) FILTER (action_name = 'createDashboard') AS creator_user_name,
               min(event_time) FILTER (action_name = 'createDashboard') AS create_time,
               min({run_time}) FILTER (action_name = 'createDashboard') AS stamp,
               max(event_time) AS update_time, {LAST_STATUS} AS lifecycle_status,
               first(workspace_id ORDER BY event_time, workspace_id NULLS LAST) AS workspace_id
        {TRACKED_ROWS} AND {event_filter} GROUP BY dashboard_id)
    LEFT JOIN ({WORKSPACE_TIERS}) USING (workspace_id)"""


def synced(
    table: str, event_filter: str, run_time: str = SYNC_TIME, is_late: str = "false"
) -> str:
    """Build SQL for the contents of ``table`` after upserting the tracked events that match ``event_filter``."""
    write_once_columns = (
        "creator_user_name",
        "workspace_name",
        "workspace_id",
        "workspace_environment",
        "is_deprecated",
    )
    return f"""
    WITH logged AS ({_audit_inventory_rows_sql(event_filter, run_time)})
    FROM {table} ANTI JOIN logged USING (dashboard_id)
    UNION ALL
    SELECT i.* REPLACE (
        list_max([i.update_time, l.update_time]) AS update_time,
        if({is_late} AND i.update_time > l.update_time, i.lifecycle_status, l.lifecycle_status)
            AS lifecycle_status,
        {", ".join(f"ifnull(i.{name}, l.{name}) AS {name}" for name in write_once_columns)})
    FROM {table} i JOIN logged l USING (dashboard_id)
    UNION ALL
    FROM logged ANTI JOIN {table} USING (dashboard_id) WHERE create_time IS NOT NULL"""


def _sequential_syncs_cte(run_days: list[str]) -> str:
    """Build a WITH clause where ``step_0`` is the initial table and ``step_n`` is the table after the nth sync."""
    ctes = ["step_0 AS (FROM inventory)"]
    for step, day in enumerate(run_days):
        table = f"step_{step}"
        run_time = f"timezone('America/New_York', TIMESTAMP '{day} 08:00:46')"
        event_filter = (
            f"event_time > {cursor_sql(table)} AND delivered_at <= {run_time}"
        )
        ctes.append(
            f"step_{step + 1} AS MATERIALIZED ({synced(table, event_filter, run_time)})"
        )
    return f"WITH {', '.join(ctes)}"


_AFTER_CURSOR = f"event_time > {cursor_sql('inventory')}"
AFTER_HISTORY_START = f"event_time > {HISTORY_START}"

DAILY_SYNC = synced("inventory", _AFTER_CURSOR)

SYNC_WITH_LOOKBACK = synced(
    "inventory",
    f"({_AFTER_CURSOR} OR {AFTER_HISTORY_START} AND {_AFTER_CURSOR} - INTERVAL 168 HOUR)",
    is_late=f"l.update_time <= {cursor_sql('inventory')}",
)

FIRST_SYNC_BACKFILL = f"{_audit_inventory_rows_sql(AFTER_HISTORY_START, SYNC_TIME)} WHERE create_time IS NOT NULL"

FULL_RESYNC = synced("inventory", AFTER_HISTORY_START)

_WEEK_OF_SYNCS = _sequential_syncs_cte(
    ["2025-10-30", "2025-10-31", *(f"2025-11-0{day}" for day in range(1, 6))]
)

SYNC_CATCH_UP = f"{_WEEK_OF_SYNCS} SELECT * FROM step_7"

INVENTORY_HISTORY = f"""
{_WEEK_OF_SYNCS},
states AS ({" UNION ALL ".join(f"SELECT s AS state, {n} AS version FROM step_{n} s" for n in range(8))}),
periods AS (
    SELECT state, min(version) AS from_version, nullif(max(version) + 1, 8) AS to_version
    FROM (SELECT *, version - row_number() OVER (PARTITION BY state ORDER BY version) AS streak FROM states)
    GROUP BY state, streak)
SELECT state.*, from_version, to_version FROM periods"""

SETUP_THEN_SYNC = f"WITH seeded AS MATERIALIZED ({INITIAL_SETUP}) SELECT * FROM ({synced('seeded', AFTER_HISTORY_START)})"

SYNC_CHANGE_FEED = change_feed_sql("FROM inventory", DAILY_SYNC)

SYNC_MERGE_METRICS = f"""
WITH merged AS ({DAILY_SYNC}),
taken AS (SELECT dashboard_id {TRACKED_ROWS} AND {_AFTER_CURSOR}),
ids AS (SELECT DISTINCT dashboard_id FROM taken)
SELECT {cursor_sql("inventory")} AS cursor_time,
       (SELECT count(*) FROM taken) AS event_rows,
       (SELECT count(*) FROM ids) AS dashboards,
       (SELECT count(*) FROM ids SEMI JOIN inventory USING (dashboard_id)) AS matched,
       (SELECT count(*) FROM merged ANTI JOIN inventory USING (dashboard_id)) AS inserted,
       (SELECT count(*) FROM ids ANTI JOIN merged USING (dashboard_id)) AS dropped,
       (SELECT count(*) FROM (FROM inventory EXCEPT FROM merged)) AS changed,
       (SELECT count(*) FROM merged) AS total_rows,
       {cursor_sql("merged")} AS next_cursor"""

SYNC_PREVIEW = f"""
WITH merged AS ({DAILY_SYNC}),
same AS (FROM inventory INTERSECT FROM merged),
touched AS (SELECT dashboard_id, count(*) AS event_rows {TRACKED_ROWS} AND {_AFTER_CURSOR} GROUP BY ALL)
SELECT CASE WHEN dashboard_id IN (SELECT dashboard_id FROM same) THEN 'unchanged'
            WHEN dashboard_id IN (SELECT dashboard_id FROM inventory) THEN 'changed'
            ELSE 'inserted' END AS effect, event_rows, merged.*
FROM merged JOIN touched USING (dashboard_id)
UNION ALL
SELECT 'dropped', event_rows, l.*
FROM ({_audit_inventory_rows_sql(_AFTER_CURSOR, SYNC_TIME)}) l JOIN touched USING (dashboard_id)
ANTI JOIN merged USING (dashboard_id)"""
