"""DuckDB reference SQL for the data quality and reconciliation queries."""

from dashledger.plans.seed_sql import LISTING_ITEMS
from dashledger.plans.shared_sql import (
    CHANGE_ROWS,
    DIRECTORY,
    HISTORY_START,
    LAST_STATUS,
    SEED_TIER,
    TRACKED_EVENTS,
    WORKSPACE_TIERS,
    cursor_sql,
    utc_date_sql,
)

_CURSOR = cursor_sql("inventory")
_INSERT_DATE = utc_date_sql("seed_timestamp")
_IS_STORED = "dashboard_id IN (SELECT dashboard_id FROM inventory)"

AUDIT_LOG_VALIDATION = f"""
SELECT event_date, action_name, count(DISTINCT event_id) AS event_count, count(*) - event_count AS repeated_rows,
       count(DISTINCT event_id) FILTER (dashboard_id IS NULL) AS no_dashboard_id,
       count(DISTINCT event_id) FILTER (user_email IS NULL) AS no_email,
       count(DISTINCT event_id) FILTER (workspace_id IS NULL) AS no_workspace_id,
       count(DISTINCT event_id) FILTER (workspace_id IS NOT NULL AND is_deprecated IS NULL) AS unknown_workspace,
       count(DISTINCT event_id) FILTER (delivered_at > event_time + INTERVAL 24 HOUR) AS delivered_late,
       count(DISTINCT event_id) FILTER (delivered_at < event_time) AS delivered_early
FROM ({CHANGE_ROWS}) LEFT JOIN ({WORKSPACE_TIERS}) USING (workspace_id) GROUP BY event_date, action_name"""

LISTING_VALIDATION = f"""
WITH items AS (
    SELECT host, i.*, count(DISTINCT host) OVER (PARTITION BY dashboard_id) AS hosts
    FROM ({LISTING_ITEMS}) i JOIN listing_responses USING (response_id))
SELECT host, count(*) AS item_count, count(*) - count(dashboard_id) AS no_id,
       count(DISTINCT dashboard_id) AS distinct_ids, count(dashboard_id) - distinct_ids AS repeated,
       count(DISTINCT dashboard_id) FILTER (hosts > 1) AS shared_ids,
       count(*) - count(creator_user_name) AS no_creator, count(*) - count(create_time) AS no_create_time,
       count(*) - count(lifecycle_status) AS no_status
FROM items GROUP BY host"""

LISTING_THROTTLE_REPORT = """
WITH tries AS (
    SELECT host, page_token, retry_after, row_number() OVER request AS attempt,
           bool_and(http_status IS NOT DISTINCT FROM 429) OVER request AND attempt <= 5 AS throttled
    FROM listing_responses WINDOW request AS (PARTITION BY host, page_token ORDER BY response_id)),
requests AS (
    SELECT host, count(*) FILTER (throttled) AS refusals,
           sum(coalesce(retry_after, 2 ** (attempt - 1))) FILTER (throttled) AS waited
    FROM tries GROUP BY host, page_token)
SELECT host, count(*) AS requests, count(*) FILTER (refusals > 0) AS throttled_requests,
       count(*) FILTER (refusals = 5) AS exhausted_requests, coalesce(sum(waited), 0)::BIGINT AS wait_seconds
FROM requests GROUP BY host"""

_VIOLATIONS = {
    "bad_status": "(lifecycle_status IN ('ACTIVE', 'TRASHED')) IS NOT TRUE",
    "bad_source": "(source IN ('API_SEED', 'AUDIT_LOG')) IS NOT TRUE",
    "bad_tier": "workspace_environment NOT IN ('Production', 'Test', 'SIT', 'Dev', 'Unclassified')",
    "sit_not_deprecated": "workspace_environment = 'SIT' AND is_deprecated IS NOT TRUE",
    "no_workspace": "workspace_id IS NULL OR workspace_environment IS NULL",
    "no_insert_time": "seed_timestamp IS NULL",
    "first_seen_mismatch": f"seed_timestamp IS NOT NULL AND first_seen_date IS DISTINCT FROM {_INSERT_DATE}",
    "updated_before_created": "update_time < create_time",
}

INVENTORY_VALIDATION = "\nUNION ALL ".join(
    f"SELECT dashboard_id, '{name}' AS violation FROM inventory WHERE {condition}"
    for name, condition in _VIOLATIONS.items()
)


def _violations_sql(violation: str, condition: str, *columns: str) -> str:
    return "\nUNION ALL ".join(f"""SELECT dashboard_id, '{column}', '{violation}'
        FROM (SELECT dashboard_id, o.{column} AS was, n.{column} AS became
              FROM inventory_earlier o JOIN inventory n USING (dashboard_id))
        WHERE {condition}""" for column in columns)


SNAPSHOT_INVARIANT_CHECK = f"""
SELECT dashboard_id, 'dashboard_id' AS column_name, 'vanished' AS violation
FROM inventory_earlier WHERE NOT {_IS_STORED}
UNION ALL {_violations_sql("insert_only_changed", "was IS DISTINCT FROM became",
                     "create_time", "first_seen_date", "source", "seed_timestamp")}
UNION ALL {_violations_sql("filled_value_changed", "was IS NOT NULL AND was IS DISTINCT FROM became",
                     "creator_user_name", "workspace_name", "workspace_id", "workspace_environment", "is_deprecated")}
UNION ALL {_violations_sql("moved_back", "was IS NOT NULL AND (became >= was) IS NOT TRUE", "update_time")}"""

EVENTS_LOST_TO_CURSOR = f"""
SELECT event_id, dashboard_id, action_name, event_time, delivered_at, min(seed_timestamp) AS passed_at,
       bool_or({_IS_STORED}) AS in_inventory
FROM ({TRACKED_EVENTS}) JOIN (SELECT DISTINCT seed_timestamp FROM inventory WHERE source = 'AUDIT_LOG')
  ON seed_timestamp >= event_time AND seed_timestamp < delivered_at
WHERE event_time > {HISTORY_START} GROUP BY ALL"""

LOOKBACK_RECOVERY = f"""
WITH lost AS (
    SELECT *, (SELECT max(seed_timestamp) FROM inventory WHERE source = 'AUDIT_LOG' AND seed_timestamp < delivered_at)
              AS cursor_time
    FROM ({EVENTS_LOST_TO_CURSOR})),
needs AS (
    SELECT action_name, ((epoch_us(cursor_time) - epoch_us(event_time)) // 86400000000 + 1)::INT AS lookback_days,
           cume_dist() OVER (PARTITION BY action_name ORDER BY lookback_days) AS recovered_share
    FROM lost)
SELECT action_name, lookback_days, count(*) AS events, recovered_share FROM needs GROUP BY ALL"""

MISSED_SYNCS = f"""
WITH synced AS (SELECT {_INSERT_DATE} AS run_date FROM inventory WHERE source = 'AUDIT_LOG'),
days AS (
    SELECT unnest(generate_series(min(run_date), DATE '2025-11-05', INTERVAL 1 DAY))::DATE AS run_date FROM synced),
creates AS (
    SELECT dashboard_id, (timezone('America/New_York', delivered_at) - INTERVAL '08:00:46.000001')::DATE + 1 AS due
    FROM ({TRACKED_EVENTS}) WHERE action_name = 'createDashboard' AND event_time > {HISTORY_START})
SELECT run_date, count(DISTINCT dashboard_id) AS waiting
FROM days ANTI JOIN synced USING (run_date) JOIN creates c ON due <= run_date
WHERE NOT EXISTS (FROM inventory i WHERE i.dashboard_id = c.dashboard_id AND ({_INSERT_DATE} > run_date) IS NOT TRUE)
GROUP BY run_date"""

DASHBOARDS_MISSING_FROM_INVENTORY = f"""
SELECT dashboard_id, count(*) AS event_count, min(event_time) AS first_event, max(event_time) AS last_event,
       CASE WHEN NOT bool_or(action_name = 'createDashboard') THEN 'no_create'
            WHEN bool_or(action_name = 'createDashboard' AND event_time > {_CURSOR}) THEN 'pending'
            WHEN bool_or(action_name = 'createDashboard' AND event_time > {HISTORY_START}) THEN 'missed'
            ELSE 'before_floor' END AS reason
FROM ({TRACKED_EVENTS}) WHERE NOT {_IS_STORED} GROUP BY dashboard_id"""

STATUS_MISMATCHES = f"""
SELECT dashboard_id, lifecycle_status AS stored_status, {LAST_STATUS} AS log_status,
       update_time AS stored_update_time, max(event_time) AS last_event
FROM inventory JOIN ({TRACKED_EVENTS}) USING (dashboard_id) WHERE event_time <= {_CURSOR}
GROUP BY dashboard_id, lifecycle_status, update_time HAVING stored_status IS DISTINCT FROM log_status"""

CREATOR_CONFLICTS = f"""
SELECT dashboard_id, creator_user_name AS stored_creator,
       first(user_email ORDER BY event_time, user_email) AS first_creator, min(event_time) AS first_created,
       count(DISTINCT lower(user_email)) AS creator_count
FROM inventory JOIN ({TRACKED_EVENTS}) USING (dashboard_id)
WHERE action_name = 'createDashboard' AND user_email IS NOT NULL
GROUP BY dashboard_id, creator_user_name HAVING lower(stored_creator) IS DISTINCT FROM lower(first_creator)"""

TIER_RULE_CONFLICTS = f"""
SELECT workspace_id, workspace_name, workspace_environment AS sync_environment, {SEED_TIER} AS seed_environment,
       is_deprecated AS sync_deprecated, seed_environment = 'SIT' AS seed_deprecated,
       (SELECT count(*) FROM inventory i WHERE i.workspace_id = w.workspace_id) AS dashboards
FROM ({WORKSPACE_TIERS}) w WHERE sync_environment <> seed_environment OR sync_deprecated <> seed_deprecated"""

WORKSPACE_COVERAGE = f"""
WITH known AS ({DIRECTORY}), pairs AS (SELECT DISTINCT workspace_id, dashboard_id FROM ({TRACKED_EVENTS})),
numbers AS (
    SELECT workspace_id AS number FROM known
    UNION SELECT workspace_id FROM inventory UNION SELECT workspace_id FROM pairs)
SELECT *, covered / nullif(logged, 0) AS coverage FROM (
    SELECT number AS workspace_id, EXISTS (FROM known k WHERE k.workspace_id = number) AS in_directory,
           EXISTS (FROM known k WHERE k.workspace_id = number AND status = 'RUNNING') AS is_running,
           (SELECT count(*) FROM inventory i WHERE i.workspace_id = number) AS stored,
           (SELECT count(*) FROM pairs p WHERE p.workspace_id = number) AS logged,
           (SELECT count(*) FROM pairs p WHERE p.workspace_id = number AND {_IS_STORED}) AS covered
    FROM numbers WHERE number IS NOT NULL)"""

UNALERTED_DASHBOARDS = f"""
SELECT * FROM (
    SELECT dashboard_id, workspace_id, workspace_environment, seed_timestamp,
           CASE WHEN workspace_environment IS NULL THEN 'no_tier'
                WHEN workspace_environment NOT IN (SELECT workspace_environment FROM alert_rules) THEN 'no_rule'
                WHEN create_time IS NULL THEN 'no_create_time'
                WHEN seed_timestamp IS NULL THEN 'no_insert_time'
                WHEN seed_timestamp > timezone('America/New_York', {utc_date_sql("seed_timestamp")} + TIME '08:30')
                    THEN 'after_alert' END AS reason
    FROM inventory WHERE lifecycle_status = 'ACTIVE')
WHERE reason IS NOT NULL"""
