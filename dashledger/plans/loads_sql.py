"""DuckDB reference SQL for the load queries. File-parsing queries are tested against Python instead."""

from dashledger.plans.shared_sql import (
    LAST_STATUS,
    TRACKED_EVENTS,
    WORKSPACE_TIERS,
    change_feed_sql,
)

LAND_AUDIT_EVENTS = f"SELECT * EXCLUDE (delivered_at) FROM ({TRACKED_EVENTS})"

REFRESH_WORKSPACE_COLUMNS = f"""
SELECT dashboard_id, workspace_id, i.workspace_name AS old_name, w.workspace_name AS new_name,
       i.workspace_environment AS old_environment, w.workspace_environment AS new_environment,
       i.is_deprecated AS old_deprecated, w.is_deprecated AS new_deprecated
FROM inventory i JOIN ({WORKSPACE_TIERS}) w USING (workspace_id)
WHERE old_name IS DISTINCT FROM new_name OR old_environment IS DISTINCT FROM new_environment
   OR old_deprecated IS DISTINCT FROM new_deprecated"""

SNAPSHOT_CHANGES = change_feed_sql("FROM inventory_earlier", "FROM inventory")

REPLICA_FROM_CHANGES = "SELECT * FROM inventory"

STATUS_INTERVALS = f"""
WITH instants AS (
    SELECT dashboard_id, event_time, {LAST_STATUS} AS lifecycle_status, count(*) AS events
    FROM ({TRACKED_EVENTS}) GROUP BY dashboard_id, event_time),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY dashboard_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY dashboard_id, lifecycle_status ORDER BY event_time) AS island
    FROM instants),
runs AS (
    SELECT dashboard_id, lifecycle_status, min(event_time) AS valid_from, sum(events)::BIGINT AS event_count
    FROM islands GROUP BY dashboard_id, lifecycle_status, island)
SELECT dashboard_id, (row_number() OVER timeline)::INT AS interval_no, lifecycle_status, valid_from,
       lead(valid_from) OVER timeline AS valid_to, event_count
FROM runs WINDOW timeline AS (PARTITION BY dashboard_id ORDER BY valid_from)"""

STATUS_AT_TIME = f"""
SELECT * FROM ({STATUS_INTERVALS}) WHERE valid_from <= TIMESTAMPTZ '2025-10-29 00:00:00+00'
QUALIFY interval_no = max(interval_no) OVER (PARTITION BY dashboard_id)"""
