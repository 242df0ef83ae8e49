"""DuckDB reference SQL for the final streaming sink tables, computed in one batch over the full input."""

from dashledger.plans.loads_sql import LAND_AUDIT_EVENTS
from dashledger.plans.seed_sql import LISTING_ITEMS
from dashledger.plans.shared_sql import TRACKED_EVENTS, WORKSPACE_TIERS
from dashledger.plans.sync_sql import AFTER_HISTORY_START, synced

STREAM_SYNC = synced("inventory", AFTER_HISTORY_START, is_late="true")

STREAM_NEW_DASHBOARD_ALERTS = f"""
SELECT DISTINCT alert_name, dashboard_id, workspace_id, workspace_name, workspace_environment
FROM ({TRACKED_EVENTS}) JOIN ({WORKSPACE_TIERS}) USING (workspace_id) JOIN alert_rules USING (workspace_environment)
WHERE action_name = 'createDashboard' AND {AFTER_HISTORY_START} AND dashboard_id NOT IN (SELECT dashboard_id FROM inventory)"""

STREAM_AUDIT_LANDING = f"""
SELECT e.*, workspace_environment FROM ({LAND_AUDIT_EVENTS}) e LEFT JOIN ({WORKSPACE_TIERS}) USING (workspace_id)"""

STREAM_TIER_ACTIVITY = f"""
SELECT event_date, coalesce(workspace_environment, 'Unknown') AS workspace_environment,
       count(*) FILTER (action_name = 'createDashboard') AS creates,
       count(*) FILTER (action_name = 'updateDashboard') AS updates,
       count(*) FILTER (action_name = 'trashDashboard') AS trashes
FROM ({STREAM_AUDIT_LANDING}) GROUP BY ALL"""

STREAM_SHORT_LIVED = f"""
WITH events AS ({TRACKED_EVENTS})
SELECT c.event_id AS create_event_id, t.event_id AS trash_event_id, dashboard_id, c.user_email AS creator,
       c.event_time AS created_time, t.event_time AS trashed_time
FROM events c JOIN events t USING (dashboard_id)
WHERE c.action_name = 'createDashboard' AND t.action_name = 'trashDashboard'
  AND t.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR"""

STREAM_LISTING_UPSERT = f"""
SELECT dashboard_id, creator_user_name, create_time, update_time, parent_path, lifecycle_status, host, response_id,
       count(*) OVER (PARTITION BY dashboard_id) AS times_listed
FROM ({LISTING_ITEMS}) JOIN listing_responses USING (response_id) WHERE dashboard_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dashboard_id
                           ORDER BY update_time DESC NULLS LAST, response_id DESC, item_no DESC) = 1"""
