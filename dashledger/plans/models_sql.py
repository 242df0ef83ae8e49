"""DuckDB reference SQL for the non-prediction columns of the model queries."""

from dashledger.plans.shared_sql import (
    AUDIT_ROWS,
    TRACKED_EVENTS,
    WORKSPACE_TIERS,
    utc_date_sql,
)

WORKSPACE_SPLITS = f"""
SELECT workspace_id, workspace_environment AS named_environment,
       CASE WHEN workspace_environment = 'Unclassified' THEN 'unlabelled'
            WHEN workspace_id % 5 = 0 THEN 'test' ELSE 'train' END AS split_name
FROM ({WORKSPACE_TIERS}) SEMI JOIN ({AUDIT_ROWS}) USING (workspace_id)"""

EARLY_TRASH_LABELS = f"""
WITH events AS ({TRACKED_EVENTS})
SELECT dashboard_id, create_time,
       EXISTS (FROM events t WHERE t.dashboard_id = c.dashboard_id AND action_name = 'trashDashboard'
                 AND event_time BETWEEN create_time AND create_time + INTERVAL 168 HOUR) AS trashed_early,
       CASE WHEN {utc_date_sql("create_time")} < DATE '2025-10-08' THEN 'train'
            WHEN {utc_date_sql("create_time")} BETWEEN DATE '2025-10-15' AND DATE '2025-10-28' THEN 'test'
            ELSE 'other' END AS split_name
FROM (SELECT dashboard_id, min(event_time) AS create_time FROM events
      WHERE action_name = 'createDashboard' GROUP BY dashboard_id) c"""

ACTUAL_DAILY_CREATES = f"""
WITH creates AS (
    SELECT coalesce(workspace_environment, 'Unknown') AS workspace_environment, event_date, dashboard_id
    FROM ({TRACKED_EVENTS}) LEFT JOIN ({WORKSPACE_TIERS}) USING (workspace_id) WHERE action_name = 'createDashboard'),
week AS (
    SELECT workspace_environment, DATE '2025-10-29' + unnest(range(7))::INT AS event_date
    FROM (SELECT DISTINCT workspace_environment FROM creates WHERE event_date < DATE '2025-10-29'))
SELECT workspace_environment, event_date, count(DISTINCT dashboard_id) AS actual
FROM week LEFT JOIN creates USING (workspace_environment, event_date) GROUP BY ALL"""
