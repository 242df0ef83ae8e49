"""DuckDB reference SQL for the summary queries, plus exact baselines for the approximate ones."""

from dashledger.plans.shared_sql import (
    AUDIT_ROWS,
    LAST_STATUS,
    SYNC_TIME,
    TRACKED_EVENTS,
    WORKSPACE_TIERS,
    date_spine_sql,
    utc_date_sql,
    seconds_between_sql,
)

INVENTORY_ROLLUP = """
SELECT CASE grouping(workspace_environment, workspace_id) WHEN 0 THEN 'workspace' WHEN 1 THEN 'tier'
            ELSE 'total' END AS level_name,
       workspace_environment, workspace_id, count(*) AS dashboards,
       count(*) FILTER (lifecycle_status = 'ACTIVE') AS active,
       count(*) FILTER (lifecycle_status = 'TRASHED') AS trashed,
       count(*) FILTER (is_deprecated) AS deprecated, count(DISTINCT lower(creator_user_name)) AS creators
FROM inventory GROUP BY ROLLUP (workspace_environment, workspace_id)"""

FOLDER_ROLLUP = """
WITH paths AS (
    SELECT workspace_environment, regexp_extract_all(parent_path, '[^/]+') AS segments
    FROM inventory WHERE lifecycle_status = 'ACTIVE' AND parent_path IS NOT NULL)
SELECT workspace_environment, concat('/', array_to_string(segments[:depth], '/')) AS folder, depth,
       count(*) AS dashboards, count(*) FILTER (depth = len(segments)) AS direct
FROM (SELECT *, unnest(generate_series(0, len(segments)))::INT AS depth FROM paths) GROUP BY ALL"""

TOP_CREATORS = """
SELECT workspace_environment,
       (row_number() OVER (PARTITION BY workspace_environment ORDER BY dashboards DESC, creator))::INT AS rank_no,
       creator, dashboards, workspace_count,
       dashboards / sum(dashboards) OVER (PARTITION BY workspace_environment) AS tier_share
FROM (
    SELECT workspace_environment, lower(creator_user_name) AS creator, count(*) AS dashboards,
           count(DISTINCT workspace_id) AS workspace_count
    FROM inventory WHERE lifecycle_status = 'ACTIVE' AND creator_user_name IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 10"""

DETECTION_DELAY = f"""
SELECT workspace_environment, source, count(*) AS dashboards,
       list_sort(list(delay))[(dashboards + 1) // 2] AS median_seconds,
       list_sort(list(delay))[(19 * dashboards + 19) // 20] AS p95_seconds,
       max(delay) AS max_seconds, count(*) FILTER (delay > 86400) AS over_one_day
FROM (SELECT *, {seconds_between_sql("create_time", "seed_timestamp")} AS delay FROM inventory)
WHERE delay IS NOT NULL GROUP BY workspace_environment, source"""

_RECENT_EVENTS = f"""
SELECT DISTINCT event_id, dashboard_id, action_name, user_email FROM ({AUDIT_ROWS})
WHERE event_time >= {SYNC_TIME} - INTERVAL 720 HOUR AND event_time < {SYNC_TIME}"""

_RECENT_USES = (
    f"{_RECENT_EVENTS} AND action_name IN ('getDashboard', 'updateDashboard')"
)

ORPHANED_DASHBOARDS = f"""
SELECT dashboard_id, workspace_environment, creator_user_name, lower(user_email) AS contact,
       count(*) FILTER (action_name = 'updateDashboard') AS update_count,
       count(*) FILTER (action_name = 'getDashboard') AS view_count
FROM inventory JOIN ({_RECENT_USES}) USING (dashboard_id)
WHERE lifecycle_status = 'ACTIVE' AND user_email IS NOT NULL
  AND NOT EXISTS (FROM ({_RECENT_EVENTS}) e WHERE lower(e.user_email) = lower(creator_user_name))
GROUP BY dashboard_id, workspace_environment, creator_user_name, contact
QUALIFY row_number() OVER (PARTITION BY dashboard_id ORDER BY update_count DESC, view_count DESC, contact) = 1"""

DECOMMISSION_WORKLIST = f"""
WITH recent AS ({_RECENT_USES})
SELECT dashboard_id, workspace_id, creator_user_name,
       count(*) FILTER (action_name = 'getDashboard') AS view_count,
       count(*) FILTER (action_name = 'updateDashboard') AS update_count,
       count(DISTINCT lower(user_email)) AS user_count,
       row_number() OVER (PARTITION BY workspace_id ORDER BY count(event_id) DESC, dashboard_id) AS priority
FROM inventory LEFT JOIN recent USING (dashboard_id) WHERE is_deprecated AND lifecycle_status = 'ACTIVE'
GROUP BY dashboard_id, workspace_id, creator_user_name"""

STALE_DASHBOARDS = f"""
SELECT *, (DATE '2025-11-05' - {utc_date_sql("last_activity")})::INT AS idle_days
FROM (
    SELECT dashboard_id, workspace_environment, creator_user_name,
           max(list_max([create_time, update_time, event_time])) AS last_activity
    FROM inventory LEFT JOIN ({AUDIT_ROWS}) USING (dashboard_id) WHERE lifecycle_status = 'ACTIVE' GROUP BY ALL)
WHERE (idle_days < 60) IS NOT TRUE"""

ACTIVE_DASHBOARDS_BY_DAY = f"""
WITH events AS ({TRACKED_EVENTS}), days AS ({date_spine_sql("event_time", "events", "day")}),
tiers AS (
    SELECT DISTINCT dashboard_id, coalesce(workspace_environment, 'Unknown') AS workspace_environment
    FROM events LEFT JOIN inventory USING (dashboard_id)),
active_days AS (
    SELECT dashboard_id, day FROM events JOIN days ON event_date <= day
    GROUP BY ALL HAVING {LAST_STATUS} = 'ACTIVE'),
grid AS (SELECT *, unnest((SELECT list(day) FROM days)) AS event_date FROM tiers)
SELECT workspace_environment, event_date, count(t.day) AS active,
       count(t.day) FILTER (y.day IS NULL) AS gained, count(y.day) FILTER (t.day IS NULL) AS lost
FROM grid g
LEFT JOIN active_days t ON t.dashboard_id = g.dashboard_id AND t.day = event_date
LEFT JOIN active_days y ON y.dashboard_id = g.dashboard_id AND y.day = event_date - 1
GROUP BY ALL"""

CREATION_BURSTS = f"""
WITH daily AS (
    SELECT workspace_id, event_date, count(DISTINCT dashboard_id) AS created
    FROM ({TRACKED_EVENTS}) WHERE action_name = 'createDashboard' AND workspace_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT *, (SELECT coalesce(sum(created), 0)::BIGINT FROM daily p WHERE p.workspace_id = d.workspace_id
                 AND p.event_date BETWEEN d.event_date - 14 AND d.event_date - 1) AS previous_created
    FROM daily d)
WHERE created >= 10 AND 14 * created >= 5 * previous_created"""

CROSS_WORKSPACE_DASHBOARDS = f"""
SELECT dashboard_id, count(DISTINCT workspace_id) AS workspace_count,
       first(workspace_id ORDER BY event_time, workspace_id) AS first_workspace_id,
       first(workspace_id ORDER BY event_time DESC, workspace_id) AS last_workspace_id,
       first(workspace_environment ORDER BY event_time, workspace_id) AS first_environment,
       first(workspace_environment ORDER BY event_time DESC, workspace_id) AS last_environment,
       count(*) FILTER (workspace_environment = 'Production') > 0
           AND first_environment IS DISTINCT FROM 'Production' AS reached_production
FROM ({TRACKED_EVENTS}) LEFT JOIN ({WORKSPACE_TIERS}) USING (workspace_id)
WHERE workspace_id IS NOT NULL GROUP BY dashboard_id HAVING workspace_count > 1"""

EXACT_DISTINCT_EDITORS = f"""
SELECT coalesce(workspace_environment, 'Unknown') AS tier, date_trunc('week', event_date)::DATE AS week_start,
       count(DISTINCT lower(user_email)) AS editors, count(DISTINCT dashboard_id) AS dashboards
FROM ({TRACKED_EVENTS}) LEFT JOIN ({WORKSPACE_TIERS}) USING (workspace_id) GROUP BY tier, ROLLUP (week_start)"""

EXACT_DELIVERY_LAGS = f"""
SELECT action_name, list_sort(list({seconds_between_sql("event_time", "delivered_at")})) AS lags
FROM ({TRACKED_EVENTS}) GROUP BY action_name"""

EXACT_ROWS_PER_VALUE = f"""
SELECT kind, key_value, count(*) AS row_count
FROM (
    SELECT unnest(['dashboard', 'workspace', 'user']) AS kind,
           unnest([request_params['dashboard_id'], workspace_id, user_identity.email]) AS key_value
    FROM audit_log SEMI JOIN ({TRACKED_EVENTS}) USING (event_id))
GROUP BY ALL"""
