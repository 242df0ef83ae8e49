"""DuckDB reference SQL for the check and alert queries."""

from dashledger.operators.check import TIER_CHECKS
from dashledger.plans.seed_sql import INITIAL_SETUP
from dashledger.plans.shared_sql import date_spine_sql, utc_date_sql
from dashledger.plans.sync_sql import DAILY_SYNC

_INSERT_DATE = utc_date_sql("seed_timestamp")
_RUN_DATES = date_spine_sql("seed_timestamp", "inventory", "run_date")


def _tier_check_sql(inventory_sql: str, run_dates_sql: str) -> str:
    return f"""
    WITH counts AS (
        SELECT run_date, check_order, tier AS workspace_environment,
               (SELECT count(*) FROM ({inventory_sql}) r WHERE r.workspace_environment = tier
                  AND lifecycle_status = 'ACTIVE' AND {_INSERT_DATE} = run_date) AS new_count
        FROM (SELECT run_date, unnest([1, 2, 3, 4]) AS check_order,
                     unnest(['SIT', 'Test', 'Dev', 'Production']) AS tier FROM ({run_dates_sql}))),
    summaries AS (
        SELECT run_date, string_agg(workspace_environment || '=' || new_count, ', ' ORDER BY check_order) AS tiers
        FROM counts WHERE new_count > 0 GROUP BY run_date)
    SELECT counts.*, coalesce('TRIGGERED: ' || tiers, 'OK') AS summary
    FROM counts LEFT JOIN summaries USING (run_date)"""


def _alert_rows_sql(
    inventory_sql: str, run_date: str, rules_table: str = "alert_rules"
) -> str:
    return f"""
    SELECT alert_name, row_number() OVER (PARTITION BY alert_name ORDER BY create_time DESC, dashboard_id) AS row_no,
           dashboard_id, creator_user_name AS creator, workspace_name,
           strftime(timezone('UTC', create_time), '%Y-%m-%d %H:%M') AS created_at
    FROM ({inventory_sql}) JOIN {rules_table} USING (workspace_environment)
    WHERE lifecycle_status = 'ACTIVE' AND create_time IS NOT NULL AND {_INSERT_DATE} = DATE '{run_date}'"""


def _alert_status_sql(table: str) -> str:
    run_dates_sql = date_spine_sql("seed_timestamp", table, "run_date")
    return f"""
    SELECT *, if(row_count > 0, 'TRIGGERED', 'OK') AS status
    FROM (
        SELECT alert_name, run_date,
               (SELECT count(create_time) FROM {table} i WHERE i.workspace_environment = r.workspace_environment
                  AND lifecycle_status = 'ACTIVE' AND {_INSERT_DATE} = run_date) AS row_count
        FROM (SELECT *, unnest((SELECT list(run_date) FROM ({run_dates_sql}))) AS run_date FROM alert_rules) r)"""


def _notifications_sql(evaluations_sql: str) -> str:
    return f"""
    WITH days AS ({evaluations_sql})
    SELECT t.alert_name, t.run_date, t.status, coalesce(y.status, 'OK') AS previous_status,
           CASE previous_status || '>' || t.status
               WHEN 'OK>TRIGGERED' THEN true
               WHEN 'TRIGGERED>TRIGGERED' THEN notify_mode = 'always'
               WHEN 'TRIGGERED>OK' THEN notify_on_ok END IS TRUE AS notify
    FROM days t JOIN alert_rules r USING (alert_name)
    LEFT JOIN days y ON y.alert_name = t.alert_name AND y.run_date = t.run_date - 1"""


def _recipients_sql(evaluations_sql: str) -> str:
    return f"""
    SELECT alert_name, run_date, unnest(list_distinct(subscribers)) AS subscriber, status, row_count
    FROM ({_notifications_sql(evaluations_sql)}) JOIN ({evaluations_sql}) USING (alert_name, run_date, status)
    JOIN alert_rules USING (alert_name) WHERE notify"""


NEW_DASHBOARD_CHECK = f"""
SELECT check_order, workspace_environment, new_count,
       if(new_count = 0, 'No new dashboards',
          ['[SIT-DEPRECATED]', '[TEST]', '[DEV]', '[PROD]'][check_order] || ' ' || new_count || ' new dashboard(s)')
           || ' in ' || workspace_environment AS message,
       if(new_count = 0, NULL, {[check.advice for check in TIER_CHECKS]}[check_order]) AS advice, summary
FROM ({_tier_check_sql("FROM inventory", "SELECT DATE '2025-10-29' AS run_date")})"""

DAILY_SYNC_AND_CHECK = f"""
SELECT * EXCLUDE (run_date) FROM ({_tier_check_sql(DAILY_SYNC, "SELECT DATE '2025-11-05' AS run_date")})"""

CHECK_SUMMARY_HISTORY = f"""
SELECT run_date, max(new_count) FILTER (check_order = 1) AS sit_count,
       max(new_count) FILTER (check_order = 2) AS test_count, max(new_count) FILTER (check_order = 3) AS dev_count,
       max(new_count) FILTER (check_order = 4) AS production_count, summary
FROM ({_tier_check_sql("FROM inventory", _RUN_DATES)}) GROUP BY run_date, summary"""

ALERT_ROWS = _alert_rows_sql("FROM inventory", "2025-10-29")

DAILY_SYNC_TO_ALERTS = _alert_rows_sql(DAILY_SYNC, "2025-11-05")

_DEFAULT_RULES = """(
    VALUES ('Prod_Dashboard_Alert', 'Production'), ('Cat_Dashboard_Alert', 'Test'),
           ('Dev_Dashboard_Alert', 'Dev'), ('Sit_Dashboard_Alert', 'SIT')) rules(alert_name, workspace_environment)"""

# All columns of ``daily_run_by_name`` except ``body``.
MORNING_MESSAGE_LISTS = f"""
SELECT alert_name, DATE '2025-11-05' AS run_date, 'duty@corp.example' AS subscriber,
       count(*) OVER (PARTITION BY alert_name) AS row_count, alert_name || ' - TRIGGERED' AS subject,
       * EXCLUDE (alert_name)
FROM ({_alert_rows_sql(DAILY_SYNC, "2025-11-05", _DEFAULT_RULES)})"""

SEED_BACKFILL_ALERT_ROWS = _alert_rows_sql(INITIAL_SETUP, "2025-11-05")

ALERT_STATUS_HISTORY = _alert_status_sql("inventory")

ALERT_NOTIFICATIONS = _notifications_sql(ALERT_STATUS_HISTORY)

SILENCED_ALERTS = f"""
WITH decided AS ({ALERT_NOTIFICATIONS})
SELECT alert_name, run_date, row_count,
       (SELECT max(n.run_date) FROM decided n
        WHERE n.alert_name = d.alert_name AND n.notify AND n.run_date < d.run_date) AS last_notified
FROM decided d JOIN ({ALERT_STATUS_HISTORY}) USING (alert_name, run_date)
WHERE row_count > 0 AND NOT notify"""

_EARLIER_HISTORY = _alert_status_sql("inventory_earlier")

_JOINT_HISTORY = f"""
FROM ({_EARLIER_HISTORY} UNION ALL {ALERT_STATUS_HISTORY})
QUALIFY row_number() OVER (PARTITION BY alert_name, run_date ORDER BY row_count DESC) = 1"""

# Expected messages for the initial run and a subsequent run, excluding the rendered text.
ALERT_RECIPIENTS = _recipients_sql(ALERT_STATUS_HISTORY)

LATER_RECIPIENTS = f"""
SELECT * FROM ({_recipients_sql(_JOINT_HISTORY)}) ANTI JOIN ({_EARLIER_HISTORY}) USING (alert_name, run_date, status)"""
