"""DuckDB SQL fragments shared by the reference queries."""

HISTORY_START = "TIMESTAMPTZ '2025-09-05 00:00:00+00'"
SEED_TIME = "TIMESTAMPTZ '2025-11-05 10:00:00+00'"
SYNC_TIME = "TIMESTAMPTZ '2025-11-05 13:00:46+00'"


def utc_date_sql(timestamp_expr: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp_expr})::DATE"


def seconds_between_sql(start: str, end: str) -> str:
    """Build an expression for the seconds between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def parse_timestamp_sql(string_expr: str) -> str:
    """Build an expression that parses an ISO 8601 string as a timestamp, or returns null if it is invalid."""
    pattern = r"(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(?:(:\d\d)(?:(\.\d{1,6})\d*)?)?(Z|[+-]\d\d:\d\d)?)?"
    defaults = ["", "00:00", ":00", "", "Z"]
    date_part, *time_parts = (
        f"coalesce(nullif(regexp_extract({string_expr}, '{pattern}', {group}), ''), '{default}')"
        for group, default in enumerate(defaults, 1)
    )
    normalized = " || ".join([date_part, "' '", *time_parts])
    return f"CASE WHEN regexp_full_match({string_expr}, '{pattern}') THEN TRY_CAST({normalized} AS TIMESTAMPTZ) END"


def cursor_sql(table: str) -> str:
    """Build a subquery for the sync cursor: the latest audit log insert time, defaulting to ``HISTORY_START``."""
    return f"(SELECT coalesce(max(seed_timestamp), {HISTORY_START}) FROM {table} WHERE source = 'AUDIT_LOG')"


def date_spine_sql(timestamp_expr: str, table: str, alias: str) -> str:
    """Build a date spine query from a table's earliest timestamp to its latest, inclusive."""
    start, end = (
        f"{utc_date_sql(f'{agg_func}({timestamp_expr})')}::TIMESTAMP"
        for agg_func in ("min", "max")
    )
    return f"SELECT unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE AS {alias} FROM {table}"


def change_feed_sql(old_query: str, new_query: str) -> str:
    """Build a query for the change feed between the results of two queries."""
    return f"""
    WITH old_rows AS ({old_query}), new_rows AS ({new_query})
    SELECT if(dashboard_id IN (SELECT dashboard_id FROM new_rows), 'update_preimage', 'delete') AS change_type, *
    FROM (FROM old_rows EXCEPT FROM new_rows)
    UNION ALL
    SELECT if(dashboard_id IN (SELECT dashboard_id FROM old_rows), 'update_postimage', 'insert'), *
    FROM (FROM new_rows EXCEPT FROM old_rows)"""


AUDIT_ROWS = f"""
SELECT event_id, event_time, {utc_date_sql("event_time")} AS event_date, delivered_at, action_name,
       request_params['dashboard_id'] AS dashboard_id, user_identity.email AS user_email,
       CASE WHEN regexp_full_match(workspace_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(workspace_id AS BIGINT) END AS workspace_id
FROM audit_log"""

CHANGE_ROWS = f"FROM ({AUDIT_ROWS}) WHERE action_name IN ('createDashboard', 'updateDashboard', 'trashDashboard')"

TRACKED_ROWS = f"{CHANGE_ROWS} AND dashboard_id IS NOT NULL"

TRACKED_EVENTS = f"SELECT DISTINCT * {TRACKED_ROWS}"

LAST_STATUS = """if(last(action_name ORDER BY event_time, action_name = 'trashDashboard') = 'trashDashboard',
                    'TRASHED', 'ACTIVE')"""

DIRECTORY = """
SELECT CASE WHEN regexp_full_match(workspace_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(workspace_id AS BIGINT) END AS workspace_id,
       workspace_id AS id_text, workspace_name, workspace_url, status
FROM workspaces"""

_DELIMITED_NAME = "('-' || lower(workspace_name) || '-')"

WORKSPACE_TIERS = f"""
SELECT workspace_id, workspace_name,
       CASE WHEN {_DELIMITED_NAME} LIKE '%-prod-%' THEN 'Production'
            WHEN {_DELIMITED_NAME} LIKE '%-cat-%' OR {_DELIMITED_NAME} LIKE '%-test-%' THEN 'Test'
            WHEN retiring THEN 'SIT'
            WHEN {_DELIMITED_NAME} LIKE '%-dev-%' THEN 'Dev'
            ELSE 'Unclassified' END AS workspace_environment,
       retiring AS is_deprecated
FROM (SELECT *, regexp_matches({_DELIMITED_NAME}, '-sit-|devsit') IS TRUE AS retiring FROM ({DIRECTORY}))
WHERE status = 'RUNNING' AND workspace_id IS NOT NULL"""

SEED_TIER = f"""
CASE WHEN {_DELIMITED_NAME} LIKE '%-prod-%' THEN 'Production'
     WHEN {_DELIMITED_NAME} LIKE '-%-cat-%' OR {_DELIMITED_NAME} LIKE '-%-test-%' THEN 'Test'
     WHEN {_DELIMITED_NAME} LIKE '-%-sit-%' OR {_DELIMITED_NAME} LIKE '%devsit%' THEN 'SIT'
     WHEN {_DELIMITED_NAME} LIKE '%-dev-%' AND {_DELIMITED_NAME} <> '-dev-' THEN 'Dev'
     ELSE 'Unclassified' END"""
