"""DuckDB reference SQL for the seed queries."""

from dashledger.plans.shared_sql import (
    DIRECTORY,
    SEED_TIER,
    SEED_TIME,
    parse_timestamp_sql,
)


def _json_string_sql(json_expr: str, path: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' THEN {json_expr} ->> '$.{path}' END"


def upsert_sql(source_query: str) -> str:
    """Build a query that returns the inventory after upserting ``source_query`` using the seed merge rules."""
    return f"""
    WITH staged AS ({source_query})
    FROM inventory ANTI JOIN staged USING (dashboard_id)
    UNION ALL
    SELECT i.* REPLACE (s.update_time AS update_time, s.parent_path AS parent_path,
                        s.lifecycle_status AS lifecycle_status)
    FROM inventory i JOIN staged s USING (dashboard_id)
    UNION ALL
    FROM staged ANTI JOIN inventory USING (dashboard_id)"""


SEED_ENDPOINTS = f"""
SELECT workspace_name, workspace_id,
       rtrim(if(workspace_url LIKE 'https://%', '', 'https://') || nullif(workspace_url, ''), '/') AS host,
       {SEED_TIER} AS workspace_environment, workspace_environment = 'SIT' AS is_deprecated
FROM ({DIRECTORY}) WHERE status = 'RUNNING'
QUALIFY row_number() OVER (PARTITION BY workspace_name ORDER BY workspace_id DESC NULLS LAST, id_text DESC) = 1"""

RESOLVE_HOSTS = f"""
SELECT *, {SEED_TIER} AS workspace_environment, workspace_environment = 'SIT' AS is_deprecated
FROM (
    SELECT host, id_text IS NOT NULL AS matched,
           CASE WHEN id_text IS NOT NULL THEN d.workspace_name
                WHEN contains(host, '//') THEN split_part(host[strpos(host, '//') + 2:], '.', 1)
                ELSE 'unknown' END AS workspace_name,
           workspace_id
    FROM (SELECT DISTINCT host FROM listing_responses) LEFT JOIN ({DIRECTORY}) d ON workspace_url IN (host, host || '/')
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY workspace_id NULLS LAST, id_text) = 1)"""

LISTING_ITEMS = f"""
WITH pages AS (
    SELECT response_id, TRY_CAST(body AS JSON) -> '$.dashboards[*]' AS items
    FROM listing_responses WHERE http_status = 200),
texts AS (
    SELECT response_id, item_no::INT AS item_no,
           {_json_string_sql("item", "dashboard_id")} AS dashboard_id,
           coalesce({_json_string_sql("item", "creator")}, {_json_string_sql("item", "creator.user_name")}) AS creator_user_name,
           {_json_string_sql("item", "create_time")} AS create_time,
           {_json_string_sql("item", "update_time")} AS update_time,
           {_json_string_sql("item", "parent_path")} AS parent_path,
           if(json_exists(item, '$.lifecycle_status'), {_json_string_sql("item", "lifecycle_status")}, 'ACTIVE')
               AS lifecycle_status
    FROM (SELECT response_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM pages)
    WHERE json_type(item) = 'OBJECT')
SELECT * REPLACE ({parse_timestamp_sql("create_time")} AS create_time, {parse_timestamp_sql("update_time")} AS update_time)
FROM texts"""

LISTING_SCAN = f"""
WITH RECURSIVE tries AS (
    SELECT *, TRY_CAST(body AS JSON) AS page,
           row_number() OVER (PARTITION BY host, page_token ORDER BY response_id)::INT AS attempts
    FROM listing_responses QUALIFY attempts <= 5),
answers AS MATERIALIZED (
    SELECT host, page_token, attempts, if(http_status = 429, NULL, response_id) AS response_id,
           coalesce(json_array_length(page, '$.dashboards'), 0)::INT AS items,
           nullif({_json_string_sql("page", "next_page_token")}, '') AS next_token,
           CASE WHEN http_status = 429 THEN 'rate_limited'
                WHEN http_status IN (401, 403) THEN 'denied'
                WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_type(page) IS DISTINCT FROM 'OBJECT'
                  OR json_type(page, '$.dashboards') NOT IN ('ARRAY', 'NULL')
                  OR len(list_filter(json_type(page, '$.dashboards[*]'), lambda t: t <> 'OBJECT')) > 0 THEN 'bad_body'
                WHEN items = 0 OR next_token IS NULL THEN 'last'
                ELSE 'more' END AS verdict
    FROM tries
    QUALIFY row_number() OVER (PARTITION BY host, page_token
                               ORDER BY if(http_status = 429, 11 - attempts, attempts)) = 1),
walk AS (
    SELECT DISTINCT host, 1 AS page_no, NULL::VARCHAR AS token, []::VARCHAR[] AS asked FROM listing_responses
    UNION ALL
    SELECT w.host, page_no + 1, next_token, list_append(asked, next_token)
    FROM walk w JOIN answers a ON w.host = a.host AND token IS NOT DISTINCT FROM page_token
    WHERE verdict = 'more' AND NOT list_contains(asked, next_token))
SELECT w.host, page_no, response_id, coalesce(attempts, 0) AS attempts,
       if(verdict = 'more' AND list_contains(asked, next_token), 'loop', coalesce(verdict, 'no_response')) AS outcome,
       if(verdict IN ('last', 'more'), items, NULL) AS item_count
FROM walk w LEFT JOIN answers a ON w.host = a.host AND token IS NOT DISTINCT FROM page_token"""

_COMPLETE_PAGES = (
    f"FROM ({LISTING_SCAN}) QUALIFY bool_or(outcome = 'last') OVER (PARTITION BY host)"
)


def _listed_items_sql(endpoints_query: str) -> str:
    return f"FROM ({endpoints_query}) JOIN ({_COMPLETE_PAGES}) USING (host) JOIN ({LISTING_ITEMS}) USING (response_id)"


def _staged_rows_sql(endpoints_query: str) -> str:
    return f"""
    SELECT dashboard_id, creator_user_name, create_time, update_time, parent_path, lifecycle_status,
           workspace_name, workspace_id, workspace_environment, is_deprecated,
           DATE '2025-11-05' AS first_seen_date, 'API_SEED' AS source, {SEED_TIME} AS seed_timestamp
    {_listed_items_sql(endpoints_query)} WHERE dashboard_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dashboard_id ORDER BY update_time DESC NULLS LAST, response_id DESC,
                                                                  item_no DESC, workspace_name DESC NULLS LAST) = 1"""


INITIAL_SETUP = _staged_rows_sql(SEED_ENDPOINTS)

RESEED_INVENTORY = upsert_sql(INITIAL_SETUP)

_BUSIEST_HOST = """
SELECT host FROM listing_responses GROUP BY host ORDER BY count(*) FILTER (http_status = 200) DESC, host LIMIT 1"""

SEED_SINGLE_WORKSPACE = upsert_sql(
    _staged_rows_sql(f"FROM ({RESOLVE_HOSTS}) WHERE host = ({_BUSIEST_HOST})")
)

SEED_INGEST_REPORT = f"""
WITH hosts AS (
    SELECT host, count(*) AS pages, sum(item_count) AS items, last(outcome ORDER BY page_no) AS outcome
    FROM ({LISTING_SCAN}) GROUP BY host),
lines AS (
    SELECT false AS is_total, workspace_name, if(outcome = 'last', pages, 0) AS pages,
           if(outcome = 'last', items, 0)::BIGINT AS item_count, if(outcome = 'last', 0, 1)::BIGINT AS failures,
           nullif(coalesce(outcome, 'no_response'), 'last') AS error
    FROM ({SEED_ENDPOINTS}) LEFT JOIN hosts USING (host))
FROM lines
UNION ALL
SELECT true, NULL, coalesce(sum(COLUMNS('pages|item_count|failures')), 0)::BIGINT, NULL FROM lines"""

SEED_MERGE_METRICS = f"""
WITH staged AS ({INITIAL_SETUP}), merged AS ({RESEED_INVENTORY})
SELECT count(*) AS listed, count(*) - count(dashboard_id) AS rejected,
       count(dashboard_id) - count(DISTINCT dashboard_id) AS repeated,
       (SELECT count(*) FROM staged ANTI JOIN inventory USING (dashboard_id)) AS inserted,
       (SELECT count(*) FROM staged SEMI JOIN inventory USING (dashboard_id)) AS matched,
       (SELECT count(*) FROM (FROM inventory EXCEPT FROM merged)) AS changed,
       (SELECT count(*) FROM merged) AS total_rows
{_listed_items_sql(SEED_ENDPOINTS)}"""

LISTING_RECONCILE = f"""
WITH scanned AS (SELECT workspace_id FROM ({SEED_ENDPOINTS}) SEMI JOIN ({_COMPLETE_PAGES}) USING (host))
SELECT * FROM (
    SELECT dashboard_id,
           CASE WHEN i.dashboard_id IS NULL THEN 'not_stored'
                WHEN l.dashboard_id IS NULL
                    THEN if(i.lifecycle_status = 'ACTIVE' AND i.workspace_id IN (FROM scanned), 'not_listed', NULL)
                WHEN i.lifecycle_status IS DISTINCT FROM l.lifecycle_status THEN 'status_differs'
                WHEN i.workspace_id IS DISTINCT FROM l.workspace_id THEN 'workspace_differs'
                WHEN i.parent_path IS DISTINCT FROM l.parent_path THEN 'path_differs' END AS finding,
           i.lifecycle_status AS stored_status, l.lifecycle_status AS listed_status,
           i.workspace_id AS stored_workspace_id, l.workspace_id AS listed_workspace_id
    FROM inventory i FULL JOIN ({INITIAL_SETUP}) l USING (dashboard_id))
WHERE finding IS NOT NULL"""
