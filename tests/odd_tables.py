"""Synthetic tables that sample each column from a few edge-case values, so that ties and boundary values are common.

Some of the JSON and CSV is intentionally malformed.
"""

import csv
import io
import json
import random
from datetime import date, timedelta

from dashledger.schemas import INVENTORY_COLUMNS
from tests.support import at

_BOUNDARY_TIMES = [
    at(text)
    for text in (
        "2025-09-05 00:00",
        "2025-09-07 00:00",
        "2025-10-06 13:00:46",
        "2025-10-08 00:00",
        "2025-10-15 00:00",
        "2025-10-28 12:30",
        "2025-10-29 00:00",
        "2025-10-29 12:30",
        "2025-11-01 12:00:46",
        "2025-11-02 13:00:46",
        "2025-11-05 13:00:46",
    )
]
_TIMES = [
    boundary + timedelta(microseconds=offset)
    for boundary in _BOUNDARY_TIMES
    for offset in (-1, 0, 0, 1)
]
_PAST_TIMES = [time for time in _TIMES if time < at("2025-10-30")]
_IDS = ["", " ", "D1", "é", "\U0001f4c8", "Ａ", *(f"d{i}" for i in range(120))]
_EMAILS = [
    None,
    "",
    "ann@example.com",
    "Ann@Example.com",
    "bo@example.com",
    " bo@example.com",
    "Zoë@example.com",
]
_NAMES = [
    *(
        None,
        None,
        "",
        "prod",
        "a-prod",
        "a-prod",
        "A-PROD",
        "a-prod-sit",
        "test-eu",
        "cat",
        "a-cat-eu",
        "sit",
    ),
    *(
        "-sit",
        "cat-sit",
        "adevsit",
        "sit-a-dev",
        "dev",
        "dev-",
        "a-dev",
        " dev-a",
        "production",
        "x | @ALERT_NAME-dev",
    ),
]
_TIERS = [
    None,
    "Production",
    "Production",
    "Test",
    "SIT",
    "Dev",
    "Dev",
    "Unclassified",
    "Unknown",
    "production",
]
_STATUSES = [None, "ACTIVE", "ACTIVE", "ACTIVE", "ACTIVE", "TRASHED", "active"]
_PATHS = [None, "", "/", "//a//b/", "/a/b", "a", "/A", "/a/ /c", '/x, "y"\r\nz\\']
_HOSTS = [
    *(f"https://h{i}.example" for i in range(16)),
    "https://http://h1.example",
    "https://",
    "plain",
]
_RAW_TIMESTAMPS = [
    *(
        None,
        "",
        1759310974009,
        "2025",
        "12:30:00",
        "2025-02-30",
        "2025-10-01",
        "2025-10-01T00:00:00Z",
    ),
    *(
        "2025-10-01 05:30+05:30",
        "2025-10-02T08:15",
        "2025-10-02T08:15:01.1234567-05:00",
        " 2025-10-01",
    ),
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '{"dashboards": {}}',
    '{"dashboards": [{"etag": "1"}',
    "{} x",
]


def generate_edge_case_rows(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    inventory = [
        _random_dashboard(rng, dashboard_id) for dashboard_id in rng.sample(_IDS, 80)
    ]
    return {
        "audit_log": _random_audit_log(rng),
        "workspaces": _random_workspaces(rng),
        "listing_responses": _random_responses(rng),
        "inventory": inventory[5:],
        "inventory_earlier": [_mutate_row(rng, row) for row in inventory[:-5]],
        "record_files": [_random_record_file(rng, i) for i in range(60)],
        "alert_rules": _random_rules(rng),
    }


def _random_audit_log(rng):
    actions = ["createDashboard", "updateDashboard", "trashDashboard"] * 3 + [
        "getDashboard",
        "UpdateDashboard",
    ]
    events = []
    for i in range(700):
        dashboard_id = "d0" if i % 3 == 0 else rng.choice(_IDS)
        time = rng.choice(_TIMES)
        events.append(
            {
                "event_id": f"e{i}",
                "event_time": time,
                "delivered_at": rng.choice(
                    [time, time, time + timedelta(days=1), rng.choice(_TIMES)]
                ),
                "action_name": rng.choice(actions),
                "workspace_id": rng.choice(
                    [
                        None,
                        "",
                        "unknown",
                        "1.5",
                        "007",
                        "99",
                        *map(str, range(len(_NAMES))),
                    ]
                ),
                "request_params": rng.choice(
                    [
                        None,
                        {},
                        {"dashboard_id": None},
                        {"dashboardId": "d1"},
                        *[{"dashboard_id": dashboard_id}] * 30,
                    ]
                ),
                "user_identity": rng.choice(
                    [None, *({"email": email} for email in _EMAILS)]
                ),
            }
        )
    bulk_import = [
        {
            **events[0],
            "event_id": f"b{i}",
            "action_name": "createDashboard",
            "workspace_id": "3",
        }
        | {"request_params": {"dashboard_id": f"bulk{i}"}}
        for i in range(12)
    ]
    rows = events + bulk_import + rng.choices(events, k=80)
    rng.shuffle(rows)
    return rows


def _random_workspaces(rng):
    id_name_pairs = [
        *enumerate(_NAMES),
        ("", "b-test"),
        ("x", "b-test"),
        ("y", "a-prod"),
        ("-4", "c-dev"),
    ]
    url_formats = ["{}", "{}", "{}", "{}/", "{}//"]
    return [
        {
            "workspace_id": str(workspace_id),
            "workspace_name": name,
            "workspace_url": rng.choice(
                [
                    None,
                    "",
                    "h2.example/",
                    "http://h1.example",
                    *(rng.choice(url_formats).format(h) for h in _HOSTS),
                ]
            ),
            "status": rng.choice([None, "running", "STOPPED", *["RUNNING"] * 17]),
        }
        for workspace_id, name in id_name_pairs
    ]


def _random_item(rng):
    email = rng.choice(_EMAILS)
    item = {
        "dashboard_id": rng.choice([None, 7, *_IDS[:40]]),
        "creator": rng.choice(
            [email, {"user_name": email}, {"user_name": 1}, {}, 3, ["ann"]]
        ),
        "create_time": rng.choice(_RAW_TIMESTAMPS),
        "update_time": rng.choice(_RAW_TIMESTAMPS),
        "parent_path": rng.choice([*_PATHS, {"a": 1}]),
        "lifecycle_status": rng.choice([*_STATUSES, False]),
        "etag": {"dashboard_id": "nested"},
    }
    return dict(rng.sample(sorted(item.items()), rng.choice([5, 6, 7, 7, 7])))


def _random_body(rng, next_token):
    if rng.random() < 0.06:
        return rng.choice(_MALFORMED_BODIES)
    items = [_random_item(rng) for _ in range(rng.choice([0, *range(1, 8)]))]
    if rng.random() < 0.05:
        items.insert(0, rng.choice([None, 1, "{}", []]))
    token = rng.choice([None, "", 5, "t1", *[next_token] * 12])
    return json.dumps(
        {"next_page_token": token, "dashboards": items}, ensure_ascii=rng.random() < 0.5
    )


def _random_responses(rng):
    rows = []
    for host in _HOSTS:
        tokens = [None, *(f"t{i}" for i in range(1, rng.randint(1, 5)))]
        for token, next_token in zip(
            [*tokens, ""], [*tokens[1:], None, None], strict=True
        ):
            rate_limit_statuses = [429] * rng.choice([0] * 16 + [1, 2, 4, 5, 6])
            final_statuses = rng.choice(
                [[], [None], [401], [500, 200], [200, 429], [200, 200], *[[200]] * 30]
            )
            rows += [
                {
                    "host": host,
                    "page_token": token,
                    "requested_at": _BOUNDARY_TIMES[-1],
                    "http_status": status,
                    "retry_after": rng.choice([None, None, 0, 7]),
                    "body": _random_body(rng, next_token),
                }
                for status in rate_limit_statuses + final_statuses
            ]
    responses = [
        {"response_id": response_id, **row} for response_id, row in enumerate(rows)
    ]
    rng.shuffle(responses)
    return responses


def _random_dashboard(rng, dashboard_id):
    return {
        "dashboard_id": dashboard_id,
        "creator_user_name": rng.choice(_EMAILS),
        "create_time": rng.choice([None] * 5 + _TIMES),
        "update_time": rng.choice([None] * 20 + _TIMES),
        "parent_path": rng.choice(_PATHS),
        "lifecycle_status": rng.choice(_STATUSES),
        "workspace_name": rng.choice(_NAMES),
        "workspace_id": rng.choice([None, None, None, 98, *range(12)]),
        "workspace_environment": rng.choice(_TIERS),
        "is_deprecated": rng.choice([None, True, False]),
        "first_seen_date": rng.choice([None, date(2025, 10, 28), date(2025, 10, 29)]),
        "source": rng.choice([None, "API_SEED", "API_SEED", "AUDIT_LOG", "MANUAL"]),
        "seed_timestamp": rng.choice([None, None, *_PAST_TIMES, *_PAST_TIMES[-8:] * 3]),
    }


def _mutate_row(rng, row):
    new_values = _random_dashboard(rng, row["dashboard_id"])
    return row | {
        column: new_values[column]
        for column in rng.sample(INVENTORY_COLUMNS, rng.choice([0, 1, 4]))
    }


def _random_record_file(rng, file_index):
    def random_record():
        return _random_dashboard(rng, rng.choice([None, *_IDS[:60]])) | {
            "create_time": rng.choice(_RAW_TIMESTAMPS),
            "update_time": rng.choice(_RAW_TIMESTAMPS),
            "seed_timestamp": rng.choice(_RAW_TIMESTAMPS),
            "first_seen_date": rng.choice(_RAW_TIMESTAMPS),
            "workspace_id": rng.choice([None, 7, "-7", 7.5, 2**63, "x", [7]]),
            "is_deprecated": rng.choice([None, True, "FALSE", "yes", 1]),
            "note": "1, 2",
        }

    columns = rng.sample([*INVENTORY_COLUMNS, "note"], rng.choice([12, 13, 14, 14]))
    records = [
        {column: row[column] for column in columns}
        for row in (random_record() for _ in range(rng.randint(0, 6)))
    ]
    suffix = rng.choice(
        [".json", ".json", ".JSON", ".csv", ".csv", ".Csv", ".csv.bak", ""]
    )
    if "json" in suffix.lower():
        text = json.dumps(records, indent=rng.choice([None, 1]))
        text = rng.choice(
            [text[:-2], f"{text} 1", f'{{"records": {text}}}', *[text] * 12]
        )
    else:
        buffer = io.StringIO()
        csv_rows = [list(record.values()) for record in records]
        csv_rows = [
            rng.choice([[], [*row, "surplus"], row[:-3], *[row] * 5])
            for row in csv_rows
        ]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
            [columns, *csv_rows]
        )
        text = buffer.getvalue()
    return {"file_path": f"exports/{file_index}{suffix}", "file_text": text}


def _random_rules(rng):
    names = ["", "007", "a/b=c", "@ALERT_STATUS", "prod", "dev", "dev too", "staging"]
    tiers = [
        "Dev",
        "Test",
        "SIT",
        "Production",
        "Production",
        "Dev",
        "Unclassified",
        "Staging",
    ]
    templates = [
        None,
        "",
        "@ALERT_NAME@ALERT_STATUS @OTHER",
        "@ALERT_URL\n@QUERY_RESULT_TABLE @ALERT_THRESHOLD",
    ]
    return [
        {
            "alert_name": name,
            "workspace_environment": tier,
            "notify_mode": rng.choice([None, "always", "ALWAYS", "once"]),
            "notify_on_ok": rng.choice([None, True, False]),
            "subscribers": rng.choice(
                [None, [], *(rng.choices(_EMAILS, k=4) for _ in range(6))]
            ),
            "subject_template": rng.choice(templates),
            "body_template": rng.choice(templates),
            "alert_url": rng.choice([None, "https://alerts.example/$1\\@ALERT_NAME"]),
        }
        for name, tier in zip(names, tiers, strict=True)
    ]
