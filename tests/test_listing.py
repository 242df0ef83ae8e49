"""Tests for listing response parsing and pagination. Bodies are synthetic, and some are intentionally malformed."""

import json
from collections import Counter, defaultdict

import pytest
from hypothesis import given

from dashledger.operators.listing import (
    parse_responses,
    extract_response_items,
    find_malformed_pages,
)
from dashledger.operators.paging import SMALL_HOST_MAX_RESPONSES, scan_listing
from tests.json_texts import FEW_EXAMPLES, page_bodies
from tests.odd_tables import generate_edge_case_rows
from tests.support import to_multiset, collect_by_id, create_input_df, page, response


def scan_listing_reference(responses):
    responses_by_page = defaultdict(list)
    for row in sorted(responses, key=lambda row: row["response_id"]):
        responses_by_page[row["host"], row["page_token"]].append(row)
    requests = Counter()
    for host in {row["host"] for row in responses}:
        seen_tokens, outcome = [None], "more"
        while outcome == "more":
            attempts = responses_by_page[host, seen_tokens[-1]][:5]
            page_response = next(
                (row for row in attempts if row["http_status"] != 429), None
            )
            outcome, count, token = (
                classify_response(page_response, seen_tokens)
                if page_response
                else ("rate_limited", None, None)
            )
            num_attempts = (
                attempts.index(page_response) + 1 if page_response else len(attempts)
            )
            outcome = outcome if attempts else "no_response"
            requests[
                host,
                len(seen_tokens),
                page_response and page_response["response_id"],
                num_attempts,
                outcome,
                count,
            ] += 1
            seen_tokens.append(token)
    return requests


def classify_response(page_response, asked):
    if page_response["http_status"] != 200:
        return (
            "denied" if page_response["http_status"] in (401, 403) else "http_error",
            None,
            None,
        )
    try:
        payload = json.loads(page_response["body"])
        items, token = payload.get("dashboards"), payload.get("next_page_token")
    except (TypeError, ValueError, AttributeError):
        return "bad_body", None, None
    items = [] if items is None else items
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return "bad_body", None, None
    if not (items and token and isinstance(token, str)):
        return "last", len(items), None
    return "loop" if token in asked else "more", len(items), token


def parse_response_rows(spark, responses):
    return parse_responses(create_input_df(spark, "listing_responses", responses))


def parse_items_reference(body):
    def str_or_none(value):
        return value if isinstance(value, str) else None

    try:
        items = json.loads(body)["dashboards"]
    except (TypeError, ValueError, KeyError):
        return
    for item_no, item in enumerate(items if isinstance(items, list) else [], 1):
        if isinstance(item, dict):
            creator = item.get("creator")
            creator = creator.get("user_name") if isinstance(creator, dict) else creator
            yield item_no, str_or_none(item.get("dashboard_id")), str_or_none(
                creator
            ), str_or_none(item.get("lifecycle_status", "ACTIVE"))


def assert_parsing_matches_reference(spark, bodies):
    responses = [response(body, host=str(i)) for i, body in enumerate(bodies)]
    items = extract_response_items(
        create_input_df(spark, "listing_responses", responses)
    )
    actual = to_multiset(
        items.select(
            "host", "item_no", "dashboard_id", "creator_user_name", "lifecycle_status"
        )
    )
    assert actual == Counter(
        (row["host"], *item)
        for row in responses
        for item in parse_items_reference(row["body"])
    )
    assert to_multiset(
        scan_listing(parse_response_rows(spark, responses))
    ) == scan_listing_reference(responses)


def make_paginated_responses(host, num_pages, final_token=None):
    tokens = [None, *(f"t{i}" for i in range(1, num_pages)), final_token]
    return [
        response(page("d", next_token=tokens[i + 1]), tokens[i], host=host)
        for i in range(num_pages)
    ]


@pytest.mark.parametrize("short_host_responses", [0, 6, SMALL_HOST_MAX_RESPONSES])
def test_scan_matches_reference_for_any_small_host_threshold(
    spark, short_host_responses
):
    responses = [
        {
            **row,
            "host": f"{row['host']}/{seed}",
            "response_id": row["response_id"] * 10 + seed,
        }
        for seed in range(10)
        for row in generate_edge_case_rows(seed)["listing_responses"]
    ]
    expected = scan_listing_reference(responses)
    assert len({request[4] for request in expected}) == 8
    assert (
        to_multiset(
            scan_listing(parse_response_rows(spark, responses), short_host_responses)
        )
        == expected
    )


def test_scan_completes_long_pagination_chains(spark):
    responses = [
        *make_paginated_responses("ends", 2 * SMALL_HOST_MAX_RESPONSES),
        *make_paginated_responses(
            "loops", SMALL_HOST_MAX_RESPONSES + 700, final_token="t345"
        ),
        *make_paginated_responses(
            "breaks", SMALL_HOST_MAX_RESPONSES + 1, final_token="gone"
        ),
        *make_paginated_responses(
            "longest short one", SMALL_HOST_MAX_RESPONSES, final_token="gone"
        ),
    ]
    assert to_multiset(
        scan_listing(parse_response_rows(spark, responses))
    ) == scan_listing_reference(responses)


def test_item_parsing_handles_missing_fields_and_type_mismatches(spark):
    body = page(
        {
            "dashboard_id": "object",
            "creator": {"user_name": "ann"},
            "lifecycle_status": None,
        },
        {
            "dashboard_id": "text",
            "creator": '{"user_name": "bo"}',
            "parent_path": 7,
            "create_time": 20251001,
        },
        {
            "dashboard_id": "nameless",
            "creator": {},
            "lifecycle_status": "TRASHED",
            "parent_path": " /a ",
        },
    )
    items = extract_response_items(
        create_input_df(spark, "listing_responses", [response(body)])
    )
    actual_df = items.select(
        "item_no", "creator_user_name", "create_time", "parent_path", "lifecycle_status"
    )
    assert set(to_multiset(actual_df)) == {
        (1, "ann", None, None, None),
        (2, '{"user_name": "bo"}', None, None, "ACTIVE"),
        (3, None, None, " /a ", "TRASHED"),
    }


def test_items_are_extracted_only_from_valid_json(spark):
    bodies = [
        page("cut")[:-1],
        page("trailing") + "{}",
        page("quoted").replace('"', "'"),
        '{"dashboards": [3, {"dashboard_id": "mixed"}]}',
        '{"dashboards": [{"dashboard_id": "first", "dashboard\\u005fid": "second"}]}',
    ]
    responses = create_input_df(
        spark,
        "listing_responses",
        [*map(response, bodies), response(page("refused"), status=500)],
    )
    assert {
        key: row["item_no"]
        for key, row in collect_by_id(extract_response_items(responses)).items()
    } == {"mixed": 2, "second": 1}
    assert find_malformed_pages(parse_responses(responses)).count() == 4


def test_parsing_accepts_duplicate_keys_and_rejects_trailing_content(spark):
    duplicate_key_bodies = [
        '{"dashboards": [{"dashboard_id": "a", "creator": {"user_name": "x", "k": 1, "k": 2}}, {"dashboard_id": "b"}]}',
        '{"dashboards": [{"creator": {"user_name": "x", "user_name": "y"}, "lifecycle_status": null}]}',
        '{"dashboards": 5, "dashboards": [{"dashboard_id": 7}], "next_page_token": {"k": 1, "k": 2}}',
    ]
    suffixes = [",1", ",null]}<html>", ",{}]}", "]}", '],"values":[{}', ",{}"]
    assert_parsing_matches_reference(
        spark, [*duplicate_key_bodies, *(page("a") + suffix for suffix in suffixes)]
    )


@FEW_EXAMPLES
@given(bodies=page_bodies)
def test_parsing_matches_python_reference_for_arbitrary_bodies(spark, bodies):
    assert_parsing_matches_reference(spark, bodies)
