"""Tests for fetching listings, using mock clients that return canned responses."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from dashledger.jobs.seed import RESULTS, fetch_responses, seed_inventory
from dashledger.operators.workspaces import get_workspace_endpoints
from dashledger.sources.inventory import InventoryTable
from dashledger.sources.listing_client import (
    ListingResponse,
    fetch_host,
    fetch_listings,
)
from tests.support import (
    HOST,
    at,
    to_multiset,
    collect_by_id,
    create_input_df,
    page,
    workspace,
)


def fetch_with_mock_responses(*responses):
    response_iter = iter(responses)
    calls = []
    delays = []

    def mock_client(*args):
        calls.append(args)
        return next(response_iter)

    return list(fetch_host(HOST, mock_client, delays.append)), calls, delays


def test_pages_are_requested_by_token_with_size_and_timeout():
    responses, calls, delays = fetch_with_mock_responses(
        ListingResponse(200, page("a", next_token="t")), ListingResponse(200, page("b"))
    )
    assert calls == [(HOST, None, 100, 60), (HOST, "t", 100, 60)]
    assert [response["request_no"] for response in responses] == [1, 2]
    assert delays == []


def test_rate_limit_retries_use_retry_after_or_exponential_backoff():
    _, _, delays = fetch_with_mock_responses(
        ListingResponse(429, retry_after=7),
        ListingResponse(429),
        ListingResponse(429, retry_after=0),
        ListingResponse(200, page()),
    )
    assert delays == [7, 2, 0]


def test_scan_stops_after_five_rate_limited_attempts():
    responses, _, delays = fetch_with_mock_responses(*[ListingResponse(429)] * 6)
    assert len(responses) == 5
    assert delays == [1, 2, 4, 8, 16]


@pytest.mark.parametrize(
    "final",
    [
        ListingResponse(403),
        ListingResponse(500, page("b", next_token="u")),
        ListingResponse(200),
        ListingResponse(200, "<html>"),
        ListingResponse(200, page(next_token="u")),
        ListingResponse(200, page("b", next_token="t")),
    ],
)
def test_scan_stops_on_error_empty_page_or_repeated_token(final):
    _, calls, _ = fetch_with_mock_responses(
        ListingResponse(200, page("a", next_token="t")),
        final,
        ListingResponse(200, page("never")),
    )
    assert len(calls) == 2


def test_fetch_distributes_hosts_across_partitions(spark):
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hosts = spark.range(100).select(col("id").cast("string").alias("host"))
    responses = fetch_listings(hosts, lambda *_: (200, "{}"), num_partitions)
    assert (
        len(
            {
                partition_id
                for (partition_id,) in responses.select(spark_partition_id()).collect()
            }
        )
        == num_partitions
    )


def test_response_ids_are_unique_and_independent_of_partition_count(spark):
    hosts = spark.range(1000).select(col("id").cast("string").alias("host"))
    single_partition_rows, multi_partition_rows = (
        to_multiset(
            fetch_listings(
                hosts, lambda *_: (429,), num_partitions, sleep=lambda _: None
            ).select("response_id", "host")
        )
        for num_partitions in (1, 3)
    )
    assert single_partition_rows == multi_partition_rows
    assert len({response_id for response_id, _ in single_partition_rows}) == 5000


def test_fetched_responses_are_stored_once_and_can_seed_inventory(spark, tmp_path):
    pages = {None: page("a", next_token="t"), "t": page("b")}
    call_count = spark.sparkContext.accumulator(0)

    def mock_client(host, page_token, page_size, timeout):
        call_count.add(1)
        if "down" in host and page_token:
            raise ConnectionError("reset")
        return ListingResponse(200, pages[page_token])

    rows = [
        workspace(1, "up"),
        workspace(2, "twin"),
        workspace(3, "zdown", "down.example"),
        workspace(4, "none", ""),
    ]
    workspaces = create_input_df(spark, "workspaces", rows)
    for _ in range(2):
        fetched = fetch_responses(
            f"{tmp_path}/responses",
            get_workspace_endpoints(workspaces),
            mock_client,
            at("2025-11-05"),
        )
    seeded = seed_inventory(
        InventoryTable(spark, f"{tmp_path}/table"),
        workspaces,
        fetched.read(),
        at("2025-11-05"),
    )

    assert call_count.value == 4
    assert to_multiset(fetched.read().select("http_status", "error")) == {
        (200, None): 3,
        (None, "ConnectionError: reset"): 1,
    }
    assert {
        key: row["workspace_name"] for key, row in collect_by_id(seeded.read()).items()
    } == {"a": "up", "b": "up"}
    failures = seeded.read(RESULTS).select("workspace_name", "error").dropna()
    assert set(to_multiset(failures)) == {
        ("zdown", "http_error"),
        ("none", "no_response"),
    }
