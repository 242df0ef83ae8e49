"""Fetch dashboard listings from workspace hosts in parallel.

This is the only module that runs Python on the executors. The caller supplies the client, which handles the
protocol and credentials.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import batched
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from dashledger.operators.listing import HTTP_OK
from dashledger.operators.paging import HTTP_RATE_LIMITED, MAX_ATTEMPTS
from dashledger.schemas import LISTING_RESPONSES_SCHEMA

# Page size and timeout for each request.
PAGE_SIZE = 100
TIMEOUT_SECONDS = 60

# Fetched responses also record the per-host request sequence number and any exception raised by the client.
FETCHED_RESPONSES_SCHEMA = StructType(
    [
        *LISTING_RESPONSES_SCHEMA.fields,
        StructField("request_no", IntegerType()),
        StructField("error", StringType()),
    ]
)

_RESPONSES_PER_BATCH = 256
_HOST_GROUPS = 1 << 16
_REQUEST_BITS = 30

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ListingResponse(NamedTuple):
    """HTTP response from a host. ``retry_after`` is the requested retry delay in seconds."""

    http_status: int | None
    body: str | None = None
    retry_after: int | None = None


class ListingClient(Protocol):
    """Callable that requests one page from a host. It must be picklable, and each task gets its own copy."""

    def __call__(
        self, host: str, page_token: str | None, page_size: int, timeout: float
    ) -> ListingResponse: ...


def _get_next_page_token(response: ListingResponse) -> str | None:
    """Return the next page token if the response is a valid, non-empty page that has one, otherwise ``None``."""
    try:
        page = json.loads(response.body) if response.http_status == HTTP_OK else None
    except (TypeError, ValueError, RecursionError):
        return None
    match page:
        case {"dashboards": [_, *_] as items, "next_page_token": str(token)} if token:
            return token if all(isinstance(item, dict) for item in items) else None
    return None


def fetch_host(
    host: str, client: ListingClient, sleep: Callable[[float], None]
) -> Iterator[dict[str, Any]]:
    """Paginate one host's listing, yielding each response as it arrives. A failure ends only this host's scan."""
    token, seen_tokens, request_no = None, set(), 0
    while token not in seen_tokens:
        seen_tokens.add(token)
        for attempt in range(MAX_ATTEMPTS):
            request_no += 1
            request = {
                "host": host,
                "page_token": token,
                "requested_at": datetime.now(UTC),
                "request_no": request_no,
            }
            try:
                response, error = (
                    ListingResponse(*client(host, token, PAGE_SIZE, TIMEOUT_SECONDS)),
                    None,
                )
            except Exception as exc:
                response, error = ListingResponse(None), f"{type(exc).__name__}: {exc}"
            yield {**request, **response._asdict(), "error": error}
            if response.http_status != HTTP_RATE_LIMITED:
                break
            sleep(
                2**attempt
                if response.retry_after is None
                else max(response.retry_after, 0)
            )
        token = _get_next_page_token(response)


def repartition_by_host(df: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Repartition by a hash of ``host`` into a fixed number of partitions.

    Host rows are small but slow to process. Repartitioning by the column itself could reuse the upstream
    partitions, which AQE would then coalesce into one because of their small size.
    """
    return df.repartition(
        num_tasks or df.sparkSession.sparkContext.defaultParallelism, xxhash64("host")
    )


def _assign_host_numbers(hosts: DataFrame) -> DataFrame:
    """Deduplicate hosts and assign each a unique ``host_no`` that is deterministic for a given set of hosts."""
    bucket = pmod(F.hash("host"), lit(_HOST_GROUPS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("host")).cast("bigint")
    )
    return (
        hosts.select("host")
        .dropna()
        .distinct()
        .withColumn("host_no", row_number * _HOST_GROUPS + bucket)
    )


def fetch_listings(
    hosts: DataFrame,
    client: ListingClient,
    num_tasks: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch all listing responses for each distinct ``host``, distributed across ``num_tasks`` tasks.

    A host's pages must be requested sequentially, but are emitted in small batches rather than buffered in full.
    Response IDs are tie-breakers during seeding, so they are independent of partitioning. Every action on the
    result repeats the requests, so materialize it before use.
    """
    arrow_schema = to_arrow_schema(FETCHED_RESPONSES_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            {
                **response,
                "response_id": (row["host_no"] << _REQUEST_BITS)
                + response["request_no"],
            }
            for batch in batches
            for row in batch.to_pylist()
            for response in fetch_host(row["host"], client, sleep)
        )
        for chunk in batched(responses, _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema=arrow_schema)

    return repartition_by_host(_assign_host_numbers(hosts), num_tasks).mapInArrow(
        fetch_partition, FETCHED_RESPONSES_SCHEMA
    )
