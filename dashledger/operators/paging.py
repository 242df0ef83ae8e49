"""Replay each host's pagination by following page tokens through stored responses.

A scan needs only the item count and the next token of each parsed response, so only narrow rows are shuffled.
Hosts with few responses are traversed within a single row. Large hosts are never collected into one task:
their token chains are traversed by pointer doubling, which takes O(log n) joins for a chain of length n.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from dashledger.operators.listing import HTTP_OK
from dashledger.operators.ordering import join_null_safe
from dashledger.sources.scratch import materialize

# Attempt limit for rate-limited requests, and HTTP statuses that need special handling.
MAX_ATTEMPTS = 5
HTTP_RATE_LIMITED = 429
HTTP_DENIED = (401, 403)

# Request outcomes. Only MORE continues a scan, and only a scan that ends with LAST is complete.
MORE = "more"
LAST = "last"
LOOP = "loop"
NO_RESPONSE = "no_response"
RATE_LIMITED = "rate_limited"
DENIED = "denied"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"

# Hosts with up to this many responses are traversed within a single row.
SMALL_HOST_MAX_RESPONSES = 2048


def get_consumed_attempts(responses: DataFrame) -> DataFrame:
    """Return the responses a client consumes for each request, numbered by ``attempt``.

    The client retries while ``throttled``, up to the attempt limit. Spark applies that limit in every task
    before the shuffle, so heavily retried requests do not cause skew.
    """
    request_window = Window.partitionBy("host", "page_token").orderBy("response_id")
    preceding_window = request_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        responses.withColumn("attempt", row_number().over(request_window))
        .filter(col("attempt") <= MAX_ATTEMPTS)
        .withColumn("throttled", col("http_status").eqNullSafe(HTTP_RATE_LIMITED))
        .withColumn(
            "answers_before", count_if(~col("throttled")).over(preceding_window)
        )
        .filter(col("answers_before") == 0)
        .drop("answers_before")
    )


def _request_key(token: Column) -> Column:
    """Prefix a page token so that the empty string is reserved for the first page."""
    return concat(lit("="), token)


def _summarize_requests(pages: DataFrame) -> DataFrame:
    """Return one row per recorded request, with its ``result`` and the next request, if any."""
    page = struct("item_count", "next_token").alias("page")
    summaries = pages.select("host", "page_token", "response_id", "http_status", page)
    final_attempt = F.max(
        struct("attempt", "throttled", "response_id", "http_status", "page")
    )
    final_responses = (
        get_consumed_attempts(summaries)
        .groupBy("host", "page_token")
        .agg(final_attempt.alias("final"))
    )
    final = col("final")
    outcome = (
        when(final.throttled, RATE_LIMITED)
        .when(final.http_status.isin(*HTTP_DENIED), DENIED)
        .when(~final.http_status.eqNullSafe(HTTP_OK), HTTP_ERROR)
        .when(final.page.item_count.isNull(), BAD_BODY)
        .when((final.page.item_count == 0) | final.page.next_token.isNull(), LAST)
        .otherwise(MORE)
    )
    result = struct(
        when(~final.throttled, final.response_id).alias("response_id"),
        final.attempt.alias("attempts"),
        outcome.alias("outcome"),
        when(outcome.isin(LAST, MORE), final.page.item_count).alias("item_count"),
    )
    return final_responses.select(
        "host",
        coalesce(_request_key(col("page_token")), lit("")).alias("request"),
        when(outcome == MORE, _request_key(final.page.next_token)).alias(
            "next_request"
        ),
        result.alias("result"),
    )


def _traverse_pages_in_array(requests: DataFrame) -> DataFrame:
    """Return the requests made by each host's scan, for hosts known to have few requests.

    Tokens are first resolved to indices in the sorted requests by binary search; a token with no response maps to one
    past the last index. Each round then doubles the path and the jump distance, so ``n`` requests cost ``O(n log n)``.
    """
    hosts = requests.groupBy("host").agg(
        sort_array(collect_list(struct("request", "next_request", "result"))).alias(
            "recorded"
        ),
        expr(
            "transform(sequence(int(ceil(log2(count(*) + 1))) - 1, 0), bit -> shiftleft(1, bit))"
        ).alias("strides"),
    )
    recorded = col("recorded")

    def find_index(request: Column) -> Column:
        def advance_index(low: Column, stride: Column) -> Column:
            return when(
                get(recorded, low + stride).request <= request, low + stride
            ).otherwise(low)

        def resolve_match(low: Column) -> Column:
            return when(get(recorded, low).request == request, low).when(
                request.isNotNull(), size(recorded)
            )

        return aggregate("strides", lit(0), advance_index, resolve_match)

    def double_pointers(acc: Column, _: Column) -> Column:
        def follow_pointers(indices: Column) -> Column:
            return transform(indices, lambda index: get(acc.leaps, index))

        return struct(
            concat(acc.path, follow_pointers(acc.path)).alias("path"),
            follow_pointers(acc.leaps).alias("leaps"),
        )

    next_indices = transform(recorded, lambda request: find_index(request.next_request))
    initial_state = struct(
        array(find_index(lit(""))).alias("path"), next_indices.alias("leaps")
    )
    paths = hosts.withColumn(
        "path",
        array_distinct(
            array_compact(aggregate("strides", initial_state, double_pointers).path)
        ),
    )
    results = transform("path", lambda index: get(recorded, index).result)
    scans = paths.select(
        "host", array_size("path").alias("pages"), results.alias("results")
    )
    visits = scans.select("host", "pages", posexplode_outer("results"))
    return visits.select(
        "host", (col("pos") + 1).alias("page_no"), "pages", col("col").alias("result")
    )


def _traverse_pages_by_doubling(requests: DataFrame) -> DataFrame:
    """Return the requests made by each host's scan, using pointer doubling for chains of any length.

    Each iteration starts with the ``page_no`` of a scan's first ``stride`` requests and, for every request, the
    ``target`` that is ``stride`` pages ahead. Following every pointer once doubles both. A request that
    is revisited in a cycle keeps its first page number.
    """
    join_keys = ["host", "request"]
    first_pages = requests.select(
        "host", lit("").alias("request"), lit(1).alias("page_no")
    )
    links = requests.select(*join_keys, col("next_request").alias("target"))
    updates = first_pages.unionByName(links, allowMissingColumns=True)
    stride = 1
    while True:
        progress = Observation()
        state = updates.groupBy(*join_keys).agg(
            F.min("page_no").alias("page_no"), F.max("target").alias("target")
        )
        state = materialize(
            state.observe(progress, F.max("page_no").alias("furthest")), "chains"
        )
        reached = state.filter(col("page_no").isNotNull()).drop("target")
        if progress.get["furthest"] < stride:
            break
        pointers = state.dropna(subset="target").toDF(
            "host", "origin", "page_no", "request"
        )
        next_pages = pointers.select(
            *join_keys, (col("page_no") + stride).alias("page_no")
        ).dropna()
        links = pointers.join(state, join_keys).select(
            "host", col("origin").alias("request"), "target"
        )
        updates = reached.union(next_pages).unionByName(links, allowMissingColumns=True)
        stride *= 2
    page_counts = reached.groupBy("host").agg(F.max("page_no").alias("pages"))
    visits = join_null_safe(reached, page_counts, ["host"]).join(
        requests, join_keys, "left"
    )
    return visits.select("host", "page_no", "pages", "result")


def scan_listing(
    pages: DataFrame, small_host_max_responses: int = SMALL_HOST_MAX_RESPONSES
) -> DataFrame:
    """Return one row per request made by each host's scan, with its outcome. Hosts fail independently.

    ``pages`` is the output of ``parse_responses``. It is read twice, so materialize it first.
    """
    requests = _summarize_requests(pages)
    large_hosts = (
        pages.groupBy("host").count().filter(col("count") > small_host_max_responses)
    )
    if large_hosts.isEmpty():
        visits = _traverse_pages_in_array(requests)
    else:
        flagged = materialize(
            join_null_safe(requests, large_hosts, ["host"], "left"), "requests"
        )
        is_large_host = col("count").isNotNull()
        visits = _traverse_pages_in_array(flagged.filter(~is_large_host)).unionByName(
            _traverse_pages_by_doubling(flagged.filter(is_large_host))
        )
    result = col("result")
    is_cycle = (result.outcome == MORE) & (col("page_no") == col("pages"))
    return visits.select(
        "host",
        "page_no",
        "result.response_id",
        zeroifnull(result.attempts).alias("attempts"),
        when(is_cycle, LOOP)
        .otherwise(coalesce(result.outcome, lit(NO_RESPONSE)))
        .alias("outcome"),
        "result.item_count",
    )
