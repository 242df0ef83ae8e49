"""Parse JSON listing pages into typed dashboard rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    try_variant_get,
    when,
)

from dashledger.functions.json_text import (
    elements_of,
    has_member,
    is_object,
    let,
    get_members,
    parse_object,
    parse_tagged,
    get_string,
    get_variant_string,
)
from dashledger.functions.times import parse_timestamp
from dashledger.vocabulary import ACTIVE, KEY

HTTP_OK = 200

# VARIANT distinguishes strings from numbers, and JSON nulls from missing keys. Timestamps need neither
# distinction, since only a string can match their format.
_ITEM_FIELDS = {
    KEY: "VARIANT",
    "creator": "VARIANT",
    "create_time": "STRING",
    "update_time": "STRING",
    "parent_path": "VARIANT",
    "lifecycle_status": "VARIANT",
}


def _build_item_struct(
    values: dict[str, Column], creator: Column, has_status: Column
) -> Column:
    """Build an item struct. A missing status defaults to ACTIVE, but an explicit null is preserved."""
    status = when(has_status, values["lifecycle_status"]).otherwise(ACTIVE)
    fields = {**values, "creator": creator, "lifecycle_status": status}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _parse_page_fast(body: Column) -> Column:
    """Parse ``items`` and ``token`` from a page that lists only objects and has no duplicate keys in nested values."""

    def parse_item(raw: Column) -> Column:
        values = {
            key: get_variant_string(raw[key]) if dtype == "VARIANT" else raw[key]
            for key, dtype in _ITEM_FIELDS.items()
        }
        creator = coalesce(
            try_variant_get(raw.creator, "$.user_name", "variant"), raw.creator
        )
        return when(
            raw.isNotNull(),
            _build_item_struct(
                values, get_variant_string(creator), raw.lifecycle_status.isNotNull()
            ),
        )

    def build_page(raw: Column) -> Column:
        items = transform(raw.dashboards, parse_item)
        token = get_variant_string(raw.next_page_token)
        return when(raw.isNotNull(), struct(items.alias("items"), token.alias("token")))

    item_schema = ", ".join(f"{name}: {dtype}" for name, dtype in _ITEM_FIELDS.items())
    return let(
        parse_object(
            body, f"dashboards: ARRAY<STRUCT<{item_schema}>>, next_page_token: VARIANT"
        ),
        build_page,
    )


def _parse_page_fallback(body: Column) -> Column:
    """Parse any object whose ``dashboards`` is an array, null or missing. Like ``_parse_page_fast``, but slower."""

    def parse_item(tagged: Column) -> Column:
        def build_item(raw: Column) -> Column:
            creator = get_string(
                coalesce(get_members(raw.creator, "user_name").user_name, raw.creator)
            )
            values = {name: get_string(raw[name]) for name in _ITEM_FIELDS}
            return _build_item_struct(
                values, creator, has_member(tagged, "lifecycle_status")
            )

        return when(
            is_object(tagged), let(get_members(tagged, *_ITEM_FIELDS), build_item)
        )

    def build_page(raw: Column) -> Column:
        items = transform(elements_of(raw.dashboards), parse_item)
        token = get_string(raw.next_page_token)
        is_valid_page = raw.isNotNull() & (
            raw.dashboards.isNull() | raw.dashboards.startswith("[")
        )
        return when(is_valid_page, struct(items.alias("items"), token.alias("token")))

    return let(
        get_members(parse_tagged(body), "dashboards", "next_page_token"), build_page
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` once and replace it with ``items``, ``item_count`` and ``next_token``.

    Only successful responses are parsed. Non-object array elements become null items, and ``item_count`` is null
    unless the body is an object that lists only objects.
    """
    body = col("body")
    items = col("items")
    token = col("token")
    page = when(
        col("http_status") == HTTP_OK,
        coalesce(_parse_page_fast(body), _parse_page_fallback(body)),
    )
    # Using explode stops the optimizer from inlining the parsing expression into every downstream filter.
    parsed = responses.withColumn("page", explode(array(page))).select("*", "page.*")
    is_well_formed = col("page").isNotNull() & ~exists(items, isnull).eqNullSafe(True)
    return parsed.select(
        *responses.drop("body").columns,
        items,
        when(is_well_formed, coalesce(array_size(items), lit(0))).alias("item_count"),
        when(token != "", token).alias("next_token"),
    )


def explode_listing(pages: DataFrame) -> DataFrame:
    """Explode each parsed page's ``items`` into one row per object, with ``item`` and a 1-based ``item_no``."""
    page_columns = pages.drop("items").columns
    items = pages.select(*page_columns, posexplode("items").alias("position", "item"))
    return items.filter(col("item").isNotNull()).select(
        *page_columns, (col("position") + 1).alias("item_no"), "item"
    )


def normalize_listing(items: DataFrame) -> DataFrame:
    """Flatten ``item`` into typed columns. Non-string values and invalid timestamps become null.

    In the source JSON, the creator may be an object with a ``user_name`` or a plain string.
    """
    item = col("item")
    return items.select(
        *items.drop("item").columns,
        f"item.{KEY}",
        item.creator.alias("creator_user_name"),
        parse_timestamp(item.create_time).alias("create_time"),
        parse_timestamp(item.update_time).alias("update_time"),
        "item.parent_path",
        "item.lifecycle_status",
    )


def extract_page_items(pages: DataFrame) -> DataFrame:
    """Extract typed items from parsed responses, including responses that a scan never reaches."""
    return normalize_listing(
        explode_listing(pages.select("host", "response_id", "items"))
    )


def extract_response_items(responses: DataFrame) -> DataFrame:
    """Extract typed items from every successful response."""
    return extract_page_items(
        parse_responses(responses.filter(col("http_status") == HTTP_OK))
    )


def find_malformed_pages(pages: DataFrame) -> DataFrame:
    """Return parsed responses with a successful status but a malformed body."""
    malformed = pages.filter(
        (col("http_status") == HTTP_OK) & col("item_count").isNull()
    )
    return malformed.drop("items", "item_count", "next_token")
