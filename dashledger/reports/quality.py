"""Data quality reports for the job inputs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from dashledger.functions.times import DAY, micros_between, utc_date
from dashledger.operators.audit import get_change_events
from dashledger.operators.listing import extract_response_items
from dashledger.operators.paging import MAX_ATTEMPTS, get_consumed_attempts
from dashledger.operators.workspaces import with_tier
from dashledger.schemas import WORKSPACE_COLUMNS
from dashledger.sources.scratch import materialize
from dashledger.vocabulary import (
    ACTIVE,
    API_SEED,
    AUDIT_LOG,
    KEY,
    NAMED_TIERS,
    SIT,
    TRASHED,
    UNCLASSIFIED,
)

# A sync sets insert-only columns on insert, and write-once columns only while they are still null.
_INSERT_ONLY_COLUMNS = ("create_time", "first_seen_date", "source", "seed_timestamp")
_WRITE_ONCE_COLUMNS = ("creator_user_name", *WORKSPACE_COLUMNS)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _count_conditions(conditions: Mapping[str, Column]) -> list[Column]:
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def audit_log_faults(audit: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Count distinct change events, duplicate rows and failures of each quality check, per day and action."""
    lag = micros_between("event_time", "delivered_at")
    quality_flags = {
        "no_dashboard_id": col(KEY).isNull(),
        "no_email": col("user_email").isNull(),
        "no_workspace_id": col("workspace_id").isNull(),
        "delivered_late": lag > DAY,
        "delivered_early": lag < 0,
    }
    group_columns = ["event_date", "action_name", "workspace_id"]
    events = (
        get_change_events(audit)
        .withColumns(quality_flags)
        .groupBy("event_id", *group_columns, *quality_flags)
        .count()
    )
    per_workspace = events.groupBy(*group_columns).agg(
        count("*").alias("event_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        *_count_conditions({name: col(name) for name in quality_flags}),
    )
    is_unknown_workspace = (
        col("workspace_id").isNotNull() & col("workspace_environment").isNull()
    )
    return (
        with_tier(per_workspace, workspaces)
        .withColumn(
            "unknown_workspace",
            when(is_unknown_workspace, col("event_count")).otherwise(0),
        )
        .groupBy("event_date", "action_name")
        .agg(
            *_sum_columns(
                "event_count",
                "repeated_rows",
                "no_dashboard_id",
                "no_email",
                "no_workspace_id",
            ),
            *_sum_columns("unknown_workspace", "delivered_late", "delivered_early"),
        )
    )


def listing_faults(responses: DataFrame) -> DataFrame:
    """Count listed items, missing and duplicate IDs, IDs shared with other hosts, and unusable fields, per host."""
    null_checks = {
        "no_id": col(KEY).isNull(),
        "no_creator": col("creator_user_name").isNull(),
        "no_create_time": col("create_time").isNull(),
        "no_status": col("lifecycle_status").isNull(),
    }
    per_host_and_id = (
        extract_response_items(responses)
        .groupBy("host", KEY)
        .agg(count("*").alias("item_count"), *_count_conditions(null_checks))
    )
    per_host_and_id = materialize(per_host_and_id, "listed-ids")
    # Counting IDs unique to one host avoids a join on ID, which would be skewed by an ID listed on every host.
    hosts_per_id = (
        per_host_and_id.dropna(subset=KEY)
        .groupBy(KEY)
        .agg(F.min("host").alias("host"), count("*").alias("hosts"))
    )
    unshared_counts = (
        hosts_per_id.filter(col("hosts") == 1)
        .groupBy("host")
        .agg(count("*").alias("unshared_ids"))
    )
    per_host = per_host_and_id.groupBy("host").agg(
        *_sum_columns("item_count", *null_checks), count(KEY).alias("distinct_ids")
    )
    return per_host.join(unshared_counts, "host", "left").select(
        "host",
        "item_count",
        "no_id",
        "distinct_ids",
        (col("item_count") - col("no_id") - col("distinct_ids")).alias("repeated"),
        (col("distinct_ids") - zeroifnull("unshared_ids")).alias("shared_ids"),
        "no_creator",
        "no_create_time",
        "no_status",
    )


def throttling(responses: DataFrame) -> DataFrame:
    """Count total, rate-limited and retry-exhausted requests and sum the wait time in seconds, per host."""
    backoff_seconds = F.pow(2, col("attempt") - 1).cast("int")
    wait_seconds = when(
        col("throttled"), coalesce("retry_after", backoff_seconds)
    ).otherwise(0)
    is_first_attempt = col("attempt") == 1
    is_final_attempt = col("attempt") == MAX_ATTEMPTS
    request_conditions = {
        "requests": is_first_attempt,
        "throttled_requests": is_first_attempt & col("throttled"),
        "exhausted_requests": is_final_attempt & col("throttled"),
    }
    return (
        get_consumed_attempts(responses)
        .groupBy("host")
        .agg(
            *_count_conditions(request_conditions),
            F.sum(wait_seconds).alias("wait_seconds"),
        )
    )


def inventory_violations(inventory: DataFrame) -> DataFrame:
    """Return one row per constraint violation in the inventory. Parquet does not enforce these constraints."""

    def is_null_or_not_in(name: str, *allowed_values: str) -> Column:
        return col(name).isNull() | ~col(name).isin(*allowed_values)

    tier = col("workspace_environment")
    inserted_at = col("seed_timestamp")
    violation_conditions = {
        "bad_status": is_null_or_not_in("lifecycle_status", ACTIVE, TRASHED),
        "bad_source": is_null_or_not_in("source", API_SEED, AUDIT_LOG),
        "bad_tier": ~tier.isin(*NAMED_TIERS, UNCLASSIFIED),
        "sit_not_deprecated": (tier == SIT) & ~col("is_deprecated").eqNullSafe(True),
        "no_workspace": col("workspace_id").isNull() | tier.isNull(),
        "no_insert_time": inserted_at.isNull(),
        "first_seen_mismatch": inserted_at.isNotNull()
        & ~col("first_seen_date").eqNullSafe(utc_date(inserted_at)),
        "updated_before_created": col("update_time") < col("create_time"),
    }
    violations = array(
        *(when(condition, name) for name, condition in violation_conditions.items())
    )
    return inventory.select(KEY, explode(violations).alias("violation")).dropna(
        subset="violation"
    )


def impossible_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find differences between two inventory versions that a sync cannot cause, indicating manual edits or data loss."""

    def build_check(name: str, violation: str, condition: Column) -> Column:
        return struct(
            lit(name).alias("column_name"),
            when(condition, violation).alias("violation"),
        )

    def old_col(name: str) -> Column:
        return col(f"old.{name}")

    def new_col(name: str) -> Column:
        return col(f"new.{name}")

    def has_changed(name: str) -> Column:
        return new_col(KEY).isNotNull() & ~old_col(name).eqNullSafe(new_col(name))

    is_null_or_earlier = new_col("update_time").isNull() | (
        new_col("update_time") < old_col("update_time")
    )
    checks = array(
        build_check(KEY, "vanished", new_col(KEY).isNull()),
        *(
            build_check(name, "insert_only_changed", has_changed(name))
            for name in _INSERT_ONLY_COLUMNS
        ),
        *(
            build_check(
                name,
                "filled_value_changed",
                old_col(name).isNotNull() & has_changed(name),
            )
            for name in _WRITE_ONCE_COLUMNS
        ),
        build_check(
            "update_time", "moved_back", has_changed("update_time") & is_null_or_earlier
        ),
    )
    joined = before.alias("old").join(
        after.alias("new"), old_col(KEY) == new_col(KEY), "left"
    )
    return joined.select(old_col(KEY), inline(checks)).dropna(subset="violation")
