"""Approximate aggregations using sketches, whose size stays bounded as the audit log grows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    date_sub,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    spark_partition_id,
    weekday,
)

from dashledger.functions.times import seconds_between
from dashledger.operators.audit import get_tracked_events
from dashledger.operators.workspaces import with_tier
from dashledger.vocabulary import KEY, UNKNOWN

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# Pre-aggregate task sketches into this many groups, so that no single task merges a sketch from every other task.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def distinct_editors(audit: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Estimate distinct editors and edited dashboards per tier and week; a null week marks the all-time total.

    All-time totals come from merging the weekly sketches, so the log is scanned once. Edits are deduplicated
    before the tier lookup, so a bot that repeatedly saves one dashboard cannot skew the join.
    """

    def build_sketch(value: Column) -> Column:
        # HLL sketches ignore empty strings, so prefix every value to count them too.
        return hll_sketch_agg(concat(lit("="), value), _HLL_BITS)

    def estimate_distinct(name: str) -> Column:
        # A sketch's own estimate depends on input order; the estimate of a union does not.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(name)

    week_start = date_sub("event_date", weekday("event_date")).alias("week_start")
    edits = (
        get_tracked_events(audit)
        .select("workspace_id", week_start, "user_email", KEY)
        .distinct()
    )
    weekly_sketches = (
        with_tier(edits, workspaces, UNKNOWN)
        .select(
            "workspace_environment", "week_start", _merge_group(), "user_email", KEY
        )
        .groupBy("workspace_environment", "week_start", "merge_group")
        .agg(
            build_sketch(lower("user_email")).alias("editors"),
            build_sketch(col(KEY)).alias("dashboards"),
        )
    )
    period_sketches = weekly_sketches.withColumn(
        "week_start", explode(array("week_start", lit(None)))
    )
    return period_sketches.groupBy("workspace_environment", "week_start").agg(
        estimate_distinct("editors"), estimate_distinct("dashboards")
    )


def delivery_lag(audit: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of event delivery lag in seconds, per action."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    lag = seconds_between("event_time", "delivered_at").alias("lag")
    events = get_tracked_events(audit).select("event_id", "action_name", lag).distinct()
    estimates = percentile_approx("lag", list(quantiles.values()), _RANK_ACCURACY)
    return events.groupBy("action_name").agg(
        count("*").alias("event_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max("lag").alias("max_seconds"),
    )


def heavy_hitters(audit: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the dashboards, workspaces and users that account for at least ``min_share`` of the sync's input rows.

    Values below half the threshold are never reported, and count error is at most a quarter of the threshold. Only
    frequent-item sketches are shuffled, never the raw values.
    """
    # A sketch's count error is less than 3.5 / max_items_tracked of the total row count.
    max_items_tracked = int(16 / min_share)
    key_columns = {
        "dashboard": KEY,
        "workspace": "workspace_text",
        "user": "user_email",
    }
    key_values = get_tracked_events(audit).select(
        _merge_group(), *(col(c).alias(kind) for kind, c in key_columns.items())
    )
    partial_sketches = (
        key_values.unpivot("merge_group", list(key_columns), "kind", "value")
        .groupBy("kind", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    top_k = partial_sketches.groupBy("kind").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {int(2 / min_share)})"
        ).alias("leaders"),
        F.sum("rows").alias("total_rows"),
    )
    candidates = top_k.select(
        "kind", inline("leaders").alias("key_value", "estimated_rows"), "total_rows"
    )
    is_heavy_hitter = col("estimated_rows") >= col("total_rows") * min_share * 0.75
    return candidates.filter(col("key_value").isNotNull() & is_heavy_hitter)
