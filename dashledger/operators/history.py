"""Active and trashed intervals for each dashboard. The inventory stores only the current status."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    max_by,
    min_by,
    when,
)

from dashledger.functions.times import timestamp_literal
from dashledger.operators.audit import action_is
from dashledger.operators.ordering import (
    RANGE_PARTITION_ID,
    partition_by_range,
    sum_preceding,
)
from dashledger.sources.scratch import materialize
from dashledger.vocabulary import ACTIVE, KEY, TRASH, TRASHED


def build_status_intervals(events: DataFrame) -> DataFrame:
    """Build one interval per dashboard and consecutive run of a status in its tracked events; the last is open-ended.

    Automated clients can skew the log heavily toward one dashboard, so runs are computed within range partitions
    of the sorted events and then merged across partition boundaries.
    """
    partial_runs = materialize(_aggregate_runs_per_partition(events), "status-runs")
    numbered = partial_runs.join(
        _compute_interval_offsets(partial_runs), [KEY, RANGE_PARTITION_ID]
    ).withColumn("interval_no", (col("runs_before") + col("run_no")).cast("int"))
    # Each partial run contributes to its own interval and to the end time of the previous one.
    exploded = numbered.withColumn(
        "concerns", explode(array("interval_no", col("interval_no") - 1))
    )
    is_own_interval = col("concerns") == col("interval_no")
    return (
        exploded.filter(col("concerns") > 0)
        .groupBy(KEY, "concerns")
        .agg(
            when(bool_or(is_own_interval & col("trashed")), TRASHED)
            .otherwise(ACTIVE)
            .alias("lifecycle_status"),
            F.min(when(is_own_interval, col("start"))).alias("valid_from"),
            F.min(when(~is_own_interval, col("start"))).alias("valid_to"),
            F.sum(when(is_own_interval, col("events"))).alias("event_count"),
        )
        .withColumnRenamed("concerns", "interval_no")
    )


def _aggregate_runs_per_partition(events: DataFrame) -> DataFrame:
    events_by_time = events.groupBy(KEY, "event_time").agg(
        bool_or(action_is(TRASH)).alias("trashed"),
        count_distinct("event_id").alias("events"),
    )
    window = Window.partitionBy(KEY, RANGE_PARTITION_ID).orderBy("event_time")
    return (
        partition_by_range(events_by_time, [KEY, "event_time"])
        .withColumn(
            "opens_run", ~lag("trashed").over(window).eqNullSafe(col("trashed"))
        )
        .withColumn("run_no", count_if("opens_run").over(window))
        .groupBy(KEY, RANGE_PARTITION_ID, "run_no", "trashed")
        .agg(F.min("event_time").alias("start"), F.sum("events").alias("events"))
    )


def _compute_interval_offsets(partial_runs: DataFrame) -> DataFrame:
    """Count the intervals of each dashboard that precede its first run in each range partition."""
    partition_stats = partial_runs.groupBy(KEY, RANGE_PARTITION_ID).agg(
        count("*").alias("runs"),
        min_by("trashed", "run_no").alias("starts_trashed"),
        max_by("trashed", "run_no").alias("ends_trashed"),
    )
    prev_trashed = lag("ends_trashed").over(
        Window.partitionBy(KEY).orderBy(RANGE_PARTITION_ID)
    )
    flagged = partition_stats.withColumn(
        "continues", prev_trashed.eqNullSafe(col("starts_trashed")).cast("int")
    )
    runs_before = sum_preceding(
        col("runs") - col("continues"), [KEY], RANGE_PARTITION_ID
    ) - col("continues")
    return flagged.select(KEY, RANGE_PARTITION_ID, runs_before.alias("runs_before"))


def get_intervals_as_of(intervals: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each dashboard's interval as of ``timestamp``, omitting dashboards with no events by then."""
    as_of = timestamp_literal(timestamp)
    return intervals.filter(
        (col("valid_from") <= as_of)
        & (col("valid_to").isNull() | (col("valid_to") > as_of))
    )
