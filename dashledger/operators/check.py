"""The daily check: how many new dashboards each tier has.

It keeps no state, so it is a record of every day, also of days on which an alert stays silent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from dashledger.functions.times import utc_date, within_days
from dashledger.operators.calendar import build_date_range
from dashledger.vocabulary import ACTIVE, DEV, OK, PRODUCTION, SIT, TEST, TRIGGERED


@dataclass(frozen=True)
class TierCheck:
    """Message settings for one tier's check."""

    tier: str
    prefix: str
    advice: str

    @property
    def column(self) -> str:
        """The name of this tier's count column."""
        return f"{self.tier.lower()}_count"


# Tiers to check, in report order.
TIER_CHECKS = (
    TierCheck(
        SIT,
        "[SIT-DEPRECATED]",
        "SIT is due for retirement: move these dashboards to a workspace that stays.",
    ),
    TierCheck(
        TEST, "[TEST]", "For information only: dashboards were added for testing."
    ),
    TierCheck(DEV, "[DEV]", "For information only: dashboards are being developed."),
    TierCheck(
        PRODUCTION, "[PROD]", "Each of these dashboards needs a compliance review."
    ),
)


def is_active() -> Column:
    """Return whether an inventory row is an active dashboard."""
    return col("lifecycle_status") == ACTIVE


def filter_new_dashboards(inventory: DataFrame, run_date: date) -> DataFrame:
    """Return active dashboards inserted into the inventory on a UTC date, regardless of their creation time."""
    return inventory.filter(
        is_active() & within_days("seed_timestamp", run_date, run_date)
    )


def count_active_by_tier(checks: Sequence[TierCheck]) -> list[Column]:
    """Return aggregates that count the active rows of each tier in a single pass."""
    tier = col("workspace_environment")
    return [
        count_if(is_active() & (tier == check.tier)).alias(check.column)
        for check in checks
    ]


def format_check_summary(checks: Sequence[TierCheck]) -> Column:
    """From the counts of ``count_new``: ``OK``, or a line such as ``TRIGGERED: SIT=2, Dev=1``."""
    parts = [
        when(col(c.column) > 0, concat(lit(f"{c.tier}="), col(c.column)))
        for c in checks
    ]
    counts_text = concat_ws(", ", *parts)
    return (
        when(counts_text == "", OK)
        .otherwise(concat(lit(f"{TRIGGERED}: "), counts_text))
        .alias("summary")
    )


def _build_tier_message(check_order: int, check: TierCheck) -> Column:
    count = col(check.column)
    message = concat(
        lit(f"{check.prefix} "), count, lit(f" new dashboard(s) in {check.tier}")
    )
    return struct(
        lit(check_order).alias("check_order"),
        lit(check.tier).alias("workspace_environment"),
        count.alias("new_count"),
        when(count > 0, message)
        .otherwise(f"No new dashboards in {check.tier}")
        .alias("message"),
        when(count > 0, check.advice).alias("advice"),
    )


def build_tier_messages(
    inventory: DataFrame, run_date: date, checks: Sequence[TierCheck] = TIER_CHECKS
) -> DataFrame:
    """Return one row per tier for ``run_date``, with its count, message, advice and the overall summary."""
    messages = array(
        *(
            _build_tier_message(check_order, check)
            for check_order, check in enumerate(checks, 1)
        )
    )
    counts = filter_new_dashboards(inventory, run_date).agg(
        *count_active_by_tier(checks)
    )
    return counts.select(inline(messages), format_check_summary(checks))


def check_history(
    inventory: DataFrame, checks: Sequence[TierCheck] = TIER_CHECKS
) -> DataFrame:
    """Return counts and a summary for every day from the first insert to the last, using each row's current state."""
    inserts = inventory.withColumn("run_date", utc_date("seed_timestamp"))
    date_spine = build_date_range(inserts, "run_date").select(
        explode("days").alias("run_date")
    )
    counts = inserts.groupBy("run_date").agg(*count_active_by_tier(checks))
    return (
        date_spine.join(counts, "run_date", "left")
        .fillna(0)
        .select("*", format_check_summary(checks))
    )
