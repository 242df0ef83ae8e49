"""Forecast the number of new dashboards per tier, to plan the reviews that alerts will trigger.

A forecast is the tier's recent level multiplied by its day-of-week seasonal weight. Bulk imports are
unpredictable, so counts far above their weekday's median are clipped before either component is estimated.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_diff,
    explode,
    least,
    lit,
    map_from_entries,
    median,
    sequence,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from dashledger.operators.audit import action_is, get_tracked_events
from dashledger.operators.workspaces import with_tier
from dashledger.vocabulary import CREATE, KEY, UNKNOWN

# Exponential decay half-lives, in days, for the level and the weekday weights. Both use the full history.
_LEVEL_HALF_LIFE = 7
_WEEKDAY_HALF_LIFE = 56

_TIER_COLUMN = "workspace_environment"


def count_daily_creates(audit: DataFrame, directory: DataFrame) -> DataFrame:
    """Count the distinct dashboards created (``actual``) per tier and day, omitting days with none."""
    creates = with_tier(
        get_tracked_events(audit).filter(action_is(CREATE)), directory, UNKNOWN
    )
    return creates.groupBy(_TIER_COLUMN, "event_date").agg(
        count_distinct(KEY).alias("actual")
    )


def _densify_series(
    daily_counts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per tier and day through ``last_day``, zero-filling gaps. Tiers without history are dropped."""
    tiers = daily_counts.groupBy(_TIER_COLUMN).agg(
        F.min("event_date").alias("began"),
        map_from_entries(collect_list(struct("event_date", "actual"))).alias("counts"),
    )
    days = sequence("began", lit(last_day))
    calendar = tiers.filter(col("began") < first_day).withColumn(
        "event_date", explode(days)
    )
    return calendar.select(
        _TIER_COLUMN,
        "event_date",
        zeroifnull(col("counts")[col("event_date")]).alias("actual"),
    )


def forecast_creates(
    audit: DataFrame, directory: DataFrame, first_day: date, days: int = 7
) -> DataFrame:
    """Return each tier's ``forecast`` for ``days`` days, using only earlier events, with ``actual`` counts to date."""
    series = _densify_series(
        count_daily_creates(audit, directory),
        first_day,
        first_day + timedelta(days=days - 1),
    )
    by_tier = Window.partitionBy(_TIER_COLUMN)
    by_weekday = Window.partitionBy(_TIER_COLUMN, weekday("event_date"))
    is_past = col("event_date") < first_day
    weekday_median = median(when(is_past, col("actual"))).over(by_weekday)
    # Allow for 20% growth plus two standard deviations of Poisson noise.
    upper_bound = weekday_median * 1.2 + sqrt(weekday_median + 1) * 2
    age_days = when(is_past, date_diff(lit(first_day), "event_date"))
    decay = F.pow(0.5, age_days / _LEVEL_HALF_LIFE)
    weekday_decay = F.pow(0.5, age_days / _WEEKDAY_HALF_LIFE)

    def weighted_mean(window: WindowSpec) -> Column:
        return try_divide(
            F.sum(weekday_decay * col("clipped")).over(window),
            F.sum(weekday_decay).over(window),
        )

    level = try_divide(
        F.sum(decay * col("clipped")).over(by_tier),
        F.sum(decay * col("weight")).over(by_tier),
    )
    return (
        series.withColumn("clipped", when(is_past, least("actual", upper_bound)))
        .withColumn(
            "weight", coalesce(weighted_mean(by_weekday), weighted_mean(by_tier))
        )
        .withColumn("forecast", zeroifnull(level * col("weight")))
        .filter(~is_past)
        .select(_TIER_COLUMN, "event_date", "actual", "forecast")
    )
