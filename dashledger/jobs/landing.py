"""Extract dashboard events from the raw audit log into a flat table partitioned by day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dashledger.operators.audit import (
    filter_events_by_date,
    get_tracked_events,
    unidentified_events,
)
from dashledger.schemas import LANDED_EVENTS_SCHEMA
from dashledger.sources.tables import DailyPartitionedTable
from dashledger.sources.versions import QUARANTINE, Version


def get_landing_table(spark: SparkSession, path: str) -> DailyPartitionedTable:
    """Return the table that ``land_events`` writes to."""
    return DailyPartitionedTable(spark, path, LANDED_EVENTS_SCHEMA)


def land_events(
    path: str, audit_df: DataFrame, date_range: tuple[date, date] | None = None
) -> Version:
    """Write deduplicated tracked events to the landing table, for the whole log or an inclusive date range.

    Partitions in the requested range are overwritten, even if they are now empty. A run over the whole log preserves
    partitions for days that are no longer in the log. Change events without a dashboard id go to ``quarantine``.
    """
    table = get_landing_table(audit_df.sparkSession, path)
    if date_range:
        audit_df = filter_events_by_date(audit_df, *date_range)
    with table.publish("land") as draft:
        draft.report["days"] = date_range and [str(day) for day in date_range]
        draft.set_aside(QUARANTINE, unidentified_events(audit_df).distinct())
        draft.write(
            get_tracked_events(audit_df).select(*LANDED_EVENTS_SCHEMA.names).distinct()
        )
    return draft.version
