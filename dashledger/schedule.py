"""Daily job schedule. An external scheduler triggers the jobs, but their results depend on these times."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

# Local times of the daily sync and of the alerts that follow it.
SCHEDULE_TIMEZONE = "America/New_York"
SYNC_AT = time(8, 0, 46)
ALERTS_AT = time(8, 30)

# The first sync reads the audit log starting from this timestamp.
HISTORY_START = datetime(2025, 9, 5, tzinfo=UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, regardless of the system time zone."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def get_sync_times(start_date: date, end_date: date) -> list[datetime]:
    """Return the scheduled sync time in UTC for each day in an inclusive date range."""
    if end_date < start_date:
        raise ValueError(
            f"the last day {end_date} is before the first day {start_date}"
        )
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [
        as_utc(datetime.combine(day, SYNC_AT, ZoneInfo(SCHEDULE_TIMEZONE)))
        for day in days
    ]
