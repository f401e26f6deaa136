"""Logical run time for scheduled jobs.

Jobs never read the wall clock. Each takes its run time or run date as an argument, so past runs are
reproducible. The defaults below match the sample logs.
"""

from datetime import date, datetime, time, timedelta, timezone

DEFAULT_CLOCK = datetime(2024, 1, 26, 11, 20, tzinfo=timezone.utc)
DEFAULT_RUN_DATE = DEFAULT_CLOCK.date()

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
BUCKET_INTERVAL = timedelta(minutes=15)

# Delay from the start of a day until its reports are sent and its segments are loaded.
REPORT_DELAY = DAY + 11 * HOUR
LOAD_DELAY = DAY + 12 * HOUR


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, timezone.utc)


def start_of_week(day: date) -> date:
    """Return the Monday of the ISO week containing `day`."""
    return day - day.weekday() * DAY


def current_bucket_start(clock: datetime) -> datetime:
    """Return the start of the 15-minute bucket that is still open at `clock`."""
    clock = as_utc(clock)
    return clock - (clock - start_of_day(clock.date())) % BUCKET_INTERVAL
