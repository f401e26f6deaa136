"""Date and time expressions. All are based on epoch time, so they use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from appgauge.clock import BUCKET_INTERVAL, DAY

MICROSECOND = timedelta(microseconds=1)


def slot_number(ts: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the epoch and `ts`."""
    return F.floor(F.unix_seconds(ts) / interval.total_seconds())


def slot_start(slot_index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the slot with the given index."""
    return F.timestamp_seconds(slot_index.cast("long") * int(interval.total_seconds()))


def bucket_start(
    ts: Column | str = "ts", interval: timedelta = BUCKET_INTERVAL
) -> Column:
    """Floor `ts` to a multiple of `interval`."""
    return slot_start(slot_number(ts, interval), interval)


def utc_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot_number(ts, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return slot_start(F.unix_date(day), DAY)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its ISO week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift `ts` by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(ts) + offset // MICROSECOND)


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / 1e6


def minute_of_day(ts: Column | str) -> Column:
    """Return the number of whole minutes since midnight UTC."""
    return F.pmod(slot_number(ts, timedelta(minutes=1)), F.lit(24 * 60))


def format_hour_minute(ts: Column | str) -> Column:
    """Format the UTC time of day as HH:mm."""
    minute = minute_of_day(ts)
    return F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm UTC` for display in messages."""
    return F.format_string(
        "%s %s UTC", utc_day(ts).cast("string"), format_hour_minute(ts)
    )
