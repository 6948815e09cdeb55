"""Helpers for local dates, hours and durations.

Spark's calendar functions use the session time zone. These helpers operate on epoch microseconds
and take the time zone as an argument, so their results are independent of the session.
"""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from junctionflow.config import WINDOW_DURATION, TIME_ZONE

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_OF_DAY = range(24)

# JSON options for ISO-8601 timestamps in UTC. Spark's default format drops the microseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def local_midnight(day: date, zone: str = TIME_ZONE) -> datetime:
    """Return the start of a local day as a timezone-aware datetime."""
    return datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone))


def to_local_date(timestamp: datetime, zone: str = TIME_ZONE) -> date:
    """Convert a timezone-aware datetime to a local date."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} names no instant: give it a time zone")
    return timestamp.astimezone(ZoneInfo(zone)).date()


def days_between(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def within_days(
    time: str, start: date | None, end: date | None, zone: str = TIME_ZONE
) -> Column:
    """Test whether a timestamp is in an inclusive local date range; None leaves that end open.

    The raw column is compared with literals to allow predicate pushdown to Parquet and JDBC.
    """
    predicate = F.lit(True)
    if start is not None:
        predicate &= F.col(time) >= F.lit(local_midnight(start, zone))
    if end is not None:
        predicate &= F.col(time) < F.lit(local_midnight(end + DAY, zone))
    return predicate


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds; negative if `end` is before `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def shifted(time: Column | str, duration: timedelta) -> Column:
    """Add `duration` to a timestamp as elapsed time."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def floor_timestamp(
    time: Column | str, interval: timedelta = WINDOW_DURATION
) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(interval)))


def _local_epoch_micros(time: Column | str, zone: str) -> Column:
    """Return the wall-clock time in `zone` as microseconds since local 1970-01-01 00:00."""
    return F.unix_micros(F.from_utc_timestamp(time, zone))


def _micros_to_units(micros: Column, unit: timedelta) -> Column:
    return F.call_function("div", micros, F.lit(to_micros(unit))).cast("int")


def local_interval_index(
    time: Column | str, interval: timedelta, zone: str = TIME_ZONE
) -> Column:
    """Return the number of whole wall-clock intervals since 1970-01-01 00:00 in `zone`."""
    local_micros = _local_epoch_micros(time, zone)
    return _micros_to_units(
        local_micros - F.pmod(local_micros, to_micros(interval)), interval
    )


def local_day(time: Column | str, zone: str = TIME_ZONE) -> Column:
    """Return the local date."""
    return F.date_from_unix_date(local_interval_index(time, DAY, zone))


def local_hour(time: Column | str, zone: str = TIME_ZONE) -> Column:
    """Return the local hour of the day, 0 to 23."""
    return _micros_to_units(
        F.pmod(_local_epoch_micros(time, zone), to_micros(DAY)), HOUR
    )


def hour_start(time: Column | str, zone: str = TIME_ZONE) -> Column:
    """Truncate a timestamp to the local hour, which in some zones is not a whole UTC hour."""
    return F.timestamp_micros(
        F.unix_micros(time) - F.pmod(_local_epoch_micros(time, zone), to_micros(HOUR))
    )


def is_weekend(time: Column | str, zone: str = TIME_ZONE) -> Column:
    return F.weekday(local_day(time, zone)) >= 5


def format_local_time(
    time: Column | str, pattern: str, zone: str = TIME_ZONE
) -> Column:
    """Format a timestamp in `zone`, using `to_csv` because `date_format` takes no time zone."""
    return F.to_csv(F.struct(time), {"timestampFormat": pattern, "timeZone": zone})


def local_time_text(time: Column | str, zone: str = TIME_ZONE) -> Column:
    """Format local time with its UTC offset, like `2025-03-13 08:15:02.120000+05:30`.

    Fractional seconds have six digits and are omitted when zero.
    """
    return F.replace(
        format_local_time(time, "yyyy-MM-dd HH:mm:ss.SSSSSSxxxxx", zone),
        F.lit(".000000"),
    )
