"""Helpers for calendar days, process dates and trailing windows, all in UTC."""

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from barledger.schemas import DATE, TIMESTAMP_NTZ

_SECONDS_PER_DAY = 86_400
_DATE_PATTERN = r"(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def utc_wall_time(instant: Column) -> Column:
    """Convert `instant` to UTC wall-clock time. A plain cast would use the session time zone."""
    epoch = F.lit("1970-01-01").cast(TIMESTAMP_NTZ)
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(instant: Column, interval: timedelta) -> Column:
    """Return the index of the time bucket containing `instant`, counted from the Unix epoch."""
    if interval <= timedelta(0) or interval.microseconds:
        raise ValueError(f"{interval} is not a positive whole number of seconds")
    return F.floor(F.unix_seconds(instant) / interval.total_seconds())


def utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def day_end(day: Column) -> Column:
    """Return the exclusive end of a UTC day, i.e. the following midnight."""
    return F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * _SECONDS_PER_DAY)


def day_in_window(day: Column, as_of: date | Column, months: int = 12) -> Column:
    """Check whether `day` is in the trailing window `(as_of - months, as_of]`."""
    end_date = F.lit(as_of)
    return (day > F.add_months(end_date, -months)) & (day <= end_date)


def timestamp_in_window(
    instant: Column, as_of: date | Column, months: int = 12
) -> Column:
    """Like `day_in_window` on a timestamp's UTC day, as a range filter to allow file skipping."""
    end_date = F.lit(as_of)
    return (instant >= day_end(F.add_months(end_date, -months))) & (
        instant < day_end(end_date)
    )


def resolve_process_date(raw_date: Column, default: Column) -> Column:
    """Parse a date like 2023-07-09 or 2023-7-9. Return `default` if blank and null if invalid."""
    is_blank = F.coalesce(raw_date, F.lit("")) == ""
    is_well_formed = raw_date.rlike(rf"\A{_DATE_PATTERN}\z")
    return F.when(is_blank, default).when(is_well_formed, raw_date.try_cast(DATE))


def parse_date(raw_date: str | date) -> date:
    """Parse a job's date argument in the `resolve_process_date` format, raising if invalid."""
    match = re.fullmatch(_DATE_PATTERN, str(raw_date))
    if match is None:
        raise ValueError(f"{raw_date!r} is not a date like 2023-07-09")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"{raw_date!r} is not a real date") from error


def parse_date_or_today(raw_date: str | date | None) -> date:
    return parse_date(raw_date) if raw_date else datetime.now(timezone.utc).date()
