"""Helpers for UTC dates and epoch seconds, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# None matches rows with a null date.
Days = Collection[date | None]

# Start and end dates, both inclusive.
DayRange = tuple[date, date]


def list_days(date_range: DayRange) -> list[date]:
    """List every date in an inclusive range."""
    start_date, end_date = date_range
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def _is_epoch_in_date_range(
    epoch_s: Column, start_date: date, end_date: date
) -> Column:
    start = _to_epoch_day(start_date)
    end = _to_epoch_day(end_date) + 1
    return (epoch_s >= float(start * SECONDS_PER_DAY)) & (
        epoch_s < float(end * SECONDS_PER_DAY)
    )


def utc_day(epoch_col: str = "epoch_s") -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    seconds = F.col(epoch_col)
    day = F.date_from_unix_date(F.floor(F.floor(seconds) / SECONDS_PER_DAY).cast("int"))
    return F.when(_is_epoch_in_date_range(seconds, date.min, date.max), day)


def midnight_epoch(day: Column | str) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def is_date_in_days(day: Column, days: Days) -> Column:
    """Check whether a date is in ``days``."""
    in_days = F.unix_date(day).isin([_to_epoch_day(d) for d in days if d])
    return in_days | day.isNull() if None in days else in_days


def is_epoch_in_days(days: Days, epoch_col: str = "epoch_s") -> Column:
    """Check whether epoch seconds fall on any of ``days``, with a range for predicate pushdown."""
    in_days = is_date_in_days(utc_day(epoch_col), days)
    if not days or None in days:
        return in_days
    return _is_epoch_in_date_range(F.col(epoch_col), min(days), max(days)) & in_days
