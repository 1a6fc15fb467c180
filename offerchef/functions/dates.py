"""Date helpers that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    unix_seconds,
    weekday,
)

_SECONDS_PER_DAY = 86_400


def parse_day(day: date | str) -> date:
    """Parse a run date given as a date or a ``yyyy-MM-dd`` string."""
    try:
        return datetime.strptime(str(day), "%Y-%m-%d").date()
    except ValueError:
        raise ValueError(
            f"{day!r} is not a calendar day in the form yyyy-MM-dd"
        ) from None


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))
