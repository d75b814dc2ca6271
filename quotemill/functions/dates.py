"""Period keys and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def year_label(year: Column) -> Column:
    """Format a year as a four-digit string. Group by the numeric year first, then apply this."""
    return F.lpad(year.cast("string"), 4, "0")


def month_label(day: Column) -> Column:
    """Format a date as a yyyy-MM string."""
    return F.substring(day.cast("string"), 1, 7)


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive calendar months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def week_number(day: Column | str) -> Column:
    """Return the number of Monday-to-Sunday weeks since the week of 1970-01-01 (a Thursday)."""
    return F.floor((F.unix_date(day) + 3) / 7)


def shift_month_end(day: Column | str, months: Column | str | int) -> Column:
    """Add ``months`` to ``day`` and return the last day of the resulting month."""
    return F.last_day(F.add_months(day, months))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
