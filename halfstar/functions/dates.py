"""Convert Unix epoch seconds to UTC dates and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_datetime(seconds: Column) -> Column:
    """Return the UTC date and time as a ``TIMESTAMP_NTZ``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=seconds
    )


def utc_date(seconds: Column) -> Column:
    """Return the UTC date, computed arithmetically so the session time zone has no effect."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_year(seconds: Column) -> Column:
    """Return the UTC calendar year."""
    return F.year(utc_date(seconds))


def utc_week_start(seconds: Column) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    day = utc_date(seconds)
    return F.date_sub(day, F.weekday(day))
