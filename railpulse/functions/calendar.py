"""Calendar rules: date keys, calendar parts, labels, weekends and holidays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dutch public holidays the calendar marks, as month-day: New Year's Day,
# King's Day, Liberation Day, Christmas Day and Boxing Day.
DUTCH_HOLIDAYS = ["01-01", "04-27", "05-05", "12-25", "12-26"]
LOCAL_TIME_ZONE = "Europe/Amsterdam"


def date_key(d: Column) -> Column:
    """The date as a yyyymmdd integer, e.g. 20240131."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(d: Column) -> Column:
    """'YYYY-MM' label of a date."""
    return F.date_format(d, "yyyy-MM")


def day_name(d: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year: the year of the Thursday of the date's week."""
    thursday = F.date_add(d, 4 - ((F.dayofweek(d) + 5) % 7 + 1))
    return F.year(thursday)


def holiday_flag(d: Column, days: list[str] | None = None) -> Column:
    return F.date_format(d, "MM-dd").isin(days or DUTCH_HOLIDAYS)


def local_wall_clock(ts: Column, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone``, in whole seconds and whatever the session zone."""
    seconds = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(ts))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit("1970-01-01").cast("timestamp_ntz") + seconds)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(local_wall_clock(ts, "UTC"))


def utc_midnight(d: Column) -> Column:
    """The instant 00:00 UTC of a date, as a session timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86_400)
