"""Calendar expressions: date keys, parts, names, week numbers, labels and month bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """yyyymmdd as an integer, e.g. 20181201; NULL date gives NULL."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def day_of_week_sunday0(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(d) - 1


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(d).isin(1, 7)


def month_name(d: Column) -> Column:
    """Three-letter English month name, 'Jan'."""
    return F.date_format(d, "MMM")


def day_name(d: Column) -> Column:
    """Three-letter English day name, 'Mon'."""
    return F.date_format(d, "EEE")


def year_month(d: Column) -> Column:
    """'2018-12'."""
    return F.date_format(d, "yyyy-MM")


def quarter_label(d: Column) -> Column:
    """'Q4 2018'."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))


def month_first_day(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")))


def utc_month(ts: Column) -> Column:
    """First day of the instant's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")
