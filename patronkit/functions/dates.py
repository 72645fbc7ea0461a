"""Date arithmetic and parsing, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of spreadsheet serial dates.
SPREADSHEET_EPOCH = date(1899, 12, 30)

_FRIDAY = 4
_TIMESTAMP_TEXT = r"\A\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def month_start(day: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def snapshot_day(day: Column) -> Column:
    """Return the snapshot date, which is the last weekday (Monday to Friday) of the month."""
    month_end = F.last_day(day)
    return F.date_sub(month_end, F.greatest(F.weekday(month_end) - _FRIDAY, F.lit(0)))


def weekday_name(day: Column) -> Column:
    """Return the full English weekday name, such as ``Friday``."""
    return F.date_format(day, "EEEE")


def month_name(day: Column) -> Column:
    """Return the full English month name, such as ``October``."""
    return F.date_format(day, "MMMM")


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Explode an inclusive date range into one row per day."""
    return F.explode(F.sequence(start_date, end_date))


def is_open_on(closed_date: Column, day: Column | date) -> Column:
    """Check whether an account is still open at the end of ``day``."""
    return closed_date.isNull() | (closed_date > day)


def serial_to_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, dropping the time; null if invalid."""
    days = F.floor(serial.try_cast("decimal(38, 20)"))
    is_in_range = days.between(
        (date.min - SPREADSHEET_EPOCH).days, (date.max - SPREADSHEET_EPOCH).days
    )
    return F.when(
        is_in_range, F.date_add(F.lit(SPREADSHEET_EPOCH), days.try_cast("int"))
    )


def day_of_timestamp_text(text: Column) -> Column:
    """Parse the date from a ``yyyy-MM-dd HH:mm:ss`` string; null if invalid."""
    return F.when(
        text.rlike(_TIMESTAMP_TEXT), F.substring(text, 1, 10).try_cast("date")
    )
