"""Date and time column functions.

Every function maps columns to a column with built-in expressions, so it stays
inside whole-stage code generation.  Sleep times are wall-clock ``timestamp_ntz``
values: the session time zone never moves a bedtime across the 08:00 cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates written as year-month-day; month and day may be unpadded (2025-3-7).
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Clock times of a day, seconds included.
_CLOCK_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# The hour below which a bedtime counts as belonging to the previous evening.
BEDTIME_WRAP_HOUR = 8


def parse_date_text(text: Column) -> Column:
    """Text ``yyyy-M-d`` (padded or not) to a date; anything else gives NULL."""
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def parse_wall_clock(text: Column) -> Column:
    """Local ``yyyy-MM-ddTHH:mm:ss[.SSS]`` text to a zone-less timestamp; unreadable gives NULL."""
    return text.try_cast("timestamp_ntz")


def decimal_hour(ts: Column) -> Column:
    """Hour plus minute / 60 of a timestamp; seconds are dropped."""
    return F.hour(ts) + F.minute(ts) / F.lit(60.0)


def wrapped_bedtime(ts: Column, wrap_hour: int = BEDTIME_WRAP_HOUR) -> Column:
    """Decimal hour, plus 24 when the hour is below ``wrap_hour``: bedtimes fall in [8, 32)."""
    return F.when(F.hour(ts) < wrap_hour, decimal_hour(ts) + 24).otherwise(decimal_hour(ts))


def clock_label(hours: Column) -> Column:
    """Axis label of a wrapped hour: hours above 23 lose 24, then ``:00`` is appended (26 -> 2:00)."""
    h = F.floor(hours).cast("int")
    return F.format_string("%d:00", F.when(h > 23, h - 24).otherwise(h))


def minute_of_day(time_text: Column) -> Column:
    """``HH:mm:ss`` text to hour * 60 + minute; seconds are ignored, unreadable gives NULL."""
    hour = F.substring_index(time_text, ":", 1).try_cast("int")
    minute = F.substring_index(F.substring_index(time_text, ":", 2), ":", -1).try_cast("int")
    return F.when(F.instr(time_text, ":") > 0, hour * 60 + minute)


def is_clock_time(time_text: Column) -> Column:
    """Whether text is a time of day written as ``HH:mm:ss``."""
    return time_text.rlike(_CLOCK_TEXT) & (F.length(time_text) == 8)


def hours_after(ts: Column, date: Column) -> Column:
    """Hours from midnight at the start of ``date`` to a wall-clock timestamp; negative before it."""
    whole = F.datediff(F.to_date(ts), date) * 24 + F.hour(ts)
    return whole + F.minute(ts) / F.lit(60.0) + F.extract(F.lit("SECOND"), ts).cast("double") / 3600


def start_of_day(date: Column, zone: Column) -> Column:
    """The first instant of a date in a named time zone; NULL for a zone that is not known."""
    zero = F.lit(0)
    return F.try_make_timestamp_ltz(F.year(date), F.month(date), F.day(date), zero, zero, zero, zone)


def moment(date: Column, time_text: Column) -> Column:
    """Wall-clock moment of a date at its ``HH:mm:ss`` text; text that is no such clock time gives NULL."""
    seconds = (
        F.substring(time_text, 1, 2).cast("int") * 3600
        + F.substring(time_text, 4, 2).cast("int") * 60
        + F.substring(time_text, 7, 2).cast("int")
    )
    start = date.cast("timestamp_ntz")
    return F.when(is_clock_time(time_text), F.timestamp_add("SECOND", seconds, start))


def format_minute_of_day(minutes: Column) -> Column:
    """Minute of day to ``HH:mm:00`` text."""
    return F.format_string("%02d:%02d:00", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def iso_date(d: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(d, "yyyy-MM-dd")


def month_abbreviation(d: Column) -> Column:
    """Short English month name of a date (``Jan``)."""
    return F.date_format(d, "MMM")


def hour_minute(ts: Column) -> Column:
    """``HH:mm`` text of a timestamp."""
    return F.date_format(ts, "HH:mm")


def week_start(d: Column) -> Column:
    """The Monday that starts the calendar week of a date."""
    return F.date_trunc("week", d).cast("date")
