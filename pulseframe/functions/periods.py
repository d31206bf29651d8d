"""Period and window bounds, turned into literal dates on the driver.

Bounds are computed before the plan is built, so a date filter on a partitioned
table prunes partitions and reaches the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

# Period tokens accepted by a time-series request: days, weeks, months, years, or all data.
PERIODS = ["1d", "7d", "30d", "1w", "1m", "3m", "6m", "1y", "max"]


def as_date(value: dt.date | str) -> dt.date:
    """A date object, or ``yyyy-M-d`` text (month and day may be unpadded)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    year, month, day = (int(part) for part in str(value).strip().split("-"))
    return dt.date(year, month, day)


def _minus_months(base: dt.date, months: int) -> dt.date:
    """The same day of an earlier month, or that month's last day if it is shorter."""
    index = base.year * 12 + (base.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(base.day, calendar.monthrange(year, month)[1])
    return dt.date(year, month, day)


def period_bounds(base_date: dt.date | str, period: str) -> tuple[dt.date | None, dt.date]:
    """Inclusive (start, end) of a period ending at ``base_date``.

    ``Nd`` and ``Nw`` cover the N days (7N days) ending at base; ``Nm`` and ``Ny``
    start the day after base minus N months (12N months); ``max`` has no start.
    """
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; known are {', '.join(PERIODS)}")
    base = as_date(base_date)
    if period == "max":
        return None, base
    n, unit = int(period[:-1]), period[-1]
    if unit == "d":
        return base - dt.timedelta(days=n - 1), base
    if unit == "w":
        return base - dt.timedelta(days=7 * n - 1), base
    months = n if unit == "m" else 12 * n
    return _minus_months(base, months) + dt.timedelta(days=1), base


def request_bounds(
    base_date: dt.date | str, period: str | None = None, end_date: dt.date | str | None = None
) -> tuple[dt.date | None, dt.date]:
    """Bounds of a time-series request: exactly one of ``period`` or ``end_date``.

    Giving both or neither raises ``TypeError``, an unknown period ``ValueError``.  An end
    before the base date is a range without days.
    """
    if period and end_date:
        raise TypeError(f"period={period!r} and end_date={end_date!r} exclude each other")
    if end_date:
        return as_date(base_date), as_date(end_date)
    if not period:
        raise TypeError("a time series needs a period or an end_date")
    return period_bounds(base_date, period)


def body_log_bounds(
    base_date: dt.date | str, period: str | None = None, end_date: dt.date | str | None = None
) -> tuple[dt.date | None, dt.date]:
    """Bounds of a body-log slice: one day alone, a period, or a date range (not both)."""
    if period and end_date:
        raise ValueError(f"period={period!r} and end_date={end_date!r} exclude each other")
    if period:
        return period_bounds(base_date, period)
    if end_date:
        return request_bounds(base_date, end_date=end_date)
    day = as_date(base_date)
    return day, day


def default_load_window(as_of: dt.date | str, days_back: int = 8) -> tuple[dt.date, dt.date]:
    """The loader's default window: ``as_of`` minus 8 days through yesterday, both inclusive."""
    day = as_date(as_of)
    return day - dt.timedelta(days=days_back), day - dt.timedelta(days=1)
