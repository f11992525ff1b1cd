"""Date and time column expressions.

Period filters are written as half-open ranges on the raw timestamp column
(``start <= ts < next start``) rather than ``year(ts) = y``: a range on the
bare column reaches the Parquet scan as a pushed filter and can prune row
groups and partitions, a function of the column cannot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-free timestamp literal (the tables store ``timestamp_ntz``)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def period_bounds(year: int, month: int | None = None) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a calendar month (or year) and of the next one."""
    if month is None:
        return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    start = dt.datetime(year, month, 1)
    nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, nxt


def in_period(ts: Column | str, year: int, month: int | None = None) -> Column:
    """``ts`` falls in the calendar month (or the whole year when month is None)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    start, nxt = period_bounds(year, month)
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(nxt))


def before_end_of_day(ts: Column | str, day: dt.date) -> Column:
    """``ts`` is before the first instant of the day after ``day``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts < ntz_literal(day + dt.timedelta(days=1))


def end_of_day(day: dt.date) -> Column:
    """First instant of the following day, the exclusive end of ``day``."""
    return ntz_literal(day + dt.timedelta(days=1))


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """A date argument, defaulting to today's date."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def is_anniversary(date_col: Column | str, as_of: dt.date) -> Column:
    """The date has the month and day of ``as_of``.

    Someone born on 29 February matches only when ``as_of`` is 29 February;
    a null date never matches.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.month(d) == F.lit(as_of.month)) & (F.dayofmonth(d) == F.lit(as_of.day))


def whole_years(birth: Column | str, as_of: dt.date) -> Column:
    """Whole years completed between ``birth`` and ``as_of``."""
    b = F.col(birth) if isinstance(birth, str) else birth
    before_birthday = (F.lit(as_of.month) < F.month(b)) | (
        (F.lit(as_of.month) == F.month(b)) & (F.lit(as_of.day) < F.dayofmonth(b)))
    return (F.lit(as_of.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def year_month(ts: Column | str) -> list[Column]:
    """``year`` and ``month`` columns of a timestamp, as ints."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return [F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month")]
