"""Turning a year, month or day given as text into a half-open time range.

The source system selected a day by matching the text of a timestamp against a prefix,
so ``2017-01`` meant the whole month. Here the prefix is validated and turned into
``[start, end)`` bounds on the timestamp itself, which Parquet and JDBC sources can use
to skip data, instead of casting every timestamp to text.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX = re.compile(r"^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?$")


def prefix_range(prefix: str) -> tuple[dt.datetime, dt.datetime]:
    """Return the first instant of `prefix` and the first instant after it.

    Accepts ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``; anything else raises ValueError.
    """
    m = _PREFIX.match(prefix.strip()) if isinstance(prefix, str) else None
    if m is None or prefix != prefix.strip():
        raise ValueError(f"not a year, month or day: {prefix!r}")
    year, month, day = int(m.group(1)), m.group(2), m.group(3)
    try:
        if month is None:
            return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
        mo = int(month)
        if day is None:
            start = dt.datetime(year, mo, 1)
            end = dt.datetime(year + (mo == 12), mo % 12 + 1, 1)
            return start, end
        start = dt.datetime(year, mo, int(day))
        return start, start + dt.timedelta(days=1)
    except ValueError as exc:
        raise ValueError(f"not a valid date: {prefix!r}") from exc


def day_range(day: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """Bounds of one calendar day given as a date or ``YYYY-MM-DD`` text."""
    if isinstance(day, dt.date):
        day = day.isoformat()
    if len(day) != 10:
        raise ValueError(f"not a day: {day!r}")
    return prefix_range(day)


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_range(ts: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end``; NULL times are never inside."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ntz(start)) & (c < ntz(end))


def day_slice(df: DataFrame, time_column: str, prefix: str) -> DataFrame:
    """Rows of `df` whose `time_column` lies in the year, month or day `prefix`."""
    start, end = prefix_range(prefix)
    return df.where(in_range(time_column, start, end))


def day_row_count(df: DataFrame, time_column: str, prefix: str) -> DataFrame:
    """One row, ``row_count``: how many rows of `df` fall in the prefix, repeats included."""
    return day_slice(df, time_column, prefix).agg(F.count(F.lit(1)).alias("row_count"))


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from `start` to `end` (both TIMESTAMP_NTZ)."""
    return F.timestamp_diff("MICROSECOND", start, end)


# DuckDB statements of the default day_slice (latest month) and day_row_count (latest day)
# over request_log.
LATEST_MONTH_SLICE_SQL = """
SELECT * FROM request_log
WHERE created_at >= date_trunc('month', (SELECT max(created_at) FROM request_log))
  AND created_at < date_trunc('month', (SELECT max(created_at) FROM request_log)) + INTERVAL 1 MONTH
"""

LATEST_DAY_COUNT_SQL = """
SELECT COUNT(*) AS row_count FROM request_log
WHERE created_at >= date_trunc('day', (SELECT max(created_at) FROM request_log))
  AND created_at < date_trunc('day', (SELECT max(created_at) FROM request_log)) + INTERVAL 1 DAY
"""
