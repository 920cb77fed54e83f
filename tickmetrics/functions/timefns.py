"""Time helpers that stay inside Spark expressions (no UDFs).

Buckets are fixed widths counted from 1970-01-01T00:00Z, computed on
microsecond integers so every width (1 s, 1 min, 5 min, 1 h, 15 s) floors
exactly, independent of the session time zone.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "us": 1,
    "microsecond": 1,
    "ms": 1_000,
    "millisecond": 1_000,
    "s": 1_000_000,
    "sec": 1_000_000,
    "second": 1_000_000,
    "m": 60_000_000,
    "min": 60_000_000,
    "minute": 60_000_000,
    "h": 3_600_000_000,
    "hour": 3_600_000_000,
    "d": 86_400_000_000,
    "day": 86_400_000_000,
}


def to_micros(width: str | int | float | _dt.timedelta) -> int:
    """A duration as whole microseconds.

    Accepts a number of seconds, a ``timedelta`` or text such as
    ``"5 minutes"``, ``"1h"``, ``"15s"`` or ``"300"``.
    """
    if isinstance(width, _dt.timedelta):
        return int(round(width.total_seconds() * 1_000_000))
    if isinstance(width, (int, float)):
        return int(round(float(width) * 1_000_000))
    text = width.strip().lower()
    m = re.fullmatch(r"([0-9]*\.?[0-9]+)\s*([a-z]*)", text)
    if not m:
        raise ValueError(f"not a duration: {width!r}")
    amount, unit = float(m.group(1)), m.group(2) or "s"
    unit = unit[:-1] if unit.endswith("s") and unit[:-1] in _UNITS else unit
    if unit not in _UNITS:
        raise ValueError(f"unknown time unit in {width!r}")
    return int(round(amount * _UNITS[unit]))


def to_timestamp_literal(value) -> Column:
    """A literal UTC timestamp from a ``datetime`` or ISO text (``Z`` allowed)."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def floor_div(x: Column, n: int | Column) -> Column:
    """Integer floor division that is exact for negative numerators too."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return ((x - F.pmod(x, n_col)) / n_col).cast("long")


def ceil_div(x: Column, n: int | Column) -> Column:
    return -floor_div(-x, n)


def time_bucket(width, ts: Column | str) -> Column:
    """Floor ``ts`` to a multiple of ``width`` since the epoch; the bucket start."""
    w = to_micros(width)
    col = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)))


def time_range(df, ts: str, start=None, end=None):
    """Half-open ``[start, end)`` filter; a missing bound means unbounded.

    Bounds are typed literals, so the predicate reaches the Parquet scan as a
    pushed filter and prunes row groups by their statistics.
    """
    cond = None
    if start is not None:
        cond = F.col(ts) >= to_timestamp_literal(start)
    if end is not None:
        c = F.col(ts) < to_timestamp_literal(end)
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def filter_in(df, col: str, values):
    """Optional IN list: an empty or missing selection means no filter."""
    if not values:
        return df
    return df.filter(F.col(col).isin(list(values)))
