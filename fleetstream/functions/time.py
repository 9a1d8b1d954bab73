"""Time expressions that do not depend on the session time zone.

Jobs take an explicit ``zone`` (default UTC). Instants are converted to the wall
clock of that zone before formatting, and text is parsed as a wall clock of that
zone, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

DAY = "yyyyMMdd"
HOUR = "yyyyMMddHH"
SECOND = "yyyyMMddHHmmss"
DEFAULT_TS = "yyyy-MM-dd HH:mm:ss"

# Timestamp patterns for JSON export: default, compact, millisecond, ISO, ISO with Z.
TIMESTAMP_PATTERNS = {
    "default": "yyyy-MM-dd HH:mm:ss",
    "compact": "yyyyMMddHHmmss",
    "millisecond": "yyyy-MM-dd HH:mm:ss.SSS",
    "iso": "yyyy-MM-dd'T'HH:mm:ss",
    "iso_z": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts, zone: str = "UTC") -> Column:
    """Instant -> TIMESTAMP_NTZ holding its wall-clock time in ``zone``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def from_wall_clock(ntz, zone: str = "UTC") -> Column:
    """TIMESTAMP_NTZ read as a wall clock of ``zone`` -> instant."""
    return F.convert_timezone(F.lit(zone), F.current_timezone(), _col(ntz)).cast("timestamp")


def format_instant(ts, pattern: str, zone: str = "UTC") -> Column:
    return F.date_format(wall_clock(ts, zone), pattern)


# Epoch milliseconds of the years 1 to 9999, a day less at either end for time zones.
FIRST_MS, LAST_MS = -62_135_510_400_000, 253_402_214_400_000


def format_epoch_ms(ms, pattern: str, zone: str = "UTC") -> Column:
    """Epoch milliseconds -> text in ``pattern``; null for null and outside the years 1 to 9999."""
    known = F.when(_col(ms).between(FIRST_MS, LAST_MS), _col(ms))
    return format_instant(F.timestamp_millis(known), pattern, zone)


def parse_instant(text, pattern: str, zone: str = "UTC") -> Column:
    """Strictly parse ``text`` in ``pattern`` as a wall clock of ``zone``; impossible dates give null."""
    parsed = F.try_to_timestamp(_col(text), F.lit(pattern))
    return from_wall_clock(parsed.cast("timestamp_ntz"), zone)


def integer_text(text, max_digits: int = 18) -> Column:
    """Text that is a plain base-10 integer (optional minus sign) as a long; else null."""
    t = _col(text)
    return F.when(t.rlike(rf"^-?[0-9]{{1,{max_digits}}}$"), t.cast("long"))


def positive_ms(text) -> Column:
    """Epoch-millisecond text -> long when it is an integer above 0; else null."""
    v = integer_text(text)
    return F.when(v > 0, v)


def day_of_ms(text, zone: str = "UTC", pattern: str = DAY) -> Column:
    """The ``yyyyMMdd`` day of epoch-ms text, or null when it is not an integer above 0."""
    return format_epoch_ms(positive_ms(text), pattern, zone)


def whole_units_between(begin, end, unit_seconds: int) -> Column:
    """Signed whole units from ``begin`` to ``end`` (instants), truncated toward zero."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(begin))
    return (micros / F.lit(unit_seconds * 1_000_000)).cast("long")


def shift_instant(ts, amount: int, unit: str = "DAY") -> Column:
    """Move an instant by ``amount`` calendar ``unit``s (YEAR, MONTH, WEEK, DAY, HOUR, MINUTE, SECOND)."""
    return F.timestamp_add(unit.upper(), F.lit(amount), _col(ts))


def repattern(text, in_pattern: str, out_pattern: str, zone: str = "UTC", amount: int = 0,
              unit: str = "DAY") -> Column:
    """Text in ``in_pattern`` -> text in ``out_pattern``, optionally shifted by calendar units; null when unparseable."""
    t = parse_instant(text, in_pattern, zone)
    if amount:
        t = shift_instant(t, amount, unit)
    return format_instant(t, out_pattern, zone)


def elapsed(begin, end, unit_seconds: int = 60, absolute: bool = False) -> Column:
    """Whole units from ``begin`` to ``end`` (signed, or absolute), truncated toward zero."""
    n = whole_units_between(begin, end, unit_seconds)
    return F.abs(n) if absolute else n


def look_back_days(day: str, days: int) -> tuple[str, str]:
    """``[day - days, day]`` as a half-open ``(begin, end)`` of yyyyMMdd text: ``days + 1`` days."""
    d = dt.datetime.strptime(day, "%Y%m%d").date()
    return (d - dt.timedelta(days=days)).strftime("%Y%m%d"), (d + dt.timedelta(days=1)).strftime("%Y%m%d")


def day_range(begin: str, end: str) -> tuple[str, str]:
    """Days ``[begin, end)``, or just ``begin`` when equal; a reversed range is rejected."""
    b = dt.datetime.strptime(begin, "%Y%m%d").date()
    e = dt.datetime.strptime(end, "%Y%m%d").date()
    if e < b:
        raise ValueError(f"reversed day range {begin}..{end}")
    if e == b:
        e = b + dt.timedelta(days=1)
    return b.strftime("%Y%m%d"), e.strftime("%Y%m%d")
