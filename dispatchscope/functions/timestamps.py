"""Strict, zone-free parsing of the exports' date and date-time texts.

The exports write dates as ``MM/dd/yyyy`` and date-times as
``MM/dd/yyyy hh:mm:ss a`` (12-hour clock, ``AM``/``PM``), in wall-clock local
time. Parsing is strict: only text of exactly that shape that names a real
calendar time parses; everything else (empty text, ``N/A``, unpadded fields,
surrounding spaces, ISO text, ``02/30``, ``13:00:00 PM``) becomes null and
never fails the job.

The shape is checked before parsing; the result is a
``timestamp_ntz`` that is never shifted by the session time zone, and the
whole expression is built-in, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def parse_date(c: str | Column) -> Column:
    """``MM/dd/yyyy`` text to midnight of that day as ``timestamp_ntz``; else null."""
    c = _col(c)
    month, day, year = _field(c, 1, 2), _field(c, 4, 2), _field(c, 7, 4)
    return F.when(
        c.rlike(DATE_SHAPE) & (year >= 1),
        F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)),
    )


def ntz_literal(text: str) -> Column:
    """A ``timestamp_ntz`` constant from ``yyyy-MM-dd HH:mm:ss`` text (zone-free)."""
    return F.lit(text).cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"


def parse_datetime(c: str | Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss a`` text to ``timestamp_ntz``; else null.

    ``12:xx AM`` is just after midnight and ``12:xx PM`` just after noon. The
    text must be exactly 22 characters ending in upper-case ``AM`` or ``PM``;
    Spark's parser then enforces the fixed-width digit fields, separators and
    a real calendar time. It reads the text with an explicit ``+0000``
    offset, so the instant's UTC reading is the wall-clock time whatever the
    session zone, and that reading becomes the zone-free result.
    """
    c = _col(c)
    instant = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("MM/dd/yyyy hh:mm:ss a xx"))
    shape = (F.length(c) == 22) & F.substring(c, 21, 2).isin("AM", "PM")
    return F.when(shape, F.timestamp_add("SECOND", F.unix_seconds(instant), ntz_literal(_EPOCH)))


def call_year(call_date: str | Column = "call_date") -> Column:
    """Calendar year of a strictly parsed ``MM/dd/yyyy`` date text."""
    return F.year(parse_date(call_date))


def in_year(ts: str | Column, year: int) -> Column:
    """Half-open range test ``[year-01-01, year+1-01-01)`` on a timestamp.

    A range (unlike ``year(ts) = y``) can be pushed into a Parquet scan.
    """
    ts = _col(ts)
    return (ts >= ntz_literal(f"{year:04d}-01-01 00:00:00")) & (ts < ntz_literal(f"{year + 1:04d}-01-01 00:00:00"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end`` as double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)
