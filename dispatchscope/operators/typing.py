"""Typing of raw exports: date texts become timestamps.

The questions take raw and typed tables alike: ``time_of``, ``call_year_of`` and
``called_in`` use the parsed columns where a table has them and parse the texts
where it doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchscope.functions.timestamps import in_year, parse_date, parse_datetime
from dispatchscope.schema import (
    CALL_DATE_COLUMNS,
    CALL_DATETIME_COLUMNS,
    INCIDENT_DATE_COLUMNS,
    INCIDENT_DATETIME_COLUMNS,
)


def normalize_timestamps(
    df: DataFrame,
    dates: dict[str, str],
    datetimes: dict[str, str],
    drop_source: bool = True,
) -> DataFrame:
    """Parse date and date-time text columns into ``timestamp_ntz`` columns.

    ``dates`` and ``datetimes`` map a text column to its new name. With
    ``drop_source`` each parsed column takes the place of its text column in
    the column order; otherwise it is appended. One projection, no shuffle.
    """
    parsed = {src: parse_date(src).alias(dst) for src, dst in dates.items()}
    parsed.update({src: parse_datetime(src).alias(dst) for src, dst in datetimes.items()})
    if drop_source:
        return df.select(*[parsed.get(c, F.col(c)) for c in df.columns])
    return df.select("*", *parsed.values())


def typed_calls(calls: DataFrame) -> DataFrame:
    """Calls with ten parsed timestamps in place of their texts, plus ``call_year``."""
    typed = normalize_timestamps(calls, CALL_DATE_COLUMNS, CALL_DATETIME_COLUMNS)
    return typed.withColumn("call_year", F.year("call_date_ts"))


def typed_incidents(incidents: DataFrame) -> DataFrame:
    """Incident reports with four parsed timestamps in place of their texts."""
    return normalize_timestamps(incidents, INCIDENT_DATE_COLUMNS, INCIDENT_DATETIME_COLUMNS)


_DATES = CALL_DATE_COLUMNS | INCIDENT_DATE_COLUMNS
_DATETIMES = CALL_DATETIME_COLUMNS | INCIDENT_DATETIME_COLUMNS


def time_of(df: DataFrame, name: str) -> Column:
    """The time that the export's column ``name`` holds, from a raw or typed table."""
    typed = (_DATES | _DATETIMES)[name]
    if typed in df.columns:
        return F.col(typed)
    return parse_date(name) if name in _DATES else parse_datetime(name)


def call_year_of(calls: DataFrame) -> Column:
    """Calendar year of the call date, from raw or typed calls."""
    return F.col("call_year") if "call_year" in calls.columns else F.year(time_of(calls, "call_date"))


def called_in(calls: DataFrame, year: int) -> Column:
    """Whether a call's date is in ``year``; on calls saved by year only that folder is read."""
    if "call_year" in calls.columns:
        return F.col("call_year") == year
    return in_year(time_of(calls, "call_date"), year)
