"""DuckDB SQL fragments mirroring the column expressions, for reference SQL."""

from __future__ import annotations


def date_sql(c: str) -> str:
    """Strict ``MM/dd/yyyy`` parse of column ``c``."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN try_strptime({c}, '%m/%d/%Y') END)"
    )


def datetime_sql(c: str) -> str:
    """Strict ``MM/dd/yyyy hh:mm:ss a`` parse of column ``c``."""
    return (
        f"(CASE WHEN regexp_full_match({c}, "
        f"'[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M') "
        f"THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END)"
    )


def year_sql(c: str) -> str:
    return f"CAST(year({date_sql(c)}) AS INTEGER)"


def address_sql(c: str) -> str:
    return f"upper(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"


def situation_sql(c: str) -> str:
    run = f"upper(regexp_extract(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[A-Za-z0-9]+', 0))"
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN regexp_full_match({run}, '[0-9]+') "
        f"THEN 'S' || {run} ELSE {run} END)"
    )


def minutes_sql(start: str, end: str) -> str:
    return f"((epoch({end}) - epoch({start})) / 60.0)"


LATEST_REPORTS_SQL = (
    "(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY incident_number, "
    "exposure_number ORDER BY data_as_of DESC) AS _rn FROM fire_incidents) WHERE _rn = 1)"
)
