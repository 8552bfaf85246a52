"""Column expressions shared by the analyses."""

from dispatchscope.functions.text import normalize_address, normalize_name, situation_code, title_header
from dispatchscope.functions.timestamps import (
    call_year,
    in_year,
    minutes_between,
    parse_date,
    parse_datetime,
    seconds_between,
)

__all__ = [
    "call_year",
    "in_year",
    "minutes_between",
    "normalize_address",
    "normalize_name",
    "parse_date",
    "parse_datetime",
    "seconds_between",
    "situation_code",
    "title_header",
]
