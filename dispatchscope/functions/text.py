"""Text normalization used for grouping addresses, situations and headers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_address(c: str | Column = "address") -> Column:
    """Trim surrounding white space, make inner runs one space, upper-case.

    ``"2300  block of Alder St "`` and ``"2300 Block of ALDER ST"`` become the
    same key. Null stays null.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, r"\s+", " "))


def situation_code(c: str | Column = "primary_situation") -> Column:
    """Stable code of an incident situation across spelling styles.

    Newer reports write ``S745 - Alarm activation, ...`` and older ones
    ``745 alarm activation, ...``; both give ``S745``. The code is the leading
    run of letters and digits of the trimmed text, upper-cased, with ``S``
    prefixed when the run is all digits. Null stays null.
    """
    c = _col(c)
    run = F.upper(F.regexp_extract(F.regexp_replace(c, r"^\s+|\s+$", ""), r"^[A-Za-z0-9]+", 0))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        run.rlike(r"^[0-9]+$"), F.concat(F.lit("S"), run)
    ).otherwise(run)


_NON_ALNUM = re.compile(r"[^0-9a-z]+")


def normalize_name(header: str) -> str:
    """Header text to a column name: lower case, runs of non-alphanumerics to ``_``.

    ``"Call Number"`` -> ``call_number``; ``"Neighborhooods - Analysis Boundaries"``
    -> ``neighborhooods_analysis_boundaries``.
    """
    return _NON_ALNUM.sub("_", header.strip().lower()).strip("_")


def title_header(name: str) -> str:
    """Column name to the title-case header of an export: ``call_number`` -> ``Call Number``."""
    return " ".join(part[:1].upper() + part[1:] for part in name.split("_"))
