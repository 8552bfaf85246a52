"""Ranges of ids that hold about as many rows each, however the ids are spread.

The bounds depend on the ids alone, not on how rows are split over tasks, so a
job that runs again makes the same ranges.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text in one range, in bytes; small tables have a range for each shuffle partition.
RANGE_BYTES = 128 << 20
#: About so many ids of each range are looked at to find the bounds.
LOOKED_AT = 200


def range_bounds(df: DataFrame, id_col: str, text_col: str, ranges: int | None = None) -> list[int]:
    """The least id of each range but the first, rising.

    ``ranges`` is the greatest number of ranges; by default it follows the size
    of ``text_col``. Ids are chosen by their hash, so the driver receives about
    ``LOOKED_AT`` for each range. Rows of one id stay together. Null ids and
    empty tables are no trouble.
    """
    rows, size = df.agg(F.count(id_col), F.sum(F.octet_length(text_col)) if ranges is None else F.lit(0)).first()
    if ranges is None:
        ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(size or 0) // RANGE_BYTES))
    every = max(1, rows // (LOOKED_AT * ranges))
    seen = df.where(F.col(id_col).isNotNull() & (F.expr(f"pmod(xxhash64(`{id_col}`), {every}L)") == 0)).groupBy(id_col).count().toPandas().sort_values(id_col)
    if seen.empty:
        return []
    before = seen["count"].cumsum() - seen["count"]
    dealt = (before * ranges // seen["count"].sum()).to_numpy()
    return seen[id_col].to_numpy()[1:][np.diff(dealt) > 0].tolist()


def range_of(id_col: str, bounds: list[int]) -> Column:
    """The number of the range that an id lies in, from 0; null lies in the first.

    A binary search: each step is half the one before.
    """
    if not bounds:
        return F.lit(0)
    least = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(least, at + step - 1) <= F.col(id_col), step).otherwise(0))
