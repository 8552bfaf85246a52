"""Rows that belong together, handed to Python tasks in whole groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchscope.llm.textarrays import run_starts

#: A group of more rows is dealt into tiles of about this many, and each pair of tiles is a group.
TILE_ROWS = 1000
_SLICE_PAIRS = 1 << 20


def with_partners(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` others have too, with its number of rows as ``n``."""
    return rows.join(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), key)


def in_tiles(rows: DataFrame, key: str, member: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Rows sorted into groups in which every two members of a ``key`` meet exactly once.

    ``n`` is the number of rows of a row's key. Adds ``tile_group`` and
    ``side``. A large key is split by a hash of its members, and each pair of
    tiles gets a group, whose pairs are those of unequal ``side``; in a group of
    one tile, all ``side`` are -1 and all pairs count.
    """
    tiles = F.ceil(F.col("n") / tile_rows)
    dealt = rows.withColumn("tile", F.pmod(F.xxhash64(member), tiles)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
    pair = F.xxhash64(key, F.least("tile", "other"), F.greatest("tile", "other"))
    side = F.when(F.col("tile") == F.col("other"), -1).otherwise((F.col("tile") > F.col("other")).cast("int"))
    return dealt.withColumns({"tile_group": pair, "side": side}).drop("n", "tile", "other").repartition("tile_group").sortWithinPartitions("tile_group", member)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str = "tile_group", least_rows: int = 2000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups of rows sorted by ``key``, with the bounds of the groups."""
    held: list[pa.RecordBatch] = []
    n = 0

    def ready(table: pa.Table, last: bool) -> tuple[pa.Table, pa.Table, np.ndarray]:
        starts = run_starts(table[key].to_numpy())
        end = table.num_rows if last else int(starts[-1])
        return table.slice(0, end), table.slice(end), np.append(starts[starts < end], end)

    for batch in batches:
        for at in range(0, batch.num_rows, least_rows):
            part = batch.slice(at, least_rows)
            held.append(part)
            n += part.num_rows
            whole, rest, bounds = ready(pa.Table.from_batches(held), False)
            if whole.num_rows:
                yield whole.combine_chunks(), bounds
                held = rest.to_batches()
    if n and held:
        whole, _, bounds = ready(pa.Table.from_batches(held), True)
        yield whole.combine_chunks(), bounds


def pairs_within(bounds: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that meet in a group, some at a time."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    counts = ends - np.arange(len(side)) - 1
    sums = np.append(0, np.cumsum(counts))
    start = 0
    while start < len(side):
        stop = max(start + 1, int(np.searchsorted(sums, sums[start] + _SLICE_PAIRS, side="right")) - 1)
        some = counts[start:stop]
        left = np.repeat(np.arange(start, stop), some)
        right = left + 1 + np.arange(len(left)) - np.repeat(sums[start:stop] - sums[start], some)
        meet = (side[left] < 0) | (side[left] != side[right])
        yield left[meet], right[meet]
        start = stop


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the pairs connect it to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, left, before[right])
        np.minimum.at(root, right, before[left])
        root = root[root]
        if (root == before).all():
            return root
