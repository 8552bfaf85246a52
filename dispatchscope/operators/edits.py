"""Joining texts that a few edits turn into each other.

Two texts at most two edits apart become equal when up to two characters are deleted from each.
So each text is indexed under everything that such deletions leave of it, and only
texts that meet there are compared. A text of n characters has about n * n / 2 entries, so vowels
and spaces, which tell texts least apart, are left out of the index first: without them, two texts
are no more edits apart than with them. Long texts are cut in three instead: two edits leave one
part as it was, moved by two places at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchscope.sources.parquet import saved

EDITS = 2
#: Texts up to this length are indexed by deletions.
LONG = 300
#: Characters that the index by deletions leaves out.
LEFT_OUT = "AEIOUaeiou "
#: An odd number, and the one that undoes a multiplication by it in 64 bits.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK, _BACK_TWICE = (np.uint64(pow(int(_STEP), -n, 1 << 64)) for n in (1, 2))


def _deletions(text: str) -> np.ndarray:
    """Hashes of what is left of ``text`` after deleting none, one or two characters.

    A text's hash is the sum of its characters' values, each times a power of ``_STEP``, so that
    of what is left follows from sums up to each place, moved by as many powers as characters are gone.
    """
    values = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    values = (values ^ values << np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    n = len(values)
    powers = np.cumprod(np.full(n, _STEP, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(values * powers, dtype=np.uint64))
    i, j = np.triu_indices(n, 1)
    once = sums[:-1] + (sums[-1] - sums[1:]) * _BACK
    twice = sums[i] + (sums[j] - sums[i + 1]) * _BACK + (sums[-1] - sums[j + 1]) * _BACK_TWICE
    return np.unique(np.concatenate([sums[-1:], once, twice])).view(np.int64)


def _by_deletions(texts: DataFrame, text: str, number: str) -> DataFrame:
    """The ``number`` of each text, once for each of its ``_deletions`` without ``LEFT_OUT``, as ``_key``."""
    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                some = batch.slice(start, 64)
                keys = [_deletions(x) for x in some.column(0).to_pylist()]
                numbers = np.repeat(some.column(1).to_numpy(), [len(x) for x in keys])
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.concatenate(keys))], [number, "_key"])

    return texts.select(F.translate(text, LEFT_OUT, ""), number).mapInArrow(entries, f"{number} long, _key long")


def _third(n: Column, i: int) -> tuple[Column, Column]:
    """Where the part ``i`` of three of a text of ``n`` characters starts, and its length."""
    start = F.floor(n * i / 3).cast("int")
    return start + 1, F.floor(n * (i + 1) / 3).cast("int") - start


def _thirds(text: str) -> Column:
    n = F.length(text)
    return F.array(*(F.xxhash64(n, F.lit(i), F.substring(text, *_third(n, i))) for i in range(3)))


def _moved_thirds(text: str) -> Column:
    """Hashes under which ``_thirds`` files a part that this text has too, in a text of about its length."""
    shifts = range(-EDITS, EDITS + 1)
    found = []
    for more in shifts:
        n = F.length(text) + more
        for i in range(3):
            start, length = _third(n, i)
            found += [F.when(start + move > 0, F.xxhash64(n, F.lit(i), F.substring(text, start + move, length))) for move in shifts]
    return F.array_distinct(F.array_compact(F.array(*found)))


def similar_pairs(left: DataFrame, right: DataFrame, a: str, b: str) -> DataFrame:
    """All pairs of a distinct text ``a`` of ``left`` and ``b`` of ``right`` at most two edits apart.

    An edit inserts, deletes or replaces a character. Returns the two columns and ``n_edits``, the
    least number. Nulls pair with nothing.
    """
    # The index holds numbers instead of texts, so that long ones don't fill it.
    numbered = lambda df, c, number: saved(df.select(c).where(F.col(c).isNotNull()).distinct().withColumn(number, F.monotonically_increasing_id()), "texts")
    x, y = numbered(left, a, "_x"), numbered(right, b, "_y")
    # A few MB of texts make an index of GBs: without a number of tasks, Spark would leave them in one.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lambda df, fits: df.where(fits).repartition(tasks)
    # Lengths next to the limit are in both indexes, so that pairs across it meet.
    short, long = (lambda c: F.length(c) <= LONG + EDITS), (lambda c: F.length(c) > LONG - EDITS)
    entries = lambda df, c, number, keys: df.select(number, F.explode(keys(c)).alias("_key"))
    # An index is far larger than the texts by which Spark estimates its size, so it must not be broadcast.
    pairs = _by_deletions(dealt(x, short(a)), a, "_x").join(_by_deletions(dealt(y, short(b)), b, "_y").hint("merge"), "_key")
    more = entries(dealt(x, long(a)), a, "_x", _moved_thirds).join(entries(dealt(y, long(b)), b, "_y", _thirds).hint("merge"), "_key")
    met = pairs.unionByName(more).select("_x", "_y").distinct()
    near = F.levenshtein(a, b, EDITS)
    return met.join(x, "_x").join(y, "_y").select(a, b, near.alias("n_edits")).where("n_edits >= 0")
