"""Passages of words that occur more than once in a corpus, found at cover positions.

A difference cover is a set of remainders of a period whose differences give every
number below it. So any two places of texts have covered positions the same number of
words further on, less than a period away. Short windows, the anchors, are hashed at
covered positions only, about a quarter of all, and two equal long windows share an
aligned anchor. Each anchor is then extended: where all words that such a window could
hold around it are the same as elsewhere, every window there repeats. Where only a part
of them is, at the edges of shared passages, the windows themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.tables import read_documents, schema_with
from dispatchscope.llm.textarrays import SpanHashes, blocks, byte_values, mixed, run_starts, utf8, words
from dispatchscope.sources.parquet import saved

#: Words of a repeated window.
LENGTH = 35
#: Remainders of each period whose differences give all numbers below it.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


class Words:
    """The words of a block of texts, and hashes of any run of them."""

    def __init__(self, column: pa.Array, length: int) -> None:
        data, bounds = utf8(column)
        starts, ends, self.ranges = words(data, bounds)
        self.length, self.period = length, max(x for x in COVERS if 5 * x <= 3 * length or x == 1)
        self.hashes = SpanHashes(SpanHashes(byte_values()[data])(starts, ends))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and place, within the row, of each anchor of the texts that have a whole window."""
        sizes = np.diff(self.ranges)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - self.ranges[row]
        at = np.isin(place % self.period, COVERS[self.period])
        at &= (place + self.length - self.period < sizes[row]) & (sizes[row] >= self.length)
        return row[at], place[at]

    def anchor_hashes(self, row: np.ndarray, place: np.ndarray) -> np.ndarray:
        at = self.ranges[row] + place
        return self.hashes(at, at + self.length - self.period + 1)

    def around(self, row: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Hashes of all words that windows with these anchors can hold, and of the anchor's place among them."""
        at = self.ranges[row] + place
        before = np.minimum(place, self.period - 1)
        return mixed(self.hashes(at - before, np.minimum(at + self.length, self.ranges[row + 1])) + before.astype(np.uint64))

    def windows(self, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last word at which windows with these anchors start, counted in the block."""
        first = self.ranges[row] + np.maximum(place - self.period + 1, 0)
        return first, np.minimum(self.ranges[row] + place, self.ranges[row + 1] - self.length)


def _rows(ids: pa.Array, row: np.ndarray, place: np.ndarray, key: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    """Rows to be compared with those of other blocks.

    Of more than two that are equal here, two go to the others; the rest are
    known to repeat, have a negative place, and are dealt out by a key of their own.
    """
    order = np.argsort(whole, kind="stable")
    starts = run_starts(whole[order])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    known = np.zeros(len(order), bool)
    known[order] = rank > 1
    key = np.where(known, mixed(whole + np.arange(len(whole), dtype=np.uint64)), key)
    columns = [ids.take(pa.array(row)), pa.array(np.where(known, ~place, place)), pa.array(key.astype(np.int64)), pa.array(whole.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["id", "place", "key", "whole"])


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that repeat, sorted by ``key`` and ``whole`` and each compared with its two neighbours.

    ``same``: another row has the same ``whole``. ``other``: a neighbour has the same
    key but another ``whole``; of equal rows, one at least stands beside each other kind.
    """
    held: list[pa.RecordBatch] = []
    skip = 0

    def judged(table: pa.Table, begin: int, end: int) -> pa.RecordBatch:
        key, whole, place = (table[x].to_numpy() for x in ("key", "whole", "place"))
        live = place >= 0
        near = (key[1:] == key[:-1]) & live[1:] & live[:-1]
        equal = near & (whole[1:] == whole[:-1])
        sides = [np.concatenate([[False], x]) | np.concatenate([x, [False]]) for x in (equal, near & ~equal)]
        same, other = sides[0] | ~live, sides[1]
        out = np.flatnonzero((same | other)[begin:end]) + begin
        columns = [table["id"].combine_chunks().take(pa.array(out)), pa.array(np.where(live, place, ~place)[out]), pa.array(whole[out]), pa.array(same[out]), pa.array(other[out])]
        columns[0] = columns[0].chunk(0) if isinstance(columns[0], pa.ChunkedArray) else columns[0]
        return pa.RecordBatch.from_arrays(columns, ["id", "place", "whole", "same", "other"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        n = table.num_rows
        yield judged(table, skip, n - 1)
        skip = int(n > 1)
        held = table.slice(max(0, n - 2)).combine_chunks().to_batches()  # the last row waits for its next one
    if held:
        table = pa.Table.from_batches(held)
        yield judged(table, skip, table.num_rows)


def _listed(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row and the fields of each struct in a column of lists; null is an empty list."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    fields = {flat.type.field(i).name: flat.field(i).to_numpy(zero_copy_only=False) for i in range(flat.type.num_fields)}
    return np.repeat(np.arange(len(column)), sizes), fields


def remove_repeated_windows(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Texts without the words that lie in a window of ``length`` words found elsewhere too.

    A word is a run of characters other than ASCII white space, a null text has
    none. Windows never cross texts, may overlap, and are judged on the input; all
    copies go, the first one included. Returns one row per input row: the id column,
    those of ``carry``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined
    by one space. Rows with equal ids or texts, or without an id, are texts of their own.

    Texts are shuffled once, by id. What is sent back to a text names the hash that
    repeats, so that rows of one id aren't taken for each other.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    thin = docs.select(F.struct(F.col(id_col).alias("id")).alias("key"), *([F.struct(*carry).alias("rest")] if carry else []), text.alias("text"))
    plain = thin.select("key.id", "text")
    listed = lambda rows, *names: rows.groupBy(F.struct("id").alias("key")).agg(F.collect_list(F.struct(*names)).alias("found"))  # no more than the text has words

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = Words(block.column("text"), length)
            row, place = texts.anchors()
            yield _rows(block.column("id"), row, place, texts.anchor_hashes(row, place), texts.around(row, place))

    def compared(rows: DataFrame) -> DataFrame:
        return rows.repartition("key").sortWithinPartitions("key", "whole").mapInArrow(_repeated, schema_with(plain, ["id"], "place long, whole long, same boolean, other boolean"))

    row_type = schema_with(plain, ["id"], "place long, key long, whole long")
    hits = listed(saved(compared(plain.mapInArrow(anchors, row_type)), "anchors"), "place", "whole", "same", "other")

    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = Words(block.column("text"), length)
            row, found = _listed(block.column("found"))
            fits = found["other"] & (found["place"] + length - texts.period < np.diff(texts.ranges)[row])
            first, last = texts.windows(row[fits], found["place"][fits])
            at = np.flatnonzero(_cover(first, last + 1, int(texts.ranges[-1])))
            row = np.searchsorted(texts.ranges, at, side="right") - 1
            hashes = texts.hashes(at, at + length)
            yield _rows(block.column("id"), row, at - texts.ranges[row], hashes, hashes)

    partly = thin.join(hits.where(F.exists("found", lambda x: x["other"])), "key").select("key.id", "text", "found")
    windows = listed(compared(partly.mapInArrow(edges, row_type)), "place", "whole").withColumnRenamed("found", "windows")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = Words(block.column("text"), length)
            sizes = np.diff(texts.ranges)
            row, found = _listed(block.column("found"))
            fits = found["same"] & (found["place"] + length - texts.period < sizes[row]) & (sizes[row] >= length)
            row, place, whole = row[fits], found["place"][fits], found["whole"][fits]
            same = texts.around(row, place).astype(np.int64) == whole
            first, last = texts.windows(row[same], place[same])
            row, found = _listed(block.column("windows"))
            fits = found["place"] + length <= sizes[row]
            at = texts.ranges[row[fits]] + found["place"][fits]
            at = at[texts.hashes(at, at + length).astype(np.int64) == found["whole"][fits]]
            gone = _cover(np.append(first, at), np.append(last, at) + length, int(texts.ranges[-1]))
            kept = []
            for i, text in enumerate(block.column("text")):
                own, here = text.as_py().encode().split(), gone[texts.ranges[i] : texts.ranges[i + 1]]
                kept.append(b" ".join([own[j] for j in np.flatnonzero(~here)] if here.any() else own).decode())
            removed = np.diff(np.append(0, np.cumsum(gone))[texts.ranges])
            names = [x for x in ("id", "rest") if x in block.schema.names]
            yield pa.RecordBatch.from_arrays([*map(block.column, names), pa.array(sizes), pa.array(removed), pa.array(kept, pa.string())], [*names, "n_words", "n_removed", "kept"])

    rows = thin.join(hits, "key", "left").join(windows, "key", "left")
    rows = rows.select("key.id", *(["rest"] if carry else []), "text", "found", "windows")
    left = rows.mapInArrow(cut, schema_with(rows, rows.columns[:-3], "n_words long, n_removed long, kept string"))
    return left.select(F.col("id").alias(id_col), *(F.col("rest")[x].alias(x) for x in carry), "n_words", "n_removed", "kept")


def _cover(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def run_remove_repeated_windows(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without any window of 35 words that occurs twice."""
    found = remove_repeated_windows(read_documents(spark, root))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
