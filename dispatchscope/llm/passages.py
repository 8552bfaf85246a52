"""Passages that occur more than once in a corpus, found in suffix order.

A string of the given length can only repeat where its anchor does: the place
of the least hash among its short substrings, which depends on the string
alone. Places whose anchor repeats are gathered by anchor with the text around them.
There, the strings are put in suffix order by doubling ranks, and equal ones in
the order of the corpus. The nearest smaller position of a later copy is then
the one before it, its earlier match; a string whose nearest smaller positions
on both sides differ from it is a first copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.groups import whole_groups
from dispatchscope.llm.tables import read_documents, schema_with
from dispatchscope.llm.textarrays import SpanHashes, blocks, byte_values, run_starts, utf8
from dispatchscope.sources.parquet import saved

#: Bytes of a repeated passage, at least.
LENGTH = 400
#: Bytes of the substrings among which a string's anchor is chosen.
ANCHOR = 64
#: Strings at anchors that more texts have than this are compared by digest, each by itself.
MOST_TEXTS = 5000
_PLACE_BITS = 24


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``length`` bytes within rows, as ranges that share an anchor.

    Returns each range's row, first and last start within the row, and the
    anchor's hash.
    """
    nothing = np.zeros(0, np.int64)
    if len(data) < length:
        return nothing, nothing, nothing, nothing
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = SpanHashes(byte_values()[data])(at, at + ANCHOR)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = nothing.astype(np.uint64)
    parts = []
    step = 1 << _PLACE_BITS - 1
    for start in range(0, len(data) - length + 1, step):  # places are numbered within a part
        some = hashes[start : start + step + length - ANCHOR]
        least = least_in_windows((some & ~low) | np.arange(len(some), dtype=np.uint64), length - ANCHOR + 1)
        parts.append((least & low).astype(np.int64)[:step] + start)
    anchor = np.concatenate(parts)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= bounds[row + 1]
    place = np.flatnonzero(inside)
    starts = place[run_starts_of(anchor[place], row[place])]
    ends = np.append(starts[1:], 0)
    before = np.searchsorted(place, ends) - 1
    last = place[before]
    if len(starts):
        last[-1] = place[-1]
    return row[starts], starts - bounds[row[starts]], last - bounds[row[starts]], hashes[anchor[starts]].astype(np.int64)


def run_starts_of(*keys: np.ndarray) -> np.ndarray:
    """Where any of the arrays changes."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    changed = np.zeros(len(keys[0]), bool)
    changed[0] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def ranks_of(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Ranks in suffix order of the strings of ``length`` (8 or more) bytes at ``starts``."""
    rank, width = data.astype(np.uint64), 1
    while width < 8:
        rank = rank[:-width] << np.uint64(8 * width) | rank[width:]
        width *= 2
    while True:
        rank = np.unique(rank, return_inverse=True)[1]
        if 2 * width > length:
            break
        rank = rank[:-width] * len(data) + rank[width:]
        width *= 2
    return np.unique(rank[starts] * len(data) + rank[starts + length - width], return_inverse=True)[1]


def copies_among(data: np.ndarray, cuts: np.ndarray, groups: np.ndarray, many: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and later copies among all strings within stretches of text in corpus order.

    Returns the row and the place of each string in it, and 0 for a string that is
    unique here, 1 for a first copy, 2 for a later one. Equal stretches of a
    group are compared once; ``many`` says how often each occurs in its text.
    """
    digests = SpanHashes(byte_values()[data])(cuts[:-1], cuts[1:]) ^ groups.astype(np.uint64)
    _, first, same = np.unique(digests, return_index=True, return_inverse=True)
    times = np.bincount(same, many)
    order = np.argsort(first)  # distinct stretches by first use
    first, times = first[order], times[order]
    same = np.argsort(order)[same]
    sizes = np.diff(cuts)
    few = sizes[first]
    begin = np.cumsum(few) - few
    distinct = data[np.repeat(cuts[first] - begin, few) + np.arange(int(few.sum()))]
    counts = few - length + 1
    offsets = np.cumsum(counts) - counts
    starts = np.repeat(begin - offsets, counts) + np.arange(int(counts.sum()))
    ranks = ranks_of(distinct, starts, length)
    suffixes = np.argsort(ranks, kind="stable")
    heads = run_starts(ranks[suffixes])
    run = np.diff(np.append(heads, len(suffixes)))
    kind = np.full(len(suffixes), 2, np.int8)
    kind[suffixes[heads]] = 1
    kind[suffixes[heads[run == 1]]] = 0
    kind[(kind == 0) & np.repeat(times > 1, counts)] = 1
    mine = counts[same]
    row = np.repeat(np.arange(len(same)), mine)
    place = np.arange(len(row)) - np.repeat(np.cumsum(mine) - mine, mine)
    kind = kind[offsets[same][row] + place]
    kind[(np.arange(len(same)) != first[same])[row]] = 2
    return row, place, kind


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans (start, end), sorted and joined where they touch."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.column_stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]])


def without(spans: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What merged ``spans`` cover and merged ``first`` don't."""
    edges = np.concatenate([spans[:, 0], spans[:, 1], first[:, 0], first[:, 1]])
    change = np.repeat([1, -1, -2, 2], [len(spans), len(spans), len(first), len(first)])
    order = np.argsort(edges, kind="stable")
    edges, level = edges[order], np.cumsum(change[order])
    open_ = np.flatnonzero((level[:-1] == 1) & (edges[:-1] < edges[1:])) if len(edges) else np.zeros(0, np.int64)
    return merged(np.column_stack([edges[open_], edges[open_ + 1]])) if len(open_) else np.zeros((0, 2), np.int64)


def whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a span of UTF-8 bytes that begins and ends between characters."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name].combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column


def _spans(keys: pa.Array, row: np.ndarray, at: np.ndarray, kind: np.ndarray, length: int) -> pa.RecordBatch:
    """Runs of neighbouring strings of one kind, as spans of bytes."""
    starts = run_starts_of(row, kind, at - np.arange(len(at)))
    ends = np.append(starts[1:], len(at)) - 1 if len(starts) else starts
    found = kind[starts] > 0
    starts, ends = starts[found], ends[found]
    return pa.RecordBatch.from_arrays([keys.take(pa.array(row[starts])), pa.array(at[starts]), pa.array(at[ends] + length), pa.array(kind[starts] == 2)], ["key", "start", "end", "later"])


def repeated_spans(texts: DataFrame, length: int, most_texts: int = MOST_TEXTS) -> DataFrame:
    """Where distinct texts hold strings of ``length`` bytes that occur twice or more.

    ``texts`` has ``key``, ``text`` and ``first_id``, by which the corpus is
    ordered. Returns ``key``, ``start``, ``end`` and ``later``: false where the
    strings occur for the first time.
    """
    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            row, start, stop, anchor = anchored(*utf8(block.column("text")), length)
            order = np.lexsort((anchor, row))
            row, start, stop, anchor = (x[order] for x in (row, start, stop, anchor))
            first = run_starts_of(row, anchor)
            lists = [pa.ListArray.from_arrays(pa.array(np.append(first, len(row)), pa.int32()), pa.array(x)) for x in (start, stop)]
            yield pa.RecordBatch.from_arrays([block.column("key").take(pa.array(row[first])), pa.array(anchor[first]), *lists], ["key", "anchor", "starts", "stops"])

    places = saved(texts.select("key", "text").mapInArrow(anchors, "key binary, anchor long, starts array<long>, stops array<long>"), "places")
    twice = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("starts")).alias("most")).where("n > 1 or most > 1").select("anchor", "n")
    hits = places.join(twice, "anchor").groupBy("key").agg(F.collect_list(F.struct("anchor", "n", "starts", "stops")).alias("hits"))  # no more than the text is long
    around = texts.join(hits, "key")

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column("text")[i].as_py().encode()
                found: dict[tuple[int, bytes | None], list[int]] = {}  # equal stretches of a text go together
                sums = None
                for hit in batch.column("hits")[i].as_py():
                    for start, stop in zip(hit["starts"], hit["stops"], strict=True):
                        if hit["n"] <= most_texts:
                            found.setdefault((hit["anchor"], data[start : stop + length]), []).append(start)
                            continue
                        sums = sums or SpanHashes(byte_values()[np.frombuffer(data, np.uint8)])
                        at = np.arange(start, stop + 1)
                        for digest, place in zip(sums(at, at + length).astype(np.int64).tolist(), at.tolist(), strict=True):
                            found.setdefault((digest, None), []).append(place)
                rows = [(anchor, starts[0], starts, stretch) for (anchor, stretch), starts in found.items()]
                for at in range(0, len(rows), 4096):
                    some = rows[at : at + 4096]
                    same = pa.array(np.full(len(some), i))
                    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*some, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column("key").take(same), batch.column("first_id").take(same), *columns], ["key", "first_id", "anchor", "start", "starts", "stretch"])

    id_type = texts.schema["first_id"].dataType.simpleString()
    found = saved(around.mapInArrow(stretches, f"key binary, first_id {id_type}, anchor long, start long, starts array<long>, stretch binary"), "stretches")

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "anchor"):
            data, cuts = utf8(_column(table, "stretch"))
            starts = _column(table, "starts")
            many = starts.value_lengths().to_numpy()
            row, place, kind = copies_among(data, cuts, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), many, length)
            begin = np.searchsorted(row, np.arange(len(table)))
            again, counts = np.repeat(np.arange(len(table)), many), np.diff(np.append(begin, len(row)))
            first = run_starts(again)
            at = np.repeat(starts.flatten().to_numpy(), counts[again])
            sizes = counts[again]
            offset = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            later = np.ones(len(again), bool)
            later[first] = False
            kind = np.where(np.repeat(later, sizes), np.int8(2), kind[np.repeat(begin[again], sizes) + offset])
            yield _spans(_column(table, "key"), np.repeat(again, sizes), at + offset, kind, length)

    schema = "key binary, start long, end long, later boolean"
    small = found.where(F.col("stretch").isNotNull()).repartition("anchor").sortWithinPartitions("anchor", F.asc_nulls_last("first_id"), "key", "start")
    single = found.where(F.col("stretch").isNull()).drop("stretch")
    order = F.struct(F.col("first_id").isNull(), "first_id", "key", "start")
    firsts = single.groupBy("anchor").agg(F.min(order).alias("first"), F.sum(F.size("starts")).alias("n")).where("n > 1")
    each = single.join(firsts, "anchor").select("key", order.alias("order"), "first", "start", F.explode("starts").alias("at"))
    large = each.select("key", F.col("at").alias("start"), (F.col("at") + length).alias("end"), ((F.col("order") != F.col("first")) | (F.col("at") != F.col("start"))).alias("later"))
    return small.mapInArrow(compared, schema).unionByName(large)


def remove_repeated(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (), characters: bool = False, most_texts: int = MOST_TEXTS) -> DataFrame:
    """Texts without passages of ``length`` bytes or more that occur elsewhere too.

    Texts are taken as UTF-8 bytes, a null one as empty; matches never cross
    texts, may overlap, and are judged on the input. With ``keep_first`` the
    first copy in the order of ids stays whole, otherwise all copies go.
    ``characters`` leaves characters whole that a passage has in part. Returns
    one row per input row: the id column, those of ``carry``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed), ``shared`` (the text has a string that
    occurs elsewhere) and ``kept``, the bytes that are left.

    Equal texts are compared as one and are copies of each other. An anchor in
    more than ``most_texts`` texts isn't gathered: its strings are told apart by
    digest, one row each, so that no task holds a group without bound.

    Texts are shuffled once, by their digest: all steps read the same one of each
    group of equal texts, and the others are counted without their text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    thin = docs.select(F.col(id_col).alias("id"), *([F.struct(*carry).alias("rest")] if carry else []), F.unhex(F.md5(text.cast("binary"))).alias("key"), text.alias("text"))
    own = ["id", *(["rest"] if carry else [])]
    long = thin.where(F.octet_length("text") >= length)
    # Orders copies by id; what the rows carry decides between equal ids.
    order = F.struct(F.col("id").isNull(), "id", *([F.to_json("rest")] if carry else []))
    # One value holds all columns, so that every reader needs the same shuffled data.
    firsts = long.groupBy("key").agg(F.min_by(F.struct(*own, "text"), order).alias("one"))
    texts = firsts.select("key", "one.text", F.col("one.id").alias("first_id"))
    spans = repeated_spans(texts, length, most_texts).groupBy("key").agg(F.collect_list(F.struct("start", "end", "later")).alias("spans"))
    equal = long.groupBy("key", order.alias("order")).agg(F.any_value(F.struct(*own)).alias("one"), F.any_value(F.octet_length("text")).alias("n"), F.count(F.lit(1)).alias("times"))
    copied = equal.groupBy("key").agg(F.min("order").alias("first"), F.sum("times").alias("copies")).where("copies > 1")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            out = []
            for text, spans, whole in zip(*(block.column(x) for x in ("text", "spans", "whole")), strict=True):
                data = text.as_py().encode()
                gone = np.zeros((0, 2), np.int64)
                if whole.as_py():
                    gone = np.array([[0, len(data)]])
                elif spans.is_valid:
                    starts, ends, later = (spans.values.field(x).to_numpy(zero_copy_only=False) for x in range(3))
                    both = np.column_stack([starts, ends])
                    gone = without(merged(both[later]), merged(both[~later])) if keep_first else merged(both)
                if characters:
                    gone = np.array([x for x in (whole_characters(data, *span) for span in gone.tolist()) if x[0] < x[1]], np.int64).reshape(-1, 2)
                edges = [0, *gone.ravel().tolist(), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(data), len(data) - len(left), len(gone), spans.is_valid or whole.as_py(), left))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays([*map(block.column, own), *columns], [*own, *results])

    results = ["n_bytes", "n_removed", "n_spans", "shared", "kept"]
    also = F.lit(False) if keep_first else F.col("copies").isNotNull()
    rows = firsts.join(spans, "key", "left").join(copied.select("key", "copies"), "key", "left").select("one.*", "spans", also.alias("whole"))
    found = rows.mapInArrow(cut, schema_with(thin, own, "n_bytes long, n_removed long, n_spans long, shared boolean, kept binary"))
    n, none = F.col("n").cast("long"), F.lit(0).cast("long")
    again = equal.join(copied, "key").withColumn("again", F.col("times") - (F.col("order") == F.col("first")).cast("int")).where("again > 0")
    copies = again.select("one.*", n.alias("n_bytes"), n.alias("n_removed"), F.explode(F.array_repeat(F.lit(1).cast("long"), F.col("again").cast("int"))).alias("n_spans"), F.lit(True).alias("shared"), F.lit(b"").alias("kept"))
    size = F.octet_length("text").cast("long")
    short = thin.where(F.octet_length("text") < length).select(*own, size.alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.lit(False).alias("shared"), F.col("text").cast("binary").alias("kept"))
    every = found.unionByName(copies).unionByName(short)
    return every.select(F.col("id").alias(id_col), *(F.col("rest")[x].alias(x) for x in carry), *results)


def run_remove_repeated(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without any passage of 400 bytes that occurs twice."""
    found = remove_repeated(read_documents(spark, root), keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
