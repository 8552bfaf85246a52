"""What each quality filter adds to the others, for every order in which they could run.

For each part of a corpus (a language, say), each filter keeps the sorted list of the
documents that fail it, cut into ranges of ids. Unions of these posting lists are
computed range by range with merges that gallop over stretches only one list has, and
their sizes are added up. All figures follow from the sizes: what a filter removes
after others is the union with it less the union without it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heapreplace, heappop
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.tables import kept, read_documents, read_labels
from dispatchscope.llm.textarrays import run_starts

#: Documents of a range, at most.
RANGE = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
FILTERS = "ABCDE"


def basic_failures(docs: DataFrame) -> DataFrame:
    """Which of five filters each document fails.

    ``A``: fewer than 100 words. ``B``: under 80% of the words are distinct. ``C``: over 10%
    of the characters are capitals. ``D``: a symbol of ``#$%&*|`` occurs. ``E``: a document of
    a smaller id has the same text. A null text is empty; a null id is greater than others.
    Returns ``doc_id``, ``part`` (the language, null as empty text) and the five columns.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    rows = kept(words.select(
        "doc_id", "part", F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key"),
        (F.size("words") < 100).alias("A"), (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * capitals > 10 * F.length("text")).alias("C"), F.col("text").rlike(r"[#$%&*|]").alias("D"),
    ))
    copied = rows.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
    later = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    return rows.join(copied, "text_key", "left").select("doc_id", "part", "A", "B", "C", "D", later.alias("E"))


def gallop(ids: Sequence[int], start: int, least: int) -> int:
    """The first place from ``start`` on whose id is ``least`` or more, sought in steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < least:
        step *= 2
    return bisect_left(ids, least, start + step // 2, min(len(ids), start + step + 1))


def union_size(lists: Iterable[Sequence[int]]) -> int:
    """How many ids are in any of some sorted lists.

    The list with the least id is read up to the next list's first id in one go.
    """
    heads = [(ids[0], i, 0, ids) for i, ids in enumerate(lists) if ids]
    heapify(heads)
    n = 0
    while len(heads) > 1:
        _, i, at, ids = heads[0]
        least = min(x[0] for x in heads[1:3])
        end = gallop(ids, at, least) if ids[at] < least else at
        n += end - at
        if end < len(ids) and ids[end] == least:
            end += 1  # the other list counts it
        if end < len(ids):
            heapreplace(heads, (ids[end], i, end, ids))
        else:
            heappop(heads)
    return n + sum(len(ids) - at for _, _, at, ids in heads)


def filter_interactions(failures: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Every order of the filters, step by step, for each ``part``.

    ``failures`` has one row per document: ``doc_id``, ``part``, and a boolean column for
    each filter and each of ``marks`` (null is false). Returns ``part``, ``filter_order``,
    ``step``, and documents of the part: ``kept`` after the step; ``removed`` in it; ``redundant``, which
    fail its filter but were removed before; ``unique_fails``, which fail only its filter;
    ``<mark>_lost``, removed with that mark; ``shapley``, removed by its filter over all
    orders. Equal ids count as documents of their own. An empty table gives no rows.
    """
    names = [*filters, *marks]
    combos = range(1 << len(filters))
    sums = ["n", *marks]

    def sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode().indices.to_numpy()
            flags = {x: batch.column(x).to_numpy(zero_copy_only=False) for x in names}
            for start, stop in _ranges(parts):
                weights = {"n": np.ones(stop - start, bool), **{x: flags[x][start:stop] for x in marks}}
                found = [[int(weight.sum())] for weight in weights.values()]  # the empty combination stands for all documents
                for mine, weight in zip(found, weights.values(), strict=True):
                    postings = [np.flatnonzero(flags[x][start:stop] & weight).tolist() for x in filters]
                    mine += [union_size(ids for i, ids in enumerate(postings) if combo >> i & 1) for combo in combos[1:]]
                part = batch.column("part").take(pa.array(np.full(len(combos), start)))
                yield pa.RecordBatch.from_arrays([part, pa.array(combos, pa.int32()), *map(pa.array, found)], ["part", "combo", *sums])

    def steps(sizes: pd.DataFrame) -> pd.DataFrame:
        at = sizes.set_index("combo")
        union = {x: [0, *at[x].reindex(combos[1:])] for x in sums}
        total, every = int(at["n"][0]), len(combos) - 1
        out, shapley = [], dict.fromkeys(filters, 0)
        for order in permutations(range(len(filters))):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                removed, *lost = (union[x][after] - union[x][before] for x in sums)
                shapley[filters[i]] += removed
                fails = union["n"][1 << i]
                out.append((sizes["part"].iloc[0], "".join(filters[x] for x in order), step, total - union["n"][after], removed, fails - removed, union["n"][every] - union["n"][every & ~(1 << i)], *lost, filters[i]))
                before = after
        rows = pd.DataFrame(out, columns=[*result[:-1], "filter"])
        rows["shapley"] = rows.pop("filter").map(shapley)
        return rows

    result = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{x}_lost" for x in marks), "shapley"]
    rows = failures.select("doc_id", "part", *(F.coalesce(x, F.lit(False)).alias(x) for x in names))
    sorted_rows = rows.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id").drop("doc_id")
    counts = sorted_rows.mapInArrow(sizes, f"part string, combo int, {', '.join(f'{x} long' for x in sums)}")
    summed = counts.groupBy("part", "combo").agg(*(F.sum(x).alias(x) for x in sums))
    return summed.groupBy("part").applyInPandas(steps, f"part string, filter_order string, step int, {', '.join(f'{x} long' for x in result[3:])}")


def _ranges(parts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of equal parts, of at most ``RANGE`` documents."""
    starts = run_starts(parts)
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(parts)], strict=True):
        for at in range(start, stop, RANGE):
            yield at, min(stop, at + RANGE)


def run_filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five basic filters remove from the documents of each language, in every order,
    and how many documents labelled good or toxic go with them."""
    labels = read_labels(spark, root).groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failures = basic_failures(read_documents(spark, root)).join(labels, "doc_id", "left")
    return filter_interactions(failures, FILTERS, ("good", "toxic"))
