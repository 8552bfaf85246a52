"""Mixing sources to target weights by fitting a word budget for each source.

A source's target is met by whole copies of the source and, for the words that
remain, a choice of its documents. Documents are counted by exact length; most
of the remaining budget is spread evenly over the lengths, and a bounded
knapsack over the lengths left fits the last words exactly where a sum allows.
Within a length, a seeded order says which documents are taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchscope.llm.tables import kept, read_documents
from dispatchscope.llm.textarrays import blocks, utf8, words

#: Documents of one source and length are dealt over so many groups for ranking.
SALTS = 64
#: So many documents of typical length are left to the knapsack.
FINE_DOCUMENTS = 50


def word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``text`` by ``size``, its number of words."""
    for block in blocks(batches, "text"):
        _, _, ranges = words(*utf8(block.column("text")))
        rest = [name for name in block.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(block.column(name) for name in rest), pa.array(np.diff(ranges), pa.int64())], [*rest, "size"])


def fitted_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length to take so that their sum comes nearest to ``budget``.

    Bounded knapsack: a count is split into powers of two, and each sum remembers
    the part that reached it first, from which the choice is read back.
    """
    taken = np.zeros(len(lengths), np.int64)
    free = lengths[(counts > 0) & (lengths > 0)]
    limit = budget + int(free.min()) if len(free) else budget  # a nearest sum is never beyond
    parts = []
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist(), strict=True)):
        count, part = min(count, limit // length if length else 0), 1
        while count > 0:
            parts.append((i, min(part, count)))
            count -= part
            part *= 2
    by = np.full(limit + 1, -1, np.int32)
    reached = np.zeros(limit + 1, bool)
    reached[0] = True
    for k, (i, many) in enumerate(parts):
        weight = int(lengths[i]) * many
        if weight > limit:
            continue
        new = reached[:-weight] & ~reached[weight:]
        by[weight:][new] = k
        reached[weight:] |= new
        if reached[budget]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.abs(sums - budget).argmin()])
    while at:
        i, many = parts[by[at]]
        taken[i] += many
        at -= int(lengths[i]) * many
    return taken


def choose_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words in all."""
    order = np.argsort(-lengths, kind="stable")
    size, many = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    total = int((size * many).sum())
    taken = np.zeros(len(size), np.int64)
    if budget <= 0 or not total:
        return taken
    if budget >= total:
        return np.where(lengths > 0, counts, 0)
    typical = int(size[np.searchsorted(np.cumsum(many), many.sum() / 2)])
    share = max(0, budget - FINE_DOCUMENTS * max(typical, 1)) / total
    due, spent = 0.0, 0
    for i in np.flatnonzero(size).tolist():
        due += share * float(size[i] * many[i])
        taken[i] = min(int(many[i]), max(0, int((due - spent) // int(size[i]))))
        spent += int(taken[i] * size[i])
    taken += fitted_sum(size, many - taken, budget - spent)
    out = np.empty_like(taken)
    out[order] = taken
    return out


def source_targets(totals: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Add ``target`` to one row per source (``source_key``, ``source_size``).

    Sources weigh ``weights`` in turn, in the order of their keys, and share the
    words of all. A target stops at ``most`` times its source's size; what that
    leaves is shared by weight among the others, until none is above.
    """
    ordered = Window.orderBy("source_key")
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    limits = totals.withColumn("weight", weight).withColumn("limit", F.lit(most) * F.col("source_size"))
    # In the order of limit by weight, the first sources stop at their limits.
    everything = Window.partitionBy()
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum("source_size").over(everything) - (F.sum("limit").over(rising) - F.col("limit"))
    sharing = F.sum("weight").over(everything) - (F.sum("weight").over(rising) - F.col("weight"))
    marked = limits.withColumn("full", left * F.col("weight") >= F.col("limit") * sharing)
    spare = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return marked.select("source_key", "source_size", F.when(F.col("full"), F.col("limit").cast("double")).otherwise(spare * F.col("weight") / open_weight).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    most: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words a mix takes from each document.

    Returns one row per input row: the id and source columns, ``size`` (words;
    0 for a null or empty text), ``source_size``, ``target`` and ``taken``. A
    document is taken 0 to ``most`` times: ``taken`` is a multiple of ``size``.
    Null is a source of its own, the last. Repeated rows count each by itself.
    Reruns with the same ``seed`` agree. An empty table gives no rows.

    Only lengths and counts are shuffled, never texts. The documents of one
    source and length are ranked in ``SALTS`` groups, so that a hot pair of
    both is split. One task sees at most one row per length of a source.
    """
    key = F.when(F.col(source_col).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source_col).cast("string")))
    thin = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), key.alias("source_key"), F.col(text_col).cast("string").alias("text"))
    types = dict(thin.dtypes)
    sized = kept(thin.mapInArrow(word_counts, f"id {types['id']}, source {types['source']}, source_key string, size long"))
    order = F.xxhash64(F.lit(seed), F.col("id"))
    sized = sized.withColumn("order", order).withColumn("salt", F.pmod("order", F.lit(SALTS)))

    salted = sized.groupBy("source_key", "size", "salt").agg(F.count(F.lit(1)).alias("n"))
    lengths = salted.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    totals = lengths.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, most)

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        size, target = int(pdf["source_size"].iloc[0]), round(float(pdf["target"].iloc[0]))
        copies = target // size if size else 0
        taken = choose_lengths(pdf["size"].to_numpy(), pdf["n"].to_numpy(), target - copies * size)
        return pdf[["source_key", "size", "source_size", "target"]].assign(copies=copies, more=taken)

    chosen = lengths.join(targets, "source_key").groupBy("source_key").applyInPandas(choose, "source_key string, size long, source_size long, target double, copies long, more long")
    before = Window.partitionBy("source_key", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    dealt = salted.join(chosen, ["source_key", "size"]).withColumn("more", F.col("more") - F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")

    rank = F.row_number().over(Window.partitionBy("source_key", "size", "salt").orderBy("order", "id"))
    times = F.col("copies") + F.when(F.col("rank") <= F.col("more"), 1).otherwise(0)
    return sized.withColumn("rank", rank).join(dealt, ["source_key", "size", "salt"]).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", (times * F.col("size")).alias("taken")
    )


def run_mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents with weights 1, 2, 3 in turn and at most three copies of each."""
    mixed = mix_sources(read_documents(spark, root))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
