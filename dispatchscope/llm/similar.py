"""Join of similar texts: Jaccard similarity of word n-grams, with Bayesian pruning.

Texts whose MinHash values agree in some band are candidates. Their values are
compared a few at a time, and a pair is dropped once the probability that it
reaches the threshold, given what agreed so far, is below a tolerance. What is left is
verified exactly on the sets of n-grams. Pairs live inside tasks only: what
leaves them are counts of links and one connection per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.groups import in_tiles, pairs_within, roots, whole_groups, with_partners
from dispatchscope.llm.tables import kept, read_documents
from dispatchscope.llm.textarrays import SpanHashes, blocks, byte_values, mixed, run_starts, utf8, words
from dispatchscope.operators.graph import component_stars

THRESHOLD, WORDS = 0.8, 5
#: A pair at the threshold agrees in none of the bands about once in ten million.
BANDS, BAND_VALUES = 40, 5
VALUES = BANDS * BAND_VALUES
#: So many values are compared before the next look at the probability.
STEP = 40
TOLERANCE = 1e-6


def ngrams(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and the bounds of the texts.

    A text of fewer words has one n-gram of all its words, one without a word none.
    """
    starts, ends, ranges = words(data, bounds)
    grams = SpanHashes(SpanHashes(byte_values()[data])(starts, ends))
    counts = np.diff(ranges)
    size, last = np.repeat(np.minimum(counts, n), counts), np.repeat(ranges[1:], counts)
    at = np.flatnonzero(np.arange(len(starts)) + size <= last)
    return grams(at, at + size[at]), np.searchsorted(at, ranges)


@lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    return (mixed(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32).reshape(2, VALUES)


def minhashes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The low 16 bits of ``VALUES`` MinHash values of each set; an empty set has zeros."""
    out = np.zeros((len(bounds) - 1, VALUES), np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        values = (grams >> np.uint64(32)).astype(np.uint32)
        for k, (mask, factor) in enumerate(_factors().T):
            out[filled, k] = np.minimum.reduceat((values ^ mask) * (factor | np.uint32(1)), bounds[filled])
    return out


@lru_cache(maxsize=8)
def least_agreeing(threshold: float) -> list[int]:
    """After each step, how many values must agree for a pair to stay.

    With every similarity equally likely beforehand, the probability of
    reaching the threshold, given that m of n agree, is that of at most m
    successes in n + 1 trials at the threshold.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        below, m = 0.0, -1
        while below < TOLERANCE:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def likely(values: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that may reach the threshold."""
    agree = np.zeros(len(left), np.int32)
    for step, least in enumerate(least_agreeing(threshold)):
        some = slice(step * STEP, (step + 1) * STEP)
        agree += (values[left, some] == values[right, some]).sum(1, dtype=np.int32)
        stay = agree >= least
        left, right, agree = left[stay], right[stay], agree[stay]
    return left, right


def _values(table: pa.Table) -> np.ndarray:
    data, _ = utf8(table["values"].combine_chunks() if isinstance(table["values"], pa.ChunkedArray) else table["values"])
    return data.view(np.uint16).reshape(-1, VALUES)


def _one(table: pa.Table, name: str) -> pa.Array:
    column = table[name].combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column


def shared(sets: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many members the sets of each pair have in common; ``left`` is sorted."""
    _, numbers = np.unique(sets, return_inverse=True)
    marked = np.zeros(len(sets), bool)
    out = np.zeros(len(left), np.int64)
    cuts = np.append(run_starts(left), len(left))
    for start, stop in zip(cuts.tolist(), cuts[1:].tolist(), strict=False):
        own = numbers[bounds[left[start]] : bounds[left[start] + 1]]
        marked[own] = True
        for at in range(start, stop, 4096):
            others = right[at : min(at + 4096, stop)]
            sizes = bounds[others + 1] - bounds[others]
            before = np.cumsum(sizes) - sizes
            hits = marked[numbers[np.repeat(bounds[others] - before, sizes) + np.arange(int(sizes.sum()))]]
            out[at : at + len(others)] = np.add.reduceat(hits, before, dtype=np.int64)
        marked[own] = False
    return out


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, n: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of documents linked by similar texts.

    Two texts are linked when the Jaccard similarity of their sets of ``n``-word
    runs is ``threshold`` or more, or when they are equal. Returns one row per
    input row: the id column, ``class_id`` (the least id of all documents that
    links connect), ``n_links`` (documents linked to this one, copies included),
    ``n_copies`` (documents with this text), ``text_key`` (its MD5 digest), and
    ``first`` (true for one id and text of each class, of the least id). A
    null text is an empty one; texts without a word are linked to equal ones only.

    Copies are one text from the start. Groups of candidates and classes of any
    size are split into pairs of tiles of ``TILE_ROWS`` texts, so no task holds a
    group, and no row is made for a pair.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    thin = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text.cast("binary"))).alias("key"), text.alias("text"))
    id_type = thin.schema["id"].dataType.simpleString()

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            grams, bounds = ngrams(*utf8(block.column("text")), n)
            found = [x.tobytes() if some else None for x, some in zip(minhashes(grams, bounds), np.diff(bounds), strict=True)]
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("key"), pa.array(found, pa.binary())], ["id", "key", "values"])

    sketches = kept(thin.mapInArrow(sketched, f"id {id_type}, key binary, values binary"))
    texts = sketches.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.any_value("values").alias("values"))

    width = 2 * BAND_VALUES
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.col("values").substr(i * width + 1, F.lit(width)))))
    bands = texts.where(F.col("values").isNotNull()).select("key", band.alias("band"))

    def connected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            values, keys = _values(table), _one(table, "key")
            found = [likely(values, left, right, threshold) for left, right in pairs_within(bounds, table["side"].to_numpy())]
            root = roots(len(keys), *map(np.concatenate, zip(*found, strict=True)))
            some = np.flatnonzero(root != np.arange(len(root)))
            if len(some):
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(some)), keys.take(pa.array(root[some]))], ["src", "dst"])

    candidates = with_partners(bands, "band").join(texts.select("key", "values"), "key")
    near = component_stars(in_tiles(candidates, "band", "key").mapInArrow(connected, "src binary, dst binary"))

    def with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            grams, bounds = ngrams(*utf8(block.column("text")), n)
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            values = [x.tobytes() for x in minhashes(grams, bounds)]
            rest = ["key", "component", "n", "copies"]
            yield pa.RecordBatch.from_arrays([*map(block.column, rest), pa.array(values, pa.binary()), pa.array(sets, pa.binary())], [*rest, "values", "ngrams"])

    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, least_rows=200):
            values, keys, copies = _values(table), _one(table, "key"), table["copies"].to_numpy()
            data, cuts = utf8(_one(table, "ngrams"))
            sets, cuts = data.view(np.uint64), cuts // 8
            sizes, links, linked = np.diff(cuts), np.zeros(len(keys), np.int64), []
            for pairs in pairs_within(bounds, table["side"].to_numpy()):
                left, right = likely(values, *pairs, threshold)
                both = shared(sets, cuts, left, right)
                link = both / (sizes[left] + sizes[right] - both) >= threshold
                left, right = left[link], right[link]
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                linked.append((left, right))
            root = roots(len(keys), *map(np.concatenate, zip(*linked, strict=True)))
            some = np.flatnonzero(links)
            if len(some):
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(some)), keys.take(pa.array(root[some])), pa.array(links[some])], ["src", "dst", "links"])

    whole = thin.groupBy("key").agg(F.any_value("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    members = whole.join(with_partners(near, "component").withColumnRenamed("node", "key"), "key").mapInArrow(with_sets, "key binary, component binary, n long, copies long, values binary, ngrams binary")
    links = kept(in_tiles(members, "component", "key").mapInArrow(verified, "src binary, dst binary, links long"))

    classes = component_stars(links).withColumnRenamed("node", "key")
    counts = links.groupBy(F.col("src").alias("key")).agg(F.sum("links").alias("links"))
    facts = texts.drop("values").join(counts, "key", "left").join(classes, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = facts.groupBy("component").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "key")).alias("least"))
    facts = facts.join(least, "component").select("key", F.col("least.first_id").alias("class_id"), F.col("least.key").alias("least_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("n_copies"))
    return sketches.select("id", "key").join(facts, "key").select(F.col("id").alias(id_col), "class_id", "n_links", "n_copies", F.lower(F.hex("key")).alias("text_key"), (F.col("id").eqNullSafe(F.col("class_id")) & (F.col("key") == F.col("least_key"))).alias("first"))


def run_similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share four fifths of their runs of five words."""
    return similar_texts(read_documents(spark, root))
