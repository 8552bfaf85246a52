"""Document fingerprints that survive insertions: digests of content-defined chunks.

A gear hash of the last 16 bytes marks where a chunk may end, so boundaries
move with the text around them. Before the usual length few marks count, after
it many, which keeps lengths alike. A fingerprint is the set of chunk digests;
with each goes the chunk's length, so two of them tell how much text is shared.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.ranges import range_bounds, range_of
from dispatchscope.llm.tables import read_documents
from dispatchscope.llm.textarrays import SpanHashes, blocks, byte_values, utf8

#: Least, usual and greatest bytes of a chunk; the hash needs the least to be 16 or more.
LEAST, USUAL, MOST = 16, 32, 128
#: Bits of the gear hash that must be zero at a boundary before and after the usual length.
STRICT, LOOSE = np.uint16(0xFC00), np.uint16(0xE000)
#: Bytes of text whose chunks are found together.
_BLOCK = 1 << 20


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, a 16-bit hash of it and the 15 before."""
    found = (byte_values() >> np.uint64(48)).astype(np.uint16)[data]
    for width in (1, 2, 4, 8):
        before = found.copy()
        found[width:] += before[:-width] << np.uint16(width)
    return found


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> list[int]:
    """The end of each chunk of each text; chunks never cross texts."""
    hashes = gear_hashes(data)
    strict = [*(np.flatnonzero(hashes & STRICT == 0) + 1).tolist(), len(data) + MOST]
    loose = [*(np.flatnonzero(hashes & LOOSE == 0) + 1).tolist(), len(data) + MOST]
    ends, s, m = [], 0, 0
    bounds = bounds.tolist()
    for at, end in zip(bounds, bounds[1:], strict=False):
        while at < end:
            least, usual = at + LEAST, at + USUAL
            while strict[s] < least:
                s += 1
            cut = strict[s]
            if cut >= usual:
                while loose[m] < usual:
                    m += 1
                cut = min(loose[m], at + MOST)
            at = min(cut, end)
            ends.append(at)
    return ends


def chunk_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Of each text, the sorted distinct chunks: 24 bits of digest, 8 of length."""
    out = []
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) <= _BLOCK):
            size += len(texts[stop])
            stop += 1
        data = np.frombuffer(b"".join(texts[start:stop]), np.uint8)
        bounds = np.cumsum([0, *map(len, texts[start:stop])])
        ends = np.array(chunk_ends(data, bounds), np.int64)
        starts = np.append(0, ends)[: len(ends)]
        chunks = (SpanHashes(byte_values()[data])(starts, ends) >> np.uint64(40)).astype(np.uint32) << np.uint32(8) | (ends - starts).astype(np.uint32)
        cuts = np.searchsorted(ends, bounds, side="right")
        out += [np.unique(chunks[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        start = stop
    return out


def contained(chunks: np.ndarray, other: np.ndarray) -> float:
    """Share of the text of ``chunks`` that ``other`` has too; 1 for two empty texts."""
    if not len(chunks):
        return float(not len(other))
    at = np.minimum(np.searchsorted(other, chunks), max(len(other) - 1, 0))
    lengths = chunks & np.uint32(255)
    shared = other[at] == chunks if len(other) else np.zeros(len(chunks), bool)
    return float(lengths[shared].sum() / lengths.sum())


def as_text(chunks: np.ndarray) -> str:
    """A fingerprint as text: base 64 of its little-endian 32-bit values."""
    return base64.b64encode(chunks.astype("<u4").tobytes()).decode()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and the ``fingerprint`` of each text, equal for equal texts.

    A null text is an empty one, whose fingerprint is an empty string.
    """
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = chunk_sets([(x.as_py() or "").encode() for x in block.column("text")])
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(map(as_text, sets), pa.string())], ["id", "fingerprint"])

    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return thin.mapInArrow(found, f"id {thin.schema['id'].dataType.simpleString()}, fingerprint string").withColumnRenamed("id", id_col)


def in_order_with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents dealt into ranges of falling id, each range followed by the first of the next.

    Returns ``id``, ``text``, ``range`` and ``borrowed`` (true for that first
    document of the next range, and for the first of all after the last). Ids
    are whole numbers; null comes last. Ranges hold about as many documents
    each and have a task of their own; what is broadcast has a row per range.
    """
    thin = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    bounds = range_bounds(thin, "id", "text")
    ranged = thin.withColumn("range", range_of("id", bounds))
    heads = ranged.groupBy("range").agg(F.max("id").alias("id"))
    rows = sorted(heads.collect(), key=lambda x: -x["range"])  # one for each range
    lend = [(x["range"], x["id"], before["range"]) for before, x in zip([rows[-1], *rows[:-1]] if rows else [], rows, strict=True)]
    borrowers = F.broadcast(docs.sparkSession.createDataFrame(lend, "range int, head long, lent_to int"))
    borrowed = ranged.join(borrowers, "range").where(F.col("id").eqNullSafe(F.col("head")))
    return (
        ranged.withColumn("borrowed", F.lit(False))
        .unionByName(borrowed.select("id", "text", F.col("lent_to").alias("range"), F.lit(True).alias("borrowed")))
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions(F.desc("range"), "borrowed", F.desc_nulls_last("id"), "text")
    )


def half_replaced(text: str, by: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``by``."""
    half = len(text) // 2
    return text[: len(text) - half] + by[:half]


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    last = None  # the row before this block: id, text, range, borrowed, chunks
    for block in blocks(batches, "text"):
        texts = [x.as_py() or "" for x in block.column("text")]
        sets = chunk_sets([x.encode() for x in texts])
        rows = [*zip(block.column("id").to_pylist(), texts, block.column("range").to_pylist(), block.column("borrowed").to_pylist(), sets, strict=True)]
        rows = rows if last is None else [last, *rows]
        last = rows[-1]
        pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if not a[3] and a[2] == b[2]]
        edited = [half_replaced(a[1], b[1]).encode() for a, b in pairs]
        out = [
            (a[0], len(a[1]), hashlib.sha256(text).hexdigest(), as_text(a[4]), as_text(chunks), contained(a[4], chunks), contained(a[4], b[4]))
            for (a, b), text, chunks in zip(pairs, edited, chunk_sets(edited), strict=True)
        ]
        if out:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)


def edit_resistance(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints take an edit: each text against itself with its last half replaced.

    The replacement is the beginning of the next document in falling order of
    id, after the last the first. Returns one row per input row: ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints, and the share of the
    document's text that the edited text (``near_edited``) and the next document
    (``near_next``) contain. Null texts are empty; equal ids are ordered by text.
    Texts are shuffled once.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order_with_next(docs, id_col, text_col).mapInArrow(_edited, schema)


def run_edit_resistance(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    return edit_resistance(read_documents(spark, root))
