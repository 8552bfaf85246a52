"""Quality rules: how much of a document lies inside text that it repeats.

Rolling hashes of word n-grams of several lengths and of lines are compared
within each document, in numpy over a block of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.tables import read_documents, schema_with
from dispatchscope.llm.textarrays import SpanHashes, blocks, byte_table, byte_values, mixed, per_row, run_starts, utf8, words

#: Share of a document's word characters that repeated n-grams of each length may cover.
MOST_COVERED = {3: 0.5, 5: 0.45, 8: 0.4}
#: Share of its word characters that repeated lines may hold, the first of equal lines not counted.
MOST_IN_LINES = 0.3
#: Symbols for each word.
MOST_SYMBOLS = 0.3
FEWEST_WORDS = 20
#: Words in repeated windows of eight words, in percent.
MOST_REPEATED = 30
WINDOW = 8

_SYMBOL = byte_table(b"#*$%&|<>")
_STARTS = np.arange(256) & 0xC0 != 0x80  # bytes that begin a code point

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["line_share", *(f"share_{n}" for n in MOST_COVERED)]


def repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more in their row, and which of them are not the first."""
    mine = mixed(keys + rows.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(mine, kind="stable")
    starts = run_starts(mine[order])
    sizes = np.diff(np.append(starts, len(order)))
    some, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    some[order] = np.repeat(sizes > 1, sizes)
    again = np.ones(len(keys), bool)
    again[starts] = False
    later[order] = again
    return some, later


def covered(window_starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``length`` words that begins at one of the starts."""
    change = np.zeros(n + 1, np.int64)
    change[window_starts] += 1
    change[window_starts + length] -= 1  # starts are distinct, and so are their ends
    return np.cumsum(change[:-1]) > 0


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """All measures of the documents in a block."""
    starts, ends, ranges = words(data, bounds)
    row_of = np.repeat(np.arange(len(bounds) - 1), np.diff(ranges))
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_STARTS[data], out=chars[1:])
    size = chars[ends] - chars[starts]
    texts = SpanHashes(byte_values()[data])
    out = {"n_words": np.diff(ranges), "word_chars": per_row(size, ranges), "n_symbols": per_row(_SYMBOL[data], bounds)}
    total = np.maximum(out["word_chars"], 1)

    breaks = data == 10
    line_starts = np.union1d(np.flatnonzero(breaks) + 1, bounds[:-1])
    line_starts = line_starts[line_starts < len(data)]
    row_ends = bounds[np.searchsorted(bounds, line_starts, side="right")]
    next_break = np.append(np.flatnonzero(breaks), len(data))
    line_ends = np.minimum(next_break[np.searchsorted(next_break, line_starts)], row_ends)
    first_word, last_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = last_word > first_word
    line_starts, line_ends, first_word, last_word = (x[full] for x in (line_starts, line_ends, first_word, last_word))
    _, later = repeated(texts(line_starts, line_ends), np.searchsorted(bounds, line_starts, side="right"))
    lines = np.searchsorted(line_starts, bounds)
    sums = np.append(0, np.cumsum(size))
    out["n_dup_lines"] = per_row(later, lines)
    out["line_share"] = per_row(np.where(later, sums[last_word] - sums[first_word], 0), lines) / total

    grams = SpanHashes(texts(starts, ends))
    for length in sorted({*MOST_COVERED, WINDOW}):
        at = np.arange(max(0, len(starts) - length + 1))
        at = at[row_of[at] == row_of[at + length - 1]]
        some, _ = repeated(grams(at, at + length), row_of[at])
        inside = covered(at[some], length, len(starts))
        if length == WINDOW:
            out["n_repeat_words"] = per_row(inside, ranges)
        if length in MOST_COVERED:
            out[f"share_{length}"] = per_row(np.where(inside, size, 0), ranges) / total
    return out


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        found = measure(*utf8(block.column("text")))
        names = [name for name in block.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*map(block.column, names), *(pa.array(found[x]) for x in (*MEASURES, *SHARES))], [*names, *MEASURES, *SHARES])


def repetition_rules(docs: DataFrame, text_col: str = "text", carry: dict[str, str] | None = None) -> DataFrame:
    """Measures and verdict of each document, in one pass without a shuffle.

    ``carry`` maps names of the result to the columns of ``docs`` it carries
    along (``doc_id`` where it is not given). The measures follow: ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in windows of eight
    words found twice or more), and the shares of word characters in repeated
    lines and n-grams. ``base_failed`` says that a text has under 20 words or
    over 30% of them in repeated windows; ``kept`` that it passes this and the
    limits of this module. A null text is an empty one, which fails. Rows are
    judged each by itself, repeated ones alike.
    """
    carry = {"doc_id": "doc_id"} if carry is None else carry
    thin = docs.select(*(F.col(column).alias(name) for name, column in carry.items()), F.col(text_col).cast("string").alias("text"))
    schema = schema_with(thin, thin.columns[:-1], ", ".join([f"{x} long" for x in MEASURES] + [f"{x} double" for x in SHARES]))
    found = thin.mapInArrow(_measured, schema)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    fine = (F.col("line_share") <= MOST_IN_LINES) & (F.col("n_symbols") <= MOST_SYMBOLS * F.col("n_words"))
    for length, most in MOST_COVERED.items():
        fine &= F.col(f"share_{length}") <= most
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)


def run_repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdicts of all documents."""
    return repetition_rules(read_documents(spark, root)).select("doc_id", *MEASURES, "base_failed", "kept", *SHARES)
