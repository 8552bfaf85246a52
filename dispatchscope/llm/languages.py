"""Language of texts by error-correcting output codes.

Each language has a codeword, and each of its bits a binary classifier over
byte n-grams. A text's language is the one whose codeword fits the
classifiers' margins best, each bit's loss weighted by how well it separates the
languages it was learned from; a close second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.tables import read_documents, schema_with
from dispatchscope.llm.textarrays import blocks, byte_table, mixed, utf8

#: Hashed n-grams of one to three bytes, a power of two.
FEATURES = 1 << 12
#: Texts without a letter have no language.
UNDETERMINED = "und"
#: A text is ambiguous where the best language's probability is below this.
LEAST_SCORE = 0.65
#: How fast a classifier's verdict grows sure, from no margin to that of an average text.
SHARPNESS = 8
_ROWS = 64  # texts whose n-grams are counted together

_NO_LETTER = ~byte_table(bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)))


class LanguageCode(NamedTuple):
    """Languages, their codewords (a row each, of 1 and -1), and a classifier and a weight for each bit."""

    languages: list[str]
    codewords: np.ndarray
    classifiers: np.ndarray
    weights: np.ndarray


def ngram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed n-grams of lower-case texts: a row of counts for each. What is no letter counts as a space."""
    letters = np.where(_NO_LETTER[data], 32, data).astype(np.uint32)
    rows = np.repeat(np.arange(len(bounds) - 1) * FEATURES, np.diff(bounds))
    starts = np.repeat(bounds[:-1], np.diff(bounds))
    place = np.arange(len(data)) - starts
    out = np.zeros((len(bounds) - 1) * FEATURES, np.int64)
    gram = letters
    for n in (1, 2, 3):
        if n > 1:
            gram = gram[1:] << np.uint32(8) | letters[n - 1 :]
        key = (gram * np.uint32(0x9E3779B1) + np.uint32(n * 0x5EBCA6B)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        whole = place[n - 1 :] >= n - 1
        out += np.bincount(rows[n - 1 :][whole] + key[whole], minlength=len(out))
    return out.reshape(-1, FEATURES)


def _counted(block: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The n-gram counts of a block's rows, some rows at a time, and where they begin."""
    data, bounds = utf8(block.column("text"))
    for at in range(0, block.num_rows, _ROWS):
        some = bounds[at : at + _ROWS + 1]
        yield at, ngram_counts(data[some[0] : some[-1]], some - some[0])


def codewords(n: int) -> np.ndarray:
    """A row for each of ``n`` languages. Up to six have all splits in two; more have seeded random ones."""
    if n < 2:
        return np.zeros((n, 0))
    if n <= 6:
        bits = [[1 if split >> i & 1 else -1 for i in range(n)] for split in range(1, 1 << n >> 1)]
        return np.array(bits, float).reshape(-1, n).T
    width = 15 * n.bit_length()
    signs = mixed(np.arange(1, n * width + 1, dtype=np.uint64)) >> np.uint64(63)
    return signs.reshape(n, width).astype(float) * 2 - 1


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageCode:
    """Learn a code from all rows of ``docs`` that have a language and a text.

    Tasks sum n-grams for each language; the driver gets ``FEATURES`` numbers for
    each. A bit's classifier is the log odds of an n-gram in the languages with
    the bit set against the others, each language counting alike.
    """
    thin = docs.select(F.lower(F.col(text_col).cast("string")).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for block in blocks(batches, "text"):
            langs = np.array(block.column("lang").to_pylist(), object)
            for at, counts in _counted(block):
                for lang in set(some := langs[at : at + _ROWS]):
                    sums[lang] = sums.get(lang, 0) + counts[some == lang].sum(0)
        for lang, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * FEATURES, "feature": np.arange(FEATURES), "n": counts})

    rows = thin.mapInArrow(summed, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((len(names), FEATURES))
    counts[np.searchsorted(names, rows["lang"].to_pylist()) if names else [], rows["feature"].to_numpy()] = rows["n"].to_numpy()
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    codes = codewords(len(names))
    classifiers, weights = [], []
    for bits in codes.T:
        sides = [shares[bits == side].mean(0) if (bits == side).any() else np.full(FEATURES, 1 / FEATURES) for side in (1, -1)]
        odds = np.log(sides[0]) - np.log(sides[1])
        margins = bits * (shares @ odds)  # of an average text of each language
        # Average texts of the two sides get margins near 1 and -1, and one half in each gets 0.
        high, low = ((shares[bits == side] @ odds).mean() if (bits == side).any() else side for side in (1, -1))
        classifiers.append((odds - (high + low) / 2) / max((high - low) / 2, 1e-9))
        weights.append(max(float(margins.min()), 0.0))
    weights = np.array(weights)
    weights = weights / weights.sum() if weights.sum() else np.full(len(weights), 1 / max(1, len(weights)))
    return LanguageCode(names, codes, np.array(classifiers).reshape(-1, FEATURES), weights)


def decode(code: LanguageCode, counts: np.ndarray) -> np.ndarray:
    """The probability of each language for each row of n-gram counts.

    A bit's margin is the mean over all n-grams, so a text half in one language and half in
    another fits both alike, however long it is.
    """
    margins = counts @ code.classifiers.T / np.maximum(counts.sum(1, keepdims=True), 1)
    losses = np.logaddexp(0, -SHARPNESS * margins[:, None, :] * code.codewords[None]) @ code.weights
    fit = np.exp(losses.min(1, keepdims=True) - losses)
    return fit / fit.sum(1, keepdims=True)


def predict_languages(docs: DataFrame, code: LanguageCode, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns of ``carry`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    The whole text counts. A null text or one without a letter is ``und`` with a
    score of 0, as is every text where the code has no language.
    """
    has_letter = F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False))
    thin = docs.select(F.struct(*carry).alias("rest"), F.when(has_letter, F.lower(F.col(text_col).cast("string"))).alias("text"))

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            known = np.array([x.is_valid for x in block.column("text")], bool) & bool(code.languages)
            langs, scores = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            if code.languages:
                for at, counts in _counted(block):
                    fit = decode(code, counts)
                    some = slice(at, at + len(fit))
                    langs[some] = np.array(code.languages, object)[fit.argmax(1)]
                    scores[some] = fit.max(1)
            langs[~known], scores[~known] = UNDETERMINED, 0
            yield pa.RecordBatch.from_arrays([block.column("rest"), pa.array(langs, pa.string()), pa.array(scores), pa.array(scores < LEAST_SCORE)], ["rest", "lang_pred", "score", "ambiguous"])

    schema = schema_with(thin, ["rest"], "lang_pred string, score double, ambiguous boolean")
    return thin.mapInArrow(predicted, schema).select("rest.*", "lang_pred", "score", "ambiguous")


def run_predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of those with a label."""
    docs = read_documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    code = learn_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return predict_languages(docs, code).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
