"""Byte-level byte-pair encoding by replaying merges over a whole vocabulary of words.

A worker numbers the distinct stretches of its texts and encodes new ones many at
once: an index from token pair to positions gives, rank by rank, where each
merge applies, and a merge updates only the neighbours it touches. Documents
are then assembled from the encoded stretches. Decoding gathers the bytes of ids.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.tables import read_documents, schema_with
from dispatchscope.llm.textarrays import blocks, run_starts
from dispatchscope.llm.vocabulary import read_ranks, tokens_by_rank

#: How a text is split before encoding: contractions, then runs of letters,
#: digits or other signs with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct stretches of text that a worker remembers with their ids.
MOST_STRETCHES = 350_000
#: Text for which new stretches are gathered before their merges are replayed.
GATHER_BYTES = 8 << 20
_NONE = np.int32(2**31 - 1)


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The spans of ``values`` one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


class Merges:
    """The merges of a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        by_rank = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            by_rank[rank] = token
        self.sizes = np.array([len(x) for x in by_rank], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(by_rank), np.uint8)
        self._of_byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        found = []  # two ranks as one key, and the rank of both together
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found.append((left << 32 | right, rank))
        found.append((1 << 62, _NONE))
        self._pairs, merged = np.array(sorted(found), np.int64).T.copy()
        self._merged = merged.astype(np.int32)
        # Tokens that can be part of one of lower rank: after such a merge, that one comes first.
        self._urgent = np.zeros(len(by_rank), bool)
        for part in (self._pairs[:-1] >> 32, self._pairs[:-1] & 0xFFFFFFFF):
            self._urgent[part[self._merged[:-1] < part]] = True

    def encode(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each piece has.

        Within a piece, the pair of lowest rank is merged first, from the left.
        """
        sizes = np.array([len(x) for x in pieces], np.int64)
        token = self._of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        piece = np.append(np.repeat(np.arange(len(pieces)), sizes), -1)
        token = np.append(token, np.int32(-1))
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[n] = n
        rank = np.full(n + 1, _NONE, np.int32)  # of the pair that begins at each position; none where a token is gone
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def update(at: np.ndarray) -> None:
            """Look up the pairs that begin at these positions and add them to the index."""
            right = after[at]
            keys = token[at].astype(np.int64) << 32 | token[right]
            found = np.searchsorted(self._pairs, keys)
            fits = (self._pairs[np.minimum(found, len(self._pairs) - 1)] == keys) & (piece[at] == piece[right])
            rank[at] = _NONE
            at, new = at[fits], self._merged[found[fits]]
            if not len(at):
                return
            rank[at] = new
            order = np.argsort(new, kind="stable")
            at, new = at[order], new[order]
            cuts = run_starts(new)
            for key, start, end in zip(new[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(at)], strict=True):
                if key in index:
                    index[key].append(at[start:end])
                else:
                    index[key] = [at[start:end]]
                    heapq.heappush(waiting, key)

        if n:
            update(np.arange(n))
        alive = np.ones(n, bool)
        while waiting:
            now = heapq.heappop(waiting)
            lists = index.pop(now)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[rank[at] == now]
            if len(at) > 1:
                same = piece[at[1:]] == piece[at[:-1]]
                if self._urgent[now] and same.any():  # one for each piece, then look again
                    later = np.append(False, same)
                    index[now] = [at[later]]
                    heapq.heappush(waiting, now)
                    at = at[~later]
                elif same.any():  # of overlapping pairs every other one, from the left
                    place = np.arange(len(at))
                    head = np.maximum.accumulate(np.where(np.append(False, after[at[:-1]] == at[1:]), 0, place))
                    at = at[(place - head) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at] = now
            alive[gone] = False
            rank[gone] = _NONE
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            left = left[left >= 0]
            update(np.union1d(at, left) if len(at) > 1 else np.append(left, at))
        sums, ends = np.append(0, np.cumsum(alive)), np.cumsum(sizes)
        return token[:n][alive], sums[ends] - sums[ends - sizes]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the bounds of each text's bytes."""
        sizes = self.sizes[ids]
        return gathered(self.data, self.starts[ids], sizes), np.append(0, np.cumsum(sizes))[bounds]


@lru_cache(maxsize=2)
def merges_of(ranks: bytes) -> Merges:
    return Merges(tokens_by_rank(ranks))


class _Numbers(dict):
    """Numbers strings in the order of their first use."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class StretchCodes:
    """Distinct stretches of text and the ids of each.

    A stretch ends before a space that a character other than white space
    follows. There the split pattern always begins a new piece, so stretches
    can be split and encoded each by itself, and once for all texts.
    """

    def __init__(self, merges: Merges, pattern: str) -> None:
        self._merges, self._split = merges, regex.compile(pattern).findall
        self._space, self._odd = regex.compile(r" (?=\S)"), regex.compile(r" (?:\s|$)")
        self._numbers = _Numbers()
        self._ids, self._sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._numbers)

    def number(self, text: str) -> np.ndarray:
        """The numbers of a text's stretches, which lack their space; the first, which has none, gets one."""
        if not text:
            return np.zeros(0, np.int32)
        parts = self._space.split(text) if self._odd.search(text) else text.split(" ")
        parts[0] = " " + parts[0]
        return np.fromiter(map(self._numbers.__getitem__, parts), np.int32, len(parts))

    def codes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, with the start and size of each stretch's; encodes stretches that are new."""
        new = list(itertools.islice(self._numbers, len(self._sizes), None))
        if new:
            pieces = _Numbers()
            found = [[*map(pieces.__getitem__, self._split(x[1:] if x[:1] == " " else " " + x))] for x in new]
            ids, sizes = self._merges.encode([piece.encode() for piece in pieces])
            some = np.fromiter(itertools.chain.from_iterable(found), np.int64)
            bounds = np.cumsum([0, *map(len, found)])
            self._ids = np.concatenate([self._ids, gathered(ids, (np.cumsum(sizes) - sizes)[some], sizes[some])])
            self._sizes = np.append(self._sizes, np.diff(np.append(0, np.cumsum(sizes[some]))[bounds]))
        return self._ids, np.cumsum(self._sizes) - self._sizes, self._sizes


@lru_cache(maxsize=1)
def _codes_of(ranks: bytes, pattern: str) -> StretchCodes:
    return StretchCodes(merges_of(ranks), pattern)


def _encoded(batches: Iterable[pa.RecordBatch], ranks: bytes, pattern: str) -> Iterator[pa.RecordBatch]:
    codes = _codes_of(ranks, pattern)
    for block in blocks(batches, "text", GATHER_BYTES):
        if len(codes) > MOST_STRETCHES:
            _codes_of.cache_clear()
            codes = _codes_of(ranks, pattern)
        numbers = [codes.number(text.as_py() or "") for text in block.column("text")]
        ids, starts, sizes = codes.codes()
        at = 0
        while at < len(numbers):
            stop, n = at, 0
            while stop < len(numbers) and n < 1 << 20:
                n += len(numbers[stop])
                stop += 1
            some = np.concatenate(numbers[at:stop])
            counts = np.append(0, np.cumsum(sizes[some]))
            bounds = counts[np.append(0, np.cumsum([len(x) for x in numbers[at:stop]]))]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(gathered(ids, starts[some], sizes[some]), pa.int32()))
            names = [x for x in block.schema.names if x != "text"]
            yield pa.RecordBatch.from_arrays([*(block.column(x).slice(at, stop - at) for x in names), lists], [*names, "ids"])
            at = stop


def encode_texts(docs: DataFrame, vocabulary: str | None = None, pattern: str = SPLIT_PATTERN, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The token ids of each text, without special tokens: the columns of ``carry`` and ``ids``.

    ``vocabulary`` is the path of a rank file that holds every single byte;
    ``pattern`` must begin a piece at each space before another character. A null or empty text has no ids. One row per input row, in one pass without a shuffle.
    """
    ranks = read_ranks(vocabulary)
    thin = docs.select(F.struct(*carry).alias("rest"), F.col(text_col).cast("string").alias("text"))
    return thin.mapInArrow(lambda batches: _encoded(batches, ranks, pattern), schema_with(thin, ["rest"], "ids array<int>")).select("rest.*", "ids")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None, ids_col: str = "ids") -> DataFrame:
    """Replace a column of token ids by ``decoded``, the bytes they stand for.

    Other columns stay. Null is decoded as no ids.
    """
    ranks = read_ranks(vocabulary)
    thin = encoded.select(F.struct(*(F.col(x) for x in encoded.columns if x != ids_col)).alias("rest"), F.col(ids_col).cast("array<int>").alias("ids"))

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merges_of(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column("ids")
                sizes = np.array([0 if x is None else x for x in lists.value_lengths().to_pylist()], np.int64)
                data, bounds = merges.decode(lists.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(sizes)))
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part.column("rest"), column.cast(pa.binary())], ["rest", "decoded"])

    return thin.mapInArrow(decoded, schema_with(thin, ["rest"], "decoded binary")).select("rest.*", "decoded")


def run_encode_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of all documents and of the bytes decoded from them."""
    encoded = encode_texts(read_documents(spark, root))
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    numbered = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "ids")
    return decode_ids(numbered).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
