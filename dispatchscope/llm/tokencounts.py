"""Token counts by greedy longest match, in one step per byte of a word.

The vocabulary is a trie with failure links. Where a word leaves the trie, the
node's link leads to the node of what is left after the pieces that are then
certain; their number is known beforehand, so a word's count needs no pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.tables import read_documents
from dispatchscope.llm.textarrays import blocks
from dispatchscope.llm.vocabulary import read_ranks, tokens_by_rank

#: Words remembered with their counts, and the longest of them.
MOST_REMEMBERED, LONGEST_REMEMBERED = 600_000, 64


class LongestMatch:
    """Counts the pieces of a word that greedy longest match takes from the left.

    A word that the vocabulary can't spell counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        edges: dict[int, int] = {}  # node * 256 + byte: next node
        final = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(final))
                if node == len(final):
                    final.append(False)
            final[node] = node > 0
        below: list[list[tuple[int, int]]] = [[] for _ in final]
        for key, node in edges.items():
            below[key >> 8].append((key & 255, node))
        link, popped = [-1] * len(final), [0] * len(final)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in below[parent]:
                queue.append(node)
                if final[node]:
                    link[node], popped[node] = 0, 1
                    continue
                at, count = link[parent], popped[parent]
                while at >= 0 and (at << 8 | byte) not in edges:
                    count += popped[at]
                    at = link[at]
                if at >= 0:
                    link[node], popped[node] = edges[at << 8 | byte], count
        self._edges, self._link, self._popped = edges, link, popped

    def count(self, word: bytes) -> int:
        step, link, popped = self._edges.get, self._link, self._popped
        node = count = 0
        for byte in word:
            after = step(node << 8 | byte)
            while after is None:
                if link[node] < 0:
                    return 1
                count += popped[node]
                node = link[node]
                after = step(node << 8 | byte)
            node = after
        while node:
            if link[node] < 0:
                return 1
            count += popped[node]
            node = link[node]
        return count


class _Counts(dict):
    """Counts of words seen before; others are counted when asked for."""

    def __init__(self, count: Callable[[bytes], int], lead: bytes) -> None:
        super().__init__()
        self._count, self._lead = count, lead

    def __missing__(self, word: bytes) -> int:
        n = self._count(self._lead + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[word] = n
        return n


@lru_cache(maxsize=2)
def _counts(ranks: bytes, lead: bytes) -> _Counts:
    return _Counts(LongestMatch(tokens_by_rank(ranks)).count, lead)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, lead: bytes = b" ", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each text: the pieces of its words by greedy longest match.

    Words are separated by ASCII white space. Each is matched with ``lead``
    before it, so its first piece is one that begins a word. ``vocabulary`` is
    the path of a rank file. Returns the id column, ``n_words`` and
    ``n_tokens``, one row per input row; a null or empty text has 0 of both.
    """
    ranks = read_ranks(vocabulary)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = _counts(ranks, lead).__getitem__
        for block in blocks(batches, "text"):
            n_words, n_tokens = [], []
            for text in block.column("text"):
                found = (text.as_py() or "").encode().split()
                n_words.append(len(found))
                n_tokens.append(sum(map(tokens_of, found)))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["id", "n_words", "n_tokens"])

    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return thin.mapInArrow(counted, f"id {thin.schema['id'].dataType.simpleString()}, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def run_count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Word and token counts of all documents."""
    return count_tokens(read_documents(spark, root))
