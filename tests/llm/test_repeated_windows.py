"""Windows of words that repeat, against a search of all places. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from dispatchscope.llm import coverwindows


def prose(rng, n):
    return " ".join("".join(rng.choices("aeinorstlé", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base, passage = prose(rng, 200), prose(rng, 60)
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(10)]
    for _ in range(15):  # near copies
        edited = base.split()
        for _ in range(rng.randint(1, 5)):
            edited[rng.randrange(200)] = f"new{rng.randrange(3)}"
        texts.append(" ".join(edited))
    texts += [f"{prose(rng, rng.randint(0, 40))}\n{passage} {prose(rng, rng.randint(0, 30))}" for _ in range(8)]
    texts += [base] * 4 + [texts[2], "ab " * 300, "a b c " * 50, "", None, " \n ", passage, " ".join(passage.split()[:35]), " ".join(passage.split()[5:39])]
    out = [(i, text, "extra") for i, text in enumerate(texts)]
    return out + [out[3], (7, f"{prose(rng, 50)} {passage}", "extra"), (None, f"{passage} q", None), (None, base, "extra")]


@pytest.mark.parametrize("length", [35, 20, 10, 3])
def test_windows_match_a_search_of_all_places(spark, rows, length):
    count, texts = Counter(), [(r[1] or "").encode().split() for r in rows]
    for words in texts:
        count.update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    want = Counter()
    for r, words in zip(rows, texts, strict=True):
        gone = {j for i in range(len(words) - length + 1) if count[tuple(words[i : i + length])] > 1 for j in range(i, i + length)}
        want[r[0], r[2], len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    got = coverwindows.remove_repeated_windows(docs, length, carry=("key",)).collect()
    assert Counter(map(tuple, got)) == want


def test_covers_hold_every_difference():
    for period, cover in coverwindows.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_texts_longer_than_a_block(spark):
    rng = random.Random(4)
    passage, words = prose(rng, 40), [f"w{i}" for i in range(400_000)]
    long = " ".join([*words[:200_000], passage, *words[200_000:]])
    docs = spark.createDataFrame([("a", long), ("b", passage), ("c", "one two")], "doc_id string, text string")
    got = {r.doc_id: r for r in coverwindows.remove_repeated_windows(docs).collect()}
    assert [(got[x].n_words, got[x].n_removed) for x in "abc"] == [(400_040, 40), (40, 40), (2, 0)]
    assert got["a"].kept == " ".join(words)


def test_neighbours_are_compared_across_batches():
    import pyarrow as pa

    keys = np.repeat(np.arange(7), [1, 2, 3, 1, 2, 4, 1])
    whole = np.array([0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 8, 8, 9])
    want = None
    for size in (14, 5, 2, 1):
        parts = [slice(i, i + size) for i in range(0, 14, size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(14)[p], np.arange(14)[p], keys[p], whole[p])], ["id", "place", "key", "whole"]) for p in parts]
        got = [tuple(r.values()) for b in coverwindows._repeated(batches) for r in b.to_pylist()]
        want = want or got
        assert got == want
    assert [r[0] for r in want if r[3]] == [1, 2, 3, 4, 10, 11, 12]
    assert [r[0] for r in want if r[4]] == [4, 5, 7, 8, 9, 10]


def test_no_documents(spark):
    assert coverwindows.remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
