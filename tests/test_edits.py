"""Pairs of texts a few edits apart, against comparing all pairs. All texts are made up."""

from __future__ import annotations

import random

from dispatchscope.operators import edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def edited(rng, text, n):
    text = list(text)
    for _ in range(n):
        i = rng.randint(0, len(text))
        kind = rng.randrange(3)
        if kind == 0:
            text.insert(i, rng.choice("abé😀"))
        elif i < len(text):
            text[i : i + 1] = [] if kind == 1 else [rng.choice("abé")]
    return "".join(text)


def test_pairs_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(edits, "LONG", 12)  # so that short texts take both ways
    rng = random.Random(3)
    bases = ["".join(rng.choices("abé", k=rng.randint(0, 26))) for _ in range(14)]
    left = ["", "a", None, *(edited(rng, x, rng.randint(0, 3)) for x in bases for _ in range(6))]
    right = ["", "ab", None, *(edited(rng, x, rng.randint(0, 3)) for x in bases for _ in range(6))]
    pairs = edits.similar_pairs(*(spark.createDataFrame([(x,) for x in side], f"{c} string") for side, c in ((left, "a"), (right, "b"))), "a", "b")
    want = {(a, b, distance(a, b)) for a in left for b in right if a is not None and b is not None}
    got = [tuple(r) for r in pairs.collect()]
    assert len(got) == len(set(got)) and set(got) == {x for x in want if x[2] <= 2}


def test_very_long_texts(spark):
    long = "".join(random.Random(1).choices("abcdefgh", k=5000))
    near = [long[:10] + "x" + long[10:4000] + long[4001:], "x" + long + "yz"]
    pairs = edits.similar_pairs(spark.createDataFrame([(long,)], "a string"), spark.createDataFrame([(x,) for x in near], "b string"), "a", "b")
    assert [tuple(r) for r in pairs.collect()] == [(long, near[0], 2)]


def test_the_index_is_made_in_many_tasks(spark):
    texts = [spark.createDataFrame([("abc",)], f"{c} string") for c in "ab"]
    plan = edits.similar_pairs(*texts, "a", "b")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 4


def test_vowels_and_spaces_count_as_edits_but_not_in_the_index(spark):
    left, right = ["10 OAK ST", "E ST", "AE", "", "a e i"], ["10 OK ST", "10 IEK ST", "A ST", "OU", "EE IO", " ", "ae"]
    texts = [spark.createDataFrame([(x,) for x in side], f"{c} string") for side, c in ((left, "a"), (right, "b"))]
    got = [tuple(r) for r in edits.similar_pairs(*texts, "a", "b").collect()]
    assert sorted(got) == sorted((a, b, distance(a, b)) for a in left for b in right if distance(a, b) <= 2)
    one = spark.createDataFrame([("1 AVENUE", 7)], "a string, n long")
    assert edits._by_deletions(one, "a", "n").count() == 1 + 3 + 3  # of 1VN: nothing, one or two characters deleted
