"""Interactions of filters, against applying them one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from dispatchscope.llm import filteraudit


def test_unions_of_posting_lists():
    rng = random.Random(1)
    for _ in range(300):
        lists = [sorted(rng.sample(range(60), rng.randint(0, 50))) for _ in range(rng.randint(0, 5))]
        assert filteraudit.union_size(lists) == len(set().union(*lists))
    assert filteraudit.union_size([list(range(1000)), [5, 2000]]) == 1001


def test_failures_of_odd_documents(spark):
    many = " ".join(f"w{i}" for i in range(100))
    rows = [(1, many, "en"), (2, many, None), (None, many, "en"), (3, "A b", ""), (4, "a a # b", "en"), (5, None, "en"), (6, "", "en"), (1, many, "en"), (7, "é" * 9 + "A", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = Counter((r.doc_id, r.part, "".join(x for x in filteraudit.FILTERS if r[x])) for r in filteraudit.basic_failures(docs).collect())
    assert got == Counter([(1, "en", ""), (1, "en", ""), (2, "", "E"), (None, "en", "E"), (3, "", "AC"), (4, "en", "ABD"), (5, "en", "A"), (6, "en", "AE"), (7, "en", "A")])


def test_orders_match_filtering_step_by_step(spark, monkeypatch):
    monkeypatch.setattr(filteraudit, "RANGE", 7)
    rng = random.Random(2)
    rows = [(rng.choice([None, *range(90)]), rng.choice(["en", "en", "de", ""]), *(rng.choice([True, False, None]) for _ in range(5))) for _ in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, part string, X boolean, Y boolean, Z boolean, good boolean, toxic boolean").repartition(3)
    parts = defaultdict(list)
    for _, part, *flags in rows:
        parts[part].append(flags)
    want = Counter()
    for part, mine in parts.items():
        lines, shapley = [], Counter()
        for order in permutations(range(3)):
            left = mine
            for step, x in enumerate(order, 1):
                gone, left = [r for r in left if r[x]], [r for r in left if not r[x]]
                shapley[x] += len(gone)
                fails = sum(bool(r[x]) for r in mine)
                alone = sum(bool(r[x]) and sum(map(bool, r[:3])) == 1 for r in mine)
                lines.append((x, (part, "".join("XYZ"[i] for i in order), step, len(left), len(gone), fails - len(gone), alone, sum(bool(r[3]) for r in gone), sum(bool(r[4]) for r in gone))))
        want.update((*line, shapley[x]) for x, line in lines)
    got = filteraudit.filter_interactions(table, "XYZ", ("good", "toxic"))
    assert Counter(map(tuple, got.collect())) == want
    assert filteraudit.filter_interactions(table.where("false"), "XYZ").count() == 0


def test_word_pattern_splits_at_ascii_white_space():
    assert re.findall(filteraudit.WORD, "a b c\x0bd　") == ["a b", "c", "d　"]
