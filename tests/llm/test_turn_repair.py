"""Repair of conversations, against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

from dispatchscope.llm import turnrepair

ROLES = ["user", "assistant", "user", "assistant", "system", "tool", ""]


def cheapest(rows):
    """Faults, cost, audit and digest of rows (turn, role, text) by shortest paths."""
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        role = {"u": "assistant"}.get(last, "user")
        heapq.heappush(heap, (cost + 3, audit + "I", i, role[0], (*out, f"{role}:")))
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                more = cost + 3 * (faults[i] == "truncated")
                heapq.heappush(heap, (more + 3, audit + "R", i + 1, role[0], (*out, f"{role}:{text}")))
                if own[:1] == role[0] or own[:1] == "s" and not last:
                    heapq.heappush(heap, (more, audit + "K", i + 1, own[0], (*out, f"{own}:{text}")))
    turns = {x for x, _, _ in rows if x is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:32] + " " + hashlib.md5(r[2].encode()).hexdigest()))


def test_repairs_match_a_search_over_all_edits(spark):
    rng = random.Random(2)
    talks = {}
    for talk in range(90):
        n = 300 if talk % 30 == 0 else rng.randint(0, 9)
        texts = [rng.choice(["a.", "b.", "c", "", "d!", "e?", " \n", "é. \n"]) + (f"{i}." if talk % 3 else "") for i in range(n)]
        talks[talk] = [(rng.choice([None, *range(12)]) if talk % 7 == 0 else i, rng.choice(ROLES), x) for i, x in enumerate(texts)]
    rows = [(talk, *r, 1) for talk, mine in talks.items() for r in mine]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long").repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*talks, 90, 90]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in turnrepair.repair_conversations(turns, ids).collect()}
    assert got == {talk: cheapest(in_order(talks.get(talk, []))) for talk in range(91)}


def test_long_conversations_are_split_over_tasks(spark):
    rng = random.Random(5)
    mine = [(i, rng.choice(ROLES), f"{rng.randrange(900)}{rng.choice('.!,')}") for i in range(2000)]
    turns = spark.createDataFrame([(None, *r) for r in mine] + [(1, 0, None, None)], "conv_id long, turn long, role string, text string").repartition(4)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        log = turnrepair.repair_turns(turns)
        got = {r[0]: tuple(r[1:]) for r in turnrepair.summed_repairs(log).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == {None: cheapest(mine), 1: cheapest([(0, "", "")])}


def test_log_names_every_edit(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "user", "Hello"), (1, 3, "user", "Bye.")]
    log = turnrepair.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = [tuple(r)[1:] for r in sorted(log.collect(), key=lambda r: r.place)]
    assert got == [
        (0, "K", None, 0, "user", "user", "Hi.", 0), (1, "D", "duplicate", 0, "user", None, None, 4),
        (2, "D", "truncated", 1, "user", None, None, 4), (3, "R", None, 3, "user", "assistant", "Bye.", 3),
    ]


def test_no_turns(spark):
    assert turnrepair.repair_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
