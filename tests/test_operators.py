"""Ordered scans, running sums and connected components against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from dispatchscope.operators.graph import connected_components
from dispatchscope.operators.ordered import max_running_sum, previous_in_order, running_sum, running_values
from dispatchscope.operators.versions import merge_versions
from dispatchscope.operators.weighted import weighted_profile, weighted_values


def _times(n, seed, keys):
    rnd = random.Random(seed)
    base = dt.datetime(2016, 1, 1)
    rows = []
    for i in range(n):
        # One hot key holds most rows, spread over several days and buckets.
        key = "hot" if rnd.random() < 0.6 else rnd.choice(keys)
        rows.append((key, base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5)), i))
    return rows


def test_previous_in_order_matches_lag(spark):
    rows = _times(600, 1, ["a", "b", "c"])
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id long")
    got = {r.id: (r.prev_ts, r.prev_tiebreak) for r in previous_in_order(df, ["k"], "t", "id").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        prev = (None, None)
        for r in ordered:
            want[r[2]] = prev
            prev = (r[1], r[2])
    assert got == want


def test_running_sum_matches_cumulative_sum(spark):
    rows = [(k, t, i, (i * 7) % 3) for k, t, i in _times(500, 4, ["a", "b"])]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id long, v int")
    got = {r.id: r.s for r in running_sum(df, ["k"], "t", "id", "v", "s").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            total += r[3]
            want[r[2]] = total
    assert got == want


def test_max_running_sum_matches_sweep(spark):
    rnd = random.Random(7)
    base = dt.datetime(2016, 1, 1)
    intervals = []
    for i in range(300):
        key = "hot" if rnd.random() < 0.7 else rnd.choice(["u1", "u2"])
        s = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 72))
        e = s + dt.timedelta(minutes=rnd.randrange(1, 240))
        intervals.append((key, s, e))
    events = spark.createDataFrame(
        [(k, s, 1) for k, s, _ in intervals] + [(k, e, -1) for k, _, e in intervals], "k string, t timestamp_ntz, d int"
    )
    got = {r.k: r.m for r in max_running_sum(events, ["k"], "t", "d", "m").collect()}
    want = {}
    for key in {k for k, _, _ in intervals}:
        best = 0
        mine = [(s, e) for k, s, e in intervals if k == key]
        for s, _ in mine:
            best = max(best, sum(1 for a, b in mine if a <= s < b))
        want[key] = best
    assert got == want


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(3)
    nodes = list(range(1, 400))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(250)]
    # A long chain, which label propagation alone would need many rounds for.
    edges += [(i, i + 1) for i in range(500, 700)]
    nodes += list(range(500, 701))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(n,) for n in nodes], "node long")
    got = {r.node: r.component for r in connected_components(e, v).collect()}
    assert got == want


def test_merge_versions_prefers_update_on_ties_and_is_idempotent(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    schema = "row_id string, v string, data_as_of timestamp_ntz"
    base = spark.createDataFrame([("a", "old", t0), ("b", "base", t1), ("c", "keep", t0)], schema)
    upd = spark.createDataFrame([("a", "new", t1), ("b", "tie", t1), ("d", "insert", t0)], schema)
    merged = merge_versions(base, upd)
    assert sorted(map(tuple, merged.select("row_id", "v").collect())) == [
        ("a", "new"), ("b", "tie"), ("c", "keep"), ("d", "insert")
    ]
    again = merge_versions(merged, upd)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_no_python_in_operator_plans(spark):
    df = spark.createDataFrame(_times(50, 2, ["a"]), "k string, t timestamp_ntz, id long")
    plan = previous_in_order(df, ["k"], "t", "id")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and F is not None


def test_running_values_match_a_loop(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), f"2020-01-01 {rng.randrange(5):02d}:{rng.randrange(3):02d}:00", rng.choice([None, 1, -2]), rng.choice([None, 3, 7])) for _ in range(60)]
    df = spark.createDataFrame(rows, "k string, t string, d int, v int").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = running_values(df, ["k"], "t", {"total": "d"}, {"top": "v"}).collect()
    assert len(got) == len(rows)
    for r in got:
        before = [x for x in rows if x[0] == r.k and x[1] <= str(r.t)]
        assert r.total == sum(x[2] or 0 for x in before)
        assert r.top == max((x[3] for x in before if x[3]), default=None)


def test_weighted_profile_matches_repeated_values(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, 1, 2, 3, 10, 50]), rng.randrange(10**12), rng.randrange(4)) for _ in range(200)]
    df = spark.createDataFrame(rows, "a int, b long, w int").repartition(3)
    got = {r.col_name: r for r in weighted_profile(weighted_values(df, {"a": "x", "b": "b"}, "w")).collect()}
    for i, name in enumerate("xb"):
        values = np.array([r[i] for r in rows for _ in range(r[2]) if r[i] is not None], float)
        want = [len(values), values.mean(), values.std(ddof=1), values.min(), *np.quantile(values, [0.25, 0.5, 0.75]), values.max()]
        assert np.allclose([*got[name]][1:], want)
    none = {r.col_name: [*r][1:] for r in weighted_profile(weighted_values(df.where("a is null"), {"a": "x"}, "w")).collect()}
    assert none == {"x": [0] + [None] * 7}
