"""The nearest free unit, on places made up for the test, against looking at all units."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from dispatchscope.plans.nearest import free_stretches, nearest_free_unit


def text(minutes):
    return (dt.datetime(2015, 1, 1) + dt.timedelta(minutes=minutes)).strftime("%m/%d/%Y %I:%M:%S %p")


def km(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, x) for x in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("spread", [0.05, 3, 90])
def test_matches_a_search_of_all_units(spark, spread):
    rng = random.Random(7)
    jobs = []
    for i in range(260):
        start = rng.randrange(6000)
        end = start + rng.choice([-5, 0, 20, 60, 400])
        place = None if rng.random() < 0.1 else (round(rng.uniform(-spread, spread), 5), round(2 * rng.uniform(-spread, spread), 5))
        jobs.append((f"{i:03d}", rng.randrange(120), rng.choice(["E1", "E2", "M3", "M4", "T5", "B6"]), start - 2, start, end, place))
    rows = [(r, c, u, text(t), text(s), text(e) if rng.random() > 0 else None, f"({p[0]}, {p[1]})" if p else "N/A") for r, c, u, t, s, e, p in jobs]
    df = spark.createDataFrame([*rows, rows[3]], "row_id string, call_number long, unit_id string, received_dttm string, dispatch_dttm string, available_dttm string, location string")
    got = {r.call_number: r for r in nearest_free_unit(df).collect()}
    want = {}
    for call in {j[1] for j in jobs}:
        own = [j for j in jobs if j[1] == call]
        if not any(j[6] for j in own):
            continue
        at, here = min(j[3] for j in own), min(j for j in own if j[6])[6]
        options = []
        for unit in {j[2] for j in jobs}:
            mine = [j for j in jobs if j[2] == unit and j[5] > j[4]]
            done = [(j[5], j[0], j[6]) for j in mine if j[5] <= at and j[6]]
            if done and not any(j[4] <= at < j[5] for j in mine):
                options.append((km(here, max(done)[2]), unit))
        best = min(options, default=(None, None))
        want[call] = (best[1], best[0], any(j[2] == best[1] for j in own) if best[1] else None)
    assert set(got) == set(want)
    for call, (unit, distance, sent) in want.items():
        r = got[call]
        assert (r.unit_id, r.was_sent) == (unit, sent) and (r.distance_km is None if distance is None else abs(r.distance_km - distance) < 1e-6), (call, r, want[call])


def test_jobs_are_read_once_for_the_free_stretches(spark):
    row = ("1", 1, "E1", text(0), text(1), text(2), "(1.0, 2.0)")
    df = spark.createDataFrame([row], "row_id string, call_number long, unit_id string, received_dttm string, dispatch_dttm string, available_dttm string, location string")
    free = free_stretches(df)
    assert "dispatch_dttm" not in free._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.unit_id, r.lat, r.lon) for r in free.collect()] == [("E1", 1.0, 2.0)]
