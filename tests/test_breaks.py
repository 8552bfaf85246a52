"""Divisions of daily counts into steady periods, against all possible divisions."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from math import log

import numpy as np
import pytest

from dispatchscope.operators.breaks import steady_periods
from dispatchscope.plans.rates import call_rate_breaks


def _cost(series: list[int], bounds: list[int]) -> float:
    parts = [(b - a, sum(series[a:b])) for a, b in zip(bounds, bounds[1:])]
    return sum(2 * s * log(d / s) for d, s in parts if s) + 2 * log(len(series)) * (len(parts) - 1)


def _periods(series: list[int]) -> list[int]:
    days = np.flatnonzero(series)
    return steady_periods(days, np.array(series)[days])


def test_no_division_is_cheaper():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(1, 11))
        series = [1 + int(rng.poisson(3)), *rng.poisson(rng.choice([0.2, 2, 12], n)).tolist(), 1 + int(rng.poisson(3))]
        n = len(series)
        every = [[0, *cuts, n] for k in range(n) for cuts in combinations(range(1, n), k)]
        got, least = _periods(series), min(_cost(series, x) for x in every)
        assert _cost(series, got) == pytest.approx(least, abs=1e-9)
        assert len(got) == min(len(x) for x in every if _cost(series, x) < least + 1e-9)


def test_planted_breaks_are_found_and_steady_series_stay_whole():
    assert _periods([4] * 3000) == [0, 3000]
    assert _periods([1]) == [0, 1]
    assert _periods([5] * 400 + [0] * 90 + [9] * 300) == [0, 400, 490, 790]


def test_days_without_calls_count_and_repeated_rows_do_not(spark):
    day = lambda i: (dt.date(2020, 1, 1) + dt.timedelta(days=i)).strftime("%m/%d/%Y")
    rows = [(None, day(i), i * 100 + k) for i in range(60) for k in range(20 if i >= 30 else 1)]
    rows += [("A", day(0), 1), ("A", day(9), 2), ("A", " 01/05/2020", 3), ("B", None, 4)]
    calls = spark.createDataFrame(rows + rows[:200], "neighborhood string, call_date string, call_number long")
    got = {tuple(r) for r in call_rate_breaks(calls).collect()}
    start = dt.date(2020, 1, 1)
    at = lambda i: start + dt.timedelta(days=i)
    assert got == {(None, at(0), at(29), 30, 1.0), (None, at(30), at(59), 600, 20.0), ("A", at(0), at(9), 2, 0.2)}
    assert call_rate_breaks(calls.limit(0)).count() == 0
