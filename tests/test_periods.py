"""Estimates from daily summaries stay near the exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dispatchscope.functions.text import normalize_address
from dispatchscope.functions.timestamps import parse_date
from dispatchscope.plans import periods
from dispatchscope.sources.tables import read_calls


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_rolling_years_are_within_three_percent(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {(r[0], r[1]): r[2:] for r in periods.run_distinct_calls_any_period(spark, root).collect()}
    calls = read_calls(spark, root).select("neighborhood", F.trunc(parse_date("call_date"), "month").alias("m"), "call_number", normalize_address("address").alias("a")).where("m is not null").distinct()
    ends = calls.select("neighborhood", "m").distinct().withColumnRenamed("m", "month_start").alias("e")
    pairs = calls.alias("c").join(ends, F.col("c.neighborhood").eqNullSafe(F.col("e.neighborhood")) & (F.col("m") <= F.col("month_start")) & (F.col("m") > F.add_months("month_start", -12)))
    want = pairs.groupBy("e.neighborhood", "month_start").agg(F.count_distinct("call_number"), F.count_distinct("a")).collect()
    assert len(got) == len(want) > 0
    for r in want:
        assert all(abs(estimate - exact) <= 0.03 * exact for estimate, exact in zip(got[r[0], r[1]], r[2:], strict=True)), r


def test_any_period_and_area(spark, sf001, scratch):
    calls = read_calls(spark, sf001)
    summaries = periods.save_daily_summaries(calls, f"{scratch}/days")
    names = [None, *(r[0] for r in calls.select("neighborhood").where("neighborhood is not null").distinct().orderBy("neighborhood").limit(3).collect())]
    day, hood = F.to_date(parse_date("call_date")), F.col("neighborhood")
    chosen = calls.where(day.between("2010-02-03", "2013-11-30") & (hood.isNull() | hood.isin(names[1:])))
    exact = chosen.agg(F.count_distinct("call_number"), F.count_distinct(normalize_address("address"))).first()
    got = periods.distinct_in_period(summaries, dt.date(2010, 2, 3), dt.date(2013, 11, 30), names).first()
    assert all(abs(a - b) <= 0.03 * b for a, b in zip(got, exact, strict=True)) and exact[0] > 0
    assert [*periods.distinct_in_period(summaries, dt.date(1990, 1, 1), dt.date(1990, 1, 1)).first()] == [0, 0]
