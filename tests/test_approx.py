"""Approximate analyses stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dispatchscope.functions.text import normalize_address
from dispatchscope.plans import addresses, joined, timing
from dispatchscope.sources.tables import read_calls


def test_distinct_address_estimates_within_ten_percent(spark, odd):
    got = {r.neighborhood: r for r in addresses.run_approx_distinct_addresses_by_neighborhood(spark, odd).collect()}
    c = read_calls(spark, odd)
    exact = c.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(normalize_address("address")).alias("d")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.neighborhood]
        assert g.n_rows == r.n_rows
        assert (g.n_addresses_est == 0) == (r.d == 0)
        assert abs(g.n_addresses_est - r.d) <= 0.1 * r.d


def test_heavy_addresses_bounds(spark, sf001):
    c = read_calls(spark, sf001)
    n = c.select("call_number").distinct().count()
    per = {r.address: r.n for r in addresses.calls_at_addresses(c).groupBy("address").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.address: r.n_calls_est for r in addresses.run_approx_heavy_addresses(spark, sf001).collect()}
    assert all(a in got for a, k in per.items() if k >= 0.001 * n)
    assert all(per[a] >= 0.001 * n / 2 and abs(est - per[a]) <= 0.0005 * n for a, est in got.items())


def test_approx_quantiles_within_rank_bound(spark, sf001):
    rows = timing._first_unit_response(read_calls(spark, sf001)).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.neighborhood, r.call_year), []).append(r.minutes)
    for r in timing.run_approx_response_time_quantiles(spark, sf001).collect():
        values = sorted(groups[(r.neighborhood, r.call_year)])
        assert r.n == len(values)
        for q, est in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= 0.01 * len(values) + 1


def test_numeric_profile_example(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    r = joined.numeric_profile(df).first()
    assert (r.col_name, r.n, r.mean, r.min, r.max) == ("x", 4, 4.0, 1.0, 10.0)
    assert abs(r.std - 4.082483) < 1e-6 and (r.p25, r.p50, r.p75) == (1.75, 2.5, 4.75)
    empty = joined.numeric_profile(spark.createDataFrame([(None,)], "x int")).first()
    assert empty.n == 0 and empty.mean is None and empty.std is None and empty.p50 is None


def test_exact_quantiles_match_numpy_with_narrow_brackets(spark):
    import numpy as np

    from dispatchscope.operators.explore import exact_quantiles

    rnd = np.random.default_rng(5)
    values = {"a": rnd.integers(0, 1000, 5000).astype(float), "b": rnd.normal(0, 1, 3001), "c": np.array([7.0])}
    rows = [(k, float(v)) for k, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "col_name string, v double")
    qs = [0.0, 0.25, 0.5, 0.9, 1.0]
    # A small accuracy forces real brackets (not whole columns) for a and b.
    got = {(r.col_name, r.qi): r.value for r in exact_quantiles(df, qs, accuracy=200).collect()}
    for k, vs in values.items():
        for i, q in enumerate(qs):
            assert abs(got[(k, i)] - float(np.quantile(vs, q))) < 1e-9


def test_exact_quantiles_of_few_values_need_no_other_path(spark):
    import numpy as np

    from dispatchscope.operators.explore import exact_quantiles

    rnd = np.random.default_rng(6)
    values = {f"{n}-{top}": rnd.integers(0, top, n).astype(float) for n in range(1, 13) for top in (3, 1000)}
    df = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs], "col_name string, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    for accuracy in (10, 100_000):
        got = {(r.col_name, r.qi): r.value for r in exact_quantiles(df, qs, accuracy=accuracy).collect()}
        want = {(k, i): float(np.quantile(vs, q)) for k, vs in values.items() for i, q in enumerate(qs)}
        assert got == pytest.approx(want, abs=1e-9)
