"""Ranges of ids that are spread unevenly."""

from __future__ import annotations

from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from dispatchscope.llm.ranges import range_bounds, range_of


@pytest.mark.parametrize("ids", [
    [*range(20_000), 10**17],
    [cluster * 10**12 + i * (cluster + 1) for cluster in (-3, 0, 5) for i in range(5_000 + 2_000 * cluster if cluster >= 0 else 400)],
    [7] * 3_000 + [*range(9_000)],
    [1, 2, 3, None, None],
])
def test_ranges_hold_alike_many_rows(spark, ids):
    df = spark.createDataFrame([(i, "x") for i in ids], "id long, text string").repartition(3)
    bounds = range_bounds(df, "id", "text")
    assert bounds == sorted(set(bounds)) == range_bounds(df.repartition(5), "id", "text") and len(bounds) < 8
    got = df.select("id", range_of("id", bounds).alias("range")).collect()
    assert all(r.range == sum(b <= r.id for b in bounds) if r.id is not None else r.range == 0 for r in got)
    sizes = Counter(r.range for r in got if r.id != 7).values()
    assert max(sizes) <= 3 * median(sizes)


def test_ranges_follow_the_size_of_texts(spark, monkeypatch):
    monkeypatch.setattr("dispatchscope.llm.ranges.RANGE_BYTES", 1000)
    df = spark.range(2_000).withColumn("text", F.lit("x" * 10))
    assert len(range_bounds(df, "id", "text")) == 19
    assert len(range_bounds(df, "id", "text", ranges=3)) == 2
    assert range_bounds(df.limit(0), "id", "text") == []
