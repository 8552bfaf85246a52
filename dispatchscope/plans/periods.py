"""How many different calls and addresses an area had, in any period.

Counting distinct values needs all rows of the period. Here each day of each neighborhood
is summed up once by two HyperLogLog sketches, which can be merged: something that occurs on
several days counts once. Small sets are kept as they are, so a quiet day takes a few bytes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.functions.text import normalize_address
from dispatchscope.operators.typing import time_of
from dispatchscope.sources.parquet import write_parquet
from dispatchscope.sources.storage import new_run_dir
from dispatchscope.sources.tables import read_calls

#: Bits of a sketch's size. The standard error of merged sketches is 1.04 / 2 ** (16 / 2), or 0.4%.
BITS = 16
SKETCHES = {"calls": "n_calls_est", "addresses": "n_addresses_est"}


def save_daily_summaries(calls: DataFrame, path: str) -> DataFrame:
    """Write one row per neighborhood and day to ``path``, and read it back.

    ``calls`` and ``addresses`` sketch the call numbers and the normalized addresses; null
    addresses and rows without a valid call date are left out.
    """
    rows = calls.select("neighborhood", F.to_date(time_of(calls, "call_date")).alias("day"), "call_number", normalize_address("address").alias("address"))
    daily = rows.where("day is not null").groupBy("neighborhood", "day").agg(
        F.hll_sketch_agg("call_number", BITS).alias("calls"), F.hll_sketch_agg("address", BITS).alias("addresses")
    )
    write_parquet(daily, path)
    return daily.sparkSession.read.schema(daily.schema).parquet(path)


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(*(F.hll_union_agg(x).alias(x) for x in SKETCHES))


def _estimates() -> list:
    return [F.coalesce(F.hll_sketch_estimate(x), F.lit(0)).cast("double").alias(name) for x, name in SKETCHES.items()]


def distinct_in_period(summaries: DataFrame, first: dt.date, last: dt.date, neighborhoods: Sequence[str | None] | None = None) -> DataFrame:
    """Estimates of the distinct calls and addresses from ``first`` to ``last``, both included,
    in some neighborhoods taken together (all if none are given)."""
    chosen = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    if neighborhoods is not None:
        names = [x for x in neighborhoods if x is not None]
        chosen = chosen.where(F.coalesce(F.col("neighborhood").isin(names), F.lit(None in neighborhoods)))
    return _merged(chosen).select(*_estimates())


def rolling_distinct(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per neighborhood and month with a call, the estimates for the ``months`` that end with it.

    Days are merged into months first; a month then goes to the periods that hold it.
    """
    monthly = _merged(summaries.withColumn("month", F.trunc("day", "month")), "neighborhood", "month")
    ends = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i))
    spread = monthly.withColumn("month_start", F.explode(ends)).withColumn("own", F.col("month_start") == F.col("month"))
    periods = spread.groupBy("neighborhood", "month_start").agg(*(F.hll_union_agg(x).alias(x) for x in SKETCHES), F.bool_or("own").alias("own"))
    return periods.where("own").select("neighborhood", "month_start", *_estimates())


def run_distinct_calls_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct calls and addresses per neighborhood in every twelve months, from saved daily summaries."""
    return rolling_distinct(save_daily_summaries(read_calls(spark, root), new_run_dir(spark, "daily_summaries")))
