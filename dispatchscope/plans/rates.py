"""When a neighborhood's daily number of calls changed lastingly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.operators.breaks import rate_periods
from dispatchscope.operators.typing import time_of
from dispatchscope.sources.tables import read_calls


def call_rate_breaks(calls: DataFrame) -> DataFrame:
    """Periods of steady daily calls per neighborhood (null is a group too).

    A day's count is its distinct call numbers; rows without a valid call date are left out.
    """
    dated = calls.select("neighborhood", F.to_date(time_of(calls, "call_date")).alias("day"), "call_number").where("day is not null")
    daily = dated.groupBy("neighborhood", "day").agg(F.count_distinct("call_number").alias("n"))
    return rate_periods(daily, "neighborhood", "day", "n").withColumnsRenamed({"n_events": "n_calls", "events_per_day": "calls_per_day"})


def run_call_rate_breaks(spark: SparkSession, root: str) -> DataFrame:
    return call_rate_breaks(read_calls(spark, root))
