"""Daily call volume per battalion: history and a seasonal forecast.

The forecast is a weekday-seasonal average over the whole history: for each
battalion and weekday, the mean (and spread) of daily distinct calls, a day's
weight halving every ``half_life`` weeks, shrunk towards the battalion's overall
mean and projected onto the next ``horizon`` days. Days without calls count as
0 up to the last date of the history, also for a battalion that stopped earlier.
The date spine's size is bounded by the time span, not by rows; no cross join and nothing collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.operators.typing import time_of
from dispatchscope.plans.sqltext import date_sql
from dispatchscope.sources.tables import read_calls


def daily_battalion_calls(calls: DataFrame) -> DataFrame:
    """Distinct calls per (battalion, call date), days without calls filled with 0
    from each battalion's first call date to the last one of all."""
    day = F.to_date(time_of(calls, "call_date")).alias("call_date")
    counts = (
        calls.filter(F.col("battalion").isNotNull())
        .select("battalion", day, "call_number")
        .filter(F.col("call_date").isNotNull())
        .groupBy("battalion", "call_date")
        .agg(F.count_distinct("call_number").alias("n_calls"))
    )
    last = counts.select(F.max("call_date")).scalar()
    firsts = counts.groupBy("battalion").agg(F.min("call_date").alias("first"))
    spine = firsts.select("battalion", F.explode(F.sequence("first", last)).alias("call_date"))
    return spine.join(counts, ["battalion", "call_date"], "left").select(
        "battalion", "call_date", F.coalesce(F.col("n_calls"), F.lit(0)).cast("bigint").alias("n_calls")
    )


def seasonal_forecast(daily: DataFrame, origin: F.Column, horizon: int = 28, half_life: float = 26,
                      shrink: float | None = None) -> DataFrame:
    """Forecast the ``horizon`` days after ``origin`` from all days up to it.

    ``daily`` holds (battalion, call_date, n_calls) with zero days filled in;
    ``origin`` is a date column expression (a literal or a scalar subquery).
    A day ``half_life`` weeks old counts half as much as the latest. The
    expected value of a weekday is its mean shrunk towards the battalion's
    mean over all days, with the weight of ``shrink`` latest days (default:
    ``half_life``), so a weekly pattern counts only as far as the history supports it.
    """
    shrink = float(half_life if shrink is None else shrink)
    age = F.date_diff(origin, "call_date") / (7.0 * half_life)
    past = daily.filter(F.col("call_date") <= origin).select(
        "battalion", (F.weekday("call_date") + 1).alias("weekday"), F.col("n_calls").alias("_n"), F.pow(F.lit(0.5), age).alias("_w")
    )
    by_day = past.groupBy("battalion", "weekday").agg(
        F.sum("_w").alias("_weight"),
        F.sum(F.col("_w") * F.col("_n")).alias("_sum"),
        F.sum(F.col("_w") * F.col("_n") ** 2).alias("_squares"),
        F.count(F.lit(1)).alias("n_history_days"),
    )
    level = by_day.groupBy("battalion").agg((F.sum("_sum") / F.sum("_weight")).alias("_level"))
    mean = F.col("_sum") / F.col("_weight")
    profile = by_day.join(level, "battalion").withColumns({
        "expected_calls": (F.col("_sum") + shrink * F.col("_level")) / (F.col("_weight") + shrink),
        "_sd": F.sqrt(F.greatest(F.lit(0.0), F.col("_squares") / F.col("_weight") - mean * mean)),
    })
    # First forecast day with this weekday, then every seventh day to the horizon.
    start = F.date_add(origin, 1)
    offset = F.pmod(F.col("weekday") - (F.weekday(start) + 1), F.lit(7))
    first = F.date_add(start, offset.cast("int"))
    last = F.date_add(origin, horizon)
    dates = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
    out = profile.withColumn("forecast_date", F.explode(dates))
    return out.select(
        "battalion",
        "forecast_date",
        F.col("weekday").cast("int").alias("weekday"),
        F.col("expected_calls").cast("double").alias("expected_calls"),
        F.greatest(F.lit(0.0), F.col("expected_calls") - 1.96 * F.col("_sd")).alias("low"),
        (F.col("expected_calls") + 1.96 * F.col("_sd")).alias("high"),
        "n_history_days",
    )


def call_volume_forecast(calls: DataFrame, horizon: int = 28, half_life: float = 26) -> DataFrame:
    """Per battalion, expected daily calls for each of the ``horizon`` days after
    the latest call date in the history."""
    daily = daily_battalion_calls(calls)
    origin = daily.select(F.max("call_date")).scalar()
    return seasonal_forecast(daily, origin, horizon, half_life)


def run_call_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return call_volume_forecast(read_calls(spark, root))


def forecast_backtest(calls: DataFrame, horizon: int = 28, half_life: float = 26) -> DataFrame:
    """Hold out the last ``horizon`` days, forecast them from all days before,
    and report per battalion the mean absolute error of the forecast and of a
    flat baseline (the mean of all earlier days)."""
    daily = daily_battalion_calls(calls)
    last = daily.select(F.max("call_date")).scalar()
    origin = F.date_sub(last, horizon)
    fc = seasonal_forecast(daily, origin, horizon, half_life)
    actual = daily.filter(F.col("call_date") > origin).withColumnRenamed("call_date", "forecast_date")
    flat = daily.filter(F.col("call_date") <= origin).groupBy("battalion").agg(F.avg("n_calls").alias("_flat"))
    scored = fc.join(actual, ["battalion", "forecast_date"]).join(flat, "battalion")
    return scored.groupBy("battalion").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.abs(F.col("expected_calls") - F.col("n_calls"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("_flat") - F.col("n_calls"))).alias("mae_flat"),
    )


def weekday_forecast(calls: DataFrame, horizon: int = 28, decay: float = 0.95) -> DataFrame:
    """Per battalion, expected calls on each of the ``horizon`` days after the
    last call date: the weighted mean of all earlier days of the same weekday.

    The latest such day weighs 1 and each week before it ``decay`` (below 1)
    times the next; days without calls since the battalion's first count as 0.
    They add nothing to the sum, and the weights of ``n`` weeks sum to
    ``(1 - decay^n) / (1 - decay)``, so no row per day is made for them.
    """
    counts = (
        calls.select("battalion", F.to_date(time_of(calls, "call_date")).alias("day"), "call_number")
        .filter("day IS NOT NULL").groupBy("battalion", "day").agg(F.count_distinct("call_number").alias("n"))
    )
    last = counts.select(F.max("day")).scalar()
    aged = counts.withColumn("age", F.date_diff(last, "day"))
    weighted = F.col("n") * F.pow(F.lit(float(decay)), F.floor(F.col("age") / 7))
    # One sum per weekday, by its latest day's distance from the last date of all.
    sums = [F.sum(F.when(F.col("age") % 7 == i, weighted).otherwise(0.0)) for i in range(7)]
    history = aged.groupBy("battalion").agg(F.max("age").alias("span"), F.array(*sums).alias("sums"))
    ahead = history.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    behind = F.pmod(-F.col("ahead"), F.lit(7))
    weeks = F.floor((F.col("span") - behind) / 7) + 1
    weights = (1 - F.pow(F.lit(float(decay)), weeks)) / (1 - decay)
    return ahead.select(
        "battalion", F.date_add(last, F.col("ahead")).alias("forecast_date"),
        F.when(weeks > 0, F.get("sums", behind) / weights).alias("expected_calls"),
    )


def run_call_volume_forecast_daily(spark: SparkSession, root: str) -> DataFrame:
    return weekday_forecast(read_calls(spark, root))


CALL_VOLUME_FORECAST_DAILY_SQL = (
    f"WITH c AS (SELECT coalesce(battalion, '(none)') AS b, CAST({date_sql('call_date')} AS DATE) AS d, call_number "
    f"FROM service_calls), n AS (SELECT b, d, count(DISTINCT call_number) AS n FROM c WHERE d IS NOT NULL GROUP BY 1, 2), "
    f"l AS (SELECT max(d) AS last FROM n), h AS (SELECT b, CAST(unnest(range(min(d), (SELECT last FROM l) + INTERVAL 1 DAY, "
    f"INTERVAL 1 DAY)) AS DATE) AS d FROM n GROUP BY b), f AS (SELECT b, (SELECT last FROM l) + CAST(i AS INTEGER) AS day "
    f"FROM (SELECT DISTINCT b FROM n), range(1, 29) r(i)), p AS (SELECT f.b, f.day, coalesce(n.n, 0) AS n, h.d, "
    f"pow(0.95, (max(h.d) OVER (PARTITION BY f.b, f.day) - h.d) / 7) AS w FROM f "
    f"LEFT JOIN h ON h.b = f.b AND (f.day - h.d) % 7 = 0 LEFT JOIN n ON n.b = h.b AND n.d = h.d) "
    f"SELECT nullif(b, '(none)') AS battalion, day AS forecast_date, sum(w * n) / sum(w) AS expected_calls FROM p GROUP BY b, day"
)
