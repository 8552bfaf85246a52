"""Forecast, hot spots and transport model: brute force, properties and held-out skill."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from dispatchscope.functions.timestamps import parse_date
from dispatchscope.plans import forecast, transport
from dispatchscope.sources.tables import read_calls


def test_daily_counts_are_dense_and_complete(spark, sf001):
    c = read_calls(spark, sf001)
    daily = forecast.daily_battalion_calls(c).toPandas()
    for _, g in daily.groupby("battalion"):
        assert g.call_date.max() == daily.call_date.max()
        span = (g.call_date.max() - g.call_date.min()).days + 1
        assert len(g) == span == g.call_date.nunique()
    direct = (c.filter("battalion IS NOT NULL")
              .select("battalion", F.to_date(parse_date("call_date")).alias("d"), "call_number")
              .filter("d IS NOT NULL").distinct().count())
    assert daily.n_calls.sum() == direct


def made_calls(spark, rows):
    """Calls made up for a test: (call_number, battalion, call_date)."""
    return spark.createDataFrame(rows, "call_number long, battalion string, call_date string")


def test_battalion_that_stopped_gets_zero_days(spark):
    rows = [(1, "B01", "01/01/2019"), (2, "B01", "01/02/2019"), (3, "B02", "01/01/2019"), (4, "B02", "01/08/2019")]
    got = {(r.battalion, r.call_date.day): r.n_calls for r in forecast.daily_battalion_calls(made_calls(spark, rows)).collect()}
    assert got == {("B01", d): int(d <= 2) for d in range(1, 9)} | {("B02", d): int(d in (1, 8)) for d in range(1, 9)}


def test_forecast_weights_the_whole_history(spark):
    # Fridays 28 and 0 days before the last date: 4 calls, then 1; no other calls.
    rows = [(i, "B01", "01/04/2019") for i in range(4)] + [(9, "B01", "02/01/2019")]
    got = {r.weekday: r for r in forecast.call_volume_forecast(made_calls(spark, rows), horizon=7, half_life=4).collect()}
    weights = [0.5 ** (age / 28) for age in range(29)]
    level = (4 * weights[28] + 1) / sum(weights)
    friday = sum(weights[::7])
    assert got[5].n_history_days == 5 and got[5].forecast_date == dt.date(2019, 2, 8)
    assert math.isclose(got[5].expected_calls, (4 * weights[28] + 1 + 4 * level) / (friday + 4))
    assert math.isclose(got[1].expected_calls, 4 * level / (sum(weights[4::7]) + 4))


def test_call_keeps_its_hour_when_one_receipt_time_is_malformed(spark, sf001):
    one = read_calls(spark, sf001).filter("call_type = 'Medical Aid'").limit(1).drop("received_dttm", "call_date")
    rows = one.crossJoin(spark.createDataFrame([("N/A",), ("03/04/2016 05:06:07 PM",)], "received_dttm string")).withColumn("call_date", F.lit("03/04/2016"))
    assert transport.medical_call_examples(rows).first().hour == "17"


def test_forecast_held_out_error_near_flat_baseline(spark, data_root):
    c = read_calls(spark, f"{data_root}/sf0.1")
    r = forecast.forecast_backtest(c).agg(F.avg("mae_forecast").alias("f"), F.avg("mae_flat").alias("b")).first()
    assert r.f <= 1.05 * r.b


def test_transport_model_is_no_worse_than_base_rate_on_held_out_year(spark, sf001):
    c = read_calls(spark, sf001)
    preds = transport.transport_need_predictions(c)
    m = transport.evaluate_predictions(preds).first()
    examples = transport.medical_call_examples(c)
    last = examples.agg(F.max("call_year")).first()[0]
    assert m.n == examples.filter(F.col("call_year") == last).count()
    train_rate = examples.filter(F.col("call_year") < last).agg(F.avg("label")).first()[0]
    base_loss = -(m.base_rate * math.log(train_rate) + (1 - m.base_rate) * math.log(1 - train_rate))
    assert m.log_loss <= base_loss + 0.01
    assert m.accuracy >= m.majority_accuracy - 0.05
    assert 0.0 <= m.auc <= 1.0
