"""Units that are regularly sent to the same calls."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.sources.parquet import saved
from dispatchscope.sources.tables import read_calls


def units_sent_together(calls: DataFrame, least_calls: int = 5, per_thousand: int = 1) -> DataFrame:
    """One row per team and member: how likely the member goes when all others do.

    A team is any set of two or more units sent together to ``least_calls`` calls and to
    ``per_thousand`` of all calls, whoever else went. Frequent sets are found by growing
    them from a tree of common prefixes, so sets that are too rare are never built.
    """
    sent = saved(calls.groupBy("call_number").agg(F.collect_set("unit_id").alias("items")), "sent_units").select("items")
    n = sent.count()
    least = max(least_calls, -(-n * per_thousand // 1000))
    # Half a call below the limit, so that rounding the share up gives the limit itself.
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(sent)
    found = model.freqItemsets.where(F.col("freq") >= least).select(F.array_sort("items").alias("team"), F.col("freq").alias("n_calls"))
    sets = saved(found, "frequent_teams")
    members = sets.where(F.size("team") > 1).select("*", F.explode("team").alias("then_unit"))
    others = members.withColumn("given_units", F.array_remove("team", F.col("then_unit")))
    given = sets.select(F.col("team").alias("given_units"), F.col("n_calls").alias("n_given"))
    return others.join(given, "given_units").select(
        "given_units", "then_unit", "n_calls", (F.col("n_calls") / F.lit(max(n, 1))).alias("support"), (F.col("n_calls") / F.col("n_given")).alias("confidence")
    )


def run_units_sent_together(spark: SparkSession, root: str) -> DataFrame:
    return units_sent_together(read_calls(spark, root))
