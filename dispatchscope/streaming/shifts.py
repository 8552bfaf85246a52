"""Busy spells of units: runs of dispatches that end after a quiet time.

Each micro-batch is reduced to its own spells and appends them. Spells of different batches
that lie close enough together are one, whatever their order of arrival, so reading joins
them and a late row can extend a spell or connect two. The stream itself only remembers
which rows it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dispatchscope.functions.timestamps import seconds_between
from dispatchscope.operators.typing import time_of
from dispatchscope.plans.sqltext import datetime_sql
from dispatchscope.sources.parquet import write_parquet
from dispatchscope.streaming.jobs import keep_state_on_disk, read_call_stream

QUIET_HOURS = 12
SPELLS = "unit_id string, first_dispatch timestamp_ntz, last_dispatch timestamp_ntz, n_dispatches long"


def dispatches(calls: DataFrame) -> DataFrame:
    """Each distinct row with a valid dispatch time as a spell of one dispatch."""
    time = time_of(calls, "dispatch_dttm")
    rows = calls.dropDuplicates(["row_id"]).select("unit_id", time.alias("first_dispatch"), time.alias("last_dispatch"), F.lit(1).cast("long").alias("n_dispatches"))
    return rows.where("first_dispatch is not null")


def joined_spells(spells: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Spells of a unit with at most ``quiet_hours`` (one or more) between them, made one.

    Those that begin in the same hour are joined before the shuffle, so a unit has no more
    rows in a task than its history has hours.
    """
    sums = [F.min("first_dispatch").alias("first_dispatch"), F.max("last_dispatch").alias("last_dispatch"), F.sum("n_dispatches").alias("n_dispatches")]
    hourly = spells.groupBy("unit_id", F.date_trunc("hour", "first_dispatch").alias("_hour")).agg(*sums)
    in_order = Window.partitionBy("unit_id").orderBy("first_dispatch")
    busy_until = F.max("last_dispatch").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = hourly.withColumn("_until", busy_until).withColumn("_new", F.coalesce(seconds_between("_until", "first_dispatch") > quiet_hours * 3600, F.lit(True)))
    numbered = starts.withColumn("_spell", F.count_if("_new").over(in_order))
    return numbered.groupBy("unit_id", "_spell").agg(*sums).drop("_spell")


def start_unit_shifts(spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = 1000) -> StreamingQuery:
    """Append the spells of each micro-batch to ``sink``; a batch that runs again replaces its own."""
    keep_state_on_disk(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        joined_spells(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return (
        dispatches(read_call_stream(spark, landing, max_files_per_trigger))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_unit_shifts(spark: SparkSession, sink: str) -> DataFrame:
    """The spells of all batches so far."""
    return joined_spells(spark.read.schema(SPELLS).parquet(sink))


def compact_unit_shifts(spark: SparkSession, sink: str, target: str) -> None:
    """Write the spells so far as one batch to the new folder ``target``, for a stream that goes on there."""
    write_parquet(read_unit_shifts(spark, sink), f"{target}/batch_id=-1")


UNIT_SHIFTS_SQL = (
    f"WITH d AS (SELECT unit_id, {datetime_sql('dispatch_dttm')} AS t FROM service_calls QUALIFY row_number() OVER (PARTITION BY row_id) = 1), "
    "s AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY unit_id ORDER BY t) > INTERVAL 12 HOUR, true) AS starts FROM d WHERE t IS NOT NULL), "
    "n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY unit_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS spell FROM s) "
    "SELECT unit_id, min(t) AS first_dispatch, max(t) AS last_dispatch, count(*) AS n_dispatches FROM n GROUP BY unit_id, spell"
)
