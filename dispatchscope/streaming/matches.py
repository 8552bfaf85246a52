"""Matching call rows with incident reports while both exports stream in.

Each side waits in the state of a stream-stream join until its partner arrives, for at most
a given time. Watermarks on both arrival times let Spark forget rows that can't find one any
more, so the state holds the rows of that time and no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dispatchscope.functions.timestamps import ntz_literal
from dispatchscope.schema import INCIDENTS_SCHEMA
from dispatchscope.streaming.jobs import keep_state_on_disk, read_call_stream


def _instant(time: str) -> Column:
    """The instant whose UTC reading is the wall-clock time, to the microsecond; watermarks need one."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz_literal("1970-01-01 00:00:00"), F.col(time)))


def matched(calls: DataFrame, reports: DataFrame, wait: str = "60 days") -> DataFrame:
    """Pairs of equal incident number that arrived at most ``wait`` apart, from streams or tables.

    ``matched_at`` is when the later one arrived. Repeated rows multiply, as in any join.
    """
    c = calls.select("incident_number", "row_id", "data_loaded_at", "called")
    r = reports.select(F.col("incident_number").alias("_number"), "exposure_number", F.col("data_as_of").alias("report_as_of"), "primary_situation", "reported")
    near = F.expr(f"called >= reported - INTERVAL {wait} AND called <= reported + INTERVAL {wait}")
    return c.join(r, (F.col("incident_number") == F.col("_number")) & near).select(
        "incident_number", "row_id", "exposure_number", "report_as_of", "primary_situation", F.greatest("data_loaded_at", "report_as_of").alias("matched_at")
    )


def start_report_matches(spark: SparkSession, calls: str, reports: str, target: str, checkpoint: str, wait: str = "60 days",
                         lateness: str = "31 days", max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Append each match to the Parquet table ``target`` once both of its rows have landed.

    Rows may arrive up to ``lateness`` after later ones of their export; those that come
    later still are dropped. The checkpoint keeps the waiting rows across restarts.
    """
    keep_state_on_disk(spark)
    called = read_call_stream(spark, calls, max_files_per_trigger).withColumn("called", _instant("data_loaded_at"))
    landed = spark.readStream.schema(INCIDENTS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(reports)
    reported = landed.withColumn("reported", _instant("data_as_of"))
    found = matched(called.withWatermark("called", lateness), reported.withWatermark("reported", lateness), wait)
    return (
        found.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
