"""Streaming ingest, dedupe, running counts, sliding windows and upserts.

Sinks that only append use Spark's Parquet file sink, whose commit log makes
each micro-batch land exactly once. Sinks that update results use
``foreachBatch`` and write batch ``N`` to its own ``batch_id=N`` folder with
overwrite, so a batch replayed after a failure replaces its own earlier
attempt; readers resolve the newest value per key across batches.

Stateful operators (running counts without a watermark, seen row ids) keep
state per key in the checkpoint. Those that remember every row id hold it in
RocksDB, on the executors' disks instead of in their heap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dispatchscope.functions.timestamps import ntz_literal, parse_date, parse_datetime
from dispatchscope.operators.typing import typed_calls
from dispatchscope.operators.versions import merge_versions
from dispatchscope.schema import CALLS_SCHEMA
from dispatchscope.sources.parquet import write_parquet


def read_call_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of call rows from Parquet files arriving in ``landing``."""
    reader = spark.readStream.schema(CALLS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on hold state in RocksDB; a restarted stream keeps the store it began with.

    A join keeps both sides in one store per task instead of four. Rows in state aren't counted,
    since that takes a lookup for each one written.
    """
    store = "spark.sql.streaming.stateStore"
    spark.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(f"{store}.rocksdb.trackTotalNumberOfRows", "false")
    spark.conf.set("spark.sql.streaming.join.stateFormatVersion", "3")


def _changelog_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def read_changelog(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Newest row per ``keys`` across a ``foreachBatch`` change log."""
    log = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


def start_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = 1000) -> StreamingQuery:
    """Type arriving call rows (ten parsed timestamps, call year) and append
    them to the Parquet table ``target``; each row lands exactly once."""
    typed = typed_calls(read_call_stream(spark, landing, max_files_per_trigger))
    return (
        typed.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _instant(ntz: F.Column) -> F.Column:
    """The instant whose UTC reading is the wall-clock ``timestamp_ntz`` (for watermarks)."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", ntz_literal("1970-01-01 00:00:00"), ntz))


def start_dedupe(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = 1000) -> StreamingQuery:
    """Append each row id's first arrival to ``target``; later copies, before
    or after a restart, are dropped using the row ids kept in state. Every row
    id ever seen is remembered, which is exact however late a copy arrives."""
    keep_state_on_disk(spark)
    stream = read_call_stream(spark, landing, max_files_per_trigger)
    return (
        stream.dropDuplicates(["row_id"])
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_daily_type_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                            max_files_per_trigger: int | None = 1000) -> StreamingQuery:
    """Running rows per (call date, call type), however late rows arrive.

    No watermark: every group stays open, and its state is one count. Each
    micro-batch writes the groups it changed to the change log ``sink``; read
    the current totals with ``read_daily_type_counts``.
    """
    stream = read_call_stream(spark, landing, max_files_per_trigger)
    counts = (
        stream.select(F.to_date(parse_date("call_date")).alias("call_date"), "call_type")
        .filter(F.col("call_date").isNotNull())
        .groupBy("call_date", "call_type")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_type_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_changelog(spark, sink, ["call_date", "call_type"])


def start_sliding_hour_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                              max_files_per_trigger: int | None = 1000, length: str = "60 minutes",
                              slide: str = "15 minutes") -> StreamingQuery:
    """Distinct dispatches per neighborhood in sliding windows of the receipt time.

    Windows are ``length`` long and start every ``slide`` (half-open). Row ids
    are de-duplicated in state first, then counted per window; late rows
    update their windows.
    """
    keep_state_on_disk(spark)
    stream = read_call_stream(spark, landing, max_files_per_trigger)
    rows = (
        stream.select("row_id", "neighborhood", parse_datetime("received_dttm").alias("received"))
        .filter(F.col("received").isNotNull() & F.col("neighborhood").isNotNull())
        .dropDuplicates(["row_id"])
    )
    counts = rows.groupBy("neighborhood", F.window("received", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows")
    ).select("neighborhood", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_rows")
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_sliding_hour_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_changelog(spark, sink, ["neighborhood", "window_start"])


def start_watermarked_daily_counts(spark: SparkSession, landing: str, target: str, checkpoint: str,
                                   lateness: str = "2 days",
                                   max_files_per_trigger: int | None = 1000) -> StreamingQuery:
    """Per-day rows by receipt time, each day emitted once when it closes.

    A day closes when the watermark (latest receipt time seen minus
    ``lateness``) passes its end; rows for a closed day are dropped, and the
    state of closed days is released, so state stays bounded.
    """
    stream = read_call_stream(spark, landing, max_files_per_trigger)
    # Watermarks need an instant: the wall-clock receipt time is mapped to the
    # instant with the same UTC reading, so day windows (aligned to UTC
    # midnight) are exactly the wall-clock days, whatever the session zone.
    received = _instant(parse_datetime("received_dttm"))
    rows = stream.select(received.alias("received")).filter(F.col("received").isNotNull())
    day = F.date_add(F.lit(_dt.date(1970, 1, 1)), F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    counts = (
        rows.withWatermark("received", lateness)
        .groupBy(F.window("received", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(day.alias("call_date"), "n_rows")
    )
    return (
        counts.writeStream.outputMode("append").format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def init_versioned_table(snapshot: DataFrame, table: str) -> None:
    """Create a versioned calls table at ``table`` from a starting snapshot."""
    write_parquet(snapshot, f"{table}/base")


def start_refresh_upserts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = 1000) -> StreamingQuery:
    """Upsert each micro-batch of refreshed call versions into ``table``.

    A batch is written to ``table/changes/batch_id=N`` (a replay overwrites
    its own folder); ``read_versioned_table`` resolves base and changes to
    the newest version per row id, changes winning ties. Only the batch's
    rows are written, never the whole table, and the result does not depend
    on arrival order.
    """
    stream = read_call_stream(spark, landing, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(_changelog_writer(f"{table}/changes"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_versioned_table(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of a versioned table: newest version per row id."""
    base = spark.read.parquet(f"{table}/base")
    try:
        changes = spark.read.schema(CALLS_SCHEMA).parquet(f"{table}/changes")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return base  # no micro-batch has been applied yet
    return merge_versions(base, changes.select(*base.columns))


def compact_versioned_table(spark: SparkSession, table: str, target: str) -> None:
    """Write the current rows of ``table`` as the base of a new table ``target``."""
    write_parquet(read_versioned_table(spark, table), f"{target}/base")
