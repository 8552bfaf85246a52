"""Streaming jobs: exactly-once across a stop and restart, equal to batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from dispatchscope.operators.typing import typed_calls
from dispatchscope.operators.versions import merge_versions
from dispatchscope.plans import quality
from dispatchscope.sources.tables import read_calls, read_refresh
from dispatchscope.streaming import jobs
from tests.compare import assert_same


def _land_in_two(df, landing):
    # Rows land in two phases, split at the median load time; every row lands once.
    split = df.agg(F.percentile_approx("data_loaded_at", 0.5)).first()[0]
    first = df.filter(F.col("data_loaded_at") < F.lit(split))
    second = df.filter(F.col("data_loaded_at") >= F.lit(split))
    yield lambda: first.repartition(3).write.mode("append").parquet(landing)
    yield lambda: second.repartition(3).write.mode("append").parquet(landing)


def _same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_survives_restart_without_loss_or_repeat(spark, odd, scratch):
    calls = read_calls(spark, odd)
    landing, chk, table = f"{scratch}/in", f"{scratch}/chk", f"{scratch}/table"
    for land in _land_in_two(calls, landing):
        land()
        jobs.run_to_completion(jobs.start_ingest(spark, landing, table, chk, max_files_per_trigger=1))
    # A restart with nothing new adds nothing.
    jobs.run_to_completion(jobs.start_ingest(spark, landing, table, chk, max_files_per_trigger=1))
    _same_rows(spark.read.parquet(table), typed_calls(calls))


def test_dedupe_remembers_across_restart(spark, odd, scratch):
    calls = read_calls(spark, odd)
    landing, chk, table = f"{scratch}/in", f"{scratch}/chk", f"{scratch}/table"
    for land in _land_in_two(calls, landing):
        land()
        jobs.run_to_completion(jobs.start_dedupe(spark, landing, table, chk, max_files_per_trigger=1))
    _same_rows(spark.read.parquet(table), quality.dedupe_rows(calls))


def test_running_counts_equal_batch_counts(spark, odd, scratch):
    calls = read_calls(spark, odd)
    landing, chk, sink = f"{scratch}/in", f"{scratch}/chk", f"{scratch}/sink"
    for land in _land_in_two(calls, landing):
        land()
        jobs.run_to_completion(jobs.start_daily_type_counts(spark, landing, sink, chk, max_files_per_trigger=1))
    from dispatchscope.functions.timestamps import parse_date

    batch = (calls.select(F.to_date(parse_date("call_date")).alias("call_date"), "call_type")
             .filter("call_date IS NOT NULL").groupBy("call_date", "call_type").count())
    assert_same(jobs.read_daily_type_counts(spark, sink).collect(), batch.collect())


def test_sliding_windows_equal_batch_windows(spark, odd, scratch):
    calls = read_calls(spark, odd)
    landing, chk, sink = f"{scratch}/in", f"{scratch}/chk", f"{scratch}/sink"
    for land in _land_in_two(calls, landing):
        land()
        jobs.run_to_completion(jobs.start_sliding_hour_counts(spark, landing, sink, chk, max_files_per_trigger=1))
    from dispatchscope.functions.timestamps import parse_datetime

    rows = calls.select("row_id", "neighborhood", parse_datetime("received_dttm").alias("t")).filter(
        "t IS NOT NULL AND neighborhood IS NOT NULL").distinct()
    batch = rows.groupBy("neighborhood", F.window("t", "60 minutes", "15 minutes").alias("w")).agg(
        F.count_distinct("row_id")).select("neighborhood", "w.start", "w.end", "count(DISTINCT row_id)")
    got = jobs.read_sliding_hour_counts(spark, sink)
    assert_same(got.collect(), batch.collect())
    starts = got.select(F.minute("window_start").alias("m")).distinct().collect()
    assert {r.m for r in starts} <= {0, 15, 30, 45}


def test_refresh_upserts_equal_batch_merge_and_replay_is_harmless(spark, odd, scratch):
    calls, refresh = read_calls(spark, odd), read_refresh(spark, odd)
    table, landing, chk = f"{scratch}/table", f"{scratch}/in", f"{scratch}/chk"
    jobs.init_versioned_table(calls, table)
    for land in _land_in_two(refresh, landing):
        land()
        jobs.run_to_completion(jobs.start_refresh_upserts(spark, landing, table, chk, max_files_per_trigger=1))
    want = merge_versions(calls, refresh)
    _same_rows(jobs.read_versioned_table(spark, table), want)
    # Replaying every batch into a second checkpoint adds copies of the same
    # versions; the current table is unchanged.
    jobs.run_to_completion(jobs.start_refresh_upserts(spark, landing, table, f"{scratch}/chk2", max_files_per_trigger=1))
    _same_rows(jobs.read_versioned_table(spark, table), want)
    jobs.compact_versioned_table(spark, table, f"{scratch}/compacted")
    _same_rows(jobs.read_versioned_table(spark, f"{scratch}/compacted"), want)


def test_watermarked_days_close_once_and_drop_rows_later_than_allowed(spark, scratch):
    from dispatchscope.schema import CALLS_SCHEMA

    def rows(stamps, tag):
        # Call rows made up for the test: only the receipt text and ids matter.
        out = []
        for i, s in enumerate(stamps):
            r = {f.name: None for f in CALLS_SCHEMA.fields}
            r.update(call_number=i, row_id=f"{tag}-{i}", received_dttm=s)
            out.append(r)
        return spark.createDataFrame(out, CALLS_SCHEMA)

    landing, chk, target = f"{scratch}/in", f"{scratch}/chk", f"{scratch}/days"
    first = ["01/01/2016 10:00:00 AM", "01/01/2016 11:00:00 PM", "01/02/2016 09:00:00 AM",
             "01/03/2016 09:00:00 AM", "01/05/2016 06:00:00 PM"]
    rows(first, "a").coalesce(1).write.mode("append").parquet(landing)
    jobs.run_to_completion(jobs.start_watermarked_daily_counts(spark, landing, target, chk, lateness="2 days"))
    # The 1 January row arrives after the watermark (5 January 18:00 minus two days) passed that day.
    second = ["01/01/2016 08:00:00 PM", "01/06/2016 01:00:00 AM", "01/09/2016 12:00:00 PM"]
    rows(second, "b").coalesce(1).write.mode("append").parquet(landing)
    jobs.run_to_completion(jobs.start_watermarked_daily_counts(spark, landing, target, chk, lateness="2 days"))
    jobs.run_to_completion(jobs.start_watermarked_daily_counts(spark, landing, target, chk, lateness="2 days"))
    got = sorted((r.call_date.isoformat(), r.n_rows) for r in spark.read.parquet(target).collect())
    # Days before 7 January 12:00 (9 January 12:00 minus two days) are closed; 1 January keeps 2 rows.
    assert got == [("2016-01-01", 2), ("2016-01-02", 1), ("2016-01-03", 1), ("2016-01-05", 1), ("2016-01-06", 1)]
