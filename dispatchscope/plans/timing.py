"""How fast units respond and how long they stay committed.

Durations come from strictly parsed date-times; rows whose texts do not parse
drop out of the duration they feed. Exact medians and percentiles use
``percentile`` (linear interpolation at ``(n - 1) * q``), whose state per group
is a map from distinct value to count: durations are whole seconds, so that
state is bounded by the distinct durations of a group, not by its rows, and
partial maps are merged map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.functions.timestamps import minutes_between
from dispatchscope.operators.ordered import max_running_sum
from dispatchscope.operators.typing import call_year_of, time_of
from dispatchscope.plans.sqltext import date_sql, datetime_sql, minutes_sql, year_sql
from dispatchscope.sources.tables import read_calls

_YEAR = year_sql("call_date")


def _first_unit_response(calls: DataFrame) -> DataFrame:
    """Distinct first-dispatched rows with call year and response minutes >= 0."""
    rows = calls.filter(F.col("unit_sequence") == 1).select(
        "row_id",
        "neighborhood",
        "final_priority",
        call_year_of(calls).alias("call_year"),
        minutes_between(time_of(calls, "received_dttm"), time_of(calls, "on_scene_dttm")).alias("minutes"),
    )
    return rows.distinct().filter(F.col("call_year").isNotNull() & (F.col("minutes") >= 0))


_RESPONSE_ROWS_SQL = (
    f"(SELECT DISTINCT row_id, neighborhood, final_priority, {_YEAR} AS call_year, "
    f"{minutes_sql(datetime_sql('received_dttm'), datetime_sql('on_scene_dttm'))} AS minutes "
    f"FROM service_calls WHERE unit_sequence = 1)"
)


def response_time_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Exact median and 90th-percentile response minutes per neighborhood and year."""
    out = _first_unit_response(calls).groupBy("neighborhood", "call_year").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("minutes", [0.5, 0.9]).alias("_q")
    )
    return out.select(
        "neighborhood", "call_year", "n",
        F.col("_q")[0].alias("median_minutes"), F.col("_q")[1].alias("p90_minutes"),
    )


def run_response_time_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return response_time_by_neighborhood(read_calls(spark, root))


RESPONSE_TIME_BY_NEIGHBORHOOD_SQL = (
    f"SELECT neighborhood, call_year, count(*) AS n, quantile_cont(minutes, 0.5) AS median_minutes, "
    f"quantile_cont(minutes, 0.9) AS p90_minutes FROM {_RESPONSE_ROWS_SQL} "
    f"WHERE call_year IS NOT NULL AND minutes >= 0 GROUP BY 1, 2"
)


def approx_response_time_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile with a fixed-size sketch per group.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the history; rank error is at most ``n / accuracy``.
    """
    out = _first_unit_response(calls).groupBy("neighborhood", "call_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "neighborhood", "call_year", "n",
        F.col("_q")[0].cast("double").alias("median_minutes"),
        F.col("_q")[1].cast("double").alias("p90_minutes"),
    )


def run_approx_response_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_response_time_quantiles(read_calls(spark, root))


def response_time_by_priority(calls: DataFrame) -> DataFrame:
    """Exact median response minutes per final priority and call year."""
    return _first_unit_response(calls).groupBy("final_priority", "call_year").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("minutes", 0.5).alias("median_minutes")
    )


def run_response_time_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return response_time_by_priority(read_calls(spark, root))


RESPONSE_TIME_BY_PRIORITY_SQL = (
    f"SELECT final_priority, call_year, count(*) AS n, quantile_cont(minutes, 0.5) AS median_minutes "
    f"FROM {_RESPONSE_ROWS_SQL} WHERE call_year IS NOT NULL AND minutes >= 0 GROUP BY 1, 2"
)


def hospital_turnaround_times(calls: DataFrame) -> DataFrame:
    """Median minutes from transport to hospital and hospital to available, per year."""
    transport, hospital, available = (
        time_of(calls, "transport_dttm"), time_of(calls, "hospital_dttm"), time_of(calls, "available_dttm")
    )
    rows = calls.select(
        "row_id",
        call_year_of(calls).alias("call_year"),
        minutes_between(transport, hospital).alias("to_hospital"),
        minutes_between(hospital, available).alias("turnaround"),
    ).distinct().filter(F.col("call_year").isNotNull())
    kept = rows.select(
        "call_year",
        F.when(F.col("to_hospital") >= 0, F.col("to_hospital")).alias("to_hospital"),
        F.when(F.col("turnaround") >= 0, F.col("turnaround")).alias("turnaround"),
    )
    out = kept.groupBy("call_year").agg(
        F.count("to_hospital").alias("n_to_hospital"),
        F.percentile("to_hospital", 0.5).alias("median_to_hospital"),
        F.count("turnaround").alias("n_turnaround"),
        F.percentile("turnaround", 0.5).alias("median_turnaround"),
    )
    return out.filter((F.col("n_to_hospital") > 0) | (F.col("n_turnaround") > 0))


def run_hospital_turnaround_times(spark: SparkSession, root: str) -> DataFrame:
    return hospital_turnaround_times(read_calls(spark, root))


HOSPITAL_TURNAROUND_TIMES_SQL = (
    f"SELECT call_year, count(h) AS n_to_hospital, quantile_cont(h, 0.5) AS median_to_hospital, "
    f"count(a) AS n_turnaround, quantile_cont(a, 0.5) AS median_turnaround FROM ("
    f"SELECT call_year, CASE WHEN th >= 0 THEN th END AS h, CASE WHEN ta >= 0 THEN ta END AS a FROM ("
    f"SELECT DISTINCT row_id, {_YEAR} AS call_year, "
    f"{minutes_sql(datetime_sql('transport_dttm'), datetime_sql('hospital_dttm'))} AS th, "
    f"{minutes_sql(datetime_sql('hospital_dttm'), datetime_sql('available_dttm'))} AS ta "
    f"FROM service_calls) WHERE call_year IS NOT NULL) GROUP BY 1 HAVING count(h) > 0 OR count(a) > 0"
)


def late_arrival_report(calls: DataFrame) -> DataFrame:
    """How long after receipt dispatch rows reached the export, bucketed per year."""
    received = time_of(calls, "received_dttm")
    rows = calls.select(
        "row_id",
        F.year(received).alias("call_year"),
        (F.timestamp_diff("MICROSECOND", received, F.col("data_loaded_at")) / F.lit(86_400_000_000.0)).alias("days"),
    ).filter(F.col("call_year").isNotNull()).distinct()
    bucket = (
        F.when(F.col("days") < 1, "under_1d")
        .when(F.col("days") < 7, "1d_to_7d")
        .when(F.col("days") < 90, "7d_to_90d")
        .otherwise("over_90d")
    )
    return rows.groupBy("call_year", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("days").alias("max_lateness_days")
    )


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(read_calls(spark, root))


LATE_ARRIVAL_REPORT_SQL = (
    f"SELECT call_year, CASE WHEN days < 1 THEN 'under_1d' WHEN days < 7 THEN '1d_to_7d' "
    f"WHEN days < 90 THEN '7d_to_90d' ELSE 'over_90d' END AS bucket, count(*) AS n_rows, "
    f"max(days) AS max_lateness_days FROM (SELECT DISTINCT row_id, CAST(year(r) AS INTEGER) AS call_year, "
    f"(epoch_us(data_loaded_at) - epoch_us(r)) / 86400000000.0 AS days FROM "
    f"(SELECT row_id, data_loaded_at, {datetime_sql('received_dttm')} AS r FROM service_calls) "
    f"WHERE r IS NOT NULL) GROUP BY 1, 2"
)


def first_unit_on_scene(calls: DataFrame) -> DataFrame:
    """Per call: the first unit on scene (ties to the smaller unit id), its
    arrival time and the minutes since the call's earliest receipt.

    ``min(struct(time, unit))`` is an ordinary aggregate, combined map-side.
    """
    on_scene = time_of(calls, "on_scene_dttm")
    per_call = calls.groupBy("call_number").agg(
        F.min(F.when(on_scene.isNotNull(), F.struct(on_scene.alias("t"), F.col("unit_id").alias("u")))).alias("_first"),
        F.min(time_of(calls, "received_dttm")).alias("_received"),
    )
    return per_call.filter(F.col("_first").isNotNull()).select(
        "call_number",
        F.col("_first.u").alias("first_unit"),
        F.col("_first.t").alias("on_scene"),
        minutes_between(F.col("_received"), F.col("_first.t")).alias("minutes_after_received"),
    )


def run_first_unit_on_scene(spark: SparkSession, root: str) -> DataFrame:
    return first_unit_on_scene(read_calls(spark, root))


FIRST_UNIT_ON_SCENE_SQL = (
    f"SELECT call_number, arg_min(unit_id, (o, unit_id)) AS first_unit, min(o) AS on_scene, "
    f"{minutes_sql('min(r)', 'min(o)')} AS minutes_after_received FROM ("
    f"SELECT call_number, unit_id, {datetime_sql('on_scene_dttm')} AS o, {datetime_sql('received_dttm')} AS r "
    f"FROM service_calls) GROUP BY 1 HAVING count(o) > 0"
)


def unit_workload(calls: DataFrame) -> DataFrame:
    """Per unit and call year: dispatches, arrivals on scene, hours committed."""
    dispatch, available = time_of(calls, "dispatch_dttm"), time_of(calls, "available_dttm")
    rows = calls.select(
        "unit_id",
        "row_id",
        call_year_of(calls).alias("call_year"),
        time_of(calls, "on_scene_dttm").isNotNull().alias("arrived"),
        (F.timestamp_diff("SECOND", dispatch, available) / F.lit(3600.0)).alias("hours"),
    ).filter(F.col("call_year").isNotNull()).distinct()
    return rows.groupBy("unit_id", "call_year").agg(
        F.count(F.lit(1)).alias("n_dispatches"),
        F.count_if("arrived").alias("n_on_scene"),
        F.coalesce(F.sum(F.when(F.col("hours") >= 0, F.col("hours"))), F.lit(0.0)).alias("busy_hours"),
    )


def run_unit_workload(spark: SparkSession, root: str) -> DataFrame:
    return unit_workload(read_calls(spark, root))


UNIT_WORKLOAD_SQL = (
    f"SELECT unit_id, call_year, count(*) AS n_dispatches, count_if(arrived) AS n_on_scene, "
    f"coalesce(sum(CASE WHEN hours >= 0 THEN hours END), 0.0) AS busy_hours FROM ("
    f"SELECT DISTINCT unit_id, row_id, {_YEAR} AS call_year, {datetime_sql('on_scene_dttm')} IS NOT NULL AS arrived, "
    f"(epoch({datetime_sql('available_dttm')}) - epoch({datetime_sql('dispatch_dttm')})) / 3600.0 AS hours "
    f"FROM service_calls) WHERE call_year IS NOT NULL GROUP BY 1, 2"
)


def unit_overlapping_dispatches(calls: DataFrame) -> DataFrame:
    """Per unit: dispatch intervals ``[dispatch, available)`` and the most of
    them that contain one common instant.

    A sweep over +1 (start) and -1 (end) events, ends first at equal times so
    touching intervals do not overlap. The running sum is computed per
    (unit, month) with the earlier months' totals carried in, so a busy unit is
    spread over many tasks, and the task that carries its totals reads a row a month.
    """
    dispatch, available = time_of(calls, "dispatch_dttm"), time_of(calls, "available_dttm")
    intervals = (
        calls.select("unit_id", "row_id", dispatch.alias("s"), available.alias("e"))
        .distinct()
        .filter(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") > F.col("s")))
    )
    counts = intervals.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n_dispatches"))
    events = intervals.select(
        "unit_id",
        F.explode(F.array(F.struct(F.col("s").alias("t"), F.lit(1).alias("d")),
                          F.struct(F.col("e").alias("t"), F.lit(-1).alias("d")))).alias("ev"),
    ).select("unit_id", F.col("ev.t").alias("t"), F.col("ev.d").alias("d"))
    peaks = max_running_sum(events, ["unit_id"], "t", "d", "max_overlap", bucket_unit="month")
    return counts.join(peaks, "unit_id").select(
        "unit_id", "n_dispatches", F.col("max_overlap").cast("bigint").alias("max_overlap")
    )


def run_unit_overlapping_dispatches(spark: SparkSession, root: str) -> DataFrame:
    return unit_overlapping_dispatches(read_calls(spark, root))


UNIT_OVERLAPPING_DISPATCHES_SQL = (
    f"WITH iv AS (SELECT * FROM (SELECT DISTINCT unit_id, row_id, {datetime_sql('dispatch_dttm')} AS s, "
    f"{datetime_sql('available_dttm')} AS e FROM service_calls) WHERE s IS NOT NULL AND e IS NOT NULL AND e > s), "
    f"ev AS (SELECT unit_id, s AS t, 1 AS d FROM iv UNION ALL SELECT unit_id, e AS t, -1 AS d FROM iv), "
    f"run AS (SELECT unit_id, sum(d) OVER (PARTITION BY unit_id ORDER BY t, d ROWS UNBOUNDED PRECEDING) AS r FROM ev) "
    f"SELECT i.unit_id, i.n_dispatches, m.max_overlap FROM (SELECT unit_id, count(*) AS n_dispatches FROM iv GROUP BY 1) i "
    f"JOIN (SELECT unit_id, CAST(max(r) AS BIGINT) AS max_overlap FROM run GROUP BY 1) m USING (unit_id)"
)
