"""Everything that happened in each incident, in one saved timeline for case reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchscope.functions.timestamps import minutes_between
from dispatchscope.operators.typing import time_of
from dispatchscope.operators.versions import latest_by, merge_versions
from dispatchscope.plans.sqltext import LATEST_REPORTS_SQL, datetime_sql
from dispatchscope.sources.parquet import saved
from dispatchscope.sources.tables import read_calls, read_incidents, read_refresh

DISPATCH_EVENTS = ("received", "entry", "dispatch", "response", "on_scene", "transport", "hospital", "available")
REPORT_EVENTS = ("alarm", "arrival", "close")


def _events(df: DataFrame, names: tuple[str, ...], row_id: F.Column, unit_id: F.Column, exposure: F.Column) -> DataFrame:
    """One row per row of ``df`` and known time among ``names``."""
    times = F.array(*[F.struct(F.lit(x).alias("event"), time_of(df, f"{x}_dttm").alias("event_time")) for x in names])
    rows = df.select("incident_number", F.explode(times).alias("e"), row_id.alias("row_id"), unit_id.alias("unit_id"), exposure.cast("int").alias("exposure_number"))
    return rows.select("incident_number", "e.event_time", "e.event", "row_id", "unit_id", "exposure_number").where("event_time is not null")


def incident_timeline(calls: DataFrame, refresh: DataFrame, reports: DataFrame) -> DataFrame:
    """The known times of the newest dispatches and reports of each incident.

    ``minutes_in`` counts from the incident's earliest time. Incidents found in calls or
    reports only are kept, and times that contradict each other stay as recorded. Both
    sides meet in one shuffle on the incident, whose dispatches are few.
    """
    current = latest_by(reports, ["incident_number", "exposure_number"], [F.col("data_as_of").desc()])
    none = F.lit(None).cast("string")
    both = _events(merge_versions(calls, refresh), DISPATCH_EVENTS, F.col("row_id"), F.col("unit_id"), F.lit(None)).unionByName(
        _events(current, REPORT_EVENTS, none, none, F.col("exposure_number"))
    )
    first = F.min("event_time").over(Window.partitionBy("incident_number"))
    return both.withColumn("first", first).select(*both.columns, minutes_between("first", "event_time").alias("minutes_in"))


def run_incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Save the timeline and read it back."""
    return saved(incident_timeline(read_calls(spark, root), read_refresh(spark, root), read_incidents(spark, root)), "incident_timeline")


def _events_sql(table: str, names: tuple[str, ...], columns: str) -> str:
    return " UNION ALL ".join(f"SELECT incident_number, {datetime_sql(x + '_dttm')} AS event_time, '{x}' AS event, {columns} FROM {table}" for x in names)


INCIDENT_TIMELINE_SQL = (
    "WITH c AS (SELECT * FROM (SELECT *, 0 AS _src FROM service_calls UNION ALL SELECT *, 1 AS _src FROM call_refresh) "
    "QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY data_as_of DESC, _src DESC) = 1), "
    f"r AS (SELECT * FROM {LATEST_REPORTS_SQL}), "
    f"e AS ({_events_sql('c', DISPATCH_EVENTS, 'row_id, unit_id, CAST(NULL AS INTEGER) AS exposure_number')} UNION ALL "
    f"{_events_sql('r', REPORT_EVENTS, 'NULL, NULL, CAST(exposure_number AS INTEGER)')}) "
    "SELECT *, (epoch(event_time) - epoch(min(event_time) OVER (PARTITION BY incident_number))) / 60.0 AS minutes_in "
    "FROM e WHERE event_time IS NOT NULL"
)
