"""What incident reports say: situations, casualties, losses, resources.

Reports are revised over time; most questions use the current version of
each incident exposure (the row with the greatest ``data_as_of``). Situation
spellings changed over the years, so situations are grouped by their code
(``S745``), which both spellings share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.functions.text import situation_code
from dispatchscope.functions.timestamps import minutes_between
from dispatchscope.operators.typing import time_of
from dispatchscope.operators.versions import latest_by
from dispatchscope.plans.sqltext import LATEST_REPORTS_SQL, date_sql, datetime_sql, minutes_sql, situation_sql
from dispatchscope.sources.parquet import write_parquet
from dispatchscope.sources.storage import new_run_dir
from dispatchscope.sources.tables import read_calls, read_incidents

REPORT_KEYS = ["incident_number", "exposure_number"]


def latest_reports(incidents: DataFrame) -> DataFrame:
    """The current version of each (incident, exposure); repeats collapse."""
    return latest_by(incidents, REPORT_KEYS, [F.col("data_as_of").desc()])


def save_latest_reports(incidents: DataFrame, path: str) -> DataFrame:
    """Write the current-version table to ``path`` and read it back."""
    write_parquet(latest_reports(incidents), path)
    return incidents.sparkSession.read.parquet(path)


def run_latest_incident_reports(spark: SparkSession, root: str) -> DataFrame:
    return save_latest_reports(read_incidents(spark, root), new_run_dir(spark, "latest_reports"))


LATEST_INCIDENT_REPORTS_SQL = f"SELECT * FROM {LATEST_REPORTS_SQL}"


def casualties_by_situation_code(incidents: DataFrame) -> DataFrame:
    """Reports and casualty totals per situation code, on current reports."""
    cur = latest_reports(incidents).withColumn("situation_code", situation_code("primary_situation"))
    sums = [
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("fire_fatalities", "fire_injuries", "civilian_fatalities", "civilian_injuries")
    ]
    return cur.groupBy("situation_code").agg(F.count(F.lit(1)).alias("n_reports"), *sums)


def run_casualties_by_situation_code(spark: SparkSession, root: str) -> DataFrame:
    return casualties_by_situation_code(read_incidents(spark, root))


CASUALTIES_BY_SITUATION_CODE_SQL = (
    f"SELECT {situation_sql('primary_situation')} AS situation_code, count(*) AS n_reports, "
    f"coalesce(sum(fire_fatalities), 0) AS fire_fatalities, coalesce(sum(fire_injuries), 0) AS fire_injuries, "
    f"coalesce(sum(civilian_fatalities), 0) AS civilian_fatalities, "
    f"coalesce(sum(civilian_injuries), 0) AS civilian_injuries FROM {LATEST_REPORTS_SQL} GROUP BY 1"
)


def situation_trend_by_year(incidents: DataFrame) -> DataFrame:
    """Distinct incidents per incident year and situation code, on current reports."""
    cur = latest_reports(incidents).select(
        F.year(time_of(incidents, "incident_date")).alias("incident_year"),
        situation_code("primary_situation").alias("situation_code"),
        "incident_number",
    ).filter(F.col("incident_year").isNotNull())
    return cur.groupBy("incident_year", "situation_code").agg(
        F.count_distinct("incident_number").alias("n_incidents")
    )


def run_situation_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    return situation_trend_by_year(read_incidents(spark, root))


SITUATION_TREND_BY_YEAR_SQL = (
    f"SELECT CAST(year({date_sql('incident_date')}) AS INTEGER) AS incident_year, "
    f"{situation_sql('primary_situation')} AS situation_code, count(DISTINCT incident_number) AS n_incidents "
    f"FROM {LATEST_REPORTS_SQL} WHERE {date_sql('incident_date')} IS NOT NULL GROUP BY 1, 2"
)


def incident_duration_by_situation(incidents: DataFrame) -> DataFrame:
    """Exact median and 90th-percentile minutes from alarm to close per situation code."""
    cur = latest_reports(incidents).select(
        situation_code("primary_situation").alias("situation_code"),
        minutes_between(time_of(incidents, "alarm_dttm"), time_of(incidents, "close_dttm")).alias("minutes"),
    ).filter(F.col("minutes") >= 0)
    out = cur.groupBy("situation_code").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("minutes", [0.5, 0.9]).alias("_q")
    )
    return out.select(
        "situation_code", "n", F.col("_q")[0].alias("median_minutes"), F.col("_q")[1].alias("p90_minutes")
    )


def run_incident_duration_by_situation(spark: SparkSession, root: str) -> DataFrame:
    return incident_duration_by_situation(read_incidents(spark, root))


INCIDENT_DURATION_BY_SITUATION_SQL = (
    f"SELECT situation_code, count(*) AS n, quantile_cont(m, 0.5) AS median_minutes, "
    f"quantile_cont(m, 0.9) AS p90_minutes FROM (SELECT {situation_sql('primary_situation')} AS situation_code, "
    f"{minutes_sql(datetime_sql('alarm_dttm'), datetime_sql('close_dttm'))} AS m FROM {LATEST_REPORTS_SQL}) "
    f"WHERE m >= 0 GROUP BY 1"
)


_RESOURCES = (
    "suppression_units", "suppression_personnel", "ems_units", "ems_personnel", "other_units", "other_personnel",
)


def incident_resources_by_year(incidents: DataFrame) -> DataFrame:
    """Current reports and the crews and units they committed, per incident year."""
    cur = latest_reports(incidents).withColumn("incident_year", F.year(time_of(incidents, "incident_date")))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in _RESOURCES]
    return cur.filter(F.col("incident_year").isNotNull()).groupBy("incident_year").agg(
        F.count(F.lit(1)).alias("n_reports"), *sums
    )


def run_incident_resources_by_year(spark: SparkSession, root: str) -> DataFrame:
    return incident_resources_by_year(read_incidents(spark, root))


INCIDENT_RESOURCES_BY_YEAR_SQL = (
    f"SELECT CAST(year({date_sql('incident_date')}) AS INTEGER) AS incident_year, count(*) AS n_reports, "
    + ", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in _RESOURCES)
    + f" FROM {LATEST_REPORTS_SQL} WHERE {date_sql('incident_date')} IS NOT NULL GROUP BY 1"
)


def losses_by_neighborhood_year(incidents: DataFrame) -> DataFrame:
    """Current reports and summed loss estimates per neighborhood and incident year."""
    cur = latest_reports(incidents).withColumn("incident_year", F.year(time_of(incidents, "incident_date")))
    return cur.filter(F.col("incident_year").isNotNull()).groupBy("neighborhood_district", "incident_year").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("estimated_property_loss").cast("bigint").alias("property_loss"),
        F.sum("estimated_contents_loss").cast("bigint").alias("contents_loss"),
    )


def run_losses_by_neighborhood_year(spark: SparkSession, root: str) -> DataFrame:
    return losses_by_neighborhood_year(read_incidents(spark, root))


LOSSES_BY_NEIGHBORHOOD_YEAR_SQL = (
    f"SELECT neighborhood_district, CAST(year({date_sql('incident_date')}) AS INTEGER) AS incident_year, "
    f"count(*) AS n_reports, sum(estimated_property_loss) AS property_loss, "
    f"sum(estimated_contents_loss) AS contents_loss FROM {LATEST_REPORTS_SQL} "
    f"WHERE {date_sql('incident_date')} IS NOT NULL GROUP BY 1, 2"
)


def incidents_without_calls(incidents: DataFrame, calls: DataFrame) -> DataFrame:
    """Report (incident, exposure) pairs whose incident number no call carries,
    with their number of distinct versions. An anti-join against the calls'
    distinct incident numbers."""
    known = calls.select("incident_number").distinct()
    orphan = incidents.join(known, "incident_number", "left_anti")
    return orphan.groupBy(*REPORT_KEYS).agg(F.count_distinct("data_as_of").alias("n_versions"))


def run_incidents_without_calls(spark: SparkSession, root: str) -> DataFrame:
    return incidents_without_calls(read_incidents(spark, root), read_calls(spark, root))


INCIDENTS_WITHOUT_CALLS_SQL = (
    "SELECT incident_number, exposure_number, count(DISTINCT data_as_of) AS n_versions FROM fire_incidents f "
    "WHERE NOT EXISTS (SELECT 1 FROM service_calls c WHERE c.incident_number = f.incident_number) GROUP BY 1, 2"
)
