"""Why neighborhoods call: calls joined to incident reports.

Calls and reports pair on equal, non-null incident numbers; repeated rows,
exposures and revisions on either side multiply pairs, as in an inner join.
Counting pairs never needs the pairs themselves: each side is first reduced
to counts per incident number (and per group key), the reduced sides are
joined, and the products summed. That turns a join whose output can be far
larger than its inputs into a join of two aggregates, and a hot incident
number into a single row. No join is hinted: adaptive execution broadcasts
a side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.functions.timestamps import minutes_between
from dispatchscope.operators.explore import integer_columns, numeric_profile, ranked_within, top_k
from dispatchscope.operators.typing import called_in, time_of
from dispatchscope.operators.weighted import weighted_profile, weighted_values
from dispatchscope.plans.sqltext import date_sql, datetime_sql, minutes_sql
from dispatchscope.sources.tables import read_calls, read_incidents


def _calls_in_year(calls: DataFrame, year: int) -> DataFrame:
    return calls.filter(called_in(calls, year))


def _pair_counts(calls_side: DataFrame, reports_side: DataFrame, call_keys: Sequence[str],
                 report_keys: Sequence[str]) -> DataFrame:
    """Pairs per (call_keys, report_keys) of the inner join on incident number."""
    c = calls_side.filter(F.col("incident_number").isNotNull()).groupBy("incident_number", *call_keys).agg(
        F.count(F.lit(1)).alias("_nc")
    )
    r = reports_side.filter(F.col("incident_number").isNotNull()).groupBy("incident_number", *report_keys).agg(
        F.count(F.lit(1)).alias("_nr")
    )
    return c.join(r, "incident_number").groupBy(*call_keys, *report_keys).agg(
        F.sum(F.col("_nc") * F.col("_nr")).alias("n_calls")
    )


def join_incidents(calls: DataFrame, incidents: DataFrame) -> DataFrame:
    """Inner join of call rows to report rows on incident number.

    Joined by name, so one ``incident_number`` column remains; other report
    columns whose names clash with call columns get an ``incident_`` prefix.
    """
    clash = (set(calls.columns) & set(incidents.columns)) - {"incident_number"}
    right = incidents.select(
        *[F.col(c).alias(f"incident_{c}") if c in clash else F.col(c) for c in incidents.columns]
    )
    return calls.join(right, "incident_number", "inner")


def matched_call_count(calls: DataFrame, incidents: DataFrame) -> DataFrame:
    """Number of (call row, report row) pairs with equal incident numbers."""
    pairs = _pair_counts(calls, incidents, [], [])
    return pairs.agg(F.coalesce(F.sum("n_calls"), F.lit(0)).cast("bigint").alias("n_calls"))


def run_matched_call_count(spark: SparkSession, root: str) -> DataFrame:
    return matched_call_count(read_calls(spark, root), read_incidents(spark, root))


MATCHED_CALL_COUNT_SQL = (
    "SELECT count(*) AS n_calls FROM service_calls c JOIN fire_incidents f ON c.incident_number = f.incident_number"
)


def neighborhood_matched_calls(calls: DataFrame, incidents: DataFrame, year: int = 2015,
                               names: Sequence[str] = ("Lantern Row", "Harbor Terrace")) -> DataFrame:
    """Joined pairs in ``year`` for each named neighborhood; a name without pairs scores 0."""
    chosen = _calls_in_year(calls, year).filter(F.col("neighborhood").isin(list(names)))
    pairs = _pair_counts(chosen, incidents, ["neighborhood"], [])
    listed = F.array(*(F.lit(n) for n in dict.fromkeys(names))).cast("array<string>")
    wanted = calls.sparkSession.range(1).select(F.explode(listed).alias("neighborhood"))
    return wanted.join(pairs, "neighborhood", "left").select(
        "neighborhood", F.coalesce(F.col("n_calls"), F.lit(0)).cast("bigint").alias("n_calls")
    ).orderBy("neighborhood")


def run_neighborhood_matched_calls(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_matched_calls(read_calls(spark, root), read_incidents(spark, root))


NEIGHBORHOOD_MATCHED_CALLS_SQL = (
    f"SELECT n.neighborhood, count(f.incident_number) AS n_calls FROM "
    f"(VALUES ('Lantern Row'), ('Harbor Terrace')) n(neighborhood) "
    f"LEFT JOIN service_calls c ON c.neighborhood = n.neighborhood AND year({date_sql('c.call_date')}) = 2015 "
    f"LEFT JOIN fire_incidents f ON c.incident_number = f.incident_number GROUP BY 1 ORDER BY 1"
)


def top_situations(calls: DataFrame, incidents: DataFrame, year: int = 2015, neighborhood: str = "Lantern Row",
                   k: int = 10) -> DataFrame:
    """The ``k`` report situations (as stored) with most joined pairs for one
    neighborhood and year; ties by situation, nulls last."""
    chosen = _calls_in_year(calls, year).filter(F.col("neighborhood") == neighborhood)
    return rank_situations(chosen, incidents, k)


def rank_situations(chosen_calls: DataFrame, incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` report situations with most pairs among already chosen call rows."""
    pairs = _pair_counts(chosen_calls, incidents, [], ["primary_situation"])
    return top_k(pairs, "primary_situation", "n_calls", k)


def run_top_situations(spark: SparkSession, root: str) -> DataFrame:
    return top_situations(read_calls(spark, root), read_incidents(spark, root))


TOP_SITUATIONS_SQL = (
    f"SELECT f.primary_situation, count(*) AS n_calls FROM service_calls c JOIN fire_incidents f "
    f"ON c.incident_number = f.incident_number WHERE c.neighborhood = 'Lantern Row' "
    f"AND year({date_sql('c.call_date')}) = 2015 GROUP BY 1 "
    f"ORDER BY n_calls DESC, primary_situation ASC NULLS LAST LIMIT 10"
)


def top_situations_by_neighborhood(calls: DataFrame, incidents: DataFrame, year: int = 2015,
                                   names: Sequence[str] | None = ("Lantern Row", "Harbor Terrace", "Quarry Hill"),
                                   k: int = 10) -> DataFrame:
    """Top ``k`` situations for each named neighborhood (all when ``names`` is None) in one pass."""
    chosen = _calls_in_year(calls, year).filter(F.col("neighborhood").isNotNull())
    if names is not None:
        chosen = chosen.filter(F.col("neighborhood").isin(list(names)))
    pairs = _pair_counts(chosen, incidents, ["neighborhood"], ["primary_situation"])
    order = [F.col("n_calls").desc(), F.col("primary_situation").asc_nulls_last()]
    return ranked_within(pairs, ["neighborhood"], order, k).select(
        "neighborhood", "primary_situation", "n_calls", F.col("rnk").cast("int")
    )


def run_top_situations_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return top_situations_by_neighborhood(read_calls(spark, root), read_incidents(spark, root))


TOP_SITUATIONS_BY_NEIGHBORHOOD_SQL = (
    f"SELECT * FROM (SELECT neighborhood, primary_situation, n_calls, CAST(row_number() OVER (PARTITION BY "
    f"neighborhood ORDER BY n_calls DESC, primary_situation ASC NULLS LAST) AS INTEGER) AS rnk FROM ("
    f"SELECT c.neighborhood, f.primary_situation, count(*) AS n_calls FROM service_calls c JOIN fire_incidents f "
    f"ON c.incident_number = f.incident_number WHERE c.neighborhood IN ('Lantern Row', 'Harbor Terrace', "
    f"'Quarry Hill') AND year({date_sql('c.call_date')}) = 2015 GROUP BY 1, 2)) WHERE rnk <= 10"
)


def year_extract(calls: DataFrame, incidents: DataFrame, year: int = 2016) -> DataFrame:
    """All joined rows whose call date falls in ``year``, left distributed.

    The year filter is applied to the calls before the join.
    """
    return join_incidents(_calls_in_year(calls, year), incidents)


def run_year_extract(spark: SparkSession, root: str) -> DataFrame:
    return year_extract(read_calls(spark, root), read_incidents(spark, root))


def numeric_profile_of_matches(calls: DataFrame, incidents: DataFrame, year: int = 2016) -> DataFrame:
    """Summary statistics of every integer column of ``year_extract``, without its rows.

    A call's values count once per report of its incident, and a report's once per
    call of that year, so that only numbers of matches are joined.
    """
    called = _calls_in_year(calls, year)
    n_calls = called.groupBy("incident_number").agg(F.count(F.lit(1)).alias("_matches"))
    n_reports = incidents.groupBy("incident_number").agg(F.count(F.lit(1)).alias("_matches"))
    own = {c: c for c in integer_columns(called.drop("call_year"))}  # typed calls have it besides the export's columns
    others = {c: f"incident_{c}" if c in called.columns else c for c in integer_columns(incidents) if c != "incident_number"}
    left = weighted_values(called.join(n_reports, "incident_number"), own, "_matches")
    right = weighted_values(incidents.join(n_calls, "incident_number"), others, "_matches")
    found = weighted_profile(left.unionByName(right)).toDF("col_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")
    names = calls.sparkSession.createDataFrame([(x,) for x in [*own.values(), *others.values()]], "col_name string")
    return names.join(found, "col_name", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def run_numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every integer column of the 2016 joined rows."""
    return numeric_profile_of_matches(read_calls(spark, root), read_incidents(spark, root))


_PROFILE_CALL_COLUMNS = ["call_number", "incident_number", "zipcode_of_incident", "final_priority",
                         "number_of_alarms", "unit_sequence"]
_PROFILE_REPORT_COLUMNS = {
    "exposure_number": "exposure_number", "call_number": "incident_call_number",
    "suppression_units": "suppression_units", "suppression_personnel": "suppression_personnel",
    "ems_units": "ems_units", "ems_personnel": "ems_personnel", "other_units": "other_units",
    "other_personnel": "other_personnel", "estimated_property_loss": "estimated_property_loss",
    "estimated_contents_loss": "estimated_contents_loss", "fire_fatalities": "fire_fatalities",
    "fire_injuries": "fire_injuries", "civilian_fatalities": "civilian_fatalities",
    "civilian_injuries": "civilian_injuries", "number_of_alarms": "incident_number_of_alarms",
}

NUMERIC_PROFILE_SQL = (
    "WITH y AS (SELECT "
    + ", ".join([f"CAST(c.{x} AS DOUBLE) AS {x}" for x in _PROFILE_CALL_COLUMNS]
                + [f"CAST(f.{a} AS DOUBLE) AS {b}" for a, b in _PROFILE_REPORT_COLUMNS.items()])
    + f" FROM service_calls c JOIN fire_incidents f ON c.incident_number = f.incident_number "
    f"WHERE year({date_sql('c.call_date')}) = 2016), "
    "l AS (FROM y UNPIVOT INCLUDE NULLS (v FOR col_name IN ("
    + ", ".join(_PROFILE_CALL_COLUMNS + list(_PROFILE_REPORT_COLUMNS.values()))
    + "))) "
    "SELECT col_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, "
    "min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, "
    "max(v) AS max FROM l GROUP BY col_name"
)


def run_numeric_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every integer column of the calls, approximate quartiles."""
    return numeric_profile(read_calls(spark, root), exact=False)


def non_medical_calls_without_report(calls: DataFrame, incidents: DataFrame) -> DataFrame:
    """Non-medical (call, incident) pairs with no report, and their distinct units."""
    non_medical = calls.filter(F.lower(F.trim("call_type")) != "medical aid")
    reported = incidents.select("incident_number").distinct()
    missing = non_medical.join(reported, "incident_number", "left_anti")
    return missing.groupBy("call_number", "incident_number").agg(F.count_distinct("unit_id").alias("n_units"))


def run_non_medical_calls_without_report(spark: SparkSession, root: str) -> DataFrame:
    return non_medical_calls_without_report(read_calls(spark, root), read_incidents(spark, root))


NON_MEDICAL_CALLS_WITHOUT_REPORT_SQL = (
    "SELECT call_number, incident_number, count(DISTINCT unit_id) AS n_units FROM service_calls c "
    "WHERE lower(trim(call_type)) <> 'medical aid' AND NOT EXISTS (SELECT 1 FROM fire_incidents f "
    "WHERE f.incident_number = c.incident_number) GROUP BY 1, 2"
)


def incident_neighborhood_mismatch(calls: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incidents whose calls and reports name different neighborhoods.

    Both sides are reduced to distinct (incident, name) before the join, so
    an incident contributes at most one row per pair of distinct names.
    """
    c = calls.filter(F.col("neighborhood").isNotNull()).select(
        "incident_number", F.col("neighborhood").alias("call_neighborhood")
    ).distinct()
    r = incidents.filter(F.col("neighborhood_district").isNotNull()).select(
        "incident_number", F.col("neighborhood_district").alias("report_neighborhood")
    ).distinct()
    return c.join(r, "incident_number").filter(F.col("call_neighborhood") != F.col("report_neighborhood"))


def run_incident_neighborhood_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return incident_neighborhood_mismatch(read_calls(spark, root), read_incidents(spark, root))


INCIDENT_NEIGHBORHOOD_MISMATCH_SQL = (
    "SELECT DISTINCT c.incident_number, c.neighborhood AS call_neighborhood, "
    "f.neighborhood_district AS report_neighborhood FROM service_calls c JOIN fire_incidents f "
    "ON c.incident_number = f.incident_number WHERE c.neighborhood <> f.neighborhood_district"
)


def incident_alarm_delay(calls: DataFrame, incidents: DataFrame) -> DataFrame:
    """Minutes from the first receipt of an incident's calls to its report's alarm.

    The report is that of the smallest exposure number in its newest version;
    where its alarm time is malformed, the delay is null. A negative delay tells
    that the clocks of the two systems differ. Each side is one row per incident
    before the join.
    """
    first = calls.groupBy("incident_number").agg(F.min(time_of(calls, "received_dttm")).alias("first_received"))
    main = F.struct(-F.col("exposure_number").cast("bigint"), F.col("data_as_of"))
    alarm = incidents.groupBy("incident_number").agg(F.max_by(time_of(incidents, "alarm_dttm"), main).alias("alarm"))
    return first.join(alarm, "incident_number").withColumn("delay_minutes", minutes_between("first_received", "alarm"))


def run_incident_alarm_delay(spark: SparkSession, root: str) -> DataFrame:
    return incident_alarm_delay(read_calls(spark, root), read_incidents(spark, root))


INCIDENT_ALARM_DELAY_SQL = (
    f"WITH c AS (SELECT incident_number, min({datetime_sql('received_dttm')}) AS first_received FROM service_calls "
    f"GROUP BY 1), r AS (SELECT incident_number, {datetime_sql('alarm_dttm')} AS alarm FROM fire_incidents "
    f"QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY exposure_number NULLS LAST, "
    f"data_as_of DESC NULLS LAST) = 1) SELECT incident_number, first_received, alarm, "
    f"{minutes_sql('first_received', 'alarm')} AS delay_minutes FROM c JOIN r USING (incident_number)"
)
