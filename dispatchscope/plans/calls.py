"""What the department is called for, when and how often.

Questions over the calls export alone. A row is one unit dispatched to a
call: "rows" count dispatches (repeats included), ``row_id`` identifies a
dispatch, ``call_number`` a call. Distinct counts are exact; Spark plans each
as a two-phase aggregate whose shuffle key includes the counted column, so a
group holding a large share of rows is spread over many tasks and combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.operators.explore import distinct_values, frequency, ranked_within, top_k
from dispatchscope.operators.typing import call_year_of, called_in, time_of
from dispatchscope.plans.sqltext import date_sql, datetime_sql, year_sql
from dispatchscope.sources.tables import read_calls

_YEAR = year_sql("call_date")


def _year(df: DataFrame) -> DataFrame:
    return df.withColumn("call_year", call_year_of(df))


def call_types(calls: DataFrame) -> DataFrame:
    """Distinct call types exactly as stored (case and spaces matter)."""
    return distinct_values(calls, "call_type")


def run_call_types(spark: SparkSession, root: str) -> DataFrame:
    return call_types(read_calls(spark, root))


CALL_TYPES_SQL = "SELECT DISTINCT call_type FROM service_calls"


def calls_by_type(calls: DataFrame) -> DataFrame:
    """Rows per call type, largest first; ties by call type, nulls last."""
    counts = frequency(calls, ["call_type"], "n_calls")
    return counts.orderBy(F.col("n_calls").desc(), F.col("call_type").asc_nulls_last())


def run_calls_by_type(spark: SparkSession, root: str) -> DataFrame:
    return calls_by_type(read_calls(spark, root))


CALLS_BY_TYPE_SQL = (
    "SELECT call_type, count(*) AS n_calls FROM service_calls GROUP BY call_type "
    "ORDER BY n_calls DESC, call_type ASC NULLS LAST"
)


def call_types_normalized(calls: DataFrame) -> DataFrame:
    """Rows per call type regardless of case and surrounding white space, with
    the stored spellings merged into each, ascending.

    Rows are first counted per spelling, so the lists gather spellings, not rows.
    """
    spelled = frequency(calls, ["call_type"], "n").withColumnRenamed("call_type", "stored")
    plain = F.lower(F.btrim("stored", F.lit(" \t\n\r\x0b\f")))
    return spelled.groupBy(plain.alias("call_type")).agg(
        F.sum("n").alias("n_rows"), F.sort_array(F.collect_list("stored")).alias("spellings")
    )


def run_call_types_normalized(spark: SparkSession, root: str) -> DataFrame:
    return call_types_normalized(read_calls(spark, root))


CALL_TYPES_NORMALIZED_SQL = (
    "SELECT lower(regexp_replace(call_type, '^\\s+|\\s+$', '', 'g')) AS call_type, count(*) AS n_rows, "
    "coalesce(list_sort(list(DISTINCT call_type) FILTER (call_type IS NOT NULL)), []) AS spellings "
    "FROM service_calls GROUP BY 1"
)


def years_covered(calls: DataFrame) -> DataFrame:
    """Years of the strictly parsed call date, ascending, a null year first."""
    years = distinct_values(_year(calls), "call_year")
    return years.orderBy(F.col("call_year").asc_nulls_first())


def run_years_covered(spark: SparkSession, root: str) -> DataFrame:
    return years_covered(read_calls(spark, root))


YEARS_COVERED_SQL = f"SELECT DISTINCT {_YEAR} AS call_year FROM service_calls ORDER BY 1 NULLS FIRST"


def _recent(calls: DataFrame, year: int, from_day: int) -> DataFrame:
    return (
        calls.filter(called_in(calls, year))
        .select(F.dayofyear(time_of(calls, "call_date")).alias("day_of_year"))
        .filter(F.col("day_of_year") >= from_day)
    )


def recent_days(calls: DataFrame, year: int = 2016, from_day: int = 360) -> DataFrame:
    """Days of ``year`` from day ``from_day`` on that have calls, ascending."""
    return _recent(calls, year, from_day).distinct().orderBy("day_of_year")


def run_recent_days(spark: SparkSession, root: str) -> DataFrame:
    return recent_days(read_calls(spark, root))


RECENT_DAYS_SQL = (
    f"SELECT DISTINCT CAST(dayofyear({date_sql('call_date')}) AS INTEGER) AS day_of_year "
    f"FROM service_calls WHERE year({date_sql('call_date')}) = 2016 "
    f"AND dayofyear({date_sql('call_date')}) >= 360 ORDER BY 1"
)


def recent_daily_calls(calls: DataFrame, year: int = 2016, from_day: int = 360) -> DataFrame:
    """Rows per day of ``year`` from day ``from_day`` on; days without rows absent."""
    return frequency(_recent(calls, year, from_day), ["day_of_year"], "n_calls").orderBy("day_of_year")


def run_recent_daily_calls(spark: SparkSession, root: str) -> DataFrame:
    return recent_daily_calls(read_calls(spark, root))


RECENT_DAILY_CALLS_SQL = (
    f"SELECT CAST(dayofyear({date_sql('call_date')}) AS INTEGER) AS day_of_year, count(*) AS n_calls "
    f"FROM service_calls WHERE year({date_sql('call_date')}) = 2016 "
    f"AND dayofyear({date_sql('call_date')}) >= 360 GROUP BY 1 ORDER BY 1"
)


def top_neighborhoods(calls: DataFrame, year: int = 2015, k: int = 15) -> DataFrame:
    """Neighborhoods ranked by calls in ``year``; the null group counts 0."""
    rows = calls.filter(called_in(calls, year))
    counts = frequency(rows, ["neighborhood"], "n_calls", count_nulls=False)
    return top_k(counts, "neighborhood", "n_calls", k)


def run_top_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    return top_neighborhoods(read_calls(spark, root))


TOP_NEIGHBORHOODS_SQL = (
    f"SELECT neighborhood, count(neighborhood) AS n_calls FROM service_calls "
    f"WHERE year({date_sql('call_date')}) = 2015 GROUP BY neighborhood "
    f"ORDER BY n_calls DESC, neighborhood ASC NULLS LAST LIMIT 15"
)


def neighborhood_call_counts(calls: DataFrame) -> DataFrame:
    """Rows per neighborhood, counted with and without the unnamed group."""
    return calls.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("neighborhood").alias("n_named")
    )


def run_neighborhood_call_counts(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_call_counts(read_calls(spark, root))


NEIGHBORHOOD_CALL_COUNTS_SQL = (
    "SELECT neighborhood, count(*) AS n_rows, count(neighborhood) AS n_named "
    "FROM service_calls GROUP BY neighborhood"
)


def calls_by_year_and_type(calls: DataFrame) -> DataFrame:
    """Dispatch rows and distinct calls per call year and call type."""
    return _year(calls).groupBy("call_year", "call_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("call_number").alias("n_calls")
    )


def run_calls_by_year_and_type(spark: SparkSession, root: str) -> DataFrame:
    return calls_by_year_and_type(read_calls(spark, root))


CALLS_BY_YEAR_AND_TYPE_SQL = (
    f"SELECT {_YEAR} AS call_year, call_type, count(*) AS n_rows, "
    f"count(DISTINCT call_number) AS n_calls FROM service_calls GROUP BY 1, 2"
)


def calls_by_type_group(calls: DataFrame) -> DataFrame:
    """Distinct calls per call year and coarse call-type group."""
    return _year(calls).groupBy("call_year", "call_type_group").agg(
        F.count_distinct("call_number").alias("n_calls")
    )


def run_calls_by_type_group(spark: SparkSession, root: str) -> DataFrame:
    return calls_by_type_group(read_calls(spark, root))


CALLS_BY_TYPE_GROUP_SQL = (
    f"SELECT {_YEAR} AS call_year, call_type_group, count(DISTINCT call_number) AS n_calls "
    f"FROM service_calls GROUP BY 1, 2"
)


def daily_call_volume(calls: DataFrame) -> DataFrame:
    """Dispatch rows and distinct calls per call date."""
    day = F.to_date(time_of(calls, "call_date")).alias("call_date")
    return (
        calls.select(day, "call_number")
        .filter(F.col("call_date").isNotNull())
        .groupBy("call_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("call_number").alias("n_calls"))
    )


def run_daily_call_volume(spark: SparkSession, root: str) -> DataFrame:
    return daily_call_volume(read_calls(spark, root))


DAILY_CALL_VOLUME_SQL = (
    f"SELECT CAST({date_sql('call_date')} AS DATE) AS call_date, count(*) AS n_rows, "
    f"count(DISTINCT call_number) AS n_calls FROM service_calls "
    f"WHERE {date_sql('call_date')} IS NOT NULL GROUP BY 1"
)


def busiest_days(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` dates with most distinct calls, ties to the earlier date."""
    per_day = (
        calls.select(F.to_date(time_of(calls, "call_date")).alias("call_date"), "call_number")
        .filter(F.col("call_date").isNotNull())
        .groupBy("call_date")
        .agg(F.count_distinct("call_number").alias("n_calls"))
    )
    top = per_day.orderBy(F.col("n_calls").desc(), F.col("call_date").asc()).limit(k)
    return ranked_within(top, [], [F.col("n_calls").desc(), F.col("call_date").asc()], k).select(
        "rnk", "call_date", "n_calls"
    ).orderBy("rnk")


def run_busiest_days(spark: SparkSession, root: str) -> DataFrame:
    return busiest_days(read_calls(spark, root))


BUSIEST_DAYS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY n_calls DESC, call_date) AS INTEGER) AS rnk, call_date, n_calls "
    f"FROM (SELECT CAST({date_sql('call_date')} AS DATE) AS call_date, count(DISTINCT call_number) AS n_calls "
    f"FROM service_calls WHERE {date_sql('call_date')} IS NOT NULL GROUP BY 1) "
    f"ORDER BY n_calls DESC, call_date LIMIT 20"
)


def hourly_weekday_profile(calls: DataFrame) -> DataFrame:
    """Distinct calls per weekday (1 = Monday) and hour of the received time."""
    t = time_of(calls, "received_dttm")
    return (
        calls.select(t.alias("t"), "call_number")
        .filter(F.col("t").isNotNull())
        .groupBy((F.weekday("t") + 1).alias("weekday"), F.hour("t").alias("hour"))
        .agg(F.count_distinct("call_number").alias("n_calls"))
    )


def run_hourly_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_weekday_profile(read_calls(spark, root))


HOURLY_WEEKDAY_PROFILE_SQL = (
    f"SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, "
    f"count(DISTINCT call_number) AS n_calls FROM (SELECT {datetime_sql('received_dttm')} AS t, "
    f"call_number FROM service_calls) WHERE t IS NOT NULL GROUP BY 1, 2"
)


def calls_by_battalion_month(calls: DataFrame) -> DataFrame:
    """Distinct calls and dispatches per battalion and month of the call date."""
    month = F.trunc(F.to_date(time_of(calls, "call_date")), "month").alias("month")
    return (
        calls.select("battalion", month, "call_number", "row_id")
        .filter(F.col("month").isNotNull())
        .groupBy("battalion", "month")
        .agg(F.count_distinct("call_number").alias("n_calls"), F.count_distinct("row_id").alias("n_dispatches"))
    )


def run_calls_by_battalion_month(spark: SparkSession, root: str) -> DataFrame:
    return calls_by_battalion_month(read_calls(spark, root))


CALLS_BY_BATTALION_MONTH_SQL = (
    f"SELECT battalion, CAST(date_trunc('month', {date_sql('call_date')}) AS DATE) AS month, "
    f"count(DISTINCT call_number) AS n_calls, count(DISTINCT row_id) AS n_dispatches "
    f"FROM service_calls WHERE {date_sql('call_date')} IS NOT NULL GROUP BY 1, 2"
)


def watch_shift_volume(calls: DataFrame) -> DataFrame:
    """Distinct calls and dispatches per shift day (watch date) and battalion."""
    shift = F.to_date(time_of(calls, "watch_date")).alias("watch_date")
    return (
        calls.select(shift, "battalion", "call_number", "row_id")
        .filter(F.col("watch_date").isNotNull())
        .groupBy("watch_date", "battalion")
        .agg(F.count_distinct("call_number").alias("n_calls"), F.count_distinct("row_id").alias("n_dispatches"))
    )


def run_watch_shift_volume(spark: SparkSession, root: str) -> DataFrame:
    return watch_shift_volume(read_calls(spark, root))


WATCH_SHIFT_VOLUME_SQL = (
    f"SELECT CAST({date_sql('watch_date')} AS DATE) AS watch_date, battalion, "
    f"count(DISTINCT call_number) AS n_calls, count(DISTINCT row_id) AS n_dispatches "
    f"FROM service_calls WHERE {date_sql('watch_date')} IS NOT NULL GROUP BY 1, 2"
)


def year_summary(calls: DataFrame) -> DataFrame:
    """Per call year: rows, and distinct dispatches, calls, incidents and units."""
    return _year(calls).groupBy("call_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("row_id").alias("n_dispatches"),
        F.count_distinct("call_number").alias("n_calls"),
        F.count_distinct("incident_number").alias("n_incidents"),
        F.count_distinct("unit_id").alias("n_units"),
    )


def run_year_summary(spark: SparkSession, root: str) -> DataFrame:
    return year_summary(read_calls(spark, root))


YEAR_SUMMARY_SQL = (
    f"SELECT {_YEAR} AS call_year, count(*) AS n_rows, count(DISTINCT row_id) AS n_dispatches, "
    f"count(DISTINCT call_number) AS n_calls, count(DISTINCT incident_number) AS n_incidents, "
    f"count(DISTINCT unit_id) AS n_units FROM service_calls GROUP BY 1"
)


def yoy_change_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Distinct calls per neighborhood and year against the year before."""
    cur = (
        _year(calls)
        .filter(F.col("call_year").isNotNull())
        .groupBy("neighborhood", "call_year")
        .agg(F.count_distinct("call_number").alias("n_calls"))
    )
    prev = cur.select(
        F.col("neighborhood").alias("_nb"), (F.col("call_year") + 1).alias("_yr"), F.col("n_calls").alias("_prev")
    )
    joined = cur.join(
        prev, cur["neighborhood"].eqNullSafe(prev["_nb"]) & (cur["call_year"] == prev["_yr"]), "left"
    )
    prev_n = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    return joined.select(
        "neighborhood",
        "call_year",
        "n_calls",
        prev_n.alias("prev_n_calls"),
        F.when(prev_n != 0, (F.col("n_calls") - prev_n) / prev_n).cast("double").alias("change"),
    )


def run_yoy_change_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return yoy_change_by_neighborhood(read_calls(spark, root))


YOY_CHANGE_BY_NEIGHBORHOOD_SQL = (
    f"WITH cur AS (SELECT neighborhood, {_YEAR} AS call_year, count(DISTINCT call_number) AS n_calls "
    f"FROM service_calls WHERE {date_sql('call_date')} IS NOT NULL GROUP BY 1, 2) "
    f"SELECT c.neighborhood, c.call_year, c.n_calls, coalesce(p.n_calls, 0) AS prev_n_calls, "
    f"CASE WHEN coalesce(p.n_calls, 0) = 0 THEN NULL ELSE (c.n_calls - p.n_calls) / p.n_calls END AS change "
    f"FROM cur c LEFT JOIN cur p ON c.neighborhood IS NOT DISTINCT FROM p.neighborhood "
    f"AND p.call_year = c.call_year - 1"
)


def neighborhood_call_type_mix(calls: DataFrame) -> DataFrame:
    """Each call-type group's share of a neighborhood's distinct calls."""
    pairs = calls.select("neighborhood", "call_type_group", "call_number")
    per_group = pairs.groupBy("neighborhood", "call_type_group").agg(
        F.count_distinct("call_number").alias("n_calls")
    )
    per_nb = pairs.groupBy("neighborhood").agg(F.count_distinct("call_number").alias("_total"))
    joined = per_group.join(per_nb.withColumnRenamed("neighborhood", "_nb"),
                            per_group["neighborhood"].eqNullSafe(F.col("_nb")))
    return joined.select(
        "neighborhood", "call_type_group", "n_calls", (F.col("n_calls") / F.col("_total")).alias("share")
    )


def run_neighborhood_call_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_call_type_mix(read_calls(spark, root))


NEIGHBORHOOD_CALL_TYPE_MIX_SQL = (
    "WITH g AS (SELECT neighborhood, call_type_group, count(DISTINCT call_number) AS n_calls "
    "FROM service_calls GROUP BY 1, 2), t AS (SELECT neighborhood, count(DISTINCT call_number) AS total "
    "FROM service_calls GROUP BY 1) SELECT g.neighborhood, g.call_type_group, g.n_calls, "
    "g.n_calls / t.total AS share FROM g JOIN t ON g.neighborhood IS NOT DISTINCT FROM t.neighborhood"
)


def priority_change_matrix(calls: DataFrame) -> DataFrame:
    """Distinct calls per (priority as entered, final priority) pair."""
    return calls.groupBy("original_priority", "final_priority").agg(
        F.count_distinct("call_number").alias("n_calls")
    )


def run_priority_change_matrix(spark: SparkSession, root: str) -> DataFrame:
    return priority_change_matrix(read_calls(spark, root))


PRIORITY_CHANGE_MATRIX_SQL = (
    "SELECT original_priority, final_priority, count(DISTINCT call_number) AS n_calls "
    "FROM service_calls GROUP BY 1, 2"
)


def units_per_call_distribution(calls: DataFrame) -> DataFrame:
    """How many calls had 1, 2, ... distinct units."""
    per_call = calls.groupBy("call_number").agg(F.count_distinct("unit_id").alias("n_units"))
    return per_call.groupBy("n_units").agg(F.count(F.lit(1)).alias("n_calls"))


def run_units_per_call_distribution(spark: SparkSession, root: str) -> DataFrame:
    return units_per_call_distribution(read_calls(spark, root))


UNITS_PER_CALL_DISTRIBUTION_SQL = (
    "SELECT n_units, count(*) AS n_calls FROM (SELECT call_number, count(DISTINCT unit_id) AS n_units "
    "FROM service_calls GROUP BY 1) GROUP BY 1"
)


def multi_alarm_calls(calls: DataFrame, min_alarms: int = 2) -> DataFrame:
    """Calls that reached ``min_alarms`` alarms, with units sent and first receipt."""
    per_call = calls.groupBy("call_number").agg(
        F.max("number_of_alarms").alias("max_alarms"),
        F.count_distinct("unit_id").alias("n_units"),
        F.min(time_of(calls, "received_dttm")).alias("first_received"),
    )
    return per_call.filter(F.col("max_alarms") >= min_alarms)


def run_multi_alarm_calls(spark: SparkSession, root: str) -> DataFrame:
    return multi_alarm_calls(read_calls(spark, root))


MULTI_ALARM_CALLS_SQL = (
    f"SELECT * FROM (SELECT call_number, max(number_of_alarms) AS max_alarms, "
    f"count(DISTINCT unit_id) AS n_units, min({datetime_sql('received_dttm')}) AS first_received "
    f"FROM service_calls GROUP BY 1) WHERE max_alarms >= 2"
)


def disposition_counts_by_year(calls: DataFrame) -> DataFrame:
    """Distinct dispatches per call year and final disposition."""
    return _year(calls).groupBy("call_year", "call_final_disposition").agg(
        F.count_distinct("row_id").alias("n_rows")
    )


def run_disposition_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return disposition_counts_by_year(read_calls(spark, root))


DISPOSITION_COUNTS_BY_YEAR_SQL = (
    f"SELECT {_YEAR} AS call_year, call_final_disposition, count(DISTINCT row_id) AS n_rows "
    f"FROM service_calls GROUP BY 1, 2"
)


def unit_type_by_call_type(calls: DataFrame) -> DataFrame:
    """Distinct dispatches and calls per (call type, unit type)."""
    return calls.groupBy("call_type", "unit_type").agg(
        F.count_distinct("row_id").alias("n_dispatches"), F.count_distinct("call_number").alias("n_calls")
    )


def run_unit_type_by_call_type(spark: SparkSession, root: str) -> DataFrame:
    return unit_type_by_call_type(read_calls(spark, root))


UNIT_TYPE_BY_CALL_TYPE_SQL = (
    "SELECT call_type, unit_type, count(DISTINCT row_id) AS n_dispatches, "
    "count(DISTINCT call_number) AS n_calls FROM service_calls GROUP BY 1, 2"
)


def als_share_by_call_type(calls: DataFrame) -> DataFrame:
    """Share of distinct dispatches with advanced life support, per call type.

    Rows equal in ``row_id`` are copies, so a narrow projection is
    de-duplicated (combined map-side) before counting.
    """
    rows = calls.select("call_type", "row_id", "als_unit").distinct()
    out = rows.groupBy("call_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("als_unit").alias("n_known"),
        F.count_if(F.col("als_unit")).alias("n_als"),
    )
    return out.withColumn(
        "als_share", F.when(F.col("n_known") > 0, F.col("n_als") / F.col("n_known")).cast("double")
    )


def run_als_share_by_call_type(spark: SparkSession, root: str) -> DataFrame:
    return als_share_by_call_type(read_calls(spark, root))


ALS_SHARE_BY_CALL_TYPE_SQL = (
    "SELECT call_type, count(*) AS n_rows, count(als_unit) AS n_known, "
    "count(*) FILTER (WHERE als_unit) AS n_als, "
    "CASE WHEN count(als_unit) > 0 THEN count(*) FILTER (WHERE als_unit) / count(als_unit) END AS als_share "
    "FROM (SELECT DISTINCT call_type, row_id, als_unit FROM service_calls) GROUP BY 1"
)


def transport_rate_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Share of medical calls with a parsed transport time, per neighborhood and year."""
    medical = calls.filter(F.lower(F.trim("call_type")) == "medical aid")
    rows = _year(medical).filter(F.col("call_year").isNotNull()).select(
        "neighborhood",
        "call_year",
        "call_number",
        F.when(time_of(calls, "transport_dttm").isNotNull(), F.col("call_number")).alias("_moved"),
    )
    out = rows.groupBy("neighborhood", "call_year").agg(
        F.count_distinct("call_number").alias("n_medical_calls"),
        F.count_distinct("_moved").alias("n_transported"),
    )
    return out.withColumn("transport_rate", (F.col("n_transported") / F.col("n_medical_calls")).cast("double"))


def run_transport_rate_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return transport_rate_by_neighborhood(read_calls(spark, root))


TRANSPORT_RATE_BY_NEIGHBORHOOD_SQL = (
    f"SELECT neighborhood, call_year, count(DISTINCT call_number) AS n_medical_calls, "
    f"count(DISTINCT moved) AS n_transported, count(DISTINCT moved) / count(DISTINCT call_number) AS transport_rate "
    f"FROM (SELECT neighborhood, {_YEAR} AS call_year, call_number, "
    f"CASE WHEN {datetime_sql('transport_dttm')} IS NOT NULL THEN call_number END AS moved "
    f"FROM service_calls WHERE lower(trim(call_type)) = 'medical aid') WHERE call_year IS NOT NULL GROUP BY 1, 2"
)


def rolling_7day_calls_by_neighborhood(calls: DataFrame, days: int = 7) -> DataFrame:
    """Distinct calls in the trailing ``days`` days, per neighborhood and call date.

    A distinct count over a sliding range is not additive, so each distinct
    (neighborhood, date, call) is spread to the ``days`` dates whose window
    contains it and counted there; only dates the neighborhood had rows on
    are kept. The spread is a fixed factor, and every shuffle key includes
    the call number, so a busy neighborhood is spread over many tasks.
    """
    day = F.to_date(time_of(calls, "call_date"))
    base = (
        calls.filter(F.col("neighborhood").isNotNull())
        .select("neighborhood", day.alias("d"), "call_number")
        .filter(F.col("d").isNotNull())
        .distinct()
    )
    spread = base.select(
        "neighborhood",
        "call_number",
        F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("call_date"),
    )
    counts = spread.groupBy("neighborhood", "call_date").agg(F.count_distinct("call_number").alias("n_calls_7d"))
    present = base.select("neighborhood", F.col("d").alias("call_date")).distinct()
    return counts.join(present, ["neighborhood", "call_date"], "left_semi")


def run_rolling_7day_calls_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_calls_by_neighborhood(read_calls(spark, root))


ROLLING_7DAY_CALLS_BY_NEIGHBORHOOD_SQL = (
    f"WITH b AS (SELECT DISTINCT neighborhood, CAST({date_sql('call_date')} AS DATE) AS d, call_number "
    f"FROM service_calls WHERE neighborhood IS NOT NULL AND {date_sql('call_date')} IS NOT NULL), "
    f"days AS (SELECT DISTINCT neighborhood, d FROM b) "
    f"SELECT days.neighborhood, days.d AS call_date, count(DISTINCT b.call_number) AS n_calls_7d "
    f"FROM days JOIN b ON b.neighborhood = days.neighborhood AND b.d BETWEEN days.d - INTERVAL 6 DAY AND days.d "
    f"GROUP BY 1, 2"
)
