"""How busy units are, and whether their station areas stay covered.

A dispatch commits its unit from the dispatch time up to, not including, the
time it is available again. A unit belongs to the station of its latest posting.
Scans in time order go through ``operators.ordered``, which spreads a busy unit
or area over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchscope.functions.timestamps import minutes_between, ntz_literal, seconds_between
from dispatchscope.operators.ordered import previous_in_order, running_values
from dispatchscope.operators.typing import time_of
from dispatchscope.plans.sqltext import datetime_sql
from dispatchscope.sources.parquet import saved
from dispatchscope.sources.tables import read_calls, read_postings

_EPOCH = "1970-01-01 00:00:00"


def commitments(calls: DataFrame) -> DataFrame:
    """Distinct ``(unit_id, start, end)`` of dispatches whose unit became available later."""
    times = calls.select(
        "unit_id", time_of(calls, "dispatch_dttm").alias("start"), time_of(calls, "available_dttm").alias("end")
    )
    return times.filter(F.col("end") > F.col("start")).distinct()


def unit_utilization_by_hour(calls: DataFrame) -> DataFrame:
    """Share of each clock hour in which a unit is committed; free hours have no row.

    Each commitment is cut at full hours; within a unit's hour, only the time
    after everything that started before is added, so overlaps count once.
    """
    start, end = (seconds_between(ntz_literal(_EPOCH), c) for c in ("start", "end"))
    spans = commitments(calls).select("unit_id", start.alias("s"), end.alias("e"))
    hours = F.sequence(F.floor(F.col("s") / 3600), F.floor((F.col("e") - 1) / 3600))
    parts = spans.withColumn("hour", F.explode(hours)).select(
        "unit_id", "hour",
        F.greatest("s", F.col("hour") * 3600).alias("s"), F.least("e", (F.col("hour") + 1) * 3600).alias("e"),
    ).distinct()
    before = Window.partitionBy("unit_id", "hour").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.lit(0), F.col("e") - F.greatest("s", F.max("e").over(before)))
    busy = parts.withColumn("added", added).groupBy("unit_id", "hour").agg((F.sum("added") / 3600).alias("busy_share"))
    return busy.select("unit_id", F.timestamp_add("HOUR", F.col("hour"), ntz_literal(_EPOCH)).alias("hour_start"), "busy_share")


def run_unit_utilization_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return unit_utilization_by_hour(read_calls(spark, root))


_COMMITTED = (
    f"(SELECT DISTINCT unit_id, s, e FROM (SELECT unit_id, {datetime_sql('dispatch_dttm')} AS s, "
    f"{datetime_sql('available_dttm')} AS e FROM service_calls) WHERE e > s)"
)

UNIT_UTILIZATION_BY_HOUR_SQL = (
    f"WITH h AS (SELECT *, unnest(range(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS h FROM {_COMMITTED}), "
    f"p AS (SELECT unit_id, h, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e FROM h), "
    f"g AS (SELECT *, max(e) OVER (PARTITION BY unit_id, h ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
    f"AS before FROM p) SELECT unit_id, h AS hour_start, "
    f"sum(greatest(0, epoch(e) - epoch(greatest(s, coalesce(before, s))))) / 3600 AS busy_share FROM g GROUP BY 1, 2"
)


def _posting() -> Column:
    """A posting as a value that orders by start, then by id."""
    return F.struct("posted_from", "posting_id", "station_area")


def responses_outside_station_area(calls: DataFrame, postings: DataFrame) -> DataFrame:
    """Per unit and year: dispatches, those whose own and called area are known,
    and those of them that left the area of the unit's station at that time."""
    sent = calls.dropDuplicates(["row_id"]).select(
        "unit_id", time_of(calls, "dispatch_dttm").alias("t"), F.col("station_area").alias("called"), F.lit(True).alias("sent")
    )
    posted = postings.select("unit_id", F.col("posted_from").alias("t"), _posting().alias("posting"))
    events = sent.unionByName(posted, allowMissingColumns=True).filter("t IS NOT NULL")
    own = F.col("latest.station_area")
    placed = running_values(events, ["unit_id"], "t", latest={"latest": "posting"}).filter("sent").select(
        "unit_id", F.year("t").alias("dispatch_year"), (own != F.col("called")).alias("outside")
    )
    counts = placed.groupBy("unit_id", "dispatch_year").agg(
        F.count(F.lit(1)).alias("n_dispatches"), F.count("outside").alias("n_known"), F.count_if("outside").alias("n_outside")
    )
    return counts.withColumn("outside_share", F.try_divide("n_outside", "n_known"))


def run_responses_outside_station_area(spark: SparkSession, root: str) -> DataFrame:
    return responses_outside_station_area(read_calls(spark, root), read_postings(spark, root))


_POSTED = (
    "(SELECT unit_id, station_area, posted_from, lead(posted_from) OVER (PARTITION BY unit_id ORDER BY posted_from) AS until "
    "FROM (SELECT DISTINCT * FROM unit_postings QUALIFY row_number() OVER (PARTITION BY unit_id, posted_from "
    "ORDER BY posting_id DESC) = 1))"
)

RESPONSES_OUTSIDE_STATION_AREA_SQL = (
    f"WITH c AS (SELECT unit_id, station_area, {datetime_sql('dispatch_dttm')} AS t FROM service_calls "
    f"QUALIFY row_number() OVER (PARTITION BY row_id) = 1), "
    f"o AS (SELECT c.unit_id, CAST(year(t) AS INTEGER) AS y, c.station_area <> p.station_area AS outside FROM c "
    f"LEFT JOIN {_POSTED} p ON p.unit_id = c.unit_id AND p.posted_from <= t AND (until IS NULL OR t < until) "
    f"WHERE t IS NOT NULL) SELECT unit_id, y AS dispatch_year, count(*) AS n_dispatches, count(outside) AS n_known, "
    f"count(*) FILTER (outside) AS n_outside, count(*) FILTER (outside) / nullif(count(outside), 0) AS outside_share "
    f"FROM o GROUP BY 1, 2"
)


def station_coverage_gaps(calls: DataFrame, postings: DataFrame) -> DataFrame:
    """Stretches of time in which all units that belong to a station area are committed.

    Each change of a unit's state (its area, and whether it is free) becomes a
    change of two counts per area: units that belong to it, and free ones. An area
    is uncovered while the first is positive and the second 0.
    """
    ends = F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("d")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("d")))
    busy = commitments(calls).select("unit_id", F.inline(ends))
    posted = postings.select("unit_id", F.col("posted_from").alias("t"), F.lit(0).alias("d"), _posting().alias("posting"))
    events = busy.unionByName(posted, allowMissingColumns=True).filter("t IS NOT NULL").groupBy("unit_id", "t").agg(
        F.sum("d").alias("d"), F.max("posting").alias("posting")
    )
    placed = running_values(events, ["unit_id"], "t", {"committed": "d"}, {"latest": "posting"})
    state = F.struct(F.col("latest.station_area").alias("area"), (F.col("committed") == 0).cast("int").alias("free"))
    moved = previous_in_order(placed.select("unit_id", "t", state.alias("state")), ["unit_id"], "t", "state", prev_tiebreak="old")
    changes = F.array(
        F.struct(F.col("old.area").alias("station_area"), F.lit(-1).alias("units"), (-F.col("old.free")).alias("free")),
        F.struct(F.col("state.area").alias("station_area"), F.lit(1).alias("units"), F.col("state.free").alias("free")),
    )
    by_area = moved.select("t", F.inline(changes)).filter("station_area IS NOT NULL").groupBy("station_area", "t").agg(
        F.sum("units").alias("units"), F.sum("free").alias("free")
    ).filter("units != 0 OR free != 0")
    area = ["station_area"]
    # Each ordered scan reads its input twice, so the changes are saved halfway.
    counted = running_values(saved(by_area, "area_changes"), area, "t", {"n_units": "units", "n_free": "free"})
    flagged = counted.select(*area, "t", ((F.col("n_units") > 0) & (F.col("n_free") == 0)).alias("uncovered"))
    turns = previous_in_order(flagged, area, "t", "uncovered", prev_tiebreak="before").filter(
        F.col("uncovered") != F.coalesce("before", F.lit(False))
    ).select(*area, "t", "uncovered")
    # Turns alternate, so the one before the end of a gap is its start.
    gaps = previous_in_order(turns, area, "t", "uncovered", prev_ts="gap_start").filter(~F.col("uncovered"))
    return gaps.select(*area, "gap_start", F.col("t").alias("gap_end"), minutes_between("gap_start", "t").alias("gap_minutes"))


def run_station_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return station_coverage_gaps(read_calls(spark, root), read_postings(spark, root))


# Looks at each stretch between two times at which anything changes in an area, unit by unit.
STATION_COVERAGE_GAPS_SQL = (
    f"WITH b AS {_COMMITTED}, p AS (SELECT * FROM {_POSTED} WHERE station_area IS NOT NULL), "
    f"m AS (SELECT station_area, p.unit_id, greatest(s, posted_from) AS s, least(e, coalesce(until, e)) AS e FROM p JOIN b "
    f"ON b.unit_id = p.unit_id AND e > posted_from AND (until IS NULL OR s < until)), "
    f"t AS (SELECT station_area, s AS t FROM m UNION SELECT station_area, e FROM m UNION SELECT station_area, posted_from "
    f"FROM p UNION SELECT station_area, until FROM p WHERE until IS NOT NULL), "
    f"n AS (SELECT t.station_area, t, count(DISTINCT p.unit_id) AS n FROM t JOIN p ON p.station_area = t.station_area "
    f"AND posted_from <= t AND (until IS NULL OR t < until) GROUP BY 1, 2), "
    f"k AS (SELECT t.station_area, t, count(DISTINCT m.unit_id) AS k FROM t JOIN m ON m.station_area = t.station_area "
    f"AND s <= t AND t < e GROUP BY 1, 2), "
    f"u AS (SELECT t.station_area, t.t, coalesce(n = k, false) AS u FROM t LEFT JOIN n USING (station_area, t) "
    f"LEFT JOIN k USING (station_area, t)), "
    f"c AS (SELECT * FROM u QUALIFY u <> coalesce(lag(u) OVER (PARTITION BY station_area ORDER BY t), false)), "
    f"g AS (SELECT *, lead(t) OVER (PARTITION BY station_area ORDER BY t) AS e FROM c) "
    f"SELECT station_area, t AS gap_start, e AS gap_end, (epoch(e) - epoch(t)) / 60 AS gap_minutes FROM g WHERE u"
)
