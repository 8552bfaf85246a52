"""The nearest free unit for each call, and whether it was sent.

Units stand where their last job was until the next one. Those stretches of free time are
laid into a grid of places for each day. A call looks at its own cell and those around it, where
a unit nearer than any outside is found as a rule; the calls left look again in a coarser
grid, and the last few at all units that were free that day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.functions.places import haversine, kilometres, parse_location
from dispatchscope.operators.ordered import previous_in_order, running_values
from dispatchscope.operators.typing import time_of
from dispatchscope.plans.sqltext import datetime_sql
from dispatchscope.sources.parquet import saved
from dispatchscope.sources.storage import new_run_dir
from dispatchscope.sources.tables import read_calls

#: Sides of the grids' cells in degrees. One cell of the first holds a few units of a city.
CELLS = (0.01, 0.04)


def free_stretches(calls: DataFrame) -> DataFrame:
    """When and where each unit is free: ``unit_id``, ``begins``, ``ends`` (excluded), ``lat``, ``lon``.

    A unit is busy from a dispatch until it is available. Free, it stands at the place of the
    job that ended last, of those with a known place; before one ended it has no stretch.
    """
    jobs = calls.dropDuplicates(["row_id"]).select(
        "unit_id", "row_id", time_of(calls, "dispatch_dttm").alias("begins"), time_of(calls, "available_dttm").alias("ends"), parse_location().alias("place")
    ).where("ends > begins")
    here = F.when(F.col("place").isNotNull(), F.struct("ends", "row_id", "place"))
    unknown = F.lit(None).cast("struct<ends: timestamp_ntz, row_id: string, place: struct<lat: double, lon: double>>")
    changes = F.array(F.struct(F.col("begins").alias("t"), F.lit(1).alias("d"), unknown.alias("job")), F.struct(F.col("ends").alias("t"), F.lit(-1).alias("d"), here.alias("job")))
    last = calls.select("unit_id").distinct().select("unit_id", F.lit("9999-12-31 00:00:00").cast("timestamp_ntz").alias("t"), F.lit(0).alias("d"), unknown.alias("job"))
    # Each scan reads its rows twice, so what it reads is saved first. Months keep what it carries small.
    events = saved(jobs.select("unit_id", F.inline(changes)).unionByName(last).groupBy("unit_id", "t").agg(F.sum("d").alias("d"), F.max("job").alias("job")), "unit_events")
    known = running_values(events, ["unit_id"], "t", {"busy": "d"}, {"latest": "job"}, bucket_unit="month")
    state = F.struct((F.col("busy") == 0).alias("free"), F.col("latest.place").alias("place"))
    states = saved(known.select("unit_id", "t", state.alias("state")), "unit_states")
    turns = previous_in_order(states, ["unit_id"], "t", "state", prev_ts="begins", prev_tiebreak="old", bucket_unit="month")
    return turns.where("old.free and old.place is not null").select("unit_id", "begins", F.col("t").alias("ends"), "old.place.lat", "old.place.lon")


def placed_calls(calls: DataFrame) -> DataFrame:
    """Calls with a known time and place: ``received`` is the earliest, the place that of the least row id."""
    place = parse_location()
    found = calls.groupBy("call_number").agg(
        F.min(time_of(calls, "received_dttm")).alias("received"), F.min(F.when(place.isNotNull(), F.struct("row_id", place.alias("place")))).alias("first")
    )
    return found.where("received is not null and first is not null").select("call_number", "received", "first.place.lat", "first.place.lon")


def _nearest(calls: DataFrame, free: DataFrame, cell: float | None) -> DataFrame:
    """Each call's nearest free unit in its cell and the eight around it, or anywhere without a ``cell``."""
    keys = ["day"]
    units, here = free, calls.withColumn("day", F.to_date("received"))
    if cell:
        keys += ["row", "column"]
        number = lambda x: F.floor(F.col(x) / cell)
        near = F.array(*(F.struct((number("lat") + i).alias("row"), (number("lon") + j).alias("column")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
        units = free.withColumns({"row": number("lat"), "column": number("lon")})
        here = here.select("*", F.inline(near))
    pairs = here.alias("c").join(units.alias("u"), keys).where("begins <= received and received < ends")
    chord = haversine(F.col("c.lat"), F.col("c.lon"), F.col("u.lat"), F.col("u.lon"))
    return pairs.groupBy("call_number").agg(F.min(F.struct(chord.alias("chord"), "unit_id")).alias("nearest"))


def _outside(cell: float):
    """No place outside of the nine cells around a call is nearer than this; 0 beside the date line."""
    widest = F.radians(F.least(F.lit(90.0), F.abs("lat") + 2 * cell))
    least = F.cos(F.radians("lat")) * F.cos(widest) * F.sin(F.radians(F.lit(cell)) / 2) ** 2
    return F.when(F.abs("lon") + 2 * cell < 180, least).otherwise(0.0)


def nearest_free_unit(calls: DataFrame, cells: tuple[float, ...] = CELLS) -> DataFrame:
    """Per placed call ``received``, the free unit nearest to it then, ``distance_km`` and ``was_sent``.

    Of units at the same distance the first by code point is taken. Unit and distance are
    null if no unit was free, and so is ``was_sent``.
    """
    waiting = every = saved(placed_calls(calls), "placed_calls")
    until = every.select(F.max("received")).scalar()
    days = F.sequence(F.to_date("begins"), F.to_date(F.least("ends", until)))
    free = saved(free_stretches(calls).where(F.col("begins") <= until).withColumn("day", F.explode(days)), "free_units")
    found = []
    for cell in (*cells, None):
        nearest = waiting.join(_nearest(waiting, free, cell), "call_number", "left")
        settled = F.coalesce(F.col("nearest.chord") < _outside(cell), F.lit(False)) if cell else F.lit(True)
        judged = saved(nearest.withColumn("settled", settled), "nearest_units")
        found.append(judged.where("settled").drop("settled"))
        waiting = judged.where(~F.col("settled")).drop("settled", "nearest")
    sent = calls.select("call_number", "unit_id", F.lit(True).alias("sent")).distinct()
    rows = reduce(DataFrame.unionByName, found).select("call_number", "received", "nearest.unit_id", kilometres(F.col("nearest.chord")).alias("distance_km"))
    was_sent = F.when(F.col("unit_id").isNotNull(), F.coalesce("sent", F.lit(False)))
    return rows.join(sent, ["call_number", "unit_id"], "left").select("call_number", "received", "unit_id", "distance_km", was_sent.alias("was_sent"))


def run_nearest_free_unit(spark: SparkSession, root: str) -> DataFrame:
    return nearest_free_unit(read_calls(spark, root))


_NUMBER = "(-?[0-9]+(?:\\.[0-9]+)?)"
_PART = f"try_cast(regexp_extract(location, '^\\(\\s*{_NUMBER}\\s*,\\s*{_NUMBER}\\s*\\)$', %d) AS DOUBLE)"
_CHORD = "(sin(radians(p.lat - c.lat) / 2) ** 2 + cos(radians(p.lat)) * cos(radians(c.lat)) * sin(radians(p.lon - c.lon) / 2) ** 2)"

# Looks at every unit that had finished a job before each call.
NEAREST_FREE_UNIT_SQL = (
    f"WITH t AS (SELECT row_id, call_number, unit_id, {datetime_sql('received_dttm')} AS r, {datetime_sql('dispatch_dttm')} AS s, "
    f"{datetime_sql('available_dttm')} AS e, {_PART % 1} AS lat, {_PART % 2} AS lon FROM service_calls "
    f"QUALIFY row_number() OVER (PARTITION BY row_id) = 1), "
    f"c AS (SELECT call_number, min(r) AS received, arg_min(lat, row_id) FILTER (lat IS NOT NULL) AS lat, "
    f"arg_min(lon, row_id) FILTER (lat IS NOT NULL) AS lon FROM t GROUP BY 1 HAVING received IS NOT NULL AND lat IS NOT NULL), "
    f"j AS (SELECT * FROM t WHERE e > s), "
    f"p AS (SELECT c.call_number, unit_id, arg_max(j.lat, (e, row_id)) AS lat, arg_max(j.lon, (e, row_id)) AS lon "
    f"FROM c JOIN j ON e <= received WHERE j.lat IS NOT NULL GROUP BY 1, 2), "
    f"b AS (SELECT DISTINCT c.call_number, unit_id FROM c JOIN j ON s <= received AND received < e), "
    f"n AS (SELECT c.call_number, unit_id, {_CHORD} AS h FROM p JOIN c USING (call_number) ANTI JOIN b USING (call_number, unit_id) "
    f"QUALIFY row_number() OVER (PARTITION BY c.call_number ORDER BY h, unit_id) = 1), "
    f"x AS (SELECT DISTINCT call_number, unit_id, true AS sent FROM t) "
    f"SELECT call_number, received, n.unit_id, 2 * 6371 * asin(sqrt(h)) AS distance_km, "
    f"CASE WHEN n.unit_id IS NOT NULL THEN coalesce(sent, false) END AS was_sent "
    f"FROM c LEFT JOIN n USING (call_number) LEFT JOIN x USING (call_number, unit_id)"
)
