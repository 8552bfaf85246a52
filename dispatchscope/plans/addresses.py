"""Where calls come from: addresses, repeat callers and linked calls.

Addresses are compared after normalization (trimmed, inner white space made
one space, upper-cased). A call's time at an address is the earliest strictly
parsed receipt time among its rows there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.functions.text import normalize_address
from dispatchscope.operators.edits import similar_pairs
from dispatchscope.operators.explore import ranked_within
from dispatchscope.operators.graph import connected_components
from dispatchscope.operators.ordered import previous_in_order, running_sum
from dispatchscope.operators.typing import call_year_of, time_of
from dispatchscope.plans.sqltext import address_sql, datetime_sql, year_sql
from dispatchscope.sources.tables import read_calls, read_incidents


def calls_at_addresses(calls: DataFrame) -> DataFrame:
    """One row per (normalized address, call): the call's earliest parsed
    receipt time there (null when none parses)."""
    return (
        calls.select(normalize_address("address").alias("address"), "call_number",
                     time_of(calls, "received_dttm").alias("t"))
        .filter(F.col("address").isNotNull())
        .groupBy("address", "call_number")
        .agg(F.min("t").alias("t"))
    )


def repeat_address_calls(calls: DataFrame, window_hours: int = 24) -> DataFrame:
    """Per address: distinct calls, and calls with another call at the address
    in the ``window_hours`` before them (equal times make both repeats).

    The previous call per address comes from a skew-safe ordered scan, so an
    address that calls constantly is spread over many tasks.
    """
    at = calls_at_addresses(calls)
    timed = at.filter(F.col("t").isNotNull())
    prev = previous_in_order(timed, ["address"], "t", "call_number", same_ts_count="_same")
    flagged = prev.select(
        "address",
        (
            (F.col("_same") > 1)
            | (F.col("prev_ts") >= F.col("t") - F.make_dt_interval(hours=F.lit(window_hours)))
        ).alias("repeat"),
    )
    untimed = at.filter(F.col("t").isNull()).select("address", F.lit(False).alias("repeat"))
    return flagged.unionByName(untimed).groupBy("address").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if("repeat").alias("n_repeat_24h")
    )


def run_repeat_address_calls(spark: SparkSession, root: str) -> DataFrame:
    return repeat_address_calls(read_calls(spark, root))


_AT_SQL = (
    f"(SELECT address, call_number, min(t) AS t FROM (SELECT {address_sql('address')} AS address, call_number, "
    f"{datetime_sql('received_dttm')} AS t FROM service_calls) WHERE address IS NOT NULL GROUP BY 1, 2)"
)

REPEAT_ADDRESS_CALLS_SQL = (
    f"WITH ca AS {_AT_SQL} SELECT a.address, count(*) AS n_calls, count_if(EXISTS (SELECT 1 FROM ca b "
    f"WHERE b.address = a.address AND b.call_number <> a.call_number AND b.t BETWEEN a.t - INTERVAL 24 HOUR AND a.t)) "
    f"AS n_repeat_24h FROM ca a GROUP BY 1"
)


def top_addresses_by_year(calls: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with most distinct calls in each call year."""
    rows = calls.select(
        call_year_of(calls).alias("call_year"),
        normalize_address("address").alias("address"),
        "call_number",
    ).filter(F.col("call_year").isNotNull() & F.col("address").isNotNull())
    counts = rows.groupBy("call_year", "address").agg(F.count_distinct("call_number").alias("n_calls"))
    ranked = ranked_within(counts, ["call_year"], [F.col("n_calls").desc(), F.col("address").asc()], k)
    return ranked.select("call_year", F.col("rnk").cast("int"), "address", "n_calls")


def run_top_addresses_by_year(spark: SparkSession, root: str) -> DataFrame:
    return top_addresses_by_year(read_calls(spark, root))


TOP_ADDRESSES_BY_YEAR_SQL = (
    f"SELECT * FROM (SELECT call_year, CAST(row_number() OVER (PARTITION BY call_year ORDER BY n_calls DESC, "
    f"address) AS INTEGER) AS rnk, address, n_calls FROM (SELECT {year_sql('call_date')} AS call_year, "
    f"{address_sql('address')} AS address, count(DISTINCT call_number) AS n_calls FROM service_calls "
    f"WHERE address IS NOT NULL GROUP BY 1, 2) WHERE call_year IS NOT NULL) WHERE rnk <= 10"
)


def approx_distinct_addresses_by_neighborhood(calls: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact rows and estimated distinct normalized addresses per neighborhood.

    HyperLogLog++ sketches of fixed size per group (relative standard error
    ``rsd``) merge map-side; an all-null group estimates 0.
    """
    return calls.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(normalize_address("address"), rsd).alias("n_addresses_est"),
    )


def run_approx_distinct_addresses_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_addresses_by_neighborhood(read_calls(spark, root))


def heavy_addresses(calls: DataFrame, share: float = 0.001) -> DataFrame:
    """Addresses with at least ``share`` of all distinct calls, with their call counts.

    Counts are exact: distinct (address, call) pairs are combined map-side and
    counted per address in a second aggregate, so memory per task stays
    bounded and a hot address becomes one row before the final filter. The
    threshold is a scalar subquery over the same table.
    """
    n_total = calls.select(F.count_distinct("call_number")).scalar()
    per_address = calls_at_addresses(calls).groupBy("address").agg(F.count(F.lit(1)).alias("n_calls_est"))
    return per_address.filter(F.col("n_calls_est") >= F.lit(share) * n_total)


def run_approx_heavy_addresses(spark: SparkSession, root: str) -> DataFrame:
    return heavy_addresses(read_calls(spark, root))


def linked_call_groups(calls: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group calls that report the same event.

    Two calls are linked when they share an incident number or were first
    received at the same normalized address at most ``gap_minutes`` apart;
    groups are the connected components. Incident links are stars to the
    incident's smallest call. At an address, calls sorted by time form runs
    in which each call is within the gap of the one before; a chain of
    within-gap pairs stays inside a run, so linking every call to its run's
    smallest call connects exactly those calls, as stars rather than chains
    (which keeps the number of propagation rounds small).
    """
    nodes = calls.select(F.col("call_number").alias("node")).distinct()
    inc = calls.filter(F.col("incident_number").isNotNull()).select("incident_number", "call_number").distinct()
    hub = inc.groupBy("incident_number").agg(F.min("call_number").alias("hub"))
    inc_edges = inc.join(hub, "incident_number").select(F.col("call_number").alias("src"), F.col("hub").alias("dst"))
    timed = calls_at_addresses(calls).filter(F.col("t").isNotNull())
    prev = previous_in_order(timed, ["address"], "t", "call_number")
    starts = prev.withColumn(
        "_starts",
        F.when(F.col("prev_ts") >= F.col("t") - F.make_dt_interval(mins=F.lit(gap_minutes)), 0).otherwise(1),
    )
    runs = running_sum(starts, ["address"], "t", "call_number", "_starts", "_segment")
    heads = runs.groupBy("address", "_segment").agg(F.min("call_number").alias("_head"))
    addr_edges = runs.join(heads, ["address", "_segment"]).select(
        F.col("call_number").alias("src"), F.col("_head").alias("dst")
    )
    comp = connected_components(inc_edges.unionByName(addr_edges), nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("call_number"), F.col("component").alias("group_id"), "group_size"
    )


def run_linked_call_groups(spark: SparkSession, root: str) -> DataFrame:
    return linked_call_groups(read_calls(spark, root))


def matching_addresses(calls: DataFrame, incidents: DataFrame) -> DataFrame:
    """Pairs of a call's and a report's normalized address that at most two edits tell apart.

    Links records whose addresses were typed differently: ``call_address``,
    ``report_address``, and ``n_edits``, 0 for equal ones.
    """
    called = calls.select(normalize_address("address").alias("call_address"))
    reported = incidents.select(normalize_address("address").alias("report_address"))
    return similar_pairs(called, reported, "call_address", "report_address")


def run_matching_addresses(spark: SparkSession, root: str) -> DataFrame:
    return matching_addresses(read_calls(spark, root), read_incidents(spark, root))


MATCHING_ADDRESSES_SQL = (
    f"WITH a AS (SELECT DISTINCT {address_sql('address')} AS x FROM service_calls), "
    f"b AS (SELECT DISTINCT {address_sql('address')} AS y FROM fire_incidents) "
    f"SELECT x AS call_address, y AS report_address, CAST(levenshtein(x, y) AS INTEGER) AS n_edits "
    f"FROM a JOIN b ON abs(length(x) - length(y)) <= 2 WHERE levenshtein(x, y) <= 2"
)
