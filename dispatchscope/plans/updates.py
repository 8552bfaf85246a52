"""Updating the saved calls table where a refresh changes it, and nowhere else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchscope.operators.typing import call_year_of
from dispatchscope.operators.versions import latest_by
from dispatchscope.plans.sqltext import year_sql
from dispatchscope.sources.folders import current_folders, read_folders, replace_folders
from dispatchscope.sources.parquet import saved
from dispatchscope.sources.storage import new_run_dir
from dispatchscope.sources.tables import read_calls, read_refresh

YEAR = "call_year"
#: About as many rows of a year go to one task and one file.
FILE_ROWS = 100_000


def _content(columns: list[str]) -> Column:
    """A digest of all columns; whether each is null counts, as the hash skips nulls."""
    return F.xxhash64(*columns, *(F.col(x).isNull() for x in columns))


def save_calls_by_year(calls: DataFrame, table: str) -> None:
    """Create the saved table from calls, one row per row id, in folders by call year."""
    rows = latest_by(calls, ["row_id"], [F.col("data_as_of").desc()]).withColumn(YEAR, call_year_of(calls))
    years = {r[0] for r in rows.select(YEAR).distinct().collect()}
    replace_folders(rows, table, YEAR, years)


def read_saved_calls(spark: SparkSession, table: str, like: DataFrame, years: set[int | None] | None = None) -> DataFrame:
    """The saved calls, of all years or some; ``like`` has the calls' columns."""
    folders = current_folders(spark, table)[1]
    wanted = {x: folder for x, folder in folders.items() if years is None or x in years}
    return read_folders(spark, table, like.withColumn(YEAR, F.lit(0)).schema, YEAR, wanted)


def _updated(old: DataFrame, taken: DataFrame, most: int) -> DataFrame:
    """The saved rows without those that ``taken`` replaces, and the taken ones, dealt by year for writing.

    A mark in the old row's year stands for each replaced row, so that dealing the rows for the
    write also brings marks and rows together: they are shuffled once. ``most`` is the rows of the largest year.
    """
    columns = old.columns
    marks = taken.where("_known").select("row_id", F.col("_old_year").alias(YEAR), F.lit(True).alias("_mark"))
    every = (
        old.withColumns({"_mark": F.lit(False), "_new": F.lit(False)})
        .unionByName(marks.withColumn("_new", F.lit(False)), allowMissingColumns=True)
        .unionByName(taken.select(*columns, F.lit(False).alias("_mark"), F.lit(True).alias("_new")))
    )
    part = F.pmod(F.xxhash64("row_id"), F.lit(1 + most // FILE_ROWS))
    dealt = every.withColumn("_part", part).repartition(YEAR, "_part")
    replaced = F.max("_mark").over(Window.partitionBy(YEAR, "_part", "row_id"))
    return dealt.withColumn("_replaced", replaced).where("_new or not _replaced").select(*columns)


def update_saved_calls(refresh: DataFrame, table: str) -> DataFrame:
    """Bring the saved table up to date with ``refresh``; only years with a changed row are rewritten.

    Of each row id the refreshed version with the greatest ``data_as_of`` is taken, unless
    the saved row is newer or the same in every column. It replaces the saved row, in
    whichever year that was. The new folders count from one moment on, when all are
    written; a run that stops before changes nothing, and the same refresh again
    rewrites nothing. Returns a row per year: ``call_year``, ``n_before``, ``n_after``, ``n_taken``, ``rewritten``.
    """
    spark, columns = refresh.sparkSession, refresh.columns
    before = current_folders(spark, table)[1]
    # Of the saved rows only their id, version, year and a digest are shuffled.
    known = read_saved_calls(spark, table, refresh).select("row_id", F.col("data_as_of").alias("_as_of"), F.col(YEAR).alias("_old_year"), _content(columns).alias("_content"), F.lit(True).alias("_known"))
    newest = latest_by(refresh, ["row_id"], [F.col("data_as_of").desc()]).withColumn(YEAR, call_year_of(refresh))
    current = (F.col("_as_of") > F.col("data_as_of")) | ((F.col("_as_of") == F.col("data_as_of")) & (F.col("_content") == _content(columns)))
    taken = saved(newest.join(known, "row_id", "left").where(~F.coalesce(current, F.lit(False))), "taken_calls")
    years = taken.groupBy(YEAR, "_old_year", "_known").agg(F.count(F.lit(1)).alias("n")).collect()  # at most one per pair of years
    touched = {r[YEAR] for r in years} | {r["_old_year"] for r in years if r["_known"]}
    after = before
    if touched:
        rows = _updated(read_saved_calls(spark, table, refresh, touched), taken, max((before[x].n_rows for x in touched if x in before), default=0))
        after = replace_folders(rows, table, YEAR, touched, balance=False)
    n_taken = {year: sum(r["n"] for r in years if r[YEAR] == year) for year in touched}
    size = lambda folders, year: folders[year].n_rows if year in folders else 0
    report = [(year, size(before, year), size(after, year), n_taken.get(year, 0), year in touched) for year in {*before, *after}]
    return spark.createDataFrame(report, f"{YEAR} int, n_before long, n_after long, n_taken long, rewritten boolean")


def run_update_saved_calls(spark: SparkSession, root: str) -> DataFrame:
    """Save the calls by year, apply the refresh, and report what it did to each year."""
    table = new_run_dir(spark, "calls_by_year")
    save_calls_by_year(read_calls(spark, root), table)
    return update_saved_calls(read_refresh(spark, root), table)


UPDATE_SAVED_CALLS_SQL = (
    f"WITH s AS (SELECT *, {year_sql('call_date')} AS y FROM service_calls QUALIFY row_number() OVER (PARTITION BY row_id) = 1), "
    f"r AS (SELECT *, {year_sql('call_date')} AS y FROM call_refresh QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY data_as_of DESC) = 1), "
    f"t AS (SELECT r.row_id, r.y, s.y AS old, s.row_id IS NOT NULL AS known FROM r LEFT JOIN s ON r.row_id = s.row_id "
    f"WHERE s.row_id IS NULL OR (s.data_as_of <= r.data_as_of AND r IS DISTINCT FROM s)), "
    f"a AS (SELECT y FROM s WHERE row_id NOT IN (SELECT row_id FROM t) UNION ALL SELECT y FROM t), "
    f"c AS (SELECT y, count(*) AS b, 0 AS a, 0 AS t FROM s GROUP BY 1 UNION ALL SELECT y, 0, count(*), 0 FROM a GROUP BY 1 "
    f"UNION ALL SELECT y, 0, 0, count(*) FROM t GROUP BY 1), "
    f"w AS (SELECT y FROM t UNION SELECT old FROM t WHERE known) "
    f"SELECT y AS call_year, sum(b)::BIGINT AS n_before, sum(a)::BIGINT AS n_after, sum(t)::BIGINT AS n_taken, "
    f"EXISTS (SELECT 1 FROM w WHERE w.y IS NOT DISTINCT FROM c.y) AS rewritten FROM c GROUP BY 1"
)
