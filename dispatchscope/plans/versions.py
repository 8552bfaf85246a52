"""Keeping the calls table current as re-exports arrive, and auditing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchscope.functions.timestamps import ntz_literal
from dispatchscope.operators.versions import latest_by, merge_versions
from dispatchscope.sources.parquet import write_parquet
from dispatchscope.sources.storage import new_run_dir
from dispatchscope.sources.tables import read_calls, read_refresh

VERSION_COLUMNS = ("data_as_of", "data_loaded_at")


def save_merged(base: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Write ``merge_versions(base, updates)`` to ``path`` and read it back."""
    write_parquet(merge_versions(base, updates), path)
    return base.sparkSession.read.parquet(path)


def run_merge_call_refresh(spark: SparkSession, root: str) -> DataFrame:
    return save_merged(read_calls(spark, root), read_refresh(spark, root), new_run_dir(spark, "merged_calls"))


MERGE_CALL_REFRESH_SQL = (
    "SELECT * EXCLUDE (_src, _rn) FROM (SELECT *, row_number() OVER (PARTITION BY row_id "
    "ORDER BY data_as_of DESC, _src DESC) AS _rn FROM (SELECT *, 0 AS _src FROM service_calls "
    "UNION ALL SELECT *, 1 AS _src FROM call_refresh)) WHERE _rn = 1"
)


def change_log(snapshot: DataFrame, refresh: DataFrame) -> DataFrame:
    """What each refreshed version changed against the version before it.

    Versions of a row id are the distinct (row id, ``data_as_of``) of both
    tables, the refresh row standing for a time found in both. Each refresh
    version is compared with the newest strictly older version; one output
    row per column whose value differs (null against a value differs).
    Partitioned by row id, whose versions are few.
    """
    cols = [c for c in snapshot.columns if c not in VERSION_COLUMNS]
    both = snapshot.select(*snapshot.columns, F.lit(0).alias("_src")).unionByName(
        refresh.select(*snapshot.columns, F.lit(1).alias("_src"))
    ).repartition("row_id")
    # Hash partitioning by row id serves both windows below with one shuffle.
    per_time = Window.partitionBy("row_id", "data_as_of").orderBy(F.col("_src").desc())
    versions = both.withColumn("_rn", F.row_number().over(per_time)).filter(F.col("_rn") == 1).drop("_rn")
    packed = F.struct(*[F.col(c).cast("string").alias(c) for c in cols])
    by_time = Window.partitionBy("row_id").orderBy("data_as_of")
    paired = versions.select(
        "row_id", "data_as_of", "_src", packed.alias("new"), F.lag(packed).over(by_time).alias("old")
    ).filter((F.col("_src") == 1) & F.col("old").isNotNull())
    diffs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value"))
        for c in cols
    ])
    changed = F.filter(diffs, lambda d: ~d["old_value"].eqNullSafe(d["new_value"]))
    return paired.select(
        "row_id", F.col("data_as_of").alias("version_as_of"), F.explode(changed).alias("d")
    ).select("row_id", "version_as_of", "d.column_name", "d.old_value", "d.new_value")


def run_call_change_log(spark: SparkSession, root: str) -> DataFrame:
    return change_log(read_calls(spark, root), read_refresh(spark, root))


def version_history(history: DataFrame, refresh: DataFrame) -> DataFrame:
    """Every version of each dispatch with ``valid_to``, the time of its next version.

    A version is one pair of row id and ``data_as_of``; the refresh's row stands
    for a pair found in both. ``history`` is a calls table or an earlier result of
    this function, so refreshes can be added one after another, and again.
    """
    cols = refresh.columns
    both = history.select(*cols, F.lit(0).alias("_src")).unionByName(refresh.withColumn("_src", F.lit(1)))
    # Hash partitioning by row id serves both windows with one shuffle.
    versions = latest_by(both.repartition("row_id"), ["row_id", "data_as_of"], [F.col("_src").desc()])
    following = F.lead("data_as_of").over(Window.partitionBy("row_id").orderBy("data_as_of"))
    return versions.select(*cols, following.alias("valid_to"))


def calls_as_of(history: DataFrame, time: str) -> DataFrame:
    """The calls as they stood at ``time`` (``yyyy-MM-dd HH:mm:ss``), at most one version of each."""
    at = ntz_literal(time)
    valid = (F.col("data_as_of") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(valid).drop("valid_to")


def save_history(history: DataFrame, refresh: DataFrame, path: str) -> DataFrame:
    """Write ``version_history(history, refresh)`` to ``path`` and read it back."""
    found = version_history(history, refresh)
    write_parquet(found, path)
    return found.sparkSession.read.schema(found.schema).parquet(path)


def run_call_version_history(spark: SparkSession, root: str) -> DataFrame:
    return save_history(read_calls(spark, root), read_refresh(spark, root), new_run_dir(spark, "call_history"))


CALL_VERSION_HISTORY_SQL = (
    "WITH v AS (SELECT * FROM (SELECT *, 0 AS _src FROM service_calls UNION ALL SELECT *, 1 AS _src FROM call_refresh) "
    "QUALIFY row_number() OVER (PARTITION BY row_id, data_as_of ORDER BY _src DESC) = 1) "
    "SELECT * EXCLUDE (_src), lead(data_as_of) OVER (PARTITION BY row_id ORDER BY data_as_of) AS valid_to FROM v"
)
