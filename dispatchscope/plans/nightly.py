"""The nightly run: the saved calls table brought up to date from its exports.

Every row read ends in exactly one place, so that the run can account for it:
*invalid* rows are set aside with their reason, *repeated* ones are copies of
another row of their export, *outdated* ones have a newer valid version, and the
rest is *saved*.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchscope.operators.typing import typed_calls
from dispatchscope.plans.ingest import save_typed_calls
from dispatchscope.plans.quality import REJECTION_REASON_SQL, call_rejection_reason
from dispatchscope.plans.sqltext import date_sql, datetime_sql, year_sql
from dispatchscope.schema import CALL_COLUMNS, CALL_DATE_COLUMNS, CALL_DATETIME_COLUMNS, TABLE_CALLS, TABLE_REFRESH
from dispatchscope.sources.parquet import write_parquet
from dispatchscope.sources.storage import new_run_dir
from dispatchscope.sources.tables import read_calls, read_refresh

OUTCOMES = ("saved", "outdated", "repeated", "invalid")


@dataclass(frozen=True)
class NightlyLoad:
    """``calls``: the saved table, typed and partitioned by call year. ``quarantine``: invalid
    rows as exported, with ``export`` and ``reason``. ``report``: rows per export and outcome."""

    calls: DataFrame
    quarantine: DataFrame
    report: DataFrame


def sort_out(exports: dict[str, DataFrame]) -> DataFrame:
    """All rows of ``exports`` with ``export``, ``reason`` and ``outcome``.

    Per row id, the valid row with the greatest ``data_as_of`` is saved; a later
    export of ``exports`` wins a tie. An invalid newer version replaces nothing.
    """
    tagged = [calls.select(*CALL_COLUMNS, F.lit(i).alias("_order"), F.lit(name).alias("export"))
              for i, (name, calls) in enumerate(exports.items())]
    judged = call_rejection_reason(reduce(DataFrame.unionByName, tagged)).withColumn("_valid", F.col("reason").isNull())
    version = F.struct("data_as_of", "_order")
    newest_first = Window.partitionBy("row_id", "_valid").orderBy(version.desc())
    newer = F.lag(version).over(newest_first)
    outcome = (
        F.when(~F.col("_valid"), "invalid").when(newer.isNull(), "saved")
        .when(newer.eqNullSafe(version), "repeated").otherwise("outdated")
    )
    return judged.withColumn("outcome", outcome).drop("_order", "_valid")


def nightly_calls_load(exports: dict[str, DataFrame], folder: str) -> NightlyLoad:
    """Load ``exports`` (by name, oldest first) into ``folder``, which must not exist.

    The rows are sorted out once and saved by outcome; the calls table, the
    quarantine and the report all read that. The same exports give the same tables.
    """
    found = sort_out(exports)
    spark = found.sparkSession
    # Each task writes a file per outcome, which are few: shuffling all rows again wouldn't pay.
    write_parquet(found, f"{folder}/sorted", partition_by=["outcome"], balance=False)
    rows = spark.read.schema(found.schema).parquet(f"{folder}/sorted")
    newest = rows.filter("outcome = 'saved'").select(*CALL_COLUMNS)
    counts = [F.count_if(F.col("outcome") == x).alias(f"n_{x}") for x in OUTCOMES]
    return NightlyLoad(
        calls=save_typed_calls(typed_calls(newest), f"{folder}/calls"),
        quarantine=rows.filter("outcome = 'invalid'").drop("outcome"),
        report=rows.groupBy("export").agg(F.count(F.lit(1)).alias("n_read"), *counts),
    )


def run_nightly_calls_load(spark: SparkSession, root: str) -> DataFrame:
    exports = {TABLE_CALLS: read_calls(spark, root), TABLE_REFRESH: read_refresh(spark, root)}
    return nightly_calls_load(exports, new_run_dir(spark, "nightly")).calls


_TYPED = {c: f"{date_sql(c)} AS {t}" for c, t in CALL_DATE_COLUMNS.items()} | {
    c: f"{datetime_sql(c)} AS {t}" for c, t in CALL_DATETIME_COLUMNS.items()
}

NIGHTLY_CALLS_LOAD_SQL = (
    f"SELECT {', '.join(_TYPED.get(c, c) for c in CALL_COLUMNS)}, {year_sql('call_date')} AS call_year FROM ("
    f"SELECT * FROM (SELECT *, 0 AS _src FROM service_calls UNION ALL SELECT *, 1 AS _src FROM call_refresh) "
    f"WHERE {REJECTION_REASON_SQL} IS NULL "
    f"QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY data_as_of DESC, _src DESC) = 1)"
)
