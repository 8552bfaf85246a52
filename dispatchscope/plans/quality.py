"""Data quality of the exports: parsing audits, profiles, validation, dedupe."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dispatchscope.functions.timestamps import parse_date, parse_datetime
from dispatchscope.operators.explore import column_profile, describe_schema, partition_profile, preview
from dispatchscope.operators.typing import typed_calls
from dispatchscope.plans.sqltext import date_sql, datetime_sql
from dispatchscope.schema import (
    CALL_DATE_COLUMNS,
    CALL_DATETIME_COLUMNS,
    INCIDENT_DATE_COLUMNS,
    INCIDENT_DATETIME_COLUMNS,
    TABLE_CALLS,
    TABLE_INCIDENTS,
)
from dispatchscope.sources.parquet import write_parquet
from dispatchscope.sources.storage import new_run_dir
from dispatchscope.sources.tables import read_calls, read_incidents


def parse_call_timestamps(calls: DataFrame) -> DataFrame:
    """Row id and the ten parsed timestamps of every call row."""
    return typed_calls(calls).select("row_id", *CALL_DATE_COLUMNS.values(), *CALL_DATETIME_COLUMNS.values())


def run_parse_call_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return parse_call_timestamps(read_calls(spark, root))


PARSE_CALL_TIMESTAMPS_SQL = "SELECT row_id, " + ", ".join(
    [f"{date_sql(s)} AS {d}" for s, d in CALL_DATE_COLUMNS.items()]
    + [f"{datetime_sql(s)} AS {d}" for s, d in CALL_DATETIME_COLUMNS.items()]
) + " FROM service_calls"


def parse_audit(df: DataFrame, table_name: str, dates: list[str], datetimes: list[str]) -> DataFrame:
    """Per text column: rows, nulls, blanks, strictly parsed and malformed values.

    One aggregation over the table, reshaped to one row per column.
    """
    cols = [(c, parse_date(c)) for c in dates] + [(c, parse_datetime(c)) for c in datetimes]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, (c, parsed) in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"null_{i}"),
            F.count_if(F.col(c).rlike(r"^\s*$")).alias(f"blank_{i}"),
            F.count_if(parsed.isNotNull()).alias(f"parsed_{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("n_rows"),
            F.col(f"null_{i}").alias("n_null"),
            F.col(f"blank_{i}").alias("n_blank"),
            F.col(f"parsed_{i}").alias("n_parsed"),
        )
        for i, (c, _) in enumerate(cols)
    ])
    long = wide.select(F.inline(rows))
    return long.withColumn("n_malformed", F.col("n_rows") - F.col("n_null") - F.col("n_blank") - F.col("n_parsed"))


def timestamp_parse_audit(calls: DataFrame, incidents: DataFrame) -> DataFrame:
    """Parse audit of the ten call and four report date texts."""
    return parse_audit(calls, TABLE_CALLS, list(CALL_DATE_COLUMNS), list(CALL_DATETIME_COLUMNS)).unionByName(
        parse_audit(incidents, TABLE_INCIDENTS, list(INCIDENT_DATE_COLUMNS), list(INCIDENT_DATETIME_COLUMNS))
    )


def run_timestamp_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    return timestamp_parse_audit(read_calls(spark, root), read_incidents(spark, root))


def _audit_sql(table: str, dates: list[str], datetimes: list[str]) -> str:
    parts = []
    for c, parsed in [(c, date_sql(c)) for c in dates] + [(c, datetime_sql(c)) for c in datetimes]:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
            f"count_if({c} IS NULL) AS n_null, count_if(regexp_full_match({c}, '\\s*')) AS n_blank, "
            f"count_if({parsed} IS NOT NULL) AS n_parsed, count(*) - count_if({c} IS NULL) - "
            f"count_if(regexp_full_match({c}, '\\s*')) - count_if({parsed} IS NOT NULL) AS n_malformed FROM {table}"
        )
    return " UNION ALL ".join(parts)


TIMESTAMP_PARSE_AUDIT_SQL = (
    _audit_sql(TABLE_CALLS, list(CALL_DATE_COLUMNS), list(CALL_DATETIME_COLUMNS))
    + " UNION ALL "
    + _audit_sql(TABLE_INCIDENTS, list(INCIDENT_DATE_COLUMNS), list(INCIDENT_DATETIME_COLUMNS))
)


def run_column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks and exact distinct values of every calls column."""
    return column_profile(read_calls(spark, root))


def run_describe_schema(spark: SparkSession, root: str) -> DataFrame:
    """Position, name, type and nullability of each typed calls column."""
    return describe_schema(spark, typed_calls(read_calls(spark, root)))


def run_partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per partition after spreading the calls evenly over 6 partitions."""
    return partition_profile(read_calls(spark, root), 6)


def run_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five call rows by row id, then load time."""
    return preview(read_calls(spark, root), 5, [F.col("row_id").asc(), F.col("data_loaded_at").asc()])


PREVIEW_SQL = "SELECT * FROM service_calls ORDER BY row_id, data_loaded_at LIMIT 5"


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns compared)."""
    return df.distinct()


def save_deduped(df: DataFrame, path: str) -> DataFrame:
    """Write the de-duplicated table to ``path`` and read it back."""
    write_parquet(dedupe_rows(df), path)
    return df.sparkSession.read.parquet(path)


def run_dedupe_calls(spark: SparkSession, root: str) -> DataFrame:
    return save_deduped(read_calls(spark, root), new_run_dir(spark, "dedupe_calls"))


DEDUPE_CALLS_SQL = "SELECT DISTINCT * FROM service_calls"

# Validation rules for call rows, in order; the first failing rule is the reason.
CALL_RULES = [
    "bad_call_date",
    "bad_received",
    "dispatch_before_received",
    "on_scene_before_dispatch",
    "available_before_dispatch",
]


def call_rejection_reason(calls: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed validation rule, null for a valid row."""
    received = parse_datetime("received_dttm")
    dispatch = parse_datetime("dispatch_dttm")
    on_scene = parse_datetime("on_scene_dttm")
    available = parse_datetime("available_dttm")
    reason = (
        F.when(parse_date("call_date").isNull(), "bad_call_date")
        .when(received.isNull(), "bad_received")
        .when(dispatch < received, "dispatch_before_received")
        .when(on_scene < dispatch, "on_scene_before_dispatch")
        .when(available < dispatch, "available_before_dispatch")
    )
    return calls.withColumn("reason", reason)


@dataclass(frozen=True)
class QuarantineResult:
    path: str
    schema: StructType
    n_valid: int
    n_quarantined: int


def quarantine_calls(calls: DataFrame, path: str) -> QuarantineResult:
    """Validate every row once and write, in a single pass over the input,
    valid rows to ``path/status=clean`` and failing rows, whole and with
    their reason, to ``path/status=quarantine``; report both counts.

    Both tables are partitions of one write, so the input is scanned and its
    date texts parsed once. Either may have no row and then has no folder.
    """
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    out = call_rejection_reason(calls).withColumn("status", status)
    write_parquet(out, path, partition_by=["status"])
    saved = calls.sparkSession.read.schema(out.schema).parquet(path)
    counts = dict(saved.groupBy("status").count().collect())
    return QuarantineResult(path, out.schema, counts.get("clean", 0), counts.get("quarantine", 0))


def _read_status(spark: SparkSession, result: QuarantineResult, status: str) -> DataFrame:
    return spark.read.schema(result.schema).parquet(result.path).where(F.col("status") == status)


def read_clean(spark: SparkSession, result: QuarantineResult) -> DataFrame:
    """The valid rows, with the calls export's columns."""
    return _read_status(spark, result, "clean").drop("reason", "status")


def read_quarantine(spark: SparkSession, result: QuarantineResult) -> DataFrame:
    """The failing rows: row id, load time and the first failed rule."""
    return _read_status(spark, result, "quarantine").select("row_id", "data_loaded_at", "reason")


def run_quarantine_invalid_calls(spark: SparkSession, root: str) -> DataFrame:
    result = quarantine_calls(read_calls(spark, root), new_run_dir(spark, "quarantine"))
    return read_quarantine(spark, result)


REJECTION_REASON_SQL = (
    f"CASE WHEN {date_sql('call_date')} IS NULL THEN 'bad_call_date' "
    f"WHEN {datetime_sql('received_dttm')} IS NULL THEN 'bad_received' "
    f"WHEN {datetime_sql('dispatch_dttm')} < {datetime_sql('received_dttm')} THEN 'dispatch_before_received' "
    f"WHEN {datetime_sql('on_scene_dttm')} < {datetime_sql('dispatch_dttm')} THEN 'on_scene_before_dispatch' "
    f"WHEN {datetime_sql('available_dttm')} < {datetime_sql('dispatch_dttm')} THEN 'available_before_dispatch' END"
)

QUARANTINE_INVALID_CALLS_SQL = (
    f"SELECT row_id, data_loaded_at, reason FROM (SELECT row_id, data_loaded_at, {REJECTION_REASON_SQL} AS reason "
    f"FROM service_calls) WHERE reason IS NOT NULL"
)
