"""Readers for the exported tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchscope.schema import TABLE_CALLS, TABLE_INCIDENTS, TABLE_POSTINGS, TABLE_REFRESH


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; later projections and filters prune the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_calls(spark: SparkSession, root: str) -> DataFrame:
    """The calls export: one row per unit dispatched to a call."""
    return read_table(spark, root, TABLE_CALLS)


def read_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The incident reports: one row per report version of an incident exposure."""
    return read_table(spark, root, TABLE_INCIDENTS)


def read_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A later re-export of calls: newer row versions and calls missing before."""
    return read_table(spark, root, TABLE_REFRESH)


def read_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings of units to stations: one row per posting, which holds until the unit's next one."""
    return read_table(spark, root, TABLE_POSTINGS)
