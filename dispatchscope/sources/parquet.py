"""Parquet writing and reading of typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dispatchscope.sources.storage import new_run_dir


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    balance: bool = True,
) -> None:
    """Save ``df`` as Parquet. The default mode fails when ``path`` exists.

    ``partition_by`` lays rows out in ``col=value`` folders; null values go to
    Spark's default partition and read back as null. Rows are first
    rebalanced on the partition columns, so each task writes files for one
    folder instead of one per folder it happens to hold (tasks times folders
    small files); adaptive execution splits a folder holding many rows over
    several tasks and merges small ones. ``balance=False`` saves that shuffle
    where the tasks hold rows of few folders already.
    """
    if partition_by and balance:
        df = rebalanced(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def rebalanced(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` rebalanced on ``columns`` for a write partitioned by them: rows
    of one value go to as few tasks as their size needs."""
    return df.hint("rebalance", *columns)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, saved in a new folder of the shared storage and read back.

    For results that several steps read: none of them computes it again, nor does a lost executor.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table back with its stored types."""
    return spark.read.parquet(path)


def read_year(spark: SparkSession, path: str, year: int, column: str = "call_year", schema: StructType | None = None) -> DataFrame:
    """Read one year of a table partitioned by ``column``.

    The equality filter on the partition column prunes the other folders at
    planning time, so no file of another year is opened. ``schema`` is needed
    where the table may be empty, as it then has no file that tells its columns.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).filter(F.col(column) == F.lit(year))
