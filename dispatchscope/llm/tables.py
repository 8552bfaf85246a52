"""Readers of the text tables, and the shared place for what jobs keep in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dispatchscope.sources.storage import shared_dir


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per web page: page_id, url, html."""
    return spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """Judgements of some documents: doc_id, quality and toxic (0 or 1)."""
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def schema_with(df: DataFrame, columns: list[str], more: str) -> T.StructType:
    """The fields of some columns of ``df`` and those that ``more`` declares."""
    return T.StructType([*(df.schema[x] for x in columns), *T.StructType.fromDDL(more).fields])


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's checkpoint folder, so that
    several readers share the work and a lost executor costs nothing again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
