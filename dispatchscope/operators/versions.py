"""Choosing the current version of rows that are re-exported over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (e.g. newest ``data_as_of``).

    One shuffle on the keys; each key's versions are few, so no group is
    large. Rows that tie on ``order`` must be identical for the result to be
    fully determined.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_versions(
    base: DataFrame,
    updates: DataFrame,
    key: str = "row_id",
    version: str = "data_as_of",
) -> DataFrame:
    """Upsert ``updates`` into ``base``: per ``key`` the row with the greatest
    ``version``, an update winning a tie with the base.

    Keys only in ``base`` keep their base row; merging the same updates again
    into the result changes nothing.
    """
    cols = base.columns
    both = base.select(*cols, F.lit(0).alias("_src")).unionByName(
        updates.select(*cols, F.lit(1).alias("_src"))
    )
    return latest_by(both, [key], [F.col(version).desc(), F.col("_src").desc()]).select(*cols)
