"""Tables in folders by one column, of which single folders can be replaced in one step.

``data/run=<id>/<column>=<value>`` holds rows, and ``manifests/version=<n>`` one small file
that names, for each value, the run whose folder counts. Readers follow the manifest of
the greatest version. An update writes new folders first and its manifest last, so a run
that stops leaves the table as it was, and folders that it doesn't touch keep their files.
One update runs at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchscope.sources.parquet import write_parquet

_MANIFEST = "version long, value int, run string, n_rows long"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Folder:
    """The folder of one value (null is a value too): the run that wrote it, and its rows."""

    value: int | None
    run: str
    n_rows: int


def current_folders(spark: SparkSession, table: str) -> tuple[int, dict[int | None, Folder]]:
    """The table's version and its folders; version 0 if it doesn't exist."""
    try:
        manifests = spark.read.schema(_MANIFEST).parquet(f"{table}/manifests")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = manifests.where(F.col("version") == manifests.agg(F.max("version")).first()[0])
    rows = newest.collect()  # one per folder
    return max((r.version for r in rows), default=0), {r.value: Folder(r.value, r.run, r.n_rows) for r in rows if r.run}


def read_folders(spark: SparkSession, table: str, schema: T.StructType, column: str, folders: dict[int | None, Folder]) -> DataFrame:
    """The rows of some folders; ``schema`` is that of the whole table, with its int ``column``."""
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{table}/data/run={x.run}/{column}={_NO_VALUE if x.value is None else x.value}" for x in folders.values()]
    wide = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    return spark.read.schema(wide).option("basePath", f"{table}/data").parquet(*paths).select(*schema.names)


def replace_folders(rows: DataFrame, table: str, column: str, replaced: set[int | None], balance: bool = True) -> dict[int | None, Folder]:
    """Put ``rows`` in place of the folders of all ``replaced`` values, and switch over to them.

    Every row's value must be one of these; a value without rows loses its folder. ``balance`` is that of ``write_parquet``. Returns all folders.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    version, folders = current_folders(spark, table)
    target = f"{table}/data/run={run}"
    write_parquet(rows, target, partition_by=[column], balance=balance)
    counts = spark.read.schema(rows.schema).parquet(target).groupBy(column).agg(F.count(F.lit(1)).alias("n")).collect()  # one per folder
    if not {r[0] for r in counts} <= replaced:
        raise ValueError(f"rows lie in folders that aren't replaced: {[r[0] for r in counts if r[0] not in replaced]}")
    after = {value: x for value, x in folders.items() if value not in replaced} | {r[0]: Folder(r[0], run, r[1]) for r in counts}
    write_manifest(spark, table, version + 1, after)
    return after


def write_manifest(spark: SparkSession, table: str, version: int, folders: dict[int | None, Folder]) -> None:
    """Switch readers over to ``folders``: the one file appears when its write is complete."""
    lines = [(x.value, x.run, x.n_rows) for x in folders.values()] or [(None, None, 0)]
    manifest = spark.createDataFrame(lines, "value int, run string, n_rows long").coalesce(1)
    write_parquet(manifest, f"{table}/manifests/version={version}")
