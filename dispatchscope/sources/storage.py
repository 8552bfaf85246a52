"""Shared storage for tables that jobs write and read back.

Jobs that save tables, cut lineage or keep streaming state write below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never below a
machine-local temporary folder. Every run takes a fresh sub-folder, so a job
never overwrites or removes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is missing, a folder in the warehouse, which the cluster shares too,
    is taken and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path ``<shared>/dispatchscope/<name>-<uuid>``."""
    base = shared_dir(spark)
    return f"{base}/dispatchscope/{name}-{uuid.uuid4().hex[:12]}"
