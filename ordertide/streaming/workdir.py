"""Shared working folders for checkpoints, job outputs and state tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system, so a lost executor's work can be recomputed or read
by another one). Each run takes a new sub-folder, so runs never share state
by accident and nothing has to be cleaned before a run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that keep state")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{shared_root(spark)}/ordertide/{name}-{uuid.uuid4().hex}"
