"""Where jobs keep the tables they write.

Stored tables live under the shared folder the cluster names in `spark.checkpoint.dir`,
read from the session; when that is not set, under the session's warehouse directory
(the location of managed tables).  Each call gets a fresh sub-folder, so jobs never
overwrite each other's output and never delete anything they did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        root = f"{warehouse.rstrip('/')}/skyloom-work" if warehouse else None
    if not root:
        raise RuntimeError(
            "neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set: stored tables need "
            "a folder shared by the cluster"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession) -> str:
    """Folder of this application's stored tables."""
    return f"{checkpoint_root(spark)}/skyloom/{spark.sparkContext.applicationId}"


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stored table of this run."""
    return f"{run_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
