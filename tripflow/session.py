"""Where the library keeps the files it writes.

Stored tables, stream checkpoints and quarantine tables go under one shared
root.  On a cluster that is the folder named by ``spark.checkpoint.dir``; when
the session names none, the catalog's warehouse folder is used, which is the
shared location Spark already writes managed tables to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for the library's tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_tripflow"
    return root.rstrip("/")


def run_id() -> str:
    """A short id that is unique per call, used to name one run's outputs."""
    return uuid.uuid4().hex[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the work root only when it names none."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/checkpoints")
        current = spark.sparkContext.getCheckpointDir()
    return current
