"""Session settings and the shared work folder.

Jobs that write (staging tables, reports, exports, stream checkpoints) put their files
under the shared folder the cluster names in ``spark.checkpoint.dir``. It is read from the
session; nothing here invents a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from orderlake.errors import NO_SHARED_FOLDER, OrderLakeError

# Settings the jobs are designed for: adaptive execution (runtime broadcast decisions,
# partition coalescing and skew splitting), UTC times and Arrow transfer. On a large
# cluster also raise spark.sql.shuffle.partitions to a few per core: adaptive execution
# coalesces small partitions back to the advisory size, while large inputs keep
# partitions that fit an executor's memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise OrderLakeError(
            NO_SHARED_FOLDER,
            "set spark.checkpoint.dir to a folder every executor can reach",
        )
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/orderlake/{name}-{uuid.uuid4().hex[:12]}"
