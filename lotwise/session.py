"""Session-level helpers: where jobs keep intermediate and persisted data.

Jobs never pick a machine-local folder. Everything a job writes for itself
(checkpoints, streaming state, scratch tables) goes under the shared folder the
cluster names in ``spark.checkpoint.dir``; callers may also pass explicit paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and (own := spark.sparkContext.getCheckpointDir()):
        # Spark adds a folder of its own for each session; tables must outlive the session.
        root = own.rstrip("/").rpartition("/")[0]
    if not root:
        # The warehouse folder is the other location a cluster names for shared data.
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder under the shared root for one job's state.

    With ``fresh`` the folder name carries a random suffix, so a run never sees
    leftovers of an earlier run.
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{shared_root(spark)}/lotwise/{name}{suffix}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
