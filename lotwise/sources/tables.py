"""Readers for the tables a lotwise deployment works on.

Every table is one Parquet dataset under a root folder, ``<root>/<name>.parquet``.
Readers only declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAR_LISTINGS = "car_listings"
LANDED_FILES = "landed_files"
MODEL_VERSIONS = "model_versions"
MODEL_WEIGHTS = "model_weights"
MODEL_TREES = "model_trees"
STAGE_TRANSITIONS = "stage_transitions"
REGISTRY_EVENTS = "registry_events"
AUTOML_TRIALS = "automl_trials"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_with_row_key(spark: SparkSession, root: str, name: str, key: str = "row_key") -> DataFrame:
    """Read a table and add a stable identity for each stored row.

    The identity is a 64-bit hash of the file path and the row's index inside
    that file, both from the Parquet scan's hidden metadata. It does not depend
    on how the scan is split into tasks, and two identical rows get different
    identities, so seeded per-row draws stay repeatable and independent.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.withColumn(
        key, F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    )
