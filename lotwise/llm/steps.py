"""Results that later steps of a job read more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lotwise.session import job_folder


def written(result: DataFrame) -> DataFrame:
    """Write a result to the cluster's shared folder and read it from there.

    Like a checkpoint, this cuts the lineage and survives lost executors. The columns are
    compressed, and later steps read only those they use.
    """
    folder = job_folder(result.sparkSession, "step", fresh=True)
    result.write.parquet(folder)
    return result.sparkSession.read.schema(result.schema).parquet(folder)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each result as soon as it is complete.

    Otherwise they stay until the driver collects garbage, and the steps of a long job pile
    up on disk. It holds for results made and computed in this block; to compute one of them
    again means to shuffle again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Send rows to Python in batches of about this size, for results computed in this block.

    By default a batch has 10,000 rows. Executors hold a few batches of whole texts for each
    core, and keep that memory for later steps.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
