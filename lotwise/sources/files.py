"""Readers for listing files at a path, for callers that do not start from a file table.

CSV and Parquet use Spark's own readers (with a schema when given, so no
inference pass over the data). Workbooks are listed with Spark's binaryFile
source and decoded per file by ``lotwise.sources.exports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.sources import exports as X


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV files with a header row; types inferred unless ``schema`` is given."""
    reader = spark.read.option("header", "true").option("multiLine", "true").option("encoding", "UTF-8")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.table(name)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` (nested folders included) as (path, modification_time, length, content)."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                "length", "content")
    )


def scan_excel(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows of the first sheet of every .xlsx workbook under ``folder``, decoded in parallel per file."""
    return X.listing_rows(X.decode_files(list_files(spark, folder), "xlsx"))


def scan_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows of every CSV, workbook and Parquet export under ``folder``."""
    return X.read_exports(list_files(spark, folder))
