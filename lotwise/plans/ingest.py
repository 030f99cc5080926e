"""Jobs that land raw listing files, decode them and register the result as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.plans.lake import Lake, open_lake
from lotwise.sources import exports as X
from lotwise.sources.catalog import register_table
from lotwise.sources.files import list_files
from lotwise.sources.tables import LANDED_FILES, read_table

ARCHIVE_TABLE = "landed_archive"
INGESTED_FOLDER = "raw_listings_files"
INGESTED_TABLE = "raw_listings"
EMPTY_FILES_TABLE = "ingest_files_without_rows"

# DuckDB statement over the landed-file table that states what the archive holds.
LANDED_ARCHIVE_SQL = """
SELECT path, length, content, sha256(content) AS content_sha256 FROM landed_files
"""


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDED_FILES)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under a landing folder, nested folders included, as (path, modification_time, length, content)."""
    return list_files(spark, folder)


def archive_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Copy every landed file's bytes unchanged into the bronze archive; a rerun replaces it."""
    archive = files.select("path", "length", "content", F.sha2(F.col("content"), 256).alias("content_sha256"))
    return lake.overwrite(archive, ARCHIVE_TABLE)


def land_listing_files(spark: SparkSession, root: str) -> DataFrame:
    return archive_files(open_lake(spark), landed_files(spark, root))


def parse_listing_csv(spark: SparkSession, root: str) -> DataFrame:
    return X.listing_rows(X.decode_files(landed_files(spark, root), "csv"))


def decode_listing_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return X.listing_rows(X.decode_files(landed_files(spark, root), "xlsx"))


def read_listing_parquet_exports(spark: SparkSession, root: str) -> DataFrame:
    return X.listing_rows(X.decode_files(landed_files(spark, root), "parquet"))


def file_audit(files: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Per landed file: format, status, listing rows, content hash and the first identical file.

    ``decoded`` is what ``decode_exports`` made of the files, if that is already at hand.
    """
    statuses = X.file_statuses(X.decode_exports(files) if decoded is None else decoded)
    base = files.select(
        "path", "length", X.file_format().alias("format"),
        F.sha2(F.col("content"), 256).alias("content_sha256"),
    )
    joined = base.join(statuses, "path", "left")
    status = (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("format") == "other", F.lit("not_data"))
        .otherwise(F.col("file_status"))
    )
    audited = joined.select(
        "path", "format", status.alias("status"),
        F.when(status == X.STATUS_OK, F.col("file_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        "content_sha256",
    )
    # The two smallest paths per content hash, from two ordinary aggregates (no group is gathered).
    first = audited.groupBy("content_sha256").agg(F.min("path").alias("first_path"))
    with_first = audited.join(first, "content_sha256")
    second = with_first.where(F.col("path") != F.col("first_path")).groupBy("content_sha256").agg(
        F.min("path").alias("second_path")
    )
    both = with_first.join(second, "content_sha256", "left")
    duplicate_of = F.when(F.col("path") != F.col("first_path"), F.col("first_path")).otherwise(F.col("second_path"))
    return both.select("path", "format", "status", "rows", "content_sha256", duplicate_of.alias("duplicate_of"))


def landed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return file_audit(landed_files(spark, root))


def ingest_files(lake: Lake, files: DataFrame, path: str | None = None, table: str = INGESTED_TABLE) -> DataFrame:
    """Land, convert and register: archive the files, decode all three formats, write, bind the name.

    Files that yield no rows are written to a report table, not raised. Rerunning
    replaces the folder and the binding, so rows are never added twice.
    """
    archived = archive_files(lake, files)
    decoded = X.decode_exports(archived).checkpoint()  # read for the rows and for the report
    target = path or lake.path(INGESTED_FOLDER)
    X.listing_rows(decoded).write.mode("overwrite").parquet(target)
    lake.overwrite(file_audit(archived, decoded).where(F.col("rows") == 0), EMPTY_FILES_TABLE)
    name = register_table(lake.spark, lake.database, table, target)
    return lake.spark.read.table(name)


def ingest_listing_files(spark: SparkSession, root: str) -> DataFrame:
    return ingest_files(open_lake(spark), landed_files(spark, root))


def bind_listing_table(spark: SparkSession, folder: str, database: str, table: str) -> DataFrame:
    """Register an existing folder of listing rows under ``database.table`` and read it back.

    The database is created if absent; an earlier binding of the name is
    dropped without touching any files; the folder is never copied or moved.
    """
    name = register_table(spark, database, table, folder)
    return spark.read.table(name)
