"""Where the jobs of one deployment keep their tables.

A deployment has one database; each table is an external table on a folder
under the database's location. Both come from the session's shared folder
unless the caller passes them.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import job_folder
from lotwise.sources.catalog import bind_folder, ensure_database, new_version, overwrite_table

DEFAULT_DATABASE = "lotwise_lake"


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    database: str
    location: str

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def overwrite(self, df: DataFrame, table: str, **kwargs) -> DataFrame:
        overwrite_table(df, self.name(table), self.path(table), **kwargs)
        return self.spark.read.table(self.name(table))

    def overwrite_split(self, df: DataFrame, flag: str, table: str, columns: list[str], **kwargs) -> tuple[DataFrame, DataFrame]:
        """Compute ``df`` once and make ``columns`` of its rows without ``flag`` the table; returns it and the flagged rows."""
        folder = new_version(self.path(table))
        df.write.partitionBy(flag).parquet(folder)
        written = self.spark.read.schema(df.schema).parquet(folder)
        kept = written.where(~F.col(flag)).select(*columns)
        if kept.isEmpty():
            return self.overwrite(kept, table, **kwargs), written.where(flag)
        bind_folder(self.spark, self.name(table), f"{folder}/{flag}=false", kept.schema, **kwargs)
        return self.read(table), written.where(flag)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.table(self.name(table))


def table_of_source(table: str, root: str) -> str:
    """The name of a table whose rows accumulate from one folder of raw tables, so that sources don't mix."""
    return f"{table}_{zlib.crc32(root.rstrip('/').encode()):08x}"


def open_lake(spark: SparkSession, database: str = DEFAULT_DATABASE,
              location: str | None = None) -> Lake:
    loc = (location or job_folder(spark, f"warehouse/{database}")).rstrip("/")
    ensure_database(spark, database, loc)
    return Lake(spark, database, loc)
