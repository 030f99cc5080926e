"""Sinks and catalog bindings: paths, managed-style tables, appends, registrations.

Tables are bound to explicit folders (external tables), so dropping a name never
deletes data. Replacing a table writes the new rows to a folder of their own and then
points the table at it. A failure at any step leaves the old rows or the new ones, and
a plan that reads the old rows stays valid. Folders that no table points at any more are
left for the lake's owner to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quote_name(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it is absent."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{loc}")


def write_path(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
               partition_by: list[str] | None = None) -> None:
    """Write rows to a folder; by default refuse to touch a folder that has data."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_table(df: DataFrame, name: str, path: str, fmt: str = "parquet",
                    comment: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Replace a table's rows with ``df``, which may read the table itself.

    The rows go to a new folder beside ``path``. Only if the columns change is the name
    unbound for a moment; the old rows are still in their folder then.
    """
    folder = new_version(path)
    df.write.format(fmt).mode("errorifexists").save(folder)
    bind_folder(df.sparkSession, name, folder, df.schema, fmt, comment, properties)


def new_version(path: str) -> str:
    """A folder of its own for a table's next rows."""
    return f"{path}.versions/{uuid.uuid4().hex}"


def bind_folder(spark: SparkSession, name: str, folder: str, schema: StructType, fmt: str = "parquet",
                comment: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Point a table at the written rows in ``folder``."""
    if spark.catalog.tableExists(name) and spark.read.table(name).schema.simpleString() == schema.simpleString():
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{folder}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
        spark.catalog.createTable(name, path=folder, source=fmt, schema=schema)
    spark.sql(f"REFRESH TABLE {quote_name(name)}")
    if comment is not None or properties:
        props = dict(properties or {})
        if comment is not None:
            props["comment"] = comment
        assignments = ", ".join(f"'{k}' = '{v.replace(chr(39), chr(39) * 2)}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {quote_name(name)} SET TBLPROPERTIES ({assignments})")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that an existing table reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def append_table(df: DataFrame, name: str, path: str, fmt: str = "parquet",
                 batch_column: str | None = None) -> None:
    """Append rows to a table, creating it on ``path`` on first use.

    An existing table is written where it already lies, whatever ``path`` says, so rows
    appended by a later session are read with the earlier ones.

    With ``batch_column`` the rows are written as partitions of that column and
    only the partitions present in ``df`` are replaced: rerunning a batch after a
    failure replaces it instead of adding it twice.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        path = table_location(spark, name)
    if batch_column:
        (df.write.format(fmt).mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(batch_column).save(path))
    else:
        df.write.format(fmt).mode("append").save(path)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {quote_name(name)} USING {fmt} LOCATION '{path}'")
    if batch_column:
        spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {quote_name(name)}")


def register_table(spark: SparkSession, database: str, table: str, path: str,
                   fmt: str = "parquet") -> str:
    """Bind ``database.table`` to an existing folder, replacing any earlier binding.

    Creates the database if absent. Dropping the old name of an external table
    leaves its files alone, so the data is never copied, moved or deleted.
    """
    ensure_database(spark, database)
    name = f"{database}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    spark.sql(
        f"CREATE TABLE {quote_name(name)} USING {fmt} LOCATION '{path}'"
    )
    return name
